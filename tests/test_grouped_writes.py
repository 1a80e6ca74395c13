from __future__ import annotations

from pyspark.sql import DataFrameWriter

from signalwatch.sources.changes import ChangeTable, KeyFilter
from tests.support import shuffled_columns


def test_grouped_rows_are_clustered_without_a_shuffle(spark, tmp_path, monkeypatch):
    shuffle_counts = []
    original_parquet = DataFrameWriter.parquet

    def record_shuffles(writer, *args, **kwargs) -> None:
        shuffle_counts.append(len(shuffled_columns(writer._df)))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_shuffles)
    table = ChangeTable(spark, str(tmp_path), cluster_by=["key"])
    df = spark.range(40, numPartitions=4).selectExpr("id DIV 10 AS key", "id")
    table.write(0, df, grouped=True)
    table.write(1, df)
    actual = table.read(KeyFilter(spark.sql("SELECT 2L AS key"))).collect()
    assert shuffle_counts == [0, 1] and sorted(row.id for row in actual) == sorted(
        2 * [*range(20, 30)]
    )
