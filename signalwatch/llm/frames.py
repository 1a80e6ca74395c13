"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from signalwatch.llm.arrays import run_bounds
from signalwatch.runtime import materialize, ship_package

# Approximate bytes of text processed in Python at a time, regardless of Spark's Arrow batch size.
BLOCK_BYTES = 1 << 19
_BYTES_PER_ROW = 128


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    split_batch: Callable[[pa.RecordBatch], Iterable[slice]] = lambda _: [slice(None)],
) -> DataFrame:
    """Map each Arrow batch, or each slice from ``split_batch``, to the columns of ``schema``."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in split_batch(batch):
                yield pa.record_batch(list(func(batch[block])), schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def map_text_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Run :func:`map_batches` on blocks of whole rows with about ``block_bytes`` of ``text``."""
    return map_batches(
        df, func, schema, lambda batch: iter_text_blocks(batch["text"], block_bytes)
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Sequence],
    schema: str,
) -> DataFrame:
    """Map each group to the columns of ``schema``. The caller must keep group sizes bounded."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(list(func(group)), schema=arrow_schema), schema
    )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function mapping a bounded text block to one value per text."""
    ship_package(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @F.arrow_udf(return_type)
    def map_texts(texts: pa.Array) -> pa.Array:
        chunks = [
            func(texts[block]).cast(arrow_type)
            for block in iter_text_blocks(texts, BLOCK_BYTES)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return map_texts


def iter_text_blocks(texts: pa.Array, block_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of about ``block_bytes`` bytes each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _BYTES_PER_ROW
    boundaries = run_bounds(np.cumsum(sizes, dtype=np.int64) // block_bytes)
    return (slice(start, stop) for start, stop in pairwise(boundaries.tolist()))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and keep the row whose text sorts last for each id.

    The ids are checked first to avoid shuffling the texts when there are no duplicates.
    """
    docs = docs.where(F.col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    rank_col = unique_column_name(docs, "rank")
    window = Window.partitionBy("doc_id").orderBy(F.desc("text"), row_hash(docs))
    return (
        docs.withColumn(rank_col, F.row_number().over(window))
        .where(F.col(rank_col) == 1)
        .drop(rank_col)
    )


def row_hash(df: DataFrame) -> Column:
    """Hash all columns that Spark can hash, for use as a deterministic tie-breaker."""
    names = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return F.xxhash64(*(F.col("`" + name.replace("`", "``") + "`") for name in names))


def aggregate_for_skew_join(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by key while still allowing Spark to split hot keys in a subsequent join.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    The no-op ``explode`` hides from the planner that the result is already partitioned by the key.
    """
    return df.groupBy(key).agg(*aggregates).withColumn(key, F.explode(F.array(key)))


def select_most_frequent(counts: DataFrame, weight: Column, budget: int) -> DataFrame:
    """Return the rows with the highest ``count`` whose total weight is at most ``budget``.

    The threshold comes from a histogram of a few hundred log-scale buckets, avoiding a global sort.
    """
    counts = materialize(counts)
    bucket = F.floor(8 * F.log2("count"))
    for bucket_id, bucket_weight in sorted(
        counts.groupBy(bucket).agg(F.sum(weight)).collect(), reverse=True
    ):
        budget -= bucket_weight
        if budget < 0:
            return counts.where(bucket > bucket_id)
    return counts
