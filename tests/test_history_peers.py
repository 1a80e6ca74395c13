from __future__ import annotations

from signalwatch.sources.changes import keep_latest
from signalwatch.sources.tables import create_small_table
from signalwatch.streaming.history import HistoryTable


def test_with_peers_returns_latest_rows_for_batch_epochs_only(spark, tmp_path):
    history = HistoryTable(
        spark, str(tmp_path), ["key"], {"cell": "time DIV 10"}, keep_latest("id")
    )
    batches = [
        [(0, 1, 1, "old"), (0, 1, 2, "old"), (0, 1, 3, "kept"), (0, 2, 4, "other")],
        [(0, 1, 2, "revised"), (1, 1, 5, "other")],
        [(0, 1, 1, "new"), (0, 30, 6, "new")],
    ]
    for batch_no, rows in enumerate(batches):
        history.add(
            batch_no,
            create_small_table(spark, rows, "key int, time int, id int, value string"),
        )
    actual = (
        history.with_peers(2, ["key", "time"], ["id"]).select("id", "value").collect()
    )
    assert sorted(actual) == [(1, "new"), (2, "revised"), (3, "kept"), (6, "new")]
