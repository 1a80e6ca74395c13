"""Streaming computation of track features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalwatch.columns import RECEIVER, ROW_KEY
from signalwatch.defaults import ROLLING_ROWS
from signalwatch.operators.cleaning import clean
from signalwatch.operators.tracks import reach, revised_track_features
from signalwatch.sources.changes import keep_latest
from signalwatch.streaming.history import IS_NEW, HistoryTable
from signalwatch.streaming.job import StreamJob

# Each time bucket covers about four minutes of a receiver's epochs.
TIME_CELL = {"time_cell": "time >> 10"}

# Each bucket covers about four minutes of a track. Rows with a zero or null rx_time are bucketed by row_id.
# Adding 0 normalizes -0.0 to 0.0, which Parquet filters would treat as different values.
_TRACK_CELL = {
    "clock_cell": "coalesce(sign(rx_time) * (floor(abs(rx_time) / 256) + 1D) + 0D, double('inf'))",
    "row_cell": "if(rx_time != 0, 0, row_id >> 16)",
}


class TrackFeatures(StreamJob):
    """Incrementally maintain track features for every cleaned row.

    New rows are inserted in track order, however late they arrive. Features are computed and
    upserted only for each new row and the few that follow it; the rest of the track is unchanged.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rolling_rows: int = ROLLING_ROWS
    ):
        super().__init__(spark, folder)
        self._rolling_rows = rolling_rows
        self._tracks = HistoryTable(
            spark, f"{folder}/measurements", [*RECEIVER, "track"], _TRACK_CELL
        )
        self.features = HistoryTable(
            spark,
            f"{folder}/track_features",
            RECEIVER,
            TIME_CELL,
            keep_latest(*ROW_KEY),
        )

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        track_key = F.expr("coalesce(double(prn), double('inf'))")
        self._tracks.add(batch_no, clean(batch_df).withColumn("track", track_key))
        context_df = self._tracks.around(batch_no, reach(self._rolling_rows)).drop(
            "track"
        )
        updates_df = revised_track_features(context_df, IS_NEW, self._rolling_rows)
        self.features.add(batch_no, updates_df.drop(IS_NEW), grouped=True)

    def read(self) -> DataFrame:
        return self.features.read()
