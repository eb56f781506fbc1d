"""Heartbeats that advance a job's event time even when no events arrive.

Event time normally advances only with events, so an idle feed would never close its last windows. Heartbeats
are small files under the checkpoint directory that the job reads as an additional stream. Spark therefore
records which batch each belongs to, and a retried batch sees the same ones.
"""

from pyspark.sql import DataFrame, SparkSession

from eventlens.files import Folder

# Timestamp of the end-of-input heartbeat, slightly below the maximum that Spark supports.
END_OF_TIME = 9_000_000_000_000


def write_heartbeat(spark: SparkSession, checkpoint: str, ts: int) -> None:
    """Signal to the job using this checkpoint that its input has reached ``ts``. The job need not be running."""
    Folder(spark, checkpoint).publish_text(f"marks/reached-{ts}", str(ts))


def stream_heartbeats(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read a job's heartbeats as a stream with a single ``ts`` column."""
    return spark.readStream.text(f"{checkpoint}/marks/reached-*").selectExpr(
        "bigint(value) AS ts"
    )


def stream_wall_clock(spark: SparkSession) -> DataFrame:
    """Return a stream with one heartbeat per micro-batch, at that batch's processing time."""
    rate_stream = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return rate_stream.selectExpr("unix_seconds(current_timestamp()) AS ts")
