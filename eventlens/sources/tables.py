"""Schemas and readers for the e-commerce event tables.

``seq`` is the arrival sequence number and is unique within a table. ``ts`` is event time in epoch
seconds. All columns except ``seq`` are nullable.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from eventlens.files import Folder
from eventlens.functions.columns import all_not_null


@dataclass(frozen=True)
class Table:
    name: str
    schema: str

    @property
    def columns(self) -> dict[str, str]:
        """Mapping of column names to SQL types."""
        return dict(column.split() for column in self.schema.split(","))

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(
        self, spark: SparkSession, data_dir: str, *required_cols: str
    ) -> DataFrame:
        """Read the table, dropping rows with a null in any of ``required_cols``."""
        return (
            spark.read.schema(self.schema)
            .parquet(self.path(data_dir))
            .filter(all_not_null(required_cols))
        )

    def stream(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream rows with this table's schema from a Parquet directory, glob or single file."""
        if Folder(spark, path).is_file():
            # The file stream source treats a plain path as a directory, but accepts a glob matching one file.
            parent, slash, name = path.rpartition("/")
            path = f"{parent}{slash}{{{name}}}"
        return (
            file_stream_reader(spark, files_per_batch)
            .schema(self.schema)
            .parquet(path)
            .selectExpr(*self.columns)
        )


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a reader for new files of any age. By default Spark skips files over a week older than the newest."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


LOG_LINES = Table("log_lines", "seq BIGINT, feed STRING, line STRING")
BEHAVIOR_EVENTS = Table(
    "behavior_events",
    "seq BIGINT, user_id BIGINT, item_id BIGINT, category_id INT, behavior STRING, ts BIGINT",
)
WEB_REQUESTS = Table(
    "web_requests",
    "seq BIGINT, ip STRING, user_id STRING, ts BIGINT, method STRING, url STRING",
)
AD_CLICK_EVENTS = Table(
    "ad_click_events",
    "seq BIGINT, user_id BIGINT, ad_id BIGINT, province STRING, city STRING, ts BIGINT",
)
MARKET_EVENTS = Table(
    "market_events",
    "user_id BIGINT, behavior STRING, channel STRING, ts_ms BIGINT, arrived_ms BIGINT",
)
LOGIN_EVENTS = Table(
    "login_events",
    "seq BIGINT, user_id BIGINT, ip STRING, event_type STRING, ts BIGINT",
)
ORDER_EVENTS = Table(
    "order_events",
    "seq BIGINT, order_id BIGINT, event_type STRING, tx_id STRING, ts BIGINT",
)
RECEIPT_EVENTS = Table(
    "receipt_events", "seq BIGINT, tx_id STRING, pay_channel STRING, ts BIGINT"
)

TABLES = {
    table.name: table
    for table in (
        LOG_LINES,
        BEHAVIOR_EVENTS,
        WEB_REQUESTS,
        AD_CLICK_EVENTS,
        MARKET_EVENTS,
        LOGIN_EVENTS,
        ORDER_EVENTS,
        RECEIPT_EVENTS,
    )
}


def get_table(name: str) -> Table:
    if name not in TABLES:
        raise ValueError(f"Unknown table {name!r}; choose from {', '.join(TABLES)}")
    return TABLES[name]
