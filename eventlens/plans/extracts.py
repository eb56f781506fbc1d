"""Simple extracts of the event tables for downstream tools."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.functions.times import epoch_to_utc_timestamp
from eventlens.sources.events import IS_VIEW
from eventlens.sources.tables import get_table


def filter_events(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "behavior_events",
    where: str = IS_VIEW,
) -> DataFrame:
    """Filter a table by a SQL predicate, which selects page views by default."""
    return get_table(table).read(spark, data_dir).filter(where)


def with_event_time(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "behavior_events",
    columns: tuple[str, ...] = ("seq", "item_id", "behavior"),
) -> DataFrame:
    """Select ``columns`` from rows with a non-null ``ts``, adding ``ts`` as the UTC timestamp ``event_time``."""
    return (
        get_table(table)
        .read(spark, data_dir, "ts")
        .select(*columns, epoch_to_utc_timestamp("ts").alias("event_time"))
    )
