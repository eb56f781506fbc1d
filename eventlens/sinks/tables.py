"""Parquet tables with exactly-once batch writes.

A batch is written to a hidden staging directory and published with an atomic rename. Readers never see a
partial batch, and a batch replayed after a restart is ignored. Published files are immutable. A table
supports one writer at a time, which deletes superseded batches only if it wrote them itself.
"""

import json
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from eventlens.files import Folder
from eventlens.functions.columns import Expression, as_column, quote_columns

# Balances write amplification from compaction against the cost of merging many batches on every read.
COMPACT_EVERY = 16

_METADATA_FILE = "_table.json"
_COMPACTED = "_COMPACTED"
_COMPACTED_BATCHES = f"batch=*/{_COMPACTED}"
# Spark's placeholder for a null value in a partition directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class BatchTable:
    """A directory of batches that share a schema. With ``echo``, each batch is also printed to the console."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        *,
        echo: bool = False,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        self.echo = echo

    def _read_options(self) -> dict:
        """Return the options a reader needs in addition to the table type and schema."""
        return {}

    def _stage(
        self, df: DataFrame, is_sorted: bool = False, /, **partitions: str
    ) -> str:
        if not self.folder.has(_METADATA_FILE):
            metadata = {
                "kind": type(self).__name__,
                "schema": self.schema.jsonValue(),
                **self._read_options(),
            }
            self.folder.publish_text(_METADATA_FILE, json.dumps(metadata))
        # Replayed batches are staged too, because a stream commits its state only if the batch is computed.
        staging_dir = self.folder.stage()
        df = self._shaped(df)
        if partitions:
            df = df.withColumns({name: F.expr(sql) for name, sql in partitions.items()})
        if partitions and not is_sorted:
            # Rebalance to avoid every task writing a small file to every partition.
            df = df.hint("rebalance", *partitions)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.partitionBy(*partitions).parquet(self.folder.child(staging_dir))
        return staging_dir

    def _publish(self, staging_dir: str, batch_dir: str) -> None:
        self.folder.publish(staging_dir, batch_dir)
        self.folder.discard(staging_dir)
        if self.echo:
            print(self.folder.child(batch_dir))
            self._shaped(self._scan([batch_dir])).show(truncate=False)

    def _scan(self, subdirs: Sequence[str], *partition_cols: str) -> DataFrame:
        schema = StructType(
            [*self.schema, *(StructField(name, LongType()) for name in partition_cols)]
        )
        if not subdirs:
            # limit(0) tells the optimizer the relation is empty, so it can eliminate joins and unions with it.
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        return reader.parquet(*(self.folder.child(name) for name in subdirs))

    def _shaped(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*quote_columns(self.schema.names))


class AppendTable(BatchTable):
    """An append-only table whose directory can be read by any Parquet reader."""

    def write(self, df: DataFrame, batch_id: int | str) -> None:
        self._publish(self._stage(df), f"batch={batch_id}")

    def write_missing(self, df: DataFrame, id_col: str) -> None:
        """Append rows whose ``id_col`` value is not already in the table, for loads without batch IDs."""
        if self.folder.has(_METADATA_FILE):
            # IDs increase over time, so the range filter skips most existing data using Parquet statistics.
            min_id, max_id = df.agg(F.min(id_col), F.max(id_col)).first()
            existing_ids = (
                self.read()
                .select(id_col)
                .filter(F.col(id_col).between(F.lit(min_id), F.lit(max_id)))
            )
            df = df.join(existing_ids, id_col, "left_anti")
        self.write(df, f"load-{uuid.uuid4().hex}")

    def read(self) -> DataFrame:
        return self._shaped(self._scan([""] if self.folder.has(_METADATA_FILE) else []))


class SnapshotTable(BatchTable):
    """A versioned table in which each batch is a full snapshot that replaces the previous one."""

    def write(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Publish a snapshot as version ``batch_id``, defaulting to the next version number."""
        previous_versions = self.folder.numbers("version-*", batch_id)
        version = self.next_version() if batch_id is None else batch_id
        self._publish(self._stage(df), f"version-{version}")
        # Retain the previous version for in-flight readers and retries of this batch.
        for superseded in previous_versions[:-1]:
            self.folder.discard(f"version-{superseded}")

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version, or the latest one preceding batch ID ``before``."""
        return self._scan(
            [
                f"version-{version}"
                for version in self.folder.numbers("version-*", before)[-1:]
            ]
        )

    def next_version(self) -> int:
        return max(self.folder.numbers("version-*"), default=-1) + 1

    def versions(self) -> Iterator[DataFrame]:
        """Iterate over the retained versions, newest first."""
        return (
            self._scan([f"version-{version}"])
            for version in reversed(self.folder.numbers("version-*"))
        )


class UpsertTable(BatchTable):
    """A merge-on-read table: each batch holds changed rows, and reads return the latest row per key.

    A read scans at most ``compact_every`` batch directories; once that limit is reached, the next write compacts.
    By default all batches are compacted, which suits small tables whose rows expire. ``tiered`` compaction skips
    older directories that already cover many more batches, so each row is rewritten only a few times.

    ``partitions`` maps partition column names to BIGINT expressions on the keys, such as a day or a hash bucket.
    Each batch is partitioned by these columns, which enables partition pruning for key lookups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        *,
        keys: Sequence[str],
        partitions: Mapping[str, str] | None = None,
        tiered: bool = False,
        compact_every: int = COMPACT_EVERY,
        echo: bool = False,
    ):
        super().__init__(spark, path, schema, echo=echo)
        self.keys = list(keys)
        self.partitions = dict(partitions or {})
        self.tiered = tiered
        self.compact_every = compact_every

    def write(
        self, df: DataFrame, batch_id: int | None = None, keep: Expression = "true"
    ) -> None:
        """Upsert ``df``. Rows that fail the ``keep`` predicate are dropped only during a full compaction."""
        active_ids = self._current_batches(batch_id)
        if batch_id is None:
            batch_id = max(active_ids, default=-1) + 1
        if len(active_ids) < self.compact_every:
            self._publish(self._stage(df, **self.partitions), f"batch={batch_id}")
            return

        to_compact = (
            _select_batches_to_compact(active_ids, batch_id)
            if self.tiered
            else active_ids
        )
        history = self._history(to_compact).select(*self.schema.names, "batch")
        merged = self._latest(
            self._shaped(df).withColumn("batch", F.lit(batch_id)).unionByName(history)
        )
        staged = self._stage(
            merged.filter(as_column(keep)) if to_compact == active_ids else merged,
            **self.partitions,
        )
        retained_ids = active_ids[: len(active_ids) - len(to_compact)]
        self.folder.write_text(
            f"{staged}/{_COMPACTED}", " ".join(map(str, retained_ids))
        )
        self._publish(staged, f"batch={batch_id}")
        # Retain the batches just compacted for in-flight readers and retries of this batch.
        for superseded in set(self.folder.numbers("batch=*", batch_id)) - set(
            active_ids
        ):
            self.folder.discard(f"batch={superseded}")

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest row per key, optionally using only the batches preceding batch ID ``before``.

        ``matching`` holds the keys to look up, and must include every column used by the partition expressions.
        """
        active_ids = self._current_batches(before)
        history = self._history(active_ids)
        if active_ids and matching is not None:
            if self.partitions:
                value_sets = matching.selectExpr(
                    *(f"collect_set({sql})" for sql in self.partitions.values())
                ).first()
                for name, values in zip(self.partitions, value_sets):
                    history = history.filter(F.col(name).isin(values))
            lookup_keys = matching.select(
                F.struct(*matching.columns).alias("_wanted")
            ).distinct()
            history = history.join(
                lookup_keys,
                F.struct(*matching.columns) == F.col("_wanted"),
                "left_semi",
            )
        return self._shaped(self._latest(history) if len(active_ids) > 1 else history)

    def _read_options(self) -> dict:
        return {"keys": self.keys}

    def _current_batches(self, before: int | None) -> list[int]:
        """Return the active batch IDs: those in the last compacted batch's marker, that batch, and all later ones."""
        batch_ids = self.folder.numbers("batch=*", before)
        for compacted_id in self.folder.numbers(_COMPACTED_BATCHES, before)[-1:]:
            retained_ids = map(
                int, self.folder.read_text(f"batch={compacted_id}/{_COMPACTED}").split()
            )
            return [
                *retained_ids,
                compacted_id,
                *(batch_id for batch_id in batch_ids if batch_id > compacted_id),
            ]
        return batch_ids

    def _history(self, batch_ids: Sequence[int]) -> DataFrame:
        return self._scan(
            [f"batch={batch_id}" for batch_id in batch_ids], "batch", *self.partitions
        )

    def _latest(self, history: DataFrame) -> DataFrame:
        latest_values = [
            F.max_by(name, "batch").alias(name)
            for name in self.schema.names
            if name not in self.keys
        ]
        return history.groupBy(*self.keys).agg(
            F.max("batch").alias("batch"), *latest_values
        )


def _select_batches_to_compact(active_ids: list[int], batch_id: int) -> list[int]:
    """Return the newest batch IDs, stopping short of one that covers over twice as many batches as followed it."""
    for index in reversed(range(len(active_ids) - 1)):
        batches_covered = active_ids[index] - (active_ids[index - 1] if index else -1)
        if batches_covered > 2 * (batch_id - active_ids[index]):
            return active_ids[index + 1 :]
    return active_ids


class DailyTable(BatchTable):
    """An append-only table partitioned by ``day_start``, so reads list only the requested days."""

    def write(
        self, df: DataFrame, batch_id: int | str, *, is_sorted: bool = False
    ) -> DataFrame:
        """Append a batch and return all rows in the affected day partitions.

        Set ``is_sorted`` to skip the shuffle when the batch is already sorted by day.
        """
        staging_dir = self._stage(df, is_sorted, day_start="day_start")
        days = self._days_in(f"{staging_dir}/")
        self._publish_days(staging_dir, days, batch_id)
        return self.read(days)

    def read(self, days: Sequence[int | None] | None = None) -> DataFrame:
        """Read the partitions for ``days``, or the whole table by default."""
        return self._shaped(
            self._scan(self._current_batches(self.days() if days is None else days))
        )

    def days(self) -> list[int | None]:
        return self._days_in("")

    def merge_files(self, days: Sequence[int | None], max_batches: int = 1) -> None:
        """Compact each of ``days`` exceeding ``max_batches`` into one batch, whose marker lists those it replaces."""
        batch_counts = Counter(
            name.partition("/")[0] for name in self._current_batches(days)
        )
        days_to_compact = [
            day for day in days if batch_counts[_day_folder(day)] > max_batches
        ]
        if not days_to_compact:
            return
        staging_dir = self._stage(self.read(days_to_compact), day_start="day_start")
        for day in map(_day_folder, days_to_compact):
            self.folder.write_text(
                f"{staging_dir}/{day}/{_COMPACTED}",
                " ".join(self.folder.names(f"{day}/batch=*")),
            )
        self._publish_days(staging_dir, days_to_compact, f"merged-{uuid.uuid4().hex}")

    def _days_in(self, prefix: str) -> list[int | None]:
        partition_values = (
            name.rpartition("=")[2]
            for name in self.folder.names(f"{prefix}day_start=*")
        )
        return [
            None if value == _NULL_PARTITION else int(value)
            for value in partition_values
        ]

    def _current_batches(self, days: Sequence[int | None]) -> list[str]:
        if not days:
            return []
        days_glob = f"{{{','.join(map(_day_folder, days))}}}"
        markers = map(
            self.folder.read_text,
            self.folder.names(f"{days_glob}/{_COMPACTED_BATCHES}"),
        )
        superseded = set(" ".join(markers).split())
        return [
            name
            for name in self.folder.names(f"{days_glob}/batch=*")
            if name not in superseded
        ]

    def _publish_days(
        self, staging_dir: str, days: Sequence[int | None], batch_id: int | str
    ) -> None:
        for day in map(_day_folder, days):
            self.folder.publish(
                f"{staging_dir}/{day}", f"{day}/batch={quote(str(batch_id), safe='')}"
            )
        self.folder.discard(staging_dir)


def _day_folder(day: int | None) -> str:
    return f"day_start={_NULL_PARTITION if day is None else day}"


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of any output table, using its metadata file to determine the table type."""
    table_dir = Folder(spark, path)
    if not table_dir.has(_METADATA_FILE):
        raise FileNotFoundError(f"No job has written a table at {path}")
    metadata = json.loads(table_dir.read_text(_METADATA_FILE))
    classes = {
        table_cls.__name__: table_cls
        for table_cls in (AppendTable, SnapshotTable, UpsertTable, DailyTable)
    }
    table_cls = classes[metadata.pop("kind")]
    schema = StructType.fromJson(metadata.pop("schema"))
    return table_cls(spark, path, schema, **metadata).read()
