"""Sources, sinks and lifecycle (run, stop, resume) of a streaming job."""

import threading
from collections.abc import Callable, Mapping
from enum import StrEnum
from functools import cached_property, partial
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from eventlens.files import Folder
from eventlens.session import scratch_path, temporary_scratch
from eventlens.sinks.routing import OutcomeRouter
from eventlens.sinks.tables import AppendTable, BatchTable
from eventlens.sources.feeds import REJECTED_SCHEMA, Feed, get_rejected_lines
from eventlens.sources.landing import append_in_order, stream_landed_lines
from eventlens.sources.tables import LOG_LINES, Table
from eventlens.streaming.marks import (
    END_OF_TIME,
    write_heartbeat,
    stream_heartbeats,
    stream_wall_clock,
)
from eventlens.streaming.queries import run_together

BatchHandler = Callable[[DataFrame, int], None]
AnyTable = TypeVar("AnyTable", bound=BatchTable)


class Mode(StrEnum):
    """How long a job runs. A later run on the same checkpoint may use another mode."""

    LIVE = "live"
    """Process new input continuously until stopped."""
    CATCH_UP = "catch-up"
    """Process the available input and stop, leaving open windows and pending timeouts for the next run."""
    FINISH = "finish"
    """Process the available input as final: close all windows and expire all timeouts."""


class Job:
    """A single run of a streaming job.

    ``source`` is a Parquet path or any streaming DataFrame with the columns that the job reads. With
    ``text_input`` it is a landing directory of text files instead. Each output is a subdirectory of
    ``output``, and with ``echo`` is also printed to the console. The checkpoint, by default
    ``<output>/_checkpoint``, is tied to that output: a run on the same pair resumes where the last one
    stopped, without data loss or duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str | DataFrame,
        output: str,
        *,
        checkpoint: str | None = None,
        mode: Mode = Mode.CATCH_UP,
        text_input: bool = False,
        files_per_batch: int | None = None,
        trigger_seconds: int = 5,
        echo: bool = False,
    ):
        self.spark = spark
        self.source = source
        self.output = Folder(spark, output)
        self.checkpoint = Folder(spark, checkpoint or self.output.child("_checkpoint"))
        self.mode = Mode(mode)
        self.text_input = text_input
        self.files_per_batch = files_per_batch
        self.trigger_seconds = trigger_seconds
        self.echo = echo
        self._feeds: list[Feed] = []
        self._side_writers: dict[str, DataStreamWriter] = {}
        self._tables: dict[str, BatchTable] = {}
        self._stop = threading.Event()

    @classmethod
    def replay(
        cls, spark: SparkSession, data_dir: str, table: Table = LOG_LINES
    ) -> "Job":
        """Create a job that replays an entire stored table and writes to a scratch directory.

        The files of a stored table are unordered, so they are read in a single micro-batch and no
        event is treated as late.
        """
        return cls(
            spark, table.path(data_dir), scratch_path(spark, "replay"), mode=Mode.FINISH
        )

    def records(self, table: Table) -> DataFrame:
        """Return the source as a stream with the schema of ``table``."""
        if self.text_input:
            raise ValueError(
                f"This job reads typed {table.name} records, not text files"
            )
        if isinstance(self.source, DataFrame):
            return self.source.select(*table.columns)
        return table.stream(self.spark, self.source, self.files_per_batch)

    def events(self, feed: Feed) -> DataFrame:
        """Return the valid events of a raw feed as a stream. Rejected lines go to the ``quarantine`` output."""
        self._feeds.append(feed)
        return feed.events(self._lines)

    def with_marks(self, events: DataFrame, *, wall_clock: bool = False) -> DataFrame:
        """Union the events with the job's heartbeats. Heartbeat rows populate only ``is_mark`` and ``ts``."""
        heartbeats = stream_heartbeats(self.spark, self.checkpoint.path)
        if wall_clock:
            heartbeats = heartbeats.unionByName(stream_wall_clock(self.spark))
        heartbeats = heartbeats.selectExpr("ts", "true AS is_mark")
        return events.selectExpr("*", "false AS is_mark").unionByName(
            heartbeats, allowMissingColumns=True
        )

    def table(
        self, kind: type[AnyTable], name: str, schema: StructType | str, **options
    ) -> AnyTable:
        """Get or create a named output table."""
        return self._table(
            kind, self.output.child(name), schema, echo=self.echo, **options
        )

    def router(self, messages: Mapping[str, str], schema: str) -> OutcomeRouter:
        """Create a router with one output table for each outcome in ``messages``."""
        return OutcomeRouter(messages, schema, partial(self.table, AppendTable))

    def state(
        self, kind: type[AnyTable], name: str, schema: StructType | str, **options
    ) -> AnyTable:
        """Get or create an internal state table under the checkpoint directory."""
        return self._table(
            kind, self.checkpoint.child(f"tables/{name}"), schema, **options
        )

    def set_aside(self, stream: DataFrame, name: str) -> AppendTable:
        """Register a side output that appends ``stream`` to a state table during the run, and return the table."""
        table = self.state(AppendTable, name, stream.schema)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not batch_df.isEmpty():
                table.write(batch_df, batch_id)

        self._side_writers[name] = stream.writeStream.foreachBatch(write_batch)
        return table

    def run(
        self,
        stream: DataFrame,
        handler: BatchHandler,
        output_mode: str = "append",
        *,
        rows_per_event: int | None = None,
    ) -> None:
        """Pass each micro-batch of ``stream`` to ``handler``. The job's mode determines when the run stops.

        For high-cardinality aggregations, set ``rows_per_event`` to the number of rows each event expands to. The
        first run then uses more shuffle partitions than the session setting if the input backlog requires it.
        """
        writers = {
            "main": _for_each_batch(stream, handler).outputMode(output_mode),
            **self._side_writers,
        }
        if self._feeds:
            quarantine = self.table(AppendTable, "quarantine", REJECTED_SCHEMA)
            writers["quarantine"] = get_rejected_lines(
                self._lines, self._feeds
            ).writeStream.foreachBatch(quarantine.write)
        if self.text_input and self.mode is Mode.LIVE:
            writers["landing"] = self._line_collector(self._landed_lines)
        elif self.text_input:
            self.collect_lines(self._landed_lines)

        batch_rows = (
            None
            if rows_per_event is None
            else rows_per_event * self._first_batch_size()
        )
        # In update mode, a no-data micro-batch has nothing to write.
        run_queries = partial(
            self._run_queries,
            writers,
            closes_windows=output_mode == "append",
            batch_rows=batch_rows,
        )
        if self.mode is Mode.FINISH:
            # The end-of-input heartbeat may share a batch with the last input, but must not precede any input.
            if self.files_per_batch or isinstance(self.source, DataFrame):
                run_queries()
            if not self._stop.is_set():
                write_heartbeat(self.spark, self.checkpoint.path, END_OF_TIME)
        run_queries()

    def collect_lines(self, lines_table: AppendTable) -> None:
        """Ingest lines from the ``source`` landing directory into a table. The job's mode determines when to stop."""
        self._run_queries({"landing": self._line_collector(lines_table)})

    def stop(self) -> None:
        """Stop the run from another thread. The next run resumes from the checkpoint."""
        self._stop.set()

    @property
    def has_ended(self) -> bool:
        """Whether the run reached the end of the input. Only meaningful after the run has returned."""
        return self.mode is Mode.FINISH and not self._stop.is_set()

    @cached_property
    def _lines(self) -> DataFrame:
        if self.text_input:
            return LOG_LINES.stream(
                self.spark, self._landed_lines.folder.child("batch=*")
            )
        return self.records(LOG_LINES)

    @property
    def _landed_lines(self) -> AppendTable:
        return self.state(AppendTable, "lines", LOG_LINES.schema)

    def _first_batch_size(self) -> int:
        """Estimate the first micro-batch's row count. Return 0 when resuming or if the source size is unknown."""
        if isinstance(self.source, DataFrame) or self.checkpoint.count(
            "queries/main/offsets/[0-9]*"
        ):
            return 0
        try:
            reader = self.spark.read.schema("feed STRING")
            backlog = (
                self._landed_lines.read()
                if self.text_input
                else reader.parquet(self.source)
            )
        except AnalysisException as error:
            # A streaming source may be a glob that matches no files yet.
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0
        num_batches = (
            max(1, len(backlog.inputFiles()) // self.files_per_batch)
            if self.files_per_batch
            else 1
        )
        if self._feeds:
            backlog = backlog.filter(
                backlog.feed.isin([feed.name for feed in self._feeds])
            )
        return backlog.count() // num_batches

    def _table(
        self, kind: type[AnyTable], path: str, schema: StructType | str, **options
    ) -> AnyTable:
        if path not in self._tables:
            self._tables[path] = kind(self.spark, path, schema, **options)
        return self._tables[path]

    def _line_collector(self, lines_table: AppendTable) -> DataStreamWriter:
        landed_lines = stream_landed_lines(
            self.spark, self.source, self.files_per_batch
        )
        return _for_each_batch(
            landed_lines,
            lambda batch_df, batch_id: append_in_order(batch_df, lines_table, batch_id),
        )

    def _run_queries(
        self,
        writers: Mapping[str, DataStreamWriter],
        closes_windows: bool = False,
        batch_rows: int | None = None,
    ) -> None:
        # A new checkpoint restarts batch IDs at 0, so the sinks would skip its batches as already written.
        if not self.checkpoint.has("queries") and self.output.count("*/batch=*"):
            raise ValueError(
                f"{self.output.path} holds results that {self.checkpoint.path} knows nothing of"
            )

        is_live = self.mode is Mode.LIVE
        trigger = (
            {"processingTime": f"{self.trigger_seconds} seconds"}
            if is_live
            else {"availableNow": True}
        )
        configured_writers = [
            writer.queryName(f"{self.output.path} {name}")
            .option("checkpointLocation", self.checkpoint.child(f"queries/{name}"))
            .trigger(**trigger)
            for name, writer in writers.items()
        ]
        run_together(
            self.spark, configured_writers, self._stop, closes_windows, batch_rows
        )


def _for_each_batch(stream: DataFrame, handler: BatchHandler) -> DataStreamWriter:
    def handle_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch():
            handler(batch_df, batch_id)

    return stream.writeStream.foreachBatch(handle_and_clean_up)
