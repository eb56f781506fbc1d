"""Ingest text log files from one landing directory per feed: ``<landing>/<feed>/<any name>``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.joins import lookup_join
from eventlens.operators.ordered import Ordered, sum_before
from eventlens.session import cached
from eventlens.sinks.tables import AppendTable
from eventlens.sources.tables import file_stream_reader


def stream_landed_lines(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of each new file, with their ``feed`` and source file ``block``.

    Lines are read verbatim, except that a byte order mark at the start of a file is stripped.
    Files must appear atomically, by a rename from another location or from a name that starts with ``_`` or ``.``.
    """
    lines = file_stream_reader(spark, files_per_batch).text(f"{landing_dir}/*")
    return lines.selectExpr(
        "element_at(split(_metadata.file_path, '/'), -2) AS feed",
        "value AS line",
        "struct(unix_millis(_metadata.file_modification_time) AS landed,"
        " _metadata.file_path AS path, _metadata.file_block_start AS offset) AS block",
    )


def append_in_order(lines: DataFrame, table: AppendTable, batch_id: int) -> None:
    """Append a batch of lines, assigning ``seq`` in order of file modification time, path and position in the file."""
    last_seq_file = f"_last_seq/{batch_id - 1}"
    if table.folder.has(last_seq_file):
        last_seq = int(table.folder.read_text(last_seq_file))
    else:
        last_seq = table.read().selectExpr("max(seq)").first()[0] or 0

    # Each block is read sequentially by one task, so its lines get consecutive IDs. Adding a per-block
    # offset turns these into global sequence numbers without sorting the lines.
    df = lines.withColumn("place", F.monotonically_increasing_id())
    with cached(
        df.groupBy("block").agg(
            F.expr("min(place) AS first_place"), F.expr("count(*) AS size")
        )
    ) as blocks:
        running_counts = (
            Ordered.by(blocks, [], ["block"])
            .scan(earlier_lines=sum_before("size"))
            .rows
        )
        offsets = running_counts.selectExpr(
            "block", f"{last_seq + 1} + earlier_lines - first_place AS shift"
        )
        table.write(
            lookup_join(df, offsets, ["block"]).withColumn(
                "seq", F.expr("place + shift")
            ),
            batch_id,
        )
        last_seq += blocks.selectExpr("sum(size)").first()[0] or 0
    table.folder.publish_text(f"_last_seq/{batch_id}", str(last_seq))
    table.folder.discard(f"_last_seq/{batch_id - 2}")
