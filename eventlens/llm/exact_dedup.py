"""Exact deduplication that avoids skew by excluding the largest duplicate groups from the shuffle.

Misra-Gries summaries identify all candidate heavy-hitter digests (Agarwal et al., "Mergeable summaries", 2012).
Their exact group sizes and surviving rows are broadcast, so these groups are resolved map-side. All other groups
are smaller than an average shuffle partition and are resolved with a regular shuffle.
"""

from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.frames import join_by_id, deduplicate_by_id, store


def find_exact_duplicate_groups(docs: DataFrame, *, counters: int = 4096) -> DataFrame:
    """Group exact duplicates and return ``doc_id, keep_id, group_size, kept, digest`` for every row.

    The digest is the SHA-256 of the text after ASCII lowercasing, with null treated as empty. Exactly one row per
    group is kept, even if rows are identical: one with the largest id, with nulls ordered first. The number of
    broadcast groups is capped at ``counters`` or the shuffle partition count, whichever is larger.
    """
    counters = max(
        counters, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    entry = F.struct("doc_id", F.monotonically_increasing_id().alias("row")).alias(
        "entry"
    )
    digests_df = store(
        docs.select(entry, _normalized_text_digest().alias("digest")), "digests"
    )

    joined_df = digests_df.join(
        F.broadcast(_find_heavy_hitters(digests_df, counters)), "digest", "left"
    )
    digest_window = Window.partitionBy("digest")
    small_groups_df = joined_df.filter("group_size IS NULL").withColumns(
        {
            "winner": F.max("entry").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    resolved_df = joined_df.filter("group_size IS NOT NULL").union(small_groups_df)
    return resolved_df.selectExpr(
        "entry.doc_id",
        "winner.doc_id AS keep_id",
        "group_size",
        "entry.row = winner.row AS kept",
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame, *, counters: int = 4096) -> DataFrame:
    """Deduplicate by id, then by text using ``find_exact_duplicate_groups``. Rows with a null id are always kept."""
    docs = deduplicate_by_id(docs)
    duplicate_ids_df = (
        find_exact_duplicate_groups(docs, counters=counters)
        .filter("NOT kept")
        .select("doc_id")
    )
    return join_by_id(docs, store(duplicate_ids_df, "copies"), "left_anti")


def misra_gries(
    batches: Iterable[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Yield a Misra-Gries summary of at most ``counters`` rows of ``digest, weight``.

    For n input rows, each weight underestimates the true count by at most n / (counters + 1).
    """
    summary = pa.table(
        {"digest": pa.array([], pa.binary()), "weight": pa.array([], pa.int64())}
    )
    for batch in batches:
        new_rows = pa.table(
            [batch["digest"], np.ones(len(batch), np.int64)], schema=summary.schema
        )
        totals = pa.concat_tables([summary, new_rows]).group_by(
            "digest", use_threads=False
        )
        totals = totals.aggregate([("weight", "sum")])
        weights = totals["weight_sum"].to_numpy()
        if len(weights) > counters:
            weights = weights - np.partition(weights, -counters - 1)[-counters - 1]
        summary = pa.table([totals["digest"], weights], schema=summary.schema).filter(
            weights > 0
        )
    yield from summary.to_batches()


def _find_heavy_hitters(digests_df: DataFrame, counters: int) -> DataFrame:
    """Return ``digest, winner, group_size`` for duplicate groups with more than 1 / (counters + 1) of the rows."""
    summaries_df = digests_df.select("digest").mapInArrow(
        lambda batches: misra_gries(batches, counters), "digest BINARY, weight BIGINT"
    )
    merged_df = summaries_df.groupBy("digest").agg(F.sum("weight").alias("weight"))
    candidates_df = merged_df.orderBy(F.desc("weight"), "digest").limit(counters)
    candidate_rows_df = digests_df.join(
        F.broadcast(candidates_df), "digest", "left_semi"
    )
    groups_df = candidate_rows_df.groupBy("digest").agg(
        F.max("entry").alias("winner"), F.count("*").alias("group_size")
    )
    return store(
        groups_df.filter(
            F.col("group_size") > max(1, digests_df.count() // (counters + 1))
        ),
        "heavy-groups",
    )


def _normalized_text_digest() -> Column:
    text = F.coalesce("text", F.lit(""))
    # ``lower`` is much faster than ``translate`` and is equivalent for ASCII-only text.
    is_ascii = F.length(text) == F.octet_length(text)
    lowercased = F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
    return F.unhex(F.sha2(lowercased, 256))
