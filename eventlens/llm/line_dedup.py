"""Line-level exact and near-duplicate removal using an exact set-similarity join in Spark SQL.

When tokens are sorted in one global order, rarest first, two similar lines must share a token in their prefixes.
Only the prefixes are joined. Candidate pairs then go through a length filter, a positional filter (Xiao et al.,
"Efficient similarity joins for near duplicate detection", 2008) and a parity bitmap filter (Sandes et al.,
"Bitmap filter", 2020). The filters have no false negatives. The few remaining pairs are verified on their tokens.

One earlier match is enough to remove a line, which avoids enumerating all pairs in a large group of similar lines.
Exact duplicates are grouped by digest. Other lines in a large bucket are compared with its earliest line first,
then with the next few (the bucket leaders). Only lines that are still unmatched are compared with the whole bucket.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.frames import (
    broadcast_if_small,
    join_by_id,
    let,
    deduplicate_by_id,
    store,
    get_unique_column_name,
)
from eventlens.operators.joins import lookup_join
from eventlens.operators.ordered import limit_rows_per_key

_LINE_KEYS = ["doc_id", "line_no"]
# The prefix length and the required prefix overlap both grow by one per this many tokens in a line.
_TOKENS_PER_EXTRA = 64
# A 64-bit parity bitmap saturates at this token count, so such lines get a second one for half of the token space.
_WIDE_BITMAP_TOKENS = 40
# Token counts are quantised on a logarithmic scale with this many levels per doubling.
_LEVELS_PER_DOUBLING = 3
# In buckets larger than this, lines are compared with this many of the earliest lines before the rest.
_MAX_BUCKET_LEADERS = 16


def deduplicate_lines(
    docs: DataFrame, *, drop_emptied: bool = False, **options
) -> DataFrame:
    """Remove the lines that ``find_duplicate_lines`` reports for the given ``options``.

    Other columns, null texts, rows with a null id and documents without duplicate lines are left unchanged. Rows
    are deduplicated by id, keeping the one whose text sorts last. Documents left with only blank lines are
    retained unless ``drop_emptied`` is set.
    """
    docs = deduplicate_by_id(docs)
    col_name = get_unique_column_name(docs, "removed")
    removed = F.col(col_name)
    annotated = join_by_id(
        docs,
        _collect_line_numbers(_find_duplicate_lines(docs, **options), col_name),
        "left",
    )
    remaining = let(
        _split_lines(),
        lambda lines: F.transform(
            _remaining_line_numbers(lines, removed), lambda i: lines[i]
        ),
    )
    cleaned = annotated.withColumn(
        "text",
        F.when(removed.isNull(), F.col("text")).otherwise(
            F.array_join(remaining, "\n")
        ),
    )
    return (
        cleaned.filter(removed.isNull() | _has_token("text"))
        if drop_emptied
        else cleaned
    ).drop(col_name)


def find_duplicate_lines(docs: DataFrame, **options) -> DataFrame:
    """Return ``doc_id, line_no`` for lines with a Jaccard similarity of at least ``percent`` (default 80) to an earlier line.

    Lines are split on line feeds, numbered from 0 and ordered by ``doc_id``, then line number. An earlier line
    counts as a match even if it is itself a duplicate. Tokens are a line's distinct lowercased words, delimited by
    spaces, tabs and carriage returns. Blank lines, null texts and rows with a null id never match.

    Two options affect performance only. ``rarity_buckets`` caps the number of hash buckets used to count tokens.
    Tokens whose bucket count exceeds the baseline by ``hot_lines`` or more are salted across all tasks.
    """
    return _find_duplicate_lines(deduplicate_by_id(docs), **options)


def _find_duplicate_lines(
    docs: DataFrame,
    *,
    percent: int = 80,
    rarity_buckets: int = 1 << 20,
    hot_lines: int = 2048,
) -> DataFrame:
    if not 10 <= percent <= 100:
        raise ValueError(
            f"The similarity must be from 10 to 100 percent, not {percent}"
        )
    docs = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    jaccard = _JaccardFilters(percent)

    digests = _lines(docs).selectExpr(
        *_LINE_KEYS, "xxhash64(line) AS high", "xxhash64(1, line) AS low"
    )
    digests = store(digests, "line-digests")
    exact_dups = _collect_line_numbers(_find_exact_duplicate_lines(digests), "numbers")
    unique_lines = _lines(
        join_by_id(docs, exact_dups, "left"),
        lambda lines: _remaining_line_numbers(lines, F.col("numbers")),
    )

    # Use a power of two so that a token's bucket can be computed with a bitmask.
    buckets = 1 << (min(rarity_buckets, 32 * digests.count() + 1).bit_length() - 1)
    frequencies = _compute_frequency_levels(docs, buckets, hot_lines)
    prefixes = _build_prefix_index(
        unique_lines, frequencies.select("levels").scalar(), buckets, jaccard
    )
    entries = store(
        _filter_candidate_entries(
            prefixes, jaccard, frequencies.select("hot_level").first()[0]
        ),
        "prefix-entries",
    )
    candidate_docs = join_by_id(
        docs, _collect_line_numbers(entries, "numbers"), "inner"
    )
    texts = store(_lines(candidate_docs, lambda _: F.col("numbers")), "candidate-lines")

    duplicates = exact_dups.select("doc_id", F.explode("numbers").alias("line_no"))
    large_buckets = lookup_join(
        entries,
        entries.groupBy("token").count().filter(f"count > {_MAX_BUCKET_LEADERS}"),
        ["token"],
    )
    large_buckets = store(large_buckets, "crowded-entries")
    if large_buckets.isEmpty():
        return duplicates.union(_find_matching_lines(entries, entries, texts, jaccard))
    matched = _match_bucket_leaders(large_buckets, texts, jaccard)
    return duplicates.union(matched).union(
        _find_matching_lines(_exclude_lines(entries, matched), entries, texts, jaccard)
    )


@dataclass(frozen=True)
class _JaccardFilters:
    """Integer-only SQL expressions that apply a Jaccard threshold to prefix entries ``a`` and ``b``."""

    percent: int

    @property
    def prefix_length(self) -> str:
        return f"int(size - (size * {self.percent}L + 99) div 100 + 1 + size div {_TOKENS_PER_EXTRA})"

    @property
    def could_match(self) -> str:
        min_overlap = f"(((a.size + b.size) * {self.percent}L + {99 + self.percent}) div {100 + self.percent})"
        length_filter = f"a.size * 100L >= b.size * {self.percent}L AND b.size * 100L >= a.size * {self.percent}L"
        # Each token in the symmetric difference flips at most one bit.
        half_xor = "coalesce(a.half_bits ^ b.half_bits, 0)"
        hamming_distance = (
            f"bit_count({half_xor}) + bit_count(a.bits ^ b.bits ^ {half_xor})"
        )
        bitmap_filter = f"({hamming_distance}) * {100 + self.percent}L <= (a.size + b.size) * {100 - self.percent}L"
        extra_tokens = f"least(a.size, b.size) div {_TOKENS_PER_EXTRA}"
        positional_filter = f"least(a.size - a.position, b.size - b.position) + {extra_tokens} >= {min_overlap}"
        return f"{bitmap_filter} AND {length_filter} AND {positional_filter}"

    def holds(self, overlap: str, total_size: str) -> str:
        return f"{overlap} * {100 + self.percent}L >= {total_size} * {self.percent}L"


def _split_lines() -> Column:
    return F.split("text", "\n")


def _has_token(col_name: str) -> Column:
    return F.col(col_name).rlike(r"[^ \t\r\n]")


def _split_tokens(text: str) -> Column:
    """Split the SQL expression ``text`` into lowercase tokens. Adjacent delimiters produce an empty token.

    Splitting on a single literal character bypasses the regex engine, which is several times faster.
    """
    has_tab_or_cr = rf"contains({text}, '\t') OR contains({text}, '\r')"
    normalised = (
        rf"IF({has_tab_or_cr}, replace(replace({text}, '\t', ' '), '\r', ' '), {text})"
    )
    return F.split(F.lower(F.expr(normalised)), " ")


def _remaining_line_numbers(lines: Column, excluded: Column) -> Column:
    return F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), F.coalesce(excluded, F.array())
    )


def _lines(
    docs: DataFrame, selector: Callable[[Column], Column] | None = None
) -> DataFrame:
    """Return ``doc_id, line_no, line`` for non-blank lines. ``selector`` maps a text's lines to the line numbers to include."""

    def select_lines(lines: Column) -> Column:
        return F.transform(selector(lines), lambda i: F.struct(i, lines[i]))

    exploded = (
        F.inline(let(_split_lines(), select_lines))
        if selector
        else F.posexplode(_split_lines())
    )
    return docs.select("doc_id", exploded.alias("line_no", "line")).filter(
        _has_token("line")
    )


def _collect_line_numbers(lines: DataFrame, output_col: str) -> DataFrame:
    return store(
        lines.groupBy("doc_id").agg(F.collect_set("line_no").alias(output_col)),
        "line-numbers",
    )


def _find_exact_duplicate_lines(digests: DataFrame) -> DataFrame:
    groups = digests.groupBy("high", "low").agg(
        F.min(F.struct(*_LINE_KEYS)).alias("first"), F.count("*").alias("copies")
    )
    duplicate_groups = groups.filter("copies > 1").hint("shuffle_hash")
    return lookup_join(digests, duplicate_groups, ["high", "low"]).filter(
        F.struct(*_LINE_KEYS) != F.col("first")
    )


def _compute_frequency_levels(
    docs: DataFrame, buckets: int, hot_lines: int
) -> DataFrame:
    """Return one row with the corpus-wide frequency ``levels`` of the token hash buckets and the ``hot_level`` threshold.

    The join is exact under any consistent token order, so fixed-size counters can replace a full vocabulary.
    """
    words = docs.selectExpr(r"replace(text, '\n', ' ') AS text").select(
        F.explode(_split_tokens("text")).alias("word")
    )
    # Add empty buckets after the aggregation so that splitting and counting compile into one loop.
    observed_counts = (
        words.selectExpr(f"xxhash64(word) & {buckets - 1} AS id").groupBy("id").count()
    )
    counts = docs.sparkSession.range(buckets).join(
        observed_counts.hint("shuffle_hash"), "id", "left"
    )
    counts = counts.selectExpr("id", "coalesce(count, 0) + 1 AS count")
    level_template = f"least(127, int({_LEVELS_PER_DOUBLING} * log2({{}})))"
    levels = f"transform(sort_array(collect_list(id * 128 + {level_template.format('count')})), cell -> tinyint(cell % 128))"
    hot_level = level_template.format(f"{hot_lines} + 2 * avg(count)")
    return store(
        counts.selectExpr(f"{levels} AS levels", f"{hot_level} AS hot_level"), "rarity"
    )


def _build_prefix_index(
    lines: DataFrame, levels: Column, buckets: int, jaccard: _JaccardFilters
) -> DataFrame:
    """Return one entry per prefix token of each line. Tokens are encoded as a frequency level followed by 56 hash bits."""
    # Spark interprets lambdas, so keep them minimal. All but the first run on distinct words only.
    hashes = F.array_distinct(
        F.transform(_split_tokens("line"), lambda word: F.xxhash64(word))
    )
    hashed = lines.select(
        *_LINE_KEYS, F.array_remove(hashes, F.xxhash64(F.lit(""))).alias("hashes")
    )
    # After this single-row generator, Spark reads the levels inside the lambda instead of copying them into every row.
    hashed = hashed.selectExpr(*_LINE_KEYS, "explode(array(hashes)) AS hashes")

    parity_template = (
        "aggregate({}, 0L, (bits, hash) -> bits ^ shiftleft(1L, int(hash & 63)))"
    )
    half_bitmap = parity_template.format("filter(hashes, hash -> hash < 0)")
    token = f"coalesce(shiftleft(bigint(levels[hash & {buckets - 1}]), 56) | shiftrightunsigned(hash, 8), 0)"
    line_features = hashed.withColumn("levels", levels).selectExpr(
        *_LINE_KEYS,
        "size(hashes) AS size",
        f"{parity_template.format('hashes')} AS bits",
        f"IF(size(hashes) < {_WIDE_BITMAP_TOKENS}, NULL, {half_bitmap}) AS half_bits",
        f"sort_array(transform(hashes, hash -> {token})) AS tokens",
    )
    prefix = (
        f"posexplode(slice(tokens, 1, {jaccard.prefix_length})) AS (position, token)"
    )
    return line_features.selectExpr(*_LINE_KEYS, "size", "bits", "half_bits", prefix)


def _filter_candidate_entries(
    prefixes: DataFrame, jaccard: _JaccardFilters, hot_level: int
) -> DataFrame:
    """Keep the few entries that pass the filters against another line. The semi join stops at the first match.

    Entries for hot tokens are salted by line to avoid skew. Each one joins with itself and always passes.
    """
    # XOR the salt into the token's low bits, since a single join key is radix-sorted. A second XOR removes it.
    salt = f"IF(shiftright(token, 56) >= {hot_level}, shiftrightunsigned(xxhash64(doc_id, line_no), 8), 0)"
    salted = prefixes.withColumn("token", F.expr(f"token ^ {salt}"))
    is_candidate = (
        f"{jaccard.could_match} AND (a.doc_id != b.doc_id OR a.line_no != b.line_no)"
    )
    join_condition = F.expr(
        f"a.token = b.token AND (shiftright(a.token, 56) >= {hot_level} OR {is_candidate})"
    )
    candidates = salted.alias("a").join(
        salted.hint("merge").alias("b"), join_condition, "left_semi"
    )
    return candidates.withColumn("token", F.expr(f"token ^ {salt}"))


def _match_bucket_leaders(
    entries: DataFrame, texts: DataFrame, jaccard: _JaccardFilters
) -> DataFrame:
    """Return the lines that match a leader of one of their buckets, trying the earliest leader first."""
    texts = store(
        texts.join(
            broadcast_if_small(entries.select(*_LINE_KEYS)), _LINE_KEYS, "left_semi"
        ),
        "crowded-lines",
    )
    leaders = store(
        limit_rows_per_key(
            entries, ["token"], _LINE_KEYS, "place", _MAX_BUCKET_LEADERS
        ),
        "bucket-leaders",
    )
    first_matches = store(
        _find_matching_lines(entries, leaders.filter("place = 1"), texts, jaccard),
        "matched-lines",
    )
    other_matches = _find_matching_lines(
        _exclude_lines(entries, first_matches),
        leaders.filter("place > 1"),
        texts,
        jaccard,
    )
    return first_matches.union(store(other_matches, "matched-lines"))


def _exclude_lines(entries: DataFrame, lines: DataFrame) -> DataFrame:
    return entries.join(broadcast_if_small(lines), _LINE_KEYS, "left_anti")


def _find_matching_lines(
    later: DataFrame, earlier: DataFrame, texts: DataFrame, jaccard: _JaccardFilters
) -> DataFrame:
    """Return the lines with entries in ``later`` that match a preceding line with entries in ``earlier``."""
    is_earlier = (
        "(b.doc_id < a.doc_id OR b.doc_id = a.doc_id AND b.line_no < a.line_no)"
    )
    join_condition = F.expr(
        f"a.token = b.token AND {is_earlier} AND {jaccard.could_match}"
    )
    pairs = (
        later.alias("a")
        .join(earlier.alias("b"), join_condition)
        .selectExpr(
            "a.doc_id",
            "a.line_no",
            "b.doc_id AS other_id",
            "b.line_no AS other_no",
            "a.size + b.size AS sizes",
            f"least(a.size, b.size) div {_TOKENS_PER_EXTRA} AS extra",
        )
    )
    pairs = pairs.groupBy(*pairs.columns).count().filter("count > extra")
    pairs = lookup_join(
        pairs,
        texts.toDF("other_id", "other_no", "other_line"),
        ["other_id", "other_no"],
    ).join(texts, _LINE_KEYS)
    common_tokens = F.array_remove(
        F.array_intersect(_split_tokens("line"), _split_tokens("other_line")), ""
    )
    overlaps = pairs.withColumn("shared", F.size(common_tokens))
    return (
        overlaps.filter(jaccard.holds("shared", "sizes")).select(*_LINE_KEYS).distinct()
    )
