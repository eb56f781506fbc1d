"""Near-duplicate document clustering using MinHash LSH, odd sketches and exact verification.

Documents that match on a whole band of MinHash samples are candidates. Each document's samples are also hashed
into a 64-byte parity bitmap. Equal samples cancel when two bitmaps are XORed, so the Hamming distance estimates
similarity, most accurately when it is high (Mitzenmacher, Pagh and Pham, "Efficient estimation for high
similarities using odd sketches", 2014). Only candidates that pass this filter are verified on their text.

Bucket sizes are not capped, and near-duplicate clusters are not expanded into all pairs. Identical shingle sets are
deduplicated first. Each document is then compared with one of its buckets' centres, and after that only with
documents in the same bucket that were not assigned to the same centre. A document just below the threshold for a
large cluster would pass any sampling-based filter against all its members. These comparisons therefore also use an
odd sketch of the full shingle set, whose Hamming distance is a lower bound on the number of differing shingles.
"""

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.blocks import (
    apply_in_blocks,
    hash_strings,
    to_list_array,
    split_words,
    to_struct_array,
    sanitize_text,
)
from eventlens.llm.frames import join_by_id, deduplicate_by_id, store
from eventlens.llm.ragged import Ragged, lengths_to_offsets
from eventlens.operators.graph import label_components
from eventlens.operators.joins import lookup_join

SKETCH_BITS = 512
_SKETCH_COLUMNS = [f"sketch{word}" for word in range(SKETCH_BITS // 64)]
_SIGNATURE_SCHEMA = (
    "n_shingles BIGINT, digest BINARY, buckets ARRAY<BIGINT>, full_sketch ARRAY<BIGINT>, "
    + ", ".join(f"{col_name} BIGINT" for col_name in _SKETCH_COLUMNS)
)
# Hamming distance between the full sketches of ``a`` and ``b``. A sketch twice the other's size is XOR-folded in half.
_FULL_SKETCH_DISTANCE_SQL = """aggregate(
    sequence(0, least(size(a.full_sketch), size(b.full_sketch)) - 1), 0L, (total, i) -> total + bit_count(
        a.full_sketch[i] ^ b.full_sketch[i]
        ^ coalesce(get(a.full_sketch, i + size(b.full_sketch)), get(b.full_sketch, i + size(a.full_sketch)), 0)))"""
# Hash shingles in chunks small enough to stay in the CPU cache across all MinHash samples.
_SHINGLES_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.

    Each LSH band has ``band_samples`` MinHash samples. The number of bands is chosen so that the false negative
    probability is at most ``miss_chance`` for a pair exactly at the threshold. It is far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    band_samples: int = 6
    miss_chance: float = 1e-6

    def __post_init__(self):
        if (
            min(self.shingle_words, self.band_samples) < 1
            or not 50 <= self.percent < 100
        ):
            raise ValueError(
                f"Sizes must be positive and the similarity from 50 to 99 percent, not {self}"
            )

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_chance)
            / math.log1p(-((self.percent / 100) ** self.band_samples))
        )

    @property
    def samples(self) -> int:
        return self.bands * self.band_samples

    def sketch_distance(self, deviations: float = 0) -> float:
        """Return the expected sketch Hamming distance at the threshold, plus ``deviations`` standard deviations."""
        mismatch_rate = 1 - self.percent / 100
        load_factor = 2 * self.samples * mismatch_rate / SKETCH_BITS
        parity_bias = math.exp(-2 * load_factor)
        sampling_variance = (
            4 * parity_bias**2 * self.samples * mismatch_rate * (1 - mismatch_rate)
        )
        collision_variance = (
            SKETCH_BITS / 4 * (1 - parity_bias**2 * (1 + 4 * load_factor))
        )
        return SKETCH_BITS / 2 * (1 - parity_bias) + deviations * math.sqrt(
            sampling_variance + collision_variance
        )


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` per document. A component's minimum id labels it and is kept.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle size forms one
    shingle. Null or blank texts have no shingles and never match. Rows with a null id never match and are kept.
    Rows are deduplicated by id, keeping the one whose text sorts last.
    """
    return _assign_duplicate_groups(
        deduplicate_by_id(docs.select("doc_id", "text")), similarity
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that ``find_near_duplicate_groups`` marks as kept, preserving all columns."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = (
        _assign_duplicate_groups(docs.select("doc_id", "text"), similarity)
        .filter("NOT kept")
        .select("doc_id")
    )
    return join_by_id(docs, store(duplicate_ids, "near-copies"), "left_anti")


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    signature = apply_in_blocks(
        docs,
        lambda texts: signatures(texts, similarity),
        _SIGNATURE_SCHEMA,
        sanitize_text(),
    )
    doc_signatures = store(
        docs.select("doc_id", signature.alias("signature")).select(
            "doc_id", "signature.*"
        ),
        "signatures",
    )

    eligible = doc_signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
    duplicate_groups = (
        eligible.groupBy("digest")
        .agg(F.min("doc_id").alias("b"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    exact_edges = lookup_join(
        eligible.selectExpr("doc_id AS a", "digest"), duplicate_groups, ["digest"]
    ).filter("a != b")
    exact_edges = store(exact_edges.select("a", "b"), "equal-sets")
    distinct = join_by_id(
        eligible.drop("digest"), exact_edges.selectExpr("a AS doc_id"), "left_anti"
    )

    labels = store(
        label_components(
            exact_edges.union(_build_similarity_edges(distinct, docs, similarity))
        ),
        "components",
    )
    min_ids = labels.groupBy("label").agg(F.min("node").alias("least_id"))
    components = lookup_join(labels, min_ids, ["label"]).selectExpr(
        "node AS doc_id", "least_id"
    )
    assignments = lookup_join(
        doc_signatures.select("doc_id", "n_shingles"), components, ["doc_id"], "left"
    )
    assignments = assignments.selectExpr(
        "doc_id", "n_shingles", "coalesce(least_id, doc_id) AS component_id"
    )
    return assignments.withColumn("kept", F.expr("doc_id <=> component_id"))


def _build_similarity_edges(
    doc_signatures: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return a subset of the verified edges ``a, b`` that yields the same connected components as the full set."""
    postings = doc_signatures.select("doc_id", F.explode("buckets").alias("bucket"))
    bucket_sizes = postings.groupBy("bucket").count().filter("count > 1")
    postings = store(lookup_join(postings, bucket_sizes, ["bucket"]), "shared-buckets")

    # ``reach`` counts a document's bucket collisions. The original that others were copied from has the most.
    collision_counts = postings.groupBy("doc_id").agg(
        F.sum(F.col("count") - 1).alias("reach")
    )
    candidates = store(doc_signatures.join(collision_counts, "doc_id"), "candidates")
    texts = join_by_id(docs, candidates.select("doc_id"), "left_semi").select(
        "doc_id", sanitize_text().alias("text")
    )
    texts = store(texts, "candidate-texts")

    entries = postings.drop("count").join(
        candidates.drop("buckets", "full_sketch"), "doc_id"
    )
    centres = entries.groupBy("bucket").agg(
        F.max(F.struct("reach", "doc_id", "n_shingles", *_SKETCH_COLUMNS)).alias("b")
    )
    entries = store(lookup_join(entries, centres, ["bucket"]), "bucket-entries")

    distance = " + ".join(
        f"bit_count(a.{col_name} ^ b.{col_name})" for col_name in _SKETCH_COLUMNS
    )
    prefilter = (
        f"100 * least(a.n_shingles, b.n_shingles) >= {similarity.percent} * greatest(a.n_shingles, b.n_shingles)"
        f" AND {distance} <= {math.ceil(similarity.sketch_distance(deviations=5))}"
    )
    centre_priority = f"struct(-greatest({distance}, {round(similarity.sketch_distance())}), b.reach, b.doc_id)"
    centres_by_doc = (
        entries.alias("a")
        .filter(f"a.doc_id != b.doc_id AND {prefilter}")
        .groupBy(F.col("doc_id").alias("a"))
    )
    centre_edges = _verify_candidate_pairs(
        centres_by_doc.agg(F.expr(f"max({centre_priority}).doc_id AS b")),
        texts,
        similarity,
    )

    clusters = candidates.join(centre_edges.toDF("doc_id", "star"), "doc_id", "left")
    clusters = clusters.withColumn("star", F.coalesce("star", "doc_id"))
    clustered_entries = entries.selectExpr(
        "bucket", "doc_id", "b.doc_id AS centre"
    ).join(clusters, "doc_id")
    max_distance = f"(a.n_shingles + b.n_shingles) * {100 - similarity.percent} div {100 + similarity.percent}"
    could_match = f"{prefilter} AND {_FULL_SKETCH_DISTANCE_SQL} <= {max_distance}"
    # Documents assigned to the bucket's centre are already connected, so one side of the join can exclude them.
    is_cross_cluster = "(a.star < b.star OR b.star = b.centre)"
    is_min_shared_bucket = "a.bucket = array_min(array_intersect(a.buckets, b.buckets))"
    join_condition = F.expr(
        f"a.bucket = b.bucket AND IF({is_cross_cluster} AND {could_match}, {is_min_shared_bucket}, false)"
    )
    pairs = (
        clustered_entries.filter("star != centre")
        .alias("a")
        .join(clustered_entries.alias("b"), join_condition)
    )
    pairs = pairs.selectExpr("a.doc_id AS a", "b.doc_id AS b")
    return centre_edges.union(_verify_candidate_pairs(pairs, texts, similarity))


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs ``a, b`` whose exact Jaccard similarity, computed on unhashed shingles, meets the threshold."""

    def meets_threshold(left: pa.Array, right: pa.Array) -> pa.Array:
        get_shingles = lru_cache(maxsize=4)(
            lambda text: _build_shingle_set(text, similarity.shingle_words)
        )
        results = []
        for doc_a, doc_b in zip(left, right):
            doc_a = get_shingles(doc_a.as_py())
            doc_b = get_shingles(doc_b.as_py())
            overlap = len(doc_a & doc_b)
            results.append(
                100 * overlap
                >= similarity.percent * (len(doc_a) + len(doc_b) - overlap)
            )
        return pa.array(results, pa.bool_())

    for side in ("b", "a"):
        pairs = lookup_join(
            pairs,
            texts.selectExpr(f"doc_id AS {side}", f"binary(text) AS text_{side}"),
            [side],
        )
    return store(
        pairs.filter(
            F.arrow_udf(meets_threshold, "BOOLEAN")("text_a", "text_b")
        ).select("a", "b"),
        "links",
    )


def _build_shingle_set(text: bytes, shingle_size: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(zip(*(words[start:] for start in range(min(shingle_size, len(words))))))


def signatures(texts: pa.Array, similarity: SimilarityConfig) -> pa.StructArray:
    """Compute each text's shingle count, shingle set digest, LSH bucket per band and odd sketches."""
    words, vocabulary = split_words(pc.ascii_lower(texts))
    shingles = (
        words.looked_up(hash_strings(vocabulary))
        .ngrams(similarity.shingle_words)
        .distinct()
    )
    minhashes = (
        _compute_minhashes(shingles, similarity.samples)
        | np.arange(1, similarity.samples + 1, dtype=np.uint64) << 32
    )

    def hash_bands(width: int) -> np.ndarray:
        return (
            Ragged(minhashes.ravel(), np.arange(0, minhashes.size + 1, width))
            .ngrams(width)
            .values.view(np.int64)
        )

    bit_indices = (
        hash_bands(1).reshape(minhashes.shape) >> 32
    ) % SKETCH_BITS + np.arange(len(texts))[:, None] * SKETCH_BITS
    sketches = _build_parity_bitmap(
        bit_indices.ravel(), len(texts) * SKETCH_BITS
    ).reshape(len(texts), len(_SKETCH_COLUMNS))
    return to_struct_array(
        n_shingles=shingles.lengths,
        digest=pa.array(map(xxhash.xxh3_128_digest, shingles), pa.binary()),
        buckets=to_list_array(
            Ragged(
                hash_bands(similarity.band_samples),
                np.arange(len(texts) + 1) * similarity.bands,
            )
        ),
        full_sketch=to_list_array(_build_full_sketches(shingles)),
        **dict(zip(_SKETCH_COLUMNS, np.ascontiguousarray(sketches.T))),
    )


def _build_full_sketches(shingles: Ragged) -> Ragged:
    """Build an odd sketch of each row's shingles. Sizes are powers of two: 2 to 4 bits per shingle, at least 1024 bits."""
    sizes = 1 << np.ceil(np.log2(np.maximum(2 * shingles.lengths, 1024))).astype(
        np.int64
    )
    offsets = lengths_to_offsets(sizes)
    rows = shingles.rows
    bit_indices = offsets[rows] + (shingles.values.view(np.int64) & sizes[rows] - 1)
    return Ragged(_build_parity_bitmap(bit_indices, offsets[-1]), offsets // 64)


def _build_parity_bitmap(bit_indices: np.ndarray, n_bits: int) -> np.ndarray:
    """Return a bitmap, packed into 64-bit words, of the indices that occur an odd number of times in ``bit_indices``."""
    return np.packbits(np.bincount(bit_indices, minlength=n_bits) & 1).view(np.int64)


def _compute_minhashes(shingles: Ragged, n_samples: int) -> np.ndarray:
    """Compute each row's MinHash signature using ``n_samples`` permutations of the 32-bit integers."""
    factors, shifts = np.random.default_rng(0).integers(
        1 << 32, size=(2, n_samples), dtype=np.uint32
    )
    values = (shingles.values >> np.uint64(32)).astype(np.uint32)
    rows = shingles.rows
    minhashes = np.full((len(shingles), n_samples), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(values), _SHINGLES_PER_CHUNK):
        chunk, chunk_rows = (
            values[start : start + _SHINGLES_PER_CHUNK],
            rows[start : start + _SHINGLES_PER_CHUNK],
        )
        row_starts = np.flatnonzero(np.diff(chunk_rows, prepend=-1))
        chunk_mins = [
            np.minimum.reduceat(chunk * factor + shift, row_starts)
            for factor, shift in zip(factors | 1, shifts)
        ]
        minhashes[chunk_rows[row_starts]] = np.minimum(
            minhashes[chunk_rows[row_starts]], np.transpose(chunk_mins)
        )
    return minhashes
