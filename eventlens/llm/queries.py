"""Queries that run each corpus operator on its full input table, given a Spark session and a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.bpe import ID_BYTES, encode_and_decode
from eventlens.llm.exact_dedup import find_exact_duplicate_groups
from eventlens.llm.language import identify_languages, train_language_model
from eventlens.llm.licenses import scan_licenses
from eventlens.llm.line_dedup import deduplicate_lines
from eventlens.llm.near_dedup import SimilarityConfig, find_near_duplicate_groups
from eventlens.llm.neighbours import find_nearest_neighbours
from eventlens.llm.quality import train_quality_model, score_quality
from eventlens.llm.stages import (
    pack_documents,
    replace_personal_data,
    get_tokenizer_path,
)

# Hold out a quarter of the documents from all model training, for measuring accuracy.
HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 4 = 2"
QUALITY_THRESHOLD = 0.7
# Phrases that explicitly name the four most common licences. Their positions are reported separately.
BASE_PHRASES = ("gnu general public license", "apache license", "cc by", "mit license")


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on labels outside the holdout set."""
    docs = read_table(spark, data_dir)
    labels_df = (
        read_table(spark, data_dir, "labels")
        .filter(f"NOT {HOLDOUT_PREDICATE}")
        .selectExpr("doc_id", "quality AS label")
    )
    return score_quality(docs, train_quality_model(docs, labels_df)).selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "score",
        f"int(score >= {QUALITY_THRESHOLD}D) AS predicted",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case, and which document is retained."""
    groups_df = find_exact_duplicate_groups(read_table(spark, data_dir))
    return groups_df.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on documents outside the holdout set."""
    docs = read_table(spark, data_dir)
    predictions_df = identify_languages(
        docs, train_language_model(docs.filter(f"NOT {HOLDOUT_PREDICATE}"))
    )
    return predictions_df.selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "lang_pred",
        "score",
        "bits_per_byte",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return pack_documents(spark, read_table(spark, data_dir), data_dir)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text without exact or near duplicates of earlier lines, and the number of characters removed."""
    docs = read_table(spark, data_dir).selectExpr(
        "doc_id", "text", "length(text) AS chars_before"
    )
    deduplicated_df = deduplicate_lines(docs)
    return deduplicated_df.selectExpr(
        "doc_id", "text", "bigint(chars_before - length(text)) AS chars_removed"
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII pseudonymised, and whether the text changed."""
    docs = read_table(spark, data_dir).selectExpr("doc_id", "text", "text AS original")
    return replace_personal_data(spark, docs, data_dir).selectExpr(
        "doc_id", "text", "NOT text <=> original AS changed"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return encode_and_decode(
        read_table(spark, data_dir), get_tokenizer_path()
    ).selectExpr(
        "doc_id",
        f"octet_length(ids) div {ID_BYTES} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences each document mentions and a score for how much they restrict reuse."""
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*BASE_PHRASES)
    )
    return (
        scan_licenses(read_table(spark, data_dir))
        .withColumn("base", base_notices)
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(base)) AS n_base",
            "array_min(base.word) AS first_word",
            "array_max(base.word) AS last_word",
            "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
            "array_join(labels, ',') AS labels",
            "score",
        )
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for each embedding whose id is a multiple of 20."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 20 = 0"), k=20
    )
