"""Corpus pipeline stages that wrap the operators with production settings.

Each stage takes ``(spark, docs, data_dir)``. All except the two packing stages preserve the columns of ``docs``,
regardless of their names. Empty input produces empty output.
"""

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.bpe import encode_texts
from eventlens.llm.language import filter_by_language, train_language_model
from eventlens.llm.line_dedup import deduplicate_lines
from eventlens.llm.near_dedup import drop_near_duplicates
from eventlens.llm.packing import split_into_pieces, assemble_sequences, pack_pieces
from eventlens.llm.pseudonyms import pseudonymise

# Spark config entry for the pseudonymisation key. Spark redacts entries whose names contain "secret".
PSEUDONYM_SECRET_CONF_KEY = "spark.eventlens.pseudonymSecret"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1

_log = logging.getLogger(__name__)


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the corpus tokenizer's path. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a language identifier on the ``lang`` labels and drop documents it cannot confidently classify.

    Null texts and texts with no letters are dropped. A null ``lang`` or id does not cause a row to be dropped, and
    duplicate rows get the same result.
    """
    return filter_by_language(docs, train_language_model(docs))


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, and drop documents left empty as a result.

    Texts that were already null or blank are kept, as are rows with a null id. Other rows are deduplicated by id.
    """
    deduplicated_df = deduplicate_lines(docs, drop_emptied=True)
    return (
        deduplicated_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduplicated_df
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group (five-word shingles, 0.8 similarity).

    Null and blank texts are kept, as are rows with a null id. Rows that share an id are deduplicated.
    """
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with same-length pseudonyms, using the key in the session config. No rows are dropped."""
    key = spark.conf.get(PSEUDONYM_SECRET_CONF_KEY, None)
    if not key:
        _log.warning(
            "%s is not set, so a public trial key is used: anyone can undo the pseudonyms",
            PSEUDONYM_SECRET_CONF_KEY,
        )
    return pseudonymise(docs, key or "public trial key")


def pack_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return the packing plan: one row per document piece, with its sequence, offset and token id checksum.

    All rows are packed, including duplicates and rows with a null id. Null or blank text yields only the end token.
    """
    return pack_pieces(
        _tokenize_and_split(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
        capacity=SEQUENCE_TOKENS,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack like ``pack_documents`` and assemble the tokens into ``sequence_id, ids, doc_ids, offsets`` per sequence."""
    return assemble_sequences(
        pack_pieces(_tokenize_and_split(docs), capacity=SEQUENCE_TOKENS)
    )


def _tokenize_and_split(docs: DataFrame) -> DataFrame:
    return split_into_pieces(
        encode_texts(docs, get_tokenizer_path()),
        capacity=SEQUENCE_TOKENS,
        end_id=END_OF_DOCUMENT_ID,
    )
