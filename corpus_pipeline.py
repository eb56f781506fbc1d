"""Build packed training sequences from raw documents: language ID, deduplication, PII pseudonymisation and packing."""

import argparse

from pyspark.sql import DataFrame, SparkSession

from eventlens.llm import stages
from eventlens.llm.queries import read_table
from eventlens.session import build_session, scratch_path, temporary_scratch

STAGES = [
    ("language_id", stages.keep_identified),
    ("line_dedup", stages.drop_repeated_lines),
    ("near_dedup", stages.drop_near_copies),
    ("pii", stages.replace_personal_data),
    ("packing", stages.pack_documents),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    *,
    sequences: bool = False,
) -> DataFrame:
    """Run the pipeline stages on the documents in ``sf_dir`` and return the packing plan.

    Each stage writes Parquet to its own subdirectory of ``output`` (by default in the shared scratch directory),
    which the next stage reads. The plan references the documents in ``pii``. With ``sequences``, the last stage
    instead produces the token sequences, ready for a training data loader.
    """
    docs = read_table(spark, sf_dir)
    output = output or scratch_path(spark, "pipeline")
    selected_stages = (
        [*STAGES[:-1], ("sequences", stages.pack_sequences)] if sequences else STAGES
    )
    for name, stage in selected_stages:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="a new folder, which gets one subfolder per stage",
    )
    parser.add_argument(
        "--sequences",
        action="store_true",
        help="write the token sequences instead of their plan",
    )
    arguments = parser.parse_args()
    with temporary_scratch():
        run(
            build_session(),
            arguments.data,
            arguments.output,
            sequences=arguments.sequences,
        )
