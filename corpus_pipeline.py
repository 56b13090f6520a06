"""Pipeline that turns raw documents into a tokenized training mix using the :mod:`linetally.llm` operators.

Each stage takes the Spark session, the previous stage's output and the input directory.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.corpus import null_to_empty, read_table
from linetally.llm.language import fit_language_model, filter_by_language
from linetally.llm.mixing import mix_sources
from linetally.llm.near_duplicates import drop_near_duplicates
from linetally.llm.pieces import encode, read_model
from linetally.session import build_session
from linetally.sources.scratch import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop documents it cannot classify confidently."""
    return filter_by_language(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Repeated documents keep their ``doc_id``."""
    return mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id, lang, source, ids, n_tokens`` per row, plus a ``lossless`` flag for an exact round trip."""
    metadata_cols = ["doc_id", "lang", "source"]
    hashed = docs.select(
        *metadata_cols, "text", F.xxhash64(null_to_empty("text")).alias("digest")
    )
    encoded = encode(hashed, read_model(), [*metadata_cols, "digest"], round_trip=True)
    lossless = F.xxhash64("decoded") == F.col("digest")
    return encoded.select(
        *metadata_cols,
        "ids",
        F.size("ids").cast("bigint").alias("n_tokens"),
        lossless.alias("lossless")
    )


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", deduplicate),
    ("source_mix", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``. Each result is written to the shared folder and reread."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and encode a corpus."
    )
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the token ids"
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine with so many cores",
    )
    arguments = parser.parse_args()
    run(build_session(arguments.local), arguments.data).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
