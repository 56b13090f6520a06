"""Corpus table reader and column expressions shared by several operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def word_count(text: Column | str) -> Column:
    """Return the number of words as a bigint, or 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(WORD_PATTERN)).cast("bigint")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def row_key() -> Column:
    """Build a key that identifies a document even when ``doc_id`` is null or duplicated.

    Only rows that are equal in every column share a key. Keys sort by ``doc_id``, nulls last.
    """
    content_hash = F.xxhash64(
        "text", F.isnull("text"), F.to_json(F.struct("*").dropFields("text"))
    )
    return F.struct(
        F.isnull("doc_id").alias("anonymous"), "doc_id", content_hash.alias("content")
    )


def with_matching_key(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Apply :func:`pack_other_columns`, adding a join ``key`` of exactly its type in the stored ``decisions`` table.

    All fields of a stored struct are nullable. Joining it to a struct with non-nullable fields requires a
    cast, after which Spark no longer recognizes that the documents are already partitioned by the key.
    """
    return pack_other_columns(
        docs, key=row_key().cast(decisions.schema["key"].dataType)
    )


def pack_other_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Select the given columns and nest all input columns in a ``row`` struct to avoid name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in columns.items()],
    )
