"""Small test corpora and shared helpers. All texts are synthetic."""

import itertools
import random
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Sequence

import duckdb
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.sources.inline import from_rows
from tests.support import sort_rows

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = "row key node size count score text_a copies host verdict part ids digest _salt _block a.b".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "1234 ... !!",
    "one",
    "  Leading,   doubled and trailing  ",
    "ÀÉÎ İß Ünïcode no-break é 日本語のテキスト 😀😀",
    "nul\x00inside � ▁marker <s> \\ back\\slash",
    "x" * 70_000,
    "again and " * 20_000,
]


def random_text(
    rng: random.Random,
    n_words: int,
    syllables: Sequence[str] = tuple("bcdfghklmnprstvz"),
) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a three-partition DataFrame from ``(doc_id, text[, lang[, source]])`` rows and add colliding columns."""
    return with_colliding_columns(
        from_rows(
            spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
        ).repartition(3)
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    extra_columns = [F.lit("extra").alias(name) for name in COLLIDING_COLUMNS]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit("k"), F.lit(1)).alias("tags")
    )


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it has emitted its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError("the executor is lost")

    return df.mapInArrow(yield_then_fail, df.schema)


def edge_case_documents(first_id: int = 9000) -> list[tuple]:
    """Return a row per edge-case text, followed by a duplicate row, a duplicate ID and a null ID."""
    duplicate_row = (first_id - 1, "the very same row comes twice over")
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        duplicate_row,
        duplicate_row,
        (first_id - 1, "another text"),
        (None, "no id at all"),
    ]


def shingles(text: str | None) -> Counter:
    words = split_words((text or "").lower())
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def similarity(a: Counter, b: Counter) -> float:
    overlap = sum(min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys())
    return overlap / (a.total() + b.total() - overlap)


def brute_force_duplicate_classes(rows: Sequence[tuple]) -> list[tuple]:
    """Return the ID, duplicate class ID and class size of each ``(doc_id, text)`` row by comparing all pairs."""
    shingle_counts = [shingles(text) for _, text in rows]
    classes = [{n} for n in range(len(rows))]
    for a, b in itertools.combinations(range(len(rows)), 2):
        if (
            classes[a] is not classes[b]
            and similarity(shingle_counts[a], shingle_counts[b]) >= 0.8
        ):
            classes[a] |= classes[b]
            for member in classes[a]:
                classes[member] = classes[a]
    class_ids = [
        min((rows[n][0] for n in members if rows[n][0] is not None), default=None)
        for members in classes
    ]
    return sort_rows(
        (row[0], class_id, len(members))
        for row, class_id, members in zip(rows, class_ids, classes)
    )


def query_duckdb(sql: str, **tables: DataFrame) -> list[tuple]:
    """Run SQL over the given tables in DuckDB, with a Spark-compatible ``crc32``, and return the rows."""
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return connection.sql(sql).fetchall()


def executed_plan(df: DataFrame) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()
