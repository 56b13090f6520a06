"""Column profiling of the raw input tables to identify safe join keys."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.logic import all_of
from linetally.functions.numbers import total
from linetally.sources.inline import from_rows
from linetally.sources.schemas import CORE_TABLES
from linetally.sources.tables import Tables


def table_column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's row count, null count, exact distinct count, top value frequency and ``is_key`` flag."""
    spark = next(iter(tables.values())).sparkSession
    qualified_names, value_counts = [], []
    for table_name, table in tables.items():
        value_counts.append(_value_counts(table, first_number=len(qualified_names)))
        qualified_names += [(table_name, column) for column in table.columns]
    frequency = F.col("count")
    is_null = F.col("is_null")
    column_stats = (
        reduce(DataFrame.unionByName, value_counts)
        .groupBy("number")
        .agg(
            F.sum(frequency).alias("n_rows"),
            total(F.when(is_null, frequency)).alias("n_null"),
            F.count_if(~is_null).alias("n_distinct"),
            F.max(F.when(~is_null, frequency)).alias("top_count"),
        )
    )
    indexed_columns = [(index, *name) for index, name in enumerate(qualified_names)]
    return (
        from_rows(
            spark, indexed_columns, "number int, table_name string, column_name string"
        )
        .join(column_stats, "number", "left")
        .drop("number")
        .fillna(0)
        .withColumn("is_key", F.col("n_distinct") == F.col("n_rows"))
    )


def _value_counts(table: DataFrame, first_number: int) -> DataFrame:
    """Compute value counts for all columns in one scan, unpivoting into one field per data type to preserve types."""
    fields = {
        dtype: f"slot_{index}"
        for index, dtype in enumerate(dict.fromkeys(dict(table.dtypes).values()))
    }
    structs = [
        F.struct(
            F.lit(column_index).alias("number"),
            *[
                (
                    table[column] if dtype == column_dtype else F.lit(None).cast(dtype)
                ).alias(field)
                for dtype, field in fields.items()
            ],
        )
        for column_index, (column, column_dtype) in enumerate(
            table.dtypes, start=first_number
        )
    ]
    counts = (
        table.select(F.inline(F.array(*structs)))
        .groupBy("number", *fields.values())
        .count()
    )
    return counts.select(
        "number", all_of(map(F.isnull, fields.values())).alias("is_null"), "count"
    )


def run_table_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the five core tables for nulls, distinct values and skew."""
    tables = Tables.in_folder(spark, data_dir)
    return table_column_profile({name: tables.read(name) for name in CORE_TABLES})
