"""Export each client's billing statement as JSON documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linetally.functions.money import TOTAL_TYPE, sum_amounts
from linetally.functions.numbers import integer_divide
from linetally.functions.text import safe_folder_name
from linetally.operators.joins import lookup_join
from linetally.operators.ordered import (
    group_sum,
    range_partition_groups,
    group_row_number,
)
from linetally.plans.billing.pricing import price_invoices
from linetally.plans.rollups import drop_null_client_ids
from linetally.sources.scratch import output_folder
from linetally.sources.tables import Tables

LINES_PER_PAGE = 100
NO_COUNTRY = "no_country"

PAGE_SCHEMA = (
    "id_cliente bigint, page_no int, nombre string, pais string, n_lines int, page_total decimal(27,2), "
    "statement_total decimal(27,2), lines array<struct<id_oferta: bigint, amount_due: decimal(17,2)>>"
)


def paginate_statements(
    invoices: DataFrame, clients: DataFrame, lines_per_page: int = LINES_PER_PAGE
) -> DataFrame:
    """Paginate each registered client's priced invoices in descending order of amount due.

    Line numbering is distributed across tasks, so no group collects more than one page, even for a wholesale account.
    """
    lines = drop_null_client_ids(invoices).select(
        "id_cliente", "id_oferta", "amount_due"
    )
    numbered = range_partition_groups(
        lines, ["id_cliente"], [F.desc("amount_due"), "id_oferta"]
    ).with_columns(line_no=group_row_number(), statement_total=group_sum("amount_due"))
    page_no = (integer_divide(F.col("line_no") - 1, lines_per_page) + 1).cast("int")
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("line_no", "id_oferta", "amount_due"))
    )
    pages = numbered.rows.groupBy("id_cliente", page_no.alias("page_no")).agg(
        F.count("*").cast("int").alias("n_lines"),
        sum_amounts("amount_due").alias("page_total"),
        F.max("statement_total").cast(TOTAL_TYPE).alias("statement_total"),
        F.transform(sorted_lines, lambda line: line.dropFields("line_no")).alias(
            "lines"
        ),
    )
    enriched_pages = lookup_join(
        pages, clients.select("id_cliente", "nombre", "pais"), ["id_cliente"]
    )
    return enriched_pages.select(*StructType.fromDDL(PAGE_SCHEMA).names)


def export_statements(pages: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``output_dir/statements`` with one JSON line per page, partitioned by country, and read it back.

    ``pais`` is kept in each document because partition directory names cannot represent arbitrary strings.
    """
    path = f"{output_dir}/statements"
    output_df = pages.withColumn("country", safe_folder_name(F.col("pais"), NO_COUNTRY))
    writer = output_df.write.partitionBy("country").option(
        "partitionOverwriteMode", "static"
    )
    writer.json(path, mode="overwrite", encoding="UTF-8", ignoreNullFields=False)
    reader = pages.sparkSession.read.schema(PAGE_SCHEMA)
    return reader.json(path, mode="FAILFAST", recursiveFileLookup=True)


def run_client_statement_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every client's final statement as pages partitioned by country, and return a summary row per page."""
    tables = Tables.in_folder(spark, data_dir)
    pages = paginate_statements(
        price_invoices(tables.current, tables.previous, tables.offers), tables.clients
    )
    return export_statements(
        pages, output_folder(spark, output_dir, "statements")
    ).drop("lines")
