"""A streaming leaderboard of single-contract clients, ranked by value score."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators.ranking import top_overall
from linetally.plans.clients.value import single_contract_clients, value_scores
from linetally.plans.rollups import TOTALS, drop_null_client_ids
from linetally.sources.schemas import USAGE
from linetally.sources.scratch import output_folder
from linetally.sources.tables import Tables, stream_table
from linetally.sources.versioned import KeyedTable, SnapshotTable
from linetally.streaming.job import StreamJob


class ValueLeaderboard(StreamJob):
    """Publishes the top ``size`` scores to ``leaderboard`` after each batch, breaking ties by lowest client id.

    Single-contract clients are stored once in ``members``, and ``totals`` covers only those clients. Each
    batch writes only the totals it changes. A new maximum rescales every score, so the batch then scans
    all member totals. The scan needs no shuffle as long as the recent changes can be broadcast.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, invoices: DataFrame, size: int = 100
    ):
        super().__init__(spark, output_dir)
        self._invoices, self._size = invoices, size
        self.members = SnapshotTable(
            spark, f"{output_dir}/members", "id_cliente bigint"
        )
        totals_ddl = ", ".join(f"{name} bigint" for name in TOTALS.values())
        self.totals = KeyedTable(
            spark,
            f"{output_dir}/totals",
            f"id_cliente bigint, {totals_ddl}",
            ["id_cliente"],
        )
        schema = "place int, id_cliente bigint, score decimal(17,3)"
        self.leaderboard = SnapshotTable(spark, f"{output_dir}/leaderboard", schema)

    def transform(self, usage: DataFrame) -> DataFrame:
        return drop_null_client_ids(usage).select("id_cliente", *TOTALS)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            self.members.publish(single_contract_clients(self._invoices), batch_id)
        deltas_df = batch_df.groupBy("id_cliente").agg(
            *[F.sum(measure).alias(name) for measure, name in TOTALS.items()]
        )
        self.totals.add(deltas_df.join(self.members.read(), "id_cliente"), batch_id)
        scored_clients_df = value_scores(
            self.totals.read(before=batch_id + 1), decimals=3
        )
        scores_df = scored_clients_df.select(
            "id_cliente", F.col("coeficiente_cliente").alias("score")
        )
        top_scores_df = top_overall(
            scores_df, [F.desc("score"), "id_cliente"], self._size
        )
        self.leaderboard.publish(top_scores_df.dropna(subset="score"), batch_id)

    def result(self) -> DataFrame:
        return self.leaderboard.read()


def run_stream_value_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the top 100 client scores from the available usage records."""
    invoices = Tables.in_folder(spark, data_dir).current
    job = ValueLeaderboard(
        spark, output_folder(spark, output_dir, "leaderboard"), invoices
    )
    return job.catch_up(stream_table(spark, data_dir, USAGE))
