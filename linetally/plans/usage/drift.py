"""Drift detection for metering faults: compare each day's usage distribution with the one a week earlier."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions.dates import filter_valid_dates
from linetally.functions.numbers import total
from linetally.operators.joins import lookup_join
from linetally.operators.ordered import group_sum, range_partition_groups, running_sum
from linetally.session import shuffle_partitions
from linetally.sources.schemas import MEASURES, LOCATION_COLUMNS
from linetally.sources.scratch import materialize
from linetally.sources.tables import Tables

# Number of consecutive values per block. Bounds the size of a window partition without affecting results.
BLOCK_WIDTH = 1024

# Locations and measures are encoded as integers for the shuffle and decoded in the output.
_SAMPLE_KEYS = ["place_no", "fecha", "measure_no"]
_BLOCK_KEYS = [*_SAMPLE_KEYS, "block"]
_NO_PLACE = -1


def usage_feed_drift(
    usage: DataFrame,
    clients: DataFrame,
    lag_days: int = 7,
    critical_value: float = 1.95,
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov ``distance`` from ``lag_days`` earlier per location, date and measure.

    ``drifted`` is true if the distance exceeds ``critical_value * sqrt(1/n + 1/m)``; the default corresponds
    to a significance level of 0.001. Both columns are null if either day has no values. Only dates present
    in the feed are reported, but a location that stops sending records still gets rows. Null and
    unregistered client IDs have a null location.
    """
    locations, client_locations = _index_places(clients)
    usage_with_location = lookup_join(
        filter_valid_dates(usage), client_locations, ["id_cliente"], "left"
    ).fillna({"place_no": _NO_PLACE})
    unpivoted = usage_with_location.select(
        "place_no",
        "fecha",
        F.posexplode(F.array(*MEASURES)).alias("measure_no", "value"),
    )
    histogram = materialize(unpivoted.groupBy(*_SAMPLE_KEYS, "value").count())

    is_null = F.isnull("value")
    ks_stats = (
        _cumulative_counts(histogram, lag_days)
        .groupBy(*_SAMPLE_KEYS)
        .agg(
            total(F.when(~is_null, F.col("count"))).alias("n_values"),
            total(F.when(is_null, F.col("count"))).alias("n_null"),
            total(F.when(~is_null, F.col("baseline"))).alias("baseline_values"),
            total(F.when(is_null, F.col("baseline"))).alias("baseline_null"),
            F.max(
                F.abs(
                    F.try_divide("so_far", "n") - F.try_divide("baseline_so_far", "m")
                )
            ).alias("distance"),
        )
    )
    sample_size_factor = F.sqrt(
        F.try_divide(F.lit(1), "n_values") + F.try_divide(F.lit(1), "baseline_values")
    )
    return ks_stats.join(locations, "place_no", "left").select(
        "place.*",
        "fecha",
        F.lit(list(MEASURES))[F.col("measure_no")].alias("measure"),
        *ks_stats.drop(*_SAMPLE_KEYS).columns,
        (F.col("distance") > critical_value * sample_size_factor).alias("drifted"),
    )


def _index_places(clients: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assign each location a surrogate key, ``place_no``, and return the location and client lookup tables."""
    client_locations = clients.select(
        "id_cliente", F.struct(*LOCATION_COLUMNS).alias("place")
    )
    is_unknown = F.coalesce(*[f"place.{name}" for name in LOCATION_COLUMNS]).isNull()
    location_id = F.when(is_unknown, _NO_PLACE).otherwise(
        F.monotonically_increasing_id()
    )
    locations = materialize(
        client_locations.select("place").distinct().withColumn("place_no", location_id)
    )
    return locations, materialize(
        lookup_join(client_locations, locations, ["place"]).drop("place")
    )


def _cumulative_counts(histogram: DataFrame, lag_days: int) -> DataFrame:
    """Return each value's ``count`` and ``baseline`` count as separate rows, with cumulative counts for both days.

    ``so_far`` and ``baseline_so_far`` count the non-null values up to and including the row's value; ``n`` and
    ``m`` are the non-null sample sizes. Only block totals are sorted across partitions; the values are shuffled
    once, by block.
    """
    histogram = histogram.withColumn(
        "block", F.floor(F.zeroifnull("value") / BLOCK_WIDTH)
    )
    current_count, baseline_count = (
        F.when(F.isnotnull("value"), F.col(name)) for name in ("count", "baseline")
    )
    block_counts = materialize(
        histogram.groupBy(*_BLOCK_KEYS).agg(total(current_count).alias("count"))
    )
    # Safe to broadcast because the number of distinct dates is bounded.
    recorded_days = F.broadcast(block_counts.select("fecha").distinct())

    def with_baseline(counts: DataFrame) -> DataFrame:
        lagged = counts.withColumn("fecha", F.date_add("fecha", lag_days)).join(
            recorded_days, "fecha", "left_semi"
        )
        return counts.unionByName(
            lagged.withColumnRenamed("count", "baseline"), allowMissingColumns=True
        )

    block_totals = (
        with_baseline(block_counts)
        .groupBy(*_BLOCK_KEYS)
        .agg(*[total(name).alias(name) for name in ("count", "baseline")])
    )
    cumulative = range_partition_groups(
        block_totals, _SAMPLE_KEYS, ["block"]
    ).with_columns(
        end=running_sum("count"),
        n=group_sum("count"),
        baseline_end=running_sum("baseline"),
        m=group_sum("baseline"),
    )
    block_offsets = cumulative.rows.select(
        *_BLOCK_KEYS,
        "n",
        "m",
        (F.col("end") - F.col("count")).alias("start"),
        (F.col("baseline_end") - F.col("baseline")).alias("baseline_start"),
    )

    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("value")
    by_block = with_baseline(histogram).repartition(
        shuffle_partitions(histogram.sparkSession), *_BLOCK_KEYS
    )
    return (
        by_block.withColumns(
            {
                "own": F.sum(current_count).over(block_window),
                "baseline_own": F.sum(baseline_count).over(block_window),
            }
        )
        .join(block_offsets, _BLOCK_KEYS)
        .withColumn("so_far", F.col("start") + F.zeroifnull("own"))
        .withColumn(
            "baseline_so_far", F.col("baseline_start") + F.zeroifnull("baseline_own")
        )
    )


def run_usage_feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each province's daily distribution of every measure with the same weekday a week earlier."""
    tables = Tables.in_folder(spark, data_dir)
    return usage_feed_drift(tables.usage, tables.clients)
