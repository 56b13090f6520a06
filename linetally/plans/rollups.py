"""Usage and invoices aggregated to one row per client, or per client and day.

Analyses aggregate before joining. Map-side partial aggregation reduces hot keys such as wholesale accounts
within each scan task, so downstream joins have one row per client and avoid skew.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.functions.dates import (
    MID_MONTH,
    WEEKEND_DAYS,
    filter_valid_dates,
    in_first_half,
    is_weekend,
    with_dates,
)
from linetally.functions.money import sum_amounts, round_to_cents
from linetally.functions.numbers import total
from linetally.operators.daysets import day_block, day_mask
from linetally.operators.skew import KeyProfile, reduce_by
from linetally.sources.schemas import DATA, LANDLINE, MEASURES, MOBILE, SMS
from linetally.sources.scratch import materialize

# Output column names for each measure's sum and non-null count.
TOTALS = {
    DATA: "total_mb",
    SMS: "total_sms",
    MOBILE: "mobile_minutes",
    LANDLINE: "landline_minutes",
}
COUNTS = {DATA: "n_mb", SMS: "n_sms", MOBILE: "n_mobile", LANDLINE: "n_landline"}
PROFILE = ("log_mb", "log_sms", "log_mobile", "log_landline")

# Maps each aggregate function to the function that merges its partial results.
_MERGE_FUNCTIONS = {F.count: F.sum, F.sum: F.sum, F.max: F.max}


@dataclass(frozen=True)
class UsageRollup:
    """Per-client aggregates over the usage records that match a condition.

    ``aggregates`` maps each output column to an aggregate function and its input column. With
    ``by_date``, only records with a valid date are included and ``fecha`` is parsed as a date before
    the condition is evaluated. Clients with no matching records are omitted.
    """

    aggregates: Mapping[str, tuple[Callable[[Column | str], Column], str]]
    condition: Column | bool = True
    by_date: bool = False

    def of(self, usage: DataFrame) -> DataFrame:
        records = drop_null_client_ids(
            filter_valid_dates(usage) if self.by_date else usage
        ).where(F.lit(self.condition))
        return records.groupBy("id_cliente").agg(
            *[
                agg_func(column).alias(name)
                for name, (agg_func, column) in self.aggregates.items()
            ]
        )


def all_records() -> UsageRollup:
    """Define a rollup of ``n_records`` and each measure's sum and count, with no date filter.

    A sum is null if all of its inputs are null.
    """
    return UsageRollup(
        {"n_records": (F.count, "id_cliente"), **_sums_and_counts(MEASURES)}
    )


def weekend_records(weekend_days: Collection[int] = WEEKEND_DAYS) -> UsageRollup:
    """Define a rollup of sums and counts for data and mobile minutes on the given ISO weekdays."""
    return UsageRollup(
        _sums_and_counts((DATA, MOBILE)),
        is_weekend("fecha", weekend_days),
        by_date=True,
    )


def first_half_records(last_day: int = MID_MONTH) -> UsageRollup:
    """Define a rollup of ``total_mb`` and ``max_sms`` (highest SMS count in a record) for days 1 to ``last_day``."""
    aggregates = {"total_mb": (F.sum, DATA), "max_sms": (F.max, SMS)}
    return UsageRollup(aggregates, in_first_half("fecha", last_day), by_date=True)


def zero_sms_records() -> UsageRollup:
    """Define a rollup of ``n_records`` over records with an SMS count of exactly 0."""
    return UsageRollup({"n_records": (F.count, SMS)}, F.col(SMS) == 0)


def dated_data_records() -> UsageRollup:
    """Define a rollup of ``total_mb`` over records with a valid date and non-null data usage."""
    return UsageRollup(
        {"total_mb": (F.sum, DATA)}, F.col(DATA).isNotNull(), by_date=True
    )


@dataclass(frozen=True)
class RollupResults(Sequence[DataFrame]):
    """Results of multiple ``rollups``, backed by a materialized ``wide`` table with one row per client."""

    rollups: Sequence[UsageRollup]
    wide: DataFrame
    profile: KeyProfile

    def __len__(self) -> int:
        return len(self.rollups)

    def __getitem__(self, number: int) -> DataFrame:
        flag, rollup = _pair_with_flag_columns(self.rollups)[number]
        columns = [F.col(f"{name}_{flag}").alias(name) for name in rollup.aggregates]
        return self.wide.where(flag).select("id_cliente", *columns)

    def including(self, usage: DataFrame) -> RollupResults:
        """Return the results incrementally updated with new usage records, without rescanning earlier ones.

        Only sum, count and max aggregates are supported.
        """
        profile = KeyProfile.of(drop_null_client_ids(usage), ["id_cliente"])
        if self.profile.is_large:
            profile = replace(
                profile,
                n_tasks=max(profile.n_tasks, self.profile.n_tasks),
                is_large=True,
            )
        combined = self.wide.unionByName(
            _build_wide_table(usage, self.rollups, profile)
        )
        if profile.is_large:
            combined = combined.repartition(profile.n_tasks, "id_cliente")
        merge_exprs = []
        for flag, rollup in _pair_with_flag_columns(self.rollups):
            merge_exprs.append(F.bool_or(flag).alias(flag))
            for name, (agg_func, _) in rollup.aggregates.items():
                merge_exprs.append(
                    _MERGE_FUNCTIONS[agg_func](f"{name}_{flag}").alias(f"{name}_{flag}")
                )
        return RollupResults(
            self.rollups,
            materialize(combined.groupBy("id_cliente").agg(*merge_exprs)),
            profile,
        )


def compute_rollups(usage: DataFrame, *rollups: UsageRollup) -> RollupResults:
    """Compute the equivalent of ``rollup.of(usage)`` for every rollup in a single shuffle.

    In a large table, most clients appear only once or twice per scan task, and a row of all aggregates is several
    times wider than an input record. For such tables, only hot keys are pre-aggregated before the shuffle; the
    remaining clients are aggregated after it.
    """
    profile = KeyProfile.of(drop_null_client_ids(usage), ["id_cliente"])
    return RollupResults(
        rollups, materialize(_build_wide_table(usage, rollups, profile)), profile
    )


def drop_null_client_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null client id. Unregistered ids are kept."""
    return df.where(F.col("id_cliente").isNotNull())


def has_activity() -> Column:
    """Return whether any measure of a usage record is greater than 0."""
    return F.greatest(*MEASURES) > 0


def call_minutes() -> Column:
    """Return the sum of a usage record's mobile and landline minutes, treating nulls as 0."""
    return F.zeroifnull(MOBILE) + F.zeroifnull(LANDLINE)


def measure_totals() -> list[Column]:
    """Return a sum expression for each measure, aliased as in :data:`TOTALS` and defaulting to 0."""
    return [total(measure).alias(name) for measure, name in TOTALS.items()]


def client_days(usage: DataFrame, profile: KeyProfile | None = None) -> DataFrame:
    """Aggregate usage by client and valid date into ``n_records`` and each measure's sum (null if all inputs are null).

    If no client key ``profile`` is given, computing one requires an extra scan of ``usage``.
    """
    return _aggregate_by_client_day(usage, dict.fromkeys(MEASURES, F.sum), profile)


def daily_data(usage: DataFrame) -> DataFrame:
    """Aggregate usage by client and valid date into ``n_records`` and ``day_mb``, treating nulls as 0."""
    return _aggregate_by_client_day(usage, {DATA: total}).withColumnRenamed(
        DATA, "day_mb"
    )


def sms_day_masks(usage: DataFrame) -> DataFrame:
    """Build bitmasks of the dates that have a record ``without_sms`` and ``with_sms``, per client and day block."""
    day, sms_count = F.col("fecha"), F.col(SMS)
    return (
        drop_null_client_ids(filter_valid_dates(usage))
        .groupBy("id_cliente", day_block(day))
        .agg(
            day_mask(F.when(sms_count == 0, day)).alias("without_sms"),
            day_mask(F.when(sms_count > 0, day)).alias("with_sms"),
        )
    )


def usage_profiles(usage: DataFrame) -> DataFrame:
    """Compute each client's :data:`PROFILE` features: ln(1 + mean per record) of each measure.

    Null and negative values are treated as 0.
    """
    means = [F.avg(F.greatest(measure, F.lit(0))) for measure in MEASURES]
    return (
        drop_null_client_ids(usage)
        .groupBy("id_cliente")
        .agg(*[F.log1p(mean).alias(name) for mean, name in zip(means, PROFILE)])
    )


def client_bills(invoices: DataFrame) -> DataFrame:
    """Aggregate invoices by client into ``n_invoices`` and ``total_importe`` (null if all amounts are null)."""
    by_client = drop_null_client_ids(round_to_cents(invoices)).groupBy("id_cliente")
    return by_client.agg(
        F.count("*").alias("n_invoices"), F.sum("importe").alias("total_importe")
    )


def union_invoice_months(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Union both months' invoices, rounding amounts to cents and adding an ``is_current`` flag.

    Aggregating the result compares the months in a single shuffle, without a join.
    """
    flagged_previous = previous.withColumn("is_current", F.lit(False))
    return round_to_cents(flagged_previous).unionByName(
        round_to_cents(current.withColumn("is_current", F.lit(True)))
    )


def month_counts() -> list[Column]:
    """Return the row count expressions ``n_previous`` and ``n_current`` for :func:`union_invoice_months` output."""
    is_current = F.col("is_current")
    return [
        F.count_if(~is_current).alias("n_previous"),
        F.count_if(is_current).alias("n_current"),
    ]


def client_months(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Compute :func:`month_counts`, ``amount_previous`` and ``amount_current`` per ``id_cliente``, including null."""
    is_current = F.col("is_current")
    amount = F.col("importe")
    return (
        union_invoice_months(previous, current)
        .groupBy("id_cliente")
        .agg(
            *month_counts(),
            sum_amounts(F.when(~is_current, amount)).alias("amount_previous"),
            sum_amounts(F.when(is_current, amount)).alias("amount_current"),
        )
    )


def is_new() -> Column:
    """Return whether a client in :func:`client_months` was billed only in the current month."""
    return (F.col("n_previous") == 0) & (F.col("n_current") > 0)


def is_continuing() -> Column:
    """Return whether a client in :func:`client_months` was billed in both months."""
    return (F.col("n_previous") > 0) & (F.col("n_current") > 0)


def is_lost() -> Column:
    """Return whether a client in :func:`client_months` was billed only in the previous month."""
    return (F.col("n_previous") > 0) & (F.col("n_current") == 0)


def _pair_with_flag_columns(
    rollups: Sequence[UsageRollup],
) -> list[tuple[str, UsageRollup]]:
    """Pair each rollup with the name of the flag column that marks the records or clients it includes."""
    return [(f"in_{index}", rollup) for index, rollup in enumerate(rollups)]


def _build_wide_table(
    usage: DataFrame, rollups: Sequence[UsageRollup], profile: KeyProfile
) -> DataFrame:
    has_date = F.col("fecha").isNotNull()
    flags, aggregates = {}, []
    for flag, rollup in _pair_with_flag_columns(rollups):
        flags[flag] = (
            has_date & rollup.condition if rollup.by_date else F.lit(rollup.condition)
        )
        aggregates.append(F.bool_or(flag).alias(flag))
        for name, (agg_func, column) in rollup.aggregates.items():
            aggregates.append(
                agg_func(F.when(F.col(flag), F.col(column))).alias(f"{name}_{flag}")
            )
    records = drop_null_client_ids(with_dates(usage))
    subsets = [records]
    if profile.is_large:
        hot_key_records, other_records = profile.split(records)
        subsets = [
            hot_key_records,
            other_records.repartition(profile.n_tasks, "id_cliente"),
        ]
    aggregated_subsets = [
        subset.withColumns(flags).groupBy("id_cliente").agg(*aggregates)
        for subset in subsets
    ]
    return reduce(DataFrame.unionByName, aggregated_subsets)


def _aggregate_by_client_day(
    usage: DataFrame,
    agg_funcs: Mapping[str, Callable[[str], Column]],
    profile: KeyProfile | None = None,
) -> DataFrame:
    """Aggregate usage by client and valid date.

    Large tables are repartitioned by client, so downstream per-client windows and aggregations reuse the
    same small partitions.
    """
    records = drop_null_client_ids(filter_valid_dates(usage)).withColumn(
        "n_records", F.lit(1)
    )
    profile = profile or KeyProfile.of(drop_null_client_ids(usage), ["id_cliente"])
    return reduce_by(
        records, ["id_cliente", "fecha"], {"n_records": total, **agg_funcs}, profile
    )


def _sums_and_counts(measures: Collection[str]) -> dict:
    sums = {TOTALS[measure]: (F.sum, measure) for measure in measures}
    return sums | {COUNTS[measure]: (F.count, measure) for measure in measures}
