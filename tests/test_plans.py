"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest

from linetally import Tables
from linetally.operators.joins import lookup_join
from linetally.registry import runners
from tests.support import get_dataset_path


def get_final_plan(df):
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.sub(r"(?m)^([ :]*)\+- == Initial Plan ==\n(\1 .*\n)*", "", plan)


def get_analysis_plan(spark, name):
    return get_final_plan(runners()[name](spark, get_dataset_path("sf0.01")))


def find_usage_scans(plan):
    return re.findall(
        r"FileScan parquet \[[^\]]*(?:consumo_datos_mb|sms_enviados|minutos_llamadas)[^\]]*\]",
        plan,
    )


@pytest.mark.parametrize(
    "name",
    [
        "client_value_coefficient",
        "client_data_ratio_to_max",
        "first_half_top_data_client",
        "top_data_clients_per_band",
        "usage_segment_cube",
    ],
)
@pytest.mark.parametrize("session", ["spark", "cluster_like"])
def test_comparison_with_max_or_total_scans_usage_once(request, session, name):
    plan = get_analysis_plan(request.getfixturevalue(session), name)
    assert len(find_usage_scans(plan)) == 1
    assert not re.search("CartesianProduct|NestedLoop|Python|Arrow", plan)


def test_unused_rollup_columns_are_pruned(spark):
    (scan,) = find_usage_scans(get_analysis_plan(spark, "new_client_minutes"))
    assert re.findall(r"(\w+)#", scan) == [
        "id_cliente",
        "minutos_llamadas_movil",
        "minutos_llamadas_fijo",
    ]


def test_rollup_predicate_is_pushed_down_to_scan(spark):
    assert re.search(
        r"PushedFilters: \[[^\]]*EqualTo\(sms_enviados,0\)",
        get_analysis_plan(spark, "continuing_client_zero_sms"),
    )


def test_top_n_per_band_applies_partial_limit_before_shuffle(cluster_like):
    assert re.search(
        r"WindowGroupLimit .*, 3, Partial",
        get_analysis_plan(cluster_like, "band_top_three_20gb_date"),
    )


def test_lookup_join_respects_broadcast_threshold(spark):
    def get_join_plan(broadcast_threshold):
        session = spark.newSession()
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)
        tables = Tables.in_folder(session, get_dataset_path("sf0.01"))
        return get_final_plan(
            lookup_join(tables.current, tables.clients, ["id_cliente"], "left")
        )

    assert "BroadcastHashJoin [id_cliente" in get_join_plan("10m")
    assert re.search(r"SortMergeJoin \[id_cliente#\w+, _salt", get_join_plan("1k"))
