"""Tests for catalog access, scratch space and versioned tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from linetally import Tables
from linetally.sources import paths, schemas
from linetally.sources.catalog import ensure_database, save_table
from linetally.sources.inline import from_rows
from linetally.sources.partitioned import PartitionedLog
from linetally.sources.scratch import (
    SHUFFLE_CLEANUP,
    materialize,
    scratch_scope,
    shared_folder,
    short_lived_shuffles,
)
from tests.support import rows_of

KEY_VALUE_SCHEMA = "k string, v bigint"


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark) as retain:
        scoped_files = materialize(spark.range(3)).inputFiles()
        retained_df = retain(spark.range(3))
        assert all(paths.exists(spark, path) for path in scoped_files)
    assert not any(paths.exists(spark, path) for path in scoped_files)
    assert outer_df.count() == retained_df.count() == 3


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_stub_session(master):
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert Path(shared_folder(make_stub_session("local[2]"))).is_dir()
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            shared_folder(make_stub_session(master))


def test_catalog_supports_table_prefix_and_case_insensitive_columns(spark, awkward):
    usage = Tables.in_folder(spark, awkward).usage
    database = ensure_database(spark)
    save_table(
        usage.withColumnRenamed(schemas.DATA, schemas.DATA.upper()),
        database,
        f"raw_{schemas.USAGE}",
    )
    catalog_usage = Tables.in_catalog(spark, database, prefix="raw_").usage
    assert catalog_usage.dtypes == usage.dtypes
    assert rows_of(catalog_usage) == rows_of(usage)


def test_partitioned_log_compacts_only_modified_partitions(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("k").agg(F.sum("v").alias("v"))

    log = PartitionedLog(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, "k", sum_by_key, fold_every=2
    )
    assert rows_of(log.read()) == []
    for version, keys in enumerate(["ab", "ab", "a", ""]):
        for _ in range(2):
            log.append(
                from_rows(spark, [(key, 1) for key in keys], KEY_VALUE_SCHEMA), version
            )
        assert log.touched_by(version) == list(keys)
    assert rows_of(log.read().select("k", "version", "v")) == [
        ("a", 1, 2),
        ("a", 2, 1),
        ("b", 0, 1),
        ("b", 1, 1),
    ]
    assert rows_of(log.read(["a"], before=2).select("version", "v")) == [(0, 1), (1, 1)]


def test_shuffle_cleanup_config_is_restored_after_failure(spark):
    with pytest.raises(InterruptedError), short_lived_shuffles(spark):
        assert spark.conf.get(SHUFFLE_CLEANUP) == "true"
        raise InterruptedError
    assert spark.conf.get(SHUFFLE_CLEANUP) == "false"
