"""Tests for the CLI, the shared scratch directory and query plans under data skew."""

from contextlib import ExitStack
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, repeat, sha1, when

from sunledger import cli, runtime
from sunledger.operators import lookups, validate
from sunledger.operators.rows import first_per_key, join_skewed_to_aggregate
from sunledger.queries import reports, reports_sql
from tests.tables import (
    assert_matches_sql,
    assert_same_rows,
    open_duckdb,
    physical_plan,
)


def test_cli_runs_job_with_parameters(spark, odd_dir, tmp_path):
    parameters = ["table=countries", "column=sid", 'comparisons={"ge": 0, "lt": 8}']
    cli.main(
        ["filter_compare", odd_dir, *parameters, "--save", str(tmp_path / "result")]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")).select("sid"), [(0,), (7,)]
    )


def test_cli_lists_valid_parameters_on_unknown_parameter(odd_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(["limit_systems", odd_dir, "cap=3"])
    assert "has no parameter cap; it takes: limit" in capsys.readouterr().err


def test_materialize_writes_to_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(runtime.CHECKPOINT_SETTING, str(tmp_path))
    files = runtime.materialize(session.range(3), "numbers").inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.fixture
def hot_rows(spark):
    """Return a DataFrame with a third of its rows on sid 0, in a session with AQE thresholds lowered to kilobytes."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    sid = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return session.range(90_000).select(
        sid.alias("sid"), sha1(col("id").cast("string")).alias("date_text")
    )


def final_plan(df):
    df.collect()
    return physical_plan(df).partition("== Initial Plan ==")[0]


def test_join_to_aggregate_uses_skew_join(hot_rows):
    assert "skew=true" in final_plan(
        join_skewed_to_aggregate(hot_rows, hot_rows.groupBy("sid").count(), "sid")
    )


def test_resolve_names_uses_skew_join(hot_rows):
    named_df = hot_rows.withColumn("name", col("sid").cast("string"))
    assert "skew=true" in final_plan(
        lookups.resolve_names(named_df.drop("sid"), named_df, "name")
    )


def test_first_per_key_applies_group_limit_before_shuffle(hot_rows):
    pre_shuffle_plan = physical_plan(
        first_per_key(hot_rows, ["sid"], "date_text")
    ).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.mark.parametrize(
    ("max_keys", "strategy"), [(100, "BroadcastHashJoin"), (5, "skew=true")]
)
def test_unknown_systems_are_broadcast_only_within_key_limit(
    hot_rows, monkeypatch, max_keys, strategy
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_KEYS", max_keys)
    records_df = hot_rows.withColumn("reason", lit(None).cast("string"))
    validated_df = validate.require_system(
        records_df, hot_rows.filter("sid NOT BETWEEN 1 AND 30")
    )
    assert strategy in final_plan(validated_df)
    assert validated_df.filter(col("reason") == validate.UNKNOWN_SYSTEM).count() == 20


def test_records_are_scanned_once_when_known_systems_are_broadcastable(
    hot_rows, monkeypatch
):
    monkeypatch.setattr(
        validate,
        "lacking_parent",
        lambda *_: pytest.fail("searched the records for unknown sids"),
    )
    records_df = hot_rows.withColumn(
        "reason", when(col("sid") == 100, validate.BAD_PERIOD)
    )
    validated_df = validate.require_system(records_df, hot_rows.filter("sid <= 30"))
    assert "BroadcastHashJoin" in final_plan(validated_df)
    expected = [
        (None, 30_020),
        (validate.BAD_PERIOD, 1),
        (validate.UNKNOWN_SYSTEM, 59_979),
    ]
    assert_same_rows(validated_df.groupBy("reason").count(), expected)


def test_outage_runs_deduplicates_before_shuffle(spark, odd_dir):
    outages_df = reports.outage_runs(spark, odd_dir)
    assert "partial_min_by" in physical_plan(outages_df).rpartition("Exchange")[2]
    assert_matches_sql(outages_df, open_duckdb(odd_dir), reports_sql.OUTAGE_RUNS)


def test_rolling_generation_prunes_columns_and_shares_shuffle_across_windows(
    spark, odd_dir
):
    plan = physical_plan(reports.rolling_generation(spark, odd_dir))
    assert (
        "ReadSchema: struct<pk:bigint,sid:bigint,gen_date:date,generated_kwh:decimal(18,6)>"
        in plan
    )
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 2


def test_overlapping_session_setting_contexts_restore_original_value(spark):
    config_key = "spark.sunledger.test.setting"
    with ExitStack() as stack:
        with runtime.session_setting(spark, config_key, "on"):
            stack.enter_context(runtime.session_setting(spark, config_key, "on"))
        assert spark.conf.get(config_key) == "on"
    assert spark.conf.get(config_key, None) is None


def test_oversized_keys_are_not_broadcastable(spark):
    key_dfs = [
        spark.range(100).select(repeat(col("id").cast("string"), n).alias("name"))
        for n in (1, 10**6)
    ]
    assert list(map(runtime.is_broadcastable, key_dfs)) == [True, False]
