"""Tests for physical plan properties that matter on large and skewed data."""

import re
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, spark_partition_id

from defect_curves.operators.joins import KeySet, skew_safe_join
from defect_curves.operators.series import merge_start_cohorts
from defect_curves.operators.star import Star
from defect_curves.plans import arrivals, audits, fits, history, maintenance, validation
from defect_curves.sources.tables import read_table, stream_table
from defect_curves.streaming.closures import ClosureRefitStream
from defect_curves.streaming.defects import (
    FinishedDefectFeed,
    PooledSeriesStream,
    RunningFitsStream,
)
from defect_curves.streaming.forecast import ForecastReportStream
from tests import made_up
from tests.compare import assert_rows_equal
from tests.work import measured


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan_text: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}", plan_text, re.MULTILINE))


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame where a third of the rows have key 0 and another third a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 500 END AS key"
    return spark.range(0, 6000, numPartitions=16).selectExpr(key_expr)


@pytest.fixture
def lookup(spark) -> DataFrame:
    return spark.range(300).selectExpr("nullif(id % 250, 7) AS key", "id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, lookup, no_broadcast, how):
    expected_df = skewed.join(lookup, "key", how)
    assert_rows_equal(skew_safe_join(skewed, lookup, "key", how), expected_df.collect())


def test_salting_distributes_hot_and_null_keys(skewed, lookup, no_broadcast, settings):
    settings("spark.sql.adaptive.enabled", False)
    joined_df = skew_safe_join(skewed, lookup, "key", "left")
    partition_ids_df = joined_df.withColumn("task", spark_partition_id())
    partitions_per_key = dict(
        partition_ids_df.groupBy("key").agg(count_distinct("task")).collect()
    )
    assert (
        partitions_per_key[0] >= 4
        and partitions_per_key[None] >= 4
        and partitions_per_key[2] == 1
    )


def test_projects_are_broadcast_only_within_threshold(
    spark, sample_dir, settings, plan
):
    assert "_salt" not in plan(history.aligned_defects(spark, sample_dir))
    settings("spark.sql.autoBroadcastJoinThreshold", 100)
    assert "_salt" in plan(history.aligned_defects(spark, sample_dir))


def test_facts_are_aggregated_before_shuffle_with_auto_broadcast_disabled(
    spark, sample_dir, settings, plan
):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    plan_text = plan(arrivals.pooled_arrival_series(spark, sample_dir))
    assert count_plan_nodes(plan_text, "BroadcastExchange") == 1
    assert "hashpartitioning(date_key" not in plan_text


def test_pooled_series_uses_pushdown_and_column_pruning_without_python_udfs(
    spark, sample_dir, plan
):
    plan_text = plan(arrivals.pooled_arrival_series(spark, sample_dir))
    assert "In(status, [Completado,Terminado])" in plan_text
    assert "ReadSchema: struct<project_key:bigint,date_key:bigint>" in plan_text
    assert count_plan_nodes(plan_text, "Scan parquet") == 3
    assert "Python" not in plan_text


def test_counts_per_project_and_severity_are_shuffled_only_twice(
    spark, tmp_path, settings
):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    tables = made_up.make_star_tables(
        {f"Project {n}": [0] * (n % 3) + [1] * 12 for n in range(500)}
    )
    tables["defects"] = [
        (*row[:3], severity)
        for row in tables["defects"]
        for severity in ("Alta", "Baja", None)
    ]
    with measured(spark, tmp_path) as metrics:
        arrivals.severity_arrival_series(
            spark, made_up.write_tables(tmp_path, **tables)
        ).collect()
    assert round(metrics.rows_shuffled / len(tables["defects"])) == 2


def test_cohort_joins_skip_hot_key_detection(spark, sample_dir, settings, plan):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    plan_text = plan(arrivals.severity_arrival_series(spark, sample_dir))
    assert set(re.findall(r"hashpartitioning\((\w+)#\w+, _salt", plan_text)) == {
        "project_name"
    }


def test_merge_start_cohorts_distributes_skewed_project_name(spark, odd_dir, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.enabled", False)
    same_name_df = spark.range(0, 6000, numPartitions=16).selectExpr(
        "id AS project_key", "'Alfa' AS project_name"
    )
    cohorts = merge_start_cohorts(
        replace(Star.read(spark, odd_dir), projects=same_name_df)
    ).projects
    partition_sizes = dict(cohorts.groupBy(spark_partition_id()).count().collect())
    assert len(partition_sizes) >= 4 and sum(partition_sizes.values()) == 6000


def test_fitting_adds_no_shuffle(spark, sample_dir, plan):
    series_plan = plan(arrivals.project_series_vectors(spark, sample_dir))
    fit_plan = plan(fits.project_fits(spark, sample_dir))
    assert count_plan_nodes(fit_plan, "Exchange") == count_plan_nodes(
        series_plan, "Exchange"
    )
    assert "SinglePartition" not in fit_plan


def test_filtering_on_fit_result_evaluates_udf_once(spark, sample_dir, plan):
    plan_text = plan(validation.portfolio_fit_uncertainty(spark, sample_dir))
    assert (
        count_plan_nodes(plan_text, "ArrowEvalPython"),
        count_plan_nodes(plan_text, "BatchEvalPython"),
    ) == (1, 0)


@pytest.mark.parametrize("listed, broadcast", [(1000, 1000), (0, 1000), (0, 0)])
def test_key_set_matches_semi_join_at_every_size_threshold(
    skewed, lookup, monkeypatch, listed, broadcast
):
    monkeypatch.setattr("defect_curves.operators.joins.LISTED_KEYS", listed)
    monkeypatch.setattr("defect_curves.operators.joins.BROADCAST_KEYS", broadcast)
    expected_df = skewed.join(lookup, "key", "left_semi")
    assert_rows_equal(KeySet(lookup, "key").select(skewed), expected_df.collect())


def test_chained_large_key_set_filters_use_one_scan(spark, odd_dir, no_broadcast, plan):
    projects, updates = (
        read_table(spark, odd_dir, table) for table in ("projects", "project_updates")
    )
    actual_df = expected_df = projects
    for key in ("project_key", "project_name"):
        actual_df = KeySet(updates, key).select(actual_df)
        expected_df = expected_df.join(updates, key, "left_semi").select(
            projects.columns
        )
    assert count_plan_nodes(plan(actual_df), "Scan parquet") == 1
    assert_rows_equal(actual_df, expected_df.collect())


def test_large_key_set_distributes_hot_key(skewed, lookup, no_broadcast, settings):
    settings("spark.sql.adaptive.enabled", False)
    partition_ids_df = (
        KeySet(lookup, "key").select(skewed).withColumn("task", spark_partition_id())
    )
    partitions_per_key = dict(
        partition_ids_df.groupBy("key").agg(count_distinct("task")).collect()
    )
    assert partitions_per_key[0] >= 4 and partitions_per_key[2] == 1


@pytest.mark.parametrize(
    "job, scans",
    [
        (arrivals.arrival_percentiles, 1),
        (arrivals.severity_arrival_series, 2),
        (history.aligned_defects, 2),
        (audits.repeat_inflation_series, 2),
        (audits.defect_row_audit, 2),
    ],
)
def test_fact_table_scan_count(spark, tmp_path, settings, monkeypatch, job, scans):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(audits, "LOSING_KEYS_BYTES", -1)
    tables = made_up.make_star_tables({"Alfa": [9000, 900], None: [100]})
    with measured(spark, tmp_path) as metrics:
        job(spark, made_up.write_tables(tmp_path, **tables)).collect()
    assert round(metrics.rows_read / len(tables["defects"])) == scans


MANY_PROJECT_TABLES = made_up.make_star_tables(
    {f"Project {number}": [1, 2, 1] for number in range(3000)}
)
REOPENED_PROJECT_UPDATE = (1, 7, "Project 6", "Activo", None, datetime(2025, 7, 1))


@pytest.mark.parametrize(
    "kind",
    [PooledSeriesStream, RunningFitsStream, ClosureRefitStream, ForecastReportStream],
)
def test_single_row_batch_shuffles_few_state_rows(spark, tmp_path, settings, kind):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    star = Star.read(spark, made_up.write_tables(tmp_path, **MANY_PROJECT_TABLES))

    def write_batch(name: str, **tables) -> list[DataFrame]:
        for table, rows in tables.items():
            made_up.write_table(tmp_path / table / f"{name}.parquet", table, rows)
        return [stream_table(spark, str(tmp_path / table), table) for table in tables]

    defects, updates = write_batch(
        "first", defects=MANY_PROJECT_TABLES["defects"], project_updates=[]
    )
    streaming_star = replace(star, defects=defects)
    state_dir = str(tmp_path / "state")
    job_args = {
        PooledSeriesStream: (streaming_star, state_dir),
        RunningFitsStream: (streaming_star, state_dir, ["Terminado"]),
        ClosureRefitStream: (star, updates, state_dir),
        ForecastReportStream: (streaming_star, updates, state_dir),
    }
    job = kind(*job_args[kind])
    before = set(job.drain().collect())
    write_batch(
        "second",
        defects=MANY_PROJECT_TABLES["defects"][:1],
        project_updates=[REOPENED_PROJECT_UPDATE],
    )
    with measured(spark, tmp_path) as metrics:
        after = job.drain()
    assert set(after.collect()) != before
    assert 0 < metrics.rows_shuffled < 0.05 * len(MANY_PROJECT_TABLES["projects"])


def test_large_batch_is_not_rescanned_for_each_step(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("defect_curves.operators.joins.BROADCAST_KEYS", 1)
    tables = made_up.make_star_tables({"Alfa": [9000, 900], "Beta": [100]})
    star = Star.read(spark, made_up.write_tables(tmp_path, **tables))
    streams = []
    for table, rows in {
        "defects": tables["defects"],
        "project_updates": [REOPENED_PROJECT_UPDATE],
    }.items():
        made_up.write_table(tmp_path / table / "first.parquet", table, rows)
        streams.append(stream_table(spark, str(tmp_path / table), table))
    job = ForecastReportStream(
        replace(star, defects=streams[0]), streams[1], f"{tmp_path}/state"
    )
    with measured(spark, tmp_path) as metrics:
        chart = job.drain()
    assert_rows_equal(
        chart.filter("series = 'observed'").select("point", "value"),
        [(1, 9100), (2, 900)],
    )
    assert round(metrics.rows_read / len(tables["defects"])) == 2


def test_single_defect_feed_batch_shuffles_few_project_rows(spark, tmp_path, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    star = Star.read(
        spark, made_up.write_tables(tmp_path / "all", **MANY_PROJECT_TABLES)
    )
    batch_dir = made_up.write_tables(
        tmp_path / "one", defects=MANY_PROJECT_TABLES["defects"][:1]
    )
    feed = FinishedDefectFeed(star, str(tmp_path / "state"))
    with measured(spark, tmp_path) as metrics:
        feed.apply_batch(read_table(spark, batch_dir, "defects"), 0)
    assert feed.result().count() == 1
    assert 0 < metrics.rows_shuffled < 0.05 * len(MANY_PROJECT_TABLES["projects"])


def test_single_row_upsert_shuffles_few_stored_rows(spark, tmp_path, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    state_dir = str(tmp_path)
    late_row = (*MANY_PROJECT_TABLES["defects"][0][:-1], datetime(2016, 1, 1))
    maintenance.monthly_counts_upsert(
        spark, made_up.write_tables(tmp_path / "a", **MANY_PROJECT_TABLES), state_dir
    )
    updated_dir = made_up.write_tables(
        tmp_path / "b",
        **MANY_PROJECT_TABLES
        | {"defects": [*MANY_PROJECT_TABLES["defects"], late_row]},
    )
    with measured(spark, tmp_path) as metrics:
        counts = maintenance.monthly_counts_upsert(spark, updated_dir, state_dir)
    assert (
        counts.agg(F.sum("defects")).first()[0]
        == read_table(spark, updated_dir, "defects").count()
    )
    assert 0 < metrics.rows_shuffled < 0.01 * counts.count()
