"""Check that streaming jobs match the batch jobs regardless of batch boundaries or restarts."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from defect_curves.operators.star import Star
from defect_curves.plans.arrivals import POOLED_ARRIVAL_SERIES_SQL
from defect_curves.sources.tables import stream_table
from defect_curves.streaming.closures import ClosureRefitStream
from defect_curves.streaming.defects import (
    FINISHED_DEFECT_FEED_SQL,
    FinishedDefectFeed,
    PooledSeriesStream,
    RunningFitsStream,
)
from defect_curves.streaming.forecast import ForecastReportStream
from tests import brute_force, made_up
from tests.compare import assert_matches_sql, assert_rows_equal

DIRTY_TABLES = made_up.make_dirty_tables()


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def deliver(inbox):
    """Return a function that adds a Parquet file to the stream's source directory."""
    return lambda table, rows: made_up.write_table(
        inbox / f"{len(list(inbox.iterdir()))}.parquet", table, rows
    )


@pytest.fixture
def drain(spark, inbox, tmp_path):
    """Return a function that starts or restarts a job and processes one micro-batch per file."""

    def run(job_class, data_dir):
        star = Star.read(spark, data_dir)
        state_dir = str(tmp_path / "state")
        if job_class is ClosureRefitStream:
            updates = stream_table(
                spark, str(inbox), "project_updates", files_per_batch=1
            )
            return job_class(star, updates, state_dir).drain()
        defects = stream_table(spark, str(inbox), "defects", files_per_batch=1)
        return job_class(replace(star, defects=defects), state_dir).drain()

    return run


def test_feed_does_not_duplicate_replayed_batch(
    odd_dir, tmp_path, deliver, drain, no_broadcast
):
    deliver("defects", DIRTY_TABLES["defects"][:1000])
    drain(FinishedDefectFeed, odd_dir)
    # Simulate a failure between writing the batch and committing it to the checkpoint.
    for commit_file in list((tmp_path / "state" / "progress" / "commits").iterdir()):
        commit_file.unlink()
    deliver("defects", DIRTY_TABLES["defects"][1000:])
    assert_matches_sql(
        drain(FinishedDefectFeed, odd_dir), FINISHED_DEFECT_FEED_SQL, odd_dir
    )


def test_late_arriving_first_defect_shifts_relative_months(tmp_path, deliver, drain):
    tables = made_up.make_star_tables({"Alfa": [1, 0, 0, 4, 2], "Beta": [3]})
    data_dir = made_up.write_tables(tmp_path / "tables", **tables)
    deliver("defects", tables["defects"][1:])
    assert_rows_equal(drain(PooledSeriesStream, data_dir), enumerate([7, 2], 1))
    deliver("defects", tables["defects"][:1])
    assert_rows_equal(
        drain(PooledSeriesStream, data_dir), enumerate([4, 0, 0, 4, 2], 1)
    )


def test_pooled_series_recovers_from_failure_between_writes(
    odd_dir, deliver, drain, stop_once
):
    for batch_index in range(3):
        deliver("defects", DIRTY_TABLES["defects"][batch_index::3])
    stop_once("pooled_series", 1)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        drain(PooledSeriesStream, odd_dir)
    assert_matches_sql(
        drain(PooledSeriesStream, odd_dir), POOLED_ARRIVAL_SERIES_SQL, odd_dir
    )


def test_running_fits_recover_from_failure(odd_dir, deliver, drain, stop_once):
    for rows in (
        DIRTY_TABLES["defects"][:60],
        DIRTY_TABLES["defects"][60:-60],
        DIRTY_TABLES["defects"][-60:],
    ):
        deliver("defects", rows)
    stop_once("project_series", 1)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        drain(RunningFitsStream, odd_dir)
    assert_rows_equal(
        drain(RunningFitsStream, odd_dir), brute_force.running_fits(odd_dir)
    )


def test_closure_refit_recovers_from_failure_and_ignores_stale_updates(
    odd_dir, deliver, drain, stop_once
):
    initial_fit = drain(ClosureRefitStream, odd_dir).drop("projects")
    assert_rows_equal(
        initial_fit, [row[:4] for row in brute_force.pooled_fit_uncapped(odd_dir)]
    )

    deliver("project_updates", DIRTY_TABLES["project_updates"][:7])
    stop_once("pooled_fit", 1)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        drain(ClosureRefitStream, odd_dir)
    deliver("project_updates", DIRTY_TABLES["project_updates"][7:])
    assert_rows_equal(
        drain(ClosureRefitStream, odd_dir), brute_force.updated_pooled_fit(odd_dir)
    )


def test_reopening_last_finished_project_removes_fit(tmp_path, deliver, drain):
    data_dir = made_up.write_tables(
        tmp_path / "tables", **made_up.make_star_tables({"Alfa": [3, 1]})
    )
    deliver(
        "project_updates",
        [(1, 1, "Alfa", "Activo", None, DIRTY_TABLES["project_updates"][0][-1])],
    )
    assert drain(ClosureRefitStream, data_dir).isEmpty()


@pytest.mark.parametrize(
    "job",
    [FinishedDefectFeed, PooledSeriesStream, RunningFitsStream, ClosureRefitStream],
)
def test_empty_input_produces_empty_output(empty_dir, drain, job):
    assert drain(job, empty_dir).isEmpty()


def test_batches_too_large_to_broadcast(odd_dir, deliver, drain, no_broadcast):
    deliver("project_updates", DIRTY_TABLES["project_updates"])
    assert_rows_equal(
        drain(ClosureRefitStream, odd_dir), brute_force.updated_pooled_fit(odd_dir)
    )


@pytest.fixture
def forecast(spark, tmp_path):
    """Return a function that adds rows to either source, then restarts and drains the forecast."""

    def run(data_dir, **rows_by_table):
        streams = []
        for table in ("defects", "project_updates"):
            (source_dir := tmp_path / table).mkdir(exist_ok=True)
            if table in rows_by_table:
                path = source_dir / f"{len(list(source_dir.iterdir()))}.parquet"
                made_up.write_table(path, table, rows_by_table[table])
            streams.append(stream_table(spark, str(source_dir), table))
        star = replace(Star.read(spark, data_dir), defects=streams[0])
        return ForecastReportStream(star, streams[1], str(tmp_path / "state")).drain()

    return run


def test_forecast_processes_both_streams_and_recovers_from_failure(
    spark, odd_dir, tmp_path, forecast, stop_once
):
    defects = DIRTY_TABLES["defects"]
    updates = DIRTY_TABLES["project_updates"]
    forecast(odd_dir, defects=defects[::2], project_updates=updates[7:])
    stop_once("pooled_fit", 2)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        forecast(odd_dir, defects=defects[1::2], project_updates=updates[:4])
    expected = brute_force.updated_pooled_chart(odd_dir)
    assert_rows_equal(forecast(odd_dir, project_updates=updates[4:7]), expected)
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/state/report/chart"), expected)


def test_forecast_includes_defects_once_project_arrives_and_excludes_them_on_reopen(
    spark, tmp_path, forecast, caplog
):
    tables = made_up.make_star_tables({"Alfa": [3, 4, 3, 0, 1]})
    data_dir = made_up.write_tables(tmp_path / "tables", calendar=tables["calendar"])
    report_dir = tmp_path / "state" / "report"
    updated_at = DIRTY_TABLES["project_updates"][0][-1]
    assert forecast(data_dir, defects=tables["defects"]).isEmpty()
    assert "nothing to model" in caplog.text and not report_dir.exists()

    chart = forecast(
        data_dir, project_updates=[(1, 1, "Alfa", "Terminado", None, updated_at)]
    )
    assert chart.count() == 105
    assert forecast(
        data_dir, project_updates=[(2, 1, "Alfa", "Activo", None, updated_at)]
    ).isEmpty()
    summary = spark.read.parquet(str(report_dir / "summary"))
    assert_rows_equal(summary.select("sigma_text", "estimated_total"), [("1.72", 11)])


def test_forecast_handles_batches_alternating_around_broadcast_threshold(
    tmp_path, forecast, stop_once, monkeypatch
):
    monkeypatch.setattr("defect_curves.operators.joins.BROADCAST_KEYS", 1)
    tables = made_up.make_star_tables({"Alfa": [1, 0, 4, 2], "Beta": [3, 1]})
    data_dir = made_up.write_tables(tmp_path / "tables", **tables)
    defects = tables["defects"]
    updated_at = DIRTY_TABLES["project_updates"][0][-1]

    def get_observed_counts(**rows_by_table):
        chart = forecast(data_dir, **rows_by_table).filter("series = 'observed'")
        return [row.value for row in chart.orderBy("point").collect()]

    assert get_observed_counts(defects=defects[1::2]) == [4, 1]
    stop_once("pooled_fit", 2)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        get_observed_counts(defects=defects[2::2])
    assert get_observed_counts(defects=defects[:1]) == [4, 1, 4, 2]
    # Each batch has one key: the rename affects two names, the others a name shared by two keys.
    assert get_observed_counts(
        project_updates=[(2, 2, "Alfa", "Terminado", None, updated_at)]
    ) == [4, 1, 4, 2]
    assert get_observed_counts(defects=defects[:1]) == [5, 1, 4, 2]
    assert get_observed_counts(
        project_updates=[(1, 1, "Alfa", "Activo", None, updated_at)]
    ) == [3, 1]
