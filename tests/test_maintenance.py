"""Check that incremental jobs are idempotent and resume correctly after an interruption."""

from datetime import datetime

import pytest
from defect_curves.plans import maintenance
from defect_curves.plans.fits import FIT_COLUMNS
from defect_curves.sources.tables import read_table
from tests import brute_force, made_up
from tests.compare import assert_matches_sql, assert_rows_equal, connect_duckdb


def test_monthly_counts_resume_from_first_uncommitted_load(
    spark, odd_dir, tmp_path, stop_once
):
    sql = "SELECT year(loaded_at), count(*) FROM defects JOIN calendar USING (date_key)"
    clauses = "WHERE project_key IS NOT NULL AND event_date IS NOT NULL GROUP BY 1"
    yearly_counts = connect_duckdb(odd_dir).execute(f"{sql} {clauses}").fetchall()
    loads = {
        year: maintenance.LoadYearStats(year, row_count)
        for year, row_count in yearly_counts
    }
    stop_once("monthly_counts", loads[2021].number)
    with pytest.raises(InterruptedError):
        maintenance.monthly_counts_upsert(spark, odd_dir, str(tmp_path))
    table = maintenance.monthly_counts_table(spark, str(tmp_path))
    assert table.last_batch() == loads[2020].number

    maintenance.monthly_counts_upsert(spark, odd_dir, str(tmp_path))
    maintenance.upsert_load(table, table.read(), loads[2021])
    rerun_df = maintenance.monthly_counts_upsert(spark, odd_dir, str(tmp_path))
    assert_matches_sql(rerun_df, maintenance.MONTHLY_COUNTS_SQL, odd_dir)

    fits = maintenance.fit_from_stored_counts(
        table, read_table(spark, odd_dir, "projects")
    )
    assert_rows_equal(
        fits.select("project_name", *FIT_COLUMNS, "sse"),
        brute_force.project_fits(odd_dir),
    )


def test_monthly_counts_include_new_rows_in_partially_loaded_year(spark, tmp_path):
    tables = made_up.make_star_tables({"Alfa": [2, 1]})
    late_row = (*tables["defects"][0][:-1], datetime(2015, 11, 5))
    for subdir, defects in {"spring": [], "winter": [late_row]}.items():
        tables["defects"] += defects
        data_dir = made_up.write_tables(tmp_path / subdir, **tables)
        counts = maintenance.monthly_counts_upsert(spark, data_dir, str(tmp_path))
        assert_matches_sql(counts, maintenance.MONTHLY_COUNTS_SQL, data_dir)


def test_batches_may_share_a_timestamp_and_arrive_out_of_order_within_a_year(
    spark, tmp_path
):
    tables = made_up.make_star_tables({"Alfa": [1, *[0] * 11, 2, 4]})
    facts = tables["defects"]
    batches = [facts[:1] + facts[2:4], facts[4:6], facts[1:2], [], facts[6:]]
    batches[-1].append((*facts[0][:-1], datetime(2017, 1, 1)))
    for batch_count in range(1, len(batches) + 1):
        tables["defects"] = sum(batches[:batch_count], [])
        data_dir = made_up.write_tables(tmp_path / str(batch_count), **tables)
        counts = maintenance.monthly_counts_upsert(spark, data_dir, str(tmp_path))
        assert_matches_sql(counts, maintenance.MONTHLY_COUNTS_SQL, data_dir)
    with pytest.raises(ValueError, match="shrunk"):
        maintenance.monthly_counts_upsert(spark, str(tmp_path / "1"), str(tmp_path))


def test_interrupted_refresh_resumes_and_refits_only_affected_projects(
    spark, odd_dir, tmp_path, stop_once
):
    stop_once("project_fits", 1)
    with pytest.raises(InterruptedError):
        maintenance.project_fits_refresh(spark, odd_dir, str(tmp_path))
    fits = maintenance.project_fits_refresh(spark, odd_dir, str(tmp_path))
    assert_rows_equal(fits, brute_force.project_fits_refresh(odd_dir))

    (changes_path,) = tmp_path.glob("project_fits/*-changes-*")
    written_names = {
        row.project_name for row in spark.read.parquet(str(changes_path)).collect()
    }
    numbered_names = {f"Project {number}" for number in (11, 14, 17, 18, 19, 21, 34)}
    assert written_names == numbered_names | {
        "Project 11 renamed",
        "Final name",
        "Newly listed",
        "Not begun",
    }


def test_subsequent_refresh_applies_appended_updates(spark, odd_dir, tmp_path):
    tables = made_up.make_dirty_tables()
    tables["project_updates"].append(
        (12, 11, "Third", "Terminado", None, datetime(2025, 8, 1))
    )
    updated_dir = made_up.write_tables(tmp_path / "later", **tables)
    for data_dir in (odd_dir, updated_dir, updated_dir):
        fits = maintenance.project_fits_refresh(spark, data_dir, str(tmp_path))
        assert_rows_equal(fits, brute_force.project_fits_refresh(data_dir))


def test_second_refresh_does_not_read_fact_table(
    spark, odd_dir, tmp_path, no_broadcast
):
    initial_dir = made_up.write_tables(
        tmp_path / "a", **made_up.make_dirty_tables() | {"project_updates": []}
    )
    maintenance.project_fits_refresh(spark, initial_dir, str(tmp_path))
    for table in ("projects", "project_updates"):
        made_up.write_table(
            tmp_path / "b" / f"{table}.parquet",
            table,
            made_up.make_dirty_tables()[table],
        )
    fits = maintenance.project_fits_refresh(spark, str(tmp_path / "b"), str(tmp_path))
    assert_rows_equal(fits, brute_force.project_fits_refresh(odd_dir))
