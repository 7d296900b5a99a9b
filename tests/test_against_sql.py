"""Check every job expressible in plain SQL against its reference query in DuckDB."""

import pytest

from defect_curves.plans import arrivals, audits, history, legacy, maintenance, reported
from tests.compare import assert_matches_sql

REFERENCE_SQL_BY_PLAN = {
    history.finished_defect_extract: history.FINISHED_DEFECT_EXTRACT_SQL,
    history.finished_defect_count: history.FINISHED_DEFECT_COUNT_SQL,
    history.project_starts: history.PROJECT_STARTS_SQL,
    history.aligned_defects: history.ALIGNED_DEFECTS_SQL,
    history.late_start_shifts: history.LATE_START_SHIFTS_SQL,
    arrivals.pooled_arrival_series: arrivals.POOLED_ARRIVAL_SERIES_SQL,
    arrivals.pooled_series_case_blind: arrivals.POOLED_SERIES_CASE_BLIND_SQL,
    arrivals.severity_arrival_series: arrivals.SEVERITY_ARRIVAL_SERIES_SQL,
    arrivals.project_arrival_series: arrivals.PROJECT_ARRIVAL_SERIES_SQL,
    arrivals.project_series_vectors: arrivals.PROJECT_SERIES_VECTORS_SQL,
    arrivals.typical_project_profile: arrivals.TYPICAL_PROJECT_PROFILE_SQL,
    arrivals.projects_per_month: arrivals.PROJECTS_PER_MONTH_SQL,
    arrivals.arrival_percentiles: arrivals.ARRIVAL_PERCENTILES_SQL,
    audits.defect_row_audit: audits.DEFECT_ROW_AUDIT_SQL,
    audits.missing_dimension_keys: audits.MISSING_DIMENSION_KEYS_SQL,
    audits.status_census: audits.STATUS_CENSUS_SQL,
    audits.repeated_dimension_keys: audits.REPEATED_DIMENSION_KEYS_SQL,
    audits.repeat_inflation_series: audits.REPEAT_INFLATION_SERIES_SQL,
    audits.shared_project_names: audits.SHARED_PROJECT_NAMES_SQL,
    audits.project_name_variants: audits.PROJECT_NAME_VARIANTS_SQL,
    legacy.legacy_date_conversion: legacy.LEGACY_DATE_CONVERSION_SQL,
    legacy.legacy_arrival_series: legacy.LEGACY_ARRIVAL_SERIES_SQL,
    reported.reported_counts_against_target: reported.REPORTED_COUNTS_AGAINST_TARGET_SQL,
    maintenance.monthly_counts_upsert: maintenance.MONTHLY_COUNTS_SQL,
    maintenance.project_updates_merge: maintenance.PROJECT_UPDATES_MERGE_SQL,
}

pytestmark = pytest.mark.parametrize("job", REFERENCE_SQL_BY_PLAN)


def test_sample_tables(spark, sample_dir, job):
    assert_matches_sql(job(spark, sample_dir), REFERENCE_SQL_BY_PLAN[job], sample_dir)


def test_dirty_tables_with_shuffle_joins(spark, odd_dir, no_broadcast, job):
    assert_matches_sql(job(spark, odd_dir), REFERENCE_SQL_BY_PLAN[job], odd_dir)


def test_empty_tables(spark, empty_dir, job):
    assert_matches_sql(job(spark, empty_dir), REFERENCE_SQL_BY_PLAN[job], empty_dir)
