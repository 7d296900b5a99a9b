"""Tests for loading the legacy tracker export into the star schema."""

import logging
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import lit, xxhash64

from defect_curves.operators.star import Star
from defect_curves.plans.history import (
    FINISHED_DEFECT_EXTRACT_SQL,
    finished_defect_extract,
)
from defect_curves.plans.legacy import LEGACY_DATE_CONVERSION_SQL
from defect_curves.plans.migration import RESULT_NAME, legacy_star_load
from tests import made_up
from tests.compare import assert_rows_equal, connect_duckdb

VALID_LINES_SQL = f"""
SELECT line_id, project_name, 'Terminado', event_date::DATE AS day
FROM ({LEGACY_DATE_CONVERSION_SQL}) WHERE project_name IS NOT NULL AND outcome = 'ok'
"""


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_output_contains_existing_history_and_all_valid_legacy_rows(
    spark, request, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    loaded_df = legacy_star_load(spark, data_dir, str(tmp_path))
    conn = connect_duckdb(data_dir)
    valid_rows = conn.execute(VALID_LINES_SQL).fetchall()
    assert_rows_equal(loaded_df.drop("project_key", "date_key"), valid_rows)

    union_sql = f"({FINISHED_DEFECT_EXTRACT_SQL}) UNION ALL SELECT project_name, day FROM ({VALID_LINES_SQL})"
    extract = finished_defect_extract(spark, f"{tmp_path}/{RESULT_NAME}").collect()
    assert Counter(map(tuple, extract)) == Counter(conn.execute(union_sql).fetchall())
    facts = Star.read(spark, f"{tmp_path}/{RESULT_NAME}").defects
    assert facts.filter("defect_id IS NULL OR loaded_at IS NULL").isEmpty()
    rejected_count = (
        spark.read.parquet(f"{tmp_path}/{RESULT_NAME}/set_aside")
        .dropna(subset="reason")
        .count()
    )
    assert rejected_count + len(valid_rows) == len(conn.table("legacy_defects"))


def test_new_keys_avoid_orphan_keys_and_dates_reuse_smallest_unambiguous_key(
    spark, tmp_path
):
    colliding_key = spark.range(1).select(xxhash64(lit(0), lit("Alfa"))).first()[0]
    may, june = date(2020, 5, 1), date(2020, 6, 1)
    data_dir = made_up.write_tables(
        tmp_path / "in",
        defects=[(1, colliding_key, 1)],
        projects=[(2**63 - 1, "Alfa", "Terminado")],
        calendar=[
            (1, may),
            (1, may),
            (2, may),
            (2, None),
            (8, may),
            (7, may),
            (None, june),
        ],
        legacy_defects=[
            (1, "Alfa", f"{may} 10:00:00"),
            (2, "Alfa", f"{june}"),
            (3, "", "0001-01-01"),
        ],
    )
    row1, row2, row3 = (
        legacy_star_load(spark, data_dir, str(tmp_path)).orderBy("line_id").collect()
    )
    assert (
        row1.project_key
        == row2.project_key
        not in (colliding_key, 2**63 - 1, row3.project_key)
    )
    assert row1.date_key == 7 and row2.date_key not in (None, 1, 2, 7, 8, row3.date_key)


def test_load_is_idempotent(spark, odd_dir, tmp_path, caplog):
    caplog.set_level(logging.INFO, "defect_curves")
    initial_rows = legacy_star_load(spark, odd_dir, f"{tmp_path}/a").collect()
    star_dir = f"{tmp_path}/a/{RESULT_NAME}"
    initial_facts = Counter(Star.read(spark, star_dir).defects.collect())
    assert_rows_equal(legacy_star_load(spark, odd_dir, f"{tmp_path}/a"), initial_rows)
    assert Counter(Star.read(spark, star_dir).defects.collect()) == initial_facts
    assert_rows_equal(
        legacy_star_load(spark, star_dir, f"{tmp_path}/a", odd_dir), initial_rows
    )
    assert "Added 0 facts, 0 projects and 0 days." in caplog.text

    lines = [
        *made_up.make_dirty_tables()["legacy_defects"],
        (10**6, "two words", "1999-09-09"),
    ]
    extended_dir = made_up.write_tables(tmp_path / "longer", legacy_defects=lines)
    with pytest.raises(ValueError, match="output folder"):
        legacy_star_load(spark, star_dir, f"{tmp_path}/a", extended_dir)
    legacy_star_load(spark, star_dir, f"{tmp_path}/b", extended_dir)
    assert "Added 1 facts, 0 projects and 1 days." in caplog.text
    facts = Star.read(spark, f"{tmp_path}/b/{RESULT_NAME}").defects
    assert (
        facts.count()
        == len(made_up.make_dirty_tables()["defects"]) + len(initial_rows) + 1
    )
