"""Test that every plan with a reference SQL statement returns the same rows as that statement."""

import pytest

from lakeweir import plans
from lakeweir.plans import sql, validation
from tests.support import assert_matches_sql, rows, run_sql

PLANS_WITH_SQL = [name for name in plans.get_plans_by_name() if sql.has_statement(name)]


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(
        plans.get_plans_by_name()[name](spark, sample_dir),
        sql.load_statement(name),
        sample_dir,
    )


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_sql_on_edge_case_tables(spark, many_tasks, awkward_dir, name):
    assert_matches_sql(
        plans.get_plans_by_name()[name](spark, awkward_dir),
        sql.load_statement(name),
        awkward_dir,
    )


def test_preview_returns_ten_distinct_valid_records(spark, awkward_dir):
    _, validated_rows = run_sql(sql.load_statement("validate_expenses"), awkward_dir)
    valid_rows = {
        (key, line_no, *fields)
        for key, line_no, route, _, *fields in validated_rows
        if route == "valid"
    }
    preview_rows = rows(validation.preview_valid_expenses(spark, awkward_dir))
    assert len(preview_rows) == len(valid_rows.intersection(preview_rows)) == 10
