"""Test that every plan with a reference SQL statement returns the same rows as that statement."""

from importlib.resources import files

import pytest

from motionsift.plans import sql
from motionsift.plans.catalog import discover_plans
from tests.support import assert_rows_equal, get_physical_plan, query

PLANS_WITH_SQL = sorted(
    name for name in discover_plans() if files(sql).joinpath(f"{name}.sql").is_file()
)


@pytest.mark.parametrize("tables", ["data_dir", "rough_dir"])
@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_reference_sql(spark, request, name, tables):
    input_dir = request.getfixturevalue(tables)
    result = discover_plans()[name](spark, input_dir)
    expected = query(input_dir, sql.load_statement(name))
    assert expected
    assert_rows_equal(result, expected)
    assert "CartesianProduct" not in get_physical_plan(result)
    assert "NestedLoopJoin" not in get_physical_plan(result)
