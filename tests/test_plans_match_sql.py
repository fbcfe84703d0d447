"""Check that every deterministic plan returns the same rows as its reference SQL."""

import pytest

from feedloom.plans.statements import load_plan_statements
from tests.support import assert_same_rows, run_sql

STATEMENTS = [
    pytest.param(statement, id=name, marks=pytest.mark.plan(name))
    for name, statement in load_plan_statements().items()
]


@pytest.mark.parametrize("statement", STATEMENTS)
def test_plan_matches_reference_sql(result, data_dir, statement):
    assert_same_rows(result, run_sql(data_dir, statement))
