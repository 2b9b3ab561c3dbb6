"""Every query with an exact result matches its reference SQL statement."""

import re

import pytest

from ordertide.plans import all_queries, sql
from tests.support import assert_matches_sql

QUERIES = all_queries()

UNSCALABLE_OPERATORS_PATTERN = "CartesianProduct|NestedLoopJoin|EvalPython"


@pytest.mark.parametrize("name", sql.names())
def test_query_matches_sql_on_sample_data(spark, data_root, name):
    data_dir = str(data_root / "sf0.001")
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, sql.statement(name))


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("name", sql.names())
def test_query_matches_sql_on_edge_cases_with_scalable_plan(
    spark, awkward_dir, capsys, name
):
    result = QUERIES[name](spark, awkward_dir)
    assert_matches_sql(result, awkward_dir, sql.statement(name))
    result.explain()
    assert not re.search(UNSCALABLE_OPERATORS_PATTERN, capsys.readouterr().out)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_input(spark, empty_dir, name):
    result = QUERIES[name](spark, empty_dir)
    if name in sql.names():
        assert_matches_sql(result, empty_dir, sql.statement(name))
    elif name == "lake_file_layout":
        assert [row.row_count for row in result.collect()] == [0, 0, 0, 0]
    else:
        assert result.collect() == []
