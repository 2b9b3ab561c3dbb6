"""Test that ad hoc SQL is read-only unless writes are explicitly enabled."""

import pytest
from pyspark.errors import ParseException

from ordertide.operators.adhoc import WriteRefused, execute_sql

ALLOWED_QUERIES = {
    "SELECT * FROM {}.numbers;": 3,
    "SELECT * FROM {}.numbers; -- all of them": 3,
    "table NUMBERS": 3,
    "/* drop */ with t as (select 'insert;' as `delete` from numbers) select * from t": 3,
    """SELECT '"class":"a.ScriptTransformation"', reflect FROM VALUES (1) AS t(reflect)""": 1,
    "SHOW COLUMNS FROM {}.numbers": 1,
    "-- set\nDESCRIBE {}.numbers": 1,
    "EXPLAIN TABLE {}.numbers": 1,
    "SELECT DISTINCT id % 2 FROM numbers UNION ALL VALUES (5) ORDER BY 1 LIMIT 9": 3,
    "SELECT id FROM numbers GROUP BY id HAVING id > 0": 2,
    "FROM numbers |> WHERE id > 1": 1,
}

# Synthetic statements, some disguised as read-only queries.
REJECTED_QUERIES = [
    "INSERT INTO {}.numbers VALUES (1)",
    "/* select */ drop table {}.numbers",
    "WITH t AS (SELECT 1) INSERT OVERWRITE {}.numbers SELECT * FROM t",
    "FROM numbers INSERT INTO {0}.numbers SELECT id INSERT INTO {0}.numbers SELECT id",
    "CREATE TABLE {}.copied AS SELECT 1 AS id",
    "CREATE VIEW {}.seen AS SELECT 1 AS id",
    "EXECUTE IMMEDIATE 'DROP TABLE {}.numbers'",
    "BEGIN DROP TABLE {}.numbers; END",
    "SET spark.sql.ansi.enabled = false",
    "SELECT TRANSFORM(id) USING 'cat' FROM numbers",
    "SELECT (SELECT java_method('java.lang.System', 'nanoTime'))",
]


@pytest.fixture
def lake(spark, warehouse):
    warehouse.create_table("numbers", "id bigint")
    warehouse.append("numbers", spark.range(3), "a")
    return warehouse


def test_allows_reads_and_rejects_other_statements_before_execution(lake):
    for statement in REJECTED_QUERIES:
        with pytest.raises(WriteRefused, match="only reading is allowed, not "):
            execute_sql(lake, statement.format(lake.namespace))
    for statement, expected_count in ALLOWED_QUERIES.items():
        assert (
            len(execute_sql(lake, statement.format(lake.namespace)).collect())
            == expected_count
        )
    with pytest.raises(ParseException):
        execute_sql(lake, f"SELECT 1; DROP TABLE {lake.namespace}.numbers")
    assert (lake.table_names(), lake.table("numbers").count()) == (["numbers"], 3)


def test_allows_writes_when_enabled(lake):
    execute_sql(
        lake, f"INSERT INTO {lake.namespace}.numbers VALUES (7)", allow_writes=True
    )
    assert lake.table("numbers").count() == 4
