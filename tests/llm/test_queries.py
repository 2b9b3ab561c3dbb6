import subprocess
import sys
from pathlib import Path

import duckdb
import pytest

import ordertide
from ordertide.llm import cli, queries, statements
from tests.support import to_multiset

SQL_BY_QUERY = {
    queries.benchmark_contamination: statements.BENCHMARK_CONTAMINATION_SQL,
    queries.near_duplicate_classes: statements.NEAR_DUPLICATE_CLASSES_SQL,
    queries.warc_round_trip: statements.WARC_ROUND_TRIP_SQL,
    queries.exact_dedup: statements.EXACT_DEDUP_SQL,
}

# Only the driver can import the library; the Python workers start in a different directory.
RUN_WITHOUT_INSTALL_SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from ordertide.llm import queries
from ordertide.session import STARTUP_SETTINGS

builder = SparkSession.builder.master("local[2]").config(map=STARTUP_SETTINGS)
spark = builder.config("spark.sql.shuffle.partitions", 2).getOrCreate()
for query in queries.ALL:
    assert query(spark, sys.argv[2]).collect()
"""


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_queries_match_reference_sql(spark, data_root, query):
    data_dir = data_root / "sf0.01"
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        cursor = connection.execute(SQL_BY_QUERY[query])
        columns = [column[0] for column in cursor.description]
        rows = cursor.fetchall()
    result = query(spark, str(data_dir))
    assert (result.columns, to_multiset(result)) == (columns, to_multiset(rows))


def test_queries_run_without_library_installed_on_executors(
    data_root, tmp_path, monkeypatch
):
    monkeypatch.delenv("PYTHONPATH", raising=False)
    script_args = [Path(ordertide.__file__).parents[1], data_root / "sf0.001"]
    subprocess.run(
        [sys.executable, "-c", RUN_WITHOUT_INSTALL_SCRIPT, *script_args],
        cwd=tmp_path,
        check=True,
    )


def test_cli_writes_full_query_result(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    output_dir = str(tmp_path / "licenses")
    cli.main(["license_scan", data_dir, output_dir])
    assert to_multiset(spark.read.parquet(output_dir)) == to_multiset(
        queries.license_scan(spark, data_dir)
    )
