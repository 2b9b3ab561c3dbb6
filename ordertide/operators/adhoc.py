"""Run ad hoc SQL against a warehouse, read-only by default.

Statements are classified by Spark's parser, so comments, case and quoting cannot bypass the check.
This guards against mistakes; it does not replace file-level access control.
"""

import re

from pyspark.sql import DataFrame, SparkSession

from ordertide.functions.times import register_sql_functions
from ordertide.sources.warehouse import Warehouse

# Root nodes of the parsed logical plan that identify a read-only statement.
_READ_ONLY_NODES = frozenset(
    "Aggregate Distinct Except Filter GlobalLimit Intersect Join LocalRelation Offset Project"
    " RepartitionByExpression Sort SubqueryAlias UnresolvedHaving UnresolvedHint"
    " UnresolvedInlineTable UnresolvedRelation WithWindowDefinition".split()
)

# These nodes can wrap inserts as well as queries, so their children must be checked.
_WRAPPER_NODES = ("Union", "UnresolvedWith")

# Matches plan nodes that run an external program or an arbitrary Java method.
_EXTERNAL_CODE_PATTERN = re.compile(
    r'"class":"[\w.]+\.(ScriptTransformation|\w+ViaReflection|TryReflect)"'
)


class WriteRefused(PermissionError):
    """Raised when a statement is rejected before execution because it could have side effects."""


def execute_sql(
    warehouse: Warehouse, statement: str, allow_writes: bool = False
) -> DataFrame:
    """Execute one SQL statement and return its full result.

    `from_iso8601_timestamp` is available for parsing order dates. An unqualified table name reads
    the table's merged commits, which is faster.
    """
    spark = warehouse.spark
    register_sql_functions(spark)
    referenced_tables = set(re.findall(r"\w+", statement.lower())).intersection(
        warehouse.table_names()
    )
    temp_views = [
        name for name in referenced_tables if not spark.catalog.tableExists(name)
    ]
    try:
        for name in temp_views:
            warehouse.table(name).createTempView(name)
        return spark.sql(statement) if allow_writes else _read(spark, statement)
    finally:
        for name in temp_views:
            spark.catalog.dropTempView(name)


def _read(spark: SparkSession, statement: str) -> DataFrame:
    _require_read_only(
        spark._jsparkSession.sessionState().sqlParser().parsePlan(statement)
    )
    df = spark.sql(statement)
    if _EXTERNAL_CODE_PATTERN.search(df._jdf.queryExecution().analyzed().toJSON()):
        raise WriteRefused("only reading is allowed, not running other code")
    return df


def _require_read_only(plan) -> None:
    node_name = plan.nodeName()
    if node_name in _WRAPPER_NODES:
        for index in range(plan.children().size()):
            _require_read_only(plan.children().apply(index))
    elif node_name == "ExplainCommand":
        _require_read_only(plan.logicalPlan())
    elif node_name not in _READ_ONLY_NODES and not node_name.startswith(
        ("Show", "Describe")
    ):
        raise WriteRefused(f"only reading is allowed, not {node_name}")
