"""Session configuration, the shared work folder and helpers that run Spark actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType

from ordertide.sources.folders import Folder

Item = TypeVar("Item")
Outcome = TypeVar("Outcome")

# Required for correctness: sums fail on overflow, and duplicate JSON keys keep the last value.
REQUIRED_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Defaults, applied only if not already set on the session.
PREFERRED_SETTINGS = {
    # Split skewed join partitions aggressively, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Use a shuffled hash join to avoid sorting when every partition on one side fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Keep streaming state off-heap and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Spark reads these only once, so they must be set on the builder of a new session.
STARTUP_SETTINGS = {
    # Above 2000 partitions Spark averages shuffle block sizes, which would hide data skew.
    "spark.shuffle.accurateBlockSkewedFactor": "2",
    # Capturing the Python call site of each column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Disable the Spark UI by default.
    "spark.ui.enabled": "false",
}

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings that the jobs rely on. Called when creating a Shop or Topics."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    for key, value in PREFERRED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def work_folder(spark: SparkSession, prefix: str) -> Folder:
    """Name a new folder inside `spark.checkpoint.dir`, which every executor can reach."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that the whole cluster shares"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ordertide-"))
        root = sc.getCheckpointDir()
    return Folder(spark, root) / f"{prefix}_{uuid.uuid4().hex[:16]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table that survives executor loss, and read it back.

    This truncates the lineage and gives later steps column pruning and accurate sizes for join
    planning. The table is deleted when the enclosing `scratch_scope` exits, or at application exit
    if there is none.
    """
    folder = work_folder(rows.sparkSession, "scratch")
    if scope := _scratch_scope.get():
        scope.enter_context(folder.holding(rows))
    else:
        folder.write_until_exit(rows)
    return folder.read(rows.schema)


@contextmanager
def stored(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the scratch table when the `with` block exits."""
    folder = work_folder(rows.sparkSession, "scratch")
    with folder.holding(rows):
        yield folder.read(rows.schema)


def iterate(
    rows: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    until: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply `step` to `rows` repeatedly until `until` returns true, then materialize the result.

    Each iteration is written out and the previous one deleted, so at most two are stored at a time.
    """
    with ExitStack() as cleanup_stack:
        while True:
            folder = work_folder(rows.sparkSession, "pass")
            with cleanup_stack.pop_all():
                cleanup_stack.enter_context(folder.holding(rows))
            rows = folder.read(rows.schema)
            if until(rows):
                return materialize(rows)
            rows = step(rows)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables that this thread materialized inside the `with` block."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Build a small DataFrame from literal `rows`, which must not be empty.

    Unlike `createDataFrame`, this does not need a Python worker.
    """
    row_type = StructType.fromDDL(schema)
    structs = [struct(*map(lit, row)).cast(row_type) for row in rows]
    return spark.range(1, numPartitions=1).select(inline(array(structs)))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within the `with` block. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Outcome], items: Iterable[Item]
) -> list[Outcome]:
    """Run a few independent Spark actions concurrently so that small jobs can use idle cores."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
