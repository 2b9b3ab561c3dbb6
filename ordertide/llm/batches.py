"""Helpers for running vectorized code on size-bounded blocks of rows inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordertide.llm.arrays import bounds_of, run_bounds
from ordertide.operators.combine import repartition_for_fanout

# Bytes of text per block, small enough for the derived arrays to fit in the CPU cache.
BLOCK_BYTES = 1 << 20

# Default size limit for Arrow batches sent to Python, unless set in the session config.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20

Columns = Mapping[str, np.ndarray | pa.Array | list]


def split_into_blocks(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of whole rows whose total weight, excluding the last row, is below `limit`."""
    for start, end in pairwise(run_bounds(bounds_of(weights)[:-1] // limit)):
        yield slice(start, end)


def split_text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield slices of roughly `limit` bytes without splitting any individual text."""
    return split_into_blocks(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def annotate_documents(
    docs: DataFrame,
    annotate: Callable[[pa.Array], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns that `annotate` computes for each block of texts, one value per text.

    Only `text` is sent to Python, with no shuffle. Existing columns of the same name are replaced.
    """
    spark_schema, arrow_schema = _prepare_schemas(docs, schema)

    @arrow_udf(spark_schema)
    def annotate_udf(texts: pa.Array) -> pa.Array:
        results = (
            annotate(texts[block]) for block in split_text_blocks(texts, block_bytes)
        )
        return pa.concat_batches(
            [_to_record_batch(result, arrow_schema) for result in results]
        ).to_struct_array()

    # Use a generator so that a downstream filter on one field does not re-evaluate the whole UDF.
    return docs.drop(*spark_schema.names).select(
        "*", inline(array(annotate_udf("text")))
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields columns by name, casting them to `schema`."""
    spark_schema, arrow_schema = _prepare_schemas(df, schema)
    return df.mapInArrow(
        lambda batches: (_to_record_batch(x, arrow_schema) for x in func(batches)),
        spark_schema,
    )


def map_text_blocks(
    docs: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each block of `docs`. It may return any number of rows per block."""

    def process_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            func(batch[block])
            for batch in batches
            for block in split_text_blocks(batch["text"])
        )

    return map_batches(docs, process_blocks, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
    order: Sequence[str] = (),
    multiplies: bool = True,
) -> DataFrame:
    """Call `func` with batches of complete groups, each sorted by `order`, and the group offsets.

    One call handles thousands of small groups. Callers must ensure that groups are small and that
    `keys` are numeric and non-null. Set `multiplies` to False if `func` does not fan out rows, so
    Spark can choose the partition count from the input size.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        last_group = None
        for batch in batches:
            batch = (
                batch if last_group is None else pa.concat_batches([last_group, batch])
            )
            bounds = run_bounds(*(batch[key].to_numpy() for key in keys))[:-1]
            last_group = batch[bounds[-1] :]
            if bounds[-1]:
                yield from func(batch[: bounds[-1]], bounds)
        if last_group is not None:
            yield from func(last_group, np.array([0, len(last_group)]))

    partitioned_df = (
        repartition_for_fanout(df, *keys) if multiplies else df.repartition(*keys)
    )
    return map_batches(
        partitioned_df.sortWithinPartitions(*keys, *order), process_batches, schema
    )


def _prepare_schemas(df: DataFrame, schema: str) -> tuple[StructType, pa.Schema]:
    conf = df.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(
        values: np.ndarray | pa.Array | list, data_type: pa.DataType
    ) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in schema], schema
    )
