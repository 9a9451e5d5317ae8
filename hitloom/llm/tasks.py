"""Helpers that the corpus operators use to run Arrow functions on Spark tasks and broadcast models."""

import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hitloom.llm.arrays import flatten_lists, slice_texts

TEXT_EXPR = "make_valid_utf8(coalesce(text, ''))"
DOC_ID_EXPR = "CAST(doc_id AS BIGINT) AS doc_id"

MAX_BROADCAST_BYTES = 256 << 20
_PARTIAL_SUMS, _SUMMING_TASKS = 8_192, 4

Columns = Mapping[str, Sequence | np.ndarray | pa.Array]


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with the columns of `df`."""
    while name in map(str.lower, df.columns):
        name += "_"
    return name


def add_text_columns(
    docs: DataFrame, compute_fn: Callable[[pa.Array], Columns], ddl: str
) -> DataFrame:
    """Add the columns in `ddl` by applying `compute_fn` to batches of texts. Only the text column leaves the JVM."""
    schema = ddl_to_arrow_schema(ddl)

    def compute_columns(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(compute_fn(texts[batch_slice]), schema=schema)
            for batch_slice in slice_texts(texts)
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Mark the UDF nondeterministic, or Catalyst would re-evaluate it for every filter on its result.
    udf = F.arrow_udf(compute_columns, ddl).asNondeterministic()
    struct_col = unique_column_name(docs, "_measures")
    result_df = docs.withColumn(struct_col, udf(F.expr(TEXT_EXPR)))
    return result_df.withColumns(
        {name: F.expr(f"{struct_col}.{name}") for name in schema.names}
    ).drop(struct_col)


def sum_vectors(
    df: DataFrame, vector_fn: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Map each record batch to a vector of length `size` and sum the vectors with a two-level tree aggregation."""

    def sum_partition(vectors: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = sum(vectors, np.zeros(size))
        yield pa.record_batch({"total": pa.ListArray.from_arrays([0, size], total)})

    def merge_sums(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
        return flatten_lists(rows["total"]).reshape(-1, size).sum(axis=0)

    schema = "total ARRAY<DOUBLE>"
    partial_df = df.coalesce(_PARTIAL_SUMS).mapInArrow(
        lambda batches: sum_partition(map(vector_fn, batches)), schema
    )
    merged_df = partial_df.repartition(_SUMMING_TASKS).mapInArrow(
        lambda batches: sum_partition(map(merge_sums, batches)), schema
    )
    return merge_sums(merged_df.toArrow())


def sample_prefilter(sample_size: int, row_count: int | str) -> str:
    """Build a predicate on the 64-bit hash `lot` that keeps the `sample_size` smallest of `row_count`, plus a margin.

    Without it, a top-k would shuffle `sample_size` rows from every scan task to a single task.
    """
    return f"(lot / power(2, 64) + 0.5) * {row_count} <= {2 * sample_size + 100}"


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model after checking its size. Each Python worker reuses its copy across tasks."""
    payload = cloudpickle.dumps(model)
    if len(payload) > MAX_BROADCAST_BYTES:
        raise ValueError(
            f"a {type(model).__name__} of {len(payload):,} bytes is too large to broadcast"
        )
    return spark.sparkContext.broadcast(_PickledModel(payload))


class _PickledModel:
    """Wrapper that deserializes to the cloudpickled model. A plain broadcast would not ship the model's class."""

    def __init__(self, payload: bytes):
        self.payload = payload

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.payload,)
