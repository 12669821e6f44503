"""Tables of embedding vectors, and their matrices inside tasks."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermofleet.plans.broadcasts import is_broadcastable
from thermofleet.plans.workspace import materialize


def finite_vector(vector: Column | str) -> Column:
    """The vector, or null if a component is null, NaN or infinite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    return F.when(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), vector
    )


def deduplicate_vectors(table: DataFrame) -> DataFrame:
    """Each non-null ``vec_id`` with the least of its finite ``embedding`` values, or else null.

    If few ids are repeated, only their vectors are shuffled.
    """
    rows = table.select(
        F.col("vec_id").cast("long"), finite_vector("embedding").alias("embedding")
    )
    rows, least = rows.filter("vec_id IS NOT NULL"), F.min("embedding").alias(
        "embedding"
    )
    repeated = materialize(
        rows.groupBy("vec_id").count().filter("count > 1").select("vec_id")
    )
    if not (count := repeated.count()):
        return rows
    if not is_broadcastable(repeated, count):
        return rows.groupBy("vec_id").agg(least)
    single, several = (
        rows.join(F.broadcast(repeated), "vec_id", how) for how in ("anti", "semi")
    )
    return single.unionByName(several.groupBy("vec_id").agg(least))


def as_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int = 0, fill: int = 0
) -> np.ndarray:
    """Non-null lists as the rows of a matrix at least ``width`` wide, padded with ``fill``."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    matrix = np.full(
        (len(lists), lengths.max(initial=max(width, 1))), fill, values.dtype
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def as_lists(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as lists."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def to_normalized_matrix(table: pa.Table | pa.RecordBatch, width: int) -> np.ndarray:
    """A table's non-zero ``embedding`` values as ``unit_rows``, at least ``width`` wide."""
    return normalize_rows(as_matrix(table["embedding"], width))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Non-zero rows scaled to length 1 in double precision, however huge or tiny they are."""
    scaled = matrix / np.abs(matrix, dtype=np.float64).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
