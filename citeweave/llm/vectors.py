"""Helpers for filtering and quantizing ``(vec_id, embedding)`` tables and converting them to NumPy matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.llm.arrays import from_list_array


def filter_finite_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``(vec_id, embedding)`` for rows whose embedding is non-null and has only finite components."""
    return vectors.select("vec_id", "embedding").filter(
        "forall(embedding, x -> abs(double(x)) < double('inf'))"
    )


def to_fixed_point(vectors: DataFrame, scale: int) -> DataFrame:
    """Keep the finite vectors and quantize each component x to ``floor(scale * x)`` for exact integer arithmetic."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return filter_finite_vectors(vectors).withColumn("embedding", scaled)


def as_matrix(
    embeddings: pa.Array | pa.ChunkedArray, dimensions: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert embeddings to a matrix with one row per vector, zero-padding vectors shorter than ``dimensions``."""
    values, offsets = from_list_array(embeddings)
    matrix = np.zeros((len(embeddings), dimensions), dtype)
    matrix[np.arange(dimensions) < np.diff(offsets)[:, None]] = values
    return matrix
