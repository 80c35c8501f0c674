"""PCA whitening of embeddings with MLlib's distributed ``BlockMatrix``.

The centred vectors form the rows of a matrix A, partitioned into row blocks. The scatter matrix A^T A is computed
with its inner dimension split across tasks. Only that d x d matrix is collected to the driver for
eigendecomposition. A second product, of A with the whitening matrix, projects every row.

Rows are centred before multiplication to avoid losing precision when the mean is much larger than the spread.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, LongType, StructType

from citeweave import session
from citeweave.llm.arrays import to_list_array
from citeweave.llm.vectors import as_matrix, filter_finite_vectors
from citeweave.operators.ordering import partition_offset
from citeweave.sources.scratch import WorkingTable, materialize

BLOCK_ENTRIES = 1 << 18
# MLlib holds all of a task's blocks in memory during multiplication.
_BLOCKS_PER_TASK = 4
# With the default row group settings, Parquet buffers a hundred or more blocks in memory on both write and read.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": str(1 << 23),
    "parquet.page.size.row.check.min": "1",
}
_VECTORS_SCHEMA = "vec_id long, embedding array<double>"
_BLOCKS_SCHEMA = (
    StructType()
    .add("place", LongType())
    .add("ids", ArrayType(LongType()))
    .add("rows", MatrixUDT())
)


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted whitening transform: the ``mean`` of ``rows`` vectors and the unit eigenvectors of their covariance.

    ``components`` has one eigenvector per column, ordered by descending ``variances``. Uses the population covariance.
    """

    rows: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def matrix(self) -> np.ndarray:
        """The whitening matrix to apply to centred rows."""
        return self.components / np.sqrt(self.variances)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


class WhiteningResult(NamedTuple):
    """The fitted model and the whitened training ``vectors (vec_id, embedding)``."""

    model: WhiteningModel
    vectors: DataFrame


def whiten(
    vectors: DataFrame,
    components: int | None = None,
    block_entries: int = BLOCK_ENTRIES,
) -> WhiteningResult:
    """Map ``vectors (vec_id, embedding)`` to uncorrelated coordinates with mean 0 and variance 1.

    Fits on all rows and projects them onto the top ``components`` (all by default). Zero-variance directions cannot
    be scaled and are dropped, so a single vector, or duplicates of one, yield empty embeddings. Each component's sign
    is chosen to make its largest-magnitude entry positive. MLlib keeps two integers on the driver per block of
    ``block_entries`` values, and each task holds a few blocks in memory.

    Vectors that are null or contain a null or non-finite entry are dropped, and shorter vectors are zero-padded.
    Integer ids are passed through, so they may be null or duplicated; duplicate rows are each counted and returned.
    Tied variances get an arbitrary basis of their eigenspace. Other columns are ignored. Empty input gives empty output.
    """
    with _CentredRows(vectors, block_entries) as centred:
        cov = centred.covariance()
        variances, eigenvectors = np.linalg.eigh(cov)
        # Variance up to the noise floor is rounding error and is treated as zero.
        epsilon = np.finfo(float).eps * len(cov)
        noise_floor = max(
            variances.max(initial=0) * epsilon,
            (np.abs(centred.mean).max(initial=0) * epsilon) ** 2,
        )
        selected = np.flatnonzero(variances > noise_floor)[::-1][:components]
        signs = np.sign([max(eigenvectors[:, column], key=abs) for column in selected])
        model = WhiteningModel(
            centred.rows,
            centred.mean,
            eigenvectors[:, selected] * signs,
            variances[selected],
            cov.trace(),
        )
        return WhiteningResult(model, centred.project(model.matrix))


def apply_whitening(
    vectors: DataFrame, model: WhiteningModel, block_entries: int = BLOCK_ENTRIES
) -> DataFrame:
    """Whiten new vectors with a fitted model. Entries beyond the model's input dimension are ignored."""
    truncated = filter_finite_vectors(vectors).withColumn(
        "embedding", F.slice("embedding", 1, len(model.mean))
    )
    with _CentredRows(truncated, block_entries, model.mean) as centred:
        return centred.project(model.matrix)


def covariance(vectors: DataFrame, block_entries: int = BLOCK_ENTRIES) -> np.ndarray:
    """Return the population covariance matrix of the finite vectors."""
    with _CentredRows(vectors, block_entries) as centred:
        return centred.covariance()


class _CentredRows:
    """Context manager that holds mean-centred vectors as a block matrix.

    Each task packs its own rows and zero-pads its last block, which does not affect the products. Blocks are
    materialized before they are indexed, so partitions recomputed after an executor loss get the same indices.

    MLlib partitions a product over a square grid of tasks. A tall-and-skinny matrix would use only one grid column,
    and the scatter matrix only one cell. For parallelism the blocks are therefore *staggered*: each is assigned to
    one of several block columns (``lanes``), with zeros in the others.
    """

    def __init__(
        self, vectors: DataFrame, block_entries: int, mean: np.ndarray | None = None
    ):
        self._vectors = filter_finite_vectors(vectors).withColumn(
            "vec_id", F.col("vec_id").cast("long")
        )
        self._spark, self.rows = vectors.sparkSession, self._vectors.count()
        self.mean = _compute_mean(self._vectors, self.rows) if mean is None else mean
        self._shape = max(
            min(block_entries // max(len(self.mean), 1), self.rows), 1
        ), len(self.mean)
        self._table = None

    def __enter__(self) -> "_CentredRows":
        if not self.rows or not len(self.mean):
            return self
        packed = self._vectors.mapInArrow(
            partial(_pack_blocks, self.mean, self._shape[0]), _BLOCKS_SCHEMA
        )
        with session.temporary_settings(self._spark, _SMALL_ROW_GROUPS):
            self._table = WorkingTable(
                packed.withColumn("part", F.spark_partition_id())
            )
        block_index = partition_offset(self._table.frame, "part", F.lit(1)) + F.col(
            "place"
        )
        self._blocks, self._count = (
            self._table.frame.withColumn("block", block_index),
            self._table.frame.count(),
        )
        num_tasks = max(
            min(self._count, session.get_shuffle_partitions(self._spark)),
            self._count / _BLOCKS_PER_TASK,
        )
        self._lanes = math.ceil(math.sqrt(num_tasks))
        self._staggered = self._matrix(
            self._blocks.repartitionById(self._lanes**2, F.expr("int(block)")),
            self._lanes,
        )
        return self

    def __exit__(self, *_: object) -> None:
        if self._table:
            self._table.discard()

    def covariance(self) -> np.ndarray:
        """Return the population covariance: the tree-reduced sum of per-lane scatter matrices over the row count."""
        if not self._table:
            return np.zeros((0, 0))
        # PySpark's ``multiply`` does not expose ``numMidDimSplits``. The split count is coprime to the lane count.
        transposed = _to_java_matrix(self._matrix(self._blocks, lanes=1).transpose())
        scatter_matrices = _from_java_matrix(
            transposed.multiply(_to_java_matrix(self._staggered), self._lanes + 1)
        )
        return (
            scatter_matrices.blocks.map(lambda block: block[1].toArray()).treeReduce(
                np.add
            )
            / self.rows
        )

    def product(self, local_matrix: np.ndarray) -> BlockMatrix:
        """Multiply each staggered block by a local matrix."""
        (height, width), lanes = local_matrix.shape, self._lanes
        dense = DenseMatrix(height, width, local_matrix.ravel(order="F"))
        diagonal = self._spark.sparkContext.range(lanes, numSlices=lanes).map(
            lambda lane: ((lane, lane), dense)
        )
        return self._staggered.multiply(
            BlockMatrix(diagonal, height, width, lanes * height, lanes * width)
        )

    def project(self, local_matrix: np.ndarray) -> DataFrame:
        """Return the rows of ``product`` as a materialized ``(vec_id, embedding)`` DataFrame."""
        if not self._table or not local_matrix.size:
            return self._vectors.withColumn(
                "embedding", F.array().cast("array<double>")
            )
        blocks = self.product(local_matrix).blocks.map(
            lambda block: (block[0][0], block[1].toArray().tobytes())
        )
        blocks_with_ids = blocks.toDF("block long, rows binary").join(
            self._blocks.select("block", "ids"), "block"
        )
        return materialize(
            blocks_with_ids.mapInArrow(
                partial(_unpack_blocks, local_matrix.shape[1]), _VECTORS_SCHEMA
            )
        )

    def _matrix(self, blocks: DataFrame, lanes: int) -> BlockMatrix:
        """Build a ``BlockMatrix`` directly in the JVM, avoiding the public constructor's element-wise pickling."""
        height, width = self._shape
        indexed = blocks.selectExpr(f"struct(block, block % {lanes})", "rows")
        return _from_java_matrix(
            callMLlibFunc(
                "createBlockMatrix",
                indexed,
                height,
                width,
                self._count * height,
                lanes * width,
            )
        )


def _to_java_matrix(matrix: BlockMatrix) -> JavaObject:
    return matrix._java_matrix_wrapper._java_model


def _from_java_matrix(matrix: JavaObject) -> BlockMatrix:
    return BlockMatrix(matrix, matrix.rowsPerBlock(), matrix.colsPerBlock())


def _compute_mean(vectors: DataFrame, num_rows: int) -> np.ndarray:
    """Compute the mean vector, clamped to the value range so rounding error cannot make a constant appear to vary."""
    entries = vectors.selectExpr(
        "posexplode(CAST(embedding AS array<double>)) AS (dimension, x)"
    )
    mean = F.least(F.greatest(F.avg("x"), F.min("x")), F.max("x")) * (
        F.count("*") / max(num_rows, 1)
    )
    return np.array(
        [value for _, value in sorted(entries.groupBy("dimension").agg(mean).collect())]
    )


def _rebatch(batches: Iterator[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``batch_size`` rows. The last table may be shorter."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        aligned_end = len(table) - len(table) % batch_size
        yield from (
            table.slice(start, batch_size)
            for start in range(0, aligned_end, batch_size)
        )
        pending = (
            table.slice(aligned_end).to_batches() if aligned_end < len(table) else []
        )
    if pending:
        yield pa.Table.from_batches(pending)


def _pack_blocks(
    mean: np.ndarray, height: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for local_index, table in enumerate(_rebatch(batches, height)):
        block = np.zeros((height, len(mean)))
        block[: len(table)] = as_matrix(table["embedding"], len(mean)) - mean
        ids = to_list_array(table["vec_id"].combine_chunks(), np.array([0, len(table)]))
        yield pa.record_batch(
            {"place": [local_index], "ids": ids, "rows": _to_dense_matrix_column(block)}
        )


def _to_dense_matrix_column(matrix: np.ndarray) -> pa.StructArray:
    """Convert a matrix to a single-row Arrow column with the ``MatrixUDT`` schema."""
    dense = {
        "type": 1,
        "numRows": len(matrix),
        "numCols": matrix.shape[1],
        "values": matrix.ravel(),
        "isTransposed": True,
    }
    return pa.array([dense], to_arrow_type(MatrixUDT.sqlType()))


def _unpack_blocks(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, block in zip(batch["ids"], batch["rows"]):
            offsets = np.arange(len(ids) + 1) * width
            embeddings = to_list_array(
                np.frombuffer(block.as_py(), count=offsets[-1]), offsets
            )
            yield pa.record_batch({"vec_id": ids.values, "embedding": embeddings})
