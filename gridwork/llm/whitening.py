"""Whitening of embeddings: uncorrelated components of equal variance.

Centred vectors form a distributed block matrix. Its product with its own transpose is
the scatter matrix, as wide as one vector, whose eigenvectors are found on the driver.
A second product projects every vector on them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwork.llm.staging import staged
from gridwork.llm.vectors import matrix

BLOCK_ROWS = 1024
RESULT = ("vec_id long, n long, deviation long, whitened array<double>, explained array<double>, identity_error double")


def _totals(fit: DataFrame) -> tuple[int, np.ndarray]:
    """The number of vectors and their exact sum."""
    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                total = matrix(batch["x"]).sum(axis=0)
                yield pa.record_batch({"at": np.arange(len(total)), "n": np.full(len(total), batch.num_rows), "total": total})

    sums = (fit.select("x").mapInArrow(partial, "at long, n long, total long")
            .groupBy("at").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("at").collect())
    return (sums[0]["n"] if sums else 0), np.array([r["total"] for r in sums], np.int64)


def _deviations(x: np.ndarray, n: int, total: np.ndarray) -> list[int | None]:
    """Squared distance of each row from the mean, times n squared; None if 64 bits can't hold it."""
    far = int(np.abs(x).max(initial=0)) * n + int(np.abs(total).max(initial=0))
    off = x.astype(np.int64 if far * far * max(1, len(total)) < 2**63 else object) * n - total
    return [v if v < 2**63 else None for v in (off * off).sum(axis=1).tolist()]


def _blocks(rows: DataFrame, n: int, total: np.ndarray) -> RDD:
    """Numbered blocks of centred rows: (number, (vec_ids, deviations, values)).

    Blocks have equally many rows; zeros fill up what is missing and change no product.
    """
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                x = matrix(part["x"])
                centred = np.zeros((BLOCK_ROWS, x.shape[1]))
                centred[:len(x)] = x - total / n
                yield pa.record_batch({
                    "ids": pa.array([part["vec_id"].to_pylist()], pa.list_(pa.int64())),
                    "deviations": pa.array([_deviations(x, n, total)], pa.list_(pa.int64())),
                    "centred": pa.array([centred.tobytes()], pa.binary())})

    blocks = staged(rows.select("vec_id", "x").mapInArrow(cut, "ids array<long>, deviations array<long>, centred binary"), "blocks")
    return blocks.rdd.zipWithIndex().map(lambda b: (b[1], b[0]))


def _dense(values: bytes, width: int) -> DenseMatrix:
    return DenseMatrix(BLOCK_ROWS, width, np.frombuffer(values), isTransposed=True)


def _scatter(blocks: RDD, width: int) -> np.ndarray:
    """The product of all rows' matrix, transposed, with itself."""
    a = BlockMatrix(blocks.map(lambda b: ((b[0], 0), _dense(b[1]["centred"], width))), BLOCK_ROWS, width)
    # The product is a single block. Only if the rows are split, as the JVM's method allows, do many tasks share its sum.
    product = a.transpose()._java_matrix_wrapper.call("multiply", a._java_matrix_wrapper._java_model, blocks.getNumPartitions())
    return BlockMatrix(product, width, width).toLocalMatrix().toArray()


def _projected(blocks: RDD, count: int, directions: np.ndarray) -> RDD:
    """Each block's rows along the directions: (number, matrix).

    Spark deals a product's blocks out as a grid. The blocks therefore stand in a square,
    and the directions once for each of its columns, so that all tasks get a share.
    """
    width, k = directions.shape
    side = isqrt(max(count - 1, 0)) + 1
    a = BlockMatrix(blocks.map(lambda b: ((b[0] // side, b[0] % side), _dense(b[1]["centred"], width))), BLOCK_ROWS, width)
    w = DenseMatrix(width, k, directions.ravel(order="F"))
    product = a.multiply(BlockMatrix(blocks.context.parallelize([((j, j), w) for j in range(side)]), width, k))
    return product.blocks.map(lambda b: (b[0][0] * side + b[0][1], b[1].toArray()))


def whiten(rows: DataFrame, components: int = 4) -> DataFrame:
    """Per row its first whitened components, by falling variance, with what the fit found.

    ``rows`` has vec_id and x, a vector of whole numbers. Mean and covariance are those of
    the distinct vectors, so copies don't count, however many there are. Returns vec_id;
    n, the number of distinct vectors; deviation, the squared distance from their mean
    times n squared (null if 64 bits can't hold it); whitened; explained, the share of all
    variance in each component; and identity_error, by how much the covariance of the
    whitened vectors misses the identity at most. A component without variance is null.
    Repeated rows and null ids get a row each; an empty table gives none.
    """
    spark = rows.sparkSession
    rows = staged(rows.select("vec_id", "x"), "vectors")
    fit = staged(rows.select("x").distinct().withColumn("vec_id", F.lit(None).cast("long")), "distinct-vectors")
    n, total = _totals(fit)
    if not n:
        return spark.createDataFrame([], RESULT)
    width, k = len(total), min(components, len(total))
    sample = _blocks(fit, n, total)
    values, directions = np.linalg.eigh(_scatter(sample, width) / n)
    values, directions = values[::-1], directions[:, ::-1]
    real = values[:k] > values[0] * width * np.finfo(float).eps
    whitening = np.where(real, directions[:, :k], 0) / np.sqrt(np.where(real, values[:k], 1))
    explained = [float(v) if ok else None for v, ok in zip(values[:k] / max(values.sum(), 1e-300), real, strict=True)]

    covariance = _projected(sample, sample.count(), whitening).map(lambda b: b[1].T @ b[1]).treeReduce(np.add) / n
    error = float(np.abs(covariance - np.diag(real.astype(float))).max())

    blocks = _blocks(rows, n, total)
    results = _projected(blocks, blocks.count(), whitening).map(lambda b: (b[0], b[1].tobytes())).toDF("block long, whitened binary")
    owners = blocks.map(lambda b: (b[0], b[1]["ids"], b[1]["deviations"])).toDF("block long, ids array<long>, deviations array<long>")

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, deviations, data in zip(batch["ids"], batch["deviations"], batch["whitened"].to_pylist(), strict=True):
                found = np.frombuffer(data).reshape(BLOCK_ROWS, k)[:len(ids)]
                yield pa.record_batch({
                    "vec_id": ids.values, "deviation": deviations.values,
                    "whitened": pa.array([[v if ok else None for v, ok in zip(row, real, strict=True)] for row in found.tolist()], pa.list_(pa.float64()))})

    unpacked = owners.join(results, "block").select("ids", "deviations", "whitened").mapInArrow(
        unpack, "vec_id long, deviation long, whitened array<double>")
    return unpacked.select("vec_id", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                           F.lit(explained).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))
