"""Vectors turned into uncorrelated components of unit variance.

The covariance is summed up by the tasks that hold the vectors. Its eigenvectors are first
found in single precision, which costs little, and then corrected by a few matrix products
in double precision (the iteration of Ogita and Aishima). Eigenvalues too close together for
that are taken out as a small problem of their own.

Repeated vectors count once in all statistics, so copies do not bend the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartercast.session import new_work_path

_USABLE = ("embedding IS NOT NULL AND size(embedding) > 0 AND "
           "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
_WHITENED = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, "
             "explained double, identity_error double")

_CLOSE = 1e-6  # of the matrix's norm


def _close_runs(values: np.ndarray, gap: float) -> list[slice]:
    """Runs of two or more ordered values that lie within ``gap`` of the next."""
    ends = [*np.flatnonzero(np.abs(np.diff(values)) > gap) + 1, len(values)]
    return [slice(a, b) for a, b in zip([0, *ends], ends) if b - a > 1]


def eigenvectors(matrix: np.ndarray, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix.

    Single precision to start with, double precision when done: each step corrects the
    vectors by what is left off the diagonal, divided by the distance of the eigenvalues.
    """
    size = np.abs(matrix).max(initial=0.0)
    if size == 0:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    a = matrix / size
    x = np.linalg.eigh(a.astype("f4"))[1][:, ::-1].astype("f8")
    one, norm, last = np.eye(len(a)), np.linalg.norm(a), np.inf
    for _ in range(steps):
        skew = one - x.T @ x
        image = x.T @ a @ x
        image = (image + image.T) / 2
        values = np.diag(image) / (1 - np.diag(skew))
        off = np.linalg.norm(image - np.diag(values)) + norm * np.linalg.norm(skew)
        # Closer than this, rounding would turn the vectors at random.
        close = max(2 * off, _CLOSE * norm)
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > close
        change = np.where(apart, (image + values[None, :] * skew) / np.where(apart, gaps, 1), skew / 2)
        x = x + x @ change
        for run in _close_runs(values, close):
            part = x[:, run]
            middle = values[run].mean()
            x[:, run] = part @ np.linalg.eigh(part.T @ (a @ part - middle * part))[1][:, ::-1]
        left = np.abs(change).max()
        if left > last / 2:
            break
        last = left
    x = x + x @ (one - x.T @ x) / 2
    values = np.diag(x.T @ a @ x)
    order = np.argsort(-values, kind="stable")
    return values[order] * size, x[:, order]


def _summed(vectors: DataFrame, sums: Callable[[np.ndarray], np.ndarray], dims: int) -> np.ndarray:
    """The sum of ``sums(rows)`` over all batches of whole-number vectors.

    Each task adds up its own batches. The rows of the results are then added up apart from
    each other, so the driver gets one matrix, however many tasks there are.
    """
    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = sums(_whole(batch["whole"], dims))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))],
                                             ["row", "sums"])

    def per_row(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, values in zip(batch["row"].to_pylist(), batch["sums"]):
                total[row] = total.get(row, 0) + values.values.to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()),
                                          pa.array(list(total.values()), pa.list_(pa.float64()))], ["row", "sums"])

    kind = "row int, sums array<double>"
    rows = vectors.mapInArrow(per_task, kind).repartition("row").mapInArrow(per_row, kind).collect()
    return np.array([r.sums for r in sorted(rows)])


def _whole(column: pa.Array, dims: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(-1, dims).astype("i8")


def _whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Usable vectors with ``whole``, their entries as ``floor(scale * entry)``, 32 bits each."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for vector in batch["embedding"]:
                whole = np.floor(scale * vector.values.to_numpy().astype("f8"))
                if np.abs(whole).max() >= 2 ** 31:
                    raise ValueError("an entry is too large to be counted in whole numbers")
                packed.append(whole.astype("<i4").tobytes())
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(packed, pa.binary())], ["vec_id", "whole"])

    return vectors.where(_USABLE).select("vec_id", "embedding").mapInArrow(convert, "vec_id long, whole binary")


def whiten(vectors: DataFrame, components: int = 16, scale: int = 64) -> DataFrame:
    """Project each vector on the strongest components, each scaled to unit variance.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored. Entries are counted
    in whole steps of 1 / ``scale``, which makes equal vectors equal exactly. Rows whose vector
    is NULL, empty or holds a NULL or non-finite entry are left out; repeated ids keep their
    rows. All vectors must have one length, else it is an error. The mean and covariance are
    those of the distinct vectors; a constant added to all entries would change nothing.

    Returns a row per vector and component (from 1, by falling variance): ``n`` distinct vectors,
    ``deviation`` (the sum over dimensions of the squares of n times the entry minus the
    column's sum, exact), ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the covariance of the distinct whitened vectors is from the
    identity). Components without variance cannot be scaled and are left out, so a single
    distinct vector gives no rows.
    """
    spark = vectors.sparkSession
    whole = _whole_vectors(vectors, scale)
    path = new_work_path(spark, "distinct_vectors")
    whole.select("whole").distinct().write.parquet(path)
    distinct = spark.read.schema("whole binary").parquet(path)

    widths = distinct.agg(F.min(F.length("whole")), F.max(F.length("whole")), F.count("*")).first()
    n = widths[2]
    if not n:
        return spark.createDataFrame([], _WHITENED)
    if widths[0] != widths[1]:
        raise ValueError(f"vectors have between {widths[0] // 4} and {widths[1] // 4} entries")
    dims = widths[0] // 4
    # Whole numbers up to 2**53 add up exactly as doubles.
    column_sums = _summed(distinct, lambda rows: rows.sum(0, keepdims=True).astype("f8"), dims)[0].astype("i8")

    def centred(rows: np.ndarray) -> np.ndarray:
        return (n * rows - column_sums) / n  # rounded once, after the exact difference

    covariance = _summed(distinct, lambda rows: centred(rows).T @ centred(rows), dims) / n
    variances, directions = eigenvectors(covariance)
    kept = np.flatnonzero(variances[:components] > dims * 4 * np.finfo("f8").eps * max(variances[0], 0))
    if not len(kept):
        return spark.createDataFrame([], _WHITENED)
    project = directions[:, kept] / np.sqrt(variances[kept])
    explained = variances[kept] / np.trace(covariance)

    def squares(rows: np.ndarray) -> np.ndarray:
        made = centred(rows) @ project
        return made.T @ made

    error = float(np.abs(_summed(distinct, squares, dims) / n - np.eye(len(kept))).max())

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _whole(batch["whole"], dims)
            apart = n * rows - column_sums
            if np.abs(apart).max(initial=0) < 2 ** 31 / dims ** 0.5:
                deviation = np.square(apart).sum(1).tolist()
            else:  # beyond 64 bits: whole numbers of any size
                deviation = [sum(int(v) ** 2 for v in row) for row in apart]
            size = len(rows) * len(kept)
            spread = np.repeat(np.arange(len(rows)), len(kept))
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(pa.array(spread)), pa.array(np.tile(kept + 1, len(rows)), pa.int32()),
                 pa.array(np.full(size, n), pa.int64()),
                 pa.array([Decimal(d) for d in deviation], pa.decimal128(38, 0)).take(pa.array(spread)),
                 pa.array((centred(rows) @ project).ravel()), pa.array(np.tile(explained, len(rows))),
                 pa.array(np.full(size, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return whole.mapInArrow(convert, _WHITENED)
