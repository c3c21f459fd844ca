"""Exact nearest vectors by inner product, with branch and bound over dimensions.

Vectors are packed into blocks that hold one dimension after another. Scores are
accumulated a few dimensions at a time; the length of what remains of two vectors
bounds how much their score can still change, so candidates that cannot reach a
query's best ``k`` any more are compacted away before the next dimensions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_EXACT = 2 ** 53  # whole numbers up to here are exact as doubles
_PACKED = "block int, dims int, ids binary, columns binary"
_TYPES = {2: "i2", 4: "i4", 8: "f8"}  # of packed values, by their size in bytes
_PAIRS_PER_TASK = 64


def _narrow(values: np.ndarray) -> np.ndarray:
    """Whole numbers in the smallest of the packed types that holds them all."""
    largest = np.abs(values).max(initial=0)
    return np.ascontiguousarray(values, "i2" if largest < 2 ** 15 else "i4" if largest < 2 ** 31 else "f8")


def _unpack(packed: bytes, dims: int, rows: int) -> np.ndarray:
    return np.frombuffer(packed, _TYPES[len(packed) // (dims * rows)]).reshape(dims, rows).astype("f8")


def _pack(scale: int):
    """Whole-number vectors of each (block, number of dimensions) as one row."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[list, list]] = {}
        current = None

        def flush() -> Iterator[pa.RecordBatch]:
            for dims, (ids, rows) in held.items():
                columns = np.floor(scale * np.array(rows, "f8")).T
                yield pa.RecordBatch.from_arrays(
                    [pa.array([current], pa.int32()), pa.array([dims], pa.int32()),
                     pa.array([np.array(ids, "i8").tobytes()], pa.binary()),
                     pa.array([_narrow(columns).tobytes()], pa.binary())],
                    ["block", "dims", "ids", "columns"])
            held.clear()

        for batch in batches:
            for block, vec_id, vector in zip(*(batch.column(i) for i in range(3))):
                if block.as_py() != current:
                    yield from flush()
                    current = block.as_py()
                values = vector.values.to_numpy(zero_copy_only=False)
                ids, rows = held.setdefault(len(values), ([], []))
                ids.append(vec_id.as_py())
                rows.append(values)
        yield from flush()
    return pack


def _blocks(vectors: DataFrame, rows_per_block: int, scale: int) -> tuple[DataFrame, int]:
    count = max(1, math.ceil(vectors.count() / rows_per_block))
    dealt = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int").alias("block"),
                           "vec_id", "embedding")
    return (dealt.repartition("block").sortWithinPartitions("block")
            .mapInArrow(_pack(scale), _PACKED)), count


def _best(query: np.ndarray, columns: np.ndarray, tails: np.ndarray, alive: np.ndarray,
          scores: np.ndarray, k: int, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Candidates that may be among the ``k`` best of one query, with exact scores.

    ``scores`` are those of ``alive`` over the first ``step`` dimensions. ``tails[j]`` is
    each candidate's length over the dimensions from ``j * step`` on.
    """
    for j, at in enumerate(range(0, len(query), step)):
        if j:
            scores = scores + query[at:at + step] @ columns[at:at + step, alive]
        if len(alive) <= k or at + step >= len(query):
            continue
        rest = np.linalg.norm(query[at + step:]) * tails[j + 1, alive] * (1 + 1e-9) + 1e-3
        least = np.partition(scores - rest, len(alive) - k)[len(alive) - k]
        keep = scores + rest >= least
        alive, scores = alive[keep], scores[keep]
    return alive, scores


def _search(k: int, step: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                dims, query_ids, queries, ids, columns = (batch.column(i)[row].as_py() for i in range(5))
                query_ids, ids = np.frombuffer(query_ids, "i8"), np.frombuffer(ids, "i8")
                queries, columns = _unpack(queries, dims, len(query_ids)).T, _unpack(columns, dims, len(ids))
                # Dimensions with most mass first, so that little remains early.
                order = np.argsort(-np.square(columns).sum(1), kind="stable")
                queries, columns = queries[:, order], columns[order]
                largest = np.abs(queries).max(initial=0) * np.abs(columns).max(initial=0)
                exact = largest * max(dims, 1) < _EXACT
                tails = np.sqrt(np.stack([np.square(columns[at:]).sum(0)
                                          for at in range(0, dims + step, step)]))
                begun = queries[:, :step] @ columns[:step] if exact else queries
                found = []
                for query_id, query, first_scores in zip(query_ids, queries, begun):
                    alive = np.flatnonzero(ids != query_id)
                    if exact:
                        alive, scores = _best(query, columns, tails, alive, first_scores[alive], k, step)
                        scores = scores.astype("i8")
                    else:  # values too large for doubles: whole numbers throughout
                        whole = [int(x) for x in query]
                        sums = [sum(a * int(b) for a, b in zip(whole, columns[:, c])) for c in alive]
                        scores = np.array([min(max(s, -2 ** 63), 2 ** 63 - 1) for s in sums], "i8")
                    first = np.lexsort((ids[alive], ~scores))[:k]
                    found.append((np.full(len(first), query_id), ids[alive[first]], scores[first]))
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(part)) for part in zip(*found)],
                        ["query_id", "vec_id", "score"])
    return search


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector whose components are all finite numbers."""
    return vectors.select("vec_id", "embedding").where(
        "vec_id IS NOT NULL AND embedding IS NOT NULL AND size(embedding) > 0 AND "
        "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024,
                query_rows: int = 1024, block_rows: int = 4096, step: int = 16) -> DataFrame:
    """The ``k`` highest inner products of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``; components become
    ``floor(scale * x)``. Equal scores go to the smaller ``vec_id``. A query is not
    compared with rows of its own id, nor with vectors of another length. Rows that
    ``usable_vectors`` leaves out take no part.

    Every block of queries meets every block of vectors. The pairs of blocks are
    shuffled to tasks by their numbers; neither table is ever broadcast or gathered.
    """
    candidates, n_candidates = _blocks(usable_vectors(vectors), block_rows, scale)
    asked, n_queries = _blocks(usable_vectors(queries), query_rows, scale)
    candidates = candidates.select(F.col("block").alias("candidate_block"), "dims", "ids", "columns",
                                   F.explode(F.sequence(F.lit(0), F.lit(n_queries - 1))).alias("query_block"))
    asked = asked.select(F.col("block").alias("query_block"), "dims", F.col("ids").alias("query_ids"),
                         F.col("columns").alias("queries"),
                         F.explode(F.sequence(F.lit(0), F.lit(n_candidates - 1))).alias("candidate_block"))
    # Repeated blocks compress so well that Spark takes them for a small table, which a
    # merge join never broadcasts. A set number of tasks is not merged into a few either.
    pairs, key = n_queries * n_candidates, ["query_block", "candidate_block", "dims"]
    tasks = max(min(pairs, 4 * vectors.sparkSession.sparkContext.defaultParallelism), -(-pairs // _PAIRS_PER_TASK))
    found = (asked.repartition(tasks, *key).hint("merge").join(candidates.repartition(tasks, *key), key)
             .select("dims", "query_ids", "queries", "ids", "columns")
             .mapInArrow(_search(k, step), "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
