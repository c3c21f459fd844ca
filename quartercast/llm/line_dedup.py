"""Lines that repeat across documents, kept in the first document only.

Line hashes are range-partitioned and sorted by (hash, document, position), so
one pass over a partition sees each line's first document before the others.
The range bounds include the document, so a line that every document holds is
spread over many tasks; the few lines that straddle a bound are settled from a
table with one row per partition. The result is a compressed bitmap of kept
lines per document, not text.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartercast.session import materialize

_SPACE = b" \t\n\x0b\x0c\r"
_LINE = "high long, low long, doc_id long, position int, text_id int"


def line_key(line: bytes) -> bytes:
    """The line without surrounding ASCII white space, A-Z in lower case."""
    return line.strip(_SPACE).lower()


def _hash_lines(min_chars: int) -> Callable:
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, doc_ids, positions, text_ids = [], [], [], []
            for doc_id, text, text_id in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                for position, line in enumerate((text.as_py() or "").encode().split(b"\n")):
                    key = line_key(line)
                    if len(key) >= min_chars and len(key.decode()) >= min_chars:
                        digests.append(xxhash.xxh3_128_digest(key))
                        doc_ids.append(doc_id)
                        positions.append(position)
                        text_ids.append(text_id)
            halves = np.frombuffer(b"".join(digests), ">i8").astype("i8").reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy()),
                 pa.array(doc_ids, pa.int64()), pa.array(positions, pa.int32()), pa.array(text_ids, pa.int32())],
                ["high", "low", "doc_id", "position", "text_id"])
    return hashed


def _bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per partition: its first and last hash, each with its first document here."""
    first = last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        part, high, low, doc = (batch.column(i).to_numpy() for i in range(4))
        if first is None:
            first = last = (high[0], low[0], doc[0])
        if (high[-1], low[-1]) != last[:2]:
            start = np.flatnonzero((high != high[-1]) | (low != low[-1]))
            at = start[-1] + 1 if len(start) else 0
            last = (high[-1], low[-1], doc[at])
        where = part[0]
    if first is not None:
        row = [where, *first, *last]
        yield pa.RecordBatch.from_arrays(
            [pa.array([int(x)], pa.int64()) for x in row],
            ["part", "first_high", "first_low", "first_doc", "last_high", "last_low", "last_doc"])


def _owners(rows: list) -> dict[int, tuple[int, int, int]]:
    """For each partition that starts within a line's run: the line and its first document."""
    carried, running = {}, None
    for row in sorted(rows, key=lambda r: r.part):
        if running and running[:2] == (row.first_high, row.first_low):
            carried[row.part] = running
        if (row.last_high, row.last_low) != (running or ())[:2]:
            running = (row.last_high, row.last_low, row.last_doc)
    return carried


def _later_lines(carried: dict[int, tuple[int, int, int]]) -> Callable:
    """Keep the rows whose line was first seen in another document."""
    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running = None
        for batch in batches:
            if not batch.num_rows:
                continue
            part, high, low, doc, position, text_id = (batch.column(i).to_numpy() for i in range(6))
            running = running or carried.get(int(part[0]))
            new = np.ones(len(high), bool)
            new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
            owner = doc[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
            if running and running[:2] == (high[0], low[0]):
                run = np.flatnonzero(new)[1:2]
                owner[:run[0] if len(run) else len(owner)] = running[2]
            running = (high[-1], low[-1], owner[-1])
            later = doc != owner
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[later]), pa.array(text_id[later]), pa.array(position[later])],
                ["doc_id", "text_id", "position"])
    return stream


def repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """``doc_id``, ``text_id`` and ``position`` (from 0) of lines that an earlier document holds.

    Only lines whose key has ``min_chars`` characters count. The first document
    is the one with the smallest ``doc_id``; it keeps all its copies of the line.
    Rows that share a ``doc_id`` are one document and differ by ``text_id``.
    Rows without a ``doc_id`` are left out, so their lines are neither removed
    nor a reason to remove others.
    """
    lines = (docs.select("doc_id", "text", F.hash("text").alias("text_id")).where("doc_id IS NOT NULL")
             .mapInArrow(_hash_lines(min_chars), _LINE))
    order = ["high", "low", "doc_id", "position"]
    ordered = materialize(lines.repartitionByRange(*order).sortWithinPartitions(*order)
                          .select(F.spark_partition_id().cast("long").alias("part"), *order, "text_id"))
    ends = ordered.mapInArrow(_bounds, "part long, first_high long, first_low long, first_doc long, "
                                       "last_high long, last_low long, last_doc long")
    carried = _owners(ends.collect())  # at most one row per partition
    return ordered.mapInArrow(_later_lines(carried), "doc_id long, text_id int, position int")


def keep_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """``doc_id``, ``text_id`` and ``keep``, a compressed bitmap of the lines to keep.

    Bit ``i`` stands for line ``i``; lines beyond the bitmap are kept, and a
    document without a row here keeps every line. ``decode_bitmap`` reads it.
    """
    @F.udf("binary")
    def encode(positions):
        keep = np.ones(max(positions) // 8 * 8 + 8, bool)
        keep[positions] = False
        return zlib.compress(np.packbits(keep, bitorder="little").tobytes())

    return (repeated_lines(docs, min_chars).groupBy("doc_id", "text_id")
            .agg(F.collect_list("position").alias("positions"))
            .select("doc_id", "text_id", encode("positions").alias("keep")))


def decode_bitmap(keep: bytes | None, n_lines: int) -> np.ndarray:
    """Which of a document's ``n_lines`` lines to keep."""
    kept = np.ones(n_lines, bool)
    if keep:
        bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), "u1"), bitorder="little")[:n_lines]
        kept[:len(bits)] = bits.astype(bool)
    return kept


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator]:
    for batch in batches:
        for doc_id, text, keep in zip(*(batch.column(i) for i in range(3))):
            lines = (text.as_py() or "").split("\n")
            kept = decode_bitmap(keep.as_py(), len(lines))
            yield doc_id.as_py(), lines, "\n".join([x for x, k in zip(lines, kept) if k]), int((~kept).sum())


def _with_bitmaps(docs: DataFrame, min_chars: int) -> DataFrame:
    """``docs`` with each row's bitmap as ``_keep``, NULL where it keeps all lines."""
    keep = keep_bitmaps(docs, min_chars).select("doc_id", F.col("text_id").alias("_text_id"), F.col("keep").alias("_keep"))
    return docs.withColumn("_text_id", F.hash("text")).join(keep, ["doc_id", "_text_id"], "left")


def deduplicated_digests(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Per document: ``doc_id``, ``n_lines``, ``n_dropped`` and ``kept_sha256``.

    ``n_lines`` counts the lines before any is dropped (a NULL or empty text is
    one empty line); ``kept_sha256`` is the digest of the kept lines' UTF-8 text.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc_id, len(lines), dropped, hashlib.sha256(text.encode()).hexdigest())
                    for doc_id, lines, text, dropped in _apply([batch])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], kind) for i, kind in
                 enumerate([pa.int64(), pa.int64(), pa.int64(), pa.string()])],
                ["doc_id", "n_lines", "n_dropped", "kept_sha256"])

    return (_with_bitmaps(docs.select("doc_id", "text"), min_chars).select("doc_id", "text", "_keep")
            .mapInArrow(digest, "doc_id long, n_lines long, n_dropped long, kept_sha256 string"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """``docs`` with repeated lines cut out of ``text``.

    Every row stays, also one that loses all its lines, which has an empty text.
    A text that loses nothing is unchanged, NULL included.
    """
    @F.udf("string")
    def cut(text, keep):
        if text is None or keep is None:
            return text
        lines = text.split("\n")
        return "\n".join([x for x, k in zip(lines, decode_bitmap(keep, len(lines))) if k])

    return _with_bitmaps(docs, min_chars).withColumn("text", cut("text", "_keep")).select(*docs.columns)
