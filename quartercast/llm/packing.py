"""Training sequences of fixed length whose sources keep to target proportions.

Every source has a queue of encoded documents. A window of the sequence length is
filled by deficit round-robin: each queue is credited its share of the window and sends
tokens up to its credit, a queue with too little credit for a worthwhile piece waits,
and what it is owed carries over to the next window.

The queues are laid along one clock on which all of them advance at their target rates.
Equal stretches of the clock are packed by tasks of their own, and what a stretch owes
each queue at its start is carried in from the clock, so the proportions hold however the
documents are stored. Documents may be cut; every token lies in exactly one sequence.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quartercast.llm.words import WordEncoder
from quartercast.session import new_work_path

_ENCODED = "part int, queue int, before long, doc_id long, n_tokens long, ids binary"
_CUT = "stretch long, queue int, position long, owed double, doc_id long, start long, doc_tokens long, ids binary"
_PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
           "queue int, ids binary")
_LARGE_SHARE = 0.01  # sources above it, at most 100 of them, have a queue of their own


@dataclass
class Clock:
    """Where each queue stands when a given number of tokens has been sent in all.

    Queue ``q`` sends ``rates[q]`` tokens per tick until its ``totals[q]`` are gone.
    """

    totals: list[int]
    rates: list[float]
    stretch_tokens: int

    def __post_init__(self):
        ends = np.array([t / r if t else 0.0 for t, r in zip(self.totals, self.rates)])
        self._ticks = np.unique([0.0, *ends])
        self._sent = np.array([sum(min(t, r * tick) for t, r in zip(self.totals, self.rates)) for tick in self._ticks])
        self.stretches = max(1, -(-sum(self.totals) // self.stretch_tokens))

    def target(self, queue: int, stretch: int) -> float:
        """Tokens that the queue should have sent when the stretch begins."""
        if stretch >= self.stretches:
            return float(self.totals[queue])
        tick = np.interp(self._sent[-1] * stretch / self.stretches, self._sent, self._ticks)
        return min(float(self.totals[queue]), self.rates[queue] * float(tick))

    def stretch_of(self, queue: int, position: int) -> int:
        """The stretch that sends the queue's token at ``position``."""
        sent = np.interp(position / self.rates[queue], self._ticks, self._sent)
        stretch = max(0, int(sent / self._sent[-1] * self.stretches) - 1)
        while int(self.target(queue, stretch + 1)) <= position:
            stretch += 1
        return stretch


def _queues(docs: DataFrame, targets: dict[str, float]) -> dict[str | None, int]:
    """The queue number of each source that has its own; all others share the last queue."""
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("size"))
    total = sizes.agg(F.sum("size")).first()[0] or 1
    large = sizes.where(F.col("size") > _LARGE_SHARE * total).select("source").collect()
    return {source: i for i, source in enumerate(sorted({*targets, *(r.source for r in large)}, key=str))}


def _encode(docs: DataFrame, vocabulary_file: str, end_id: int, queues: dict, path: str) -> int:
    """Write each document's ids with its place in its queue; returns the bytes per id."""
    with open(vocabulary_file, encoding="utf-8") as file:
        text = file.read()
    definition = docs.sparkSession.sparkContext.broadcast(text)
    width = 2 if max(WordEncoder.shared(text).largest_id, end_id) < 2 ** 16 else 4
    end = struct.pack("<I", end_id)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.shared(definition.value)
        sent = [0] * (len(queues) + 1)
        for batch in batches:
            encoded = [np.frombuffer(ids + end, "<u4").astype(f"<u{width}") for ids in encoder.encode_all(batch["text"])]
            queue = [queues.get(source, len(queues)) for source in batch["source"].to_pylist()]
            before = []
            for q, ids in zip(queue, encoded):
                before.append(sent[q])
                sent[q] += len(ids)
            yield pa.RecordBatch.from_arrays(
                [batch["part"], pa.array(queue, pa.int32()), pa.array(before, pa.int64()), batch["doc_id"],
                 pa.array(map(len, encoded), pa.int64()), pa.array([ids.tobytes() for ids in encoded], pa.binary())],
                ["part", "queue", "before", "doc_id", "n_tokens", "ids"])

    (docs.select("doc_id", "source", "text", F.spark_partition_id().alias("part"))
     .mapInArrow(encode, _ENCODED).write.parquet(path))
    return width


def _cut(clock: Clock, width: int):
    """Documents cut where one stretch of the clock ends and the next begins."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for queue, at, doc_id, total, ids in zip(*(batch[c].to_pylist() for c in (
                    "queue", "position", "doc_id", "n_tokens", "ids"))):
                start, stretch = 0, clock.stretch_of(queue, at)
                while start < total:
                    stop = min(total, int(clock.target(queue, stretch + 1)) - at)
                    if stop > start:
                        target = clock.target(queue, stretch)
                        rows.append((stretch, queue, at + start, target - int(target), doc_id, start, total,
                                     ids[width * start:width * stop]))
                        start = stop
                    stretch += 1
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (
                        pa.int64(), pa.int32(), pa.int64(), pa.float64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                    ["stretch", "queue", "position", "owed", "doc_id", "start", "doc_tokens", "ids"])
    return cut


def window_sizes(tokens: int, length: int) -> list[int]:
    """Full windows and, for what remains, shorter ones at powers of two, which need no padding."""
    rest = tokens % length
    return [length] * (tokens // length) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def fill_windows(queues: list[list[int]], owed: list[float], length: int, piece: int) -> Iterator[tuple]:
    """Pack documents, given by their numbers of tokens, queue by queue.

    Yields (window, offset, queue, document, start, tokens). ``owed`` is each queue's
    credit at the start. A queue sends ``piece`` tokens at least, unless its document
    or the window ends before.
    """
    total = sum(map(sum, queues))
    shares = [sum(queue) / total for queue in queues]
    credit, at = list(owed), [(0, 0)] * len(queues)
    for window, size in enumerate(window_sizes(total, length)):
        credit = [c + size * share for c, share in zip(credit, shares)]
        sent: dict[tuple[int, int], list[int]] = {}  # start and tokens of each (queue, document)
        room = size

        def send(q: int, most: int) -> None:
            nonlocal room
            doc, start = at[q]
            tokens = min(queues[q][doc] - start, most, room)
            at[q] = (doc, start + tokens) if start + tokens < queues[q][doc] else (doc + 1, 0)
            credit[q] -= tokens
            room -= tokens
            sent.setdefault((q, doc), [start, 0])[1] += tokens

        # Another queue goes first in each window, so that none is always cut by its end.
        for q in (*range(window % len(queues), len(queues)), *range(window % len(queues))):
            while room and at[q][0] < len(queues[q]):
                doc, start = at[q]
                if credit[q] < min(queues[q][doc] - start, piece):
                    break
                send(q, int(credit[q]))
        while room:
            waiting = [q for q in range(len(queues)) if at[q][0] < len(queues[q])]
            # A small remainder goes to a queue that already sends, on credit of later windows.
            sending = [q for q in waiting if 2 * room < piece and any(q == other for other, _ in sent)]
            send(max(sending or waiting, key=credit.__getitem__), piece)
        offset = 0
        for (q, doc), (start, tokens) in sent.items():
            yield window, offset, q, doc, start, tokens
            offset += tokens


def _pack(length: int, piece: int, width: int):
    def pack(stretch: pa.Table) -> pa.Table:
        rows = stretch.sort_by([("queue", "ascending"), ("position", "ascending")])
        ids = [np.frombuffer(x, f"<u{width}") for x in rows["ids"].to_pylist()]
        queue = rows["queue"].to_numpy()
        starts = np.flatnonzero(np.r_[True, queue[1:] != queue[:-1]])
        sizes = [[len(x) for x in ids[a:b]] for a, b in zip(starts, [*starts[1:], len(ids)])]
        owed = [rows["owed"][int(a)].as_py() for a in starts]
        window, offset, q, doc, start, tokens = map(np.array, zip(*fill_windows(sizes, owed, length, piece)))
        row = starts[q] + doc
        cut = rows.select(["doc_id", "start", "doc_tokens", "queue"]).take(row)
        return pa.table({
            "doc_id": cut["doc_id"], "start": pa.array(cut["start"].to_numpy() + start), "length": pa.array(tokens),
            "doc_tokens": cut["doc_tokens"],
            "sequence_id": pa.array((rows["stretch"][0].as_py() << 20) + window), "offset": pa.array(offset),
            "queue": cut["queue"],
            "ids": pa.array([ids[r][s:s + n].astype("<u4").tobytes() for r, s, n in zip(row, start, tokens)], pa.binary())})
    return pack


def pack_documents(docs: DataFrame, vocabulary_file: str, length: int = 4096, end_id: int = 2,
                   targets: dict[str, float] | None = None, piece: int = 256,
                   stretch_tokens: int = 1 << 20) -> DataFrame:
    """Pack whole documents into sequences of ``length`` tokens, mixing their sources.

    ``docs`` has ``doc_id``, ``text`` and ``source``. Each text is encoded and closed with
    ``end_id``; a NULL or empty one is that id alone. ``targets`` gives sources a share of
    the tokens; the others divide what is left by their size, and without targets every
    source keeps its share of the corpus. When a source runs out, the rest go on in
    proportion. A NULL source is a source of its own; those under 1% of the text share a
    queue. Repeated ids are packed row by row, and other columns are ignored.

    Returns a row per piece: ``doc_id``, ``start`` (the document's ids before it), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, ``queue`` and ``ids`` (32-bit
    little-endian). Sequences shorter than ``length`` have a power of two of tokens; there are a
    few in each stretch of about ``stretch_tokens``.
    """
    targets = targets or {}
    queues = _queues(docs, targets)
    path = new_work_path(docs.sparkSession, "encoded")
    width = _encode(docs, vocabulary_file, end_id, queues, path)
    encoded = docs.sparkSession.read.schema(_ENCODED).parquet(path)

    # A row per writing task and queue: small enough to send to every task.
    parts = encoded.groupBy("part", "queue").agg(F.sum("n_tokens").alias("tokens"))
    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", "queue", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("offset"))
    totals = [0] * (len(queues) + 1)
    for row in parts.groupBy("queue").agg(F.sum("tokens").alias("tokens")).collect():
        totals[row.queue] = row.tokens
    named = {queues[source]: share for source, share in targets.items()}
    unnamed = sum(t for q, t in enumerate(totals) if q not in named) or 1
    left = max(1 - sum(named.values()), 1e-9)
    clock = Clock(totals, [named.get(q) or left * max(t, 1) / unnamed for q, t in enumerate(totals)], stretch_tokens)

    return (encoded.join(F.broadcast(offsets), ["part", "queue"])
            .select("queue", (F.col("offset") + F.col("before")).alias("position"), "doc_id", "n_tokens", "ids")
            .mapInArrow(_cut(clock, width), _CUT)
            .groupBy("stretch").applyInArrow(_pack(length, piece, width), _PIECES))
