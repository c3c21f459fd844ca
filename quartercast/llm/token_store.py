"""Token ids stored as directly addressable codes.

An id is split into 8-bit chunks, lowest first. Level 0 holds the first chunk of
every id, level 1 the second chunk of the ids that have one, and so on. Each
level has a continuation bitmap, which says which of its ids go on to the next
level, and a rank directory with the number of set bits before each 512-bit
block. Token ``i`` is then read with one rank query per level, and nothing else
is decoded.

A store is a Parquet folder with one row per segment of consecutive documents.
Parquet gives whole-file commits on any file system Spark can write, so a lost
executor leaves no partial segment behind.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartercast.llm.words import WordEncoder

_BLOCK = 64  # bytes of bitmap for each entry of the rank directory


def pack(ids: np.ndarray) -> bytes:
    """Directly addressable codes of an array of unsigned 32-bit ids."""
    rest = np.ascontiguousarray(ids, "<u4")
    levels = []
    while True:
        chunks = (rest & 0xFF).astype("u1")
        more = rest > 0xFF
        bitmap = np.packbits(more, bitorder="little")
        ones = np.bitwise_count(bitmap).astype("<u8")
        blocks = np.add.reduceat(ones, np.arange(0, len(ones), _BLOCK)) if len(ones) else ones
        directory = np.concatenate([[0], np.cumsum(blocks)[:-1]]).astype("<u8")[:len(blocks)]
        levels.append((len(chunks), directory.tobytes(), bitmap.tobytes(), chunks.tobytes()))
        if not more.any():
            break
        rest = rest[more] >> 8
    head = struct.pack("<I", len(levels)) + b"".join(struct.pack("<Q", n) for n, *_ in levels)
    return head + b"".join(part for _, *parts in levels for part in parts)


class Codes:
    """Reads packed codes: one id, a range of ids, or all of them."""

    def __init__(self, packed: bytes):
        (count,) = struct.unpack_from("<I", packed)
        sizes = struct.unpack_from(f"<{count}Q", packed, 4)
        at = 4 + 8 * count
        self.levels = []
        for n in sizes:
            width = (n + 7) // 8
            blocks = (width + _BLOCK - 1) // _BLOCK
            directory = np.frombuffer(packed, "<u8", blocks, at)
            bitmap = np.frombuffer(packed, "u1", width, at + 8 * blocks)
            chunks = np.frombuffer(packed, "u1", n, at + 8 * blocks + width)
            at += 8 * blocks + width + n
            self.levels.append((directory, bitmap, chunks))

    def __len__(self) -> int:
        return len(self.levels[0][2])

    @staticmethod
    def _rank(directory: np.ndarray, bitmap: np.ndarray, i: int) -> int:
        """Set bits before position ``i``."""
        if i >= 8 * len(bitmap):
            i, extra = 8 * len(bitmap) - 1, int(bitmap[-1] >> 7) if len(bitmap) else 0
            if i < 0:
                return 0
        else:
            extra = 0
        block = i // (8 * _BLOCK)
        whole = bitmap[block * _BLOCK:i // 8]
        partial = int(bitmap[i // 8]) & ((1 << (i % 8)) - 1)
        return int(directory[block]) + int(np.bitwise_count(whole).sum()) + partial.bit_count() + extra

    def __getitem__(self, i: int) -> int:
        """Token ``i``, read without decoding its neighbours."""
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = 0
        for level, (directory, bitmap, chunks) in enumerate(self.levels):
            value |= int(chunks[i]) << (8 * level)
            if not bitmap[i // 8] >> (i % 8) & 1:
                break
            i = self._rank(directory, bitmap, i)
        return value

    def slice(self, start: int, stop: int) -> np.ndarray:
        """Tokens ``start`` to ``stop`` as unsigned 32-bit integers."""
        out = np.zeros(stop - start, "<u4")
        places = np.arange(stop - start)
        for level, (directory, bitmap, chunks) in enumerate(self.levels):
            if start == stop:
                break
            out[places] |= chunks[start:stop].astype("<u4") << np.uint32(8 * level)
            first = start // 8
            bits = np.unpackbits(bitmap[first:(stop + 7) // 8], bitorder="little")
            places = places[bits[start - 8 * first:stop - 8 * first].astype(bool)]
            start = self._rank(directory, bitmap, start)
            stop = start + len(places)
        return out


_SEGMENT = ("part int, first_token long, n_tokens long, doc_ids array<long>, "
            "lengths array<long>, codes binary")


def write_tokens(docs: DataFrame, vocabulary_file: str, path: str, end_id: int = 2,
                 segment_tokens: int = 1 << 16) -> None:
    """Encode every text, close it with ``end_id`` and store the ids at ``path``.

    Documents are stored in ascending ``doc_id`` order, whole within a segment;
    a segment ends once it holds ``segment_tokens``. A NULL or empty text is
    stored as its end id alone. Repeated ids keep all their rows; other columns
    are ignored.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = struct.pack("<I", end_id)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.shared(definition.value)
        part, written = 0, 0
        doc_ids: list[int | None] = []
        texts: list[bytes] = []
        held = 0

        def segment() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            columns = [[part], [written], [len(ids)], [doc_ids],
                       [[len(t) // 4 for t in texts]], [pack(ids)]]
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()),
                     pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                ["part", "first_token", "n_tokens", "doc_ids", "lengths", "codes"])

        for batch in batches:
            encoded = encoder.encode_all(batch.column("text"))
            for doc_id, place, ids in zip(batch.column("doc_id").to_pylist(),
                                          batch.column("part").to_pylist(), encoded):
                part = place
                doc_ids.append(doc_id)
                texts.append(ids + end)
                held += len(texts[-1]) // 4
                if held >= segment_tokens:
                    yield segment()
                    written, held, doc_ids, texts = written + held, 0, [], []
        if texts:
            yield segment()

    ordered = (docs.select("doc_id", "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id").withColumn("part", F.spark_partition_id()))
    ordered.mapInArrow(encode, _SEGMENT).write.parquet(path)


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The store's segments with ``start``, the position of each one's first token.

    Partition totals are summed in one ordered pass; that table has one row per
    partition of the write, so it is small whatever the number of tokens.
    """
    segments = spark.read.schema(_SEGMENT).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (segments.groupBy("part").agg(F.sum("n_tokens").alias("total"))
               .select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset")))
    return (segments.join(F.broadcast(offsets), "part")
            .withColumn("start", F.col("offset") + F.col("first_token")).drop("offset"))


def document_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each stored document lies and a checksum of its ids, read from the store.

    Columns: ``doc_id``, ``start`` (tokens of all documents before it),
    ``n_tokens`` (with the end id) and ``ids_crc32`` (of the ids as 32-bit
    little-endian integers).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids, lengths, packed, start = (batch.column(i)[row].as_py() for i in range(4))
                codes = Codes(packed)
                ids = codes.slice(0, len(codes)).tobytes()
                ends = np.cumsum(lengths)
                starts = ends - lengths
                sums = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(starts + start, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (read_segments(spark, path).select("doc_ids", "lengths", "codes", "start")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def tokens_at(spark: SparkSession, path: str, positions: DataFrame) -> DataFrame:
    """Single tokens of the store: ``position`` and ``token`` for each distinct ``position`` asked for.

    Positions count all tokens of the store from 0; those outside it and NULL ones give no
    row. Only segments that hold one are opened, and in them only the tokens asked for.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, asked, packed in zip(*(batch[c].to_pylist() for c in ("start", "asked", "codes"))):
                codes = Codes(packed)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(asked, pa.int64()), pa.array([codes[i - start] for i in asked], pa.int64())],
                    ["position", "token"])

    # Segments and positions meet by stretches of the store; the codes are not moved for that.
    stretch = 1 << 16
    segments = read_segments(spark, path)
    places = segments.where("n_tokens > 0").select("start", (F.col("start") + F.col("n_tokens")).alias("stop"), F.explode(
        F.expr(f"sequence(start div {stretch}, (start + n_tokens - 1) div {stretch})")).alias("stretch"))
    asked = (positions.select("position").distinct().withColumn("stretch", F.expr(f"position div {stretch}"))
             .join(places, "stretch").where("position >= start AND position < stop")
             .groupBy("start").agg(F.collect_list("position").alias("asked")))
    return (segments.where("n_tokens > 0").select("start", "codes").join(asked, "start")
            .mapInArrow(read, "position long, token long"))
