"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has a bit set where over half of its shingle hashes
have it. Documents whose fingerprints differ in few bits are near copies. If
fingerprints are cut into more blocks than the distance allowed, two close ones
must agree on several whole blocks, so only fingerprints that agree there are
compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartercast.llm.components import connected_components
from quartercast.session import materialize

BITS = 64


def fingerprint(text: str | None, shingle_words: int, seed: int = 42) -> int:
    """The 64-bit SimHash of a text; 0 for a text without words.

    Words are separated by ASCII white space and A-Z count as lower case. A text
    shorter than a shingle is one shingle. Repeated shingles count each time.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shifted = [words[i:] for i in range(min(shingle_words, len(words)))]
    total, ones = len(shifted[-1]), np.zeros(BITS, np.int64)
    shingles = zip(*shifted)
    while True:
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), seed)
                              for s in islice(shingles, 1 << 16)), ">u8")
        if not len(hashes):
            break
        ones += np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a bigint) of every document."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(values, "u8").view("i8"))],
                ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(compute, "doc_id long, fingerprint long")


def _block_masks(distance: int, blocks: int) -> list[int]:
    """A mask for each choice of blocks that two close fingerprints may agree on."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    block = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(block, blocks - distance)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 and links a-b, the smallest node each is connected to."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if np.array_equal(root, before):
            return root


def _links_within(keys: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all close fingerprints of equal key; ``keys`` is sorted.

    Row i is compared with row i+1, then i+2, and so on while the keys agree.
    What is returned joins each row to the smallest fingerprint it is connected
    to, so it never outgrows the rows.
    """
    values, node = np.unique(prints, return_inverse=True)
    firsts, seconds = [], []
    rows, step = np.arange(len(keys)), 1
    while True:
        rows = rows[rows + step < len(keys)]
        rows = rows[keys[rows] == keys[rows + step]]
        if not len(rows):
            break
        close = rows[np.bitwise_count(prints[rows] ^ prints[rows + step]) <= distance]
        firsts.append(node[close])
        seconds.append(node[close + step])
        step += 1
    if not firsts:
        return values[:0], values[:0]
    root = _smallest_reachable(len(values), np.concatenate(firsts), np.concatenate(seconds))
    linked = root != np.arange(len(values))
    return values[linked], values[root[linked]]


def close_links(prints: DataFrame, distance: int, blocks: int = 6,
                bucket_rows: int = 4096) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``distance`` bits.

    ``prints`` has distinct bigints in ``fingerprint``. Each is sent out once per
    choice of blocks. A bucket of more than ``bucket_rows`` fingerprints that agree
    on a choice is dealt into parts and every two parts are compared, so no task
    holds a whole large bucket and no pair is left out. A larger ``blocks`` makes
    more but smaller buckets, for larger corpora.
    """
    masks = F.array(*[F.lit(m).cast("long") for m in _block_masks(distance, blocks)])
    sent = (prints.select("fingerprint", F.posexplode(masks).alias("choice", "mask"))
            .select("fingerprint", "choice",
                    F.col("fingerprint").bitwiseAND(F.col("mask")).alias("shared")))
    large = (sent.groupBy("choice", "shared").count().where(F.col("count") > bucket_rows)
             .select("choice", "shared", F.ceil(2 * F.col("count") / bucket_rows).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("fingerprint", F.lit("part")), F.col("parts")).cast("int")
    other = F.explode(F.expr("sequence(0, parts - 1)"))
    dealt = (sent.join(large, ["choice", "shared"], "left")
             .withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("own", own).withColumn("other", other)
             .select("fingerprint", F.xxhash64("choice", "shared", F.least("own", "other"),
                                               F.greatest("own", "other")).alias("bucket")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_keys, held = np.empty(0, "i8"), np.empty(0, "u8")

        def links(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            a, b = _links_within(keys, values, distance)
            return pa.RecordBatch.from_arrays(
                [pa.array(a.view("i8")), pa.array(b.view("i8"))], ["a", "b"])

        for batch in batches:
            keys = np.concatenate([held_keys, batch.column(0).to_numpy()])
            values = np.concatenate([held, batch.column(1).to_numpy().view("u8")])
            # The last bucket may go on in the next batch.
            cut = np.searchsorted(keys, keys[-1]) if len(keys) else 0
            if cut:
                yield links(keys[:cut], values[:cut])
            held_keys, held = keys[cut:], values[cut:]
        if len(held):
            yield links(held_keys, held)

    return (dealt.select("bucket", "fingerprint").repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(compare, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """Group near copies: ``doc_id``, ``fingerprint`` and ``component_id`` per document.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most
    ``distance`` differing bits; a document without a near copy is its own.
    NULL, empty and wordless texts have fingerprint 0 and are linked like any
    other. Documents of equal fingerprint are one node of the link graph, so a
    text copied a million times costs one. A NULL ``doc_id`` is kept and counts
    as larger than any other.
    """
    prints = materialize(fingerprints(docs, shingle_words))
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    links = close_links(nodes.select("fingerprint"), distance)
    first_a = nodes.select(F.col("fingerprint").alias("a"), F.col("first_id").alias("id_a"))
    first_b = nodes.select(F.col("fingerprint").alias("b"), F.col("first_id").alias("id_b"))
    edges = (links.join(first_a, "a").join(first_b, "b")
             .select(F.col("id_a").alias("a"), F.col("id_b").alias("b")))
    groups = connected_components(edges)
    named = (nodes.join(groups, nodes.first_id == groups.node, "left")
             .select("fingerprint", F.coalesce("component", "first_id").alias("component_id")))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first_copies(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with only the smallest ``doc_id`` of each group of near copies.

    Texts without words are copies of each other. Rows that share an id stay or go
    together; rows without an id stay.
    """
    copies = near_duplicates(docs, shingle_words, distance).where("component_id < doc_id")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
