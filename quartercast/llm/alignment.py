"""How the tokens of two vocabularies cover the same text.

Both encodings of a text end some of their tokens at the same bytes. These common ends cut the
tokens into groups, and every pair of tokens within a group is linked. How many documents of
the corpus link a pair tells which tokens of the two vocabularies stand for each other.

Documents are aligned in units of bounded size, all texts of a unit at once. Each unit counts
its own pairs first and later gets back the corpus counts of just these pairs: no list of all
pairs is ever held in one place, and a very frequent pair is one row per unit.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartercast.llm.bpe import SPLIT_PATTERN, byte_characters
from quartercast.session import new_work_path

_SPACE = "▁"  # stands for a space in the pieces of vocabulary B
_LONG_GAP = 10_000  # white space that the faster of two equal encoders of A cannot split
_MANY_LINKS = 4096  # a group with more is counted by its distinct tokens

_FIGURES = ["n_a", "n_b", "n_groups", "n_links"]
# A document's pairs are places in its unit's sorted list of pairs, each as the step from the one
# before, with the number of links. The list itself is a row with ``pairs`` and ``documents``.
_ALIGNED = ("unit long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
            "steps binary, links binary, pairs binary, documents binary")


def common_ends(a: np.ndarray, b: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where two rising lists hold the same value: the indexes in ``a`` and in ``b``.

    ``parts`` has the lengths of the pieces of both lists that belong together. The values of
    the shorter list are sought in the longer one, each from the same share of its piece on,
    in steps that double until the value is passed, then by halving the last step. All
    values take their next step together.
    """
    if len(a) > len(b):
        j, i = common_ends(b, a, parts[:, ::-1])
        return i, j
    if not len(a):
        return np.empty(0, "i8"), np.empty(0, "i8")
    a_before, b_before = (np.cumsum(parts, 0) - parts).T
    part = np.repeat(np.arange(len(parts)), parts[:, 0])
    low = b_before[part] + (np.arange(len(a)) - a_before[part]) * parts[part, 1] // parts[part, 0]
    high = low + 1
    last = len(b)
    for bound, sign in (low, -1), (high, 1):
        step, seeking = 1, np.arange(len(a))
        while len(seeking):
            at = bound[seeking]
            beyond = ((at > 0) & (b[np.minimum(at, last - 1)] > a[seeking]) if sign < 0
                      else (at < last) & (b[np.minimum(at, last - 1)] < a[seeking]))
            seeking = seeking[beyond]
            bound[seeking] = np.clip(bound[seeking] + sign * step, 0, last)
            step *= 2
    # The first value not below the one sought lies in low .. high.
    seeking = np.flatnonzero(low < high)
    while len(seeking):
        middle = (low[seeking] + high[seeking]) // 2
        below = b[middle] < a[seeking]
        low[seeking[below]] = middle[below] + 1
        high[seeking[~below]] = middle[~below]
        seeking = seeking[low[seeking] < high[seeking]]
    found = np.flatnonzero((low < last) & (b[np.minimum(low, last - 1)] == a))
    return found, low[found]


class Aligner:
    """Aligns texts between a byte-level vocabulary (A) and a SentencePiece model (B).

    ``definition`` is the JSON text of a tokenizer file whose ids follow its merges, and
    ``model`` the content of a model file whose encoding starts with a space.
    """

    _known: dict[str, Aligner] = {}

    def __init__(self, definition: str, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        spec = json.loads(definition)
        characters = byte_characters()
        added = {t["content"] for t in spec["added_tokens"]}
        a = {bytes(characters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in added}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        made = [a[bytes(characters[c] for c in left + right)] for left, right in pairs]
        if made != sorted(set(made)):
            raise ValueError("the vocabulary's ids do not follow its merges")
        # Without special tokens, their names in a text are text.
        self._a = Encoding("a", pat_str=SPLIT_PATTERN.pattern, mergeable_ranks=a, special_tokens={})
        self._a_whole = Tokenizer.from_str(definition)
        self._a_whole.encode_special_tokens = True
        self._a_whole.no_truncation()
        self._a_whole.no_padding()
        self._b = SentencePieceProcessor(model_proto=model)
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        self._b_bytes = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace(_SPACE, " ").encode()
                         for i, p in enumerate(pieces)]
        self._a_lengths = np.zeros(max(a.values()) + 1, "i8")
        self._a_lengths[list(a.values())] = [len(token) for token in a]
        self._b_lengths = np.array([len(p) for p in self._b_bytes])
        # Each id as text with what follows it: within a group, at the end of A's part, at the group's end.
        self._texts = [f"{i}{mark}" for ids, marks in ((len(self._a_lengths), ",|"), (len(pieces), ",;"))
                       for mark in marks for i in range(ids)]

    @classmethod
    def shared(cls, definition: str, model: bytes) -> Aligner:
        """One aligner per Python worker, kept from task to task."""
        key = hashlib.sha256(definition.encode() + model).hexdigest()
        if key not in cls._known:
            cls._known[key] = cls(definition, model)
        return cls._known[key]

    def _encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of both encodings; none if the text is NULL or empty or B does not spell it."""
        if text:
            b = self._b.encode(text)
            if b"".join(map(self._b_bytes.__getitem__, b)) == b" " + text.encode():
                if len(text) > _LONG_GAP and re.search(rf"\s{{{_LONG_GAP}}}", text):
                    return self._a_whole.encode(" " + text, add_special_tokens=False).ids, b
                return self._a.encode_ordinary(" " + text), b
        return [], []

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], tuple[np.ndarray, ...]]:
        """The figures of each text, the digests of their groups, and all links.

        Links are three lists: the text's number, the pair and how often it is linked there; a
        text may have a pair more than once.
        """
        encoded = [self._encode(text) for text in texts]
        counts = np.array([(len(a), len(b)) for a, b in encoded]).reshape(-1, 2)
        a, b = (np.array([i for ids in side for i in ids], "i8") for side in zip(*encoded))
        # Both sides spell the same bytes, so ends can be counted through all texts.
        a_last, b_last = common_ends(np.cumsum(self._a_lengths[a]), np.cumsum(self._b_lengths[b]), counts)
        n_a, n_b = np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)
        group_ends = np.searchsorted(a_last, np.cumsum(counts[:, 0]))
        links_before = np.concatenate([[0], np.cumsum(n_a * n_b)])
        figures = np.column_stack([counts, np.diff(group_ends, prepend=0),
                                   np.diff(links_before[group_ends], prepend=0)])
        return figures, self._digests(a, b, a_last, b_last, counts), self._links(a, b, a_last, b_last, group_ends)

    def _digests(self, a, b, a_last, b_last, counts) -> list[str]:
        groups = np.arange(len(a_last))
        a_group = np.repeat(groups, np.diff(a_last, prepend=-1))
        b_group = np.repeat(groups, np.diff(b_last, prepend=-1))
        a_code, b_code = a.copy(), b + 2 * len(self._a_lengths)
        a_code[a_last] += len(self._a_lengths)
        b_code[b_last] += len(self._b_lengths)
        codes = np.empty(len(a) + len(b), "i8")
        codes[np.arange(len(a)) + np.concatenate([[0], b_last + 1])[a_group]] = a_code
        codes[np.arange(len(b)) + (a_last + 1)[b_group]] = b_code
        parts = list(map(self._texts.__getitem__, codes.tolist()))
        ends = np.cumsum(counts.sum(1)).tolist()
        return [hashlib.sha256("".join(parts[start:end])[:-1].encode()).hexdigest() if end > start else ""
                for start, end in zip([0, *ends], ends)]

    @staticmethod
    def _links(a, b, a_last, b_last, group_ends) -> tuple[np.ndarray, ...]:
        n_a, n_b = np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)
        text = np.searchsorted(group_ends, np.arange(len(a_last)), "right")
        a_first, b_first = a_last + 1 - n_a, b_last + 1 - n_b
        few = np.flatnonzero(n_a * n_b <= _MANY_LINKS)
        sizes = (n_a * n_b)[few]
        group = np.repeat(few, sizes)
        place = np.arange(len(group)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        pairs = a[a_first[group] + place // n_b[group]] << 32 | b[b_first[group] + place % n_b[group]]
        texts, times = text[group], np.ones(len(group), "i8")
        rest = [(text[g], x << 32 | y, n * m) for g in np.flatnonzero(n_a * n_b > _MANY_LINKS)
                for x, n in Counter(a[a_first[g]:a_last[g] + 1].tolist()).items()
                for y, m in Counter(b[b_first[g]:b_last[g] + 1].tolist()).items()]
        if rest:
            texts, pairs, times = (np.concatenate(c) for c in zip((texts, pairs, times), np.array(rest).T))
        return texts, pairs, times


def _narrow(values: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest needs; the first byte says how many."""
    kind = np.min_scalar_type(int(values.max(initial=0)))
    return bytes([kind.itemsize]) + values.astype(kind.newbyteorder("<")).tobytes()


def _wide(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, f"<u{packed[0]}", offset=1).astype("i8")


def _aligned_unit(aligner: Aligner, unit: int, doc_ids: list[int | None], texts: list[str | None]) -> pa.RecordBatch:
    figures, digests, (text, pair, times) = aligner.align(texts)
    pairs, place = np.unique(pair, return_inverse=True)
    # Links in order of text and place; each run of equal ones becomes one entry.
    own = text * len(pairs) + place
    order = np.argsort(own, kind="stable")
    own = own[order]
    starts = np.flatnonzero(np.diff(own, prepend=-1))
    links = np.add.reduceat(times[order], starts) if len(starts) else times
    place = own[starts] % max(len(pairs), 1)
    documents = np.bincount(place, minlength=len(pairs))
    cuts = np.searchsorted(own[starts], np.arange(len(texts) + 1) * len(pairs))
    packed = [(_narrow(np.diff(place[i:j], prepend=0)), _narrow(links[i:j])) for i, j in zip(cuts, cuts[1:])]
    columns = [[unit] * (len(texts) + 1), [*doc_ids, None], *[[*c, None] for c in figures.T.tolist()], [*digests, None],
               *[[*c, None] for c in zip(*packed)],
               *[[None] * len(texts) + [values.astype("<i8").tobytes()] for values in (pairs, documents)]]
    kinds = [pa.int64()] * 6 + [pa.string()] + [pa.binary()] * 4
    names = [field.split()[0] for field in _ALIGNED.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _align_documents(docs: DataFrame, a_file: str, b_file: str, unit_length: int) -> DataFrame:
    with open(a_file, encoding="utf-8") as a, open(b_file, "rb") as b:
        vocabularies = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner.shared(*vocabularies.value)
        doc_ids, texts, size, unit = [], [], 0, None
        for batch in batches:
            for part, doc_id, text in zip(*(batch[c].to_pylist() for c in ("part", "doc_id", "text"))):
                unit = part << 32 if unit is None else unit
                doc_ids.append(doc_id)
                texts.append(text)
                size += len(text or "") + 1
                if size >= unit_length:
                    yield _aligned_unit(aligner, unit, doc_ids, texts)
                    doc_ids, texts, size, unit = [], [], 0, unit + 1
        if texts:
            yield _aligned_unit(aligner, unit, doc_ids, texts)

    return (docs.select("doc_id", "text", F.spark_partition_id().cast("long").alias("part"))
            .mapInArrow(align, _ALIGNED))


def _pairs_of_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for unit, pairs, documents in zip(*(batch[c].to_pylist() for c in ("unit", "pairs", "documents"))):
            pairs = np.frombuffer(pairs, "<i8")
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(pairs), unit)), pa.array(np.arange(len(pairs), dtype="i4")),
                 pa.array((pairs >> 32).astype("i4")), pa.array((pairs & 0xFFFFFFFF).astype("i4")),
                 pa.array(np.frombuffer(documents, "<i8"))], ["unit", "place", "a", "b", "documents"])


def _score(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """The documents of a unit with the corpus counts of their links."""
    places = counts["place"].to_numpy()
    documents, best = np.zeros(len(places), "i8"), np.zeros(len(places), bool)
    documents[places], best[places] = counts["documents"].to_numpy(), counts["best"].to_numpy(zero_copy_only=False)
    n_best, count_sum = [], []
    for steps, links in zip(docs["steps"].to_pylist(), docs["links"].to_pylist()):
        own, links = np.cumsum(_wide(steps)), _wide(links)
        n_best.append(int(links[best[own]].sum()))
        count_sum.append(int((links * documents[own]).sum()))
    return (docs.select(["doc_id", *_FIGURES, "groups_sha256"])
            .append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(count_sum, pa.int64())))


def align_vocabularies(docs: DataFrame, a_file: str, b_file: str, unit_length: int = 1 << 20) -> tuple[DataFrame, DataFrame]:
    """Align each document's tokens, and count for each pair of tokens the documents that link it.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored and repeated ids keep all
    their rows. ``a_file`` is a byte-level tokenizer file and ``b_file`` a SentencePiece model.
    Both encode a space and the text, special tokens' names as plain text. A text that is
    NULL or empty, or that B does not spell exactly, has no tokens.

    A unit holds texts of about ``unit_length`` characters.

    Returns two tables. Documents: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``,
    ``groups_sha256`` (of the groups as ``a1,a2|b1;a3|b2``; '' without tokens), ``n_best`` (links to
    the token of B that most documents link with that of A, ties included) and
    ``count_sum`` (over links, the documents that hold them). Pairs: ``a``, ``b``, ``documents``, ``best``.
    """
    spark = docs.sparkSession
    path = new_work_path(spark, "aligned")
    _align_documents(docs, a_file, b_file, unit_length).write.parquet(path)
    aligned = spark.read.schema(_ALIGNED).parquet(path)

    own = (aligned.where("pairs IS NOT NULL").select("unit", "pairs", "documents")
           .mapInArrow(_pairs_of_units, "unit long, place int, a int, b int, documents long"))
    counts = own.groupBy("a", "b").agg(F.sum("documents").alias("documents"))
    highest = counts.groupBy("a").agg(F.max("documents").alias("highest"))
    pairs = counts.join(highest, "a").select("a", "b", "documents", (F.col("documents") == F.col("highest")).alias("best"))
    looked_up = own.select("unit", "place", "a", "b").join(pairs, ["a", "b"]).select("unit", "place", "documents", "best")

    schema = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
              "n_best long, count_sum long")
    documents = (aligned.where("pairs IS NULL").drop("pairs", "documents").groupBy("unit")
                 .cogroup(looked_up.groupBy("unit")).applyInArrow(_score, schema))
    return documents, pairs
