"""Byte-pair encoding and decoding with an automaton compiled from a merge list.

The automaton reads tokens. It starts as one state with an arc for every byte;
each merge ``(left, right)`` in turn adds the merge gadget: an arc for the new
token wherever ``left`` and then ``right`` could be read, and no more ``right``
arc in the state that ``left`` leads to. After the last merge exactly one path
spells any given word, and its arc labels are the word's tokens.

A state is known by the token that leads to it, so the gadgets are kept as one
table of removed arcs and the transition table is filled in as words ask for it.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

_NEVER = float("inf")
# The published split pattern of the byte-level vocabularies.
SPLIT_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A space next to other white space: such a text cannot be cut at its spaces.
_UNEVEN_SPACE = re.compile(r"\s | \s|\A | \Z")
# Above this character, Unicode versions of the split libraries start to differ.
_SAME_CLASSES_BELOW = "Ԁ"


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = itertools.count(0x100)
    return {chr(b if b in printable else next(rest)): b for b in range(256)}


class MergeAutomaton:
    """A deterministic automaton over tokens, built merge by merge.

    ``vocabulary`` maps each token's bytes to its id; ``merges`` lists pairs of
    token bytes, the strongest first. Two merges that make the same token are
    refused, as the state would then depend on more than the last token.
    """

    def __init__(self, vocabulary: dict[bytes, int], merges: list[tuple[bytes, bytes]],
                 table_limit: int = 500_000):
        self.ids = vocabulary
        self.labels = {i: label for label, i in vocabulary.items()}
        self.longest = max(map(len, vocabulary), default=1)
        self._removed: dict[tuple[int, int], int] = {}
        # Tokens at the right (left) edge of a token, each with the merge that used it up.
        self._right: dict[int, tuple] = {}
        self._left: dict[int, tuple] = {}
        self._table: dict[int, bool] = {}
        self._table_limit = table_limit
        # Tokens with an arc at all: those whose own parts can follow each other.
        self._readable: set[int] = set()
        for label, i in vocabulary.items():
            if len(label) == 1:
                self._right[i] = self._left[i] = ((i, _NEVER),)
                self._readable.add(i)
        for rank, (left, right) in enumerate(merges):
            self._add_gadget(rank, self.ids[left], self.ids[right], self.ids[left + right])

    def _add_gadget(self, rank: int, left: int, right: int, merged: int) -> None:
        if merged in self._right:
            raise ValueError(f"two merges make the token {self.labels[merged]!r}")
        if {left, right} <= self._readable and self._follows(left, right):
            self._readable.add(merged)
        self._removed[left, right] = rank
        self._right[merged] = ((merged, _NEVER), (right, rank), *self._right[right][1:])
        self._left[merged] = ((merged, _NEVER), (left, rank), *self._left[left][1:])

    def _follows(self, token: int, following: int) -> bool:
        """Whether no gadget so far removed the arc ``following`` after ``token``."""
        for a, a_until in self._right[token]:
            for b, b_until in self._left[following]:
                rank = self._removed.get((a, b))
                if rank is not None and rank < a_until and rank <= b_until:
                    return False
        return True

    def _fill(self, state: int, token: int) -> bool:
        if len(self._table) >= self._table_limit:
            self._table.clear()
        known = self._table[state << 32 | token] = self._follows(state, token)
        return known

    def encode(self, word: bytes) -> list[int]:
        """The labels of the one path that spells ``word``.

        Arcs are tried from the longest label down. A position has only one
        path to it, so a position that led nowhere is never entered again and
        the work stays in proportion to the word's length.
        """
        ids, readable, table, end = self.ids, self._readable, self._table, len(word)
        if ids.get(word) in readable:
            return [ids[word]]
        path: list[int] = []
        starts: list[int] = []
        blocked: set[int] = set()
        at, stop = 0, min(end - 1, self.longest)
        while at < end:
            while stop > at:
                token = ids.get(word[at:stop])
                if token in readable and stop not in blocked:
                    if not path:
                        break
                    arc = table.get(path[-1] << 32 | token)
                    if arc or arc is None and self._fill(path[-1], token):
                        break
                stop -= 1
            if stop > at:
                path.append(token)
                starts.append(at)
                at, stop = stop, min(end, stop + self.longest)
            elif path:
                blocked.add(at)
                path.pop()
                at, stop = starts.pop(), at - 1
            else:
                raise ValueError("the vocabulary lacks a byte of the text")
        return path


class TextCodec:
    """Encodes whole texts with a byte-level vocabulary file and decodes them.

    ``definition`` is the JSON text of the file. Added tokens found in a text
    keep their own ids. Encoded pieces are kept for reuse, up to ``cache_limit``.
    """

    def __init__(self, definition: str, cache_limit: int = 800_000):
        from tokenizers import Tokenizer

        spec = json.loads(definition)
        characters = byte_characters()
        raw = lambda token: bytes(characters[c] for c in token)
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocabulary = {raw(token): i for token, i in spec["model"]["vocab"].items()
                      if token not in added}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.automaton = MergeAutomaton(vocabulary, [(raw(a), raw(b)) for a, b in pairs])
        self.labels = self.automaton.labels | {i: t.encode() for t, i in added.items()}
        self._packed = {i: i.to_bytes(4, "little") for i in self.labels}
        self._added = {t: self._packed[i] for t, i in added.items()}
        self._cut = re.compile("(" + "|".join(map(re.escape, added)) + ")") if added else None
        self._splitter = Tokenizer.from_str(definition).pre_tokenizer
        self._cache = WordCache(self._encode_after_space, cache_limit)

    def _pieces(self, text: str) -> list[str]:
        if text.isascii() or max(text) < _SAME_CLASSES_BELOW:
            return SPLIT_PATTERN.findall(text)
        return [text[a:b] for _, (a, b) in self._splitter.pre_tokenize_str(text)]

    def _encode_pieces(self, text: str) -> bytes:
        encode, packed = self.automaton.encode, self._packed
        return b"".join([packed[i] for piece in self._pieces(text)
                         for i in encode(piece.encode())])

    def _encode_after_space(self, chunk: str) -> bytes:
        if chunk.isalpha() and max(chunk) < _SAME_CLASSES_BELOW:
            packed = self._packed
            return b"".join([packed[i] for i in self.automaton.encode(b" " + chunk.encode())])
        # A mark after a letter is a piece of its own: reuse the word without it.
        if chunk[-1] in ",.!?" and chunk[-2:-1].isalpha():
            return self._cache[chunk[:-1]] + self._encode_pieces(chunk[-1])
        return self._encode_pieces(" " + chunk)

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if self._cut is None or not self._cut.search(text):
            return self._encode_plain(text)
        return b"".join(self._added.get(part) or self._encode_plain(part)
                        for part in self._cut.split(text) if part)

    def _encode_plain(self, text: str) -> bytes:
        if not text:
            return b""
        if _UNEVEN_SPACE.search(text):
            return self._encode_pieces(text)
        first, *chunks = text.split(" ")
        return self._encode_pieces(first) + b"".join(map(self._cache.__getitem__, chunks))

    def decode(self, ids: bytes) -> bytes:
        """The text that the ids' labels spell, as UTF-8."""
        spelled = b"".join(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return spelled.decode("utf-8", "replace").encode()


class WordCache(dict):
    """Computes missing values; starts afresh at ``limit`` entries and skips long keys."""

    def __init__(self, compute, limit: int, longest_key: int = 64):
        self._compute, self._limit, self._longest_key = compute, limit, longest_key

    def __missing__(self, key: str) -> bytes:
        value = self._compute(key)
        if len(key) <= self._longest_key:
            if len(self) >= self._limit:
                self.clear()
            self[key] = value
        return value


_CODECS: dict[str, TextCodec] = {}


def _codec(definition: str) -> TextCodec:
    """One codec per Python worker, kept from task to task."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _CODECS:
        _CODECS[key] = TextCodec(definition)
    return _CODECS[key]


def encode_documents(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Token ids of each text: ``doc_id``, ``n_tokens`` and ``ids`` (32-bit little-endian).

    ``vocabulary_file`` is read on the driver and sent to the executors; its size
    is that of a vocabulary, whatever the corpus. A NULL or empty text has no
    tokens. Every input row gives one output row; other columns are ignored.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(definition.value)
        for batch in batches:
            ids = [codec.encode(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()),
                 pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, n_tokens long, ids binary")


def round_trip_digests(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Encode and decode each text and return digests of both forms.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as 32-bit
    little-endian integers) and ``decoded_sha256`` (of the decoded UTF-8 text).
    NULL and empty texts give zero tokens and the digest of nothing. Ids never
    leave the task, so nothing but digests is moved.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    digest = lambda data: hashlib.sha256(data).hexdigest()

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(definition.value)
        for batch in batches:
            counts, encoded, decoded = [], [], []
            for text in batch.column(1):
                ids = codec.encode(text.as_py() or "")
                counts.append(len(ids) // 4)
                encoded.append(digest(ids))
                decoded.append(digest(codec.decode(ids)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(encoded, pa.string()),
                 pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        convert, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
