"""Whole texts encoded word by word with the tokenizers library.

A vocabulary that drops white space encodes a text as its space-separated words
one after another, so each distinct word is encoded once and reused. Words are
looked up in lower case where that is what the library itself would see.
"""

from __future__ import annotations

import hashlib
import json

import numpy as np
import pyarrow as pa

from quartercast.llm.bpe import byte_characters

# Below this character lower-casing and composition work letter by letter.
_PLAIN_BELOW = "ɐ"


class WordEncoder:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    ``definition`` is the JSON text of a tokenizer file. Vocabularies that keep
    white space, and texts holding an added token, go through the library whole.
    """

    _known: dict[str, WordEncoder] = {}

    def __init__(self, definition: str, cache_limit: int = 800_000):
        from tokenizers import Tokenizer

        spec = json.loads(definition)
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._model = self._library.model
        self._bytes = {b: c for c, b in byte_characters().items()}
        self._added = [t["content"].lower() for t in spec["added_tokens"]]
        self._by_word = (spec["model"].get("end_of_word_suffix") is not None
                         and self._steps(spec.get("normalizer")) == ["NFC", "Replace", "Lowercase"]
                         and self._steps(spec.get("pre_tokenizer")) == ["Split", "ByteLevel"])
        self.largest_id = max(self._library.get_vocab(with_added_tokens=True).values(), default=0)
        self._limit = cache_limit
        self._words: dict[str, bytes] = {"": b""}

    @staticmethod
    def _steps(part: dict | None) -> list[str]:
        part = part or {}
        steps = part.get("normalizers") or part.get("pretokenizers") or []
        return [step["type"] for step in steps]

    @classmethod
    def shared(cls, definition: str) -> WordEncoder:
        """One encoder per Python worker, kept from task to task."""
        key = hashlib.sha256(definition.encode()).hexdigest()
        if key not in cls._known:
            cls._known[key] = cls(definition)
        return cls._known[key]

    def _encode_word(self, word: str) -> bytes:
        # Some letters, like the dotted capital I, end in a mark in lower case, which joins what follows.
        if word[-1] in ",.!?" and "" < word[-2:-1] < _PLAIN_BELOW and word[-2].lower()[-1].isalpha():
            return self._word(word[:-1]) + self._word(word[-1])
        lower = word.lower()
        if lower.isalpha() and max(word) < _PLAIN_BELOW:
            text = lower if lower.isascii() else "".join(map(self._bytes.__getitem__, lower.encode()))
            return b"".join([t.id.to_bytes(4, "little") for t in self._model.tokenize(text)])
        return self._encode_whole(word)

    def _encode_whole(self, text: str) -> bytes:
        return np.array(self._library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        known = self._words.get(word)
        if known is None:
            known = self._encode_word(word)
            if len(word) <= 64:
                if len(self._words) >= self._limit:
                    self._words = {"": b""}
                self._words[word] = known
        return known

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        lower = text.lower()
        # The library looks for added tokens as they are written, a word by itself may look like one.
        if not self._by_word or any(token in lower for token in self._added):
            return self._encode_whole(text)
        if text.isascii() or max(text) < _PLAIN_BELOW:
            text = lower
        words = text.replace("\n", " ").split(" ")
        known = self._words
        try:
            return b"".join([known[word] for word in words])
        except KeyError:
            return b"".join(map(self._word, words))

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text; NULL counts as empty."""
        return [self.encode(text.as_py() or "") for text in texts]
