"""The automaton must give the same ids as the public tokenizer library."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from quartercast.llm.bpe import MergeAutomaton, TextCodec, encode_documents, round_trip_digests

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

# Made-up texts with odd spacing, scripts, long runs and an added token.
TEXTS = [
    "", " ", "  two  spaces ", "line\n\n next \t tab\r\n", "it's we'll they'd 'tis", "aaaaaaa aaaa aaa",
    "naïve café über ñandú", "1234567 3.14 x2", "emoji 🙂🙃 中文字 עברית ՘x",
    "a<|endoftext|> b <|endoftext|>", "word," * 40, "x" * 5000, "ab " * 3000, "end. \n", "...!!??",
    " sep\u0085 nel\x1c fs", "Ünïcödé, thertion. theheble!",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(VOCABULARY)


@pytest.fixture(scope="module")
def codec():
    with open(VOCABULARY, encoding="utf-8") as file:
        return TextCodec(file.read())


def test_same_ids_and_text_as_the_library(library, codec):
    rng = random.Random(7)
    made = ["".join(rng.choice("aeinorst he,. '") for _ in range(rng.randint(1, 80)))
            for _ in range(1500)]
    for text in TEXTS + made:
        expected = library.encode(text, add_special_tokens=False).ids
        got = codec.encode(text)
        assert np.frombuffer(got, "<u4").tolist() == expected, text[:80]
        assert codec.decode(got).decode() == library.decode(expected, skip_special_tokens=False)


def _merge_in_order(word, merges):
    parts = [word[i:i + 1] for i in range(len(word))]
    for left, right in merges:
        i = 0
        while i < len(parts) - 1:
            if parts[i] == left and parts[i + 1] == right:
                parts[i:i + 2] = [left + right]
            i += 1
    return parts


def test_random_merge_lists_match_merging_in_order():
    rng = random.Random(3)
    for _ in range(150):
        tokens, merges = [b"a", b"b", b"c"], []
        while len(merges) < 12:
            pair = rng.choice(tokens), rng.choice(tokens)
            if pair[0] + pair[1] not in tokens:
                merges.append(pair)
                tokens.append(pair[0] + pair[1])
        automaton = MergeAutomaton({t: i for i, t in enumerate(tokens)}, merges)
        for _ in range(40):
            word = bytes(rng.choice(b"aaabbc") for _ in range(rng.randint(1, 14)))
            assert [tokens[i] for i in automaton.encode(word)] == _merge_in_order(word, merges)


def test_documents_with_nulls_repeats_and_clashing_columns(spark, library):
    texts = [*TEXTS, None, TEXTS[3], TEXTS[3]]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_tokens int, ids string")
    rows = {r.doc_id: r for r in round_trip_digests(docs, VOCABULARY).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[i].n_tokens == len(ids)
        assert rows[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert rows[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert encode_documents(docs.limit(0), VOCABULARY).count() == 0
