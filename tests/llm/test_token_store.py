"""Codes give back every id, and a store holds what the tokenizers library makes."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from quartercast.llm.token_store import Codes, document_index, pack, read_segments, tokens_at, write_tokens
from quartercast.llm.words import WordEncoder
from quartercast.session import new_work_path

FOLDER = os.environ["TOKENIZER_DIR"]
VOCABULARY = os.path.join(FOLDER, "word_bpe_49k.json")


@pytest.mark.parametrize("n", [0, 1, 7, 8, 9, 512, 513, 5000])
def test_codes_round_trip_and_random_access(n):
    rng = np.random.default_rng(n)
    ids = (2 ** rng.uniform(0, 32, n)).astype("<u4")
    codes = Codes(pack(ids))
    assert len(codes) == n
    assert codes.slice(0, n).tolist() == ids.tolist()
    for i in rng.integers(0, max(n, 1), 60 if n else 0):
        assert codes[int(i)] == ids[i]
        j = int(rng.integers(i, n + 1))
        assert codes.slice(int(i), j).tolist() == ids[i:j].tolist()
    with pytest.raises(IndexError):
        codes[n]


# Made-up texts with odd spacing, letters, marks and an added token.
TEXTS = ["", " ", "Hello  World.\tIt's\n\nfine!", "ÉCOLE İstanbul ΑΣ ΑΣ. Straße", "a,b.c...", "x1 22 3.5",
         "é ́x", "<|endoftext|> then <|startoftext|>", "中文 🙂 ok.", "ll 'll we'll", "tab\x1cfs\x85nel",
         "word. " * 2000, "z" * 4000, "ªº ŉ ǆ ß.",
         "<|ENDOFTEXT|>", "x <|EndOfText|> y", "AVRUPA BİRLİĞİ, “yeni”", "İZMİR’İ, "]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_by_word_equals_whole_texts(name):
    path = os.path.join(FOLDER, name)
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    rng = random.Random(5)
    made = ["".join(rng.choice("aeThÉñ ., '!1\n") for _ in range(60)) for _ in range(800)]
    # Letters whose lower case is longer, marks that join letters, odd spaces and parts of an added token.
    odd = ["A", "b", "İ", "ı", "Ğ", "é", "\u0301", "\u0307", " ", ",", ".", "’", "“", "\t", "\n", "\xa0", "\x1c", "<|", "ENDOFTEXT", "endoftext",
           "|>", "Σ", "ς", "Я", "ß", "中", "1"]
    made += ["".join(rng.choice(odd) for _ in range(rng.randrange(12))) for _ in range(5000)]
    for text in TEXTS + made:
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected, text[:60]


def test_store_holds_all_documents_in_order(spark):
    library = Tokenizer.from_file(VOCABULARY)
    texts = {5 * i - 20: text for i, text in enumerate([*TEXTS, None, TEXTS[2]])}
    rows = list(texts.items())
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame([(i, t, 0, "") for i, t in rows],
                                 "doc_id long, text string, part int, codes string")
    path = new_work_path(spark, "tokens")
    write_tokens(docs.repartition(3), VOCABULARY, path, segment_tokens=500)
    got = {r.doc_id: r for r in document_index(spark, path).collect()}
    start = 0
    for doc_id in sorted(texts):
        ids = np.array(library.encode(texts[doc_id] or "", add_special_tokens=False).ids + [2], "<u4")
        row = got.pop(doc_id)
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert row.ids_crc32 == zlib.crc32(ids.tobytes())
        start += len(ids)
    assert not got
    assert read_segments(spark, path).count() > 1
    every = [i for t in sorted(texts) for i in library.encode(texts[t] or "", add_special_tokens=False).ids + [2]]
    asked = [0, 1, 499, 500, 501, len(every) - 1, 700, 700, len(every), -1, None]
    found = tokens_at(spark, path, spark.createDataFrame([(p,) for p in asked], "position long")).collect()
    assert sorted(map(tuple, found)) == [(p, every[p]) for p in sorted({*asked[:7]})]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    path = new_work_path(spark, "tokens")
    write_tokens(docs, VOCABULARY, path)
    assert document_index(spark, path).count() == 0
