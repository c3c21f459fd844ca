"""Alignments equal those made from whole texts with sets of ends and all pairs."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quartercast.llm.alignment import align_vocabularies, common_ends
from quartercast.llm.bpe import byte_characters

FOLDER = os.environ["TOKENIZER_DIR"]
A_FILE, B_FILE = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def test_common_ends_of_any_two_lists():
    rng = random.Random(2)
    for _ in range(500):
        a, b = (sorted(rng.sample(range(200), rng.randrange(0, size))) for size in (rng.choice((5, 150)), rng.choice((5, 150))))
        found = common_ends(np.array(a, "i8"), np.array(b, "i8"), np.array([[len(a), len(b)]]))
        assert list(zip(*map(np.ndarray.tolist, found))) == [(a.index(v), b.index(v)) for v in a if v in b]


def groups_of(text):
    """Groups of token ids from both encodings of the whole text, or none."""
    a_model, b_model = Tokenizer.from_file(A_FILE), SentencePieceProcessor(model_file=B_FILE)
    a_model.encode_special_tokens = True
    a = a_model.encode(" " + text, add_special_tokens=False).ids
    b = b_model.encode(text)
    raw = byte_characters()
    a_bytes = [bytes(raw[c] for c in a_model.id_to_token(i)) for i in a]
    b_bytes = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode()
               for i, p in ((i, b_model.id_to_piece(i)) for i in b)]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return []
    ends = lambda tokens: [sum(map(len, tokens[:i + 1])) for i in range(len(tokens))]
    a_ends, b_ends = ends(a_bytes), ends(b_bytes)
    groups, start = [], 0
    for end in sorted({*a_ends} & {*b_ends}):
        groups.append(([i for i, e in zip(a, a_ends) if start < e <= end], [i for i, e in zip(b, b_ends) if start < e <= end]))
        start = end
    return groups


def test_corpus_counts_match_all_pairs_of_whole_texts(spark):
    rng = random.Random(7)
    # Made-up texts with odd spacing, scripts without spaces, a special token's name and the space sign itself.
    texts = [None, "", " ", "Hello world, it's fine.", "Hello\nworld  twice\n\n ", "\n", "\nfirst", "naïve 中文字符 🙂🙂 x",
             "<|endoftext|> </s> <s>", "a ▁ b", "tab\tand\r\nmore", " lead", "trail ", "x" * 3000, " " * 500 + "!", "=" * 9_000, " " * 12_000, "1234567 " * 40]
    texts += ["".join(rng.choice(["the ", "token", "ization", "é", "\n", " ", ".", "中", "Ab", "12"]) for _ in range(40)) for _ in range(60)]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)] + [(0, "Hello world, it's fine.", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, unit int, pairs string").repartition(4)
    found, pairs = align_vocabularies(docs, A_FILE, B_FILE, unit_length=400)

    aligned = [(i, groups_of(t or "")) for i, t, *_ in rows]
    links = [Counter((a, b) for left, right in groups for a in left for b in right) for _, groups in aligned]
    documents = Counter(pair for own in links for pair in own)
    highest = defaultdict(int)
    for (a, _), n in documents.items():
        highest[a] = max(highest[a], n)
    expected = []
    for (i, groups), own in zip(aligned, links):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        expected.append((i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), own.total(),
                         hashlib.sha256(text.encode()).hexdigest() if groups else "",
                         sum(n for pair, n in own.items() if documents[pair] == highest[pair[0]]),
                         sum(n * documents[pair] for pair, n in own.items())))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert sum(not groups for _, groups in aligned) == 3
    assert {(r.a, r.b): (r.documents, r.best) for r in pairs.collect()} == {
        pair: (n, n == highest[pair[0]]) for pair, n in documents.items()}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert all(table.isEmpty() for table in align_vocabularies(docs, A_FILE, B_FILE))
