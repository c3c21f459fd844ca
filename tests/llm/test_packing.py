"""Packed sequences hold every token once, need no padding and keep to the target mixture."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from quartercast.llm.packing import Clock, fill_windows, pack_documents, window_sizes

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, queue int, ids string")
    return pack_documents(docs.repartition(3), VOCABULARY, **options).collect()


def sequences(pieces, length):
    """Pieces by sequence, checked to lie one after another and to need no padding."""
    held = defaultdict(list)
    for p in pieces:
        held[p.sequence_id].append(p)
    for parts in held.values():
        parts.sort(key=lambda p: p.offset)
        ends = np.cumsum([p.length for p in parts])
        assert [p.offset for p in parts] == [0, *ends[:-1]]
        assert ends[-1] == length or ends[-1] < length and int(ends[-1]).bit_count() == 1
    return held


def test_every_token_is_packed_once_in_its_place(spark):
    library = Tokenizer.from_file(VOCABULARY)
    # Made-up texts, among them none, an empty one, a long one and documents without a source.
    texts = {1: None, 2: "", 3: "one two three " * 900, 4: "a", 5: "four. " * 70, 6: "<|endoftext|>", 7: "five six " * 300}
    rows = [(i, t, "abc"[i % 3] if i != 4 else None, 9, "x") for i, t in texts.items()]
    pieces = packed(spark, rows, length=128, stretch_tokens=1000, piece=16)
    held = sequences(pieces, 128)
    assert len(held) > 30
    got = defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0
        got[p.doc_id].append((p.start, ids, p.doc_tokens))
    for doc_id, text in texts.items():
        expected = library.encode(text or "", add_special_tokens=False).ids + [2]
        parts = sorted(got.pop(doc_id))
        assert sum((ids for _, ids, _ in parts), []) == expected
        assert [start for start, _, _ in parts] == [0, *np.cumsum([len(ids) for _, ids, _ in parts])[:-1]]
        assert {total for *_, total in parts} == {len(expected)}
    assert not got


@pytest.mark.parametrize("targets, share", [(None, 0.75), ({"big": 0.5, "small": 0.5}, 0.5)])
def test_each_window_keeps_to_the_mixture_though_sources_lie_apart(spark, targets, share):
    rows = [(i, "word " * 99, "big", 0, "") for i in range(300)] + [(i, "word " * 99, "small", 0, "") for i in range(300, 400)]
    pieces = packed(spark, rows, length=512, piece=32, stretch_tokens=4096, targets=targets)
    big = {p.queue for p in pieces if p.doc_id == 0}
    found = {}
    for sequence_id, parts in sequences(pieces, 512).items():
        if sum(p.length for p in parts) == 512:
            found[sequence_id] = sum(p.length for p in parts if p.queue in big) / 512
    # With equal targets, the small source is used up after half of the tokens.
    mixed = [found[s] for s in sorted(found)][:len(found) * 45 // 100 if targets else None]
    assert len(mixed) > 25 and max(abs(s - share) for s in mixed) <= 2 * 32 / 512
    assert abs(np.mean(mixed) - share) < 0.01


def test_credit_carries_over_to_later_windows():
    sent = list(fill_windows([[10_000], [100] * 5], [0.0, 0.0], 128, 64))
    assert [sum(n for w, *_, n in sent if w == i) for i in range(83)] == window_sizes(10_500, 128)
    rare = Counter()
    for window, _, queue, *_, tokens in sent:
        rare[window] += tokens if queue == 1 else 0
    assert sum(rare.values()) == 500
    # The rare queue is credited six tokens a window. It waits until it can send more at once.
    turns = [tokens for window, tokens in rare.items() if tokens and window < 80]
    assert 8 <= len(turns) <= 16 and min(turns) > 4 * 6


def test_mixture_is_never_off_by_more_than_one_piece():
    rng = np.random.default_rng(1)
    queues = [rng.integers(1, 3000, 60).tolist() for _ in range(20)]
    shares = np.array([sum(q) for q in queues]) / sum(map(sum, queues))
    sent = np.zeros((sum(map(sum, queues)) // 4096, 20))
    for window, _, queue, *_, tokens in fill_windows(queues, [0.0] * 20, 4096, 256):
        if window < len(sent):
            sent[window, queue] += tokens
    assert (sent.sum(1) == 4096).all()
    assert np.abs(np.cumsum(sent, 0) - np.outer(np.arange(1, len(sent) + 1) * 4096, shares)).max() <= 256


def test_clock_gives_each_token_to_one_stretch():
    clock = Clock([1000, 10, 0, 333], [3.0, 1.0, 1.0, 0.5], 100)
    for queue, total in enumerate(clock.totals):
        bounds = [int(clock.target(queue, s)) for s in range(clock.stretches + 1)]
        assert bounds[0] == 0 and bounds[-1] == total and bounds == sorted(bounds)
        for position in range(total):
            s = clock.stretch_of(queue, position)
            assert bounds[s] <= position < bounds[s + 1]


def test_empty_table(spark):
    assert packed(spark, []) == []
