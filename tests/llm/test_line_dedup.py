"""Line removal against a plain loop over small made-up documents."""

import hashlib
import random

from quartercast.llm.line_dedup import deduplicated_digests, drop_repeated_lines, line_key


def _expected(docs):
    first = {}
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        for line in (text or "").split("\n"):
            first.setdefault(line_key(line.encode()), doc_id)
    out = {}
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(line_key(x.encode()).decode()) < 10
                or first[line_key(x.encode())] == doc_id]
        out[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def _documents():
    rng = random.Random(6)
    lines = [f"shared line number {i}" for i in range(25)] + ["short", "", "  ", "ééééééééé", "éééééééééé"]
    docs = [(i * 7 % 211 - 50, "\n".join(
        rng.choice([str.upper, str.title, lambda x: f" \t{x}\r"])(rng.choice(lines))
        for _ in range(rng.randint(1, 12)))) for i in range(200)]
    # One line that every document holds, and odd texts.
    docs = [(i, "a line that all of them share\n" + t) for i, t in docs]
    return docs + [(900, None), (901, ""), (902, "\n\n"), (903, "only here, twice\nonly here, twice"),
                   (904, "\n".join(["a line that all of them share"] * 3000))]


def test_digests_match_a_plain_loop(spark):
    docs = _documents()
    df = spark.createDataFrame([(i, t, 5, "c") for i, t in docs],
                               "doc_id long, text string, n_lines int, keep string")
    for parts in (1, 13):
        got = {r.doc_id: r for r in deduplicated_digests(df.repartition(parts)).collect()}
        expected = _expected(docs)
        assert len(got) == len(docs)
        for doc_id, (n, dropped, text) in expected.items():
            assert (got[doc_id].n_lines, got[doc_id].n_dropped) == (n, dropped)
            assert got[doc_id].kept_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_texts_keep_their_rows_and_columns(spark):
    docs = _documents()
    df = spark.createDataFrame([(i, t, "k") for i, t in docs], "doc_id long, text string, keep string")
    got = drop_repeated_lines(df)
    assert got.columns == df.columns
    texts = {r.doc_id: r.text for r in got.collect()}
    assert texts.pop(900) is None
    assert texts == {i: text for i, (_, _, text) in _expected(docs).items() if i != 900}
    assert drop_repeated_lines(df.limit(0)).count() == 0
    assert deduplicated_digests(df.limit(0)).count() == 0


def test_rows_that_share_an_id_lose_their_own_lines_only(spark):
    shared = "a line that repeats"
    rows = [(1, shared), (2, f"{shared}\nfirst"), (2, f"other text here\n{shared}"), (2, f"{shared}\nfirst")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(r.text for r in drop_repeated_lines(docs).collect())
    assert kept == [shared, "first", "first", "other text here"]
