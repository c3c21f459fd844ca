"""Top-k search against brute force on small made-up vectors."""

import math
import random

from quartercast.llm.top_k import exact_top_k


def _brute_force(rows, queries, k):
    ints = {i: [math.floor(1024 * x) for x in v] for i, v in rows
            if v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in queries:
        if q in ints:
            scored = sorted((-sum(a * b for a, b in zip(ints[q], v)), i) for i, v in ints.items()
                            if i != q and len(v) == len(ints[q]))[:k]
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored, 1)]
    return sorted(out)


def test_matches_brute_force_with_ties_and_odd_vectors(spark):
    rng = random.Random(8)
    vector = lambda n: [rng.gauss(0, 0.2) for _ in range(n)]
    same = vector(20)
    rows = [(i, vector(20)) for i in range(300)] + [(i, same) for i in range(300, 340)]
    rows += [(400, None), (401, [None] * 20), (402, [float("nan")] * 20), (403, [float("inf")] + same[1:]),
             (404, vector(7)), (405, vector(7)), (406, []), (407, [0.0] * 20), (-5, same)]
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, rank int")
    queries = df.where("vec_id % 10 = 0 OR vec_id >= 400")
    expected = _brute_force(rows, [i for i, _ in rows if i % 10 == 0 or i >= 400], 10)
    for sizes in ({}, {"query_rows": 9, "block_rows": 50, "step": 3}):
        got = exact_top_k(df, queries, **sizes)
        assert sorted(map(tuple, got.collect())) == expected
    assert exact_top_k(df.limit(0), queries.limit(0)).count() == 0


def test_values_beyond_exact_doubles(spark):
    rows = [(1, [1e6, 1.0]), (2, [1e6 + 1, 7.0]), (3, [-1e6, 2.0]), (4, [1e6 + 1, 7.5])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, exact_top_k(df, df).collect())) == _brute_force(rows, [1, 2, 3, 4], 10)


def test_repeated_blocks_are_not_broadcast(spark, capsys):
    rows = [(i, [float(i % 7), 1.0]) for i in range(400)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = exact_top_k(df, df.where("vec_id % 100 = 0"), query_rows=2, block_rows=20)
    assert sorted(map(tuple, found.collect())) == _brute_force(rows, [0, 100, 200, 300], 10)
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out
