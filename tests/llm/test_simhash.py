"""Fingerprints and components against plain Python on small made-up corpora."""

import random

import numpy as np
import xxhash

from quartercast.llm.components import connected_components
from quartercast.llm.simhash import close_links, fingerprint, keep_first_copies, near_duplicates


def _slow_fingerprint(text):
    words = (text or "").lower().split()
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64)
               if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def _components(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def test_components_of_chains_stars_and_repeats(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, 100 + i) for i in range(1, 30)]
    edges += [(rng.randint(200, 400), rng.randint(200, 400)) for _ in range(120)] + [(5, 4), (7, 7)]
    nodes = {n for a, b in edges if a != b for n in (a, b)}
    df = spark.createDataFrame([*edges, (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == _components(nodes, [e for e in edges if e[0] != e[1]])
    assert connected_components(df.limit(0)).count() == 0


def test_fingerprint_matches_definition():
    rng = random.Random(4)
    for text in [None, "", " \t\n", "One", "A b c", "a a a a a a a"] + [
            " ".join(rng.choice(["thé", "OF", "and", "it"]) for _ in range(50)) for _ in range(20)]:
        assert fingerprint(text, 4) == _slow_fingerprint(text)


def test_links_connect_every_close_pair_in_small_and_dealt_buckets(spark):
    rng = random.Random(9)
    values = {rng.getrandbits(64) for _ in range(60)}
    for centre in list(values)[:6]:
        for _ in range(40):
            values.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))))
    signed = {v: int(np.uint64(v).astype("i8")) for v in values}
    df = spark.createDataFrame([(v,) for v in signed.values()], "fingerprint long").repartition(4)
    close = [(signed[a], signed[b]) for a in values for b in values
             if a < b and (a ^ b).bit_count() <= 4]
    expected = _components(signed.values(), close)
    for rows in (4096, 8):
        links = [(r.a, r.b) for r in close_links(df, 4, bucket_rows=rows).collect()]
        assert _components(signed.values(), links) == expected


def test_near_duplicates_of_odd_documents(spark):
    rng = random.Random(1)
    base = [" ".join(f"w{rng.randint(0, 500)}" for _ in range(120)) for _ in range(12)]
    texts = base + base[:5] + [b + " tail" for b in base[:6]] + [None, "", "  ", "x", "x"]
    docs = spark.createDataFrame([(i * 3 - 9, t, 0, 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, fingerprint int, component_id int")
    prints = {i * 3 - 9: _slow_fingerprint(t) for i, t in enumerate(texts)}
    linked = [(a, b) for a in prints for b in prints
              if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    rows = near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in rows} == _components(prints, linked)
    assert len(rows) == len(texts)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_only_the_first_copy_stays(spark):
    text = "a quiet river ran past the old mill and on to the sea"
    rows = [(7, text, "x"), (3, text.upper(), "y"), (9, text.replace(" ", "  \t"), None), (4, "nothing like it at all, my friend", "z"),
            (6, "", "first without words"), (8, None, "second"), (None, text, "no id"), (4, "nothing like it at all, my friend", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = keep_first_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[i] for i in (1, 3, 4, 6, 7)], key=str)
