"""Spans against a plain reading of the patterns. All personal data here is made up."""

import hashlib
import math
import random
import re

from quartercast.llm.personal_data import find_personal_data, personal_data_report, redact, revealing_words

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def _valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {"email": True, "ip": all(int(p) <= 255 for p in match.split(".")) if kind == "ip" else None,
            "card": 13 <= len(digits) <= 19 and _luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def _expected(text):
    return [(k, m.start(), m.end()) for k, p in PATTERNS.items()
            for m in re.finditer(p, text or "") if _valid(k, m.group())]


TEXTS = [
    None, "", "nothing here", "é🙂 a.b@c-d.example.org, x@y", "a@b.co_x@y.com@z.com a@@b.com", "1.2.3.4.5.6.7.8 999.1.1.1",
    "300.1.2.3.4 000.01.255.0255 0000.1.1.1", "4111 1111 1111 1111 and 4111-1111-1111-1112", "41111111111111111111111111",
    "+1 (366) 555-9807. +49 30 123456 +1234", "++1 23456789012345678", "4111  1111 1111 1111", "+1 2 3.", "." * 500 + "@a.b",
    "a" * 20000, "1" * 20000, "1.1" * 3000, "a@" + "b." * 4000 + "c", "+1" + " " * 3000, "00 4111111111111111",
]


def test_base_spans_match_the_patterns(spark):
    rng = random.Random(12)
    made = ["".join(rng.choice(["4111 1111 1111 1111", "@", ".", "a", "b.c", "12", "7", " ", "-", "+", "(", "é", "1.2.3.4", "%"])
                    for _ in range(40)) for _ in range(300)]
    texts = TEXTS + made
    docs = spark.createDataFrame([(i, t, "k", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, kind string, start int")
    rows = {r.doc_id: r for r in personal_data_report(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        spans = _expected(text)
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        base = ",".join(s for s in rows[i].spans.split(",") if not s.startswith("term"))
        assert base == listed, (text or "")[:90]
        assert rows[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [rows[i][f"n_{k}"] for k in PATTERNS] == [sum(s[0] == k for s in spans) for k in PATTERNS]


def test_words_that_reveal_an_entity(spark):
    # "Quillfeather" occurs only beside one address; "meeting" occurs everywhere.
    texts = [f"Monday meeting with Quillfeather ann@mail.example about number {i}" for i in range(4)]
    texts += [f"another meeting about other things {i}" for i in range(60)] + ["meeting bob@mail.example"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = find_personal_data(docs)
    terms = {(r.doc_id, texts[r.doc_id][r.start:r.stop]) for r in spans.where("kind = 'term'").collect()}
    assert {(i, "Quillfeather") for i in range(4)} <= terms
    assert not any(word in ("meeting", "about") for _, word in terms)
    clean = {r.doc_id: r.text for r in redact(docs, spans).collect()}
    assert clean[0] == "[term] meeting [term] [term] [email] about [term] 0"
    assert clean[64] == "meeting [email]"
    assert clean[10] == texts[10]


def test_disclosure_equals_a_plain_count(spark):
    # Made-up names and addresses: some share all their documents, some stand far apart, one is very common.
    rng = random.Random(5)
    people = [("Ödön", "o@mail.example"), ("Li", "li@mail.example"), ("Wu", "wu@mail.example"),
              ("Quillfeather" * 4, "+49 30 1234567"), ("Ann", "10.0.0.7")]
    filler = ["the", "a", "report", "Was", "late", "again", "this", "year"]
    texts = [None, "", "no letters: 10.0.0.7"]
    for i in range(150):
        words = [rng.choice(filler) for _ in range(rng.choice([3, 60]))]
        for name, entity in rng.sample(people, rng.choice([0, 0, 1, 2])):
            words[rng.randrange(len(words)):0] = [name] if rng.random() < 0.8 else []
            words.append(entity)
        if i % 3 == 0:
            words.append("everyone@mail.example")
        if i % 40 == 0:
            words += [f"only{i}@mail.example", "Single" + "abcd"[i // 40]]
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    held, worded = {}, {}
    for i, text in enumerate(texts):
        for kind, start, stop in _expected(text):
            entity = text[start:stop] if kind in ("email", "ip") else re.sub("[^0-9]", "", text[start:stop])
            held.setdefault((kind, entity), set()).add(i)
        for token in (text or "").split():
            if token.isalpha():
                worded.setdefault(token.lower(), set()).add(i)
    worded.update({"no": {2}, "letters": {2}})
    total, expected = len(texts) + 1, {}
    for entity, with_entity in held.items():
        for word, with_word in worded.items():
            both = len(with_entity & with_word)
            if both:
                value = (math.log(total * both / ((len(with_word) + 1) * len(with_entity)))
                         / math.log(total / len(with_entity)))
                if value >= 0.6:
                    expected[(*entity, word)] = value
    found = {(r.kind, r.entity, r.word): r.disclosure for r in revealing_words(docs, 0.6).collect()}
    assert len(expected) > 5 and found.keys() == expected.keys()
    assert all(math.isclose(found[k], expected[k], rel_tol=1e-9) for k in expected)


def test_revealing_words_are_marked_in_the_whole_document(spark):
    # The invented name stands far from the address, twice, and in a document of its own.
    far = "Wu wrote. " + "the report was late again " * 50 + "wu@mail.example " + "the report was late again " * 50 + "(WU)"
    texts = [far] + ["the report was late again"] * 60
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = find_personal_data(docs).where("kind = 'term'").collect()
    assert sorted((r.doc_id, far[r.start:r.stop]) for r in rows) == [(0, "WU"), (0, "Wu"), (0, "wrote")]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert personal_data_report(docs).count() == 0
