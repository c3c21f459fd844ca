"""Benchmark items planted in small made-up documents, as they are and with new values."""

import random

from quartercast.llm.decontaminate import contaminated, drop_contaminated, templates

QUESTION = ("In spring the baker Maria sold 12 kg of bread and later Maria gave 12 rolls to every "
            "neighbour who had helped with the old oven")
CHANGED = QUESTION.replace("Maria", "Pedro").replace("12", "7").replace("kg", "pounds")


def _filler(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))


def test_planted_items_are_found_and_clean_texts_are_not(spark):
    rng = random.Random(5)
    plain = _filler(rng, 30)
    items = [(1, QUESTION), (2, plain), (3, "short but whole item here"), (4, None), (5, ""), (6, "1 2 3 4 5 6 7 8 9 10 11 12 13"),
             (2, plain), (7, "two words")]
    docs, expected = [], set()
    for i in range(60):
        before, after = _filler(rng, rng.randint(0, 23)), _filler(rng, 15)
        planted = [(QUESTION, {1}), (CHANGED, {1}), (plain.upper(), {2}), ("short, but whole item here!", {3}),
                   (" ".join(plain.split()[8:20]), {2}), (" ".join(plain.split()[:7]), set()), ("", set()),
                   ("5 6 7 8 9 10 11 12 13 14 15 16 17 18 19", set()), ("two words", set())][i % 9]
        docs.append((i, f"{before} {planted[0]}. {after}"))
        expected |= {(i, item) for item in planted[1]}
    docs += [(100, None), (101, ""), (102, plain), (103, plain), (104, f"{QUESTION} {QUESTION} {plain}")]
    expected |= {(102, 2), (103, 2), (104, 1), (104, 2)}
    df = spark.createDataFrame([(*d, 3, "t") for d in docs], "doc_id long, text string, item_id int, template string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = contaminated(df, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == expected
    assert len(got) == len(expected)
    assert all(r.exact == (r.doc_id % 9 != 1) for r in got if r.doc_id < 60)
    kept = drop_contaminated(df, benchmark)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, _ in docs} - {d for d, _ in expected}


def test_values_must_be_replaced_in_the_same_way(spark):
    short = "the shop of Anna sold 3 pens while Anna kept 3 pencils for 3 days"
    benchmark = spark.createDataFrame([(1, short)], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, short.replace("Anna", "Emil").replace("3", "8")),
        (2, short.replace("sold 3", "sold 4").replace("kept 3", "kept 5").replace("for 3", "for 6"))],
        "doc_id long, text string")
    assert {(r.doc_id, r.exact) for r in contaminated(docs, benchmark).collect()} == {(1, False)}


def test_neither_the_words_before_nor_case_nor_a_name_in_front_hides_an_item(spark):
    """The questions are made up for the test."""
    capital = "What is the capital of France?"
    tom = "Tom has 3 apples and eats 1. How many are left?"
    dense = "Did Anna Berg, Emil Koch, Jana Wolf and Otto Lang meet Rosa Kern in Bonn?"
    benchmark = spark.createDataFrame([(1, capital), (2, tom), (3, dense)], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, f"Question: {capital} Answer: Paris"), (2, f"Exercise. {tom.replace('Tom', 'Anna').replace('3', '8')}"),
        (3, f"so, {dense.lower()} yes"), (4, f"SO, {dense.upper()} YES"), (5, "This is the capital of the north"),
        (6, "Nobody has 3 apples and eats none. How many are left?")], "doc_id long, text string")
    assert {(r.doc_id, r.item_id, r.exact) for r in contaminated(docs, benchmark).collect()} == {
        (1, 1, True), (2, 2, False), (3, 3, True), (4, 3, True)}


def test_scripts_without_spaces_calculations_and_documents_without_id(spark):
    """The questions are made up for the test."""
    chinese, thai, sum_ = "法国的首都是哪座城市？", "เมืองหลวงของฝรั่งเศสคืออะไร", "12 + 30 = 42"
    benchmark = spark.createDataFrame([(1, chinese), (2, thai), (3, sum_), (4, "7 8 9 10 11")], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, f"问题：{chinese}答案：巴黎"), (2, f"ถาม{thai}ตอบ"), (3, "We know that 12+30=42, of course"), (None, f"So {sum_}."),
        (5, "12 + 31 = 43"), (6, "then 7, 8, 9, 10, 11 and on"), (7, "1 2 3 4 5"), (None, "clean"), (None, None)],
        "doc_id long, text string")
    assert {(r.doc_id, r.item_id, r.exact) for r in contaminated(docs, benchmark).collect()} == {
        (1, 1, True), (2, 2, True), (3, 3, True), (None, 3, True), (6, 4, True)}
    assert sorted(str(r.text) for r in drop_contaminated(docs, benchmark).collect()) == ["1 2 3 4 5", "12 + 31 = 43", "None", "clean"]


def test_templates_align_with_words(spark):
    df = spark.createDataFrame([(QUESTION,), ("| - odd -- | 3.5 km, x9 Yes",), (None,)], "text string")
    rows = templates(df).collect()
    assert all(len(r.words) == len(r.template) == len(r.capitals) == len(r.numbered) for r in rows)
    assert rows[1].template == ["odd", "#", "~", "x#", "@"]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, QUESTION)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    assert contaminated(docs.limit(0), benchmark).count() == 0
    assert contaminated(docs, benchmark.limit(0)).count() == 0
