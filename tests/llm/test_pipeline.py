"""What the pipeline drops and keeps, with planted documents among real-looking ones."""

import random

import corpus_pipeline


def test_planted_documents(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    benchmark = spark.read.parquet(f"{source}/benchmark.parquet")
    words = " ".join(r.text for r in docs.where("lang = 'en'").orderBy("doc_id").limit(50).collect()).split()
    words = [w for w in words if w.isalpha()]
    rng = random.Random(3)
    made = lambda: " ".join(rng.choice(words) for _ in range(120))
    first, item = made(), benchmark.orderBy("item_id").first().text
    planted = {
        900001: first,
        900002: first.replace(" ", "  "),  # the same words, but no line in common
        900003: f"{made()} {item} {made()}",
        900004: "12 34 !!",  # no letters, so no language
        900005: made(),
    }
    rows = spark.createDataFrame([(i, t, None, "made up", len(t)) for i, t in planted.items()], docs.schema)
    docs.unionByName(rows).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()}
    assert kept & planted.keys() == {900001, 900005}
