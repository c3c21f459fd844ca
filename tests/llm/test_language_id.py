"""Held-out accuracy on the document table, and odd texts."""

from pyspark.sql import functions as F

from quartercast.llm.language_id import identify_languages, keep_identified


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    rows = (identify_languages(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
            .agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")).alias("share"), F.count("*").alias("n"))).first()
    assert rows.n > 150
    assert rows.share >= 0.98


def test_odd_texts_and_missing_labels(spark):
    # Made-up sentences in four languages.
    said = {"en": "the weather is nice and they were walking", "de": "das wetter ist schön und sie gingen spazieren",
            "fr": "le temps est beau et nous étions dehors", "es": "el tiempo es bueno y nosotros estábamos fuera"}
    rows = [(i, f"{text} {i}", lang, 1.0) for i, (lang, text) in enumerate(list(said.items()) * 20)]
    odd = [(100, None, "en", 0.0), (101, "", "en", 0.0), (102, "123 -- !", "de", 0.0), (103, "中文字 漢字", None, 0.0),
           (104, said["fr"], None, 0.0), (105, said["de"] * 5000, None, 0.0)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score double")
    got = {r.doc_id: r for r in identify_languages(docs).collect()}
    assert len(got) == len(rows) + len(odd)
    assert all(got[i].lang_pred == lang for i, _, lang, _ in rows)
    assert [got[i].lang_pred for i in (100, 101, 102)] == ["und"] * 3
    assert (got[104].lang_pred, got[105].lang_pred) == ("fr", "de")
    assert all(0 <= r.score <= 1 for r in got.values())
    kept = {r.doc_id: r.lang for r in keep_identified(docs).collect()}
    assert set(got) - set(kept) == {100, 101, 102}
    assert kept[104] == "fr"
    assert identify_languages(docs.limit(0)).count() == 0
    unlabelled = identify_languages(docs.withColumn("lang", F.lit(None).cast("string"))).collect()
    assert {r.lang_pred for r in unlabelled} == {"und"}
