"""The operators applied to whole tables: one ``(spark, folder)`` function each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.llm import (alignment, bpe, decontaminate, language_id, licenses, line_dedup, main_text,
                             packing, personal_data, simhash, token_store, top_k, whitening)
from quartercast.session import new_work_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file, in the folder that TOKENIZER_DIR names by default."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence texts and notices among the documents."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the documents, and words that give it away."""
    return personal_data.personal_data_report(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, as it is or with other values."""
    return decontaminate.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents' token ids to a store and read each document's place and checksum back."""
    path = new_work_path(spark, "tokens")
    token_store.write_tokens(_table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"), path)
    return token_store.document_index(spark, path)


def vocabulary_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies cover each document, with corpus counts of their links."""
    documents, _ = alignment.align_vocabularies(
        _table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
    return documents.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the documents into sequences of 4096 tokens; each piece's place and a checksum of its ids."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-copy group of each document, the fingerprint in hexadecimal."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=4, distance=4)
    return groups.selectExpr("doc_id", "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint", "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from the labelled ones that are not held out."""
    return language_id.identify_languages(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return main_text.main_texts(_table(spark, folder, "pages"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    return bpe.round_trip_digests(_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = _table(spark, folder, "embeddings")
    return top_k.exact_top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The vectors as 16 uncorrelated components of unit variance."""
    whitened = whitening.whiten(_table(spark, folder, "embeddings"), components=16)
    return whitened.withColumn("deviation", F.col("deviation").cast("long"))


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the documents without lines that an earlier document holds."""
    return line_dedup.deduplicated_digests(_table(spark, folder, "documents"))
