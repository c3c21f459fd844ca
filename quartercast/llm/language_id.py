"""Language identification in two steps: the family, then the language within it.

One linear classifier picks the language family. Within a family, a linear
support vector machine for each pair of languages tells close relatives apart,
and the pairs vote. Features are counts of hashed character sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Language families by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "uralic": ["et", "fi", "hu"],
    "baltic": ["lt", "lv"],
    "turkic": ["az", "kk", "tr", "uz"],
    "indic": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}
BUCKETS = 4096


def features(text: str | None, buckets: int = BUCKETS) -> np.ndarray | None:
    """Hashed counts of letter sequences, scaled to unit length; None without letters.

    Everything but letters counts as one space and case is ignored, so marks,
    digits and layout tell nothing. The whole text is read, in slices.
    """
    if not text:
        return None
    counts = np.zeros(buckets)
    seen = False
    for at in range(0, len(text), 1 << 20):
        codes = np.frombuffer(text[at:at + (1 << 20)].lower().encode("utf-32-le"), "<u4")
        letter = _is_letter(codes)
        if not letter.any():
            continue
        seen = True
        keep = letter.copy()
        keep[1:] |= letter[:-1]  # one space after each word
        line = np.concatenate([[32], np.where(letter, codes, 32)[keep], [32]]).astype("u4")
        hashed = line * np.uint32(0x9E3779B1)
        for size in (2, 3):
            hashed = (hashed[:-1] ^ line[size - 1:]) * np.uint32(0x85EBCA6B)
            counts += np.bincount(hashed >> np.uint32(20), minlength=buckets)
    if not seen:
        return None
    counts = np.sqrt(counts)
    return (counts / np.linalg.norm(counts)).astype("f4")


_LETTERS = np.array([chr(c).isalpha() for c in range(0x3000)])


def _is_letter(codes: np.ndarray) -> np.ndarray:
    known = _LETTERS[np.minimum(codes, len(_LETTERS) - 1)]
    high = codes >= len(_LETTERS)
    if high.any():
        known = known & ~high
        known[high] = [chr(c).isalpha() for c in codes[high]]
    return known


def fit_linear_svm(x: np.ndarray, y: np.ndarray, epochs: int = 20, cost: float = 10.0) -> np.ndarray:
    """Weights and bias of a linear SVM by dual coordinate descent; ``y`` is +1 or -1."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    norms = np.einsum("ij,ij->i", x, x)
    alpha, weights = np.zeros(len(x)), np.zeros(x.shape[1])
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for i in rng.permutation(len(x)):
            step = (1 - y[i] * (x[i] @ weights)) / norms[i]
            changed = min(max(alpha[i] + step, 0.0), cost)
            if changed != alpha[i]:
                weights += (changed - alpha[i]) * y[i] * x[i]
                alpha[i] = changed
    return weights


@dataclass
class LanguageModel:
    """Family classifiers and, per family, one SVM for each pair of languages."""

    families: list[str]
    family_weights: np.ndarray
    languages: dict[str, list[str]]
    pair_weights: dict[str, np.ndarray]

    @classmethod
    def fit(cls, x: np.ndarray, languages: list[str]) -> LanguageModel:
        labels = np.array(languages)
        family = np.array([_FAMILY_OF.get(lang, lang) for lang in languages])
        families = sorted(set(family.tolist()))
        one_family = len(families) < 2
        top = np.stack([np.zeros(x.shape[1] + 1) if one_family
                        else fit_linear_svm(x, np.where(family == f, 1, -1)) for f in families])
        members, pairs = {}, {}
        for f in families:
            members[f] = sorted(set(labels[family == f].tolist()))
            fitted = []
            for a, b in combinations(members[f], 2):
                rows = (labels == a) | (labels == b)
                fitted.append(fit_linear_svm(x[rows], np.where(labels[rows] == a, 1, -1)))
            pairs[f] = np.array(fitted)
        return cls(families, top, members, pairs)

    def predict(self, x: np.ndarray) -> tuple[str, float]:
        """The language of one feature vector and a score from 0 to 1."""
        x = np.append(x, 1.0)
        margins = self.family_weights @ x
        best = int(np.argmax(margins))
        family = self.families[best]
        rest = np.delete(margins, best)
        score = _squash(margins[best] - rest.max()) if len(rest) else 1.0
        members = self.languages[family]
        if len(members) == 1:
            return members[0], score
        votes = np.zeros(len(members))
        for (a, b), margin in zip(combinations(range(len(members)), 2), self.pair_weights[family] @ x):
            share = _squash(margin)
            votes[a] += share
            votes[b] += 1 - share
        winner = int(np.argmax(votes))
        return members[winner], float(score * votes[winner] / (len(members) - 1))


def _squash(margin: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(4 * margin, -50, 50))))


def training_sample(docs: DataFrame, trainable: Column, max_rows: int) -> DataFrame:
    """About ``max_rows`` labelled rows, shared out evenly over the languages.

    A row is taken when a hash of its id falls under its language's share, so the
    choice does not depend on partitioning and no language is gathered whole.
    """
    labelled = docs.where(trainable & F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("rows"))
    languages = F.broadcast(counts.select("lang", "rows"))  # one row per language
    share = max_rows / max(counts.count(), 1)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return labelled.join(languages, "lang").where(place * F.col("rows") < share).select("text", "lang")


def fit_language_model(docs: DataFrame, trainable: Column, max_rows: int = 2400) -> LanguageModel | None:
    """Learn from at most about ``max_rows`` rows of ``text`` and ``lang``.

    Feature vectors of fixed length, not texts, reach the driver: ``max_rows``
    times 16 KB. Returns None when no labelled row has a letter.
    """
    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(lang, features(text.as_py())) for text, lang in
                     zip(batch.column(0), batch.column(1).to_pylist())]
            found = [(lang, v.tobytes()) for lang, v in found if v is not None]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.binary())], ["lang", "features"])

    rows = (training_sample(docs, trainable, max_rows)
            .mapInArrow(vectors, "lang string, features binary").collect())
    if not rows:
        return None
    rows.sort(key=lambda r: (r.lang, bytes(r.features)))
    x = np.stack([np.frombuffer(r.features, "f4") for r in rows])
    return LanguageModel.fit(x, [r.lang for r in rows])


def held_out(doc_id: str = "doc_id") -> Column:
    """One id in five, by its CRC-32: rows never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document, from its text alone.

    A NULL text, one without letters, and any text when there is no model get
    ``und`` and score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            out = []
            for text in batch.column(1):
                vector = features(text.as_py()) if known else None
                out.append((UNDETERMINED, 0.0) if vector is None else known.predict(vector))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([o[0] for o in out], pa.string()),
                 pa.array([o[1] for o in out], pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double")


def identify_languages(docs: DataFrame) -> DataFrame:
    """Learn from the labelled rows that are not held out and predict every row.

    Columns: ``doc_id``, ``held_out``, ``lang_pred`` and ``score``.
    """
    model = fit_language_model(docs, ~held_out())
    return predict_languages(docs, model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score")


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` without those whose language cannot be told.

    The model learns from the labelled rows that are not held out. Where ``lang``
    is NULL it is filled with the prediction; a given label stays.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_language_model(docs, ~held_out()))

    @F.udf("string")
    def predict(text):
        vector = features(text)
        if vector is None:
            return UNDETERMINED
        return model.value.predict(vector)[0] if model.value else None

    # Marked as nondeterministic so that it runs once, not again in the filter.
    return (docs.withColumn("_predicted", predict.asNondeterministic()("text"))
            .where(F.coalesce("_predicted", F.lit("")) != UNDETERMINED)
            .withColumn("lang", F.coalesce("lang", "_predicted")).select(*docs.columns))
