"""Personal data in texts, and the words that would still give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
pattern. Redacting them is not enough if another word of the text, such as a rare
name, points to the same person. How much a word tells about an entity is estimated
from the corpus: their pointwise mutual information, as a share of all there is
to know about the entity. Words above a threshold are marked as well, wherever they
stand in a document that holds the entity.

Everything runs as Spark SQL expressions, without Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartercast.operators.joins import join_dimension, join_splitting_hot_keys
from quartercast.session import materialize

# What each kind looks like. A possessive quantifier never gives characters back,
# which changes no match here and keeps long runs of digits or letters cheap. The
# look-behind skips starts inside a run whose beginning has already failed.
EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}
#: What a text must match for a kind to be searched at all.
_HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]+\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){12}", "phone": r"\+[0-9]"}
_OCTET = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9]|(?<=0))"
# A word of letters that is no part of an address or a code.
WORD = r"(?<![\p{L}\p{N}@._%+-])\p{L}++(?![\p{L}\p{N}@_%+-]|\.[\p{L}\p{N}])"

#: Up to so many documents with personal data, their lists of entities or words are broadcast to the texts.
MOST_HOLDERS = 100_000


def _passes_luhn(digits: Column) -> Column:
    """Every second digit from the right counts double, less 9 above 9; the sum ends in 0."""
    doubled = lambda d, i: F.when(i % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0))
    values = F.transform(F.split(F.reverse(digits), ""), lambda d: F.try_to_number(d, F.lit("9")).cast("int"))
    return F.aggregate(F.transform(values, doubled), F.lit(0), lambda total, d: total + d) % 10 == 0


def _is_valid(kind: Column, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    length = F.length(digits)
    return (F.when(kind == "email", True)
            .when(kind == "ip", match.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"))
            .when(kind == "card", length.between(13, 19)
                  & F.when(length.between(13, 19), _passes_luhn(digits)).otherwise(False))
            .otherwise(length.between(9, 15)))


def _folded() -> Column:
    """The text in lower case, each character at its old place: only a dotted capital I would become two."""
    return F.lower(F.replace("text", F.lit("İ"), F.lit("i")))


def _cut(text: Column, pattern: str) -> Column:
    """The matches of a pattern, each with the text before and after it."""
    gaps, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.arrays_zip(gaps.alias("gap"), matches.alias("match"))


def base_spans(docs: DataFrame) -> DataFrame:
    """Personal data by pattern: ``doc_id``, ``kind``, ``start``, ``stop`` and ``entity``.

    Matches are leftmost and do not overlap within a kind; one that fails its check
    (octets up to 255, Luhn, number of digits) is dropped and not tried again.
    Positions count characters from 0, the end exclusive.
    """
    found = None
    for kind, pattern in KINDS.items():
        likely = docs.select("doc_id", "text").where(F.col("text").rlike(_HINTS[kind]))
        pieces = likely.select("doc_id", F.lit(kind).alias("kind"),
                               F.posexplode(_cut(F.col("text"), pattern)).alias("place", "piece"))
        found = pieces if found is None else found.unionByName(pieces)
    in_order = Window.partitionBy("doc_id", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    pieces = found.select("doc_id", "kind", "place", "piece.match", F.length("piece.gap").alias("gap_length"))
    length = F.coalesce(F.length("match"), F.lit(0))
    stop = F.sum(F.col("gap_length") + length).over(in_order)
    placed = pieces.select("doc_id", "kind", "match", (stop - length).alias("start"), stop.alias("stop"))
    return (placed.where(F.col("match").isNotNull()).where(_is_valid(F.col("kind"), F.col("match")))
            .select("doc_id", "kind", "start", "stop",
                    F.when(F.col("kind") == "email", F.lower("match")).when(F.col("kind") == "ip", F.col("match"))
                    .otherwise(F.regexp_replace("match", "[^0-9]", "")).alias("entity")))


def _entity_groups(spans: DataFrame) -> DataFrame:
    """Entities with the number of documents that hold them: ``kind``, ``entity``, ``group``, ``with_entity``.

    Entities found in exactly the same documents share a ``group``: words tell equally
    much about all of them. So a log with thousands of addresses counts as one entity.
    """
    held = spans.select("doc_id", "kind", "entity").distinct().withColumn("hash", F.xxhash64("doc_id"))
    counted = held.groupBy("kind", "entity").agg(
        F.count(F.lit(1)).alias("with_entity"), F.bit_xor("hash").alias("all"), F.min("hash").alias("low"),
        F.max("hash").alias("high"))
    return counted.select("kind", "entity", F.xxhash64("with_entity", "all", "low", "high").alias("group"), "with_entity")


def _revealing(docs: DataFrame, spans: DataFrame, entities: DataFrame, threshold: float) -> DataFrame:
    """Revealing words in each document that holds the entity: ``doc_id``, ``group``, ``word``, ``disclosure``."""
    documents = docs.count() + 1
    # A word in more documents than this stays below the threshold, even if the entity is never without it.
    most = lambda with_entity: F.pow(with_entity, F.lit(threshold)) * F.pow(F.lit(documents), F.lit(1 - threshold))
    words = F.explode(F.array_distinct(F.regexp_extract_all(_folded(), F.lit(WORD), F.lit(0)))).alias("word")
    common = entities.agg(most(F.max("with_entity")).alias("limit"))
    with_word = (docs.select(words).groupBy("word").agg(F.count(F.lit(1)).alias("with_word"))
                 .join(F.broadcast(common), F.col("with_word") < F.col("limit")).drop("limit"))
    key = F.concat_ws(":", "kind", "entity").alias("key")
    groups = (join_dimension(spans.select("doc_id", key), entities.select(key, "group", "with_entity"), "key")
              .groupBy("doc_id").agg(F.collect_set(F.struct("group", "with_entity")).alias("groups")))
    holders = join_dimension(docs.select("doc_id", "text"), materialize(groups), "doc_id", max_broadcast_rows=MOST_HOLDERS)
    beside = materialize(holders.select("doc_id", "groups", words))
    # Nearly all words of a corpus are rare, so their counts are never broadcast whole.
    pairs = materialize(
        join_splitting_hot_keys(beside, materialize(with_word), "word")
        .select("doc_id", "word", "with_word", F.explode(F.filter(
            "groups", lambda g: F.col("with_word") < most(g["with_entity"]))).alias("g"))
        .select("doc_id", "word", "with_word", "g.*", F.xxhash64("g.group", "word").alias("pair")))
    shared = F.log(documents * F.col("both") / ((F.col("with_word") + 1) * F.col("with_entity")))
    telling = (pairs.groupBy("pair", "with_word", "with_entity").agg(F.count(F.lit(1)).alias("both"))
               .where(F.col("with_entity") < documents - 1)
               .select("pair", (shared / F.log(documents / F.col("with_entity"))).alias("disclosure"))
               .where(F.col("disclosure") >= threshold))
    return join_splitting_hot_keys(pairs, telling, "pair").select("doc_id", "group", "word", "disclosure")


def revealing_words(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Words that give an entity away: ``kind``, ``entity``, ``word``, ``disclosure``.

    ``disclosure`` is PMI(word; entity) / information of the entity: near 1 if the word
    occurs only where the entity does, 0 if they are independent. All probabilities
    are shares of documents, counted over whole texts and the whole corpus. Each word is
    taken to occur in one more document, without the entity: a word seen once says a
    little less than one that has kept company with the entity many times. An entity that
    every document holds has nothing to give away.
    """
    spans = materialize(base_spans(docs))
    entities = materialize(_entity_groups(spans))
    found = _revealing(docs, spans, entities, threshold).select("group", "word", "disclosure").distinct()
    return entities.join(found, "group").select("kind", "entity", "word", "disclosure")


def _places(text: Column, words: Column) -> Column:
    """Where any of the ``words`` stands in a text, as an array of ``start`` and ``stop``."""
    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        stop = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        longer = F.concat(state["found"], F.array(F.struct(start.alias("start"), stop.alias("stop"))))
        return F.struct(stop.alias("at"), F.when(F.array_contains(words, piece["match"]), longer)
                        .otherwise(state["found"]).alias("found"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,stop:int>>").alias("found"))
    return F.aggregate(_cut(text, WORD), nothing, step, lambda state: state["found"])


def find_personal_data(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """All spans to redact: ``doc_id``, ``kind``, ``start``, ``stop``.

    Kinds are those of ``KINDS`` and ``term``: a word that reveals an entity of the same
    document (see ``revealing_words``), at each of its places there. Documents without
    spans, NULL texts among them, have no row.
    """
    spans = materialize(base_spans(docs))
    telling = (_revealing(docs, spans, materialize(_entity_groups(spans)), threshold)
               .groupBy("doc_id").agg(F.collect_set("word").alias("telling")))
    terms = (join_dimension(docs.select("doc_id", "text"), materialize(telling), "doc_id", max_broadcast_rows=MOST_HOLDERS)
             .select("doc_id", F.lit("term").alias("kind"), F.inline(_places(_folded(), F.col("telling")))))
    return spans.select("doc_id", "kind", "start", "stop").unionByName(terms)


def redact(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with each span replaced by its kind in brackets, such as ``[email]``.

    Where spans overlap, the first one's label stands for all. Other columns and
    documents without spans stay as they are.
    """
    # A piece runs from the furthest end so far to the start of the next span.
    before = Window.partitionBy("doc_id").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (spans.select("doc_id", "kind", "start", "stop")
              .withColumn("from", F.coalesce(F.max("stop").over(before), F.lit(0)))
              .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "from", "kind"))).alias("_cuts"),
                                     F.max("stop").alias("_last")))
    text = F.col("text")
    cut = F.transform("_cuts", lambda c: F.when(c["start"] >= c["from"], F.concat(
        F.substring(text, c["from"] + 1, c["start"] - c["from"]), F.lit("["), c["kind"], F.lit("]"))).otherwise(""))
    whole = F.concat(F.array_join(cut, ""), F.substring(text, F.col("_last") + 1, F.length(text)))
    return (docs.join(pieces, "doc_id", "left")
            .withColumn("text", F.when(F.col("_cuts").isNull(), text).otherwise(whole)).select(*docs.columns))


def personal_data_report(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row per document with its spans.

    Columns: ``doc_id``; ``n_email``, ``n_ip``, ``n_card``, ``n_phone``;
    ``base_sha256``, the digest of the pattern spans; ``spans``, all spans;
    ``n_term``. Spans are written ``kind:start:end``, by kind and start, with commas.
    """
    kinds = [*KINDS, "term"]
    order = F.array_position(F.array(*map(F.lit, kinds)), F.col("kind"))
    listed = lambda only=None: F.array_join(F.transform(
        F.filter("found", lambda s: s["order"] <= only) if only else F.col("found"),
        lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    per_document = (find_personal_data(docs, threshold).groupBy("doc_id").agg(
        *[F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in kinds],
        F.sort_array(F.collect_list(F.struct(order.alias("order"), "start", "stop", "kind"))).alias("found"))
        .select("doc_id", *[f"n_{k}" for k in kinds], listed(len(KINDS)).alias("base"), listed().alias("spans")))
    return docs.select("doc_id").join(per_document, "doc_id", "left").select(
        "doc_id", *[F.coalesce(f"n_{k}", F.lit(0)).alias(f"n_{k}") for k in KINDS],
        F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"),
        F.coalesce("spans", F.lit("")).alias("spans"), F.coalesce("n_term", F.lit(0)).alias("n_term"))
