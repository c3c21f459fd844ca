"""Benchmark questions in training texts, also with other numbers and names.

Numbers, names and units become typed placeholders, so a question and a copy of
it with new values share one template. A text has three: names told by their place
in the sentence, by their capital letter alone, or not at all, so that neither the
words before a copy nor its case hide it. Windows of template words are joined by
hash; where one agrees, the question is laid over the document at that place and
compared word by word. A copy with other values counts only if each value was
replaced in the same way throughout.

Everything runs as Spark SQL expressions, without Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartercast.operators.joins import join_dimension
from quartercast.session import materialize

NAME, NUMBER, UNIT = "@", "#", "~"
#: Units of measure that count as one, after a number.
UNITS = ["mm", "cm", "m", "km", "inch", "inches", "foot", "feet", "ft", "yard", "yards", "mile", "miles",
         "mg", "g", "kg", "gram", "grams", "ton", "tons", "ounce", "ounces", "oz", "pound", "pounds", "lb", "lbs",
         "ml", "l", "litre", "litres", "liter", "liters", "gallon", "gallons", "cup", "cups",
         "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks",
         "month", "months", "year", "years", "cent", "cents", "dollar", "dollars", "euro", "euros",
         "percent", "degrees", "kmh", "mph", "meter", "meters", "metre", "metres"]
#: Words that are no name although they start a sentence (English, German, French, Spanish).
_NO_NAMES = """
a about after all also although an and any are as at because before both but by can could did do does during each either
every few find first for from give given has have he her here his how i if in into is it its last let many more most my
next no not now of on once one only or other our she should since so some such that the their then there these they this
those though to two under until was we were what when where which while who whom whose why will with would you your
aber alle als also am an auf aus bei das dass dem den der des die diese dieser dieses doch ein eine einem einen einer er es
für hat ich ihr im in ist jede jeder kann mit nach nicht nun nur oder sein seine sie sind so und unter viele vom von vor wann
warum was welche welcher welches wenn wer wie wieviel wir wird wo zu zum zur
au aux avec ce ces cette chaque combien comme comment dans de des donc du elle elles en est et il ils je la le les leur lors
mais ne nous on ou où par parce pour pourquoi quand que quel quelle quelles quels qui sa sans selon ses si son sont sur tous
tout un une vous
al algunos aunque cada como con cual cuando cuándo cuántas cuánto cuántos cuál cuáles cómo de del desde donde dónde el ella
ellos en entre es esta este esto hay la las lo los no nos para pero por porque pues qué quién se según ser si sin sobre son su
sus también todo todos un una uno unos y ya
""".split()
# In front of a name by its place, and of any other capitalised word.
_MARK, _CAPITAL = "\u0002", "\u0003"
_TEMPLATES = ["template", "capitals", "numbered"]
# Thai, Lao, Burmese, Khmer, Japanese and Chinese put no spaces between words.
_UNSPACED = (r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3041-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF"
             r"\x{20000}-\x{3FFFF}]")
_SIGNS = "[+=×÷−]"


def _words(text: Column) -> Column:
    """The text in lower case without punctuation; names carry a mark in front.

    A name is a capitalised word that does not start a sentence. Other capitalised
    words carry a mark of their own. Characters of scripts without spaces count as
    words, and so do the signs of a calculation.
    """
    # Patterns start with a plain character where they can: it rules out most places at once.
    spaced = F.regexp_replace(F.regexp_replace(text, _UNSPACED, " $0 "), rf"{_SIGNS}(?<=\p{{N}} ?{_SIGNS})", " $0 ")
    marked = F.regexp_replace(spaced, r" (?=\p{Lu}\p{L})(?<=[\p{Ll}\p{N},;:] )", f" {_MARK}")
    marked = F.regexp_replace(marked, rf"\p{{Lu}}(?=\p{{L}})(?<=(?:^|\s)[^\p{{L}}\p{{N}}\s{_MARK}]{{0,3}}\p{{Lu}})", f"{_CAPITAL}$0")
    dropped = rf"(?:[^\p{{L}}\p{{N}}\s{_MARK}{_CAPITAL}+=×÷−]|{_SIGNS}(?<!\p{{N}} {{1,2}}{_SIGNS}))+"
    return F.lower(F.regexp_replace(marked, dropped, ""))


def _split(text: Column) -> Column:
    return F.array_remove(F.split(text, r"\s+"), "")


def _without_values(text: Column) -> Column:
    numbered = F.regexp_replace(text, r"\p{N}\S*", NUMBER)
    return F.regexp_replace(numbered, rf"{NUMBER} (?:{'|'.join(UNITS)})(?!\S)", f"{NUMBER} {UNIT}")


def templates(rows: DataFrame) -> DataFrame:
    """Add ``words`` and ``template``: the words of ``text`` and, for each, its placeholder or itself.

    A word with a digit keeps what stands before it: ``x9`` becomes ``x#``. In
    ``capitals`` every capitalised word that can be a name is one, wherever it
    stands; in ``numbered`` only numbers have placeholders.
    """
    unmarked = lambda text: F.replace(F.replace(text, F.lit(_MARK), F.lit("")), F.lit(_CAPITAL), F.lit(""))
    named = F.regexp_replace(F.replace("_plain", F.lit(_CAPITAL), F.lit("")), rf"{_MARK}\S+", NAME)
    capitals = F.regexp_replace("_plain", rf"[{_MARK}{_CAPITAL}](?!(?:{'|'.join(_NO_NAMES)})(?!\S))\S+", NAME)
    return (rows.withColumn("_plain", _words(F.coalesce("text", F.lit(""))))
            .withColumn("words", _split(unmarked(F.col("_plain"))))
            .withColumn("template", _split(_without_values(named)))
            .withColumn("capitals", _split(_without_values(unmarked(capitals))))
            .withColumn("numbered", _split(F.regexp_replace(unmarked(F.col("_plain")), r"\p{N}\S*", NUMBER)))
            .drop("_plain"))


def _is_slot(word: Column) -> Column:
    return word.isin(NAME, UNIT) | word.endswith(NUMBER)


def _windows(rows: DataFrame, key: str, size: int, step: int) -> DataFrame:
    """Hashes of ``size`` words and of each template, every ``step`` words: ``key``, ``at``, ``window``.

    Rows with a true ``exact_only`` have those of the words alone.
    """
    kinds = ["words", *_TEMPLATES]
    last = F.size("template") - size + 1
    starts = F.when(last >= 1, F.sequence(F.lit(1), F.greatest(last, F.lit(1)), F.lit(step)))
    hashed = F.transform(starts, lambda at: F.struct(
        at.alias("at"), *[F.xxhash64(F.slice(t, at, size)).alias(t) for t in kinds]))
    every = F.array_distinct(F.array(*kinds))
    return (rows.select(key, "exact_only", F.inline(hashed))
            .select(key, "at", F.explode(F.when(F.col("exact_only"), F.array("words")).otherwise(every)).alias("window")))


def _candidates(docs: DataFrame, items: DataFrame, size: int) -> DataFrame:
    """Places where an item may lie: ``doc_id``, ``item_id``, ``shift`` (of the item's first word).

    All of an item's windows are known, so one in ``size`` of a document's is enough:
    any ``2 * size - 1`` words in common hold a whole one. Shorter items are looked
    up by all windows of their own length.
    """
    full = 2 * size - 1
    lengths = [r[0] for r in items.where(F.size("template") < full).select(F.size("template")).distinct().collect()]
    found = None
    for length, step, chosen in [(size, size, F.size("template") >= full)] + [
            (n, 1, F.size("template") == n) for n in sorted(lengths)]:
        known = (_windows(items.where(chosen), "item_id", length, 1)
                 .groupBy("window").agg(F.collect_set(F.struct("item_id", F.col("at").alias("item_at"))).alias("places")))
        hits = (join_dimension(_windows(docs, "doc_id", length, step), known, "window")
                .select("doc_id", "at", F.explode("places").alias("place"))
                .select("doc_id", "place.item_id", (F.col("at") - F.col("place.item_at")).alias("shift")))
        found = hits if found is None else found.unionByName(hits)
    return found.distinct()


def _longest_run(flags: Column) -> Column:
    return F.array_max(F.transform(F.split(flags, "0"), F.length))


def contaminated(docs: DataFrame, benchmark: DataFrame, min_run: int = 12, min_item_words: int = 4,
                 window: int = 5) -> DataFrame:
    """Benchmark items found in documents: ``doc_id``, ``item_id``, ``run``, ``exact``.

    An item is in a document if ``min_run`` words in a row agree, or all of a
    shorter item's. ``exact`` says whether the words themselves do, in any case;
    otherwise their templates agree, at least half of the words are no placeholders, and values
    correspond one to one. ``run`` is the number of agreeing words in a row.
    Items under ``min_item_words`` words are phrases anyone may use and are not
    looked for. NULL and empty texts hold and match nothing. Documents without an
    id are reported with a NULL one, once for each text.
    """
    found = _matches(docs.withColumn("doc_id", _document_key()), benchmark, min_run, min_item_words, window)
    doc_id = F.when(F.col("doc_id").startswith("id:"), F.substring("doc_id", 4, 2**31 - 1))
    return found.withColumn("doc_id", doc_id.cast(docs.schema["doc_id"].dataType))


def _document_key() -> Column:
    """A document's id as text, or the digest of its text where it has none."""
    return F.coalesce(F.concat(F.lit("id:"), F.col("doc_id").cast("string")), F.concat(F.lit("text:"), F.sha2("text", 256)))


def _matches(docs: DataFrame, benchmark: DataFrame, min_run: int = 12, min_item_words: int = 4,
             window: int = 5) -> DataFrame:
    keyed = templates(benchmark.where("item_id IS NOT NULL").select("item_id", "text")).drop("text")
    # With so many numbers no copy with other values counts.
    numbers, length = F.size(F.filter("numbered", _is_slot)), F.size("words")
    exact_only = (numbers == length) | ((length <= min_run) & (2 * numbers > length))
    items = materialize(keyed.where(length >= min_item_words).withColumn("exact_only", exact_only))
    texts = docs.select("doc_id", "text").where("text IS NOT NULL")
    hits = _candidates(templates(texts).select("doc_id", "words", *_TEMPLATES, F.lit(False).alias("exact_only")), items, window)
    places = materialize(hits.groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "shift")).alias("places")))
    held = templates(join_dimension(texts, places, "doc_id")).drop("text", "numbered")
    known = items.groupBy("item_id").agg(F.first(F.struct("words", "template", "capitals")).alias("item"))
    # Cut the overlap out first, so that a long text is not copied for every place.
    doc_from = lambda p: F.greatest(p["shift"], F.lit(0)) + 1
    longest = items.agg(F.coalesce(F.max(F.size("words")), F.lit(1))).collect()[0][0]
    cut = held.select("doc_id", F.explode(F.transform("places", lambda p: F.struct(
        p["item_id"].alias("item_id"), p["shift"].alias("shift"),
        *[F.slice(c, doc_from(p), longest).alias(c) for c in ("words", "template", "capitals")]))).alias("p")).select("doc_id", "p.*")
    item_from = F.greatest(-F.col("shift"), F.lit(0)) + 1
    part = lambda column, start: F.slice(column, start, F.col("n"))
    pairs = (join_dimension(cut, known, "item_id")
             .withColumn("n", F.least(F.size("words"), F.size("item.words") - item_from + 1))
             .select("doc_id", "item_id", F.size("item.words").alias("item_length"), F.arrays_zip(
                 part("words", F.lit(1)).alias("word"), part("item.words", item_from).alias("item_word"),
                 part("template", F.lit(1)).alias("slot"), part("item.template", item_from).alias("item_slot"),
                 part("capitals", F.lit(1)).alias("capital"), part("item.capitals", item_from).alias("item_capital"))
                 .alias("pairs")))
    flags = lambda same: F.array_join(F.transform("pairs", lambda p: F.when(same(p), "1").otherwise("0")), "")
    same_word = lambda p: p["word"] == p["item_word"]
    by_place = lambda p: same_word(p) | (p["slot"] == p["item_slot"])
    by_capital = lambda p: by_place(p) | (p["capital"] == p["item_capital"])
    # A word that stays counts as a value only if both texts show it as one.
    replaced = lambda p: ~same_word(p) | (_is_slot(p["slot"]) & _is_slot(p["item_slot"]))
    capitalised = lambda p: replaced(p) | (_is_slot(p["capital"]) & _is_slot(p["item_capital"]))
    runs = (pairs.withColumn("exact_run", _longest_run(flags(same_word)))
            .withColumn("needed", F.least(F.lit(min_run), "item_length"))
            .withColumn("exact", F.col("exact_run") >= F.col("needed"))
            .withColumn("flags", F.explode(F.array(
                F.struct(flags(by_place).alias("flags"), F.lit(False).alias("wide")),
                F.struct(flags(by_capital).alias("flags"), F.lit(True).alias("wide")))))
            .select("*", "flags.wide", F.col("flags.flags").alias("agreeing")).drop("flags")
            .withColumn("run", _longest_run(F.col("agreeing"))).where("run >= needed")
            .withColumn("in_run", F.slice(
                "pairs", F.expr("locate(repeat('1', run), agreeing)"), F.col("run"))))
    distinct = lambda *fields: F.size(F.array_distinct(F.transform("values", lambda p: F.struct(*[p[f] for f in fields]))))
    consistent = ((distinct("word", "item_word") == distinct("word")) & (distinct("word", "item_word") == distinct("item_word")))
    return (runs.withColumn("values", F.when(F.col("wide"), F.filter("in_run", capitalised)).otherwise(F.filter("in_run", replaced)))
            .where(F.when(F.col("exact"), ~F.col("wide"))
                   .otherwise(consistent & (2 * F.size(F.filter("in_run", replaced)) <= F.col("run"))))
            .groupBy("doc_id", "item_id").agg(F.max("run").alias("run"), F.max("exact").alias("exact")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    found = _matches(docs.withColumn("doc_id", _document_key()), benchmark).select(F.col("doc_id").alias("_found")).distinct()
    keyed = docs.withColumn("_key", _document_key())
    return keyed.join(found, F.col("_key") == F.col("_found"), "left_anti").select(*docs.columns)
