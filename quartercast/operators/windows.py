"""Weekly trailing-quarter windows: the grid, their totals and the stored windows.

A window is (window_start, window_end) with window_start = window_end - 91
days; it covers the days strictly between its bounds, so the boundary day
belongs to neither neighbour. Window ends fall every 7 days from the anchor.

Totals are computed with one ordered pass per company (``window_totals``):
the company's days and its window bounds are sorted together and a running
sum is read at each bound. Partitions are keyed by company and hold at most
one row per calendar day plus two per window, so even a company with a third
of all sales fits in one task, and no day is compared with every window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartercast import config
from quartercast.functions.columns import relative_change

WINDOW_KEYS = ["company", "window_start", "window_end"]
STORE_COLUMNS = ["company", "rolling_quarter", "window_start", "window_end"]
HISTORY_COLUMNS = ["company", "window_start", "window_end", "rolling_quarter",
                   "prior_quarter", "qoq_change"]


def _window_ends(anchor: dt.date, as_of: dt.date, step_days: int) -> Column:
    """Array of window ends from ``anchor`` through ``as_of``; empty if as_of < anchor."""
    if as_of < anchor:
        return F.array().cast("array<date>")
    return F.sequence(F.lit(anchor), F.lit(as_of), F.expr(f"INTERVAL {int(step_days)} DAYS"))


def weekly_spine(spark: SparkSession, anchor: dt.date = config.ANCHOR,
                 as_of: dt.date = config.AS_OF, step_days: int = config.STEP_DAYS,
                 width_days: int = config.WIDTH_DAYS) -> DataFrame:
    """Every window from the anchor through ``as_of``, inclusive: (window_start, window_end)."""
    ends = spark.range(1).select(F.explode(_window_ends(anchor, as_of, step_days)).alias("window_end"))
    return ends.select(F.date_sub("window_end", width_days).alias("window_start"), "window_end")


def window_grid(companies: DataFrame, anchor: dt.date = config.ANCHOR,
                as_of: dt.date = config.AS_OF, step_days: int = config.STEP_DAYS,
                width_days: int = config.WIDTH_DAYS) -> DataFrame:
    """Every company paired with every weekly window: (company, window_start, window_end).

    Generated per company row with ``explode(sequence(...))``, so the grid
    needs no join and is partitioned like ``companies``.
    """
    return (companies.select("company", F.explode(_window_ends(anchor, as_of, step_days))
                             .alias("window_end"))
            .select("company", F.date_sub("window_end", width_days).alias("window_start"),
                    "window_end"))


def window_totals(daily: DataFrame, windows: DataFrame) -> DataFrame:
    """Sum of daily sales over days strictly between each window's bounds.

    ``windows`` holds distinct (company, window_start, window_end) keys; the
    result has one row per key with ``total`` decimal(38,2), 0 when no day
    qualifies. Days with a NULL day never fall in a window, and company text
    is compared exactly.

    Each company's days and bounds are sorted together; the running sum read
    just before a window's end minus the one read just after its start is the
    window's total. Only days inside the company's overall window range are
    shuffled.
    """
    keys = windows.select(*WINDOW_KEYS)
    bounds = keys.groupBy("company").agg(F.min("window_start").alias("lo"),
                                         F.max("window_end").alias("hi"))
    days = (daily.where(F.col("day").isNotNull())
            .join(bounds, "company")
            .where((F.col("day") > F.col("lo")) & (F.col("day") < F.col("hi")))
            .select("company", F.col("day").alias("at"), F.lit(1).alias("tie"),
                    F.col("sales").cast("decimal(38,2)").alias("amount"),
                    F.lit(None).cast("date").alias("window_start"),
                    F.lit(None).cast("date").alias("window_end")))
    zero = F.lit(0).cast("decimal(38,2)")
    # An end bound sorts before that day's sales (excluded); a start bound after them.
    ends = keys.select("company", F.col("window_end").alias("at"), F.lit(0).alias("tie"),
                       zero.alias("amount"), "window_start", "window_end")
    starts = keys.select("company", F.col("window_start").alias("at"), F.lit(2).alias("tie"),
                         zero.alias("amount"), "window_start", "window_end")
    ordered = Window.partitionBy("company").orderBy("at", "tie").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = (days.unionByName(ends).unionByName(starts)
               .withColumn("running", F.sum("amount").over(ordered))
               .where(F.col("tie") != 1))
    diff = (F.sum(F.when(F.col("tie") == 0, F.col("running")))
            - F.sum(F.when(F.col("tie") == 2, F.col("running"))))
    return (running.groupBy(*WINDOW_KEYS)
            .agg(F.when(F.datediff("window_end", "window_start") > 1, diff)
                 .otherwise(zero).cast("decimal(38,2)").alias("total")))


def rolling_quarter(daily: DataFrame, companies: DataFrame, anchor: dt.date = config.ANCHOR,
                    as_of: dt.date = config.AS_OF, step_days: int = config.STEP_DAYS,
                    width_days: int = config.WIDTH_DAYS) -> DataFrame:
    """Trailing-quarter total for every company of ``companies`` and every weekly window."""
    grid = window_grid(companies, anchor, as_of, step_days, width_days)
    return window_totals(daily, grid).select(
        "company", F.col("total").alias("rolling_quarter"), "window_start", "window_end")


def pending_windows(grid: DataFrame, store: DataFrame) -> DataFrame:
    """Grid windows the store does not hold with a non-NULL total.

    A stored NULL counts as missing; stored companies outside the grid are ignored.
    """
    held = store.where(F.col("rolling_quarter").isNotNull()).select(*WINDOW_KEYS)
    return grid.join(held, WINDOW_KEYS, "left_anti")


def pending_gate(pending: DataFrame, min_pending: int = config.MIN_PENDING) -> DataFrame:
    """All pending windows if strictly more than ``min_pending`` exist, else none.

    The count is a one-row aggregate joined back on a constant key; its size
    is fixed at one row, so it is broadcast. ``min_pending=0`` passes any
    non-empty set.
    """
    gate = (pending.agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > min_pending)
            .select(F.lit(1).alias("_gate")))
    return (pending.withColumn("_gate", F.lit(1))
            .join(F.broadcast(gate), "_gate")
            .drop("_gate"))


def dedup_windows(store: DataFrame) -> DataFrame:
    """Stored windows with exact repeats removed (NULL totals equal each other)."""
    return store.select(*STORE_COLUMNS).distinct()


def merge_windows(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored and freshly computed windows as one table without repeats."""
    return dedup_windows(stored.select(*STORE_COLUMNS).unionByName(fresh.select(*STORE_COLUMNS)))


def distinct_companies(store: DataFrame) -> DataFrame:
    """Companies in the store with their number of distinct stored windows."""
    return store.groupBy("company").agg(
        F.count_distinct("window_start", "window_end").alias("n_windows"))


def quarter_pairs(windows: DataFrame) -> DataFrame:
    """Quarter-over-quarter table over already de-duplicated windows.

    Each window is paired with every window of the same company that ends on
    its start; windows without a partner drop out (the first 13 weeks), and a
    key stored with two totals gives one row per pairing.

    Window keys are never NULL (the store promises it, and generated windows
    have none). Filtering them up front therefore changes nothing, but it makes
    both sides of the self-join the same plan, so whatever produced
    ``windows`` runs once and its shuffle is reused by the second side.
    """
    keys_present = (F.col("company").isNotNull() & F.col("window_start").isNotNull()
                    & F.col("window_end").isNotNull())
    windows = windows.where(keys_present)
    prev = windows.select(F.col("company").alias("_p_company"),
                          F.col("window_end").alias("_p_end"),
                          F.col("rolling_quarter").alias("prior_quarter"))
    joined = windows.join(prev, (F.col("company") == F.col("_p_company"))
                          & (F.col("window_start") == F.col("_p_end")))
    return joined.select(
        "company", "window_start", "window_end", "rolling_quarter", "prior_quarter",
        relative_change(F.col("rolling_quarter"), F.col("prior_quarter")).alias("qoq_change"))


def quarter_history(store: DataFrame) -> DataFrame:
    """Quarter-over-quarter history of the stored windows (exact repeats removed first)."""
    return quarter_pairs(dedup_windows(store))


def store_conflicts(store: DataFrame) -> DataFrame:
    """Stored windows saved with more than one distinct total (NULL counting as a value)."""
    n_values = (F.count_distinct("rolling_quarter")
                + F.max(F.col("rolling_quarter").isNull().cast("int")))
    return (store.groupBy(*WINDOW_KEYS)
            .agg(n_values.cast("bigint").alias("n_values"),
                 F.min("rolling_quarter").alias("min_total"),
                 F.max("rolling_quarter").alias("max_total"))
            .where(F.col("n_values") > 1))


def stale_windows(daily: DataFrame, store: DataFrame) -> DataFrame:
    """Stored totals that differ from a recomputation over current daily sales.

    One row per distinct stored row whose total is NULL or differs;
    ``difference`` is recomputed minus stored (NULL when stored is NULL).
    """
    rows = dedup_windows(store)
    recomputed = window_totals(daily, rows.select(*WINDOW_KEYS).distinct())
    joined = rows.join(recomputed, WINDOW_KEYS)
    return (joined.where(F.col("rolling_quarter").isNull()
                         | (F.col("rolling_quarter") != F.col("total")))
            .select("company", "window_start", "window_end",
                    F.col("rolling_quarter").alias("stored"),
                    F.col("total").alias("recomputed"),
                    (F.col("total") - F.col("rolling_quarter")).cast("decimal(38,2)")
                    .alias("difference")))


def restated_windows(daily: DataFrame, store: DataFrame) -> DataFrame:
    """Every stored window once, with its total recomputed over current daily sales.

    Repeated and conflicting rows become one, and missing totals are filled in. No
    window is added, and companies that are no longer eligible stay.
    """
    keys = store.select(*WINDOW_KEYS).distinct()
    return window_totals(daily, keys).select(
        "company", F.col("total").alias("rolling_quarter"), "window_start", "window_end")


def store_coverage(eligible: DataFrame, store: DataFrame) -> DataFrame:
    """Eligible companies against stored ones: status and stored windows with a total."""
    stored = store.groupBy("company").agg(
        F.count_distinct(F.when(F.col("rolling_quarter").isNotNull(),
                                F.struct("window_start", "window_end")))
        .alias("stored_windows"),
        F.lit(True).alias("_stored"))
    elig = eligible.select("company", F.lit(True).alias("_eligible")).distinct()
    both = elig.join(stored, "company", "full")
    status = (F.when(F.col("_eligible") & F.col("_stored"), F.lit("both"))
              .when(F.col("_eligible"), F.lit("eligible_only"))
              .otherwise(F.lit("stored_only")))
    return both.select("company", status.alias("status"),
                       F.coalesce(F.col("stored_windows"), F.lit(0)).cast("bigint")
                       .alias("stored_windows"))


def decline_alarms(history: DataFrame, k: int = config.ALARM_TOP_K) -> DataFrame:
    """Companies whose latest quarter fell most against the quarter before; ranks 1..k.

    Per company, the rows at its greatest window_end; of those, the lowest
    non-NULL change. Companies are ranked by change, then company text. The
    global ranking is a top-k: each task keeps k rows before the final merge.
    """
    per_company = Window.partitionBy("company")
    latest = (history.withColumn("_last", F.max("window_end").over(per_company))
              .where((F.col("window_end") == F.col("_last")) & F.col("qoq_change").isNotNull()))
    pick = Window.partitionBy("company").orderBy("qoq_change", "rolling_quarter", "prior_quarter")
    chosen = (latest.withColumn("_rn", F.row_number().over(pick)).where(F.col("_rn") == 1)
              .select("company", "window_end", "rolling_quarter", "prior_quarter", "qoq_change"))
    top = chosen.orderBy("qoq_change", "company").limit(k)
    return top.select(
        F.row_number().over(Window.orderBy("qoq_change", "company")).cast("int").alias("rank"),
        "company", "window_end", "rolling_quarter", "prior_quarter", "qoq_change")
