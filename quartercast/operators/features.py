"""Per-company series prepared for the forecaster: split, scaling and sample frames.

A company's series is its de-duplicated stored windows ordered by window_end.
Every step here is a window function partitioned by company (or company and
part); a partition holds one company's weekly series, a few hundred rows per
decade of history, whatever the company's size.

Scaling uses the whole series, test part included (so the scale has seen
the test range), and scoring refits the scale on the quarter history, which
lacks the first 13 windows; both are part of how the models are defined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartercast import config
from quartercast.operators.windows import dedup_windows


def _scale_columns(value: Column, by: list[str]) -> tuple[Column, Column, Column]:
    """(scaled, lo, span) of ``value`` per ``by`` group; span is 1 for a constant series."""
    w = Window.partitionBy(*by)
    lo_dec = F.min(value).over(w)
    span_dec = F.max(value).over(w) - lo_dec
    span = F.when(span_dec == 0, F.lit(1.0)).otherwise(span_dec.cast("double"))
    scaled = (value - lo_dec).cast("double") / span
    return scaled, lo_dec.cast("double"), span


def scaled_series(store: DataFrame, train_pct: int = config.TRAIN_PCT) -> DataFrame:
    """Each company's ordered series with position, part and min-max scale.

    Columns: company, position, part, window_end, rolling_quarter, scaled, lo,
    span, n, n_train, has_null. Positions count from 0 in order of
    window_end, then rolling_quarter with NULL first; the first
    floor(n * train_pct / 100) positions are 'train', the rest 'test'.
    """
    rows = dedup_windows(store)
    by_company = Window.partitionBy("company")
    order = Window.partitionBy("company").orderBy(
        F.col("window_end"), F.col("rolling_quarter").asc_nulls_first(), F.col("window_start"))
    scaled, lo, span = _scale_columns(F.col("rolling_quarter"), ["company"])
    n = F.count(F.lit(1)).over(by_company)
    n_train = F.floor(n * train_pct / 100).cast("int")
    out = rows.select(
        "company", "window_end", "rolling_quarter",
        (F.row_number().over(order) - 1).cast("int").alias("position"),
        n.alias("n"), n_train.alias("n_train"),
        scaled.alias("scaled"), lo.alias("lo"), span.alias("span"),
        (F.max(F.col("rolling_quarter").isNull().cast("int")).over(by_company) == 1)
        .alias("has_null"))
    return out.withColumn(
        "part", F.when(F.col("position") < F.col("n_train"), F.lit("train")).otherwise(F.lit("test")))


def series_digests(series: DataFrame) -> DataFrame:
    """A 64-bit digest of each company's series from ``scaled_series``: ``company``, ``digest``.

    Equal totals at equal window ends give equal digests, in whatever order or how
    many copies the store holds them.
    """
    return series.groupBy("company").agg(
        F.bit_xor(F.xxhash64("position", "window_end", "rolling_quarter")).alias("digest"))


def chronological_split(store: DataFrame, train_pct: int = config.TRAIN_PCT) -> DataFrame:
    """The series split by position: first 67% 'train', the rest 'test'."""
    return scaled_series(store, train_pct).select(
        "company", "position", "part", "window_end", "rolling_quarter")


def minmax_scale(store: DataFrame) -> DataFrame:
    """Each stored window scaled to [0, 1] by its company's own minimum and maximum."""
    return scaled_series(store).select("company", "window_end", "rolling_quarter",
                                       "scaled", "lo", "span")


def frames_with_history(series: DataFrame, max_look_back: int) -> DataFrame:
    """Series rows of complete companies with the previous ``max_look_back`` values in their part.

    Adds ``idx`` (position within the part), ``m`` (part size) and ``hist``,
    the up to ``max_look_back`` scaled values before the row in its part,
    oldest first. Companies whose series holds a NULL total are left out.
    """
    rows = series.where(~F.col("has_null")).withColumn(
        "idx", F.when(F.col("part") == "train", F.col("position"))
        .otherwise(F.col("position") - F.col("n_train")))
    rows = rows.withColumn("m", F.when(F.col("part") == "train", F.col("n_train"))
                           .otherwise(F.col("n") - F.col("n_train")))
    in_part = Window.partitionBy("company", "part").orderBy("idx").rowsBetween(-max_look_back, -1)
    return rows.withColumn("hist", F.collect_list("scaled").over(in_part))


def part_series(series: DataFrame) -> DataFrame:
    """One row per complete company and part with ``values``, its scaled totals in order.

    Columns: company, part, values, span. A row holds one weekly series. ``series`` is
    ``scaled_series`` output; companies whose series holds a NULL total are left out.
    """
    ordered = F.sort_array(F.collect_list(F.struct("position", "scaled")))
    return (series.where(~F.col("has_null")).groupBy("company", "part")
            .agg(ordered["scaled"].alias("values"), F.first("span").alias("span")))


def samples_for(framed: DataFrame, look_back: Column | int, drop_last: bool = True) -> DataFrame:
    """Training samples for a look-back (a literal or a column) from ``frames_with_history``.

    The row at part index j >= L is the label of sample j - L, whose features
    are the L values before it. With ``drop_last`` the last row of each part
    is not used as a label.
    """
    lb = look_back if isinstance(look_back, Column) else F.lit(int(look_back))
    last = F.col("m") - (2 if drop_last else 1)
    return (framed.where((F.col("idx") >= lb) & (F.col("idx") <= last))
            .select("*", F.slice("hist", -lb, lb).alias("features"),
                    F.col("scaled").alias("label"),
                    (F.col("idx") - lb).cast("int").alias("sample")))


def training_frames(store: DataFrame, look_back: int = 5, drop_last: bool = True) -> DataFrame:
    """Supervised samples: the previous L scaled values and the next one as label, per part."""
    framed = frames_with_history(scaled_series(store), int(look_back))
    return samples_for(framed, int(look_back), drop_last).select(
        "company", "part", "sample", "features", "label")


def history_series(history: DataFrame) -> DataFrame:
    """Quarter-history rows ordered and scaled per company for scoring.

    Adds k (row number from 0, ordered by window_end, rolling_quarter,
    prior_quarter), n, scaled, lo, span and has_null.
    """
    by_company = Window.partitionBy("company")
    order = Window.partitionBy("company").orderBy("window_end", "rolling_quarter",
                                                  "prior_quarter", "window_start")
    scaled, lo, span = _scale_columns(F.col("rolling_quarter"), ["company"])
    return history.select(
        "*", (F.row_number().over(order) - 1).cast("int").alias("k"),
        F.count(F.lit(1)).over(by_company).alias("n"),
        scaled.alias("scaled"), lo.alias("lo"), span.alias("span"),
        (F.max(F.col("rolling_quarter").isNull().cast("int")).over(by_company) == 1)
        .alias("has_null"),
        F.max("window_end").over(by_company).alias("last_end"))


def scoring_windows(series: DataFrame, max_look_back: int,
                    min_rows: int = config.MIN_HISTORY_ROWS,
                    step_days: int = config.STEP_DAYS) -> DataFrame:
    """History rows of scorable companies with the last ``max_look_back`` values up to each row.

    ``recent`` holds the scaled values of rows k - max_look_back + 1 .. k;
    ``target_end`` is the next row's window_end, or the latest window_end plus
    one step for the last row.
    """
    order = Window.partitionBy("company").orderBy("k")
    upto = order.rowsBetween(-(max_look_back - 1), 0)
    rows = series.where((F.col("n") > min_rows) & ~F.col("has_null"))
    return rows.select(
        "*", F.collect_list("scaled").over(upto).alias("recent"),
        F.coalesce(F.lead("window_end", 1).over(order),
                   F.date_add("last_end", step_days)).alias("target_end"))


def frames_for(windows: DataFrame, look_back: Column | int) -> DataFrame:
    """Scoring frames for a look-back from ``scoring_windows``: frame j ends at row j + L - 1."""
    lb = look_back if isinstance(look_back, Column) else F.lit(int(look_back))
    return (windows.where((F.col("n") >= lb) & (F.col("k") >= lb - 1))
            .select("*", F.slice("recent", -lb, lb).alias("features"),
                    (F.col("k") - lb + 1).cast("int").alias("frame")))


def scoring_frames(history: DataFrame, look_back: int = 5,
                   min_rows: int = config.MIN_HISTORY_ROWS) -> DataFrame:
    """Every run of L consecutive scaled history values, each forecasting the following week."""
    windows = scoring_windows(history_series(history), int(look_back), min_rows)
    return frames_for(windows, int(look_back)).select("company", "frame", "target_end", "features")


def scoring_series(series: DataFrame, min_rows: int = config.MIN_HISTORY_ROWS,
                   step_days: int = config.STEP_DAYS) -> DataFrame:
    """One row per scorable company with its history in order: what its forecasts are made from.

    Columns: company, n, values (scaled), target_ends, lo, span, last_start,
    last_end. ``target_ends`` holds, for each value, the window_end a forecast from it
    is for: the next row's, or the latest one plus one step. ``series`` is
    ``history_series`` output.
    """
    rows = F.sort_array(F.collect_list(F.struct("k", "scaled", "window_end")))
    return (series.where((F.col("n") > min_rows) & ~F.col("has_null")).groupBy("company")
            .agg(F.count("*").alias("n"), rows.alias("rows"), F.first("lo").alias("lo"), F.first("span").alias("span"),
                 F.max("window_start").alias("last_start"), F.max("window_end").alias("last_end"))
            .select("company", "n", F.col("rows.scaled").alias("values"),
                    F.concat(F.slice("rows.window_end", F.lit(2), F.col("n").cast("int")),
                             F.array(F.date_add("last_end", step_days))).alias("target_ends"),
                    "lo", "span", "last_start", "last_end"))


def scorable_series(history: DataFrame, min_rows: int = config.MIN_HISTORY_ROWS) -> DataFrame:
    """Companies with strictly more than ``min_rows`` quarter-history rows."""
    return (history.groupBy("company").agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > min_rows))


def append_future_row(history: DataFrame, min_rows: int = config.MIN_HISTORY_ROWS,
                      step_days: int = config.STEP_DAYS) -> DataFrame:
    """History plus one empty row per scorable company for the week after its latest window."""
    future = (history.groupBy("company")
              .agg(F.count(F.lit(1)).alias("_n"),
                   F.date_add(F.max("window_start"), step_days).alias("window_start"),
                   F.date_add(F.max("window_end"), step_days).alias("window_end"))
              .where(F.col("_n") > min_rows)
              .select("company", "window_start", "window_end",
                      F.lit(None).cast("decimal(38,2)").alias("rolling_quarter"),
                      F.lit(None).cast("decimal(38,2)").alias("prior_quarter"),
                      F.lit(None).cast("double").alias("qoq_change")))
    cols = ["company", "window_start", "window_end", "rolling_quarter", "prior_quarter",
            "qoq_change"]
    return history.select(*cols).unionByName(future)


def naive_baseline_rmse(store: DataFrame, train_pct: int = config.TRAIN_PCT) -> DataFrame:
    """Holdout error of forecasting each test week by the week before, in money units."""
    series = scaled_series(store, train_pct).where(~F.col("has_null"))
    order = Window.partitionBy("company").orderBy("position")
    err = (F.col("rolling_quarter") - F.lag("rolling_quarter", 1).over(order)).cast("double")
    rows = series.select("company", "part", "position", err.alias("err"))
    is_test = (F.col("part") == "test") & (F.col("position") > 0)
    return rows.groupBy("company").agg(
        F.count(F.when(is_test, F.lit(1))).alias("n_test"),
        F.sqrt(F.avg(F.when(is_test, F.col("err") * F.col("err")))).alias("naive_test_rmse"))
