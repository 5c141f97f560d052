"""Bar operators: previous close, price adjustment, resampling, gap filling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.asof import asof_join

PRICES = ("open", "high", "low", "close")


def with_previous_close(daily: DataFrame, code: str = "code", date: str = "trade_date",
                        out: str = "prev_close") -> DataFrame:
    """Close of the same code's latest earlier daily bar; null for the first.

    The window is per code over daily bars, whose size per code is bounded by
    the trading calendar, not by data volume.
    """
    w = Window.partitionBy(code).orderBy(date)
    return daily.withColumn(out, F.lag("close").over(w))


def with_asof_factor(daily: DataFrame, factors: DataFrame, code: str = "code",
                     date: str = "trade_date") -> DataFrame:
    """Attach the cumulative factor in force each day (1.0 before a code's first factor row).

    A matched factor row with a null value stays null.
    """
    f = factors.select(F.col("code").alias(code), F.col("trade_date").alias("_f_date"), "factor_value")
    joined = asof_join(daily, f, by=[code], left_time=date, right_time="_f_date",
                       payload=["factor_value"], matched_col="_f_hit")
    return (joined.withColumn("factor_value", F.when(F.col("_f_hit"), F.col("factor_value"))
                              .otherwise(F.lit(1.0)))
                  .drop("_f_hit"))


def adjust_prices(daily: DataFrame, factors: DataFrame, mode: str) -> DataFrame:
    """'none', 'hfq' (price x factor) or 'qfq' (price x factor / the code's latest factor).

    The latest factor is the value on the code's latest factor row, 1 when the
    code has no factor rows; a null there (or a null as-of factor) gives null prices.
    """
    if mode not in ("none", "hfq", "qfq"):
        raise ValueError(f"unknown adjustment mode {mode!r}")
    if mode == "none":
        return daily
    out = with_asof_factor(daily, factors)
    scale = F.col("factor_value")
    if mode == "qfq":
        latest = factors.groupBy("code").agg(
            F.max_by("factor_value", "trade_date").alias("_latest"), F.lit(True).alias("_has"))
        out = out.join(latest, on="code", how="left")
        scale = scale / F.when(F.col("_has").isNull(), F.lit(1.0)).otherwise(F.col("_latest"))
    for p in PRICES:
        out = out.withColumn(p, F.col(p) * scale)
    return out.drop("factor_value", "_latest", "_has")


def period_start(date_col, target: str):
    if target == "day":
        return F.to_date(date_col)
    if target == "week":
        return F.to_date(F.date_trunc("week", date_col))
    if target == "month":
        return F.trunc(F.to_date(date_col), "month")
    raise ValueError(f"unknown resample target {target!r}")


def resample_bars(bars: DataFrame, target: str, time_col: str = "trade_time") -> DataFrame:
    """OHLCV per code and period start.

    Open of the earliest bar and close of the latest take that bar's value even
    when null (``min_by``/``max_by`` keep nulls); max, min and sums skip nulls.
    The grouping aggregates partially on the map side before the shuffle.
    """
    g = bars.withColumn("period_start", period_start(F.col(time_col), target))
    return g.groupBy("code", "period_start").agg(
        F.min_by("open", time_col).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", time_col).alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("amount").alias("amount"),
        F.count(F.lit(1)).alias("bars"),
    )


def fill_missing_bars(daily: DataFrame, open_days: DataFrame) -> DataFrame:
    """Add open trading days inside each code's span, carrying the previous bar's close.

    Every bar is repeated for the days up to the code's next bar, and these are
    kept where the calendar is open (an equi-join against the broadcast
    calendar, a few thousand rows). So bars are read, moved and sorted once.
    The carried close is that of the latest existing bar even when it is null.
    """
    following = F.lead("trade_date").over(Window.partitionBy("code").orderBy("trade_date"))
    bars = daily.select("code", F.col("trade_date").alias("_day"), *PRICES, "volume", "amount", following.alias("_next"))
    until = F.greatest(F.col("_day"), F.date_sub("_next", 1))
    days = bars.select("*", F.posexplode_outer(F.sequence("_day", until)).alias("_gap", "trade_date"))
    cal = F.broadcast(open_days.select(F.col("cal_date").alias("trade_date"), F.lit(True).alias("_open")).distinct())
    is_filled = F.coalesce(F.col("_gap") > 0, F.lit(False))
    rows = days.join(cal, on="trade_date", how="left").filter(~is_filled | F.col("_open"))
    return rows.select(
        "code", "trade_date", *[F.when(is_filled, F.col("close")).otherwise(F.col(p)).alias(p) for p in PRICES],
        *[F.when(is_filled, F.lit(0.0)).otherwise(F.col(v)).alias(v) for v in ("volume", "amount")], is_filled.alias("is_filled"))


def unpivot_factors(matrix: DataFrame, date_col: str = "trade_date", transposed: bool = False,
                    expected_code: str | None = None, begin=None, end=None) -> DataFrame:
    """A factor matrix to long ``(trade_date, code, factor_value)`` rows, nulls and NaN dropped.

    The usual form has one row per date and one column per code; the
    transposed form (``transposed``) has one row per code, named in
    ``date_col``, and one column per date. A single-code matrix must name
    ``expected_code`` when it is given. Dates are clipped to ``[begin, end]``.
    The reshaping is Spark's ``unpivot``: row-local, no shuffle.
    """
    others = [c for c in matrix.columns if c != date_col]
    if expected_code is not None and len(others) == 1 and not transposed and others[0].strip() != expected_code:
        raise ValueError(f"factor matrix names {others[0]!r}, not the requested {expected_code!r}")
    if not others:
        return matrix.sparkSession.createDataFrame([], "trade_date date, code string, factor_value double")
    cells = matrix.select(date_col, *[F.col(f"`{c}`").cast("double").alias(c) for c in others])
    values = [F.col(f"`{c}`") for c in others]
    if transposed:
        cells = cells.withColumnRenamed(date_col, "_ll_code")
        long = cells.unpivot(["_ll_code"], values, "_ll_day", "factor_value").select(
            F.col("_ll_code").alias("code"), F.col("_ll_day").try_cast("date").alias("trade_date"), "factor_value")
    else:
        long = cells.unpivot([date_col], values, "code", "factor_value").withColumnRenamed(date_col, "trade_date")
    out = long.select(F.col("trade_date").cast("date").alias("trade_date"), F.trim(F.col("code")).alias("code"),
                      "factor_value")
    out = out.filter(F.col("trade_date").isNotNull() & F.col("factor_value").isNotNull()
                     & ~F.isnan("factor_value"))
    if begin is not None:
        out = out.filter(F.col("trade_date") >= F.lit(begin))
    if end is not None:
        out = out.filter(F.col("trade_date") <= F.lit(end))
    return out
