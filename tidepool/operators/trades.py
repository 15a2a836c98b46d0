"""Trade lines: parsing, quarantine, filters and per-symbol statistics.

A raw trade line is ``symbol,MM/dd/yy,H:mm,prev_close,bid,ask,sell,volume``
with no quoting.  Parsing is one projection of column expressions, so it
stays inside whole-stage code generation and works on streams unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.text import field_at, split_fields, to_double, trim_low
from tidepool.functions.time import TRADE_TS_FORMAT, floor_to, lag_seconds, parse_trade_ts

TEXT_FIELDS = ["symbol", "trade_date", "trade_time"]
NUMBER_FIELDS = ["prev_close", "bid", "ask", "sell", "volume"]
FIELDS = TEXT_FIELDS + NUMBER_FIELDS

TRADE_COLUMNS = ["line_id", "source_file", "arrived_at", *FIELDS, "trade_ts"]
REJECT_COLUMNS = ["line_id", "source_file", "line", "reason"]

# Reasons a line goes to quarantine, in the order they are checked.
TOO_FEW_FIELDS = "too_few_fields"
EMPTY_SYMBOL = "empty_symbol"
BAD_NUMBER = "bad_number"


def classify_trade_lines(lines: DataFrame, ts_format: str = TRADE_TS_FORMAT) -> DataFrame:
    """Every line with its parsed fields and ``reason`` (null when valid).

    Extra columns of ``lines`` are kept, so stream metadata passes through.
    """
    parts = split_fields(F.col("line"))
    trimmed = lines.select(
        "*",
        F.size(parts).alias("_n_fields"),
        *[trim_low(field_at(parts, i)).alias(f"_{name}") for i, name in enumerate(FIELDS)],
    )
    numbers = [to_double(F.col(f"_{name}")).alias(name) for name in NUMBER_FIELDS]
    parsed = trimmed.select(
        *lines.columns,
        "_n_fields",
        *[F.col(f"_{name}").alias(name) for name in TEXT_FIELDS],
        *[F.col(f"_{name}") for name in NUMBER_FIELDS],
        *numbers,
    )
    any_bad = F.lit(False)
    for name in NUMBER_FIELDS:
        any_bad = any_bad | F.col(name).isNull()
    reason = (F.when(F.col("_n_fields") < 8, F.lit(TOO_FEW_FIELDS))
              .when(F.col("symbol") == "", F.lit(EMPTY_SYMBOL))
              .when(any_bad, F.lit(BAD_NUMBER)))
    out = [*lines.columns, *FIELDS, *[f"{name}_text" for name in NUMBER_FIELDS], "trade_ts", "reason"]
    row = F.struct(
        *FIELDS,
        *[F.col(f"_{name}").alias(f"{name}_text") for name in NUMBER_FIELDS],
        parse_trade_ts(F.col("trade_date"), F.col("trade_time"), ts_format).alias("trade_ts"),
        reason.alias("reason"),
    )
    # The parsed row comes out of a one-row generator.  Filters on its
    # columns (valid or rejected) then run on the computed values instead of
    # being pushed below and re-evaluating every trim and number check.  Input
    # columns stay outside it, so a job that ignores them does not read them.
    return parsed.select(*lines.columns, F.inline(F.array(row))).select(*out)


def valid_trades(classified: DataFrame, strict: bool = False) -> DataFrame:
    """Parsed trades of a classified frame; ``strict`` fails on the first bad line."""
    if strict:
        check = F.assert_true(
            F.col("reason").isNull(),
            F.concat(F.lit("invalid trade line "), F.col("line_id").cast("string"),
                     F.lit(": "), F.coalesce(F.col("reason"), F.lit(""))))
        classified = classified.where(check.isNull())
    return classified.where(F.col("reason").isNull()).select(*TRADE_COLUMNS)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """The quarantine: lines that do not parse, with the reason."""
    return classified.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def parse_trades(lines: DataFrame, strict: bool = False,
                 ts_format: str = TRADE_TS_FORMAT) -> DataFrame:
    return valid_trades(classify_trade_lines(lines, ts_format), strict)


def trade_line_rejects(lines: DataFrame, ts_format: str = TRADE_TS_FORMAT) -> DataFrame:
    return rejected_lines(classify_trade_lines(lines, ts_format))


def is_large(volume: Column, threshold: float = 500) -> Column:
    """Volume strictly above the threshold; NaN never passes."""
    return (volume > F.lit(threshold)) & ~F.isnan(volume)


def large_trades(trades: DataFrame, threshold: float = 500) -> DataFrame:
    return trades.where(is_large(F.col("volume"), threshold))


def trade_message(classified: DataFrame) -> Column:
    """The eight trimmed fields of a trade line joined by ',' (as text)."""
    return F.concat_ws(",", *[F.col(n) for n in TEXT_FIELDS],
                       *[F.col(f"{n}_text") for n in NUMBER_FIELDS])


# Partial aggregates that later combine into means, maxima and totals.  Keeping
# sums and counts (not means) lets per-batch or per-window partial results be
# merged, and lets a join that repeats rows scale them instead of re-reading.
def volume_partials() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n"),
        F.sum("volume").alias("sum_volume"),
        F.sum("bid").alias("sum_bid"),
        F.max("volume").alias("max_volume"),
    ]


def volume_stats(partials: DataFrame, keys: list[str], multiplicity: Column | None = None,
                 with_total: bool = False) -> DataFrame:
    """Means, maximum and (optionally) total volume from partial aggregates.

    ``multiplicity`` repeats each group's rows that many times (a company row
    listed twice): means and maxima do not change, totals scale.
    """
    cols = [*[F.col(k) for k in keys],
            (F.col("sum_volume") / F.col("n")).alias("avg_volume"),
            (F.col("sum_bid") / F.col("n")).alias("avg_bid"),
            F.col("max_volume")]
    if with_total:
        total = F.col("sum_volume") if multiplicity is None else F.col("sum_volume") * multiplicity
        cols.append(total.alias("total_volume"))
    return partials.select(*cols)


def trade_stats(trades: DataFrame, keys: tuple[str, ...] = ("symbol", "trade_date")) -> DataFrame:
    """Mean volume, mean bid and largest volume per group."""
    return (trades.groupBy(*keys)
            .agg(F.avg("volume").alias("avg_volume"),
                 F.avg("bid").alias("avg_bid"),
                 F.max("volume").alias("max_volume")))


def symbol_volume_stats(trades: DataFrame) -> DataFrame:
    """Count, mean, population deviation and extremes of volume per symbol."""
    return (trades.where(~F.isnan("volume"))
            .groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg("volume").alias("mean"),
                 F.stddev_pop("volume").alias("stdev"),
                 F.max("volume").alias("max_volume"),
                 F.min("volume").alias("min_volume")))


def approx_volume_quantiles(trades: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of volume per symbol and date.

    ``percentile_approx`` is a mergeable sketch, so a hot symbol is summarised
    in pieces before the shuffle; its rank error is at most n / accuracy.
    """
    q = F.percentile_approx("volume", [0.5, 0.95], accuracy)
    return (trades.where(~F.isnan("volume"))
            .groupBy("symbol", "trade_date")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("symbol", "trade_date", "n",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


def late_trades(trades: DataFrame, max_lag_seconds: float = 3600) -> DataFrame:
    """Trades that landed more than ``max_lag_seconds`` after their trade time."""
    lag = lag_seconds(F.col("arrived_at"), F.col("trade_ts"))
    return (trades.where(F.col("trade_ts").isNotNull())
            .select("line_id", "symbol", "trade_ts", "arrived_at", lag.alias("lag_seconds"))
            .where(F.col("lag_seconds") > F.lit(float(max_lag_seconds))))


def with_batch_start(df: DataFrame, ts_col: str, batch_seconds: int,
                     name: str = "batch_start") -> DataFrame:
    """Tag rows with the start of their arrival batch."""
    return df.withColumn(name, floor_to(F.col(ts_col), batch_seconds))


def _finite(column: str) -> Column:
    return ~F.isnan(column) & (F.abs(column) != float("inf"))


def symbol_daily_vwap(trades: DataFrame) -> DataFrame:
    """Volume-weighted mean sell price per symbol and trade date.

    Trades without a finite price and a finite volume above 0 carry no weight.
    """
    weighed = trades.where(_finite("sell") & _finite("volume") & (F.col("volume") > 0))
    return (weighed.groupBy("symbol", "trade_date")
            .agg((F.sum(F.col("sell") * F.col("volume")) / F.sum("volume")).alias("vwap"),
                 F.sum("volume").alias("volume")))


def symbol_late_share(trades: DataFrame, max_lag_seconds: float = 3600) -> DataFrame:
    """How many trades landed late per symbol and trade date; trades without a time are left out."""
    late = lag_seconds(F.col("arrived_at"), F.col("trade_ts")) > F.lit(float(max_lag_seconds))
    return (trades.where(F.col("trade_ts").isNotNull()).groupBy("symbol", "trade_date")
            .agg(F.count(F.lit(1)).alias("trades"), F.count_if(late).alias("late_trades"))
            .withColumn("late_share", F.col("late_trades") / F.col("trades")))


def symbol_daily_bars(trades: DataFrame) -> DataFrame:
    """First, highest, lowest and last sell price per symbol and day, with the last one of the day before.

    Trades of the same minute follow their line numbers.
    """
    moment = F.struct("trade_ts", "line_id")
    bars = (trades.where(F.col("trade_ts").isNotNull() & _finite("sell") & _finite("volume"))
            .groupBy("symbol", F.to_date("trade_ts").alias("day"))
            .agg(F.min_by("sell", moment).alias("open"), F.max("sell").alias("high"), F.min("sell").alias("low"),
                 F.max_by("sell", moment).alias("close"), F.sum("volume").alias("volume")))
    return bars.withColumn("prior_close", F.lag("close").over(Window.partitionBy("symbol").orderBy("day")))


def trade_ledger(trades: DataFrame) -> DataFrame:
    """Valid trades without the copies that files landed again bring in.

    A trade belongs to the file that brought it first; its copies there stay.
    """
    same = Window.partitionBy("symbol", "trade_date", "trade_time", *NUMBER_FIELDS)
    first = F.min(F.struct("arrived_at", "source_file")).over(same)
    return (trades.withColumn("_first", first).where(F.col("source_file") == F.col("_first.source_file"))
            .drop("_first"))
