"""Hourly trade figures that are published once, when the hour closes.

The totals of open hours live in Spark's state store, a few groups of symbols to
an hour, since each entry costs a call.  A timer in each of them fires when the clock passes the closing time; the figures then go out and the
state is dropped, so only open hours take memory.  Trades that come after the
closing time go to a table of their own and enter no figure.

The clock is the newest arrival time seen.  It only moves between batches and
comes from each file's first line; when no files land, ``tick`` moves it on.
Trades themselves carry no clock time, so Spark never drops one as too late.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tidepool import sinks
from tidepool.functions.time import floor_to
from tidepool.operators import trades as tr
from tidepool.plans.trades import PARSED_TRADES_CTE
from tidepool.session import new_run_dir, use_utc
from tidepool.sources.tables import stream_table
from tidepool.streaming.runner import read_batches, start

HOUR_SCHEMA = T.StructType([
    T.StructField("hour_start", T.TimestampType()), T.StructField("closed_at", T.TimestampType()),
    T.StructField("symbol", T.StringType()), T.StructField("trades", T.LongType()),
    T.StructField("avg_volume", T.DoubleType()), T.StructField("avg_bid", T.DoubleType()),
    T.StructField("max_volume", T.DoubleType()),
])

LATE_SCHEMA = T.StructType([
    T.StructField("hour_start", T.TimestampType()), T.StructField("closed_at", T.TimestampType()),
    T.StructField("symbol", T.StringType()), T.StructField("line_id", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()), T.StructField("bid", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
])

# What the stateful step gives: figures of an hour (in seconds since 1970), or a late trade without them.
EVENT_SCHEMA = T.StructType([T.StructField("hour", T.LongType()), *HOUR_SCHEMA.fields[2:], *LATE_SCHEMA.fields[3:]])
# What the state holds for an hour: arrays with a place for each symbol.
TOTALS = {"symbol": "string", "trades": "long", "volume": "double", "bid": "double", "max_volume": "double"}
SYMBOL_GROUPS = 8
CLOCK_SCHEMA = T.StructType([T.StructField("clock", T.TimestampType())])
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class HourTotals(StatefulProcessor):
    """Totals per symbol for one hour and one group of symbols.  Group -1 only moves the clock."""

    def __init__(self, grace_seconds: int):
        self.open_seconds = 3600 + grace_seconds

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.totals = handle.getValueState("totals", ", ".join(f"{name} array<{kind}>" for name, kind in TOTALS.items()))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        hour, group = key
        if group < 0:
            return
        closes = (hour + self.open_seconds) * 1000
        closed = timerValues.getCurrentWatermarkInMs() >= closes
        opened = self.totals.exists()
        parts = [pd.DataFrame(dict(zip(TOTALS, self.totals.get())))] if opened else []
        for part in rows:
            late = part["late"] | closed
            if late.any():
                yield part[late].reindex(columns=EVENT_SCHEMA.fieldNames())
            if not late.all():
                parts = [_add_up([*parts, part[~late].assign(trades=1, max_volume=part["volume"])[list(TOTALS)]])]
        if parts and not closed:
            self.totals.update(tuple(parts[0][name].tolist() for name in TOTALS))
            if not opened:
                self.handle.registerTimer(closes)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        hours = pd.DataFrame(dict(zip(TOTALS, self.totals.get())))
        self.totals.clear()
        hours = hours.assign(hour=key[0], avg_volume=hours["volume"] / hours["trades"], avg_bid=hours["bid"] / hours["trades"],
                             bid=np.nan, volume=np.nan, arrived_at=pd.NaT)
        yield hours.reindex(columns=EVENT_SCHEMA.fieldNames())

    def close(self) -> None:
        pass


def _add_up(parts: list[pd.DataFrame]) -> pd.DataFrame:
    """One row per symbol.  A value that is not a number makes its sum and maximum so, too."""
    rows = pd.concat(parts)
    places, symbols = pd.factorize(rows["symbol"])
    out = {"symbol": symbols, "trades": np.bincount(places, rows["trades"]).astype(int)}
    out |= {name: np.bincount(places, rows[name]) for name in ("volume", "bid")}
    out["max_volume"] = np.full(len(symbols), -np.inf)
    with np.errstate(invalid="ignore"):
        np.maximum.at(out["max_volume"], places, rows["max_volume"].to_numpy())
    return pd.DataFrame(out)


def closed_trade_hours_stream(lines: DataFrame, clock: DataFrame, output: str, late: str, checkpoint: str,
                              grace_seconds: int = 600, trigger: str | None = None):
    """Publish each symbol's hour to ``output`` once it is closed, and put later trades into ``late``.

    An hour closes ``grace_seconds`` after its end.  ``lines`` must come in
    order of arrival; a trade that a later file brings in after its hour went
    out counts as late, whatever its arrival time.  ``clock`` streams more times
    (column ``clock``) that have passed.
    """
    lines.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    closes = F.timestamp_seconds(F.col("hour") + 3600 + grace_seconds)
    trades = tr.parse_trades(lines).where("trade_ts is not null").withColumn(
        "hour", F.unix_seconds(floor_to(F.col("trade_ts"), 3600))).select(
        "hour", F.pmod(F.hash("symbol"), F.lit(SYMBOL_GROUPS)).alias("symbol_group"), "symbol", "line_id", "arrived_at", "bid", "volume", (F.col("arrived_at") >= closes).alias("late"))
    times = lines.where("line_no = 1").select(F.col("arrived_at").alias("clock")).unionByName(clock.select("clock"))
    times = times.select("clock", F.lit(0).cast("long").alias("hour"), F.lit(-1).alias("symbol_group"))
    rows = trades.unionByName(times, allowMissingColumns=True).withWatermark("clock", "0 seconds")
    events = rows.groupBy("hour", "symbol_group").transformWithStateInPandas(
        HourTotals(grace_seconds), EVENT_SCHEMA, "Append", "EventTime")

    def batch(df: DataFrame, batch_id: int) -> None:
        # pandas has no null apart from NaN, so the step gives NaN as null.
        figures = {name: F.coalesce(name, F.lit(float("nan"))) for name, kind in df.dtypes if kind == "double"}
        df = df.withColumns({**figures, "hour_start": F.timestamp_seconds("hour"), "closed_at": closes}).persist()
        try:
            sinks.write_batch(df.where("trades is not null").select(HOUR_SCHEMA.fieldNames()), output, batch_id)
            sinks.write_batch(df.where("trades is null").select(LATE_SCHEMA.fieldNames()), late, batch_id)
        finally:
            df.unpersist()
    return start(events.writeStream.foreachBatch(batch), checkpoint, trigger)


def tick(spark: SparkSession, clock: str, moment: datetime) -> None:
    """Tell the stream that follows the folder ``clock`` that ``moment`` has passed."""
    spark.createDataFrame([(moment,)], CLOCK_SCHEMA).coalesce(1).write.mode("append").parquet(clock)


def run_closed_trade_hours(spark: SparkSession, data_dir: str, grace_seconds: int = 600) -> DataFrame:
    """Hourly figures of all landed trades; the end of the table closes the hours still open."""
    use_utc(spark)
    root = new_run_dir(spark, "closed_trade_hours")
    for moment in (datetime(1970, 1, 1, tzinfo=timezone.utc), datetime(2200, 1, 1, tzinfo=timezone.utc)):
        tick(spark, f"{root}/clock", moment)
        closed_trade_hours_stream(
            stream_table(spark, data_dir, "trade_lines"), spark.readStream.schema(CLOCK_SCHEMA).parquet(f"{root}/clock"),
            f"{root}/output", f"{root}/late", f"{root}/checkpoint", grace_seconds)
    return read_batches(spark, f"{root}/output", HOUR_SCHEMA).drop("batch_id")


# The same figures in SQL (DuckDB dialect) over the raw table, for a grace of 600 seconds.
CLOSED_TRADE_HOURS_SQL = PARSED_TRADES_CTE + """,
timed AS (SELECT *, date_trunc('hour', trade_ts) AS hour_start FROM trades WHERE trade_ts IS NOT NULL)
SELECT hour_start, hour_start + INTERVAL 4200 SECONDS AS closed_at, symbol, count(*) AS trades,
       avg(volume) AS avg_volume, avg(bid) AS avg_bid, max(volume) AS max_volume
FROM timed WHERE arrived_at < hour_start + INTERVAL 4200 SECONDS GROUP BY hour_start, symbol"""
