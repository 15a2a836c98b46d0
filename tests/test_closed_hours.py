"""Hours are published once, whatever the restarts, and late trades are set aside."""

import os
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from oracle import assert_same_rows
from tidepool.operators import trades as tr
from tidepool.sources.tables import TRADE_LINES, read_table
from tidepool.streaming import closed_hours as ch
from tidepool.streaming.runner import read_batches

NINE = datetime(2026, 3, 9, 9, tzinfo=timezone.utc)


def follow(spark, folder, scratch):
    """Process what has landed in ``folder`` since the last call."""
    out, late, clock, checkpoint = (os.path.join(scratch, name) for name in ("out", "late", "clock", "checkpoint"))
    ch.closed_trade_hours_stream(spark.readStream.schema(TRADE_LINES).parquet(folder),
                                 spark.readStream.schema(ch.CLOCK_SCHEMA).parquet(clock), out, late, checkpoint)
    return read_batches(spark, out, ch.HOUR_SCHEMA), read_batches(spark, late, ch.LATE_SCHEMA)


def test_same_figures_over_restarts(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    source = read_table(spark, folder, "trade_lines")
    cut = F.lit(source.select(F.expr("percentile_approx(arrived_at, 0.5)")).first()[0])
    landing = os.path.join(scratch, "landing")
    ch.tick(spark, os.path.join(scratch, "clock"), datetime(1970, 1, 1, tzinfo=timezone.utc))
    for rows in (source.where(F.col("arrived_at") <= cut), source.where(F.col("arrived_at") > cut)):
        rows.coalesce(1).write.mode("append").parquet(landing)
        published, _ = follow(spark, landing, scratch)
        before = published.count()
    ch.tick(spark, os.path.join(scratch, "clock"), datetime(2200, 1, 1, tzinfo=timezone.utc))
    published, late = follow(spark, landing, scratch)
    assert 0 < before < published.count()
    assert_same_rows(published.drop("batch_id"), ch.CLOSED_TRADE_HOURS_SQL, folder)
    given = tr.parse_trades(source).where("trade_ts is not null").count()
    assert published.agg(F.sum("trades")).first()[0] + late.count() == given


def test_closing_time_and_numbers_that_are_none(spark, scratch):
    landing = os.path.join(scratch, "landing")

    def land(line_id, minutes, volume, symbol="ABC"):
        line = f"{symbol},03/09/26,9:05,1,2,3,4,{volume}"
        row = (line_id, f"f{line_id}", 1, NINE + timedelta(minutes=minutes), line)
        spark.createDataFrame([row], TRADE_LINES).coalesce(1).write.mode("append").parquet(landing)

    clock = os.path.join(scratch, "clock")
    ch.tick(spark, clock, NINE)
    land(1, 10, 100)
    land(2, 69.9, "NaN", "XYZ")
    land(3, 70, 900)
    published, late = follow(spark, landing, scratch)
    assert [(r.symbol, r.trades, repr(r.max_volume)) for r in published.sort("symbol").collect()] == [("ABC", 1, "100.0"), ("XYZ", 1, "nan")]
    assert [r.line_id for r in late.collect()] == [3]
    land(4, 20, 700)  # a file that comes out of order, after its hour went out
    published, late = follow(spark, landing, scratch)
    assert published.count() == 2 and sorted(r.line_id for r in late.collect()) == [3, 4]
