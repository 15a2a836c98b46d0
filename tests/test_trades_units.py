"""Trade parsing, filters, joins and windows on small hand-built rows."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tidepool.operators import companies as co
from tidepool.operators import trades as tr
from tidepool.operators.windows import windowed_partials
from tidepool.sources.tables import COMPANY_LINES, TRADE_LINES

T0 = datetime(2026, 3, 2, 9, 0, 0, tzinfo=timezone.utc)


def lines(spark, texts, arrived=T0):
    rows = [(i + 1, "f.csv", i + 1, arrived, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, TRADE_LINES)


def test_parse_trims_and_ignores_extra_fields(spark):
    df = tr.classify_trade_lines(lines(spark, [
        "AAA ,01/02/24,9:05,10,11,12,11,900 ",
        "BBB,01/02/24,9:05,10,11,12,11,900,late fill",
        "\tccc\t,01/02/24, 9:05 ,1e2,-.5,+3.,NaN,Infinity",
    ])).orderBy("line_id").collect()
    assert [r.reason for r in df] == [None, None, None]
    assert df[0].symbol == "AAA" and df[0].volume == 900.0
    assert df[0].trade_ts == datetime(2024, 1, 2, 9, 5)
    assert df[2].symbol == "ccc" and df[2].prev_close == 100.0 and df[2].bid == -0.5
    assert df[2].volume == float("inf")


def test_rejects_with_reasons(spark):
    got = {r.line: r.reason for r in tr.trade_line_rejects(lines(spark, [
        "", "A,01/02/24,9:05,1,2,3,4", " ,01/02/24,9:05,1,2,3,4,5", "A,01/02/24,9:05,n/a,2,3,4,5",
        "A,01/02/24,9:05,1,2,3,4,500 ", "A,01/02/24,9:05,1,2,3,4,",
    ])).collect()}
    assert got == {
        "": "too_few_fields", "A,01/02/24,9:05,1,2,3,4": "too_few_fields",
        " ,01/02/24,9:05,1,2,3,4,5": "empty_symbol", "A,01/02/24,9:05,n/a,2,3,4,5": "bad_number",
        "A,01/02/24,9:05,1,2,3,4,500 ": "bad_number", "A,01/02/24,9:05,1,2,3,4,": "bad_number",
    }


def test_strict_mode_fails_on_first_bad_line(spark):
    with pytest.raises(Exception, match="invalid trade line"):
        tr.parse_trades(lines(spark, ["A,01/02/24,9:05,1,2,3,4,5", "bad"]), strict=True).collect()


def test_large_trades_threshold_and_nan(spark):
    texts = [f"A,01/02/24,9:05,1,2,3,4,{v}" for v in ["499", "500", "501", "NaN", "Infinity"]]
    got = sorted(r.volume for r in tr.large_trades(tr.parse_trades(lines(spark, texts))).collect())
    assert got == [501.0, float("inf")]


def test_trade_stats_example(spark):
    texts = [f"A,01/02/24,9:05,1,{b},3,4,{v}" for v, b in [(600, 10), (900, 11), (300, 15)]]
    row = tr.trade_stats(tr.parse_trades(lines(spark, texts))).collect()[0]
    assert (row.avg_volume, row.avg_bid, row.max_volume) == (600.0, 12.0, 900.0)


def test_nan_volume_makes_mean_and_max_nan(spark):
    texts = ["A,01/02/24,9:05,1,2,3,4,600", "A,01/02/24,9:05,1,2,3,4,NaN"]
    row = tr.trade_stats(tr.parse_trades(lines(spark, texts))).collect()[0]
    assert row.avg_volume != row.avg_volume and row.max_volume != row.max_volume


def test_sliding_window_totals(spark):
    base = datetime(2026, 3, 2, 0, 0, 0, tzinfo=timezone.utc)
    rows = [(1, "f", 1, base.replace(second=5), "A,01/02/24,9:05,1,2,3,4,600"),
            (2, "f", 2, base.replace(second=10), "A,01/02/24,9:05,1,2,3,4,900")]
    trades = tr.parse_trades(spark.createDataFrame(rows, TRADE_LINES))
    got = windowed_partials(trades, "arrived_at", "30 seconds", "10 seconds", ["symbol"],
                            tr.volume_partials())
    totals = {int((r.window_start - base.replace(tzinfo=None)).total_seconds()): r.sum_volume
              for r in got.collect()}
    assert totals == {-20: 600.0, -10: 1500.0, 0: 1500.0, 10: 900.0}


def test_company_parse_and_duplicate_listing(spark):
    clines = spark.createDataFrame([
        (1, 1, T0, "AAA,Acme, Ltd"), (2, 1, T0, " BBB\t,Beta"), (3, 1, T0, "CCC,"),
        (4, 1, T0, "BBB,Beta"), (5, 1, T0, ""),
    ], COMPANY_LINES)
    companies = co.parse_companies(clines)
    assert sorted((r.symbol, r.full_name) for r in companies.collect()) == [
        ("AAA", "Acme"), ("BBB", "Beta"), ("BBB", "Beta")]
    trades = tr.parse_trades(lines(spark, ["BBB,01/02/24,9:05,1,2,3,4,600", "ZZZ,01/02/24,9:05,1,2,3,4,7"]))
    joined = co.join_companies(trades, companies)
    assert joined.count() == 2


def test_revision_in_force(spark):
    t1, t2 = datetime(2026, 3, 1, tzinfo=timezone.utc), datetime(2026, 3, 5, tzinfo=timezone.utc)
    clines = spark.createDataFrame([(1, 1, t1, "A,Old"), (2, 2, t2, "A,New")], COMPANY_LINES)
    probe = spark.createDataFrame([(datetime(2026, 3, 2),), (datetime(2026, 3, 6),),
                                   (datetime(2026, 2, 1),)], "at timestamp")
    got = sorted((r.at.day, r.revision) for r in co.in_force_at(probe, F.col("at"), co.revisions(clines)).collect())
    assert got == [(2, 1), (6, 2)]


def test_trims_and_plans(spark):
    from tidepool.functions.text import trim_low
    texts = spark.createDataFrame([("a \u0085",), (" \ta b\n",)], "t string")
    assert [r[0] for r in texts.select(trim_low(F.col("t"))).collect()] == ["a \u0085", "a b"]


def test_trade_statistics_read_only_the_line(spark, data_root):
    from tidepool.plans import trades as jobs
    folder = f"{data_root}/sf0.001"
    plan = jobs.trade_stats(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line:string>" in plan
    plan = jobs.join_refreshed_companies(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
