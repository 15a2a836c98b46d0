"""Trade jobs over the landed trade lines and the company file revisions.

Each job takes the folder holding the input tables and returns a lazy
DataFrame.  The ``*_SQL`` constants state the same results in plain SQL
over the raw tables (DuckDB dialect) and are used to check the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool import sinks
from tidepool.operators import companies as co
from tidepool.operators import trades as tr
from tidepool.operators.ranking import top_k
from tidepool.operators.windows import windowed_partials
from tidepool.session import new_run_dir, use_utc
from tidepool.sources.tables import read_table

BATCH_SECONDS = 10
WINDOW_LENGTH = "30 seconds"
WINDOW_SLIDE = "10 seconds"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "trade_lines")


def _trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.parse_trades(_lines(spark, data_dir))


def _companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.parse_companies(read_table(spark, data_dir, "company_lines"))


def parse_trades(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Typed trades of every line that parses."""
    return tr.parse_trades(_lines(spark, data_dir), strict=strict)


def trade_line_rejects(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the lines that do not parse, with why, to a new quarantine table and return it."""
    return sinks.table_sink(tr.trade_line_rejects(_lines(spark, data_dir)), output or new_run_dir(spark, "trade_quarantine"))


def parse_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbol and full name of every company-file line, all revisions."""
    return _companies(spark, data_dir)


def large_trades(spark: SparkSession, data_dir: str, threshold: float = 500) -> DataFrame:
    """Trades with a volume strictly above the threshold (NaN never passes)."""
    return tr.large_trades(_trades(spark, data_dir), threshold)


def trade_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean volume, mean bid and largest volume per symbol and trade date."""
    return tr.trade_stats(_trades(spark, data_dir))


def join_companies(spark: SparkSession, data_dir: str, revision: int | None = None) -> DataFrame:
    """Trades with company names from one revision (default: the latest)."""
    companies = _companies(spark, data_dir)
    chosen = (co.latest_revision(companies) if revision is None
              else companies.where(F.col("revision") == revision))
    joined = co.join_companies(_trades(spark, data_dir), chosen)
    return joined.select("line_id", "symbol", "full_name", "trade_date", "volume", "bid")


def _company_group_partials(spark: SparkSession, data_dir: str, aggs) -> DataFrame:
    """Per (symbol, trade_date) partials joined to the latest revision's
    (symbol, full_name, times) rows; the join sees one row per group."""
    partials = _trades(spark, data_dir).groupBy("symbol", "trade_date").agg(*aggs)
    listed = co.company_multiplicity(co.latest_revision(_companies(spark, data_dir)))
    return partials.join(listed.drop("revision"), "symbol", "inner")


def company_trade_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean volume, mean bid and largest volume per company and trade date."""
    joined = _company_group_partials(spark, data_dir, tr.volume_partials())
    return tr.volume_stats(joined, ["symbol", "full_name", "trade_date"])


def company_daily_summary(spark: SparkSession, data_dir: str, threshold: float = 500) -> DataFrame:
    """Trades, large trades and large-trade volume per company and date."""
    large = tr.is_large(F.col("volume"), threshold)
    joined = _company_group_partials(spark, data_dir, [
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(large, 1)).alias("n_large"),
        F.coalesce(F.sum(F.when(large, F.col("volume"))), F.lit(0.0)).alias("sum_large"),
    ])
    times = F.col("times")
    return joined.select("symbol", "full_name", "trade_date",
                         (F.col("n") * times).cast("long").alias("trades"),
                         (F.col("n_large") * times).cast("long").alias("large_trades"),
                         (F.col("sum_large") * times).alias("large_volume"))


def symbol_volume_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, population deviation and extremes of volume per symbol."""
    return tr.symbol_volume_stats(_trades(spark, data_dir))


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of volume per symbol and date."""
    return tr.approx_volume_quantiles(_trades(spark, data_dir))


def late_trade_lines(spark: SparkSession, data_dir: str, max_lag_seconds: float = 3600) -> DataFrame:
    """Valid trades that landed more than an hour after their trade time."""
    return tr.late_trades(_trades(spark, data_dir), max_lag_seconds)


def trade_batch_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first n trades of each 10-second arrival batch, by file and line."""
    lines = _lines(spark, data_dir)
    classified = tr.classify_trade_lines(lines)
    valid = classified.where(F.col("reason").isNull())
    batched = tr.with_batch_start(valid, "arrived_at", BATCH_SECONDS)
    ranked = top_k(batched, ["batch_start"], [F.col("source_file"), F.col("line_no")], n)
    return ranked.select("batch_start", F.col("rank").cast("int").alias("rank"),
                         "line_id", "symbol", "volume")


def join_refreshed_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trade joined to the company revision in force when its batch ran."""
    trades = tr.with_batch_start(_trades(spark, data_dir), "arrived_at", BATCH_SECONDS)
    batch_end = F.col("batch_start") + F.expr(f"INTERVAL {BATCH_SECONDS} SECONDS")
    joined = co.join_revision_in_force(trades, _companies(spark, data_dir),
                                       read_table(spark, data_dir, "company_lines"), batch_end)
    return joined.select("line_id", "batch_start", "revision", "symbol", "full_name")


def batch_trade_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 10-second arrival batch: volume and bid statistics per symbol and date."""
    trades = tr.with_batch_start(_trades(spark, data_dir), "arrived_at", BATCH_SECONDS)
    return tr.trade_stats(trades, ("batch_start", "symbol", "trade_date"))


def _with_companies_at(partials: DataFrame, spark: SparkSession, data_dir: str,
                       at: str, keys: list[str], with_total: bool) -> DataFrame:
    """Join group partials to the company rows in force at column ``at``."""
    companies = _companies(spark, data_dir)
    tagged = co.in_force_at(partials, F.col(at), co.revisions(read_table(spark, data_dir, "company_lines")))
    joined = tagged.join(co.company_multiplicity(companies), ["revision", "symbol"], "inner")
    return tr.volume_stats(joined, keys, F.col("times"), with_total=with_total)


def batch_company_trade_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 10-second batch: company statistics with the company file as it
    stood at the batch's end."""
    trades = tr.with_batch_start(_trades(spark, data_dir), "arrived_at", BATCH_SECONDS)
    partials = (trades.groupBy("batch_start", "symbol", "trade_date").agg(*tr.volume_partials())
                .withColumn("_batch_end", F.col("batch_start") + F.expr(f"INTERVAL {BATCH_SECONDS} SECONDS")))
    return _with_companies_at(partials, spark, data_dir, "_batch_end",
                              ["batch_start", "symbol", "full_name", "trade_date"], with_total=False)


def window_trade_stats(spark: SparkSession, data_dir: str, length: str = WINDOW_LENGTH,
                       slide: str = WINDOW_SLIDE) -> DataFrame:
    """Volume and bid statistics per sliding arrival window, symbol and date."""
    partials = windowed_partials(_trades(spark, data_dir), "arrived_at", length, slide,
                                 ["symbol", "trade_date"], tr.volume_partials())
    return tr.volume_stats(partials, ["window_start", "window_end", "symbol", "trade_date"])


def _window_company_stats(spark: SparkSession, data_dir: str, ts: str, length: str,
                          slide: str) -> DataFrame:
    trades = _trades(spark, data_dir).where(F.col(ts).isNotNull())
    partials = windowed_partials(trades, ts, length, slide, ["symbol", "trade_date"],
                                 tr.volume_partials())
    return _with_companies_at(partials, spark, data_dir, "window_end",
                              ["window_start", "window_end", "symbol", "full_name", "trade_date"],
                              with_total=True)


def window_company_stats(spark: SparkSession, data_dir: str, length: str = WINDOW_LENGTH,
                         slide: str = WINDOW_SLIDE) -> DataFrame:
    """Per sliding arrival window and company: means, largest and total volume,
    with the company file in force at the window's end."""
    return _window_company_stats(spark, data_dir, "arrived_at", length, slide)


def event_time_company_stats(spark: SparkSession, data_dir: str, length: str = WINDOW_LENGTH,
                             slide: str = WINDOW_SLIDE) -> DataFrame:
    """The sliding-window company statistics over each trade's own time."""
    return _window_company_stats(spark, data_dir, "trade_ts", length, slide)


def publish_large_trades(spark: SparkSession, data_dir: str, topic: str = "test-a",
                         threshold: float = 500, brokers: str | None = None) -> DataFrame:
    """Publish a keyless text message per large trade, its eight trimmed fields, and return the messages.

    They are first written to a table, so the topic and the result hold the
    same messages.  Without ``brokers`` that table stands for the topic.
    """
    classified = tr.classify_trade_lines(_lines(spark, data_dir))
    large = classified.where(F.col("reason").isNull() & tr.is_large(F.col("volume"), threshold))
    messages = sinks.table_sink(
        large.select(F.lit(topic).alias("topic"), F.lit(None).cast("string").alias("key"), tr.trade_message(large).alias("value")),
        new_run_dir(spark, "published_trades"))
    if brokers:
        sinks.topic_sink(messages, {"kafka.bootstrap.servers": brokers})
    return messages


def symbol_daily_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume-weighted mean sell price per symbol and trade date."""
    return tr.symbol_daily_vwap(_trades(spark, data_dir))


def symbol_late_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of trades per symbol and trade date that landed over an hour late."""
    return tr.symbol_late_share(_trades(spark, data_dir))


def symbol_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily price bars per symbol."""
    return tr.symbol_daily_bars(_trades(spark, data_dir))


def trade_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trade once, without the copies of files that landed again."""
    return tr.trade_ledger(_trades(spark, data_dir))


def unlisted_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols whose trades find no company in the latest revision, with the symbol probably meant."""
    return co.unlisted_symbols(_trades(spark, data_dir), co.latest_revision(_companies(spark, data_dir)))


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect) over the raw tables.

PARSED_TRADES_CTE = r"""
WITH split AS (
  SELECT line_id, source_file, line_no, arrived_at, line,
         string_split(line, ',') AS f
  FROM trade_lines),
trimmed AS (
  SELECT *, len(f) AS n_fields,
    regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS symbol,
    regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trade_date,
    regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trade_time,
    regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_prev_close,
    regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_bid,
    regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_ask,
    regexp_replace(f[7], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_sell,
    regexp_replace(f[8], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_volume
  FROM split),
numbered AS (
  SELECT *,
    CASE WHEN regexp_full_match(t_prev_close, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)') THEN TRY_CAST(t_prev_close AS DOUBLE) END AS prev_close,
    CASE WHEN regexp_full_match(t_bid, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)') THEN TRY_CAST(t_bid AS DOUBLE) END AS bid,
    CASE WHEN regexp_full_match(t_ask, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)') THEN TRY_CAST(t_ask AS DOUBLE) END AS ask,
    CASE WHEN regexp_full_match(t_sell, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)') THEN TRY_CAST(t_sell AS DOUBLE) END AS sell,
    CASE WHEN regexp_full_match(t_volume, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)') THEN TRY_CAST(t_volume AS DOUBLE) END AS volume
  FROM trimmed),
classified AS (
  SELECT *,
    CASE WHEN n_fields < 8 THEN 'too_few_fields'
         WHEN symbol = '' THEN 'empty_symbol'
         WHEN prev_close IS NULL OR bid IS NULL OR ask IS NULL OR sell IS NULL OR volume IS NULL
           THEN 'bad_number' END AS reason,
    timezone('UTC', try_strptime(trade_date || ' ' || trade_time, '%m/%d/%y %H:%M')) AS trade_ts
  FROM numbered),
trades AS (
  SELECT line_id, source_file, line_no, arrived_at, symbol, trade_date, trade_time,
         prev_close, bid, ask, sell, volume, trade_ts,
         t_prev_close, t_bid, t_ask, t_sell, t_volume
  FROM classified WHERE reason IS NULL),
companies AS (
  SELECT line_id, revision, published_at, symbol, full_name FROM (
    SELECT line_id, revision, published_at,
      regexp_replace(string_split(line, ',')[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS symbol,
      regexp_replace(string_split(line, ',')[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS full_name
    FROM company_lines)
  WHERE symbol <> '' AND full_name <> ''),
latest AS (
  SELECT * FROM companies WHERE revision = (SELECT max(revision) FROM companies)),
spans AS (
  SELECT revision, valid_from,
         lead(valid_from) OVER (ORDER BY valid_from, revision) AS valid_until
  FROM (SELECT revision, min(published_at) AS valid_from FROM company_lines GROUP BY revision))
"""

PARSE_TRADES_SQL = PARSED_TRADES_CTE + """
SELECT line_id, source_file, arrived_at, symbol, trade_date, trade_time,
       prev_close, bid, ask, sell, volume, trade_ts FROM trades"""

TRADE_LINE_REJECTS_SQL = PARSED_TRADES_CTE + """
SELECT line_id, source_file, line, reason FROM classified WHERE reason IS NOT NULL"""

PARSE_COMPANIES_SQL = PARSED_TRADES_CTE + """
SELECT line_id, revision, published_at, symbol, full_name FROM companies"""

LARGE_TRADES_SQL = PARSED_TRADES_CTE + """
SELECT line_id, source_file, arrived_at, symbol, trade_date, trade_time,
       prev_close, bid, ask, sell, volume, trade_ts
FROM trades WHERE volume > 500 AND NOT isnan(volume)"""

TRADE_STATS_SQL = PARSED_TRADES_CTE + """
SELECT symbol, trade_date, avg(volume) AS avg_volume, avg(bid) AS avg_bid,
       max(volume) AS max_volume
FROM trades GROUP BY symbol, trade_date"""

JOIN_COMPANIES_SQL = PARSED_TRADES_CTE + """
SELECT t.line_id, t.symbol, c.full_name, t.trade_date, t.volume, t.bid
FROM trades t JOIN latest c ON t.symbol = c.symbol"""

COMPANY_TRADE_STATS_SQL = PARSED_TRADES_CTE + """
SELECT t.symbol, c.full_name, t.trade_date, avg(t.volume) AS avg_volume,
       avg(t.bid) AS avg_bid, max(t.volume) AS max_volume
FROM trades t JOIN latest c ON t.symbol = c.symbol
GROUP BY t.symbol, c.full_name, t.trade_date"""

COMPANY_DAILY_SUMMARY_SQL = PARSED_TRADES_CTE + """
SELECT t.symbol, c.full_name, t.trade_date, count(*) AS trades,
       count(*) FILTER (WHERE t.volume > 500 AND NOT isnan(t.volume)) AS large_trades,
       coalesce(sum(t.volume) FILTER (WHERE t.volume > 500 AND NOT isnan(t.volume)), 0.0)
         AS large_volume
FROM trades t JOIN latest c ON t.symbol = c.symbol
GROUP BY t.symbol, c.full_name, t.trade_date"""

SYMBOL_VOLUME_STATS_SQL = PARSED_TRADES_CTE + """
SELECT symbol, count(*) AS n, avg(volume) AS mean, stddev_pop(volume) AS stdev,
       max(volume) AS max_volume, min(volume) AS min_volume
FROM trades WHERE NOT isnan(volume) GROUP BY symbol"""

LATE_TRADE_LINES_SQL = PARSED_TRADES_CTE + """
SELECT line_id, symbol, trade_ts, arrived_at,
       (epoch_us(arrived_at) - epoch_us(trade_ts)) / 1e6 AS lag_seconds
FROM trades
WHERE trade_ts IS NOT NULL AND (epoch_us(arrived_at) - epoch_us(trade_ts)) / 1e6 > 3600"""

TRADE_BATCH_PREVIEW_SQL = PARSED_TRADES_CTE + """
SELECT batch_start, rank, line_id, symbol, volume FROM (
  SELECT make_timestamptz(epoch_us(arrived_at) - epoch_us(arrived_at) % 10000000) AS batch_start,
         CAST(row_number() OVER (
           PARTITION BY epoch_us(arrived_at) - epoch_us(arrived_at) % 10000000
           ORDER BY source_file, line_no) AS INTEGER) AS rank,
         line_id, symbol, volume
  FROM trades)
WHERE rank <= 5"""

JOIN_REFRESHED_COMPANIES_SQL = PARSED_TRADES_CTE + """
SELECT t.line_id, t.batch_start, s.revision, t.symbol, c.full_name
FROM (SELECT *, make_timestamptz(epoch_us(arrived_at) - epoch_us(arrived_at) % 10000000) AS batch_start
      FROM trades) t
JOIN spans s ON t.batch_start + INTERVAL 10 SECOND >= s.valid_from
            AND (s.valid_until IS NULL OR t.batch_start + INTERVAL 10 SECOND < s.valid_until)
JOIN companies c ON c.revision = s.revision AND c.symbol = t.symbol"""

BATCH_TRADE_STATS_SQL = PARSED_TRADES_CTE + """
SELECT make_timestamptz(epoch_us(arrived_at) - epoch_us(arrived_at) % 10000000) AS batch_start,
       symbol, trade_date, avg(volume) AS avg_volume, avg(bid) AS avg_bid,
       max(volume) AS max_volume
FROM trades GROUP BY ALL"""

BATCH_COMPANY_TRADE_STATS_SQL = PARSED_TRADES_CTE + """
SELECT t.batch_start, t.symbol, c.full_name, t.trade_date, avg(t.volume) AS avg_volume,
       avg(t.bid) AS avg_bid, max(t.volume) AS max_volume
FROM (SELECT *, make_timestamptz(epoch_us(arrived_at) - epoch_us(arrived_at) % 10000000) AS batch_start
      FROM trades) t
JOIN spans s ON t.batch_start + INTERVAL 10 SECOND >= s.valid_from
            AND (s.valid_until IS NULL OR t.batch_start + INTERVAL 10 SECOND < s.valid_until)
JOIN companies c ON c.revision = s.revision AND c.symbol = t.symbol
GROUP BY ALL"""

_WINDOWED_TRADES = """
windowed AS (
  SELECT t.*, make_timestamptz((epoch_us({ts}) // 10000000 - r.i) * 10000000) AS window_start
  FROM trades t, range(3) r(i)
  WHERE {ts} IS NOT NULL)"""

WINDOW_TRADE_STATS_SQL = PARSED_TRADES_CTE + "," + _WINDOWED_TRADES.format(ts="arrived_at") + """
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, symbol, trade_date,
       avg(volume) AS avg_volume, avg(bid) AS avg_bid, max(volume) AS max_volume
FROM windowed GROUP BY ALL"""

_WINDOW_COMPANY_STATS = """
SELECT w.window_start, w.window_start + INTERVAL 30 SECOND AS window_end, w.symbol, c.full_name,
       w.trade_date, avg(w.volume) AS avg_volume, avg(w.bid) AS avg_bid,
       max(w.volume) AS max_volume, sum(w.volume) AS total_volume
FROM windowed w
JOIN spans s ON w.window_start + INTERVAL 30 SECOND >= s.valid_from
            AND (s.valid_until IS NULL OR w.window_start + INTERVAL 30 SECOND < s.valid_until)
JOIN companies c ON c.revision = s.revision AND c.symbol = w.symbol
GROUP BY ALL"""

WINDOW_COMPANY_STATS_SQL = (PARSED_TRADES_CTE + "," + _WINDOWED_TRADES.format(ts="arrived_at")
                            + _WINDOW_COMPANY_STATS)

EVENT_TIME_COMPANY_STATS_SQL = (PARSED_TRADES_CTE + "," + _WINDOWED_TRADES.format(ts="trade_ts")
                                + _WINDOW_COMPANY_STATS)

PUBLISH_LARGE_TRADES_SQL = PARSED_TRADES_CTE + """
SELECT 'test-a' AS topic, CAST(NULL AS VARCHAR) AS key,
       concat_ws(',', symbol, trade_date, trade_time, t_prev_close, t_bid, t_ask, t_sell, t_volume)
         AS value
FROM trades WHERE volume > 500 AND NOT isnan(volume)"""

SYMBOL_DAILY_VWAP_SQL = PARSED_TRADES_CTE + """
SELECT symbol, trade_date, sum(sell * volume) / sum(volume) AS vwap, sum(volume) AS volume
FROM trades WHERE isfinite(sell) AND isfinite(volume) AND volume > 0
GROUP BY symbol, trade_date"""

SYMBOL_LATE_SHARE_SQL = PARSED_TRADES_CTE + """
SELECT symbol, trade_date, count(*) AS trades,
       count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(trade_ts) > 3600000000) AS late_trades,
       count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(trade_ts) > 3600000000) / count(*) AS late_share
FROM trades WHERE trade_ts IS NOT NULL GROUP BY symbol, trade_date"""

SYMBOL_DAILY_BARS_SQL = PARSED_TRADES_CTE + """,
bars AS (
  SELECT symbol, CAST(timezone('UTC', trade_ts) AS DATE) AS day,
         arg_min(sell, (epoch_us(trade_ts), line_id)) AS open, max(sell) AS high, min(sell) AS low,
         arg_max(sell, (epoch_us(trade_ts), line_id)) AS close, sum(volume) AS volume
  FROM trades WHERE trade_ts IS NOT NULL AND isfinite(sell) AND isfinite(volume) GROUP BY ALL)
SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY day) AS prior_close FROM bars"""

TRADE_LEDGER_SQL = PARSED_TRADES_CTE + """,
firsts AS (
  SELECT *, first_value(source_file) OVER (
    PARTITION BY symbol, trade_date, trade_time, prev_close, bid, ask, sell, volume
    ORDER BY arrived_at, source_file) AS first_file
  FROM trades)
SELECT line_id, source_file, arrived_at, symbol, trade_date, trade_time,
       prev_close, bid, ask, sell, volume, trade_ts
FROM firsts WHERE source_file = first_file"""

UNLISTED_SYMBOLS_SQL = PARSED_TRADES_CTE + """
SELECT symbol, count(*) AS trades, coalesce(sum(volume) FILTER (WHERE NOT isnan(volume)), 0.0) AS volume,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at,
       (SELECT min(l.symbol) FROM latest l WHERE upper(l.symbol) = upper(t.symbol)) AS likely_symbol
FROM trades t WHERE symbol NOT IN (SELECT symbol FROM latest) GROUP BY symbol"""
