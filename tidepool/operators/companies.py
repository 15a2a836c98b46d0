"""Company file revisions and the joins that attach company names to trades.

The company file is a small, separately published dimension.  Joins go
through Spark's adaptive planner, which broadcasts the company side once
its measured size is under the broadcast threshold and keeps a shuffle
join otherwise.  Where statistics are per group, trades are aggregated
before the join and a company listed twice scales the group instead of
doubling its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.text import field_at, split_fields, trim_low


def parse_companies(lines: DataFrame) -> DataFrame:
    """Symbol and full name of every line that gives both; a comma inside a
    name cuts it short."""
    parts = split_fields(F.col("line"))
    parsed = lines.select(
        "line_id", "revision", "published_at",
        trim_low(field_at(parts, 0)).alias("symbol"),
        trim_low(field_at(parts, 1)).alias("full_name"),
    )
    return parsed.where((F.col("symbol") != "") & (F.col("full_name") != ""))


def revisions(lines: DataFrame) -> DataFrame:
    """One row per revision with the span of time it was in force.

    A revision is in force from its ``published_at`` until the next one
    (``valid_until`` is null for the latest).  There is one row per
    published file, so the table stays tiny whatever the trade volume.
    """
    per_revision = lines.groupBy("revision").agg(F.min("published_at").alias("valid_from"))
    ordered = Window.orderBy("valid_from", "revision")
    return per_revision.select(
        "revision", "valid_from",
        F.lead("valid_from").over(ordered).alias("valid_until"))


def latest_revision(companies: DataFrame) -> DataFrame:
    """Rows of the highest revision present."""
    top = companies.agg(F.max("revision").alias("revision"))
    return companies.join(top, "revision")


def in_force_at(df: DataFrame, ts: Column, revision_spans: DataFrame) -> DataFrame:
    """Tag each row with the revision in force at ``ts``: the highest revision
    published at or before it.  Rows before the first revision drop.

    The revision table has one row per published file and is broadcast; the
    join is a range lookup against it, never a product of two large sides.
    """
    spans = F.broadcast(revision_spans.select(
        F.col("revision").alias("_rev"), F.col("valid_from").alias("_from"),
        F.col("valid_until").alias("_until")))
    cond = (ts >= F.col("_from")) & (F.col("_until").isNull() | (ts < F.col("_until")))
    return (df.join(spans, cond, "inner")
            .withColumnRenamed("_rev", "revision")
            .drop("_from", "_until"))


def company_multiplicity(companies: DataFrame) -> DataFrame:
    """How many times each (revision, symbol, full_name) is listed."""
    return companies.groupBy("revision", "symbol", "full_name").agg(F.count(F.lit(1)).alias("times"))


def join_companies(trades: DataFrame, companies: DataFrame) -> DataFrame:
    """Inner equi-join on exact symbol; duplicate company rows repeat trades."""
    return trades.join(companies.select("symbol", "full_name"), "symbol", "inner")


def join_revision_in_force(trades: DataFrame, companies: DataFrame, company_lines: DataFrame,
                           ts: Column) -> DataFrame:
    """Each trade joined to the company rows of the revision in force at ``ts``.

    Company rows carry the time span of their revision, so the join runs on
    the symbol and checks the span on what matches.
    """
    dated = companies.select("revision", "symbol", "full_name").join(revisions(company_lines), "revision")
    moment = trades.withColumn("_at", ts)
    in_span = (F.col("_at") >= F.col("valid_from")) & (
        F.col("valid_until").isNull() | (F.col("_at") < F.col("valid_until")))
    return (moment.join(dated.withColumnRenamed("symbol", "_symbol"), (F.col("symbol") == F.col("_symbol")) & in_span)
            .drop("_at", "_symbol", "valid_from", "valid_until"))


def unlisted_symbols(trades: DataFrame, companies: DataFrame) -> DataFrame:
    """Trade symbols that no company has: what a join on the symbol would lose.

    ``likely_symbol`` is the smallest company symbol that differs only in case.
    """
    volume = F.sum(F.when(~F.isnan("volume"), F.col("volume")))
    per_symbol = trades.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("trades"), F.coalesce(volume, F.lit(0.0)).alias("volume"),
        F.min("arrived_at").alias("first_arrived_at"), F.max("arrived_at").alias("last_arrived_at"))
    likely = companies.groupBy(F.upper("symbol").alias("_upper")).agg(F.min("symbol").alias("likely_symbol"))
    return (per_symbol.join(companies.select("symbol"), "symbol", "left_anti")
            .join(likely, F.upper("symbol") == F.col("_upper"), "left").drop("_upper"))
