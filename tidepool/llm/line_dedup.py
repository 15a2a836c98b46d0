"""Remove lines that many pages of the same site carry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.tables import saved


def site_boilerplate(pages: DataFrame, site: str, max_ratio: float, min_pages: int) -> DataFrame:
    """Per site, the hashes of lines on more than ``max_ratio`` of its pages: (site, lines).

    Lines are compared without surrounding white space; a line counts once a
    page.  The list of a site holds at most its mean number of lines per page
    divided by ``max_ratio``.
    """
    lines = F.transform(F.split("text", "\n"), lambda line: F.xxhash64(F.trim(line)))
    page = F.array(F.lit(None).cast("long"))
    own = pages.select(F.col(site).alias("site"), F.explode(F.array_union(page, lines)).alias("line"))
    counts = own.groupBy("site", "line").agg(F.count("*").alias("n")).where(
        F.col("line").isNull() | (F.col("n") >= min_pages))
    counts = saved(counts.where("site is not null"), "line-counts")
    totals = counts.where("line is null").select("site", F.col("n").alias("pages"))
    blank = F.xxhash64(F.lit(""))
    common = counts.join(totals, "site").where(
        (F.col("n") > max_ratio * F.col("pages")) & (F.col("line") != blank))
    return common.groupBy("site").agg(F.collect_list("line").alias("lines"))


def drop_boilerplate_lines(pages: DataFrame, site: str = "source", max_ratio: float = 0.01,
                           min_pages: int = 3) -> DataFrame:
    """Remove from each page the lines that more than ``max_ratio`` of its site's pages share.

    Returns (doc_id, text, n_lines, n_dropped) for every row.  ``min_pages``
    keeps small sites whole, where every line has a high ratio.  Empty lines
    stay.  A page without a site keeps all lines; a null text stays null with
    no lines.  Repeated rows count as pages of their own.
    """
    common = saved(site_boilerplate(pages, site, max_ratio, min_pages), "boilerplate")
    joined = pages.select("doc_id", "text", F.col(site).alias("site")).join(common, "site", "left")
    lines = F.split("text", "\n")
    shared = lambda line: F.array_contains("lines", F.xxhash64(F.trim(line)))
    kept = F.when(F.col("lines").isNull(), lines).otherwise(F.filter(lines, lambda line: ~shared(line)))
    size = lambda array: F.when(F.col("text").isNull(), 0).otherwise(F.size(array))
    return joined.select("doc_id", F.array_join(kept, "\n").alias("text"), size(lines).alias("n_lines"),
                         (size(lines) - size(kept)).alias("n_dropped"))
