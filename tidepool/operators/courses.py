"""Course catalog queries, each in column-expression and in SQL form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.sources.tables import COURSES

DEFAULT_MIN_FEE = 5000
DEFAULT_VENUE = "Mumbai"


def courses_above_fee(courses: DataFrame, min_fee: float = DEFAULT_MIN_FEE) -> DataFrame:
    """Courses whose fee is strictly above ``min_fee``; null fees never pass."""
    return courses.where(F.col("fee") > F.lit(min_fee))


def venue_report(courses: DataFrame, min_fee: float = DEFAULT_MIN_FEE,
                 venue: str = DEFAULT_VENUE) -> DataFrame:
    """Name, fee and duration of courses above ``min_fee`` at one venue."""
    return (courses.where((F.col("fee") > F.lit(min_fee)) & (F.col("venue") == F.lit(venue)))
            .select("name", "fee", "duration"))


def venue_report_sql(spark, view: str, min_fee: float = DEFAULT_MIN_FEE,
                     venue: str = DEFAULT_VENUE) -> DataFrame:
    """The same report written in SQL over a named view."""
    return spark.sql(
        f"SELECT name, fee, duration FROM {view} WHERE fee > :min_fee AND venue == :venue",
        args={"min_fee": float(min_fee), "venue": venue})


def fee_floor(courses: DataFrame, floor: float = DEFAULT_MIN_FEE, keep: tuple[str, ...] = ("id", "name")) -> DataFrame:
    """Each course with its fee raised to at least ``floor``; null gives ``floor``."""
    fee = F.when(F.col("fee") > F.lit(floor), F.col("fee")).otherwise(F.lit(float(floor)))
    return courses.select(*keep, fee.cast("double").alias("fee_floor"))


def fee_floor_sql(spark, view: str, floor: float = DEFAULT_MIN_FEE) -> DataFrame:
    """The fee floor written in SQL through a derived table."""
    return spark.sql(
        f"""SELECT id, name, fee_floor FROM (
              SELECT id, name,
                     CAST(CASE WHEN fee > :floor THEN fee ELSE :floor END AS DOUBLE) AS fee_floor
              FROM {view}) AS floored""",
        args={"floor": float(floor)})


def pack_records(df: DataFrame, col: str = "record") -> DataFrame:
    """Encode each row as one JSON object text."""
    return df.select(F.to_json(F.struct(*df.columns)).alias(col))


def unpack_records(df: DataFrame, schema: T.StructType = COURSES, col: str = "record") -> DataFrame:
    """Decode JSON object texts back into typed columns."""
    return df.select(F.from_json(col, schema).alias("_r")).select("_r.*")


def describe_columns(spark, view: str) -> DataFrame:
    """Column rows of ``DESCRIBE`` on a view: name, type and comment."""
    described = spark.sql(f"DESCRIBE TABLE {view}")
    return described.where(~F.col("col_name").startswith("#") & (F.col("col_name") != "")) \
        .select("col_name", "data_type", "comment")
