"""Writers for tables and for the batches of a stream.

Nothing here deletes a caller's path unless asked: ``replace=True`` uses
Spark's overwrite mode on that path, and per-batch folders are overwritten
only by a replay of the same batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Timestamps in text outputs keep microseconds, so they read back unchanged.
TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_OPTIONS = {
    "timestampFormat": TS_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _mode(replace: bool) -> str:
    return "overwrite" if replace else "errorifexists"


def csv_text_sink(df: DataFrame, path: str, replace: bool = False, header: bool = False) -> None:
    """Write rows as CSV text lines, one line per row."""
    (df.write.mode(_mode(replace)).options(**CSV_OPTIONS)
     .option("header", str(header).lower()).csv(path))


def read_csv_text(spark, path: str, schema: T.StructType, header: bool = False) -> DataFrame:
    return (spark.read.schema(schema).options(**CSV_OPTIONS)
            .option("header", str(header).lower()).option("multiLine", "true").csv(path))


def text_lines_sink(df: DataFrame, path: str, replace: bool = False) -> None:
    """Render all columns of each row as one CSV line and write it as text."""
    line = F.to_csv(F.struct(*df.columns), CSV_OPTIONS)
    df.select(line.alias("value")).write.mode(_mode(replace)).text(path)


def json_sink(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write JSON lines; ``replace`` swaps out earlier output at ``path``."""
    df.write.mode(_mode(replace)).option("timestampFormat", TS_FORMAT).json(path)


def read_json_lines(spark, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("timestampFormat", TS_FORMAT).json(path)


def one_line(df: DataFrame) -> DataFrame:
    """Write line breaks in text columns as %0A and %0D, and % as %25, so that each row stays one line."""
    encoded = lambda c: F.replace(F.replace(F.replace(c, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")), F.lit("\r"), F.lit("%0D"))
    return df.withColumns({f.name: encoded(F.col(f.name)) for f in df.schema if isinstance(f.dataType, T.StringType)})


def from_one_line(df: DataFrame) -> DataFrame:
    """Undo ``one_line``."""
    decoded = lambda c: F.replace(F.replace(F.replace(c, F.lit("%0A"), F.lit("\n")), F.lit("%0D"), F.lit("\r")), F.lit("%25"), F.lit("%"))
    return df.withColumns({f.name: decoded(F.col(f.name)) for f in df.schema if isinstance(f.dataType, T.StringType)})


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one stream batch to its own folder.  A replayed batch overwrites
    the folder it wrote before, so output stays exactly-once.  CSV rows take
    one line each, as ``one_line`` writes them."""
    writer = (one_line(df) if fmt == "csv" else df).write.mode("overwrite")
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS)
    elif fmt == "json":
        writer = writer.option("timestampFormat", TS_FORMAT)
    writer.format(fmt).save(batch_folder(root, batch_id))


def table_sink(df: DataFrame, path: str) -> DataFrame:
    """Write a new table and return it as read back; fails when ``path`` exists."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def topic_sink(messages: DataFrame, options: dict[str, str], fmt: str = "kafka") -> None:
    """Publish ``topic, key, value`` rows through a topic writer, by default Kafka's."""
    messages.write.format(fmt).options(**options).mode("append").save()


def preview(df: DataFrame, rows: int = 10) -> None:
    """Print the first rows of a table or batch."""
    df.show(rows, truncate=False)
