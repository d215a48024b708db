"""File readers: the bulk CSV export of sale records and landed monitor snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deedline.schemas import FEED_FIELDS
from deedline.sources.feed import normalise_fields

RAW_SCHEMA = ", ".join(f"{f} string" for f in [*FEED_FIELDS, "_malformed"])


def read_feed_csv(spark: SparkSession, paths: list[str] | str, line_breaks: bool = True) -> DataFrame:
    """Delivered records from a full-history CSV export, the fourteen fields named by position.

    Every field is read as text; quoted fields may hold commas, doubled quotes
    and line breaks. Null tokens become NULL and rows with all fields NULL are
    dropped. A header or data line with other than fourteen fields fails the
    read.

    `ingest_seq` is the line's number in the whole export, files taken in name
    order. So a record keeps its number when the export is delivered again, cut
    into other files or followed by a longer one, and loading it twice adds
    nothing. A file that may have line breaks in its fields is read by one
    task; with `line_breaks` off, large files are split.
    """
    raw = (
        spark.read.schema(RAW_SCHEMA)
        .option("columnNameOfCorruptRecord", "_malformed")
        .option("multiLine", line_breaks)
        .option("quote", '"')
        .option("escape", '"')
        .csv(paths)
    )
    message = F.concat(F.lit(f"export line without {len(FEED_FIELDS)} fields: "), F.substring("_malformed", 1, 200))
    # Rows of one block of a file follow each other, so their ids do too.
    placed = raw.select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.when(F.col("_malformed").isNotNull(), F.raise_error(message)).otherwise(F.col(FEED_FIELDS[0])).alias(FEED_FIELDS[0]),
        *FEED_FIELDS[1:],
    )
    blocks = placed.groupBy("_file", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    data_lines = F.col("_lines") - (F.col("_block") == 0).cast("long")
    blocks = blocks.select("_file", "_block", "_first", F.coalesce(F.sum(data_lines).over(earlier), F.lit(0)).alias("_before"))
    line = F.col("_id") - F.col("_first") + (F.col("_block") != 0).cast("long")
    numbered = placed.join(F.broadcast(blocks), ["_file", "_block"]).withColumn("_line", line).where("_line > 0")
    numbered = numbered.select((F.col("_before") + F.col("_line")).alias("ingest_seq"), F.lit(None).cast("date").alias("fetch_day"), *FEED_FIELDS)
    return normalise_fields(numbered, ["ingest_seq", "fetch_day"])


def read_snapshot_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Landed monitor snapshots, one JSON object per file, in the task_polls shape.

    The poll id is the file's rank in name order and the poll time the file's
    modification time; files are read whole.
    """
    files = spark.read.text(paths, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified"),
        F.col("value").alias("body"),
    )
    # Rank the file names alone (one small row per file), then attach the ids.
    ids = files.select("path").distinct().select("path", F.dense_rank().over(Window.orderBy("path")).alias("poll_id"))
    return files.join(ids, "path").select(
        F.col("poll_id").cast("long").alias("poll_id"),
        F.col("modified").cast("timestamp_ntz").alias("polled_at"),
        F.lit(200).alias("http_status"),
        "body",
    )
