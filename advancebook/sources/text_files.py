"""Read text files as numbered lines, in parallel regardless of file size."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    make_valid_utf8,
    monotonically_increasing_id,
)

from advancebook.schemas import UTF_8, TableSpec
from advancebook.sources.scratch import materialize, new_scratch_path

_BLOCK_KEY = ["file_path", "block_start"]


def read_lines(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read the files at a path or glob into ``file_name``, ``line_no`` and ``line`` columns."""
    return number_lines(_with_file_metadata(spark.read.text(path, lineSep="\n")), spec)


def stream_text(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Stream lines from files arriving in a folder; pass each micro-batch to ``number_lines``."""
    return _with_file_metadata(
        spark.readStream.options(**options).text(path, lineSep="\n")
    )


def number_lines(
    raw_lines: DataFrame, spec: TableSpec, scratch_dir: str | None = None
) -> DataFrame:
    """Assign 1-based line numbers within each file to the direct output of a text scan.

    Each task reads a file block in order, so its lines get consecutive positions. Only the
    per-block line counts need a cumulative sum; the lines themselves are never sorted.
    """
    work_dir = scratch_dir or new_scratch_path(raw_lines.sparkSession, "lines")
    with_position = raw_lines.withColumn("position", monotonically_increasing_id())
    scanned = materialize(with_position, f"{work_dir}/scanned")
    block_stats = scanned.groupBy(_BLOCK_KEY).agg(
        count("*").alias("lines"), F.max("position").alias("last_position")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("block_start")
    )
    offset = (last_line_no - col("last_position")).alias("shift")
    # Materialize the offsets so Spark knows their size and can use a broadcast join.
    block_offsets = materialize(
        block_stats.select(*_BLOCK_KEY, offset), f"{work_dir}/shifts"
    )
    # The text reader returns each line's raw bytes without decoding them.
    line = (
        make_valid_utf8("value")
        if spec.charset == UTF_8
        else col("value").cast("binary")
    )
    return scanned.join(block_offsets, _BLOCK_KEY).select(
        "file_name",
        (col("position") + col("shift")).alias("line_no"),
        line.alias("line"),
    )


def _with_file_metadata(raw_lines: DataFrame) -> DataFrame:
    return raw_lines.select(
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_name").alias("file_name"),
        col("_metadata.file_block_start").alias("block_start"),
        "value",
    )
