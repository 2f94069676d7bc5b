"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from advancebook.sources.filesystem import ManagedFolder

_roots: dict[tuple[str, str], str] = {}
_roots_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names; only a local session may do without."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def get_scratch_root(spark: SparkSession) -> str:
    """Get or create this application's checkpoint subdirectory, which is deleted on exit."""
    checkpoint_dir = get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _roots_lock:
        if cache_key not in _roots:
            scratch_dir = ManagedFolder(spark, f"{checkpoint_dir}/advancebook")
            scratch_dir.remove_at_exit()
            _roots[cache_key] = str(scratch_dir)
        return _roots[cache_key]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the application's scratch directory."""
    return f"{get_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet, in scratch space by default, and read it back.

    This truncates the lineage, prevents nondeterministic values from being recomputed, and gives
    Spark accurate size statistics for planning downstream joins.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
