"""Intermediate tables stored in the shared checkpoint directory to survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from claimspark.sources.files import SharedPath

_pending_cleanup_paths: ContextVar[list[SharedPath]] = ContextVar("to_release")


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory that all executors can access, deleted on application exit."""
    return SharedPath(spark, _get_shared_dir(spark)).make_temporary_folder(
        f"claimspark-{label}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it as Parquet to a scratch directory, and read it back.

    This truncates the lineage. Downstream joins are planned from the table's actual size rather
    than an estimate, so Spark broadcasts it if and only if it is small.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_dir(spark, "table")
    if (cleanup_paths := _pending_cleanup_paths.get(None)) is not None:
        cleanup_paths.append(SharedPath(spark, scratch_dir))
    df.write.parquet(f"{scratch_dir}/rows")
    return spark.read.schema(df.schema).parquet(f"{scratch_dir}/rows")


@contextmanager
def releasing_scratch() -> Iterator[None]:
    """Delete the tables materialized by this thread within the ``with`` block on exit."""
    token = _pending_cleanup_paths.set([])
    try:
        yield
    finally:
        cleanup_paths = _pending_cleanup_paths.get()
        _pending_cleanup_paths.reset(token)
        for path in cleanup_paths:
            path.remove_own()


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    local_temp_dir = SharedPath(spark, f"file://{tempfile.gettempdir()}")
    sc.setCheckpointDir(local_temp_dir.make_temporary_folder("claimspark"))
    return sc.getCheckpointDir()
