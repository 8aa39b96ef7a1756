"""SparkSession builders and session-level utilities."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

# Performance tuning only; results do not depend on session settings.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A single job compiles more generated classes than fit in the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site costs ten extra JVM calls for every Column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_QUERY_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    # Use a shuffled hash join to avoid sorting claims if all partitions of one side fit this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Keep a few thousand sketches in memory per task before falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # A task writes about a dozen discharge years, so one open writer per year avoids a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}

# Local batch jobs run about twice as fast with the parallel GC and transparent huge pages.
_LOCAL_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
)


def build_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Build a tuned session on the cluster specified by spark-submit.

    Query settings passed to spark-submit take precedence over the library defaults.
    """
    settings = {**_STARTUP_SETTINGS, **(conf or {})}
    spark = (
        SparkSession.builder.appName("claimspark").config(map=settings).getOrCreate()
    )
    for key, value in get_unset_defaults(spark, _QUERY_SETTINGS).items():
        spark.conf.set(key, value)
    return spark


def build_local_session(
    cores: int, memory: str = "4g", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a tuned session in local mode."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": _LOCAL_JVM_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session({**local_conf, **(conf or {})})


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the defaults whose keys are not explicitly set on the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def release_freed_memory(spark: SparkSession) -> bool:
    """Trim the driver JVM's native heap and return whether the operation is supported.

    Over many queries the C allocator retains well over 100 MB of freed memory, which still counts
    toward a container's memory limit.
    """
    lang = spark._jvm.java.lang
    management = spark._jvm.javax.management
    try:
        invoke_args = spark.sparkContext._gateway.new_array(lang.Object, 4)
        invoke_args[0] = management.ObjectName(
            "com.sun.management:type=DiagnosticCommand"
        )
        invoke_args[1] = "systemTrimNativeHeap"
        # Py4J resolves this method only on the public interface, not on the implementing class.
        methods = lang.Class.forName("javax.management.MBeanServer").getMethods()
        invoke_method = next(
            method for method in methods if method.getName() == "invoke"
        )
        invoke_method.invoke(
            lang.management.ManagementFactory.getPlatformMBeanServer(), invoke_args
        )
    except Py4JError:
        return False
    return True


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate; for a scan, the size of the file data it selects."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark knows its size and needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that small ones do not wait for large ones.

    Results are returned in input order. If an action fails, the others still finish before its
    exception is raised.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [pool.submit(inherit_job_group(action)) for action in actions]
    return [future.result() for future in futures]
