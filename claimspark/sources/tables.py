"""Read input tables by name, using their declared schemas."""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from claimspark.schemas import TABLE_SCHEMAS
from claimspark.sources.formats import scan
from claimspark.sources.store import Store


def scan_claims(
    spark: SparkSession, path: str, file_format: str = "parquet", **options: object
) -> DataFrame:
    """Read claims from a file or directory; see ``formats.scan``."""
    return scan(spark, path, TABLE_SCHEMAS["claims"], file_format, **options)


def scan_providers(
    spark: SparkSession, path: str, file_format: str = "parquet", **options: object
) -> DataFrame:
    """Read providers from a file or directory; see ``formats.scan``."""
    return scan(spark, path, TABLE_SCHEMAS["providers"], file_format, **options)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir``, a store or a plain directory of ``<name>.parquet``.

    Tables read from a store in one call come from the same snapshot.
    """
    store = Store(spark, data_dir)
    return [
        (
            store.read(name, TABLE_SCHEMAS[name])
            if name in store
            else scan(spark, f"{store.root}/{name}.parquet", TABLE_SCHEMAS[name])
        )
        for name in names
    ]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a single table from ``data_dir``; see ``read_tables``."""
    return read_tables(spark, data_dir, name)[0]


def compute_files_fingerprint(*tables: DataFrame) -> str:
    """Return a fingerprint that changes when any input file is added, removed or rewritten."""
    files = [file for table in tables for file in table.inputFiles()]
    files_df = tables[0].sparkSession.read.load(
        list(map(_escape_glob, files)), format="binaryFile"
    )
    fingerprint_expr = (
        "concat_ws(':', count(*), bit_xor(xxhash64(path, length, modificationTime)))"
    )
    return files_df.selectExpr(fingerprint_expr).first()[0]


def _escape_glob(uri: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))
