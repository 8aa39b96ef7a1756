"""Schemas and reader for the tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimspark.sources.formats import scan

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``, on any file system that Spark supports."""
    return scan(
        spark, f"{data_dir}/{name}.parquet", StructType.fromDDL(CORPUS_SCHEMAS[name])
    )
