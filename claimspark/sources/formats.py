"""Readers and writers with consistent options for each supported file format."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

FILE_FORMATS = ("parquet", "csv", "orc", "json")

# RFC 4180, as expected by spreadsheets and BI tools. By default, Spark escapes quotes with a
# backslash and trims whitespace.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {"csv": {**_CSV_DIALECT, "emptyValue": "", "lineSep": "\n"}}
# Fail the read if a header or value does not match the schema.
_READ_OPTIONS = {
    "csv": {
        **_CSV_DIALECT,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
}


class MissingTableError(FileNotFoundError):
    """Raised when a job's input table does not exist at the given path."""

    def __init__(self, path: str):
        super().__init__(f"No table at {path}. Run the job that writes it first.")


def scan(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | None,
    file_format: str = "parquet",
    **options: object,
) -> DataFrame:
    """Read files with an explicit schema, failing fast if the path does not exist.

    If ``schema`` is None, it is inferred from the files and all CSV columns are strings. CSV fields
    may contain line breaks, so one task reads each file; ``multiLine=False`` makes them splittable.
    """
    reader = spark.read.options(**{**_READ_OPTIONS.get(file_format, {}), **options})
    try:
        df = reader.load(path, format=file_format, schema=schema)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise MissingTableError(str(path)) from None
        raise
    # Restore the schema's column order, since Spark moves partition columns to the end.
    return (
        df if schema is None or df.columns == schema.names else df.select(schema.names)
    )


def save(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: str | None = None,
) -> None:
    """Write ``df`` to a directory that must not already exist."""
    options = _WRITE_OPTIONS.get(file_format, {})
    df.write.save(path, format=file_format, partitionBy=partition_by, **options)
