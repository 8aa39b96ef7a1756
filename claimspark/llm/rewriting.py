"""Helpers for preserving a document's other columns while an operator rewrites its text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def wrap_row(docs: DataFrame) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions with intermediate columns."""
    return docs.select(F.struct("*").alias("row"))


def unwrap_row(wrapped: DataFrame, **replacements: Column) -> DataFrame:
    """Flatten the ``row`` struct. Replacements overwrite same-named columns or are appended."""
    columns = {
        name: F.col("row")[name] for name in wrapped.schema["row"].dataType.names
    }
    return wrapped.select(
        *(column.alias(name) for name, column in (columns | replacements).items())
    )
