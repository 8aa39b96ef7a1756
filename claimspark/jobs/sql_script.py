"""Run user-supplied Spark SQL against the ``claims`` and ``providers`` tables."""

import re
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    CalendarIntervalType,
    DataType,
    MapType,
    NullType,
    StructType,
)

from claimspark.sources.store import Store
from claimspark.sources.tables import read_tables

STANDARD_REPORTS = files(__package__).joinpath("standard_reports.sql").read_text()

# Matches a line comment, block comment opener, string literal or quoted identifier (where a
# semicolon does not end the statement), or else any single character.
_SQL_TOKEN = re.compile(
    r"""--[^\n]*|/\*|\b[rR](?:'[^']*'|"[^"]*")|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|.""",
    re.DOTALL,
)
_COMMENT_DELIMITER = re.compile(r"/\*|\*/")


def split_statements(script: str) -> list[str]:
    """Split a script on semicolons outside string literals, quoted identifiers and comments."""
    statements = []
    start = position = 0
    has_code = False
    while token := _SQL_TOKEN.match(script, position):
        position = token.end()
        if token[0] == "/*":
            position = _find_comment_end(script, position)
        elif token[0] == ";":
            if has_code:
                statements.append(script[start : token.start()].strip())
            start, has_code = position, False
        elif not (token[0].isspace() or token[0].startswith("--")):
            has_code = True
    return [*statements, script[start:].strip()] if has_code else statements


def run_sql(claims: DataFrame, providers: DataFrame, script: str) -> list[DataFrame]:
    """Register both tables as temporary views and return the result of each statement."""
    claims.createOrReplaceTempView("claims")
    providers.createOrReplaceTempView("providers")
    return [
        claims.sparkSession.sql(statement) for statement in split_statements(script)
    ]


def run_sql_script(
    spark: SparkSession, store_dir: str, out_dir: str, script: str = STANDARD_REPORTS
) -> Store:
    """Publish each query's full result as ``statement_<n>``, numbered from 1 in script order."""
    results = run_sql(*read_tables(spark, store_dir, "claims", "providers"), script)
    output = Store(spark, out_dir)
    with output.new_edition() as snapshot:
        snapshot.drop(
            *(name for name in output.tables if name.startswith("statement_"))
        )
        snapshot.write_all(
            {
                f"statement_{statement_no}": _make_parquet_compatible(result)
                for statement_no, result in enumerate(results, start=1)
                if result.columns
            }
        )
    return output


def _find_comment_end(script: str, position: int) -> int:
    """Return the end offset of the block comment opened before ``position``. Comments can nest."""
    depth = 1
    for delimiter in _COMMENT_DELIMITER.finditer(script, position):
        depth += 1 if delimiter[0] == "/*" else -1
        if depth == 0:
            return delimiter.end()
    raise ValueError("The script ends inside a /* comment.")


def _make_parquet_compatible(df: DataFrame) -> DataFrame:
    """Suffix duplicate column names with their position and cast unsupported types to string."""
    original_names = {name.lower() for name in df.columns}
    unique_names = []
    for position, name in enumerate(df.columns, start=1):
        used_names = {used_name.lower() for used_name in unique_names}
        if name.lower() in used_names:
            while name.lower() in used_names | original_names:
                name = f"{name}_{position}"
        unique_names.append(name)
    positional_df = df.toDF(*(f"column_{index}" for index in range(len(unique_names))))
    select_exprs = [
        (
            field.name
            if _is_parquet_compatible(field.dataType)
            else f"string({field.name})"
        )
        for field in positional_df.schema
    ]
    return positional_df.selectExpr(*select_exprs).toDF(*unique_names)


def _is_parquet_compatible(data_type: DataType) -> bool:
    match data_type:
        case ArrayType():
            return _is_parquet_compatible(data_type.elementType)
        case MapType():
            return _is_parquet_compatible(data_type.keyType) and _is_parquet_compatible(
                data_type.valueType
            )
        case StructType():
            has_distinct_names = (
                len({name.lower() for name in data_type.names}) == len(data_type) > 0
            )
            return has_distinct_names and all(
                _is_parquet_compatible(field.dataType) for field in data_type
            )
    return not isinstance(data_type, CalendarIntervalType | NullType)
