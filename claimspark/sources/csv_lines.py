"""Line-by-line validation and parsing of raw CSV input.

Spark's CSV reader repairs malformed quoting, accepts numbers such as ``NaN`` and does not report
why a line is invalid. This module enforces a stricter format:

* Commas separate fields. A field either contains no double quotes, or is fully quoted with inner
  quotes doubled. Backslashes are literal characters and whitespace is not trimmed.
* An empty field, quoted or not, is null.
* An integer is an optional minus sign and 1 to 18 digits. A double may also have a fractional
  part and an exponent, and must be finite.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from claimspark.sources.formats import scan
from claimspark.sources.scratch import materialize

# Possessive quantifiers keep matching linear and avoid stack overflows on fields of any length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_NUMBER_PATTERNS = {
    LongType(): r"\A-?[0-9]{1,18}\z",
    DoubleType(): r"\A-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z",
}
# Fast path: common number formats that need no further validation.
_SIMPLE_NUMBER_PATTERNS = {
    LongType(): r"(?:-?[0-9]{1,18}+)?+",
    DoubleType(): r"(?:-?[0-9]{1,18}+(?:\.[0-9]++)?+)?+",
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``line_id, file_name, line``, with consecutive IDs in file path order.

    Large files are read in blocks, and only the line count of each block is shuffled.
    """
    block_keys = ["file_path", "block_start"]
    text_df = scan(
        spark, path, StructType([StructField("value", StringType())]), "text"
    )
    # Materialize because block boundaries depend on the available executors and can vary by scan.
    lines = materialize(
        text_df.selectExpr(
            "_metadata.file_path",
            "_metadata.file_block_start AS block_start",
            "_metadata.file_name",
            "value AS line",
            "monotonically_increasing_id() AS position",
        )
    )
    last_line_id = f"sum(line_count) OVER (ORDER BY {', '.join(block_keys)})"
    offsets = materialize(
        lines.groupBy(*block_keys)
        .agg(F.count("*").alias("line_count"), F.max("position").alias("last_position"))
        .selectExpr(*block_keys, f"{last_line_id} - last_position AS shift")
    )
    return lines.join(offsets, block_keys).selectExpr(
        "position + shift AS line_id", "file_name", "line"
    )


def is_blank_or_header(schema: StructType) -> Column:
    """Return a predicate that matches empty lines and header lines."""
    return F.col("line").isin("", ",".join(schema.names))


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each line into the typed columns of ``schema``, dropping empty lines and headers.

    ``reason`` is null for a valid line. Otherwise it is 'quoting', 'field_count' or 'number', and
    the typed columns should be ignored. ``bad_column`` names the first invalid numeric column.
    """
    line = F.col("line")
    # Exploding a one-element array stops Catalyst from inlining the split into every reference.
    records = lines.filter(~is_blank_or_header(schema)).withColumn(
        "fields", F.explode_outer(F.array(_fields(line)))
    )
    field_exprs = {
        field: f"nullif(get(fields, {index}), '')" for index, field in enumerate(schema)
    }
    number_checks = [
        f"IF({_is_invalid_number(field_expr, field)}, '{field.name}', NULL)"
        for field, field_expr in field_exprs.items()
        if field.dataType in _NUMBER_PATTERNS
    ]
    first_invalid_column = f"coalesce({', '.join([*number_checks, 'string(NULL)'])})"
    bad_column = F.expr(
        f"IF(size(fields) = {len(schema)}, {first_invalid_column}, NULL)"
    )
    return records.withColumn("bad_column", bad_column).selectExpr(
        *lines.columns,
        f"""CASE WHEN fields IS NULL THEN 'quoting'
                 WHEN size(fields) != {len(schema)} THEN 'field_count'
                 WHEN bad_column IS NOT NULL THEN 'number' END AS reason""",
        "bad_column",
        *(
            f"try_cast({expr} AS {f.dataType.simpleString()}) AS {f.name}"
            for f, expr in field_exprs.items()
        ),
    )


def malformed(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return the lines that fail ``parse_lines`` validation.

    A regex prefilter skips parsing for lines that are clearly valid.
    """
    fast_path_pattern = ",".join(
        _SIMPLE_NUMBER_PATTERNS.get(field.dataType, _FIELD_PATTERN) for field in schema
    )
    candidate_lines = lines.filter(~F.col("line").rlike(rf"\A{fast_path_pattern}\z"))
    return (
        parse_lines(candidate_lines, schema)
        .filter("reason IS NOT NULL")
        .drop(*schema.names)
    )


def _fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed.

    A line never contains a newline, so newlines can safely replace the delimiting commas.
    """
    newline_delimited = F.regexp_replace(
        F.concat(F.lit(","), line), r',(?:"((?:[^"]++|"")*+)"|([^",]*+))', "\n$1$2"
    )
    unquoted = F.replace(F.substr(newline_delimited, F.lit(2)), F.lit('""'), F.lit('"'))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), F.split(unquoted, "\n")
    )


def _is_invalid_number(field_expr: str, field: StructField) -> str:
    pattern_mismatch = f"{field_expr} NOT RLIKE r'{_NUMBER_PATTERNS[field.dataType]}'"
    if field.dataType == DoubleType():
        return f"{pattern_mismatch} OR abs(try_cast({field_expr} AS DOUBLE)) = double('inf')"
    return pattern_mismatch
