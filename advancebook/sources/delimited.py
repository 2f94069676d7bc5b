"""Permissive parsing of delimited lines: bad values are repaired and flagged, no row is rejected.

The source systems do not quote or escape values, so every delimiter separates fields and quotes
are literal. The header (line 1 of each file) and blank lines are skipped, and a trailing carriage
return is stripped. Missing fields are treated as empty and extra fields are dropped. Values are
repaired as follows:

* a null in a required column becomes '' or 0,
* a number that is empty, malformed or out of range becomes 0,
* a string longer than its declared length is truncated.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    decode,
    get,
    inline,
    left,
    length,
    lit,
    size,
    split,
    struct,
    substring,
    trim,
    when,
)
from pyspark.sql.types import DecimalType, StringType

from advancebook.functions.columns import evaluate_once
from advancebook.functions.text import decode_windows_1252
from advancebook.schemas import UTF_8, WINDOWS_1252, Field, TableSpec

NULL_MARKER = r"\N"
INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+) *\z"

FIELD_COUNT = "field_count"
REQUIRED_NULL = "required_null"
BAD_NUMBER = "bad_number"
TOO_LONG = "too_long"

# Field of the ``problems`` struct for line-level rather than column-level problems.
_WHOLE_LINE = "whole_line"


def parse_lines(lines_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse numbered lines into typed rows in a single pass, without a shuffle.

    The result has the table's columns, followed by ``warnings`` (the row's problem count),
    ``problems`` (the problem type for each column, or null), ``file_name`` and ``line_no``.
    """
    fields_df = _split_fields(lines_df, spec)
    problems = {_WHOLE_LINE: when(col("fields_found") != len(spec.fields), FIELD_COUNT)}
    value_cols = []
    for field in spec.fields:
        value, problems[field.name] = _repair_field(field)
        value_cols.append(value.alias(field.name))
    repaired_df = fields_df.select(
        *value_cols,
        struct(*(problem.alias(name) for name, problem in problems.items())).alias(
            "problems"
        ),
        "file_name",
        "line_no",
    )
    warning_count = sum(
        col("problems")[name].isNotNull().cast("int") for name in problems
    )
    return repaired_df.select(
        *spec.columns,
        warning_count.alias("warnings"),
        "problems",
        "file_name",
        "line_no",
    )


def summarize_problems(parsed_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the affected line count and first line number per file, column and problem type."""
    column_by_key = {_WHOLE_LINE: None, **{name: name for name in spec.columns}}
    problem_structs = [
        struct(
            lit(column).cast("string").alias("column_name"),
            col("problems")[key].alias("problem"),
        )
        for key, column in column_by_key.items()
    ]
    return (
        parsed_df.select("file_name", "line_no", inline(array(*problem_structs)))
        .filter(col("problem").isNotNull())
        .groupBy(
            lit(spec.lines_name).alias("source"), "file_name", "column_name", "problem"
        )
        .agg(count("*").alias("line_count"), F.min("line_no").alias("first_line_no"))
    )


def _split_fields(lines_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Split lines into one string column per field, plus ``<name>_number`` for numeric fields."""
    line = col("line")
    stripped_line = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    split_df = (
        lines_df.filter(col("line_no") > 1)
        .withColumn("line", _decode(line, spec.charset))
        .withColumn("line", evaluate_once(stripped_line))
        .filter(trim(line) != "")
        .withColumn("fields", split(line, re.escape(spec.delimiter)))
    )
    raw_cols = [
        coalesce(get("fields", position), lit("")).alias(name)
        for position, name in enumerate(spec.columns)
    ]
    numeric_cols = {
        f"{field.name}_number": _parse_number(field)
        for field in spec.fields
        if not isinstance(field.type, StringType)
    }
    num_fields = size("fields").alias("fields_found")
    return split_df.select("file_name", "line_no", num_fields, *raw_cols).withColumns(
        numeric_cols
    )


def _decode(line: Column, charset: str) -> Column:
    if charset == UTF_8:
        return line
    if charset == WINDOWS_1252:
        return decode_windows_1252(line)
    return decode(line, charset)


def _parse_number(field: Field) -> Column:
    pattern = (
        DECIMAL_PATTERN if isinstance(field.type, DecimalType) else INTEGER_PATTERN
    )
    raw_value = col(field.name)
    return when(raw_value.rlike(pattern), raw_value.try_cast(field.type))


def _repair_field(field: Field) -> tuple[Column, Column]:
    """Return expressions for the field's repaired value and its problem type (null if valid)."""
    raw_value = col(field.name)
    if isinstance(field.type, StringType):
        default = lit("")
        value = substring(raw_value, 1, field.max_length)
        problem = when(length(raw_value) > field.max_length, TOO_LONG)
    else:
        default = lit(0).cast(field.type)
        number = col(f"{field.name}_number")
        value = coalesce(number, default)
        problem = when(number.isNull(), BAD_NUMBER)
    is_null = raw_value == NULL_MARKER
    return (
        when(is_null, default if field.required else None).otherwise(value),
        when(is_null, REQUIRED_NULL if field.required else None).otherwise(problem),
    )
