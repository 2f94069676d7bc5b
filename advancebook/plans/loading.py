"""Load delimited sources into typed tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from advancebook.operators.grouping import union_all
from advancebook.schemas import TableSpec
from advancebook.sources.catalog import recreate_table
from advancebook.sources.delimited import parse_lines, summarize_problems
from advancebook.sources.stored import StoredTable


def load_table(lines: DataFrame, spec: TableSpec, table: StoredTable) -> DataFrame:
    """Overwrite a stored table with the parsed source rows, each with a ``warnings`` count."""
    return table.replace(_parse_typed_rows(lines, spec))


def load_catalog_table(lines: DataFrame, spec: TableSpec, table_name: str) -> DataFrame:
    """Drop a catalog table and its data, then recreate it from the parsed source rows."""
    return recreate_table(_parse_typed_rows(lines, spec), table_name)


def warning_report(parsed: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Summarize parsing problems by source, file, column and kind."""
    return union_all(summarize_problems(df, spec) for spec, df in parsed.items())


def _parse_typed_rows(lines: DataFrame, spec: TableSpec) -> DataFrame:
    return parse_lines(lines, spec).select(*spec.columns, "warnings")
