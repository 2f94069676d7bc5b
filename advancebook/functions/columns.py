"""Small helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` so that downstream filters do not re-evaluate it.

    Predicate pushdown inlines an expression into every filter on its result, so an expensive one
    would run twice per row. Generator output cannot be inlined. Use at most once per select.
    """
    return explode(array(expr))
