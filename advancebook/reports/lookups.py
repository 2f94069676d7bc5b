"""Client lookups using portfolio indexes and precomputed statuses, or plain tables as a fallback."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from advancebook.operators.enrichment import with_status
from advancebook.operators.grouping import union_all
from advancebook.operators.search import Criterion, filter_matching_all, run_searches
from advancebook.operators.sizing import materialize_if_large
from advancebook.schemas import CLIENTS
from advancebook.sources.folder import DataFolder
from advancebook.sources.portfolio import CLIENT_INDEXES, Portfolio

Searches = Mapping[str, Sequence[Criterion]]


def look_up_clients(portfolio: Portfolio, requests: Searches) -> DataFrame:
    """Return the matching client rows for each ``request``, with status and lending totals.

    Each request uses an index whose leading column is one of its filter columns, if available.
    """
    total_cols = (
        f"lending.{name}" for name in ("disbursements", "amount", "writeoff_amount")
    )
    output_cols = [*CLIENTS.columns, "status", *total_cols]
    return union_all(
        filter_matching_all(_select_index(portfolio, criteria), *criteria).select(
            lit(name).alias("request"), *output_cols
        )
        for name, criteria in requests.items()
    )


def search_clients(data: DataFolder, searches: Searches) -> DataFrame:
    """Return matching client rows and statuses per ``search``, from a portfolio or plain tables."""
    if data.portfolio:
        matches = look_up_clients(data.portfolio, searches)
        return matches.select(
            col("request").alias("search"), *CLIENTS.columns, "status"
        )
    return with_status(
        materialize_if_large(run_searches(data.clients, searches)), data.disbursements
    )


def _select_index(portfolio: Portfolio, criteria: Sequence[Criterion]) -> DataFrame:
    filter_cols = {criterion.column for criterion in criteria}
    matching_indexes = (
        name for name, columns in CLIENT_INDEXES.items() if columns[0] in filter_cols
    )
    return portfolio.table(next(matching_indexes, next(iter(CLIENT_INDEXES)))).read()
