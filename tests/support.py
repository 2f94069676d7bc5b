"""Helpers for building small inputs and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from advancebook.crosscheck import get_crosscheck_sql, expand_macros
from advancebook.plans.merges import store_history
from advancebook.schemas import CLIENT_FEED, DISBURSEMENT_FEED, TABLES, WRITEOFF_NOTICES
from advancebook.sources.filesystem import Location
from advancebook.sources.portfolio import disbursement_table
from advancebook.sources.scratch import new_scratch_path

SCHEMAS = {
    **{spec.name: spec.schema for spec in TABLES},
    **{
        spec.name: spec.schema
        for spec in (DISBURSEMENT_FEED, WRITEOFF_NOTICES, CLIENT_FEED)
    },
    **{spec.lines_name: spec.lines_schema for spec in TABLES},
}


def to_money(amount):
    return None if amount is None else Decimal(str(amount)).quantize(Decimal("0.01"))


def utc_timestamp(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def advance(
    group_code="G1",
    person=1,
    opened="01/03/2021",
    amount=100,
    written_off="",
    lost=None,
):
    """Build a row for the disbursements table."""
    return (group_code, person, opened, to_money(amount), written_off, to_money(lost))


def client(
    client_id,
    first_name="ANA",
    middle_name=None,
    paternal="RUIZ",
    maternal="SOTO",
    city="LEON",
):
    """Build a row for the clients table. All personal data in the tests is synthetic."""
    return (client_id, first_name, middle_name, paternal, maternal, city)


def make_arrow_table(schema, rows):
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(spark, schema_like, rows):
    """Create a DataFrame from tuples; ``schema_like`` is a table or feed spec, a schema or DDL."""
    schema = (
        StructType.fromDDL(schema_like) if isinstance(schema_like, str) else schema_like
    )
    schema = getattr(schema, "schema", schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def create_disbursement_table(disbursements_df):
    """Create a stored table seeded with the given disbursements."""
    spark = disbursements_df.sparkSession
    table = disbursement_table(spark, new_scratch_path(spark, "book"))
    store_history(table, disbursements_df)
    return table


def write_data_dir(path, tables):
    """Write every table as Parquet under ``path``; omitted tables are written empty."""
    Path(path).mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), f"{path}/{name}.parquet"
        )
    return str(path)


def append_table_file(path, table_name, rows):
    """Atomically add a Parquet part file to a table's directory."""
    table_dir = Path(path) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(make_arrow_table(SCHEMAS[table_name], rows), table_dir / "_arriving")
    (table_dir / "_arriving").rename(table_dir / f"part-{part_number}.parquet")


def collect_rows(result):
    """Collect a DataFrame or Arrow table into a list of tuples, preserving row order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_unordered_rows(result):
    """Collect a DataFrame or Arrow table into a Counter for order-insensitive comparison."""
    return Counter(collect_rows(result))


def run_sql(sql, data_dir):
    """Run a DuckDB query against a data directory and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(expand_macros(sql)).to_arrow_table()


def assert_matches_sql(df, query, data_dir, ordered=False):
    """Assert that columns, types and rows match the query's cross-check SQL on ``data_dir``."""
    actual = df.toArrow()
    expected = run_sql(get_crosscheck_sql(query), data_dir)
    assert actual.schema.names == expected.schema.names, actual.schema
    assert actual.schema.types == expected.schema.types, actual.schema
    extra = collect_unordered_rows(actual) - collect_unordered_rows(expected)
    missing = collect_unordered_rows(expected) - collect_unordered_rows(actual)
    assert (
        not extra and not missing
    ), f"extra {list(extra)[:5]}, missing {list(missing)[:5]}"
    if ordered:
        assert collect_rows(actual) == collect_rows(expected), "wrong order"


def get_physical_plan(df):
    """Return a DataFrame's formatted physical plan, including scan details."""
    spark = df.sparkSession
    return spark._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_shuffle_write_bytes(df):
    """Return the total shuffle bytes written by an already collected DataFrame."""

    def sum_shuffle_bytes(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_bytes(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        is_shuffle = node.nodeName() == "Exchange"
        children = node.children()
        node_bytes = (
            node.metrics().apply("shuffleBytesWritten").value() if is_shuffle else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(children.apply(i)) for i in range(children.size())
        )

    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())


class SimulatedStop(Exception):
    """Raised to simulate a job being killed."""


def crash_before_commit(table_path_part):
    """Patch writes to matching tables to crash between the data files and the manifest commit."""
    original_write_text = Location.write_text

    def write_or_crash(location, text):
        if table_path_part in str(location):
            raise SimulatedStop(str(location))
        original_write_text(location, text)

    return patch.object(Location, "write_text", write_or_crash)


@contextmanager
def settings(spark, values):
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
