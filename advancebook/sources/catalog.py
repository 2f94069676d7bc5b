"""Manage the Spark catalog databases and tables that provide SQL access to the portfolio.

Dropping a database or a managed table makes Spark delete its directory. This library therefore
creates external tables, which it can always replace, and only deletes files created by the
current application.
"""

import logging
import re

from pyspark.sql import DataFrame, SparkSession

from advancebook.sources.filesystem import Location, ManagedFolder
from advancebook.sources.scratch import new_scratch_path, get_scratch_root
from advancebook.sources.stored import NULL_PARTITION, VERSION_COLUMN, StoredTable

logger = logging.getLogger(__name__)

_DATABASE_COMMENT = "Kept by advancebook"

# Directories of the tables created by this application, keyed by fully qualified path.
_table_folders: dict[str, ManagedFolder] = {}


def reset_database(spark: SparkSession, name: str, folder: str | None = None) -> None:
    """Create or clear database ``name``, located in ``folder`` (scratch space by default).

    Managed tables in a persistent database are user data and are preserved. Raises
    ``PermissionError`` if the database was not created by this library and has files outside
    scratch space.
    """
    location = _quote_literal(
        resolve_external_path(spark, folder or new_scratch_path(spark, "db"))
    )
    if spark.catalog.databaseExists(name):
        database = spark.catalog.getDatabase(name)
        if database.description != _DATABASE_COMMENT:
            _check_safe_to_drop(spark, name, database.locationUri)
        tables_df = spark.sql(f"SHOW TABLES IN {_quote_identifier(name)}").filter(
            "NOT isTemporary"
        )
        for table in tables_df.collect():
            try:
                drop_table(spark, f"{name}.{table.tableName}")
            except PermissionError:
                logger.info("keeping the managed table %s.%s", name, table.tableName)
        if not _is_scratch_path(spark, database.locationUri):
            spark.sql(
                f"ALTER DATABASE {_quote_identifier(name)} SET LOCATION {location}"
            )
            return
        spark.sql(f"DROP DATABASE {_quote_identifier(name)} CASCADE")
    spark.sql(
        f"CREATE DATABASE {_quote_identifier(name)} COMMENT '{_DATABASE_COMMENT}' LOCATION {location}"
    )


def ensure_database(spark: SparkSession, name: str, folder: str) -> None:
    """Create the database in ``folder`` if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)} COMMENT '{_DATABASE_COMMENT}' "
        f"LOCATION {_quote_literal(resolve_external_path(spark, folder))}"
    )


def get_working_database(spark: SparkSession, purpose: str = "tables") -> str:
    """Get or create this application's database for ``purpose``; its files are deleted on exit."""
    name = re.sub(
        r"\W", "_", f"advancebook_{spark.sparkContext.applicationId}_{purpose}"
    ).lower()
    ensure_database(spark, name, new_scratch_path(spark, "db"))
    return name


def resolve_external_path(spark: SparkSession, path: str) -> str:
    """Fully qualify ``path`` so the catalog does not resolve it against the database location."""
    return str(Location(spark, path))


def get_table_location(spark: SparkSession, name: str) -> str:
    """Return the directory containing the table's files."""
    metadata_rows = spark.sql(
        f"DESCRIBE TABLE EXTENDED {_quote_identifier(name)}"
    ).collect()
    return {row.col_name: row.data_type for row in metadata_rows}["Location"]


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop the table if it exists, and delete its data if this application created it.

    Raises ``PermissionError`` for a managed table with files outside the application's scratch
    space.
    """
    if not spark.catalog.tableExists(name):
        return
    table_type = spark.catalog.getTable(name).tableType
    if table_type == "VIEW":
        spark.sql(f"DROP VIEW {_quote_identifier(name)}")
        return
    location = resolve_external_path(spark, get_table_location(spark, name))
    if table_type == "MANAGED":
        _check_safe_to_drop(spark, name, location)
    spark.sql(f"DROP TABLE {_quote_identifier(name)}")
    if location in _table_folders:
        _table_folders.pop(location).remove()


def recreate_table(rows: DataFrame, name: str) -> DataFrame:
    """Drop and recreate the table with the schema and data of ``rows``, and return its contents.

    The table gets a new directory under the database location, so stale files from an earlier
    load are never read.
    """
    spark = rows.sparkSession
    drop_table(spark, name)
    database, _, table = name.rpartition(".")
    database = database or spark.catalog.currentDatabase()
    metadata_df = spark.sql(f"DESCRIBE DATABASE {_quote_identifier(database)}")
    folder = ManagedFolder(spark, f"{dict(metadata_df.collect())['Location']}/{table}")
    _table_folders[str(folder)] = folder
    spark.catalog.createTable(name, str(folder), source="parquet", schema=rows.schema)
    rows.write.insertInto(name)
    return spark.table(name)


def register_table(table: StoredTable, name: str) -> None:
    """Register a stored table's current files as an external table, without copying them.

    If the table spans multiple directories, each is registered as a partition.
    """
    spark, folders = table.spark, table.folders()
    if table.key and len(folders) > 1:
        raise ValueError(f"{table.path} must be written in one piece to be registered")
    schema = table.read().schema.toNullable()
    drop_table(spark, name)
    if len(folders) == 1 and not table.partition_by:
        spark.catalog.createTable(
            name, resolve_external_path(spark, folders[0]), "parquet", schema
        )
        return
    spark.sql(
        f"CREATE TABLE {_quote_identifier(name)} ({schema.add(VERSION_COLUMN, 'long').toDDL()}) USING parquet "
        f"PARTITIONED BY ({', '.join(filter(None, [VERSION_COLUMN, table.partition_by]))}) "
        f"LOCATION {_quote_literal(resolve_external_path(spark, table.path))}"
    )
    if folders:
        partition_clauses = (
            _build_partition_clause(spark, table, folder) for folder in folders
        )
        spark.sql(
            f"ALTER TABLE {_quote_identifier(name)} ADD {' '.join(partition_clauses)}"
        )


def add_text_column(spark: SparkSession, table: str, column: str, default: str) -> None:
    """Add a string column if it does not exist, without rewriting any files.

    The default applies to existing rows and to later inserts that omit the column.
    """
    if column not in spark.table(table).columns:
        spark.sql(
            f"ALTER TABLE {_quote_identifier(table)} "
            f"ADD COLUMN {_quote_identifier(column)} STRING DEFAULT {_quote_literal(default)}"
        )


def _build_partition_clause(
    spark: SparkSession, table: StoredTable, folder: str
) -> str:
    pairs = (
        segment.split("=")
        for segment in folder.removeprefix(f"{table.path}/").split("/")
    )
    specs = (
        f"{key} = {'NULL' if v == NULL_PARTITION else _quote_literal(v)}"
        for key, v in pairs
    )
    return f"PARTITION ({', '.join(specs)}) LOCATION {_quote_literal(resolve_external_path(spark, folder))}"


def _is_scratch_path(spark: SparkSession, folder: str) -> bool:
    return resolve_external_path(spark, folder).startswith(
        f"{get_scratch_root(spark)}/"
    )


def _check_safe_to_drop(spark: SparkSession, name: str, folder: str) -> None:
    if not _is_scratch_path(spark, folder) and Location(spark, folder).names():
        raise PermissionError(
            f"dropping {name} would delete files in {folder} from another run"
        )


def _quote_identifier(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
