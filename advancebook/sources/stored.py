"""Versioned Parquet tables with atomic commits, without a table format on the classpath."""

import json
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from advancebook.functions.dates import is_in_dates
from advancebook.sources.filesystem import Location, new_folder, remove_if_managed
from advancebook.sources.scratch import new_scratch_path

VERSION_COLUMN = "table_version"
# The directory name Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MANIFEST = "_manifest.json"

# Compact a keyed table or a partition once reads have to merge this many versions.
MAX_UPSERT_PIECES = 32

WriteId = int | str | None


@dataclass(frozen=True)
class _Manifest:
    """Commit metadata: the table's version, active directories, schema and write ID."""

    version: int
    folders: list[str]
    schema: dict
    write_id: WriteId

    def since(self, version: int) -> list[str]:
        return [folder for folder in self.folders if _parse_version(folder) > version]


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table in which each write adds a version directory and then commits a manifest.

    Readers use the latest manifest, so partial writes are never visible and a job can read the
    table it is replacing. Files are never overwritten. Concurrent writers are not supported.

    A write with the same ``write_id`` as the latest commit is skipped, which makes replayed
    micro-batches and resumed runs idempotent.

    Attributes:
        key: Upsert key. If set, an appended row replaces the existing row with the same key.
        partition_by: Date column to partition by. The file count scales with the size of a write.
        sort_by: Columns to sort each file by, enabling data skipping for filters on them.
        initial: The table's contents before the first write.
        columns: DDL schema of the empty DataFrame returned when the table has no data yet.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    partition_by: str | None = None
    sort_by: Sequence[str] = ()
    initial: DataFrame | None = None
    columns: str | None = None

    def exists(self) -> bool:
        """Return whether the table has a commit or initial rows."""
        return self.initial is not None or self._manifest() is not None

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        manifest = self._manifest()
        return manifest.version if manifest else 0

    def last_write_id(self) -> WriteId:
        """Return the write ID of the latest commit, if any."""
        manifest = self._manifest()
        return manifest and manifest.write_id

    def read(self) -> DataFrame:
        """Read the current snapshot; later writes do not affect the returned DataFrame."""
        manifest = self._manifest()
        if manifest is None:
            return self._before_first_write()
        df = self._scan(manifest, manifest.folders)
        if self.key and len(manifest.folders) > 1:
            dedup_window = Window.partitionBy(*self.key).orderBy(desc(VERSION_COLUMN))
            ranked_df = df.withColumn("recency", row_number().over(dedup_window))
            df = ranked_df.filter(col("recency") == 1).drop("recency")
        return df.drop(VERSION_COLUMN)

    def read_partitions(self, dates: Collection[str | None]) -> DataFrame:
        """Read the given date partitions without listing the files of other partitions."""
        manifest = self._manifest()
        if manifest is None:
            df = self._before_first_write()
        else:
            df = self._scan(
                manifest,
                [f for f in manifest.folders if _parse_partition_value(f) in dates],
            )
        return df.filter(is_in_dates(self.partition_by, dates)).drop(VERSION_COLUMN)

    def read_since(self, version: int) -> DataFrame:
        """Read the current rows that were written or rewritten after ``version``."""
        manifest = self._written()
        return self._scan(manifest, manifest.since(version)).drop(VERSION_COLUMN)

    def read_files(self) -> DataFrame:
        """Return the ``path``, ``length`` and partition value of each active data file."""
        partition_ddl = f", {self.partition_by} date" if self.partition_by else ""
        schema = StructType.fromDDL(f"path string, length long{partition_ddl}")
        if not (folders := self.folders()):
            return _create_empty_df(self.spark, schema)
        files_df = (
            self.spark.read.format("binaryFile")
            .option("basePath", self.path)
            .load(folders)
        )
        return files_df.select(
            *(col(field.name).cast(field.dataType) for field in schema)
        )

    def replace(self, rows: DataFrame, write_id: WriteId = None) -> DataFrame:
        """Replace the table's contents with ``rows`` and return the committed rows."""
        manifest = self._manifest()
        if not _is_duplicate_write(manifest, write_id):
            manifest = self._finish(self._stage(self._balanced(rows)), [], write_id)
        return self._scan(manifest, manifest.folders).drop(VERSION_COLUMN)

    def update(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Rewrite the table by applying ``transform`` and return the committed rows."""
        return self.replace(transform(self.read()))

    def replace_partitions(
        self,
        rows: DataFrame,
        balance: bool = True,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Replace only the partitions present in ``rows`` (dynamic partition overwrite).

        Args:
            balance: Whether to rebalance before writing. If false, each task writes its own file.
            check: Validation callback that receives the staged rows and can raise to abort the
                commit.
        """
        manifest = self._written()
        rows = _conform_to_schema(rows, manifest)
        staged = self._stage(self._balanced(rows) if balance else rows)
        if check:
            check(self._scan(staged, staged.folders).drop(VERSION_COLUMN))
        replaced_dates = set(map(_parse_partition_value, staged.folders))
        retained = [
            f
            for f in manifest.folders
            if _parse_partition_value(f) not in replaced_dates
        ]
        self._finish(staged, retained, None)

    def append(
        self, rows: DataFrame, write_id: WriteId = None, balance: bool = True
    ) -> DataFrame:
        """Append ``rows`` as a new version (an upsert if keyed) and return only the new rows."""
        manifest = self._manifest()
        if not _is_duplicate_write(manifest, write_id):
            retained = []
            if self.exists():
                manifest = self._folded()
                rows = _conform_to_schema(rows, manifest)
                retained = manifest.folders
            staged = self._stage(self._balanced(rows) if balance else rows)
            manifest = self._finish(staged, retained, write_id)
        return self._scan(manifest, manifest.since(manifest.version - 1)).drop(
            VERSION_COLUMN
        )

    def folders(self) -> list[str]:
        """Return the data directories of the current snapshot."""
        manifest = self._manifest()
        return (
            [f"{self.path}/{folder}" for folder in manifest.folders] if manifest else []
        )

    def superseded_folders(self) -> list[str]:
        """Return older directories the table no longer references, for retention cleanup."""
        active_paths = set(self.folders())
        latest_version = self.version()
        history = (
            self._folders_of(v) for v in self._versions_on_disk() if v < latest_version
        )
        paths = (f"{self.path}/{folder}" for folders in history for folder in folders)
        return [path for path in paths if path not in active_paths]

    def clear_superseded(self) -> list[str]:
        """Delete the superseded directories written by this application and return the rest.

        This invalidates any DataFrame that still references the deleted directories.
        """
        return [
            f for f in self.superseded_folders() if not remove_if_managed(self.spark, f)
        ]

    def _before_first_write(self) -> DataFrame:
        if self.initial is not None:
            return self.initial
        if self.columns is not None:
            return _create_empty_df(self.spark, StructType.fromDDL(self.columns))
        raise FileNotFoundError(f"no finished write in {self.path}")

    def _written(self) -> _Manifest:
        """Return the latest manifest, first committing the initial rows if there is none."""
        if self._manifest() is None:
            self.replace(self._before_first_write())
        return self._manifest()

    def _folded(self) -> _Manifest:
        """Compact the table or its fragmented partitions if needed; return the latest manifest."""
        manifest = self._written()
        version_counts = Counter(map(_parse_partition_value, manifest.folders))
        fragmented = [
            date for date, count in version_counts.items() if count >= MAX_UPSERT_PIECES
        ]
        if fragmented and self.key:
            self.replace(self.read())
        elif fragmented and self.partition_by:
            self.replace_partitions(self.read_partitions(fragmented))
        return self._manifest() if fragmented else manifest

    def _versions_on_disk(self) -> list[int]:
        names = Location(self.spark, self.path).names()
        return sorted(
            _parse_version(name)
            for name in names
            if name.startswith(f"{VERSION_COLUMN}=")
        )

    def _folders_of(self, version: int) -> list[str]:
        folder = f"{VERSION_COLUMN}={version}"
        names = Location(self.spark, f"{self.path}/{folder}").names()
        partitions = [f"{folder}/{name}" for name in sorted(names) if "=" in name]
        return partitions if partitions or self.partition_by else [folder]

    def _manifest_file(self, version: int) -> Location:
        return Location(
            self.spark, f"{self.path}/{VERSION_COLUMN}={version}/{_MANIFEST}"
        )

    def _manifest(self) -> _Manifest | None:
        for manifest_file in map(
            self._manifest_file, reversed(self._versions_on_disk())
        ):
            if manifest_file.exists():
                return _Manifest(**json.loads(manifest_file.read_text()))
        return None

    def _balanced(self, rows: DataFrame) -> DataFrame:
        return rows.hint("rebalance", self.partition_by) if self.partition_by else rows

    def _stage(self, rows: DataFrame) -> _Manifest:
        """Write the data files for a new version, invisible to readers until committed."""
        version = max(self._versions_on_disk(), default=0) + 1
        partition_cols = [self.partition_by] if self.partition_by else []
        if self.sort_by:
            rows = rows.sortWithinPartitions(*partition_cols, *self.sort_by)
        with new_folder(
            self.spark, f"{self.path}/{VERSION_COLUMN}={version}"
        ) as folder:
            rows.write.partitionBy(*partition_cols).parquet(folder)
        return _Manifest(
            version, self._folders_of(version), rows.schema.jsonValue(), None
        )

    def _finish(
        self, staged: _Manifest, retained: list[str], write_id: WriteId
    ) -> _Manifest:
        manifest = _Manifest(
            staged.version, [*retained, *staged.folders], staged.schema, write_id
        )
        self._manifest_file(staged.version).write_text(json.dumps(asdict(manifest)))
        return manifest

    def _scan(self, manifest: _Manifest, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(manifest.schema).add(VERSION_COLUMN, "long")
        if not folders:
            return _create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders)).select(
            schema.names
        )


def create_working_table(spark: SparkSession, label: str, **settings) -> StoredTable:
    """Create a table in scratch space so that a job can run without modifying its inputs."""
    return StoredTable(spark, new_scratch_path(spark, label), **settings)


def create_working_copy(rows: DataFrame, label: str) -> StoredTable:
    """Create a scratch table initialized with ``rows``, deferring the copy to the first write."""
    return create_working_table(rows.sparkSession, label, initial=rows)


def _parse_version(folder: str) -> int:
    return int(folder.partition("/")[0].partition("=")[2])


def _parse_partition_value(folder: str) -> str | None:
    value = folder.partition("/")[2].partition("=")[2]
    return None if value == NULL_PARTITION else value


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *(lit(None).cast(f.dataType).alias(f.name) for f in schema)
    )


def _is_duplicate_write(manifest: _Manifest | None, write_id: WriteId) -> bool:
    return (
        manifest is not None and write_id is not None and manifest.write_id == write_id
    )


def _conform_to_schema(rows: DataFrame, manifest: _Manifest) -> DataFrame:
    """Align ``rows`` with the table schema, filling missing columns with nulls.

    Raises ``ValueError`` on unknown columns or mismatched types.
    """
    table_schema = StructType.fromJson(manifest.schema)
    unexpected_cols = set(rows.dtypes) - {
        (f.name, f.dataType.simpleString()) for f in table_schema
    }
    if unexpected_cols:
        raise ValueError(f"the table has no columns {sorted(unexpected_cols)}")
    return rows.to(table_schema.toNullable())
