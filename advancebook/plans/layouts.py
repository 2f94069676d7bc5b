"""Table layouts that act as indexes: bucketing for joins and sorted files for lookups."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from advancebook.functions.text import fold, key_column_name
from advancebook.operators.joins import (
    hot_values,
    get_salt_count,
    deterministic_salt,
    spread_join,
)
from advancebook.operators.rollups import (
    count_rows_per_client,
    lending_totals,
    aggregate_by_borrower,
)
from advancebook.operators.sizing import estimate_split_count
from advancebook.schemas import MONEY_TOTAL
from advancebook.sources.catalog import (
    drop_table,
    resolve_external_path,
    get_table_location,
)
from advancebook.sources.filesystem import Location
from advancebook.sources.stored import StoredTable, WriteId

DISBURSEMENTS_BY_PERSON = "disbursements_by_person"
CLIENTS_BY_PERSON = "clients_by_person"


def cluster_by_text(
    table: StoredTable,
    rows: DataFrame,
    columns: Sequence[str],
    write_id: WriteId = None,
) -> DataFrame:
    """Store the rows sorted by their normalized ``columns``, which are added as ``<column>_key``.

    Each file holds one key range, so an exact or prefix search on the first column, alone or with
    the later ones, skips the other files. A hot key spans several files.
    """
    sort_keys = {key_column_name(column): fold(column) for column in columns}
    return table.replace(
        rows.withColumns({**sort_keys, "tie_breaker": deterministic_salt(rows)})
        .repartitionByRange(estimate_split_count(rows), *sort_keys, "tie_breaker")
        .drop("tie_breaker")
        .sortWithinPartitions(*sort_keys),
        write_id,
    )


@dataclass(frozen=True)
class PersonBucketedTables:
    """Disbursements and clients as two catalog tables, co-bucketed by person.

    ``join`` and ``per_person`` need no shuffle for bucketed rows. However, each bucket is read by a
    single task, so hot keys (ids with more rows than a whole bucket should hold) are isolated in
    the ``pooled = 1`` partition, regardless of table size. That partition is read in parallel as
    unbucketed files.
    """

    spark: SparkSession
    database: str

    @property
    def disbursements(self) -> DataFrame:
        """All stored disbursements."""
        return self.per_person(lambda _, disbursements: disbursements)

    @property
    def clients(self) -> DataFrame:
        """All stored client rows."""
        return self.per_person(lambda clients, _: clients)

    def write(
        self,
        disbursements: DataFrame,
        clients: DataFrame,
        path: str,
        buckets: int | None = None,
    ) -> None:
        """Write both tables in full under an unused ``path``, replacing any previous layout."""
        path = resolve_external_path(self.spark, path)
        buckets = buckets or estimate_split_count(disbursements)
        tables = {
            DISBURSEMENTS_BY_PERSON: (disbursements, "person_id"),
            CLIENTS_BY_PERSON: (clients, "client_id"),
        }
        if Location(self.spark, path).names():
            raise FileExistsError(path)
        hot_keys = {
            table: hot_values(rows, xxhash64(key), buckets)
            for table, (rows, key) in tables.items()
        }
        for table in tables:
            drop_table(self.spark, self._name(table))
        for table, (rows, key) in tables.items():
            is_hot_key = xxhash64(key).isin(set().union(*hot_keys.values()))
            repartitioned = _repartition_by_bucket(rows, key, buckets, hot_keys[table])
            writer = repartitioned.withColumn("pooled", is_hot_key.cast("int")).write
            writer.partitionBy("pooled").bucketBy(buckets, key).sortBy(key).saveAsTable(
                self._name(table), format="parquet", path=f"{path}/{table}"
            )

    def per_person(
        self, transform: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``transform(clients, disbursements)``; each output row must depend on one person."""
        result = transform(*self._bucketed())
        hot_key_dfs = self._pooled()
        return result.union(transform(*hot_key_dfs)) if hot_key_dfs else result

    def join(self) -> DataFrame:
        """Join each disbursement to every row of its client, shuffling only the hot keys."""

        def align_join_keys(
            clients: DataFrame, disbursements: DataFrame
        ) -> tuple[DataFrame, DataFrame]:
            return disbursements, clients.withColumnRenamed("client_id", "person_id")

        bucketed_disbursements, bucketed_clients = align_join_keys(*self._bucketed())
        result = bucketed_disbursements.join(bucketed_clients, "person_id")
        hot_key_dfs = self._pooled()
        return (
            result.union(spread_join(*align_join_keys(*hot_key_dfs), "person_id"))
            if hot_key_dfs
            else result
        )

    def _bucketed(self) -> list[DataFrame]:
        return [
            self.spark.table(name).filter("pooled = 0").drop("pooled")
            for name in self._names()
        ]

    def _pooled(self) -> list[DataFrame]:
        if not any(map(self._has_pooled_rows, self._names())):
            return []
        readers = {
            n: self.spark.read.schema(self.spark.table(n).schema) for n in self._names()
        }
        unbucketed_dfs = (
            reader.parquet(get_table_location(self.spark, n))
            for n, reader in readers.items()
        )
        return [rows.filter("pooled = 1").drop("pooled") for rows in unbucketed_dfs]

    def _names(self) -> list[str]:
        return [self._name(CLIENTS_BY_PERSON), self._name(DISBURSEMENTS_BY_PERSON)]

    def _name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def _has_pooled_rows(self, name: str) -> bool:
        partitions = self.spark.sql(
            "SHOW PARTITIONS IDENTIFIER(:name)", {"name": name}
        ).collect()
        return any(row.partition == "pooled=1" for row in partitions)


def client_pair_totals(clients: DataFrame, disbursements: DataFrame) -> DataFrame:
    """Return the count and summed amounts of (client row, disbursement) pairs per borrower."""
    client_row_count = col("copies")
    amount_columns = ("amount", "writeoff_amount")
    return (
        count_rows_per_client(clients)
        .join(
            aggregate_by_borrower(disbursements, *lending_totals()).hint("merge"),
            "client_id",
        )
        .select(
            "client_id",
            (client_row_count * col("disbursements")).alias("pairs"),
            *(
                (client_row_count * col(name)).cast(MONEY_TOTAL).alias(name)
                for name in amount_columns
            ),
        )
    )


def _repartition_by_bucket(
    rows: DataFrame, key: str, buckets: int, hot_keys: Mapping[int, int]
) -> DataFrame:
    """Repartition to one partition per bucket, salting hot keys across the following partitions."""
    salt = pmod(deterministic_salt(rows), get_salt_count(xxhash64(key), hot_keys))
    partition_id = (pmod(F.hash(key), lit(buckets)) + salt) % buckets
    return (
        rows.withColumn("task", partition_id)
        .repartitionById(buckets, "task")
        .drop("task")
    )
