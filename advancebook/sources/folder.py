"""Batch and streaming readers for a directory of portfolio inputs."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from advancebook.schemas import CLIENTS, COMPANIES, DISBURSEMENTS, FeedSpec, TableSpec
from advancebook.sources.filesystem import Location
from advancebook.sources.portfolio import Portfolio
from advancebook.sources.text_files import read_lines, stream_text

STREAM_OPTIONS = {
    # Process a backlog in micro-batches of about this size to limit reprocessing on restart.
    "maxBytesPerTrigger": str(256 * 1024**3),
    # By default, Spark ignores new files whose modification time is more than a week old.
    "maxFileAge": "36500d",
}


@dataclass(frozen=True)
class DataFolder:
    """An input directory in which each dataset is a Parquet file or directory, ``<name>.parquet``.

    A delimited source is either a Parquet dataset of numbered lines (``client_lines.parquet``) or
    a directory of raw text files (``client_lines/``). Schemas are explicit, not inferred.

    The path can also point to a rebuilt portfolio, in which case its current tables are read.
    """

    spark: SparkSession
    path: str

    @cached_property
    def portfolio(self) -> Portfolio | None:
        """The portfolio stored in this directory, if any."""
        portfolio = Portfolio(self.spark, self.path)
        return portfolio if portfolio.exists() else None

    @property
    def disbursements(self) -> DataFrame:
        """The disbursements (cash advances) table."""
        return self.read(DISBURSEMENTS)

    @property
    def clients(self) -> DataFrame:
        """The clients table."""
        return self.read(CLIENTS)

    @property
    def companies(self) -> DataFrame:
        """The companies table."""
        return self.read(COMPANIES)

    def read(self, spec: TableSpec | FeedSpec) -> DataFrame:
        """Read a table or feed as a batch DataFrame."""
        if isinstance(spec, TableSpec) and self.portfolio:
            return self.portfolio.table(spec.name).read().select(spec.columns)
        return self.spark.read.schema(spec.schema).parquet(self._parquet(spec.name))

    def stream(self, spec: TableSpec | FeedSpec) -> DataFrame:
        """Read a table or feed as a streaming DataFrame."""
        return self._stream_parquet(spec.name, spec.schema)

    def lines(self, spec: TableSpec) -> DataFrame:
        """Read a table's delimited source as numbered lines."""
        if self._has_text_files(spec):
            return read_lines(self.spark, self._text_folder(spec), spec)
        return self.spark.read.schema(spec.lines_schema).parquet(
            self._parquet(spec.lines_name)
        )

    def stream_lines(self, spec: TableSpec) -> DataFrame:
        """Stream a table's delimited source. Lines from raw text files are not numbered yet."""
        if self._has_text_files(spec):
            return stream_text(self.spark, self._text_folder(spec), **STREAM_OPTIONS)
        return self._stream_parquet(spec.lines_name, spec.lines_schema)

    def _parquet(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def _text_folder(self, spec: TableSpec) -> str:
        return f"{self.path}/{spec.lines_name}"

    def _has_text_files(self, spec: TableSpec) -> bool:
        return Location(self.spark, self._text_folder(spec)).exists()

    def _stream_parquet(self, name: str, schema: StructType) -> DataFrame:
        path = self._parquet(name)
        if Location(self.spark, path).is_file():
            # The file source requires a directory or glob, so match a single file with a glob.
            path = f"{self.path}/{{{name}}}.parquet"
        return (
            self.spark.readStream.schema(schema).options(**STREAM_OPTIONS).parquet(path)
        )
