"""Streaming ingestion of disbursement files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from advancebook.functions.money import sum_amounts
from advancebook.operators.enrichment import enrich_disbursements
from advancebook.schemas import DISBURSEMENTS
from advancebook.sources.delimited import parse_lines
from advancebook.sources.filesystem import ManagedFolder
from advancebook.sources.scratch import get_scratch_root
from advancebook.sources.text_files import number_lines
from advancebook.streaming.job import StreamJob


class DisbursementLoader(StreamJob):
    """Parses each incoming line and appends it to the enriched table exactly once.

    The source is ``DataFolder.stream_lines``. Repaired rows are kept and flagged as in a batch
    load, and every row includes its source file and line number.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = _parse_and_enrich(spark.range(0).to(DISBURSEMENTS.lines_schema)).schema
        self.disbursements = self.table(
            "disbursements", columns=schema.toNullable().toDDL()
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Parse and append a batch of lines, numbering them first if they come from text files."""
        if "line_no" in batch.columns:
            self.disbursements.append(_parse_and_enrich(batch), batch_id)
            return
        with ManagedFolder(
            self.spark, f"{get_scratch_root(self.spark)}/lines"
        ) as scratch_dir:
            lines = number_lines(batch, DISBURSEMENTS, scratch_dir)
            self.disbursements.append(_parse_and_enrich(lines), batch_id)

    def result(self) -> DataFrame:
        """Return per-file control totals for the loaded rows."""
        per_file = self.disbursements.read().groupBy("file_name")
        return per_file.agg(
            count("*").alias("disbursements"),
            count_if(col("warnings") > 0).alias("warned"),
            count_if(col("opened_date").isNull()).alias("undated"),
            sum_amounts("amount").alias("amount"),
            sum_amounts("commission").alias("commission"),
        )


def _parse_and_enrich(lines: DataFrame) -> DataFrame:
    return enrich_disbursements(parse_lines(lines, DISBURSEMENTS))
