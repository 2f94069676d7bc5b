"""Export delimited text (UTF-8, LF) for downstream systems without overwriting existing output."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat, concat_ws, desc, lit, replace
from pyspark.sql.types import NumericType

from advancebook.sources.filesystem import Location, ManagedFolder
from advancebook.sources.scratch import materialize


@dataclass(frozen=True)
class ExportFormat:
    """Delimited output format. Values are quoted, except for numbers and the null marker.

    Escaping is off by default because downstream systems expect unescaped values. If ``escape``
    is set, it is prepended to every quote and escape character in a quoted value.
    """

    delimiter: str = ","
    quote: str = '"'
    escape: str = ""
    null: str = "NULL"

    def record(self, df: DataFrame) -> Column:
        """Return an expression that formats each row of ``df`` as a delimited line."""
        fields = []
        for field in df.schema:
            text = df[field.name].cast("string")
            formatted = (
                text if isinstance(field.dataType, NumericType) else self._enclose(text)
            )
            fields.append(coalesce(formatted, lit(self.null)))
        return concat_ws(self.delimiter, *fields)

    def header(self, headers: Sequence[str]) -> Column:
        """Return an expression that formats ``headers`` as a header line."""
        return concat_ws(
            self.delimiter, *(self._enclose(lit(name)) for name in headers)
        )

    def _enclose(self, text: Column) -> Column:
        if self.escape:
            for special_char in dict.fromkeys((self.escape, self.quote)):
                text = replace(text, lit(special_char), lit(self.escape + special_char))
        return concat(lit(self.quote), text, lit(self.quote))


QUOTED_CSV = ExportFormat()


def export_folder(
    df: DataFrame, path: str, fmt: ExportFormat = QUOTED_CSV
) -> DataFrame:
    """Export a DataFrame of any size as a directory of part files without headers.

    Returns the exported records in a ``line`` column, read back from the files. If a value
    contains a line feed, record boundaries are ambiguous and the lines are recomputed instead.
    """
    lines_df = df.select(fmt.record(df).alias("line"))
    lines_df.write.text(path, compression="none", lineSep="\n")
    written_df = df.sparkSession.read.text(path, lineSep="\n").toDF("line")
    return written_df if written_df.count() == df.count() else lines_df


def export_file(
    df: DataFrame, path: str, headers: Sequence[str], fmt: ExportFormat = QUOTED_CSV
) -> DataFrame:
    """Export a summary as a single file with a header; return ``line`` and ``is_header`` columns.

    Rows are computed in parallel but written by a single task, so use ``export_folder`` for
    unaggregated data. The file is staged and only moved to ``path`` once it is complete.
    """
    spark = df.sparkSession
    target = Location(spark, path)
    if target.exists():
        raise FileExistsError(path)
    header_df = spark.range(1, numPartitions=1).select(fmt.header(headers), lit(True))
    body_df = df.select(fmt.record(df), lit(False))
    lines_df = materialize(header_df.union(body_df).toDF("line", "is_header"))
    sorted_df = lines_df.repartition(1).sortWithinPartitions(desc("is_header"), "line")
    with ManagedFolder(spark, f"{path}.draft") as tmp_dir:
        writer = sorted_df.select("line").write.option("maxRecordsPerFile", 0)
        writer.text(f"{tmp_dir}/text", compression="none", lineSep="\n")
        (part_file,) = (
            f for f in Location(spark, f"{tmp_dir}/text").names() if f[0] not in "._"
        )
        Location(spark, f"{tmp_dir}/text/{part_file}").move_to(target)
    return lines_df
