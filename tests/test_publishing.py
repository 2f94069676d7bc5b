"""Test the exact contents of exported files and the published disbursement detail table."""

import pytest

from advancebook.plans import publishing
from advancebook.schemas import CLIENTS, DISBURSEMENTS
from advancebook.sources.exports import ExportFormat, export_folder
from advancebook.sources.folder import DataFolder
from advancebook.sources.stored import StoredTable
from tests.support import (
    advance,
    collect_unordered_rows,
    client,
    frame,
    get_physical_plan,
    settings,
    collect_rows,
)


def test_disbursement_export_quotes_strings_without_escaping(spark, tmp_path):
    rows = [
        advance('Gé,"1', 7, "3/5/2021", 300),
        advance(" ", -1, "", "-0.05", None, 0),
    ]
    output_dir = tmp_path / "export"
    exported_df = publishing.export_disbursements(
        frame(spark, DISBURSEMENTS, rows), str(output_dir)
    )
    expected = ['" ",-1,"",-0.05,NULL,0.00', '"Gé,"1",7,"3/5/2021",300.00,"",NULL']
    content = b"".join(file.read_bytes() for file in output_dir.glob("part-*"))
    assert sorted(content.decode().split("\n")) == ["", *expected]
    assert sorted(line for (line,) in collect_rows(exported_df)) == expected
    with pytest.raises(Exception, match="already exists"):
        publishing.export_disbursements(
            frame(spark, DISBURSEMENTS, rows), str(output_dir)
        )


def test_escaped_export_round_trips_through_csv_reader(spark, tmp_path):
    df = frame(
        spark, "text string, n int", [('a"b;c', 1), ("back\\slash\\", 2), (None, None)]
    )
    export_folder(df, str(tmp_path / "out"), ExportFormat(delimiter=";", escape="\\"))
    reloaded_df = spark.read.csv(
        str(tmp_path / "out"), df.schema, sep=";", nullValue="NULL"
    )
    assert collect_unordered_rows(reloaded_df) == collect_unordered_rows(df)


def test_surname_export_writes_single_file_with_header(spark, tmp_path):
    rows = [
        client(1, paternal="Peña"),
        client(2, paternal="PEÑA"),
        client(None, paternal="Abad"),
    ]
    clients_df = frame(spark, CLIENTS, rows)
    disbursements_df = frame(spark, DISBURSEMENTS, [advance()] * 2)
    output_path = tmp_path / "uptake.csv"
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        publishing.export_surname_uptake(clients_df, disbursements_df, str(output_path))
    header = '"Apellido_Paterno","Cantidad_personas","Pers c/disp"\n'
    expected = header + '"Abad","1","0"\n"PEÑA","2","1"\n'
    with pytest.raises(FileExistsError):
        publishing.export_surname_uptake(
            clients_df.limit(0), disbursements_df, str(output_path)
        )
    assert output_path.read_bytes() == expected.encode()
    assert [entry.name for entry in tmp_path.glob("[!.]*")] == ["uptake.csv"]


def test_republish_overwrites_detail_and_supports_partition_pruning(
    spark, tiny_dir, tmp_path
):
    data = DataFolder(spark, tiny_dir)
    for disbursements_df in (
        data.disbursements,
        frame(spark, DISBURSEMENTS, [advance()] * 2),
    ):
        publishing.publish_disbursement_detail(
            disbursements_df, data.clients, data.companies, str(tmp_path)
        )
    detail_df = StoredTable(spark, str(tmp_path)).read()
    assert detail_df.count() == 2
    march_df = detail_df.filter("opened_month = DATE '2021-03-01'")
    assert "PartitionFilters: [isnotnull(opened_month" in get_physical_plan(march_df)
