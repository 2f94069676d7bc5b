"""Tests for loading raw text files into typed rows with parse warnings."""

import gzip

import pytest

from advancebook.plans.loading import load_catalog_table, load_table
from advancebook.schemas import CLIENTS, COMPANIES, DISBURSEMENTS, ISSUERS
from advancebook.sources.catalog import get_working_database
from advancebook.sources.delimited import parse_lines, summarize_problems
from advancebook.sources.stored import StoredTable
from advancebook.sources.text_files import read_lines
from tests.support import (
    advance,
    collect_unordered_rows,
    frame,
    get_physical_plan,
    settings,
    collect_rows,
)

# Synthetic lines, most deliberately malformed, mapped to their expected rows and warning counts.
DISBURSEMENT_LINES = {
    "G1;7;3/5/2021;3.456;;0": (*advance("G1", 7, "3/5/2021", "3.46", "", 0), 0),
    "G1; +7 ;x;-0.005;\\N;\\N\r": (*advance("G1", 7, "x", "-0.01", None, None), 0),
    '"G 1";7;;1;;1': (*advance('"G 1"', 7, "", 1, "", 1), 0),
    "\\N;\\N;\\N;\\N;\\N;\\N": (*advance("", 0, "", 0, None, None), 4),
    "G1;7.0;x;1,250.50;;$8": (*advance("G1", 0, "x", 0, "", 0), 3),
    f"G1;{2**63};x;{10**13};;": (*advance("G1", 0, "x", 0, "", 0), 3),
    "G1;7;01/03/2021 09:30;1;;0": (*advance("G1", 7, "01/03/2021 ", 1, "", 0), 1),
    "G1;7;x;1": (*advance("G1", 7, "x", 1, "", 0), 2),
    "G1;7;x;1;;0;extra": (*advance("G1", 7, "x", 1, "", 0), 1),
}


def make_lines_df(spark, spec, lines):
    rows = [
        ("a.csv", line_number, line) for line_number, line in enumerate(lines, start=1)
    ]
    return frame(spark, spec.lines_schema, rows)


def test_invalid_values_are_coerced_and_counted_as_warnings(spark):
    lines_df = make_lines_df(
        spark, DISBURSEMENTS, ["header", "", "  \r", *DISBURSEMENT_LINES]
    )
    parsed_df = parse_lines(lines_df, DISBURSEMENTS).select(
        *DISBURSEMENTS.columns, "warnings"
    )
    assert collect_rows(parsed_df) == list(DISBURSEMENT_LINES.values())
    assert "Exchange" not in get_physical_plan(parsed_df)


def test_problems_are_reported_by_column_with_first_line_number(spark):
    # Synthetic lines; all but the first data row are deliberately malformed.
    lines = [
        b"header",
        b"1,A,,B,,C",
        b"x,\\N,,B,,C",
        b",A,,B,," + b"\xf1" * 101,
        b"2,A",
    ]
    report_df = summarize_problems(
        parse_lines(make_lines_df(spark, CLIENTS, lines), CLIENTS), CLIENTS
    )
    assert set(collect_rows(report_df)) == {
        ("client_lines", "a.csv", "client_id", "bad_number", 2, 3),
        ("client_lines", "a.csv", "first_name", "required_null", 1, 3),
        ("client_lines", "a.csv", "city", "too_long", 1, 4),
        ("client_lines", "a.csv", None, "field_count", 1, 5),
    }


def test_decodes_text_files_and_skips_only_the_header(spark, tmp_path):
    # Synthetic files with deliberately malformed lines.
    crlf_content = b'code\r\nG1;Activo;Pe\xf1a \x80;"A B"\r\n\r\nG234567890X;;\\N;'
    (tmp_path / "a.csv").write_bytes(crlf_content)
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b'\nG3;x\ry;"a;b"\n'))
    (tmp_path / "header_only.csv").write_bytes(b"code\n")
    parsed_df = parse_lines(
        read_lines(spark, str(tmp_path), COMPANIES), COMPANIES
    ).drop("problems")
    assert set(collect_rows(parsed_df)) == {
        ("G1", "Activo", "Peña €", '"A B"', 0, "a.csv", 2),
        ("G234567890", "", None, "", 1, "a.csv", 4),
        ("G3", "x\ry", '"a', 'b"', 0, "b.csv.gz", 2),
    }


@pytest.mark.parametrize("block_bytes", [700, 5000])
def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, block_bytes):
    expected = []
    for file_name, size in (("long.csv", 900), ("short.csv", 40)):
        lines = [
            (file_name, line_number, f"{line_number};" + "é" * (line_number % 7))
            for line_number in range(1, size)
        ]
        (tmp_path / file_name).write_text(
            "\n".join(line for *_, line in lines), encoding="utf-8"
        )
        expected += lines
    split_conf = {
        "spark.sql.files.maxPartitionBytes": str(block_bytes),
        "spark.sql.files.openCostInBytes": "0",
    }
    with settings(spark, split_conf):
        assert (
            sorted(collect_rows(read_lines(spark, str(tmp_path), DISBURSEMENTS)))
            == expected
        )


def test_invalid_utf8_does_not_fail_a_load(spark, tmp_path):
    # A synthetic line containing an invalid UTF-8 byte.
    (tmp_path / "a.csv").write_bytes(b"header\nG\xff;1;;1;;0\n")
    parsed_df = parse_lines(
        read_lines(spark, str(tmp_path), DISBURSEMENTS), DISBURSEMENTS
    )
    assert collect_rows(parsed_df.select("group_code")) == [("G�",)]


def test_load_overwrites_existing_data(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table_name = f"{get_working_database(spark)}.issuers"
    for entity in (b"OLD", b"NEW"):
        lines_df = make_lines_df(spark, ISSUERS, [b"header", entity + b";;;;;"])
        load_table(lines_df, ISSUERS, table)
        load_catalog_table(lines_df, ISSUERS, table_name)
    assert (
        collect_unordered_rows(table.read())
        == collect_unordered_rows(spark.table(table_name))
        == {("NEW", "", "", "", "", "", 0): 1}
    )
