"""Schema definitions for the portfolio tables, their delimited sources and incremental feeds."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(15, 2)
MONEY_TOTAL = DecimalType(25, 2)
PERCENTAGE = DecimalType(26, 6)

UTF_8 = "UTF-8"
WINDOWS_1252 = "windows-1252"


@dataclass(frozen=True)
class Field:
    """A column definition with the constraints enforced at load time."""

    name: str
    type: DataType
    required: bool = False
    max_length: int | None = None


def text_field(name: str, max_length: int, required: bool = False) -> Field:
    """Define a string column of at most ``max_length`` characters."""
    return Field(name, StringType(), required, max_length)


@dataclass(frozen=True)
class TableSpec:
    """Definition of a stored table and its delimited source. Fields are mapped by position."""

    name: str
    lines_name: str
    delimiter: str
    charset: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        """Column names in table order."""
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        """Schema of the stored table."""
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def lines_schema(self) -> StructType:
        """Schema of the numbered source lines; ``line`` is binary unless the source is UTF-8."""
        line_type = StringType() if self.charset == UTF_8 else BinaryType()
        return StructType(
            [
                StructField("file_name", StringType()),
                StructField("line_no", LongType()),
                StructField("line", line_type),
            ]
        )


@dataclass(frozen=True)
class FeedSpec:
    """Definition of a table's incremental feed. Each record has an ID and a source timestamp.

    Records may arrive arbitrarily late and be redelivered any number of times. Redelivered
    records are always exact duplicates.
    """

    name: str
    id_column: str
    table: TableSpec

    @property
    def schema(self) -> StructType:
        """Schema of the feed: record ID and source timestamp, followed by the table's columns."""
        metadata_fields = [
            StructField(self.id_column, LongType()),
            StructField("recorded_at", TimestampType()),
        ]
        return StructType(metadata_fields + self.table.schema.fields)


DISBURSEMENTS = TableSpec(
    name="disbursements",
    lines_name="disbursement_lines",
    delimiter=";",
    charset=UTF_8,
    fields=(
        text_field("group_code", 255, required=True),
        Field("person_id", LongType(), required=True),
        text_field("opened_text", 11, required=True),
        Field("amount", MONEY, required=True),
        text_field("writeoff_text", 11),
        Field("writeoff_amount", MONEY),
    ),
)

CLIENTS = TableSpec(
    name="client_records",
    lines_name="client_lines",
    delimiter=",",
    charset=WINDOWS_1252,
    fields=(
        Field("client_id", LongType()),
        text_field("first_name", 255, required=True),
        text_field("middle_name", 255),
        text_field("paternal", 255, required=True),
        text_field("maternal", 255),
        text_field("city", 100, required=True),
    ),
)

COMPANIES = TableSpec(
    name="companies",
    lines_name="company_lines",
    delimiter=";",
    charset=WINDOWS_1252,
    fields=(
        text_field("group_code", 10),
        text_field("company_status", 20),
        text_field("company_name", 100),
        text_field("tax_id", 20),
    ),
)

ISSUERS = TableSpec(
    name="issuers",
    lines_name="issuer_lines",
    delimiter=";",
    charset=WINDOWS_1252,
    fields=(
        text_field("entity", 255),
        text_field("legal_name", 255),
        text_field("rating_sp", 255),
        text_field("rating_md", 255),
        text_field("rating_ft", 255),
        text_field("rating_hr", 255),
    ),
)

TABLES = (DISBURSEMENTS, CLIENTS, COMPANIES, ISSUERS)

DISBURSEMENT_FEED = FeedSpec("disbursement_feed", "feed_id", DISBURSEMENTS)
WRITEOFF_NOTICES = FeedSpec("writeoff_notices", "notice_id", DISBURSEMENTS)
CLIENT_FEED = FeedSpec("client_feed", "change_id", CLIENTS)

CLIENT_TEXTS = ("first_name", "middle_name", "paternal", "maternal", "city")

# Disbursements have no ID, so write-off notices reference them by this composite key.
ADVANCE_KEY = ("group_key", "person_id", "opened_text", "amount")
