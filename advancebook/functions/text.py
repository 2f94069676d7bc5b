"""Case- and accent-insensitive text comparison, and Windows-1252 decoding."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    decode,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    translate,
    trim,
    upper,
    when,
)

from advancebook.functions.columns import ColumnOrName, as_column

# Windows-1252 character for each non-ASCII byte. Undefined bytes map to the same code point.
WINDOWS_1252_CHARACTERS = {
    chr(byte): bytes([byte]).decode("cp1252", "ignore") or chr(byte)
    for byte in range(0x80, 0x100)
}

# Windows-1252 letters that decompose into a base letter and a diacritic, and their base letters.
ACCENTED_LETTERS = "".join(
    letter
    for letter in WINDOWS_1252_CHARACTERS.values()
    if len(unicodedata.normalize("NFD", letter)) > 1
)
BASE_LETTERS = "".join(
    unicodedata.normalize("NFD", letter)[0] for letter in ACCENTED_LETTERS
)


def fold(text: ColumnOrName) -> Column:
    """Build a comparison key by removing accents and uppercasing. Spaces are preserved.

    Unlike a collation, a plain string key supports hash aggregation and Parquet filter pushdown.
    Most text is ASCII and skips the slow character mapping.
    """
    text = as_column(text)
    is_ascii = octet_length(text) == length(text)
    unaccented = translate(text, ACCENTED_LETTERS, BASE_LETTERS)
    return upper(when(is_ascii, text).otherwise(unaccented))


def key_column_name(column: str) -> str:
    """Return the name of the folded key column for ``column``."""
    return f"{column}_key"


def normalize(text: ColumnOrName) -> Column:
    """Normalize text for person matching: fold, trim and replace null with an empty string."""
    return coalesce(trim(fold(text)), lit(""))


def words(text: ColumnOrName) -> Column:
    """Fold text and split it into alphanumeric tokens."""
    return regexp_extract_all(fold(text), lit("[A-Z0-9]+"), 0)


def decode_windows_1252(raw: ColumnOrName) -> Column:
    """Decode a binary column as Windows-1252.

    Spark lacks this charset, so decode as ISO-8859-1 and remap the differing bytes (0x80 to 0x9F).
    """
    replacements = {
        byte: char for byte, char in WINDOWS_1252_CHARACTERS.items() if byte != char
    }
    latin1_text = decode(raw, "ISO-8859-1")
    remapped = translate(
        latin1_text, "".join(replacements), "".join(replacements.values())
    )
    return when(latin1_text.rlike(r"[\x80-\x9F]"), remapped).otherwise(latin1_text)
