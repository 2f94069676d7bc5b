"""Format-preserving pseudonymization of PII (personal numbers, dates and addresses) in text.

Each value that passes validation for its PII type is mapped through a keyed permutation of all
valid values in that format. Equal values stay linkable across documents regardless of punctuation,
distinct values never collide, and no mapping table is stored. Uses only built-in Spark functions
and requires no shuffle.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_max,
    array_min,
    array_remove,
    array_repeat,
    char,
    coalesce,
    col,
    concat,
    concat_ws,
    date_add,
    datediff,
    floor,
    format_string,
    lit,
    pmod,
    regexp_extract_all,
    reverse,
    split,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from advancebook.functions.columns import evaluate_once
from advancebook.llm.corpus import with_text
from advancebook.llm.expressions import let, array_sum
from advancebook.llm.feistel import FeistelCipher

# Dates are permuted within a range of 260 * 280 days that starts here and ends in 2099.
FIRST_DAY = date(1900, 1, 1)
DAY_RADICES = [260, 280]


@dataclass(frozen=True)
class PiiType:
    """A PII type's regex and pseudonym function, which returns null for invalid values."""

    name: str
    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]


def _extract_numbers(value: Column, pattern: str = r"\d") -> Column:
    return regexp_extract_all(value, lit(pattern), 0).cast("array<long>")


def _replace_matches(
    value: Column, replacements: Column, pattern: str = r"\d"
) -> Column:
    """Replace the matches of ``pattern`` in ``value`` with ``replacements``, in order."""
    segments = zip_with(
        split(value, pattern), replacements, lambda gap, repl: concat_ws("", gap, repl)
    )
    return array_join(segments, "")


def _luhn_check_digit(payload: Column) -> Column:
    weighted_digits = transform(
        reverse(payload),
        lambda d, i: when(i % 2 == 1, d).when(d < 5, 2 * d).otherwise(2 * d - 9),
    )
    return pmod(-array_sum(weighted_digits), lit(10))


def _pseudonymize_card(value: Column, cipher: FeistelCipher) -> Column:
    """Map a Luhn-valid card number to a Luhn-valid pseudonym with the same first (network) digit."""

    def permute_digits(digits: Column) -> Column:
        size = F.size(digits)
        inner_digits = F.slice(digits, 2, size - 2)
        radices = array_repeat(lit(10), size - 2)
        payload = concat(
            F.slice(digits, 1, 1), cipher.permute(inner_digits, radices, "card")
        )
        new_digits = let(payload, lambda x: array_append(x, _luhn_check_digit(x)))
        is_valid = _luhn_check_digit(F.slice(digits, 1, size - 1)) == digits[size - 1]
        return when(is_valid, _replace_matches(value, new_digits))

    return let(_extract_numbers(value), permute_digits)


def _pseudonymize_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an SSN. A valid SSN has area 001-899, excluding 666, and no all-zero part."""

    def format_ssn(fields: Column) -> Column:
        area = fields[0] + when(fields[0] < 665, 1).otherwise(2)
        return format_string("%03d-%02d-%04d", area, fields[1] + 1, fields[2] + 1)

    def permute_parts(parts: Column) -> Column:
        area = parts[0] - when(parts[0] < 666, 1).otherwise(2)
        fields = array(area, parts[1] - 1, parts[2] - 1)
        is_valid = (array_min(parts) > 0) & (parts[0] != 666) & (parts[0] < 900)
        return when(
            is_valid,
            let(cipher.permute(fields, lit([898, 99, 9999]), "ssn"), format_ssn),
        )

    return let(_extract_numbers(value, r"\d+"), permute_parts)


def _pseudonymize_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Permute the last nine digits of a 10-15 digit phone number, with or without country code."""

    def permute_digits(digits: Column) -> Column:
        subscriber = cipher.permute(F.slice(digits, -9, 9), lit([10] * 9), "phone")
        new_digits = concat(F.slice(digits, 1, F.size(digits) - 9), subscriber)
        return when(F.size(digits).between(10, 15), _replace_matches(value, new_digits))

    return let(_extract_numbers(value), permute_digits)


def _pseudonymize_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a valid IPv4 address (octets up to 255), preserving each octet's digit count."""

    def permute_octets(octets: Column) -> Column:
        lower_bounds = transform(
            octets, lambda o: when(o < 10, 0).when(o < 100, 10).otherwise(100)
        )
        radices = transform(
            octets, lambda o: when(o < 10, 10).when(o < 100, 90).otherwise(156)
        )
        fields = cipher.permute(
            zip_with(octets, lower_bounds, lambda o, low: o - low), radices, "ip"
        )
        new_octets = zip_with(fields, lower_bounds, lambda field, low: field + low)
        return when(
            array_max(octets) <= 255, _replace_matches(value, new_octets, r"\d+")
        )

    return let(_extract_numbers(value, r"\d+"), permute_octets)


def _pseudonymize_date(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a valid Y-M-D or D-M-Y date. Both formats map to the same new date."""
    num_blocks, days_per_block = DAY_RADICES

    def reverse_if_day_first(parts: Column) -> Column:
        return when(value.rlike(r"^\d{4}"), parts).otherwise(reverse(parts))

    def format_date(fields: Column) -> Column:
        new_date = date_add(
            lit(FIRST_DAY), (fields[0] * days_per_block + fields[1]).cast("int")
        )
        return _replace_matches(
            value, reverse_if_day_first(split(new_date.cast("string"), "-")), r"\d+"
        )

    def permute_date(day_offset: Column) -> Column:
        fields = array(floor(day_offset / days_per_block), day_offset % days_per_block)
        pseudonym = let(cipher.permute(fields, lit(DAY_RADICES), "date"), format_date)
        return when(day_offset.between(0, num_blocks * days_per_block - 1), pseudonym)

    parsed_date = array_join(reverse_if_day_first(split(value, r"\D")), "-").try_cast(
        "date"
    )
    return let(datediff(parsed_date, lit(FIRST_DAY)), permute_date)


def _pseudonymize_email(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize the local part, mapping letters to same-case letters and digits to digits."""
    alnum_pattern = "[A-Za-z0-9]"
    local_part = substring_index(value, "@", 1)

    def base_code(code: Column) -> Column:
        letter_base = when(code >= ord("a"), ord("a")).when(code >= ord("A"), ord("A"))
        return letter_base.otherwise(ord("0"))

    def radix(code: Column) -> Column:
        return when(code >= ord("A"), len(string.ascii_lowercase)).otherwise(
            len(string.digits)
        )

    def permute_local_part(codes: Column) -> Column:
        fields = transform(codes, lambda code: code - base_code(code))
        permuted = cipher.permute(fields, transform(codes, radix), "email")
        new_chars = zip_with(
            codes, permuted, lambda code, field: char(base_code(code) + field)
        )
        domain = substring_index(value, "@", -1)
        return concat(
            _replace_matches(local_part, new_chars, alnum_pattern), lit("@"), domain
        )

    alnum_chars = regexp_extract_all(local_part, lit(alnum_pattern), 0)
    return let(
        transform(alnum_chars, lambda character: F.ascii(character)), permute_local_part
    )


# If two types match at the same position, the one listed first takes precedence.
PII_TYPES = (
    PiiType(
        "email",
        r"[A-Za-z0-9][\w.%+-]{0,63}+@[A-Za-z0-9.-]{1,253}\.[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    PiiType(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymize_card,
    ),
    PiiType("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    PiiType(
        "ip", r"(?:0|[1-9]\d{0,2})(?:\.(?:0|[1-9]\d{0,2})){3}", _pseudonymize_ip_address
    ),
    PiiType(
        "date", r"\d{4}[-/.]\d\d[-/.]\d\d|\d\d[-/.]\d\d[-/.]\d{4}", _pseudonymize_date
    ),
    PiiType(
        "phone",
        r"(?:(?:\+\d{1,3}|1)[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d(?:[ .-]?\d){9}\d{0,5}(?:[ .-]\d\d){0,2}",
        _pseudonymize_phone,
    ),
)

# A match must not be part of a longer word or dotted number, but a time may follow a date.
_PII_PATTERN = (
    r"(?<![A-Za-z0-9])(?<!\d\.)"
    f"(?:{'|'.join(pii_type.pattern for pii_type in PII_TYPES)})"
    r"(?:(?![A-Za-z0-9]|\.\d)|(?=T\d\d:))"
)


def pseudonymize(documents: DataFrame, secret: str, restore: bool = False) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms and add a ``pseudonyms`` struct of counts.

    The struct has an ``n_<name>`` field for each of ``PII_TYPES``. Matches that fail validation are
    left unchanged. Rows are processed independently, so duplicates are preserved. Null text stays
    null with counts of 0. Other columns pass through, but an existing ``pseudonyms`` column is
    overwritten.

    Args:
        secret: Determines the permutations. Keys derived from it appear in the query plan, so
            protect plans and event logs as you would the secret itself.
        restore: Whether to convert pseudonyms created with this secret back to the original values.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    cipher = FeistelCipher(secret, inverse=restore)
    text = col("text")

    def build_result(replacements: Column) -> Column:
        new_text = _replace_matches(text, replacements["text"], _PII_PATTERN)
        counts = [
            (
                F.size(replacements)
                - F.size(array_remove(replacements["kind"], pii_type.name))
            )
            .cast("long")
            .alias(f"n_{pii_type.name}")
            for pii_type in PII_TYPES
        ]
        return struct(
            when(F.size(replacements) > 0, new_text).otherwise(text).alias("text"),
            *counts,
        )

    # Prefilter: every PII type contains a digit or "@", which is much cheaper to search for.
    matches = when(text.rlike("[0-9@]"), regexp_extract_all(text, lit(_PII_PATTERN), 0))
    replacements = transform(
        coalesce(matches, array()), lambda value: _replacement(value, cipher)
    )
    result_df = documents.withColumn(
        "pseudonyms", evaluate_once(let(replacements, build_result))
    )
    return with_text(result_df, col("pseudonyms")["text"]).withColumn(
        "pseudonyms", col("pseudonyms").dropFields("text")
    )


def _replacement(value: Column, cipher: FeistelCipher) -> Column:
    """Return a struct of the replacement ``text`` and PII ``kind`` (empty for an invalid value)."""

    def replace_if_matches(pii_type: PiiType) -> Column:
        def to_struct(pseudonym: Column) -> Column:
            type_name = when(pseudonym.isNotNull(), pii_type.name).otherwise("")
            return struct(
                coalesce(pseudonym, value).alias("text"), type_name.alias("kind")
            )

        is_match = value.rlike(f"^(?:{pii_type.pattern})$")
        return when(is_match, let(pii_type.pseudonym(value, cipher), to_struct))

    return coalesce(*map(replace_if_matches, PII_TYPES))
