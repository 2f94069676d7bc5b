"""Pseudonyms keep their format and can be undone. All personal data is made up for the tests."""

import ipaddress
import re
from datetime import date

import pytest
from pyspark.sql.functions import array, col, floor, lit

from advancebook.llm.corpus import CorpusFolder
from advancebook.llm.feistel import FeistelCipher
from advancebook.llm.pseudonyms import pseudonymize
from advancebook.llm.queries import pseudonymized_documents
from advancebook.sources.scratch import materialize
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_native_plan,
    assert_passes_columns_through,
    make_documents_df,
    with_clashing_columns,
)
from tests.support import collect_unordered_rows, get_physical_plan, collect_rows

SECRET = "made up for the test"
VALID_PII = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "3782-822463-10005",
        "4222222222222",
    ],
    "ssn": ["123-45-6789", "665-01-0001", "667-99-9999", "899-10-2000"],
    "phone": [
        "+1 (415) 555-0134",
        "415-555-0134",
        "+44 20 7946 0958",
        "+33 1 99 00 12 34",
    ],
    "ip": ["192.0.2.17", "0.10.100.255"],
    "date": ["2020-02-29", "29/02/2020", "01.01.1900", "2098/12/31"],
    "email": ["Ann.Lee7@mail.example.com", "x1@example.org"],
}
INVALID_PII = [
    "4111111111111112",
    "666-45-6789",
    "123-00-6789",
    "300.1.1.1",
    "1.2.3.4.5",
    "2021-02-29",
    "1850-01-01",
    "id4111111111111111",
    "version 2.0.",
]


def is_luhn(number):
    digits = [int(digit) for digit in re.findall(r"\d", number)][::-1]
    return (
        sum(sum(divmod(digit * (1 + n % 2), 10)) for n, digit in enumerate(digits)) % 10
        == 0
    )


def shape(value):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", value)))


@pytest.fixture(scope="module")
def treated(spark):
    """Pseudonymize each value within a sentence and map it to its output and PII counts."""
    values = [value for values in VALID_PII.values() for value in values] + INVALID_PII
    documents = make_documents_df(
        spark, [(n, f"😀 see {value}, ok") for n, value in enumerate(values)]
    )
    rows = pseudonymize(documents, SECRET).collect()
    return {
        values[row.doc_id]: (row.text[6:-4], row.pseudonyms.asDict()) for row in rows
    }


def test_replaces_only_valid_pii_and_preserves_format(treated):
    for pii_type, values in VALID_PII.items():
        for value in values:
            pseudonym, counts = treated[value]
            assert pseudonym != value and shape(pseudonym) == shape(value)
            assert counts[f"n_{pii_type}"] == sum(counts.values()) == 1
    assert [treated[value][0] for value in INVALID_PII] == INVALID_PII
    assert not any(any(treated[value][1].values()) for value in INVALID_PII)


def test_pseudonyms_are_valid_and_consistent_across_formats(treated):
    pseudonyms = {
        pii_type: [treated[value][0] for value in values]
        for pii_type, values in VALID_PII.items()
    }
    assert all(map(is_luhn, pseudonyms["card"])) and pseudonyms["card"][
        0
    ] == pseudonyms["card"][1].replace(" ", "")
    assert all(map(ipaddress.ip_address, pseudonyms["ip"]))
    assert (
        date.fromisoformat(pseudonyms["date"][0]).strftime("%d/%m/%Y")
        == pseudonyms["date"][1]
    )
    assert re.sub(r"\D", "", pseudonyms["phone"][0]) == "1" + re.sub(
        r"\D", "", pseudonyms["phone"][1]
    )


def test_feistel_cipher_is_a_key_dependent_permutation(spark):
    fields = array(col("id") % 7, floor(col("id") / 7) % 3, floor(col("id") / 21))
    radices = lit([7, 3, 10])
    encrypted_cols = [
        FeistelCipher(secret).permute(fields, radices, "test")
        for secret in ("one", "two")
    ]
    decrypted_col = FeistelCipher("one", inverse=True).permute(
        encrypted_cols[0], radices, "test"
    )
    plaintext, ciphertext_a, ciphertext_b, restored = zip(
        *collect_rows(spark.range(210).select(fields, *encrypted_cols, decrypted_col))
    )
    assert (
        sorted(ciphertext_a) == sorted(ciphertext_b) == sorted(plaintext)
        and restored == plaintext
    )
    assert (
        sum(a == b for a, b in zip(ciphertext_a, ciphertext_b)) < 8
        and sum(a == b for a, b in zip(ciphertext_a, plaintext)) < 8
    )


def test_round_trip_restores_edge_case_rows_and_pii_dense_text(spark):
    values = [value for values in VALID_PII.values() for value in values] + INVALID_PII
    pii_dense_row = (1, "; ".join([*values, "2020-02-29T10:00:00"] * 100))
    documents = with_clashing_columns(
        make_documents_df(spark, [*EDGE_CASE_ROWS, pii_dense_row])
    )
    pseudonymized = materialize(pseudonymize(documents, SECRET))
    assert_passes_columns_through(pseudonymized, "pseudonyms")
    assert collect_rows(
        pseudonymized.filter("doc_id = 1").select("pseudonyms.n_date")
    ) == [(500,)]
    assert collect_rows(
        pseudonymized.filter("doc_id = 901").select("text", "pseudonyms.n_card")
    ) == [(None, 0)]
    restored = pseudonymize(pseudonymized, SECRET, restore=True)
    assert collect_unordered_rows(
        restored.select("doc_id", "text")
    ) == collect_unordered_rows(documents.select("doc_id", "text"))
    assert pseudonymize(documents.limit(0), SECRET).isEmpty()


def test_replaces_all_pii_in_sample_corpus(spark, sample_dir):
    result = pseudonymized_documents(spark, sample_dir)
    assert_native_plan(result)
    assert "Exchange" not in get_physical_plan(result)
    output_texts = dict(collect_rows(result.select("doc_id", "text")))
    pii_pattern = re.compile(
        r"\S+@\S+|\+1 \(\d+\) \d+-\d+|\d+\.\d+\.\d+\.\d+|\b\d{16}\b"
    )
    for doc_id, text in collect_rows(
        CorpusFolder(spark, sample_dir).documents.select("doc_id", "text")
    ):
        values = [v for v in pii_pattern.findall(text) if not v.isdigit() or is_luhn(v)]
        assert (output_texts[doc_id] != text) == bool(values) and len(
            output_texts[doc_id]
        ) == len(text)
        assert not any(value in output_texts[doc_id] for value in values)
