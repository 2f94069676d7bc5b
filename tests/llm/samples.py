"""Small synthetic corpora and shared assertion helpers."""

import random
import string

import duckdb
from pyspark.sql.functions import lit

from advancebook.crosscheck import get_crosscheck_sql
from tests.support import collect_unordered_rows, frame, get_physical_plan

# Column names that collide with those the operators create.
CLASHING_NAMES = (
    "key content row label score lines host size rank shard offset surplus "
    "assessment secrets leaks pseudonyms"
).split()


def generate_text(seed, num_words):
    """Generate ``num_words`` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    letters = string.ascii_lowercase
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(4, 8))) for _ in range(num_words)
    )


LONG_TEXT = generate_text("long", 60_000)

EDGE_CASE_ROWS = [
    (901, None, "a"),
    (902, "", None),
    (903, " \t\n\r\x0b\x0c ", "a"),
    (904, "😀 İß x y \x00 é", "a"),
    (905, generate_text("twice", 60), "a"),
    (905, generate_text("twice", 60), "a"),
    (None, generate_text("nameless", 60), None),
    (None, None, None),
    (906, LONG_TEXT, "a"),
]


def make_documents_df(spark, rows):
    """Create a documents DataFrame from (id, text) or (id, text, source) tuples."""
    padded = [(*row, "a")[:3] for row in rows]
    return frame(spark, "doc_id bigint, text string, source string", padded)


def with_clashing_columns(df):
    return df.withColumns({name: lit(name) for name in CLASHING_NAMES})


def assert_passes_columns_through(result, output_col=None):
    """Assert that the clashing columns are unchanged, except for the operator's output column."""
    names = [name for name in CLASHING_NAMES if name != output_col]
    assert set(collect_unordered_rows(result.select(names))) == {tuple(names)}


def assert_native_plan(result):
    plan = get_physical_plan(result)
    assert not [
        name for name in ("Python", "Pandas", "InArrow", "Cartesian") if name in plan
    ]


def assert_matches_corpus_sql(spark, query, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(get_crosscheck_sql(query)).to_arrow_table()
    actual = query(spark, data_dir).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert collect_unordered_rows(actual) == collect_unordered_rows(expected)
