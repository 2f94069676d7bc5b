"""Test column profiling on small, handwritten tables."""

import re

from advancebook.quality.profile import profile_columns
from tests.support import frame, get_physical_plan, collect_rows


def test_profiles_all_tables_with_single_value_shuffle(spark):
    rows = [(1, "Peña"), (1, "PENA"), (20, "pena "), (None, ""), (300, None)]
    tables = {
        "full": frame(spark, "id bigint, value string", rows),
        "other": frame(spark, "value string", [("PENA",)]),
        "empty": frame(spark, "value string", []),
    }
    profile_df = profile_columns(tables)
    assert (
        len(
            re.findall(
                r"hashpartitioning\(id#\w+, value#", get_physical_plan(profile_df)
            )
        )
        == 1
    )
    assert sorted(collect_rows(profile_df)) == [
        ("empty", "value", 0, 0, 0, 0, None),
        ("full", "id", 5, 1, 0, 3, None),
        ("full", "value", 5, 1, 1, 3, 5),
        ("other", "value", 1, 0, 0, 1, 4),
    ]
