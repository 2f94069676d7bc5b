"""Test that approximate aggregates and samples stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import mean

import pytest

from advancebook.quality.queries import audit_sample
from advancebook.reports import estimates, queries
from advancebook.sources.folder import DataFolder
from tests.support import collect_unordered_rows, run_sql, collect_rows

EXACT_BORROWERS_SQL = """
    SELECT group_key, date_trunc('quarter', opened_date)::DATE AS quarter, count(DISTINCT person_id)
    FROM $advances WHERE opened_date IS NOT NULL GROUP BY CUBE (group_key, quarter)
"""


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_to_exact_borrowers(result_df, data_dir):
    exact_counts = {
        row[:2]: row[2] for row in collect_rows(run_sql(EXACT_BORROWERS_SQL, data_dir))
    }
    estimate_rows = collect_rows(result_df)
    assert Counter(row[1:3] for row in estimate_rows) == dict.fromkeys(exact_counts, 1)
    for level, group_key, quarter, borrower_count in estimate_rows:
        dimensions = ["company"] * (group_key is not None) + ["quarter"] * (
            quarter is not None
        )
        assert level == ("_".join(dimensions) or "total")
        assert borrower_count == pytest.approx(
            exact_counts[group_key, quarter], rel=0.04, abs=1
        )


def test_approx_distinct_borrowers_is_within_tolerance(spark, data_dir):
    assert_close_to_exact_borrowers(
        queries.approx_distinct_borrowers(spark, data_dir), data_dir
    )


def test_sketches_of_overlapping_subsets_merge_without_double_counting(
    spark, sample_dir
):
    disbursements_df = DataFolder(spark, sample_dir).disbursements
    low_sketches_df, high_sketches_df = (
        estimates.borrower_sketches(disbursements_df.filter(predicate))
        for predicate in ("amount < 2000", "amount > 1000")
    )
    assert_close_to_exact_borrowers(
        estimates.distinct_borrowers(low_sketches_df.union(high_sketches_df)),
        sample_dir,
    )


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    sql = "SELECT opened_month, list_sort(list(amount)) FROM $advances WHERE amount > 0 GROUP BY 1"
    amounts_by_month = dict(collect_rows(run_sql(sql, data_dir)))
    result = collect_rows(queries.approx_amount_quantiles(spark, data_dir))
    assert len(result) == len(amounts_by_month)
    for month, count, *quantiles in result:
        amounts = amounts_by_month[month]
        tolerance = 0.001 * count + 1
        assert count == len(amounts)
        for probability, amount in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_audit_sample_covers_all_strata_and_is_unbiased(spark, data_dir):
    sql = "SELECT group_key, lost, person_id, opened_text, amount FROM $advances ORDER BY amount"
    population = run_sql(sql, data_dir)
    amounts_by_stratum = defaultdict(list)
    for row in collect_rows(population):
        amounts_by_stratum[row[:2]].append(row[-1])
    sample = collect_rows(audit_sample(spark, data_dir))
    assert Counter(row[:4] for row in sample) == {
        (*stratum, draw + 1, len(amounts)): 1
        for stratum, amounts in amounts_by_stratum.items()
        for draw in range(min(5, len(amounts)))
    }
    assert not Counter(row[:2] + row[4:] for row in sample) - collect_unordered_rows(
        population
    )

    def get_percentile_rank(row):
        amounts = amounts_by_stratum[row[:2]]
        return (
            (bisect_left(amounts, row[-1]) + bisect_right(amounts, row[-1]))
            / 2
            / len(amounts)
        )

    assert mean(map(get_percentile_rank, sample)) == pytest.approx(
        0.5, abs=1 / len(sample) ** 0.5
    )
