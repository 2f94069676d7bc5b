"""Test the models for holdout accuracy, data leakage and valid output on edge cases."""

import random
from datetime import date, timedelta
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import lit, when

from advancebook.functions.dates import parse_date
from advancebook.models import queries
from advancebook.models.anomalies import score_disbursements
from advancebook.models.forecast import forecast_company_volumes
from advancebook.models.provisions import LossTiming, compute_loss_provisions
from advancebook.models.risk import RiskModel
from advancebook.models.segments import segment_borrowers
from advancebook.models.severity import SeverityModel, compute_loss_shares
from advancebook.schemas import DISBURSEMENTS
from advancebook.sources.folder import DataFolder
from tests.support import advance, collect_unordered_rows, frame, run_sql, collect_rows

SCORED_ROWS_SQL = """
    SELECT group_code, person_id, opened_date, amount, lost
    FROM $advances WHERE opened_date >= DATE '2021-08-01'
"""


def area_under_curve(labels, scores):
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (len(labels) - num_positives))


def test_risk_model_auc_and_calibration_on_holdout(spark, sample_dir):
    result = queries.writeoff_risk_model(spark, sample_dir).toArrow()
    assert collect_unordered_rows(
        result.drop_columns("risk")
    ) == collect_unordered_rows(run_sql(SCORED_ROWS_SQL, sample_dir))
    scored_pdf = result.to_pandas()
    mature_pdf = scored_pdf[scored_pdf.opened_date < date(2021, 12, 1)]
    assert area_under_curve(mature_pdf.written_off, mature_pdf.risk) > 0.72
    assert mature_pdf.risk.mean() == pytest.approx(
        mature_pdf.written_off.mean(), rel=0.25
    )


def test_saved_risk_model_does_not_leak_future_labels(spark, awkward_dir, tmp_path):
    disbursements_df = DataFolder(spark, awkward_dir).disbursements
    is_holdout = parse_date("opened_text") >= queries.TRAINING_END
    relabeled_writeoff = when(is_holdout, 9).otherwise(disbursements_df.writeoff_amount)
    relabeled_df = disbursements_df.withColumn("writeoff_amount", relabeled_writeoff)
    RiskModel.train(disbursements_df, queries.TRAINING_END, str(tmp_path / "real"))
    models = [
        (RiskModel.load(spark, str(tmp_path / "real")), disbursements_df),
        (
            RiskModel.train(
                relabeled_df, queries.TRAINING_END, str(tmp_path / "flipped")
            ),
            relabeled_df,
        ),
    ]
    unseen_df = frame(spark, DISBURSEMENTS, [advance("unseen", 12345, amount=-5)])
    original_pdf, relabeled_pdf = (
        model.score(df.union(unseen_df))
        .orderBy("person_id", "group_code", "amount")
        .toPandas()
        for model, df in models
    )
    assert (
        len(original_pdf) == disbursements_df.count() + 1
        and original_pdf.risk.between(0, 1).all()
    )
    assert original_pdf.risk.equals(relabeled_pdf.risk)


@pytest.mark.parametrize("lost", [0, 50])
def test_risk_model_trains_on_single_class(spark, tmp_path, lost):
    disbursements_df = frame(
        spark, DISBURSEMENTS, [advance(person=n, lost=lost) for n in range(30)]
    )
    model = RiskModel.train(
        disbursements_df, queries.TRAINING_END, str(tmp_path / "model")
    )
    assert model.score(disbursements_df).first().risk == pytest.approx(
        float(lost > 0), abs=0.1
    )


def test_severity_model_beats_training_mean_baseline(spark, sample_dir):
    sql = """SELECT avg(least(writeoff_amount / amount, 1)), count(*) FROM $advances
             WHERE lost AND amount > 0 AND opened_date {} DATE '2021-08-01'"""
    (training_mean, _), (_, holdout_count) = (
        collect_rows(run_sql(sql.format(operator), sample_dir))[0]
        for operator in ("<", ">=")
    )
    scored_pdf = queries.loss_severity_model(spark, sample_dir).toPandas()
    error = np.linalg.norm(scored_pdf.loss_share - scored_pdf.predicted_share)
    assert len(scored_pdf) == holdout_count and error < 0.9 * np.linalg.norm(
        scored_pdf.loss_share - training_mean
    )


def test_severity_stays_in_unit_interval_with_little_or_no_training_data(spark):
    rows = [advance(amount=100, lost=300), advance(amount=110, lost=11)]
    losses_df = compute_loss_shares(frame(spark, DISBURSEMENTS, rows))
    outliers_df = frame(
        spark, DISBURSEMENTS, [advance("new", amount=1), advance(amount=10**9)]
    )
    for training_df, expected in (
        (losses_df, [0, 1]),
        (losses_df.where("amount = 110"), [0.1, 0.1]),
    ):
        predicted = (
            SeverityModel.train(training_df)
            .predict(outliers_df)
            .toPandas()
            .predicted_share
        )
        assert sorted(predicted) == pytest.approx(expected)
    assert (
        SeverityModel.train(losses_df.limit(0))
        .predict(outliers_df)
        .first()
        .predicted_share
        == 1
    )


def test_expected_losses_approximate_actual_losses_for_mature_months(spark, sample_dir):
    sql = """SELECT group_key, opened_month, count(*), $total(amount), $total(writeoff_amount)
             FROM $advances WHERE amount > 0 AND opened_date >= DATE '2021-08-01' GROUP BY ALL"""
    result = queries.expected_loss_provisions(spark, sample_dir).toArrow()
    assert collect_unordered_rows(result.select(range(5))) == collect_unordered_rows(
        run_sql(sql, sample_dir)
    )
    rows = collect_rows(result)
    assert all(0 <= provision <= expected_loss for *_, expected_loss, provision in rows)
    mature_rows = [row for row in rows if row[1] < date(2021, 12, 1)]
    actual_loss, expected_loss, total_provision = (
        float(sum(row[column] for row in mature_rows)) for column in (4, 5, 6)
    )
    assert (
        expected_loss == pytest.approx(actual_loss, rel=0.25)
        and total_provision < 0.1 * expected_loss
    )


def test_provision_equals_remaining_expected_loss(spark):
    losses = [advance(written_off=day, lost=5) for day in ("8/3/2021", "1/5/2021")]
    timing = LossTiming.train(frame(spark, DISBURSEMENTS, [*losses, advance(lost=5)]))
    risk_stub = SimpleNamespace(score=lambda df: df.withColumn("risk", lit(0.2)))
    severity_stub = SimpleNamespace(
        predict=lambda df: df.withColumn("predicted_share", lit(0.5))
    )
    rows = [
        advance("NEW", opened="31/3/2022"),
        advance("HALFWAY", opened="1/3/2022"),
        advance("MATURE", opened="1/9/2021"),
        advance("WRITTEN OFF", opened="30/3/2022", written_off="31/3/2022", lost=7),
        advance("LOST LATER", opened="30/3/2022", written_off="1/4/2022", lost=7),
        advance("OPENED LATER", opened="1/4/2022"),
    ]
    disbursements_df = frame(spark, DISBURSEMENTS, rows)
    result = compute_loss_provisions(
        disbursements_df, risk_stub, severity_stub, timing, as_of=date(2022, 3, 31)
    )
    assert set(
        collect_rows(result.select("group_key", "expected_loss", "provision"))
    ) == {
        ("NEW", 10, 10),
        ("HALFWAY", 10, 5),
        ("MATURE", 10, 0),
        ("WRITTEN OFF", 10, 0),
        ("LOST LATER", 10, 10),
    }


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_segmentation_converges_to_compact_clusters(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = """SELECT person_id, count(*), avg(amount), avg(lost::INT) FROM $advances
             WHERE amount > 0 GROUP BY ALL ORDER BY person_id"""
    borrowers_pdf = (
        queries.borrower_segments(spark, data_dir).orderBy("person_id").toPandas()
    )
    assert np.allclose(
        borrowers_pdf.drop(columns="segment"), run_sql(sql, data_dir).to_pandas()
    )
    features = np.c_[
        np.log(borrowers_pdf[["disbursements", "mean_amount"]]),
        borrowers_pdf.writeoff_rate,
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(borrowers_pdf.segment) == set(range(5))
    centroids = np.array(
        [
            features[borrowers_pdf.segment == segment].mean(axis=0)
            for segment in range(5)
        ]
    )
    nearest_centroid = np.linalg.norm(features[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert (nearest_centroid == borrowers_pdf.segment).mean() > 0.97
    assert ((features - centroids[borrowers_pdf.segment]) ** 2).sum() < 0.4 * (
        features**2
    ).sum()


@pytest.mark.parametrize("kinds", [1, 2])
def test_identical_borrowers_share_a_segment(spark, kinds):
    rows = [advance(person=n, amount=100 + 900 * (n % kinds)) for n in range(20)]
    segmented_df = segment_borrowers(frame(spark, DISBURSEMENTS, rows))
    assert set(collect_rows(segmented_df.select("mean_amount", "segment"))) == {
        (100 + 900 * segment, segment) for segment in range(kinds)
    }


def test_forecast_beats_prior_year_average_without_leakage(spark, sample_dir):
    sql = """SELECT group_key, count(*) FILTER (year(opened_date) = 2021) / 12 AS average,
                    histogram(opened_month) FROM $advances GROUP BY ALL HAVING average > 0"""
    history = {key: stats for key, *stats in collect_rows(run_sql(sql, sample_dir))}
    result = sorted(collect_rows(queries.company_volume_forecast(spark, sample_dir)))
    assert [row[:3] for row in result] == [
        (key, month, dict(history[key][1]).get(month, 0))
        for key in sorted(history)
        for month in (date(2022, 1, 1), date(2022, 2, 1), date(2022, 3, 1))
    ]
    error = sum(abs(actual - forecast) for *_, actual, forecast in result)
    assert error < 0.9 * sum(
        abs(actual - history[key][0]) for key, _, actual, _ in result
    )

    disbursements_df = DataFolder(spark, sample_dir).disbursements
    training_df = disbursements_df.where(
        parse_date("opened_text") < queries.FORECAST_START
    )
    training_only_result = sorted(
        collect_rows(forecast_company_volumes(training_df, queries.FORECAST_START))
    )
    assert [row[3] for row in training_only_result] == [row[3] for row in result]


def test_forecast_uses_recent_volume_when_history_is_short(spark):
    rows = [
        advance(opened=f"{day}/{month}/2021")
        for month in (10, 11, 12)
        for day in range(1, 7)
    ]
    result = forecast_company_volumes(
        frame(spark, DISBURSEMENTS, rows), date(2022, 1, 1), months=2
    )
    assert [row.forecast for row in result.collect()] == pytest.approx([6, 6])


def test_injected_anomalies_rank_highest_with_expected_reasons(spark):
    rng = random.Random(2)
    start_monday = date(2021, 1, 4)

    def make_row(person_id, week, weekday=None, factor=1):
        day = start_monday + timedelta(
            week * 7 + (rng.randrange(5) if weekday is None else weekday)
        )
        amount = (400 + 30 * person_id) * rng.uniform(0.8, 1.25) * factor
        return advance(f"G{person_id % 3}", person_id, f"{day:%d/%m/%Y}", amount)

    rows = [
        make_row(person_id, week)
        for person_id in range(150)
        for week in range(person_id % 3, 45, 3)
    ]
    rows += [
        make_row(1, 20, factor=100),
        make_row(2, 500),
        *[make_row(3, 20, weekday=2)] * 9,
    ]
    rows += [advance("G1", 4, "undated", 520), make_row(5, 20, weekday=6)]
    rows += [make_row(999, week) for week in range(0, 45, 9)]
    scored_pdf = score_disbursements(frame(spark, DISBURSEMENTS, rows)).toPandas()
    top_anomalies = scored_pdf.nlargest(17, "score")
    assert set(zip(top_anomalies.person_id, top_anomalies.reason)) == {
        (1, "person_amount"),
        (2, "isolation"),
        (3, "burst"),
        (5, "calendar"),
        (999, "company_amount"),
    }
    assert scored_pdf[
        scored_pdf.opened_date.isna()
    ].score.item() < scored_pdf.score.quantile(0.99)


def test_every_edge_case_row_gets_a_finite_anomaly_score(
    spark, awkward_dir, as_if_large
):
    scored = queries.unusual_disbursements(spark, awkward_dir).toArrow()
    sql = "SELECT group_code, person_id, opened_date, amount FROM $advances"
    expected = run_sql(sql, awkward_dir)
    assert collect_unordered_rows(
        scored.select(expected.schema.names)
    ) == collect_unordered_rows(expected)
    assert np.isfinite(scored["score"].to_numpy()).all()
