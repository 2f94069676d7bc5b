"""Model of the probability that a disbursement will be written off.

A logistic regression on the amount and on the track records of the company and the person. To
avoid target leakage, the regression is fitted on the latest training rows, with track records
computed from the earlier rows only. Scoring uses the track records of all training rows and never
reads the write-off fields of the rows it scores.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bool_or,
    col,
    count,
    exp,
    lit,
    log,
    log1p,
    percentile,
    struct,
    unix_date,
)

from advancebook.functions.credit import group_key, writeoff_flag
from advancebook.functions.money import coalesce_zero
from advancebook.functions.statistics import log_amount, smoothed_mean
from advancebook.operators.enrichment import filter_valid_opened_date
from advancebook.operators.joins import find_hot_keys, spread_join
from advancebook.sources.scratch import materialize

# Fraction of the training rows, earliest first, used only to build track records for the fit.
HISTORY_SHARE = 0.7

# Number of advances at which a track record has the same weight as its parent-level prior.
# Write-offs are rare, so their rate needs much more smoothing than the mean amount.
COMPANY_RATE_PRIOR_WEIGHT = 100
PERSON_RATE_PRIOR_WEIGHT = 30
COMPANY_AMOUNT_PRIOR_WEIGHT = 10
PERSON_AMOUNT_PRIOR_WEIGHT = 1

# Scoring rounds the coefficients because further digits depend on task completion order.
WEIGHT_DIGITS = 6

FEATURES = (
    "size",
    "size_above_habit",
    "company_risk",
    "person_risk",
    "is_new",
    "experience",
)

_SUM_COLUMNS = ("advances", "writeoffs", "sizes")


@dataclass(frozen=True)
class TrackRecords:
    """Advance counts, write-off counts and summed log amounts, per company and per person."""

    companies: DataFrame
    persons: DataFrame

    @classmethod
    def of(cls, examples: DataFrame) -> "TrackRecords":
        """Aggregate the training ``examples`` into track records."""

        def aggregate_by(key: str) -> DataFrame:
            aggregates = [count("*"), F.sum("label"), F.sum("size")]
            return examples.groupBy(key).agg(*aggregates).toDF(key, *_SUM_COLUMNS)

        return cls(aggregate_by("group_key"), aggregate_by("person_id"))

    def write(self, path: str) -> "TrackRecords":
        """Write the track records under ``path`` and return the materialized copy."""
        companies = materialize(self.companies, f"{path}/companies")
        return TrackRecords(companies, materialize(self.persons, f"{path}/persons"))

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "TrackRecords":
        """Read the track records that ``write`` stored under ``path``."""
        return cls(
            spark.read.parquet(f"{path}/companies"),
            spark.read.parquet(f"{path}/persons"),
        )

    def with_features(self, df: DataFrame) -> DataFrame:
        """Add the array ``features`` to rows with a ``group_key``, ``person_id`` and ``size``."""
        totals = self.companies.agg(
            *(coalesce_zero(F.sum(name)).alias(name) for name in _SUM_COLUMNS)
        ).first()
        global_rate = (totals.writeoffs + 1) / (totals.advances + 2)
        global_size = totals.sizes / max(totals.advances, 1)

        joined = df
        hot_keys = find_hot_keys(df, "group_key", "person_id")
        for records, key, name in (
            (self.companies, "group_key", "company"),
            (self.persons, "person_id", "person"),
        ):
            lookup = records.select(key, struct(*_SUM_COLUMNS).alias(name))
            joined = spread_join(joined, lookup, key, "left", hot=hot_keys)

        company = col("company")
        person = col("person")
        company_rate = smoothed_mean(
            company.writeoffs, company.advances, global_rate, COMPANY_RATE_PRIOR_WEIGHT
        )
        person_rate = smoothed_mean(
            person.writeoffs, person.advances, company_rate, PERSON_RATE_PRIOR_WEIGHT
        )
        company_size = smoothed_mean(
            company.sizes, company.advances, global_size, COMPANY_AMOUNT_PRIOR_WEIGHT
        )
        person_size = smoothed_mean(
            person.sizes, person.advances, company_size, PERSON_AMOUNT_PRIOR_WEIGHT
        )
        features = {
            "size": col("size") - global_size,
            "size_above_habit": col("size") - person_size,
            "company_risk": log(company_rate / global_rate),
            "person_risk": log(person_rate / company_rate),
            "is_new": person.isNull().cast("double"),
            "experience": log1p(coalesce_zero(person.advances)),
        }
        feature_array = array(*(features[name] for name in FEATURES))
        return joined.select(*df.columns, feature_array.alias("features"))


@dataclass(frozen=True)
class RiskModel:
    """A fitted logistic regression and the track records used to compute its features."""

    regression: LogisticRegressionModel
    records: TrackRecords

    @classmethod
    def train(
        cls,
        disbursements: DataFrame,
        cutoff_date: date,
        path: str,
        history_share: float = HISTORY_SHARE,
    ) -> "RiskModel":
        """Train on disbursements opened before ``cutoff_date`` and save to the unused ``path``.

        The earliest ``history_share`` of the rows provide the track records used to fit the
        regression on the rest.
        """
        opened_date = col("opened_date")
        examples = materialize(
            filter_valid_opened_date(disbursements)
            .filter(opened_date < cutoff_date)
            .select(
                group_key(),
                "person_id",
                unix_date(opened_date).alias("day"),
                log_amount("amount").alias("size"),
                writeoff_flag().cast("double").alias("label"),
            )
        )
        regression = _fit_logistic_regression(examples, history_share)
        records = TrackRecords.of(examples).write(f"{path}/records")
        regression.save(f"{path}/regression")
        return cls(regression, records)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RiskModel":
        """Load the model that ``train`` saved under ``path``."""
        regression = LogisticRegressionModel.load(f"{path}/regression")
        return cls(regression, TrackRecords.read(spark, f"{path}/records"))

    def score(self, disbursements: DataFrame) -> DataFrame:
        """Add ``risk`` to rows with a ``group_code``, ``person_id`` and ``amount``."""
        inputs = disbursements.withColumns(
            {"group_key": group_key(), "size": log_amount("amount")}
        )
        weights = enumerate(
            self.regression.coefficients.toArray().round(WEIGHT_DIGITS).tolist()
        )
        intercept = round(self.regression.intercept, WEIGHT_DIGITS)
        log_odds = intercept + sum(
            col("features")[index] * weight for index, weight in weights
        )
        risk = 1 / (1 + exp(-log_odds))
        return self.records.with_features(inputs).select(
            *disbursements.columns, risk.alias("risk")
        )


def _fit_logistic_regression(
    examples: DataFrame, history_share: float
) -> LogisticRegressionModel:
    """Fit on the latest examples, falling back to the base rate if there is too little data."""
    spark = examples.sparkSession
    is_history = col("day") < examples.agg(percentile("day", history_share)).first()[0]
    required_subsets = [
        is_history,
        ~is_history & (col("label") == 0),
        ~is_history & (col("label") == 1),
    ]
    if all(examples.agg(*map(bool_or, required_subsets)).first()):
        history = TrackRecords.of(examples.filter(is_history))
        featurized = history.with_features(examples.filter(~is_history))
    else:
        smoothing_labels = spark.range(2).select(col("id").cast("double"))
        zero_features = array_repeat(lit(0.0), len(FEATURES))
        featurized = (
            examples.select("label")
            .union(smoothing_labels)
            .withColumn("features", zero_features)
        )
    # Fitting evaluates its input several times, so materialize the feature joins first.
    training = materialize(featurized.select("label", "features"))
    estimator = LogisticRegression(family="binomial", regParam=1e-4, tol=1e-5)
    return estimator.fit(
        training.withColumn("features", array_to_vector(training.features))
    )
