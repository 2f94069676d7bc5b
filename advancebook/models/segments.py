"""Borrower segmentation using k-means clustering."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count_if, get, lit, log, stddev_pop

from advancebook.functions.credit import has_writeoff
from advancebook.sources.scratch import materialize

# A standard deviation below this is floating-point noise in a constant feature.
MIN_STDDEV = 1e-9
# K-means converges once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.01
MAX_ITERATIONS = 100
# Maximum number of initializations to try when a fit leaves a cluster empty.
MAX_STARTS = 5


def segment_borrowers(
    disbursements: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return borrowing metrics and a ``segment`` for each person with a positive amount.

    The features are log disbursement count, log mean amount and write-off rate, each standardized.
    Segments are numbered in ascending order of borrowing frequency.
    """
    count = F.count("*")
    borrowers = materialize(
        disbursements.filter(col("amount") > 0)
        .groupBy("person_id")
        .agg(
            count.alias("disbursements"),
            (F.sum("amount").cast("double") / count).alias("mean_amount"),
            (count_if(has_writeoff()) / count).alias("writeoff_rate"),
        )
    )
    features = [log("disbursements"), log("mean_amount"), col("writeoff_rate")]
    scaled_features = _standardize_features(borrowers, features)
    if not scaled_features:
        return borrowers.withColumn("segment", lit(0))
    featurized = borrowers.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = _fit_kmeans(featurized, num_segments, seed)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment = get(segment_ids, "prediction").alias("segment")
    return model.transform(featurized).select(*borrowers.columns, segment)


def _standardize_features(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale features to mean 0 and variance 1, dropping constant ones."""
    moments = df.agg(
        *(array(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    return [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, moments)
        if stddev is not None and stddev > MIN_STDDEV
    ]


def _fit_kmeans(df: DataFrame, num_segments: int, seed: int) -> KMeansModel:
    for attempt in range(MAX_STARTS):
        kmeans = KMeans(
            k=num_segments, seed=seed + attempt, tol=TOLERANCE, maxIter=MAX_ITERATIONS
        )
        model = kmeans.fit(df)
        num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        if num_nonempty == num_segments or model.summary.trainingCost < MIN_STDDEV:
            break
    return model
