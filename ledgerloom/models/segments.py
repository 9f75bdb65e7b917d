"""Segment addresses by the count and value of payments sent and received."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, log1p

from ledgerloom.analytics.addresses import explode_by_direction, directional_aggregates
from ledgerloom.functions.amounts import log_coins
from ledgerloom.models.store import write_report
from ledgerloom.storage.scratch import Scratch

NUM_SEGMENTS = 8
MAX_ITERATIONS = 50
# K-means has converged when no centroid moves further than this distance in feature space.
TOLERANCE = 0.02
SEED = 17


def segment_addresses(
    payments: DataFrame, model_dir: str, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Return each address with four log-scaled features and its k-means ``segment``.

    The centroids are saved to ``model_dir``, which must be a new directory.
    """
    spark = payments.sparkSession
    features = {
        "log_sent_count": log1p("sent_count"),
        "log_received_count": log1p("received_count"),
        "log_sent_value": log_coins("sent_value"),
        "log_received_value": log_coins("received_value"),
    }
    totals = (
        explode_by_direction(payments).groupBy("address").agg(*directional_aggregates())
    )
    with Scratch(spark) as scratch:
        features_df, metrics = scratch.store_observing(
            totals.withColumns(features).select("address", *features),
            addresses=count("*"),
        )
        scratch.keep(features_df)
    report = {
        "features": list(features),
        "addresses": metrics["addresses"],
        "centres": [],
    }
    segmented = features_df.withColumn("segment", lit(0))
    if metrics["addresses"]:
        vectors = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(features_df)
        # Unlike the block solver, the row solver handles fewer distinct points than clusters.
        estimator = KMeans(
            k=num_segments,
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
            seed=SEED,
            solver="row",
        )
        model = estimator.fit(vectors).setPredictionCol("segment")
        report["centres"] = [centroid.tolist() for centroid in model.clusterCenters()]
        report["squared_distances"] = model.summary.trainingCost
        segmented = model.transform(vectors).drop("features")
    write_report(spark, model_dir, report)
    return segmented
