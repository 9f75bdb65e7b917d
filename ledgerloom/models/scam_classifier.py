"""Score recipient addresses by their behavioural similarity to reported scams.

Scores are out-of-fold predictions: each address is scored by a random forest trained on the other
folds. Its own label cannot leak into its score, so a high-scoring unlisted address is a real lead.
"""

from functools import partial, reduce
from typing import Any

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    length,
    lit,
    log,
    log1p,
    pmod,
    stddev,
    when,
    xxhash64,
)

from ledgerloom.analytics.addresses import (
    explode_by_direction,
    when_received,
    when_sent,
)
from ledgerloom.analytics.scams import get_listed_addresses
from ledgerloom.functions.amounts import log_coins, safe_divide
from ledgerloom.models.store import write_report
from ledgerloom.operators.skew import with_membership
from ledgerloom.session import run_concurrently
from ledgerloom.storage.scratch import Scratch

NUM_FOLDS = 3
NUM_TREES = 20
TREE_DEPTH = 6
SEED = 17

# Fallback score when a class is missing from the training set and no model can be fitted.
NEUTRAL_SCORE = 0.5
# Fill value for undefined features, such as outgoing statistics for an address that never sends.
NOT_APPLICABLE = -1.0
# Number of score bins used to compute the area under the ROC curve.
SCORE_STEPS = 10_000


def build_behaviour_features(payments: DataFrame) -> DataFrame:
    """Build incoming and outgoing payment features, one row per recipient ``address``."""
    value = col("value").cast("double")
    timestamp = col("block_timestamp")
    first_paid = F.min(when_received(timestamp))
    last_paid = F.max(when_received(timestamp))
    features = {
        "received_count": count_if(~col("outgoing")),
        "sent_count": count_if("outgoing"),
        "counterparties_per_payment": count_distinct("other") / count("*"),
        "income": log_coins(F.sum(when_received(value))),
        "forwarded_share": safe_divide(
            F.sum(when_sent(value)), F.sum(when_received(value))
        ),
        "typical_payment": avg(when_received(log(value))),
        "smallest_payment": F.min(when_received(log(value))),
        "payment_spread": stddev(when_received(log(value))),
        "call_share": avg(when_received((length("input") > len("0x")).cast("int"))),
        "payer_experience": avg(when_received(log1p("nonce"))),
        "own_experience": F.max(when_sent(log1p("nonce"))),
        "seconds_paid": last_paid - first_paid,
        "seconds_until_sending": F.min(when_sent(timestamp)) - last_paid,
    }
    return (
        explode_by_direction(payments)
        .groupBy("address")
        .agg(
            *(feature.cast("double").alias(name) for name, feature in features.items())
        )
        .where(col("received_count") > 0)
        .fillna(NOT_APPLICABLE)
    )


def assign_fold(address: Column | str) -> Column:
    """Assign an address to a fold by hash, so the assignment is stable across runs."""
    return pmod(xxhash64(address), NUM_FOLDS)


def score_addresses(
    payments: DataFrame, listings: DataFrame, model_dir: str
) -> DataFrame:
    """Return each recipient ``address`` with ``is_listed`` and a ``score`` from 0 to 1.

    The models and their held-out metrics are saved to ``model_dir``, which must be a new directory.
    """
    spark = payments.sparkSession
    features = build_behaviour_features(payments)
    feature_cols = features.drop("address").columns
    labelled = with_membership(
        features, "address", get_listed_addresses(listings), "is_listed"
    )
    with Scratch(spark) as scratch:
        dataset = scratch.store(labelled.withColumn("fold", assign_fold("address")))
        sizes = {
            (row.fold, row.is_listed): row["count"]
            for row in dataset.groupBy("fold", "is_listed").count().collect()
        }
        examples = VectorAssembler(
            inputCols=feature_cols, outputCol="features"
        ).transform(dataset)
        fold_scores = run_concurrently(
            spark,
            [
                partial(_score_fold, examples, sizes, fold, model_dir)
                for fold in range(NUM_FOLDS)
            ],
        )
        scores = scratch.keep(scratch.store(reduce(DataFrame.union, fold_scores)))
    write_report(
        spark,
        model_dir,
        {"features": feature_cols, "folds": NUM_FOLDS, **_evaluate_scores(scores)},
    )
    return scores


def _score_fold(
    examples: DataFrame, sizes: dict[tuple[int, bool], int], fold: int, model_dir: str
) -> DataFrame:
    held_out = examples.where(col("fold") == fold)
    num_listed, num_unlisted = (
        sum(sizes.get((other, label), 0) for other in range(NUM_FOLDS) if other != fold)
        for label in (True, False)
    )
    if not num_listed or not num_unlisted:
        return held_out.select(
            "address", "is_listed", lit(NEUTRAL_SCORE).alias("score")
        )

    # Balance the class weights, which also makes scores comparable across folds.
    training = examples.where(col("fold") != fold).select(
        "features",
        col("is_listed").cast("double").alias("label"),
        when(col("is_listed"), num_unlisted / num_listed)
        .otherwise(1.0)
        .alias("weight"),
    )
    model_path = f"{model_dir}/fold={fold}"
    estimator = RandomForestClassifier(
        numTrees=NUM_TREES, maxDepth=TREE_DEPTH, weightCol="weight", seed=SEED
    )
    estimator.fit(training).save(model_path)
    # Reload the model for scoring. The fitted instance references the session through its training
    # summary, and cannot be serialized to executors once that session has observed any metric.
    model = RandomForestClassificationModel.load(model_path)
    score = vector_to_array(col("probability"))[1]
    return model.transform(held_out).select(
        "address", "is_listed", score.alias("score")
    )


def _evaluate_scores(scores: DataFrame) -> dict[str, Any]:
    """Compute the class counts and the ROC AUC of the binned scores."""
    listed = col("listed")
    unlisted = col("unlisted")
    score_bins = scores.groupBy(floor(col("score") * SCORE_STEPS).alias("step")).agg(
        count_if("is_listed").alias("listed"),
        count_if(~col("is_listed")).alias("unlisted"),
    )
    unlisted_below = F.sum(unlisted).over(Window.orderBy("step")) - unlisted / 2
    metrics = score_bins.withColumn("wins", listed * unlisted_below).agg(
        F.sum(listed).alias("listed"),
        F.sum(unlisted).alias("unlisted"),
        safe_divide(safe_divide(F.sum("wins"), F.sum(listed)), F.sum(unlisted)).alias(
            "held_out_auc"
        ),
    )
    return metrics.first().asDict()
