"""Query entry points that fit the models on a landing archive.

Fitted models are saved to scratch storage. Call the sibling modules directly to choose the path.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.models import anomalies, gas_models, owners, scam_classifier, segments
from ledgerloom.sources.archive import CONTRACT_LINES, Archive
from ledgerloom.sources.contracts import latest_deployments
from ledgerloom.storage.scratch import create_scratch_folder


def scam_address_classifier(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Score each recipient address by its behavioural similarity to reported scams."""
    archive = Archive(spark, archive_dir)
    model_dir = create_scratch_folder(spark, "model")
    return scam_classifier.score_addresses(
        archive.payments(), archive.listings(), model_dir
    )


def address_segments(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Cluster addresses into eight segments by count and value of payments sent and received."""
    payments = Archive(spark, archive_dir).payments(through="value")
    return segments.segment_addresses(payments, create_scratch_folder(spark, "model"))


def block_gas_price_forecast(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Forecast the mean gas price for each of the latest 20% of blocks from preceding blocks."""
    transactions = Archive(spark, archive_dir).transactions()
    return gas_models.forecast_block_prices(
        transactions, create_scratch_folder(spark, "model")
    )


def contract_gas_model(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Model gas as a function of call size for each contract."""
    archive = Archive(spark, archive_dir)
    return gas_models.fit_gas_per_contract(archive.transactions(), archive.contracts())


def transaction_anomaly_scores(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Score each transaction's deviation from its sender's typical amounts, prices and timing."""
    return anomalies.anomaly_scores(Archive(spark, archive_dir).current_transactions())


def address_owner_clusters(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Cluster addresses by likely owner, and rank services, scams and users by owner."""
    archive = Archive(spark, archive_dir)
    deployments = latest_deployments(archive.lines(CONTRACT_LINES))
    return owners.owner_clusters(
        archive.current_transactions(), deployments, archive.listings()
    )
