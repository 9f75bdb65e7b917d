"""Category and status history of scam listings, as a type 2 slowly changing dimension (SCD)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lag, lead, lit, max_by, stack, struct

from ledgerloom.sources.scams import well_formed_listings
from ledgerloom.storage.table import Table

SCHEMA = (
    "scam_id string, address string, version int, category string, status string, "
    "valid_from date, valid_to date, last_seen_on date, last_line string"
)
LISTING_KEY = ("scam_id", "address")
STATE_COLUMNS = ("category", "status")


class ScamHistory:
    """One row per listing and validity period; the current version has a null ``valid_to``."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, SCHEMA)

    def merge(self, lines: DataFrame, batch_id: str) -> None:
        """Merge a delivery of scam lines, closing superseded versions and opening new ones.

        Deliveries must be merged in landing order, though two of them may share a date.
        """
        if self.table.has_batch(batch_id):
            return
        watermark = self.table.version().notes.get("merged_through", "")
        batch_start, batch_end = lines.agg(
            F.min("landed_on"), F.max("landed_on")
        ).first()
        if batch_start is not None and str(batch_start) < watermark:
            raise ValueError(
                f"batch {batch_id} starts on {batch_start}, before {watermark}"
            )
        new_observations = well_formed_listings(lines).select(
            *LISTING_KEY, *STATE_COLUMNS, "landed_on", "line"
        )
        periods = _build_validity_periods(
            _to_observations(self.table.read()).unionByName(new_observations)
        )
        self.table.replace(
            periods, batch_id, merged_through=str(batch_end or watermark)
        )

    def read(self) -> DataFrame:
        """Return the history merged so far. ``valid_to`` is exclusive."""
        return self.table.read().drop("last_seen_on", "last_line")


def _to_observations(history: DataFrame) -> DataFrame:
    """Unpivot each period into its first and last observations, which suffice to rebuild it."""
    boundaries = stack(lit(2), "valid_from", lit(""), "last_seen_on", "last_line")
    return history.select(
        *LISTING_KEY, *STATE_COLUMNS, boundaries.alias("landed_on", "line")
    )


def _build_validity_periods(observations: DataFrame) -> DataFrame:
    """Collapse observations into periods, deduplicating by listing and day before windowing."""
    day_window = Window.partitionBy(*LISTING_KEY).orderBy("landed_on")
    version_window = Window.partitionBy(*LISTING_KEY).orderBy("version")
    state = struct(*STATE_COLUMNS)
    return (
        observations.groupBy(*LISTING_KEY, "landed_on")
        .agg(F.max(struct("line", *STATE_COLUMNS)).alias("greatest"))
        .select(*LISTING_KEY, "landed_on", "greatest.*")
        .withColumn("changed", ~state.eqNullSafe(lag(state).over(day_window)))
        .withColumn("version", count_if("changed").over(day_window).cast("int"))
        .groupBy(*LISTING_KEY, "version", *STATE_COLUMNS)
        .agg(
            F.min("landed_on").alias("valid_from"),
            F.max("landed_on").alias("last_seen_on"),
            max_by("line", "landed_on").alias("last_line"),
        )
        .withColumn("valid_to", lead("valid_from").over(version_window))
    )
