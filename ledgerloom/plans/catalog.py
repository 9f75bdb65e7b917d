"""Catalog of the nine stored results, with the job, inputs and schema of each."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerloom.plans import reports

MONTHLY_ACTIVITY_JOB = "monthly_activity_job"
TOP_CONTRACTS_JOB = "top_contracts_job"
TOP_MINERS_JOB = "top_miners_job"
GAS_JOB = "gas_job"
SCAM_JOB = "scam_job"
JOBS = (MONTHLY_ACTIVITY_JOB, TOP_CONTRACTS_JOB, TOP_MINERS_JOB, GAS_JOB, SCAM_JOB)


@dataclass(frozen=True)
class Result:
    """Specification of a stored result.

    ``report`` takes the transaction measures named in ``measures``, if any, followed by the lines
    of ``other_export``, if any. ``figure`` is the column summed in the run manifest.
    """

    name: str
    job: str
    schema: str
    figure: str
    report: Callable[..., DataFrame]
    measures: tuple[str, ...] = ()
    other_export: str | None = None

    @property
    def exports(self) -> list[str]:
        """The source exports this result depends on."""
        exports = ["transactions"] if self.measures else []
        return [*exports, self.other_export] if self.other_export else exports


# Downstream consumers depend on these result names.
_RESULTS = (
    Result(
        name="numtransactions",
        job=MONTHLY_ACTIVITY_JOB,
        schema="month string, txn_count bigint",
        figure="txn_count",
        report=reports.txn_count_by_month,
        measures=reports.VALUE_BY_MONTH,
    ),
    Result(
        name="averagetransactions",
        job=MONTHLY_ACTIVITY_JOB,
        schema="month string, avg_value double",
        figure="avg_value",
        report=reports.avg_value_by_month,
        measures=reports.VALUE_BY_MONTH,
    ),
    Result(
        name="top10contracts",
        job=TOP_CONTRACTS_JOB,
        schema="rank int, address string, total_value double",
        figure="total_value",
        report=reports.top_contracts_by_value,
        measures=reports.VALUE_BY_ADDRESS,
        other_export="contracts",
    ),
    Result(
        name="activeminers",
        job=TOP_MINERS_JOB,
        schema="rank int, miner string, total_weight double",
        figure="total_weight",
        report=reports.top_miners,
        other_export="blocks",
    ),
    Result(
        name="gasprice",
        job=GAS_JOB,
        schema="month string, average double",
        figure="average",
        report=reports.avg_gas_price_by_month,
        measures=reports.GAS_BY_MONTH,
    ),
    Result(
        name="gasused",
        job=GAS_JOB,
        schema="month string, average double",
        figure="average",
        report=reports.avg_gas_by_month_for_contracts,
        measures=reports.GAS_BY_ADDRESS_AND_MONTH,
        other_export="contracts",
    ),
    Result(
        name="top10gasused",
        job=GAS_JOB,
        schema="address string, value double, gas double, month string",
        figure="value",
        report=reports.top_contracts_single_txn,
        measures=reports.EARLIEST_BY_ADDRESS,
        other_export="contracts",
    ),
    Result(
        name="scamvalues",
        job=SCAM_JOB,
        schema="scam_id string, category string, total_value decimal(38,0)",
        figure="total_value",
        report=reports.top_scams_by_value,
        measures=reports.VALUE_BY_ADDRESS_AND_MONTH,
        other_export="scams",
    ),
    Result(
        name="scamsovertime",
        job=SCAM_JOB,
        schema="month string, category string, total_value decimal(38,0)",
        figure="total_value",
        report=reports.scam_value_by_month,
        measures=reports.VALUE_BY_ADDRESS_AND_MONTH,
        other_export="scams",
    ),
)
RESULTS = {result.name: result for result in _RESULTS}
