"""Compute multiple results from a single scan of each export."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ledgerloom.operators.broadcast import try_broadcast
from ledgerloom.plans import measures
from ledgerloom.plans.catalog import Result
from ledgerloom.session import run_concurrently
from ledgerloom.storage.scratch import Scratch

_READERS = {
    "transactions": measures.line_measures,
    "blocks": lambda lines: lines,
    "contracts": measures.contract_listings,
    "scams": measures.scam_listings,
}


def compute_results(
    results: Sequence[Result], lines: Mapping[str, DataFrame], scratch: Scratch
) -> dict[str, DataFrame]:
    """Compute ``results`` from each export's ``lines`` and return the DataFrames keyed by name.

    If several results read the transactions, their shared inputs are materialized in ``scratch``.
    """
    exports = {export for result in results for export in result.exports}
    inputs = {export: _READERS[export](lines[export]) for export in exports}
    required_measures = [result.measures for result in results if result.measures]
    if len(required_measures) > 1:
        inputs |= _materialize_shared_inputs(
            inputs, set().union(*required_measures), scratch
        )
    return {
        result.name: result.report(*(inputs[export] for export in result.exports)).toDF(
            *StructType.fromDDL(result.schema).names
        )
        for result in results
    }


def _materialize_shared_inputs(
    inputs: Mapping[str, DataFrame], columns: set[str], scratch: Scratch
) -> dict[str, DataFrame]:
    """Materialize the lookup tables and the pre-aggregated transactions.

    Recipients missing from the lookup tables collapse into one null key. Small lookups are
    broadcast, so this happens before the shuffle. Large lookups are joined after an initial
    aggregation, which reduces a hot address to one row per month.
    """
    transactions = inputs["transactions"]
    lookup_names = [name for name in ("contracts", "scams") if name in inputs]
    store_actions = [partial(scratch.store, inputs[name]) for name in lookup_names]
    lookups = dict(
        zip(lookup_names, run_concurrently(transactions.sparkSession, store_actions))
    )
    if lookups:
        address_dfs = (df.select("to_address") for df in lookups.values())
        addresses = reduce(DataFrame.union, address_dfs).distinct()
        if (broadcast_addresses := try_broadcast(addresses)) is not None:
            transactions = measures.mask_other_recipients(
                transactions, broadcast_addresses
            )
        else:
            transactions = measures.mask_other_recipients(
                measures.roll_up(transactions, columns), addresses
            )
    return lookups | {
        "transactions": scratch.store(measures.roll_up(transactions, columns))
    }
