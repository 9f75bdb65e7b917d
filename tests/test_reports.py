"""The rules of the nine reports, on lines that are made up for the tests, damage included."""

from itertools import pairwise

import pytest

from ledgerloom.plans import catalog, reports, shared_scan
from ledgerloom.plans.measures import contract_listings, line_measures, scam_listings
from ledgerloom.sources.archive import Archive
from ledgerloom.sources.blocks import BLOCK
from ledgerloom.sources.transactions import TRANSACTION
from ledgerloom.storage.scratch import Scratch
from tests.builders import (
    TABLES,
    block,
    contract,
    make_landed_df,
    rows_of,
    scam,
    to_epoch_seconds,
    transaction,
)


@pytest.fixture
def report(spark):
    """Runs a report on transaction lines and, if it needs them, those of one other export."""

    def run(function, transactions, *others) -> list[tuple]:
        measures = line_measures(make_landed_df(spark, transactions))
        listings = scam_listings if "scam" in function.__name__ else contract_listings
        return rows_of(
            function(
                measures, *(listings(make_landed_df(spark, lines)) for lines in others)
            )
        )

    return run


def test_repeats_count_and_failing_lines_are_dropped(report):
    repeated = transaction(value=-4, hash="", gas="unchecked")
    counted = [
        repeated,
        repeated,
        transaction(value=" 20 "),
        transaction(block_timestamp=-1),
    ]
    dropped = [
        *(
            None,
            "",
            ",".join(TRANSACTION.kinds),
            transaction() + ",",
            transaction()[:-1],
        ),
        *(
            transaction(value=text)
            for text in ("7d", "1_000", "nan", "1e18", "1.0", "１２")
        ),
        transaction(block_timestamp=to_epoch_seconds(0) * 1000),
    ]
    lines = counted + dropped
    assert report(reports.txn_count_by_month, lines) == [("01-23", 3), ("12-69", 1)]
    assert report(reports.avg_value_by_month, lines) == [("01-23", 4.0), ("12-69", 1.0)]


def test_values_are_summed_exactly_before_they_are_averaged(report):
    lines = [transaction(value=value) for value in (10**27, 3, -(10**27))]
    assert report(reports.avg_value_by_month, lines) == [("01-23", 1.0)]


def test_the_gas_reports_check_gas_and_not_value(report):
    lines = [
        transaction(value="unchecked", gas_price=10),
        transaction(gas_price=30),
        transaction(gas="damaged", gas_price=1000),
    ]
    assert report(reports.avg_gas_price_by_month, lines) == [("01-23", 20.0)]


def test_a_contract_listed_twice_weighs_double_only_in_the_gas_average(report):
    lines = [
        transaction(to_address="a", gas=10, value=2),
        transaction(to_address="b", gas=40),
    ]
    contracts = [contract("a"), contract("a"), contract("b")]
    assert report(reports.avg_gas_by_month_for_contracts, lines, contracts) == [
        ("01-23", 20.0)
    ]
    assert report(reports.top_contracts_by_value, lines, contracts) == [
        (1, "a", 2),
        (2, "b", 1),
    ]


def test_top_contracts_take_any_number_and_match_exact_text(report):
    lines = [
        transaction(to_address="a", value="1e3", block_timestamp="unchecked"),
        transaction(to_address="a", value=".5"),
        transaction(to_address="a", value="inf"),
        transaction(to_address="A", value=7),
        transaction(to_address="", value=3),
    ]
    found = report(reports.top_contracts_by_value, lines, ["a", "", None, "idle"])
    assert found == [(1, "a", 1000.5), (2, "", 3.0)]


def test_the_tenth_place_goes_by_the_exact_sum_and_then_the_smaller_address(report):
    names = list("abcdefghijkl")
    lines = [
        transaction(to_address=name, value=10**25 + (name == "l")) for name in names
    ]
    found = report(reports.top_contracts_by_value, lines, names)
    assert "".join(name for _, name, _ in found) == "labcdefghi"


# In falling order, though as doubles or with ten decimal places some would tie or be 0.
HIGH_PRECISION_NUMBERS = [
    "1.00000000004",
    "1.00000000001",
    "1." + "0" * 30 + "1",
    "1",
    "2e-25",
    "1e-25",
    "0",
]


def test_contracts_are_ranked_by_every_digit(report):
    values = dict(
        zip("zyxwvutsr", ["9" * 28 + ".99999999999", *HIGH_PRECISION_NUMBERS, "-1e-25"])
    )
    lines = [
        transaction(to_address=name, value=value) for name, value in values.items()
    ]
    expected = [
        (rank, name, float(values[name])) for rank, name in enumerate(values, 1)
    ]
    assert report(reports.top_contracts_by_value, lines, list(values)) == expected


@pytest.mark.parametrize("larger, smaller", list(pairwise(HIGH_PRECISION_NUMBERS))[::2])
def test_the_tenth_single_transaction_is_chosen_by_every_digit(report, larger, smaller):
    values = dict.fromkeys("abcdefghi", "9" * 28 + ".99999999999") | {
        "y": smaller,
        "z": larger,
    }
    lines = [
        transaction(to_address=name, value=value) for name, value in values.items()
    ]
    found = report(reports.top_contracts_single_txn, lines, list(values))
    assert [row[:2] for row in found] == [
        *((name, 1e28) for name in "abcdefghi"),
        ("z", float(larger)),
    ]


def test_fractions_of_weights_are_summed_exactly_and_carry_over(spark):
    weights = {
        "f": ["1.00000000004"],
        "e": ["1.00000000001"],
        "a": ["0.3"],
        "b": ["0.1", "0.2"],
        "g": ["1", "-0.999999999999999999"],
        "d": ["6e-21", "6e-21"],
        "c": ["1.1e-20"],
    }
    lines = [
        block(miner=miner, weight=weight)
        for miner in weights
        for weight in weights[miner]
    ]
    _, miners, totals = zip(*rows_of(reports.top_miners(make_landed_df(spark, lines))))
    assert miners == tuple(weights)
    expected = (1.00000000004, 1.00000000001, 0.3, 0.3, 1e-18, 1.2e-20, 1.1e-20)
    assert totals == pytest.approx(expected, rel=1e-15, abs=0)


def test_the_single_transaction_of_a_contract_is_its_earliest(report):
    lines = [
        transaction(to_address="a", value=900, block_timestamp=to_epoch_seconds(40)),
        transaction(
            to_address="a", value="damaged", block_timestamp=to_epoch_seconds(-40)
        ),
        transaction(to_address="a", hash="0x2", value=8),
        transaction(to_address="a", hash="0x1", nonce=9, value=7),
        transaction(to_address="a", hash="0x1", nonce=10, value="6.5", gas=30),
        transaction(to_address="a", hash="0x1", nonce=10, value="6.5", gas=3),
    ]
    assert report(reports.top_contracts_single_txn, lines, ["a"]) == [
        ("a", 6.5, 3.0, "01-23")
    ]


def test_miners_are_ranked_by_all_lines_with_a_numeric_weight(spark):
    repeated = block(miner="a", weight=2)
    lines = [
        repeated,
        repeated,
        block(miner="", weight="4.0"),
        block(miner="A", weight="1e1"),
    ]
    dropped = [
        None,
        ",".join(BLOCK.kinds),
        block(miner="a", weight="nan"),
        block() + ",",
    ]
    found = rows_of(reports.top_miners(make_landed_df(spark, lines + dropped)))
    assert found == [(1, "A", 10.0), (2, "", 4.0), (3, "a", 4.0)]


def test_a_transaction_counts_once_for_each_line_of_the_scam_list(report):
    lines = [transaction(to_address="a", value=2**63 - 1)]
    scams = [
        scam("a", scam_id=1),
        scam("a", scam_id=2),
        scam("a", scam_id=2),
        "3,cut",
        None,
    ]
    assert report(reports.top_scams_by_value, lines, scams) == [
        ("1", "Phishing", 2**63 - 1),
        ("2", "Phishing", 2**64 - 2),
    ]
    found = report(reports.scam_value_by_month, lines, scams)
    assert found == [("01-23", "Phishing", 3 * (2**63 - 1))]


def collect_shared_scan_results(
    archive: Archive, results: list[catalog.Result]
) -> dict[str, list[tuple]]:
    lines = dict(
        zip(
            ("transactions", "blocks", "contracts", "scams"), map(archive.lines, TABLES)
        )
    )
    with Scratch(archive.spark) as scratch:
        found = shared_scan.compute_results(results, lines, scratch)
        return {name: rows_of(rows) for name, rows in found.items()}


def test_results_depend_neither_on_partitions_nor_on_how_a_scan_is_shared(
    spark, archives, configure, monkeypatch
):
    archive = Archive(spark, archives["awkward"])
    results = list(catalog.RESULTS.values())
    configure({"spark.sql.shuffle.partitions": "1"})
    alone = {
        result.name: collect_shared_scan_results(archive, [result])[result.name]
        for result in results
    }
    configure(
        {
            "spark.sql.shuffle.partitions": "23",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert collect_shared_scan_results(archive, results) == alone

    monkeypatch.setattr("ledgerloom.operators.broadcast.MAX_BROADCAST_BYTES", 100)
    monkeypatch.delattr("pyspark.sql.functions.broadcast")
    assert collect_shared_scan_results(archive, results) == alone
