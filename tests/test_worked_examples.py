"""Test queries against hand-computed results on synthetic data, covering ties, limits and nulls."""

from dataclasses import dataclass, field

import pytest

from ledgerloom.registry import QUERIES
from tests.builders import (
    address,
    block,
    contract,
    day,
    payment,
    scam,
    to_epoch_seconds,
    transaction,
    write_archive,
)
from tests.comparing import assert_same_rows
from tests.parallel import run_cases_in_parallel

JANUARY = day(0)
FEBRUARY = day(31)
MARCH = day(59)
APRIL = day(90)
A, B, C, D, E = map(address, range(1, 6))


@dataclass
class Example:
    """Input lines for a query and its expected rows after applying the ``shown`` SQL filter."""

    rows: list[tuple]
    transactions: list = field(default_factory=list)
    blocks: list = field(default_factory=list)
    contracts: list = field(default_factory=list)
    listings: list = field(default_factory=list)
    shown: str = "true"


def make_timestamp_field(day_number: int, offset: int = 0) -> dict[str, int]:
    return {"block_timestamp": to_epoch_seconds(day_number, offset)}


def make_block_chain(*block_specs: tuple[str, int, str]) -> list[str]:
    return [
        block(
            block_hash=block_hash,
            block_number=number,
            parent_hash=parent_hash,
            miner="m",
        )
        for block_hash, number, parent_hash in block_specs
    ]


# Contracts 11 to 21 tie in January, so contract 21 falls just outside the top 10.
CONTRACT_IDS = range(11, 22)
CONTRACT_LINES = [contract(address(n)) for n in (*CONTRACT_IDS, 11)]
DUPLICATE_PAYMENT = payment(1, 2, 3, hash="repeated", gas=10, gas_price=2)
BAD_VALUE = transaction(value="nan")
BAD_GAS = transaction(gas="")
BAD_WEIGHT = block(weight="7d")
VALIDATION_INPUTS = {
    "transactions": [transaction(value="1e3"), BAD_VALUE, BAD_VALUE, BAD_GAS, None],
    "blocks": [block(weight="1.5"), BAD_WEIGHT, "", "a,,"],
}

EXAMPLES = {
    "field_profile": Example(
        transactions=[
            *(transaction(value=v) for v in ("12", "12", "", " ", "-1", "１２é")),
            None,
            "a,b",
        ],
        shown="field_no = 7",
        rows=[("transactions", 7, 6, 1, 2, 3, 10)],
    ),
    "delivery_lateness": Example(
        transactions=[(n, transaction()) for n in [1] * 98 + [2, 40]],
        blocks=[
            (29, block(**make_timestamp_field(31))),
            (32, block(**make_timestamp_field(31))),
            (99, block(weight="damaged")),
        ],
        rows=[
            ("transactions", JANUARY, 100, 2, 2, 40, day(40)),
            ("blocks", FEBRUARY, 2, 0, 1, 1, day(32)),
        ],
    ),
    "repeat_inflation_by_month": Example(
        transactions=[
            *((n, transaction(hash="moved", value=5)) for n in (1, 2)),
            (40, transaction(hash="moved", value=6, **make_timestamp_field(31))),
            *(
                (40, transaction(hash="tied", value=value, **make_timestamp_field(31)))
                for value in (10, 9)
            ),
        ],
        rows=[(JANUARY, 2, 10, 1, 1, 0, 0), (FEBRUARY, 3, 25, 0, 1, 2, 15)],
    ),
    "block_reconciliation": Example(
        transactions=[
            transaction(hash="a", block_hash=block_hash)
            for block_hash in ("few", "few", "many", "fixed", "")
        ],
        blocks=[
            block(block_hash="few", transaction_count=2),
            *(
                block(block_hash=block_hash)
                for block_hash in ("many", "fixed", "empty")
            ),
            (2, block(block_hash="fixed", transaction_count=1)),
        ],
        rows=[
            ("few", 2, 1, "too_few"),
            ("many", 0, 1, "too_many"),
            ("", None, 1, "no_block"),
        ],
    ),
    "rejected_lines": Example(
        **VALIDATION_INPUTS,
        rows=[
            *[("value", 1, BAD_VALUE, 15, "bad_number")] * 2,
            ("value", 1, None, 0, "null_line"),
            ("gas", 1, BAD_GAS, 15, "bad_number"),
            ("gas", 1, None, 0, "null_line"),
            ("weight", 1, BAD_WEIGHT, 19, "bad_number"),
            ("weight", 1, "", 1, "field_count"),
            ("weight", 1, "a,,", 3, "field_count"),
        ],
    ),
    "line_check_summary": Example(
        **VALIDATION_INPUTS,
        rows=[
            ("value", 5, 2, 1, 0, 2),
            ("gas", 5, 3, 1, 0, 1),
            ("weight", 4, 1, 0, 2, 1),
        ],
    ),
    "top_contracts_gas_totals": Example(
        transactions=[
            *(payment(1, n, 10**25, gas=10, gas_price=2) for n in CONTRACT_IDS),
            *[payment(1, 11, 0, gas=10**14, gas_price=10**14)] * 2,
            payment(1, 2, 10**26),
        ],
        contracts=CONTRACT_LINES,
        rows=[
            (
                1,
                address(11),
                3,
                10**25,
                2 * 10**14 + 10,
                (2 * 10**14 + 10) / 3,
                2 * 10**28 + 20,
            ),
            *((n - 10, address(n), 1, 10**25, 10, 10.0, 20) for n in range(12, 21)),
        ],
    ),
    "top_contracts_gas_by_month": Example(
        transactions=[
            *(payment(1, n, 5, gas=120 if n == 21 else 10) for n in CONTRACT_IDS),
            payment(1, 11, 0, gas=0, **make_timestamp_field(31)),
            payment(1, 2, gas=999),
        ],
        contracts=CONTRACT_LINES,
        rows=[
            *((address(n), JANUARY, 1, 10.0, 20.0, 0.5) for n in range(11, 21)),
            (address(11), FEBRUARY, 1, 0.0, 0.0, None),
        ],
    ),
    "monthly_top_contracts": Example(
        transactions=[
            *(payment(1, n, 5, **make_timestamp_field(31, -1)) for n in CONTRACT_IDS),
            *[payment(1, 21, 3, **make_timestamp_field(31))] * 2,
            payment(1, 12, 2, **make_timestamp_field(31)),
            payment(1, 21, 0, **make_timestamp_field(90)),
        ],
        contracts=CONTRACT_LINES,
        rows=[
            *((JANUARY, n - 10, address(n), 5, 1 / 11, None) for n in range(11, 21)),
            (FEBRUARY, 1, address(21), 6, 0.75, 11),
            (FEBRUARY, 2, address(12), 2, 0.25, 2),
            (APRIL, 1, address(21), 0, None, None),
        ],
    ),
    "contract_value_ranking": Example(
        transactions=[
            DUPLICATE_PAYMENT,
            DUPLICATE_PAYMENT,
            payment(1, 3, 6, **make_timestamp_field(4)),
            payment(9, 3, 0),
            payment(1, 4, 12),
        ],
        contracts=list(map(contract, (B, B, C, D, A))),
        rows=[
            (D, 1, 1, 1, 12, day(0), 0.5),
            (B, 2, 2, 1, 6, day(0), 0.75),
            (C, 3, 2, 2, 6, day(4), 1.0),
            (A, 4, 0, 0, 0, None, 1.0),
        ],
    ),
    "contract_method_gas": Example(
        transactions=[
            transaction(input="0xabcdef01", gas=1),
            transaction(input="0xabcdef01ff", gas=4),
            transaction(input="0xABCDEF01", gas=3),
            *(
                transaction(input=calldata, gas=1)
                for calldata in ("0xabcdef0", "0xabcdef0g")
            ),
            payment(1, 3, gas=0),
        ],
        contracts=list(map(contract, (B, B, C))),
        rows=[
            (B, "0xabcdef01", 2, 5, 4, 0.5),
            (B, "0xABCDEF01", 1, 3, 3, 0.3),
            (B, "none", 2, 2, 1, 0.2),
            (C, "none", 1, 0, 0, None),
        ],
    ),
    "contract_kind_activity": Example(
        transactions=[
            DUPLICATE_PAYMENT,
            DUPLICATE_PAYMENT,
            *(payment(9, n, n, gas=1) for n in (1, 3, 4, 5, 6)),
        ],
        contracts=[
            contract(A, flags="True,True"),
            contract(B),
            contract(C, flags="False,True"),
            contract(D, flags="False,False"),
            E,
        ],
        rows=[
            (JANUARY, "token", 2, 3, 7, 21),
            (JANUARY, "collectible", 1, 1, 3, 1),
            (JANUARY, "other", 1, 1, 4, 1),
            (JANUARY, "unknown", 1, 1, 5, 1),
        ],
    ),
    "contract_code_families": Example(
        transactions=[DUPLICATE_PAYMENT, DUPLICATE_PAYMENT, payment(1, 5)],
        contracts=[
            *(contract(addr, code="0x6001") for addr in (A, B, E)),
            *(contract(addr, code="0x61") for addr in (C, D)),
            contract(C, code="0x6001"),
            *((2, contract(addr, code="0x")) for addr in (E, address(6))),
            contract(address(7), code="0x600100"),
        ],
        rows=[(A, 2, 6, 2, 6), (C, 2, 4, 0, 0)],
    ),
    "contract_gas_model": Example(
        transactions=[
            *[
                payment(1, 2, input="x" * x, gas=y)
                for x, y in [(0, 1), (0, 3), (2, 5), (2, 7)]
            ]
            * 3,
            *(payment(1, 3, input="x" * x, gas=8) for x in range(10)),
            *(payment(1, 4, input="x" * x, gas=x) for x in range(9)),
            *(payment(1, 5, gas=y) for y in range(10)),
        ],
        contracts=list(map(contract, (B, C, D, E))),
        rows=[(B, 12, 2.0, 2.0, 0.8), (C, 10, 8.0, 0.0, None)],
    ),
    "gas_price_by_block_fullness": Example(
        transactions=[
            *[transaction(block_hash="90", gas_price=10)] * 2,
            *(transaction(block_hash="150", gas_price=price) for price in (20, 60)),
            *(
                transaction(block_hash=block_hash)
                for block_hash in ("unlimited", "missing")
            ),
        ],
        blocks=[
            *(
                block(block_hash=gas_used, gas_used=gas_used)
                for gas_used in (9, 10, 90, 150)
            ),
            block(block_hash="unlimited", gas_limit=0),
        ],
        rows=[
            (JANUARY, 0, 1, 0, None),
            (JANUARY, 1, 1, 0, None),
            (JANUARY, 9, 2, 3, 30.0),
        ],
    ),
    "fee_split_by_month": Example(
        transactions=[
            *(
                transaction(block_hash="new", gas=2, gas_price=price)
                for price in (3, 7)
            ),
            *[transaction(block_hash="old", gas=2, gas_price=3)] * 2,
            transaction(block_hash="free", gas=0),
            transaction(block_hash="missing"),
        ],
        blocks=[
            block(block_hash="new", base_fee=5),
            block(block_hash="old", **make_timestamp_field(31)),
            block(block_hash="free", **make_timestamp_field(59)),
        ],
        rows=[
            (JANUARY, 2, 16, 4, 0.2),
            (FEBRUARY, 1, 0, 6, 1.0),
            (MARCH, 1, 0, 0, None),
        ],
    ),
    "transaction_mix_rollup": Example(
        transactions=[
            DUPLICATE_PAYMENT,
            DUPLICATE_PAYMENT,
            transaction(
                to_address="", value=1, gas=1, gas_price=1, **make_timestamp_field(31)
            ),
            payment(4, 3, 10, gas=0, **make_timestamp_field(31)),
        ],
        contracts=[contract(B), contract(B), ""],
        rows=[
            *(("2023-01", kind, 2, 1, 6, 40) for kind in ("contract_call", "all")),
            ("2023-02", "all", 2, 2, 11, 1),
            *(
                (period, "creation", 1, 1, 1, 1)
                for period in ("2023-02", "2023", "all")
            ),
            *((period, "plain", 1, 1, 10, 0) for period in ("2023-02", "2023", "all")),
            *((period, "contract_call", 2, 1, 6, 40) for period in ("2023", "all")),
            *((period, "all", 4, 2, 17, 41) for period in ("2023", "all")),
        ],
    ),
    "daily_activity_trend": Example(
        transactions=[
            DUPLICATE_PAYMENT,
            DUPLICATE_PAYMENT,
            payment(1, 2, 1, **make_timestamp_field(7)),
            payment(3, 2, 4, **make_timestamp_field(8, -1)),
        ],
        rows=[
            (day(0), 2, 6, 1, 2.0, 2),
            *((day(n), 0, 0, 0, 2 / (n + 1), 2) for n in range(1, 7)),
            (day(7), 2, 5, 1, 2 / 7, 4),
        ],
    ),
    "sender_cohort_retention": Example(
        transactions=[
            DUPLICATE_PAYMENT,
            DUPLICATE_PAYMENT,
            *(
                payment(sender, 9, **make_timestamp_field(n))
                for sender, n in [(2, 30), (2, 365), (3, 31)]
            ),
        ],
        rows=[
            (JANUARY, 0, 2, 2, 1.0),
            (JANUARY, 12, 1, 2, 0.5),
            (FEBRUARY, 0, 1, 1, 1.0),
        ],
    ),
    "sender_reactivations": Example(
        transactions=[
            *(payment(1, 9, 4, **make_timestamp_field(n)) for n in (0, 180, 180, 359)),
            *[payment(1, 9, 5, **make_timestamp_field(600))] * 2,
            payment(2, 9, **make_timestamp_field(400)),
        ],
        rows=[(A, day(180), 2, 8, 180), (A, day(600), 1, 5, 241)],
    ),
    "address_summary": Example(
        transactions=[
            *(
                DUPLICATE_PAYMENT,
                DUPLICATE_PAYMENT,
                payment(2, 1, 2, **make_timestamp_field(3)),
                payment(1, 3, 5, **make_timestamp_field(5)),
            ),
            *(payment(4, 4), payment(4, 1, 0), transaction(to_address="")),
        ],
        rows=[
            (A, 2, 1, 8, 2, 2, B, day(0), day(5)),
            (B, 1, 1, 2, 3, 1, A, day(0), day(3)),
            (C, 0, 1, 0, 5, 1, A, day(5), day(5)),
        ],
    ),
    "address_daily_balance": Example(
        transactions=[
            DUPLICATE_PAYMENT,
            DUPLICATE_PAYMENT,
            payment(2, 2, 7, gas=1, gas_price=1, **make_timestamp_field(2)),
            payment(2, 3, 0, gas=0, **make_timestamp_field(3)),
            transaction(
                to_address="", value=4, gas=1, gas_price=3, **make_timestamp_field(3)
            ),
        ],
        rows=[
            (A, day(0), 0, 3, 20, -23),
            (A, day(3), 0, 4, 3, -30),
            (B, day(0), 3, 0, 0, 3),
            (B, day(2), 7, 7, 1, 2),
            (B, day(3), 0, 0, 0, 2),
            (C, day(3), 0, 0, 0, 0),
        ],
    ),
    "miner_concentration": Example(
        blocks=[
            *[block(miner="b", weight=4)] * 2,
            *(block(miner="a", weight=weight) for weight in (1, 3)),
            *(
                block(miner=miner, weight=weight, **make_timestamp_field(31))
                for miner, weight in [("a", 1), ("A", 3)]
            ),
            block(weight=0, **make_timestamp_field(59)),
        ],
        rows=[(JANUARY, 3, 2, "a", 0.5, 0.5, 2), (FEBRUARY, 2, 2, "A", 0.75, 0.625, 1)],
    ),
    "miner_fee_income": Example(
        transactions=[
            DUPLICATE_PAYMENT,
            DUPLICATE_PAYMENT,
            transaction(gas=1, gas_price=5),
            transaction(block_hash="0xB"),
        ],
        blocks=[
            *(
                block(block_hash="0xb", miner=miner, **make_timestamp_field(31))
                for miner in ("a", "b")
            ),
            block(miner="b", **make_timestamp_field(31)),
            block(miner="a"),
        ],
        rows=[("b", FEBRUARY, 2, 1, 2, 25), ("a", JANUARY, 1, 1, 0, 0)],
    ),
    "miner_streaks": Example(
        blocks=[
            *(block(miner="a", block_number=n) for n in (1, 2, 2, 3, 5, 6, 6)),
            *(block(miner="b", block_number=n) for n in (3, 4, 5, 6)),
        ],
        rows=[("a", 1, 3, 3), ("b", 3, 6, 4)],
    ),
    "fork_resolution": Example(
        blocks=make_block_chain(
            *(("root", 1, ""), ("long", 2, "root"), ("short", 2, "root")),
            *(("left", 3, "long"), ("right", 3, "long"), ("right", 3, "long")),
            *(("too far", 4, "short"), ("after a hole", 6, "missing")),
        ),
        rows=[
            ("root", 1, "m", 3, False),
            ("long", 2, "m", 3, False),
            ("short", 2, "m", 2, True),
            ("left", 3, "m", 3, False),
            ("right", 3, "m", 3, False),
            ("too far", 4, "m", 4, False),
            ("after a hole", 6, "m", 6, False),
        ],
    ),
    "scam_value_missed": Example(
        transactions=[
            DUPLICATE_PAYMENT,
            DUPLICATE_PAYMENT,
            payment(1, 10, 100),
            *(
                transaction(to_address=recipient, value=v)
                for recipient, v in [
                    (address(10).upper(), 5),
                    (f" {address(10)}", 0),
                ]
            ),
        ],
        listings=[
            *[scam(B, name='"Made, Up"')] * 2,
            scam(address(10)),
            scam(C, name='"Never, Paid"'),
        ],
        rows=[(B, 2, 6), (address(10), 2, 5)],
    ),
    "scam_value_by_status": Example(
        transactions=[
            *(
                DUPLICATE_PAYMENT,
                DUPLICATE_PAYMENT,
                payment(1, 2, 10, **make_timestamp_field(5, -1)),
                payment(1, 2, 20, **make_timestamp_field(5)),
            ),
            *(
                payment(1, 2, 40, **make_timestamp_field(9)),
                payment(1, 2, 80, **make_timestamp_field(31)),
                payment(1, 2, 0),
                payment(1, 3),
            ),
        ],
        listings=[
            (5, scam(B, scam_id=1, status="Suspended")),
            (5, scam(B, scam_id=2, status="Active")),
            (10, scam(B, scam_id=1, status="")),
        ],
        rows=[
            (JANUARY, "not_yet_listed", 2, 13),
            (JANUARY, "Active", 2, 60),
            (FEBRUARY, "", 1, 80),
        ],
    ),
    "scam_cashout_destinations": Example(
        transactions=[
            DUPLICATE_PAYMENT,
            DUPLICATE_PAYMENT,
            *(
                payment(*args)
                for args in [(1, 2, 1), (3, 2, 2), (4, 2, 18), (1, 3), (4, 5)]
            ),
        ],
        listings=[
            scam(addr, scam_id=n)
            for addr, n in [(A, 1), (A, 1), (A, 2), (C, 2), (C, 3)]
        ],
        rows=[(B, 3, 6, 2, 3, 0.25)],
    ),
    "scam_repeat_victims": Example(
        transactions=[
            *(
                DUPLICATE_PAYMENT,
                DUPLICATE_PAYMENT,
                payment(1, 2, 4, **make_timestamp_field(2)),
                payment(1, 3, 5, **make_timestamp_field(9)),
            ),
            *(
                payment(4, 2),
                payment(4, 3),
                payment(5, 2),
                payment(5, 2),
                payment(5, 3, 0),
            ),
        ],
        listings=list(map(scam, (B, B, C, D))),
        rows=[(A, 2, 3, 12, day(0), day(9))],
    ),
    "scam_rings": Example(
        transactions=[payment(1, 2, 100), *[payment(3, 1, 7)] * 2, payment(9, 2, 1)],
        listings=[
            scam(addr, scam_id=n)
            for addr, n in [(A, 99), (A, 99), (A, 5), (B, 5), (B, 100), (C, 7)]
        ],
        rows=[*((n, "100", 3, 2, 8) for n in ("99", "5", "100")), ("7", "7", 1, 1, 0)],
    ),
}


@pytest.fixture(scope="module")
def comparisons(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("examples")

    def assert_query_result(query: str) -> None:
        example = EXAMPLES[query]
        archive = write_archive(
            root / query,
            transaction_lines=example.transactions,
            block_lines=example.blocks,
            contract_lines=example.contracts,
            scam_lines=example.listings,
        )
        assert_same_rows(
            QUERIES[query](spark, archive).where(example.shown), example.rows
        )

    yield from run_cases_in_parallel(request, assert_query_result)


@pytest.mark.parametrize("query", EXAMPLES)
def test_query_returns_expected_rows(comparisons, query):
    comparisons(query=query)
