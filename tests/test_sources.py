"""Tests for ingesting raw lines and parsing them into typed rows. Malformed lines are synthetic."""

import csv
import io
from collections import Counter
from itertools import product

import pytest

from ledgerloom.sources.archive import Archive, read_landed_lines
from ledgerloom.sources.blocks import BLOCK
from ledgerloom.sources.contracts import latest_deployments
from ledgerloom.sources.deliveries import Delivery, land_text, plan_deliveries
from ledgerloom.sources.scams import (
    parse_listings_validated,
    parse_listings_naive,
    well_formed_listings,
)
from ledgerloom.sources.text import read_lines, write_lines
from ledgerloom.sources.transactions import TRANSACTION, filter_payments, payments_to
from tests.builders import (
    address,
    block,
    contract,
    day,
    make_df,
    make_landed_df,
    payment,
    rows_of,
    scam,
    transaction,
    write_landed,
    write_text,
)


def test_every_line_is_parsed_or_rejected_with_reason(spark):
    expected_reasons = {
        None: "null_line",
        "": "field_count",
        transaction() + ",": "field_count",
        ",".join(TRANSACTION.kinds): "bad_nonce",
        transaction(hash=""): "bad_hash",
        transaction(value=-1): "bad_value",
        transaction(gas="1e3"): "bad_gas",
        transaction(block_timestamp=0): "bad_block_timestamp",
    }
    lines_df = make_landed_df(
        spark, [*expected_reasons, transaction(value=" +07 ", gas="-0", max_fee="soon")]
    )
    assert (
        dict(rows_of(TRANSACTION.malformed(lines_df), "line", "reason"))
        == expected_reasons
    )
    assert rows_of(TRANSACTION.parse(lines_df), "value", "gas", "max_fee") == [
        (7, 0, None)
    ]


def test_current_selects_latest_valid_version(spark):
    versions = [
        (1, transaction(hash="0xa", value=9)),
        (2, transaction(hash="0xa", value=5)),
        (2, transaction(hash="0xa", value=5)),
        (3, transaction(hash="0xa", value="damaged")),
    ]
    assert rows_of(
        TRANSACTION.current(make_landed_df(spark, versions)), "value", "line_count"
    ) == [(5, 3)]


def test_tie_break_compares_full_call_data(spark):
    call_data = "0x" + "0" * 99_000
    versions = [
        transaction(hash="0xa", input=call_data + "2", block_timestamp=10),
        transaction(hash="0xa", input=call_data + "1", block_timestamp=20),
    ]
    assert rows_of(
        TRANSACTION.current(make_landed_df(spark, versions)), "block_timestamp"
    ) == [(10,)]


@pytest.mark.parametrize("through", ["to_address", "value", "gas_price"])
def test_pruning_trailing_fields_does_not_change_selected_version(spark, through):
    # A space sorts before the comma delimiter, while a letter sorts after it.
    variants = list(product(["a", "a ", "ab", ""], ["1", "1 ", "10"], [7, 70]))
    lines = [
        transaction(
            hash=f"0x{index}", to_address=recipient, value=value, gas_price=price
        )
        for index, pair in enumerate(product(variants, repeat=2))
        for recipient, value, price in pair
    ]
    pruned_df = TRANSACTION.current(make_landed_df(spark, lines), through)
    expected_df = TRANSACTION.parse(
        make_landed_df(spark, list(map(max, lines[::2], lines[1::2])))
    )
    columns = pruned_df.drop("line_count").columns
    assert columns[-2] == through
    assert rows_of(pruned_df, *columns) == rows_of(expected_df, *columns)


def test_current_fields_uses_current_version_even_with_conflicting_ties(spark):
    lines = [
        *(
            block(block_hash="tied", seal=seal, weight=weight)
            for seal, weight in [("a", 9), ("b", 1), ("", 5)]
        ),
        *(
            (landed_day, block(block_hash="corrected", weight=weight))
            for landed_day, weight in [(1, 8), (1, 9), (2, 3), (2, 3)]
        ),
    ]
    current_df = BLOCK.current_fields(
        make_landed_df(spark, lines), "weight", "base_fee"
    )
    assert rows_of(current_df) == [("corrected", 3, None, 4), ("tied", 1, None, 3)]


def test_payments_require_positive_value_and_recipient_other_than_sender(spark):
    lines = [
        payment(1, 2, 5),
        payment(1, 2, 0),
        payment(1, 1, 6),
        transaction(to_address=""),
    ]
    assert rows_of(
        filter_payments(TRANSACTION.parse(make_landed_df(spark, lines))), "value"
    ) == [(5,)]


@pytest.mark.parametrize(
    "limit", [0, 200, 10_000], ids=["nothing", "recipients", "hashes too"]
)
def test_payments_to_recipients_are_independent_of_broadcast_limit(
    spark, monkeypatch, limit
):
    monkeypatch.setattr("ledgerloom.operators.broadcast.MAX_BROADCAST_BYTES", limit)
    lines = [
        *(
            (1, payment(1, 2, hash=txn_hash))
            for txn_hash in ("stays", "redirected", "emptied")
        ),
        (2, payment(1, 3, "damaged", hash="stays")),
        (2, payment(1, 3, hash="redirected")),
        (2, payment(1, 2, 0, hash="emptied")),
        (1, payment(1, 3, hash="corrected")),
        (2, payment(1, 2, hash="corrected")),
        (1, None),
    ]
    payments_df = payments_to(
        make_landed_df(spark, lines), make_df(spark, "address string", [(address(2),)])
    )
    assert rows_of(payments_df, "hash") == [("corrected",), ("stays",)]


def test_latest_deployment_is_complete_record_with_highest_block_number(spark):
    lines = [
        contract(address(1), deployed_in=9),
        contract(
            address(1), methods='"0x01,,0x03,0x04"', flags="False,True", deployed_in=10
        ),
        contract(address(1), flags="true,False", deployed_in=11),
        f"{address(2)},0x60",
        contract(f" {address(3)}"),
    ]
    assert rows_of(latest_deployments(make_landed_df(spark, lines))) == [
        (address(1), 3, 2, 10, False, True, 3),
        (address(2), 1, 0, None, None, None, None),
    ]


def test_quoted_comma_shifts_columns_in_naive_parser(spark):
    lines_df = make_landed_df(
        spark, [scam(address(1), name='"Buy, now"', coin="LGR", subcategory="Copy")]
    )
    assert rows_of(parse_listings_naive(lines_df), "category", "address") == [
        ("LGR", "Copy")
    ]
    assert well_formed_listings(lines_df).isEmpty()


def test_validated_parser_unquotes_csv_fields(spark):
    names = ["", "plain", "a,b", 'say "hi"', '"', '","', "钱包 🎁", 'x",' * 3_000]
    lines = []
    for name in names:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(
            [1, name, *"xxxx", address(1), "", name]
        )
        lines.append(buffer.getvalue())
    actual = rows_of(
        parse_listings_validated(make_landed_df(spark, lines)), "name", "reason"
    )
    assert actual == [(name, None) for name in sorted(names)]


def test_validated_parser_reports_rejection_reasons(spark):
    expected_reasons = {
        None: "null_line",
        scam(address(1), name='stray"quote'): "bad_fields",
        scam(address(1)) + ",": "bad_fields",
        scam("unknown"): "bad_address",
        scam(f'" {address(0xAB).upper()} "'): None,
    }
    listings_df = parse_listings_validated(
        make_landed_df(spark, list(expected_reasons))
    )
    assert dict(rows_of(listings_df, "line", "reason")) == expected_reasons


def test_text_round_trip_preserves_blank_lines_quotes_and_duplicates(spark, tmp_path):
    lines = ["", '"a,b', "same", "same", " é😀 ", "carriage\rreturn"]
    write_lines(make_landed_df(spark, [*lines, None]), f"{tmp_path}/text")
    actual = read_lines(spark, f"{tmp_path}/text", line_end="\n").collect()
    assert Counter(row.line for row in actual) == Counter(lines)


def test_land_text_is_idempotent_per_delivery(spark, tmp_path):
    (tmp_path / "monday.csv").write_bytes(b"a\r\n\r\n\xff\xfe\r\n")
    (tmp_path / "tuesday.csv").write_text(payment(1, 2, 5))
    archive = Archive(spark, f"{tmp_path}/archive")
    table_path = archive.location("transaction_lines")
    for name, landed_day in [("monday", 1), ("tuesday", 2), ("monday", 1)]:
        land_text(spark, f"{tmp_path}/{name}.csv", table_path, day(landed_day), name)

    lines_df = read_landed_lines(spark, table_path)
    monday_df = Delivery(day(1), day(1)).of(lines_df)
    assert rows_of(monday_df, "landed_on", "line") == [
        (day(1), None),
        (day(1), ""),
        (day(1), "a"),
    ]
    assert lines_df.select("file_id").distinct().count() == 2
    assert rows_of(archive.payments(), "value", "landed_on") == [(5, day(2))]


def test_land_text_rejects_table_with_top_level_data_files(spark, tmp_path):
    write_landed(tmp_path / "table/old.parquet", ["old"])
    export_path = write_text(tmp_path / "new.csv", ["new"])
    with pytest.raises(ValueError, match="loose files"):
        land_text(spark, export_path, f"{tmp_path}/table", day(1), "1")
    assert rows_of(read_landed_lines(spark, f"{tmp_path}/table"), "line") == [("old",)]


def test_deliveries_stay_balanced_with_outlier_date(spark):
    lines_df = make_landed_df(
        spark, [(landed_day, "") for landed_day in (-9_000, 1, 2, 2, 3, 4, 5)]
    )
    assert [
        delivery.of(lines_df).count() for delivery in plan_deliveries([lines_df])
    ] == [2, 3, 2]


def test_month_aligned_deliveries_cover_all_tables(spark):
    tables = [
        make_landed_df(spark, [(3, ""), (20, "")]),
        make_landed_df(spark, [(40, "")]),
    ]
    assert plan_deliveries(tables, whole_months=True) == [
        Delivery(day(0), day(30)),
        Delivery(day(31), day(58)),
    ]
