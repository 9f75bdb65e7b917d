"""Test models for held-out accuracy, data leakage and detection of injected synthetic patterns."""

import math
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from ledgerloom.models import queries
from ledgerloom.models.anomalies import SIGNAL_GROUPS
from ledgerloom.models.gas_models import forecast_block_prices, build_price_features
from ledgerloom.models.scam_classifier import assign_fold, score_addresses
from ledgerloom.models.segments import segment_addresses
from ledgerloom.models.store import read_report
from ledgerloom.sources.archive import Archive
from tests.builders import (
    WEI_PER_COIN,
    address,
    contract,
    payment,
    rows_of,
    scam,
    to_epoch_seconds,
    transaction,
    write_archive,
)
from tests.comparing import assert_documented_types, select
from tests.parallel import run_cases_in_parallel

HASHES_SQL = "SELECT hash FROM current_transactions"
RECIPIENTS_SQL = "SELECT DISTINCT to_address FROM payments"
ADDRESSES_SQL = (
    "SELECT from_address FROM payments UNION SELECT to_address FROM payments"
)
TEST_BLOCKS_SQL = """
    SELECT block_number, avg(gas_price) AS actual, lag(actual) OVER in_order
    FROM transactions WHERE gas_price > 0 GROUP BY block_number
    WINDOW in_order AS (ORDER BY block_number)
    QUALIFY row_number() OVER in_order > greatest(1, count(*) OVER () * 4 // 5)
"""
# Model name -> (SQL for the expected output keys, predicate that every row must satisfy).
OUTPUT_CHECKS = {
    "scam_address_classifier": (RECIPIENTS_SQL, "score between 0 and 1"),
    "address_segments": (ADDRESSES_SQL, "segment between 0 and 7"),
    "block_gas_price_forecast": (
        TEST_BLOCKS_SQL,
        "predicted > 0 and predicted < double('inf')",
    ),
    "transaction_anomaly_scores": (HASHES_SQL, "score < double('inf')"),
    "address_owner_clusters": (ADDRESSES_SQL, "owner <= address and owner_income >= 0"),
}


@pytest.fixture(scope="module")
def outputs(request, spark, archives, tmp_path_factory):
    single_payment_archive = write_archive(
        tmp_path_factory.mktemp("single"), transaction_lines=[payment(1, 2)]
    )

    def run_model(model: str, archive: str):
        path, (keys_sql, condition) = (
            archives.get(archive, single_payment_archive),
            OUTPUT_CHECKS[model],
        )
        result_df = getattr(queries, model)(spark, path)
        assert_documented_types(result_df, model)
        return rows_of(result_df.selectExpr(result_df.columns[0], condition)), select(
            path, keys_sql
        )

    yield from run_cases_in_parallel(request, run_model)


@pytest.mark.parametrize("archive", ["awkward", "single payment", "empty"])
@pytest.mark.parametrize("model", OUTPUT_CHECKS)
def test_models_return_one_valid_row_per_key_on_edge_case_data(outputs, model, archive):
    actual, expected_keys = outputs(model=model, archive=archive)
    assert actual == sorted((key, True) for key, *_ in expected_keys)


def test_listed_addresses_score_higher_than_unlisted(spark, archives, tmp_path):
    archive = Archive(spark, archives["large"])
    scores = score_addresses(
        archive.payments(), archive.listings(), str(tmp_path)
    ).collect()
    listed_scores = np.array([[row.score] for row in scores if row.is_listed])
    unlisted_scores = np.array([row.score for row in scores if not row.is_listed])
    auc = np.mean(
        (listed_scores > unlisted_scores) + (listed_scores == unlisted_scores) / 2
    )
    assert auc >= 0.8
    assert read_report(spark, str(tmp_path))["held_out_auc"] == pytest.approx(
        auc, abs=0.01
    )
    assert len(list(tmp_path.glob("fold=*/metadata"))) == 3


def test_address_scores_have_no_label_leakage(spark, archives, tmp_path):
    archive = Archive(spark, archives["medium"])

    def score_first_fold(listings_df, run_name: str) -> list[tuple]:
        scores_df = score_addresses(
            archive.payments(), listings_df, f"{tmp_path}/{run_name}"
        )
        return rows_of(
            scores_df.where(assign_fold("address") == 0),
            "address",
            "score",
            "is_listed",
        )

    with_labels = score_first_fold(archive.listings(), "with")
    without_labels = score_first_fold(
        archive.listings().where(assign_fold("address") != 0), "without"
    )
    assert with_labels != without_labels
    assert [row[:2] for row in with_labels] == [row[:2] for row in without_labels]


@pytest.mark.parametrize("size", ["small", "large"])
def test_segments_are_compact_and_addresses_map_to_nearest_centroid(
    spark, archives, tmp_path, size
):
    rows = segment_addresses(
        Archive(spark, archives[size]).payments(), str(tmp_path)
    ).collect()
    features = np.array([row[1:5] for row in rows])
    segments = np.array([row[5] for row in rows])
    centroids = np.array(
        [features[segments == segment_id].mean(axis=0) for segment_id in range(8)]
    )
    sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(rows)), segments]
    assert (
        assigned_sq_distances.sum()
        <= 0.35 * ((features - features.mean(axis=0)) ** 2).sum()
    )
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.95
    assert np.allclose(
        read_report(spark, str(tmp_path))["centres"], centroids, atol=0.1
    )

    [totals] = select(
        archives[size], "SELECT count(*), sum(value) / 1e18 FROM payments"
    )
    assert np.allclose(np.expm1(features).sum(axis=0), np.repeat(totals, 2))


def test_forecast_outperforms_previous_price_baseline(spark, archives, tmp_path):
    transactions_df = Archive(spark, archives["large"]).transactions()
    rows = np.array(rows_of(forecast_block_prices(transactions_df, str(tmp_path))))
    assert np.allclose(
        rows[:, :3], sorted(select(archives["large"], TEST_BLOCKS_SQL)), rtol=1e-12
    )
    _, actual, previous, predicted = np.log(rows).T
    log_mae = np.abs(predicted - actual).mean()
    assert len(rows) >= 1000 and log_mae <= 0.95 * np.abs(previous - actual).mean()
    assert read_report(spark, str(tmp_path))["test_error"] == pytest.approx(log_mae)


def test_forecast_has_no_lookahead_leakage(spark, archives, tmp_path):
    transactions_df = Archive(spark, archives["medium"]).transactions()
    before = rows_of(forecast_block_prices(transactions_df, f"{tmp_path}/before"))
    factor = when(col("block_number") == before[40][0], 50).otherwise(1)
    perturbed_df = transactions_df.withColumn("gas_price", col("gas_price") * factor)
    after = rows_of(forecast_block_prices(perturbed_df, f"{tmp_path}/after"))
    is_unchanged = [
        math.isclose(old[3], new[3]) for old, new in zip(before, after, strict=True)
    ]
    assert is_unchanged.index(False) == 41


@pytest.mark.parametrize("blocks", [3, 10])
def test_forecast_model_fits_short_series(spark, tmp_path, blocks):
    lines = [
        transaction(block_number=number, gas_price=2**number)
        for number in range(blocks)
    ]
    forecasts_df = queries.block_gas_price_forecast(
        spark, write_archive(tmp_path, transaction_lines=lines)
    )
    actual, predicted = zip(*rows_of(forecasts_df, "actual", "predicted"))
    assert predicted == pytest.approx(actual)


def test_price_features_are_independent_of_chunk_size(spark, archives):
    transactions_df = Archive(spark, archives["small"]).transactions()
    chunked_df = build_price_features(transactions_df, blocks_per_task=7)
    assert np.allclose(
        rows_of(chunked_df), rows_of(build_price_features(transactions_df)), rtol=1e-12
    )


def test_anomalies_are_scored_against_per_sender_baseline(spark, tmp_path):
    rng = Random(1)

    def make_payment(sender: int, day_index: int, **overrides) -> str:
        fields = {
            "value": int(10 ** (10 + sender) * rng.uniform(0.8, 1.2)),
            "gas_price": int((day_index + 1) * rng.uniform(900, 1100)),
            "block_timestamp": to_epoch_seconds(
                day_index, 7200 * sender + rng.randint(0, 900)
            ),
        }
        return payment(sender, 99, **fields | overrides)

    injected_anomalies = {
        (0, 5): {"hash": "amount", "value": 10**17},
        (1, 0): {"hash": "price", "gas_price": 30_000},
        (7, 7): {"hash": "hour", "block_timestamp": to_epoch_seconds(7, 7200)},
        (3, 59): {"hash": "pace", "block_timestamp": to_epoch_seconds(400, 7200 * 3)},
    }
    lines = [
        make_payment(*key, **injected_anomalies.get(key, {}))
        for key in product(range(8), range(60))
    ]
    archive = write_archive(tmp_path, transaction_lines=lines)
    scores = rows_of(
        queries.transaction_anomaly_scores(spark, archive), "score", "hash", "reason"
    )
    assert {row[1:] for row in scores[-4:]} == {
        (group, group) for group in SIGNAL_GROUPS
    }
    assert scores[-4][0] > 4 > 1 > scores[len(scores) // 2][0]


def test_lower_outlier_gas_prices_get_higher_anomaly_scores(spark, tmp_path):
    prices = [*range(10**9, 10**9 + 30), 10**9 // 25, 10**3, 0]
    lines = [payment(n % 3, 9, gas_price=price) for n, price in enumerate(prices)]
    scores_df = queries.transaction_anomaly_scores(
        spark, write_archive(tmp_path, transaction_lines=lines)
    )
    (_, zero_price_score), (_, tiny_price_score), (_, low_price_score), *_ = rows_of(
        scores_df, "gas_price", "score"
    )
    assert zero_price_score > tiny_price_score > low_price_score > 0


def test_owner_clustering_groups_wallet_farms_of_any_size_but_not_exchange_customers(
    spark, tmp_path
):
    wallet_farms = {
        size: range(10_000 * size, 10_001 * size) for size in (24, 25, 5000)
    }
    lines = [
        payment(*addresses, value)
        for wallets in wallet_farms.values()
        for wallet in wallets
        for *addresses, value in [
            (wallets.start - 1, wallet, 10),
            (wallet, wallets.start - 2, 5),
        ]
    ]
    exchange = 1
    deposit = 2
    customers = range(100, 160)
    lines += [payment(exchange, customer, 10) for customer in customers]
    # Four customers pay one deposit address. The others share three merchants and two gas prices.
    lines += [payment(customer, deposit, 5) for customer in customers[:4]]
    lines += [
        payment(n, 10 + n % 3, 2, gas_price=n % 2)
        for n in customers[4:]
        for _ in range(2)
    ]
    lines += [payment(deposit, exchange, 20)]
    clusters_df = queries.address_owner_clusters(
        spark, write_archive(tmp_path, transaction_lines=lines)
    )
    owners_df = (
        clusters_df.where("owner_size > 1")
        .select("owner", "owner_size", "evidence")
        .distinct()
    )
    assert rows_of(owners_df) == [
        (address(deposit), 5, "deposit"),
        *(
            (address(wallets.start), size, "funding")
            for size, wallets in wallet_farms.items()
        ),
    ]


def test_owner_clustering_uses_each_evidence_type_without_linking_victims(
    spark, tmp_path
):
    exchange, token = 100, 101
    transfers = [
        *(
            (exchange, customer, 1000)
            for customer in (1, 10, 20, 30, 31, 40, 41, *range(200, 230))
        ),
        *((1, 2, 50), (2, exchange, 49)),
        *((10, 11, 50), (10, 12, 50), (11, 13, 5), (12, 13, 5)),
        *((20, 21, 50), (20, 22, 50)),
        *((30, 32, 970), (31, 32, 30), (32, 33, 990)),
        *((40, token, 990), (41, token, 990)),
    ]
    lines = [
        payment(a, b, coins * WEI_PER_COIN, gas_price=n)
        for n, (a, b, coins) in enumerate(transfers)
    ]
    lines += [payment(sender, token, gas_price=777) for sender in (21, 21, 22, 22)]
    lines += [
        transaction(from_address=address(creator), to_address="", block_number=number)
        for creator, number in [(50, 7), (50, 8), (51, 9), (52, 9)]
    ]
    archive = write_archive(
        tmp_path,
        transaction_lines=lines,
        contract_lines=[
            contract(address(token + n), deployed_in=7 + n) for n in range(3)
        ],
        scam_lines=[scam(address(32))],
    )
    clusters = queries.address_owner_clusters(spark, archive).collect()
    linked_addresses = {
        int(r.address, 16): (int(r.owner, 16), r.evidence)
        for r in clusters
        if r.evidence
    }
    assert linked_addresses == {
        **dict.fromkeys([1, 2], (1, "deposit")),
        **dict.fromkeys([11, 12], (11, "funding")),
        **dict.fromkeys([21, 22], (21, "habit")),
        **dict.fromkeys([32, 33], (32, "sweep")),
        **dict.fromkeys([50, token, token + 1], (50, "deployment")),
    }
    top_owners = {
        (r.owner_kind, r.owner, r.owner_income) for r in clusters if r.owner_rank == 1
    }
    assert top_owners == {
        ("scam", address(32), 1000 * WEI_PER_COIN),
        ("service", address(50), 1984 * WEI_PER_COIN),
        ("user", address(1), 1000 * WEI_PER_COIN),
    }
