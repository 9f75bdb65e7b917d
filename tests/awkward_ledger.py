"""Generate a small random ledger dense in ties, boundary values and malformed records.

All data, including the corrupted text, is synthetic. Values are drawn from small pools so that
sums tie, hashes repeat and gaps fall exactly on the thresholds that the queries use.
"""

from random import Random

from tests.builders import (
    WEI_PER_COIN,
    SECONDS_PER_DAY,
    address,
    block,
    contract,
    scam,
    to_epoch_seconds,
    transaction,
)

EDGE_CASE_NUMBERS = (
    *(
        "",
        " ",
        "nan",
        "inf",
        "7d",
        "1_000",
        "0x1f",
        "１２",
        "\x017",
        "1e",
        ".",
        "+",
        "1 2",
    ),
    *(" 7 ", "\t7\x0b", "+7", "007", "-0", "-7", "0" * 40 + "7"),
    *("1.0", "1.", ".5", "-2.25", "1e3", "2E+3", "5e-3", "1e400", "1e-400"),
    *("9" * 15, "1" + "0" * 15, "9" * 28, "1" + "0" * 28, "1e28"),
)
EDGE_CASE_TIMESTAMPS = (
    "",
    "0",
    "-1",
    "-31536000",
    "-31536001",
    "3124224000",
    "1672531200000",
    "2023-01-01",
)
ARRIVAL_DELAY_DAYS = (1, 1, 1, 1, 1, 0, -2, 2, 3, 4, 8, 9, 40)
CATEGORIES = (
    "Phishing",
    "Phishing:Mobile",
    "phishing",
    "Ponzi",
    "Ponzi ",
    "Fake Sale",
    "",
    "é😀",
)
NAMES = ("Plain", "Wаllet ünï", '"Buy, now"', '"Say ""hi"""', 'stray"quote', '""', "")
INPUTS = (
    "0x",
    "",
    "0xabcdef01",
    "0xABCDEF01ff",
    "0xabcdef0",
    "0x12345678" + "0" * 64,
    "0x😀",
)


def generate_edge_case_ledger(seed: int) -> dict[str, list]:
    """Generate the lines of all four tables in the format that ``write_archive`` expects."""
    rng = Random(seed)
    tables = {
        "transaction_lines": _transactions(rng),
        "block_lines": _blocks(rng),
        "contract_lines": _generate_contracts(rng),
        "scam_lines": _generate_scams(rng),
    }
    return {
        name: _simulate_delivery(rng, list(lines)) for name, lines in tables.items()
    }


def _random_address(rng: Random, min_index: int, max_index: int) -> str:
    """Return a random address from a range, occasionally padded, uppercased or empty."""
    clean_address = address(0xAB00 + rng.randint(min_index, max_index))
    if rng.random() < 0.08:
        return rng.choice(
            [
                f" {clean_address}",
                f"{clean_address} ",
                clean_address.upper(),
                clean_address.replace("b", "B"),
                "",
            ]
        )
    return clean_address


def _corrupt_fields(rng: Random, fields: dict, numeric_fields: tuple[str, ...]) -> dict:
    if rng.random() < 0.2:
        fields[rng.choice(numeric_fields)] = rng.choice(EDGE_CASE_NUMBERS)
    if rng.random() < 0.05:
        fields["block_timestamp"] = rng.choice(EDGE_CASE_TIMESTAMPS)
    return fields


def _get_block_day(block_number: int) -> int:
    """Return a block's day number: two blocks per day, with a 25-day gap every 16 blocks."""
    return block_number // 2 + 25 * (block_number // 16) - 20


def _transactions(rng: Random):
    numeric_fields = (
        "nonce",
        "block_number",
        "transaction_index",
        "gas",
        "gas_price",
        "max_fee",
    )
    for _ in range(900):
        block_number = rng.randint(0, 84)
        sender = rng.randint(0, 70)
        nearby = (max(sender - 2, 0), sender + 3)
        fields = {
            "hash": rng.choice([f"0xt{rng.randint(0, 900)}"] * 50 + [""]),
            "nonce": (
                rng.choice([*range(8), 62, 63, 64, 65])
                if sender % 3
                else 63 + block_number % 3
            ),
            "block_hash": rng.choice(
                [f"0xb{block_number}a"] * 12 + [f"0xb{block_number}b", ""]
            ),
            "block_number": block_number,
            "transaction_index": rng.randint(0, 2),
            "from_address": _random_address(rng, sender, sender),
            "to_address": _random_address(
                rng, *rng.choice([nearby, nearby, nearby, nearby, (0, 1)])
            ),
            "value": rng.choice(
                [0, 1, 5, 5, 5, 50 * WEI_PER_COIN, 50 * WEI_PER_COIN + 1, 2**63 - 1]
            ),
            "gas": rng.choice([0, 21_000, 21_000, 90_000]),
            "gas_price": rng.choice([0, 10, 10, 10, 20, 30, 31, 900]),
            "input": rng.choice(INPUTS),
            "block_timestamp": to_epoch_seconds(
                _get_block_day(block_number), rng.choice([0, 0, 1, SECONDS_PER_DAY - 1])
            ),
        }
        fields = _corrupt_fields(
            rng, fields, (*numeric_fields, "value", "value", "value")
        )
        landed_on = _get_block_day(block_number) + rng.choice(ARRIVAL_DELAY_DAYS)
        yield landed_on, transaction(**fields)
        if rng.random() < 0.05:
            # Add a near-duplicate that lands on the same day and differs only near the end.
            yield landed_on, transaction(
                **fields | {"block_timestamp": to_epoch_seconds(45)}
            )


def _blocks(rng: Random):
    numeric_fields = (
        "block_number",
        "weight",
        "weight",
        "gas_limit",
        "transaction_count",
        "base_fee",
    )
    for block_number in range(2, 80):
        for branch in rng.choice(["a"] * 8 + ["ab", "ab", "abc", "aa", ""]):
            fields = {
                "block_number": block_number,
                "block_hash": f"0xb{block_number}{branch}",
                "parent_hash": f"0xb{block_number - rng.choice([1] * 20 + [0, 2])}"
                + rng.choice(["a", branch]),
                "miner": _random_address(rng, 0, rng.choice([0, 0, 0, 14])),
                "weight": rng.choice([0, 100, 100, 200]),
                "gas_limit": rng.choice([0, 30, 100, 100]),
                "gas_used": rng.choice([0, 9, 10, 100, 250]),
                "block_timestamp": to_epoch_seconds(_get_block_day(block_number)),
                "transaction_count": rng.randint(0, 9),
            }
            landed_on = _get_block_day(block_number) + rng.choice(ARRIVAL_DELAY_DAYS)
            yield landed_on, block(**_corrupt_fields(rng, fields, numeric_fields))


def _generate_contracts(rng: Random):
    for _ in range(70):
        line = contract(
            _random_address(rng, 0, 40),
            code=rng.choice(
                ["0x", "", "0x60", "0x" + "6" * 500 + "a", "0x" + "6" * 500 + "b"]
            ),
            methods=rng.choice(["", "0x01", '"0x01,0x02"', '"0x01,,0x03"']),
            flags=rng.choice(["True,False", "False,True", "False,False", "true,False"]),
            deployed_in=rng.choice([1, 2, 2, 10, rng.choice(EDGE_CASE_NUMBERS)]),
        )
        yield rng.choice([0, 0, 60, 150]), line


def _generate_scams(rng: Random):
    for _ in range(70):
        scam_id = rng.randint(92, 104)
        min_index = 2 * (scam_id - 92) + rng.choice([0, 0, 0, 30])
        scam_address = _random_address(
            rng, min_index, min_index + rng.choice([0, 0, 2])
        )
        line = scam(
            rng.choice([scam_address] * 12 + [f'"{scam_address}"', "unknown"]),
            scam_id=rng.choice([scam_id] * 12 + [f'"{scam_id}"']),
            name=rng.choice(NAMES),
            category=rng.choice(CATEGORIES),
            status=rng.choice(["Active", "Active", "Offline", ""]),
            description=rng.choice(["", "gone", '"gone, for good"']),
        )
        yield rng.choice([-15, 14, 14, 50, 84, 150]), line


def _simulate_delivery(rng: Random, lines: list[tuple[int, str]]) -> list[tuple]:
    """Add duplicate, truncated, extra-field, header, blank and null lines, and assign file IDs."""
    extra_lines = [
        (0, None),
        (0, ""),
        (50, ""),
        (0, "hash,nonce" + ",name" * 13),
        (0, "address,code"),
    ]
    for landed_on, line in lines:
        draw = rng.random()
        if draw < 0.1:
            extra_lines.append((landed_on + rng.choice([0, 0, 1, 70]), line))
        elif draw < 0.13:
            extra_lines.append((landed_on, line.rsplit(",", rng.randint(1, 3))[0]))
        elif draw < 0.14:
            extra_lines.append((landed_on, line + ","))
    records = [(rng.randint(1, 150), *item) for item in lines + extra_lines]
    rng.shuffle(records)
    return records
