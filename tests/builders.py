"""Test data builders for export lines. All addresses, hashes and reports are synthetic."""

from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.sources.blocks import BLOCK
from ledgerloom.sources.scams import FIELDS as SCAM_FIELDS
from ledgerloom.sources.transactions import TRANSACTION

WEI_PER_COIN = 10**18
SECONDS_PER_DAY = 86_400
FIRST_DAY = date(2023, 1, 1)
TABLES = ("transaction_lines", "block_lines", "contract_lines", "scam_lines")

_LANDED_SCHEMA = pa.schema(
    [("file_id", pa.int64()), ("landed_on", pa.date32()), ("line", pa.string())]
)
_id_counter = count()


def address(number: int) -> str:
    return f"0x{number:040x}"


def day(number: int) -> date:
    return FIRST_DAY + timedelta(days=number)


def to_epoch_seconds(day_number: int, offset_seconds: int = 0) -> int:
    midnight = datetime.combine(day(day_number), datetime.min.time(), UTC)
    return int(midnight.timestamp()) + offset_seconds


def _format_csv_line(field_names, values: dict) -> str:
    assert set(values) <= set(field_names), values
    return ",".join(str(values.get(name, "")) for name in field_names)


def transaction(**fields) -> str:
    """Build a well-formed transaction line with a unique hash. ``fields`` override the defaults."""
    defaults = {
        "hash": f"0xt{next(_id_counter):08}",
        "nonce": 0,
        "block_hash": "0xb",
        "block_number": 1,
        "transaction_index": 0,
        "from_address": address(1),
        "to_address": address(2),
        "value": 1,
        "gas": 21_000,
        "gas_price": 10,
        "input": "0x",
        "block_timestamp": to_epoch_seconds(0),
    }
    return _format_csv_line(TRANSACTION.kinds, defaults | fields)


def payment(sender: int, recipient: int, value: int = WEI_PER_COIN, **fields) -> str:
    return transaction(
        from_address=address(sender),
        to_address=address(recipient),
        value=value,
        **fields,
    )


def block(**fields) -> str:
    """Build a well-formed block line with a unique hash. ``fields`` override the defaults."""
    defaults = {
        "block_number": 1,
        "block_hash": f"0xb{next(_id_counter)}",
        "miner": address(9),
        "weight": 100,
        "gas_limit": 100,
        "gas_used": 50,
        "block_timestamp": to_epoch_seconds(0),
        "transaction_count": 0,
    }
    return _format_csv_line(BLOCK.kinds, defaults | fields)


def contract(
    at: str, code="0x60", methods='"0x01,0x02"', flags="True,False", deployed_in=1
) -> str:
    return f"{at},{code},{methods},{flags},{deployed_in}"


def scam(at: str, **fields) -> str:
    defaults = {
        "scam_id": 1,
        "name": "Made Up",
        "category": "Phishing",
        "status": "Active",
    }
    return _format_csv_line(SCAM_FIELDS, defaults | {"address": at} | fields)


def make_landed_table(lines) -> pa.Table:
    """Build an Arrow table. Each item is a line, (day_number, line) or (file_id, day_number, line)."""
    records = []
    for item in lines:
        item = item if isinstance(item, tuple) else (item,)
        file_id, day_number, line = (1, 1, *item)[-3:]
        records.append({"file_id": file_id, "landed_on": day(day_number), "line": line})
    return pa.Table.from_pylist(records, _LANDED_SCHEMA)


def make_landed_df(spark: SparkSession, lines) -> DataFrame:
    return spark.createDataFrame(make_landed_table(lines))


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Build a small DataFrame through Arrow to avoid starting a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def write_text(path: Path, lines) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))
    return str(path)


def write_landed(path: Path, lines) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_landed_table(lines), path)
    return str(path)


def write_archive(archive_dir: Path, **tables) -> str:
    """Write a landing archive and return its path. Omitted tables are written empty."""
    for name in TABLES:
        write_landed(archive_dir / f"{name}.parquet", tables.get(name, []))
    return str(archive_dir)


def rows_of(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``rows`` as sorted tuples, optionally selecting only ``columns``."""
    collected = (rows.select(*columns) if columns else rows).collect()
    return sorted(
        map(tuple, collected), key=lambda row: [(v is not None, v) for v in row]
    )
