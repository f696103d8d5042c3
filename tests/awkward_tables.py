"""Small test tables covering the edge cases and data quality issues that the jobs must handle.

All data, including the deliberately corrupted values, is synthetic.
"""

from __future__ import annotations

import datetime
import math
import random
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from riskledger.sources.tables import ALERT_SCHEMA, TRANSFER_SCHEMA

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
}

HUB_ACCOUNT = "hub"
CHAIN_ACCOUNTS = [f"chain-{i:02d}" for i in range(16)]
# The last two sort differently by code point than by UTF-16 code unit.
EDGE_CASE_IDS = [
    "007",
    "7",
    "1e3",
    "Mixed",
    "mixed",
    "in side",
    'a,"b"',
    "\N{FULLWIDTH TILDE}",
    "\N{BANK}",
]
ACCOUNTS = [f"acct-{i:03d}" for i in range(140)] + EDGE_CASE_IDS
PADDING = [" ", "\t", "\N{NO-BREAK SPACE}", "\N{IDEOGRAPHIC SPACE}", "\r\n"]
EDGE_CASE_TIMES = [
    "9:05",
    " 9 : 30 :x",
    "0930",
    "930",
    "25:00",
    "99999",
    "12:",
    "a:b",
    " 930",
    "930\n",
    "9.30",
    "",
    None,
]
EDGE_CASE_AMOUNTS = [None, math.nan, math.inf, -math.inf, 0.0, -75.5, -9e9, 8e9]
CHANNELS = ["01"] * 6 + [
    "02",
    "02",
    "1",
    "UNK",
    "unk",
    "a.b",
    "A.B",
    "x`y'z",
    'c,"d"',
    "pct_9",
    "",
    None,
]
CURRENCIES = ["TWD"] * 6 + ["USD", "usd", "TWD ", "JPY", None]
ACCOUNT_TYPES = ["01"] * 4 + ["02", "1", " 1.0 ", "10", "1d", "x", None]
FIRST_DATE = datetime.date(2023, 12, 10)


def write_table(
    folder: Path, name: str, schema: str, rows: Iterable[Sequence[Any]]
) -> None:
    """Write rows as the Parquet table ``name``."""
    columns = [column.split() for column in schema.split(",")]
    arrow_schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, arrow_schema), folder / f"{name}.parquet"
    )


def make_transfer(
    payer: str | None, payee: str | None, day: int | None, amount: float | None = 100.0
) -> tuple:
    """Build a transfer row with valid defaults for the remaining fields."""
    return (
        payer,
        "01",
        payee,
        "01",
        "N",
        amount,
        day,
        "10:00:00",
        "TWD",
        "01",
        day or 1,
    )


def write_edge_case_tables(folder: Path) -> None:
    """Write an edge-case version of each input table to ``folder``."""
    rng = random.Random(7)
    transfers = _generate_transfers(rng)
    alerts = [
        (9, "acct-001", 20),
        (2, "\tacct-001 ", 90),
        (1, "acct-001", None),
        (3, "acct-002", None),
        (4, " ", 50),
        (5, None, 50),
        (6, "never-seen", 70),
        (7, CHAIN_ACCOUNTS[0], 40),
        (8, "007", -3),
        (12, "Mixed", 500),
    ]
    listed_accounts = [
        HUB_ACCOUNT,
        " hub",
        "acct-001",
        "unknown",
        "",
        None,
        *EDGE_CASE_IDS,
        *ACCOUNTS[10:30],
        *ACCOUNTS[10:14],
    ]
    write_table(folder, "transfers", TRANSFER_SCHEMA, transfers)
    write_table(folder, "alerts", ALERT_SCHEMA, alerts)
    write_table(
        folder,
        "predict_list",
        "line_no bigint, acct string",
        enumerate(listed_accounts),
    )
    _write_dated_tables(folder, rng, transfers, alerts)
    _write_feature_tables(folder, rng)
    _write_score_tables(folder, rng)


def _generate_transfers(rng: random.Random) -> list[tuple]:
    def sample_account(hub_probability: float) -> str | None:
        acct = HUB_ACCOUNT if rng.random() < hub_probability else rng.choice(ACCOUNTS)
        padded = rng.choice(PADDING) + acct + rng.choice(PADDING)
        return rng.choices([acct, padded, " ", None], [90, 6, 2, 2])[0]

    rows = []
    for _ in range(900):
        day = rng.randint(1, 130)
        time = f"{rng.randint(0, 23):02d}:{rng.choice([0, 4, 5, 59]):02d}:30"
        rows.append(
            (
                sample_account(hub_probability=0.15),
                rng.choice(ACCOUNT_TYPES),
                sample_account(hub_probability=0.4),
                rng.choice(ACCOUNT_TYPES),
                rng.choice(["N", "N", "Y", "y", "UNK", None]),
                (
                    rng.choice(EDGE_CASE_AMOUNTS)
                    if rng.random() < 0.02
                    else round(rng.lognormvariate(6, 1.5), 2)
                ),
                None if rng.random() < 0.03 else day,
                rng.choice(EDGE_CASE_TIMES) if rng.random() < 0.15 else time,
                rng.choice(CURRENCIES),
                rng.choice(CHANNELS),
                min(130, day + rng.choice([0, 0, 0, 3, 70])),
            )
        )
    rows += [make_transfer("acct-003", HUB_ACCOUNT, 100)] * 300
    rows += [
        make_transfer(payer, payee, 30 + i)
        for i, (payer, payee) in enumerate(zip(CHAIN_ACCOUNTS, CHAIN_ACCOUNTS[1:]))
    ]
    rows += [
        make_transfer("acct-004", "acct-005", 60, amount)
        for amount in EDGE_CASE_AMOUNTS[:6]
    ]
    rows += [
        make_transfer("alone", "alone", 5, None),
        make_transfer("undated", None, None),
        make_transfer("refund", None, 9, -5.0),
    ]
    rows += [make_transfer("on-edge", "visitor", day) for day in (4, 64, 125)]
    rows.append(
        (
            "acct-011",
            "01",
            "unknown",
            "01",
            "N",
            5.0,
            3,
            "10:00",
            "TWD",
            "brand-new",
            130,
        )
    )
    rng.shuffle(rows)
    return rows


def _write_dated_tables(
    folder: Path, rng: random.Random, transfers: list[tuple], alerts: list[tuple]
) -> None:
    def format_date(day: int | None) -> str | None:
        if day is None:
            return rng.choice(
                [None, "pending", "2024-02-30", "20241301", " 2024-01-05", "2024-1-5"]
            )
        date_format = rng.choice(
            ["%Y-%m-%d", "%Y%m%d", "%Y-%m-%d 23:59:59", "%Y-%m-%dT01:00:00+08:00"]
        )
        return (FIRST_DATE + datetime.timedelta(days=day)).strftime(date_format)

    def format_amount(amount: float | None) -> str | None:
        edge_cases = ["1,250.00", "2.5E3", " 640 ", "1e999", "5d", None]
        return rng.choice(edge_cases) if rng.random() < 0.05 else str(amount)

    schema = (
        "from_acct string, from_acct_type string, to_acct string, to_acct_type string, is_self_txn string, "
        "txn_amt string, txn_date_raw string, txn_date string, txn_time string, currency_type string, "
        "channel_type string, memo string"
    )
    dated_transfers = [
        (
            *row[:5],
            format_amount(row[5]),
            format_date(row[6]),
            format_date(row[10]),
            *row[7:10],
            None,
        )
        for row in transfers
    ]
    write_table(folder, "dated_transfers", schema, dated_transfers)
    write_table(
        folder,
        "dated_alerts",
        "line_no bigint, acct string, event_date_raw string, event_date string",
        [(line_no, acct, None, format_date(day)) for line_no, acct, day in alerts],
    )


def _write_feature_tables(folder: Path, rng: random.Random) -> None:
    def generate_features(shift: int) -> tuple:
        amount = None if rng.random() < 0.1 else rng.gauss(100 * shift, 300)
        count = float(rng.randint(0, 4 + shift))
        return (
            count,
            amount,
            None,
            rng.gauss(0, 1e4),
            rng.random(),
            0.0,
            count,
            count / 9,
        )

    common_schema = "tx_cnt double, amt_max double, amt_abs_std double, net_flow double, night_ratio double, ccy_usd double"
    labels = [int(i % 8 == 0) for i in range(120)]
    write_table(
        folder,
        "train_features",
        f"acct string, label int, is_unlabeled int, {common_schema}, chan_unk double, chan_pct_chan_unk double",
        [
            (f"{i:05d}", label, 1 - label, *generate_features(2 * label))
            for i, label in enumerate(labels)
        ],
    )
    write_table(
        folder,
        "predict_features",
        f"acct string, {common_schema}, chan_07 double, chan_pct_chan_07 double",
        [(f"{i:05d}", *generate_features(1)) for i in range(100, 150)],
    )
    caps = [
        ("tx_cnt", 2, 4),
        ("amt_max", None, 90),
        ("net_flow", -50, None),
        ("absent", 0, 1),
        ("acct", 0, 1),
    ]
    write_table(
        folder, "saved_caps", "feature string, low_cap double, high_cap double", caps
    )


def _write_score_tables(folder: Path, rng: random.Random) -> None:
    holdout_scores = []
    for i in range(301):
        fold = i % 5 + 1
        label = int(fold < 5 and rng.random() < 0.2)
        score = (
            0.25 if i % 3 == 0 else round(min(1.0, 0.7 * rng.random() + 0.4 * label), 2)
        )
        holdout_scores.append((f"{i:05d}", fold, label, score))
    write_table(
        folder,
        "holdout_scores",
        "acct string, fold int, label int, score double",
        holdout_scores,
    )

    member_scores = [
        (acct, stage, member_no, rng.choice([0.0, 0.1, 0.2, 0.3, 1.0]))
        for acct in ACCOUNTS
        for stage in ("fold", "band")
        for member_no in range(rng.choice([0, 3, 4, 4]))
    ]
    write_table(
        folder,
        "member_scores",
        "acct string, stage string, member_no int, score double",
        member_scores,
    )
