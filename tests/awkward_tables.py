"""Small edge-case tables covering nulls, ties, duplicates, skewed keys, extreme values and adversarial strings.

All data is synthetic, including the personal data and the malformed addresses.
"""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import get_data_dir

TEXTS = [
    None,
    " padded ",
    "Zoë",
    "zoë",
    "Ｚ",
    "🙂",
    'say "hi"',
    '"',
    "a,b",
    "two\nlines",
    "carriage\rreturn",
    "both\r\nends",
    "\n",
    "back\\slash",
    "ends in\\",
    '\\"',
    r"\N",
    "#hash",
    "it's",
    "null",
    "tab\there",
]

PERSONAL_DATA = [
    "555-0100",
    "555.0100",
    "555\x0b0100",
    "5550100",
    "555--0100",
    "555 0100",
    "５５５-０１００",
    "123-45-6789",
    "123 45 6789",
    "123456789",
    "é123-45-6789é",
    "123-45 6789",
    "x123-45-6789",
    "123-45-6789_",
    "000-45-6789",
    "666-45-6789",
    "900-45-6789",
    "123-00-6789",
    "123-45-0000",
    "111-11-1111",
    "111-11-1112",
    "000-45-6789 123-45-6789",
    "someone@example.org",
    "someone@example.org\n",
    "someone@-example.org",
    "write to {x}@EXAMPLE today",
    "@handle",
    "é@example",
    "10.0.0.1",
    "1234.5.6.7890",
    "1.2345.6.7",
]

IP_ADDRESSES = [
    None,
    "",
    "0.0.0.0",
    "255.255.255.255",
    "10.0.0.0",
    "10.0.0.15",
    "10.0.0.16",
    "010.000.001.000",
    "10.0.255.255",
    "10.1.0.0",
    "10.2.3.4",
    "200.1.1.1",
    "256.0.0.1",
    "10.0.0",
    "10.0.0.1.",
    " 10.0.0.1",
    "10.0.0.1\n",
    "10.0.0.1:80",
    "0010.0.0.1",
    "١٠.0.0.1",
    "::1",
]

IP_BLOCK_START = 10 << 24
IP_RANGES = [
    (0, 0),
    (0, 2**31),
    (2**32 - 2, 2**32 + 5),
    (IP_BLOCK_START, IP_BLOCK_START + 15),
    (IP_BLOCK_START + 1, IP_BLOCK_START + 16),
    (IP_BLOCK_START + 15, IP_BLOCK_START + 300),
    (IP_BLOCK_START + 65_000, IP_BLOCK_START + 200_000),
    (IP_BLOCK_START + 20, IP_BLOCK_START + 10),
]
ZIP_CODES = [None, "01234", "1234", "99999", "12345-6789"]


def write_edge_case_tables(output_dir: Path) -> str:
    """Write an edge-case version of every query input table to ``output_dir``."""
    pick = random.Random(7)
    for name, build in BUILDERS.items():
        pq.write_table(
            pa.Table.from_pylist(build(pick), _read_schema(name)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    """Write an empty version of every query input table to ``output_dir``."""
    for name in BUILDERS:
        pq.write_table(_read_schema(name).empty_table(), output_dir / f"{name}.parquet")
    return str(output_dir)


def _read_schema(name: str) -> pa.Schema:
    return pq.read_schema(f"{get_data_dir('sf0.001')}/{name}.parquet").remove_metadata()


def _rows(pick: random.Random, count: int, **choices: list) -> list[dict]:
    return [
        {name: pick.choice(values) for name, values in choices.items()}
        for _ in range(count)
    ]


def _assign_keys(rows: list[dict], key_column: str, make_key=int) -> list[dict]:
    return [row | {key_column: make_key(i)} for i, row in enumerate(rows)]


def _add_duplicates(pick: random.Random, rows: list[dict]) -> list[dict]:
    return rows + pick.choices(rows, k=len(rows) // 10) + [rows[1]] * (len(rows) // 4)


def _build_card_transactions(pick: random.Random) -> list[dict]:
    offsets = [
        timedelta(seconds=seconds)
        for seconds in (0, 0, 1e-6, 21_599, 21_600, 75_599, 75_600, 86_399.999999)
    ]
    timestamps = [
        datetime(2019, 5, 20) + timedelta(day) + offset
        for day in range(135)
        if day != 5
        for offset in offsets
    ]
    rows = _rows(
        pick,
        1500,
        tx_datetime=[*timestamps, *[None] * 30],
        customer_id=[None, -1, *[0] * 12, *range(1, 25)],
        terminal_id=[None, 1, 1, 1, 2, 3, 4, 2**40],
        tx_amount=[
            None,
            0.0,
            -0.0,
            -5.5,
            0.01,
            19.99,
            19.99,
            200.0,
            200.01,
            350.0,
            1e12,
        ],
        tx_time_seconds=[None, 0, 86_400],
        tx_time_days=[None, 0, 1, 50],
        tx_fraud=[None, 1, *[0] * 10],
        tx_fraud_scenario=[None, 0, 1],
    )
    rows += [
        {"customer_id": 98},
        {"customer_id": 99, "terminal_id": 9, "tx_datetime": datetime(2019, 6, 1)},
    ]
    return _add_duplicates(pick, _assign_keys(rows, "transaction_id"))


def _build_anon_payments(pick: random.Random) -> list[dict]:
    rows = _rows(
        pick,
        300,
        time_seconds=[None, math.nan, *[0.0, 86_399.5, 86_400.0] * 8],
        amount=[None, math.nan, *[0.0, -0.0, 9.99, 1e9] * 6],
        fraud_class=[None, 1, 1, 1, *[0] * 10],
    )
    for row in rows:
        row |= {f"v{i}": pick.gauss(row["fraud_class"] or 0, i) for i in range(1, 29)}
        row |= {
            "v2": 0.1,
            "v3": 100 + pick.random() / 100,
            "v4": pick.choice([None, math.nan, *[1.0, 2.0] * 10]),
        }
        row["v5"] = 7.0 if row["v4"] in (1.0, 2.0) else 8.0
    return _assign_keys(rows, "payment_id")


def _build_retail_orders(pick: random.Random) -> list[dict]:
    rows = _rows(
        pick,
        400,
        ip_address=[*IP_ADDRESSES, *["10.0.0.15"] * 10],
        join_key=[None, "0", str(IP_BLOCK_START), f"0{IP_BLOCK_START}"],
        city=[*TEXTS, "", *(f"town {i}" for i in range(150))],
        shipping_zipcode=ZIP_CODES,
        shipping_state=[None],
        payment_network=TEXTS,
        payment_type=["credit", "Credit"],
        total_trnx_amount=[None, 0.0, 0.1 + 0.2, 1e15],
        isfraud=[None, True, False, False],
    )
    rows.append({"payment_network": "seen only without a label", "payment_type": None})
    return _add_duplicates(pick, _assign_keys(rows, "trnx_id", "TX{}".format))


def _build_order_details(pick: random.Random) -> list[dict]:
    order_ids = [f"TX{i}" for i in range(100, 500)] + ["TX1"] * 200
    return _rows(
        pick,
        600,
        trnx_id=order_ids,
        sku=TEXTS,
        quantity=[None, 1, 3],
        price=[None, 0.0, 2.5, 19.99],
    )


def _build_ip_ranges(pick: random.Random, **choices: list) -> list[dict]:
    ip_ranges = [
        {"start_ip_int": start, "end_ip_int": end} for start, end in IP_RANGES * 4
    ]
    rows = _rows(pick, len(ip_ranges), join_key=["0", str(IP_BLOCK_START)], **choices)
    return _add_duplicates(
        pick, [row | ip_range for row, ip_range in zip(rows, ip_ranges)]
    )


def _build_ip_location(pick: random.Random) -> list[dict]:
    return _build_ip_ranges(
        pick,
        lat=[None, -90.0, 1e-5, 37.5, 90.0],
        lng=[None, -180.0, -120.0, 60.0, 179.9],
        postal=ZIP_CODES,
    )


def _build_ip_privacy(pick: random.Random) -> list[dict]:
    return _build_ip_ranges(
        pick,
        **dict.fromkeys(("proxy", "tor", "vpn"), [True, *[None] * 6, *[False] * 9]),
    )


def _build_telco_demographics(pick: random.Random) -> list[dict]:
    flags = [None, True, False]
    rows = _rows(
        pick,
        200,
        gender=["", "F", "f", *["M"] * 90],
        seniorcitizen=flags,
        partner=[True],
        dependents=[None],
    )
    return _assign_keys(rows, "customerid", "C{}".format)


def _build_telco_services(pick: random.Random) -> list[dict]:
    string_columns = [
        field.name
        for field in _read_schema("telco_services")
        if field.type == pa.string()
    ]
    choices = dict.fromkeys(string_columns, [*TEXTS, *["Yes", "No"] * 30]) | {
        "customerid": [*(f"C{i}" for i in range(20, 220)), "c30", *["C21"] * 100],
        "contract": [None, "Monthly", "Monthly", "monthly"],
        "phoneservice": [None, True, False],
        "tenuremonths": [None, 1, 2, 23, 24, 31],
        "monthlycharges": [None, *[70.0] * 9],
        "totalcharges": [None],
        "churnvalue": [None, 0, 0, 1],
    }
    return _add_duplicates(pick, _rows(pick, 300, **choices))


def _build_passengers(pick: random.Random) -> list[dict]:
    family_counts = [None, *[0] * 12, 1, 1, 5]
    rows = _rows(
        pick,
        200,
        survived=[None, 0, 0, 1, 1],
        pclass=[None, *[1, 2, 3] * 5],
        name=TEXTS,
        sex=[None, "", "male", "male", "Male", " male", "female"],
        age=[None, *(i / 4 for i in range(1, 300))],
        sibsp=family_counts,
        parch=family_counts,
        ticket=["007", "A/5 1"],
        fare=[None, *[7.25] * 9],
        cabin=[None, "", " "],
        embarked=[None, "", "", "", "S", "C", "s", "Q"],
    )
    return _assign_keys(rows, "passengerid")


def _build_cover_cells(pick: random.Random) -> list[dict]:
    choices = dict.fromkeys(_read_schema("cover_cells").names, [0]) | {
        "elevation": [None, *[2549, 2550, 2999, 3000, 3299, 3300] * 3],
        "slope": [-3, 0, 4],
        "wa_1": [0, 1],
        "cover_type": [None, 1, 1, 2, 2, 5],
    }
    return _assign_keys(
        _rows(pick, 300, **choices), "cell_id", lambda i: (i * 7919) % 1009
    )


def _build_shop_customers(pick: random.Random) -> list[dict]:
    rows = _rows(pick, 120, address=["", *TEXTS, "long " * 5000], avatar=TEXTS)
    float_columns = [
        field.name
        for field in _read_schema("shop_customers")
        if field.type == pa.float64()
    ]
    for row in rows:
        row |= {
            name: pick.gauss(30, 3) if pick.random() > 0.05 else None
            for name in float_columns
        }
    return _assign_keys(rows, "email", "Person{}@example.org".format)


def _texts(pick: random.Random) -> list[str | None]:
    long_texts = ["x, \\\n" * 20_000 + "555-0100", "\\" * 5001, "a" * 50_000 + "@"]
    embedded_pii = [
        f"{pick.choice(TEXTS[1:])} {text} {pick.choice(TEXTS[1:])}"
        for text in PERSONAL_DATA
    ]
    return [
        "",
        "tweet_id,text",
        *TEXTS,
        *PERSONAL_DATA,
        *PERSONAL_DATA,
        *embedded_pii,
        *long_texts,
    ]


def _build_tweets(pick: random.Random) -> list[dict]:
    return _assign_keys([{"text": text} for text in _texts(pick)], "tweet_id")


def _build_documents(pick: random.Random) -> list[dict]:
    return _assign_keys(
        [
            {"text": text, "source": pick.choice([None, "web", "mail"])}
            for text in _texts(pick)
        ],
        "doc_id",
    )


BUILDERS = {
    "card_transactions": _build_card_transactions,
    "anon_payments": _build_anon_payments,
    "retail_orders": _build_retail_orders,
    "order_details": _build_order_details,
    "ip_location": _build_ip_location,
    "ip_privacy": _build_ip_privacy,
    "telco_demographics": _build_telco_demographics,
    "telco_services": _build_telco_services,
    "passengers": _build_passengers,
    "cover_cells": _build_cover_cells,
    "shop_customers": _build_shop_customers,
    "tweets": _build_tweets,
    "documents": _build_documents,
}
