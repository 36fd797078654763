"""Generate edge-case export tables with ties, nulls and boundary values.

All data, including the malformed lines, is synthetic. Values are sampled from small pools, so
rows share ids, timestamps and amounts far more often than in real data.
"""

import math
import random
from datetime import date, timedelta

from tests.helpers import HEADER, utc_timestamp

LISTED_PRODUCTS = [
    "Laptop",
    "Lapton",
    "Camera",
    'Monitor 27"',
    "Cable, red",
    "TV",
    "Câble",
]
PRODUCTS = [
    *LISTED_PRODUCTS,
    *LISTED_PRODUCTS,
    "laptop ",
    "Lap\rtop",
    "Cmaera",
    "",
    " ",
    "🎧",
    "￮",
    "x" * 300,
    None,
]
REGIONS = [
    *["North", "South", "East", "West"] * 3,
    *[
        "north",
        " NORTH ",
        "West\t",
        "East\xa0",
        "o'ker  isles",
        "NORTH-WEST",
        "ÖSTLICH",
        "北区",
    ],
    *["", "   ", "a/b=c%20", "007", "long " * 70, None],
]
PRICES = [1.005, 2.675, 10.0, 10.0, 50.0, 2.0, 0.001, 19.99, 0.123456789, 123456.785]
BAD_PRICES = [0.0, -1.0, math.nan, math.inf, None]
ORDER_DATES = [
    *(date(2024, 12, 2) + timedelta(weeks=week) for week in range(10)),
    *[date(2024, 1, 31), date(2024, 2, 29), date(2025, 4, 23), date(2025, 4, 30)],
    *[date(1970, 1, 1), date(2099, 12, 31), None],
]
ARRIVAL_TIMES = [
    "2024-12-31 23:59:59.999999",
    "2025-01-01 00:00",
    "2025-01-08 00:00",
    "2025-01-08 00:00:00.000001",
    "2025-01-26 00:00",
    "2025-02-01 23:59:59",
    "2025-02-02 00:00",
]
RAW_FIELD_VALUES = [
    [
        *map(str, range(60)),
        "+7",
        "007",
        " 7",
        "ORD-7",
        "#REF!",
        "9223372036854775808",
        None,
    ],
    ["2025-01-10", "2024-02-29", "2025-02-03"] * 4
    + ["2025-02-29", "2025-1-5", "10/01/2025", "2025-01-10 ", "2025-01-10T00:00", None],
    REGIONS,
    ["1", "1", "2", "2", "-3", "S1", None],
    PRODUCTS,
    ["1", "2", "+3", "1000"] * 4
    + ["1001", "0", "-2", " 4 ", "2.0", "٣", "2147483648", "", None],
    ["1.005", "10", "+2.50", "19.99"] * 4
    + [
        "0.0",
        "-1.5",
        " 3.5",
        "1e3",
        "5.",
        ".5",
        "9,99",
        "NaN",
        "Infinity",
        "1.5d",
        None,
    ],
]
HEADERS = [
    HEADER,
    HEADER,
    "\ufeff" + HEADER,
    '"' + HEADER.replace(",", '","') + '"',
    "OrderDate,OrderID,Region,Region,Product,Qty,UnitPrice,Channel",
    HEADER.replace(",", ";"),
    HEADER.replace("StoreID,", ""),
    "",
]
FILE_NAMES = [
    "orders.csv",
    "a b+c%41.csv",
    "größe[1].csv",
    "ORDERS.CSV",
    "_b.csv",
    ".c:d.csv",
]


def generate_tables(seed=7):
    rng = random.Random(seed)
    files, lines = _generate_raw_files(rng)
    return {
        "order_feed": _generate_feed_rows(rng),
        "order_text": [
            (
                3 * row_no,
                *map(rng.choice, RAW_FIELD_VALUES),
                f"{rng.randrange(90)}.csv",
                _random_arrival_time(rng),
            )
            for row_no in range(300)
        ],
        "raw_files": files,
        "raw_lines": lines,
        "load_runs": [
            (
                run_id,
                _random_arrival_time(rng),
                rng.choice(["2025", None]),
                rng.choice(["01", "02", "1", None]),
                rng.choice([*FILE_NAMES, None]),
            )
            for run_id in range(60)
        ],
        "product_list": [
            (name, rng.choice(["A", "B", "C", None])) for name in LISTED_PRODUCTS
        ],
        "store_list": [
            (store_id, *map(rng.choice, (REGIONS, ORDER_DATES, ORDER_DATES)))
            for store_id in range(2, 20)
        ],
    }


def _random_arrival_time(rng):
    return utc_timestamp(rng.choice(ARRIVAL_TIMES))


def _generate_feed_rows(rng):
    order_ids = [
        *range(1, 900),
        *[0] * 300,
        -5,
        2**18 - 1,
        2**18,
        2**41,
        2**63 - 1,
        *[None] * 20,
    ]
    rows = [
        (
            rng.choice(order_ids),
            rng.choice(ORDER_DATES),
            rng.choice(REGIONS),
            rng.choice([1, 1, 1, 2, 3, *range(4, 16), None]),
            rng.choice(PRODUCTS),
            rng.choice([1, 1, 1, 2, 2, 3, 5, 1000, 1001, 0, -1, None]),
            rng.choice(PRICES * 4 + BAD_PRICES),
            rng.choice(["a.csv", "b.csv"]),
            _random_arrival_time(rng),
        )
        for _ in range(2000)
    ]
    for original in rng.sample(rows, 700):
        col_idx = rng.randrange(1, len(original))
        rows.append(
            (*original[:col_idx], rng.choice(rows)[col_idx], *original[col_idx + 1 :])
        )
    return rows


def _generate_raw_files(rng):
    partition_dirs = ["sales/year=2025/month=01", "sales/year=2025/month=02"]
    paths = [
        f"{partition_dir}/{name}"
        for partition_dir in partition_dirs
        for name in FILE_NAMES
    ]
    contents = [
        [header, *(_random_csv_line(rng) for _ in range(60))] for header in HEADERS
    ]
    body = contents[0][1:]
    contents += [[], [HEADER], ["other", "", *body], [HEADER, *reversed(body)]]
    files = [
        (file_id, path, _random_arrival_time(rng)) for file_id, path in enumerate(paths)
    ]
    lines = [
        (file_id, 5 + 2 * i, line)
        for file_id, content in [*enumerate(contents), (99, contents[0])]
        for i, line in enumerate(content)
    ]
    rng.shuffle(lines)
    return files, lines


def _random_csv_line(rng):
    if rng.random() < 0.08:
        return rng.choice(["", "   ", "\t", HEADER, "TOTAL,60\r", ",,,,,,"])
    fields = [rng.choice(values) or "" for values in RAW_FIELD_VALUES]
    num_fields = rng.choice([7] * 12 + [3, 8])
    quote_all = rng.random() < 0.2
    return ",".join(
        (
            '"' + field.replace('"', '""') + '"'
            if quote_all or set(field) & set(',"')
            else field
        )
        for field in [*fields, "extra"][:num_fields]
    )
