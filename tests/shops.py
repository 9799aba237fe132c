"""Small shop datasets for tests. All names, IDs and malformed lines are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from basketlab.schemas import INPUT_TABLES, ORDERS

ShopData = Mapping[str, Sequence[tuple]]

ORDERS_CSV_HEADER = ",".join(ORDERS.names)
LARGE_ID = 2**40

# Small enough to compute every expected result by hand.
TINY_SHOP: ShopData = {
    "departments": [(1, "produce"), (2, "dairy")],
    "aisles": [(10, "fruit"), (20, "milk")],
    "products": [
        (1, "Apple", 10, 1),
        (2, "Pear", 10, 1),
        (3, "Milk", 20, 2),
        (4, "Milk", 20, 2),
        (5, 'Rolls, 6" size', 99, 9),
        (6, "Plum", 10, 1),
    ],
    "grocery_orders": [
        (101, 1, "prior", 1, 5, 9, None),
        (102, 1, "prior", 2, 2, 9, 7.0),
        (103, 1, "prior", 3, 5, 18, 0.0),
        (104, 1, "train", 4, 2, 18, 30.0),
        (201, 2, "prior", 1, 0, 10, None),
        (202, 2, "prior", 2, 0, 11, 4.0),
        (203, 2, "test", 3, 6, 12, 9.0),
        (301, 3, "prior", 1, 3, 8, None),
        (302, 3, "test", 2, 3, 8, 15.0),
    ],
    "prior_lines": [
        (101, 1, 1, 0),
        (101, 3, 2, 0),
        (102, 1, 1, 1),
        (102, 3, 2, 1),
        (102, 2, 3, 0),
        (103, 4, 1, 0),
        (201, 1, 1, 0),
        (201, 5, 2, 0),
        (202, 5, 1, 1),
    ],
    "train_lines": [(104, 1, 1, 1), (104, 5, 2, 0)],
    "recommendation_requests": [(1, 2, datetime(2025, 3, 2, 12))],
}

EDGE_CASE_NAMES = (
    None,
    "",
    "NA",
    "NaN",
    "0042",
    " padded ",
    "Tea",
    "tea",
    "Crème",
    "Crème",
    'Rolls, 6" size',
    '"quoted"',
    '""',
    "back\\slash\\",
    'escaped \\" quote',
    "two\nlines",
    "two\r\nlines",
    "carriage\rreturn",
    "#hash",
    "\U0001f350 pear",
    "ｚ wide",
    "long, " * 400,
)

EDGE_CASE_FILES = {
    1: [
        ORDERS_CSV_HEADER,
        "1,1,prior,1,0,0,",
        '"2","1","prior","2","3","4","5.5"',
        "3,1,NA,3,NA,NaN,NA",
        "4,1,,007,-1,24,-3",
        '5,1,"a ""b"", c",4,"",1,"NA"',
        "",
        ORDERS_CSV_HEADER,
        ",1,prior,1,0,0,1",
        "6,NA,prior,1,0,0,1",
        "7,1,prior,2147483648,0,0,1",
        "9223372036854775808,1,prior,1,0,0,1",
        "9223372036854775807,1,prior,1,0,0,1",
        "8,1,prior,1,0,0",
        "9,1,prior,1,0,0,1,",
        '10,1,pri"or,1,0,0,1',
        '11,1,"prior,1,0,0,1',
        '12,1,"prior"x,1,0,0,1',
        "13, 1,prior,1,0,0,1",
        "14,+1,prior,1,0,0,1",
        "15,1,prior,1.0,0,0,1",
        "16,1,prior,1,٣,0,1",
        "17,1,prior,1,0,0,1.",
        "18,1,prior,1,0,0,1e3",
        "1,1,prior ,9,1,1,1",
    ],
    2: [
        'note,"order_number",user_id,order_id,user_id',
        '"' + 'a ""long"", note ' * 2000 + '",5,6,2,7',
        ",1,2,900,x",
    ],
    3: ['order_id,"user_id,order_number', "20,1,1"],
    4: ["", "21,1,prior,1,0,0,1"],
    5: [ORDERS_CSV_HEADER],
    6: ["Order_ID,user_id,order_number", "22,1,1"],
}


def make_edge_case_shop() -> ShopData:
    """Build a dataset with skewed user, product and order keys and all allowed kinds of dirty data."""
    rng = random.Random(7)
    product_ids = [-3, 0, LARGE_ID, *range(1, 28)]
    orders, prior_lines, train_lines = [], [], []
    for user_id in [-1, LARGE_ID + 4, *range(1, 40)]:
        preferred_products = rng.sample(product_ids[:-2] + [999, None], 7)
        order_count = 120 if user_id == 5 else rng.randint(1, 9)
        for order_number in range(1, order_count + 1):
            order = _make_edge_case_order(
                rng, len(orders) + 1, user_id, order_number, order_count
            )
            orders.append(order)
            lines = _make_edge_case_lines(rng, order[0], preferred_products)
            (train_lines if order[2] == "train" else prior_lines).extend(lines)
    orders += [
        (LARGE_ID, 50, "test", 1, None, None, None),
        (LARGE_ID + 1, 51, "train", 2**31 - 1, 1, 1, math.nan),
        (LARGE_ID + 2, 52, "prior", 1, 1, 1, math.inf),
    ]
    prior_lines += [
        (LARGE_ID, 1, 1, 1),
        (LARGE_ID + 1, 1, 1, 1),
        (LARGE_ID + 2, None, 1, 0),
        (-8, 1, 1, 1),
    ]
    prior_lines += [(3, rng.choice(product_ids[:-2]), 1, 0) for _ in range(400)]
    prior_lines += [(3, 1, 1, 1)] * 300 + [(4, 26, None, None), (-8, 2, 2, 0)]
    train_lines += [(-9, 1, 1, 1), (2, 1, 1, 1)]

    start = datetime(2025, 3, 8, 22, 30)
    minute = timedelta(minutes=1)
    requests = [
        (
            n,
            rng.choice([5, 5, 50, 777, None, n % 40]),
            start + rng.randrange(400) * minute,
        )
        for n in range(60)
    ]
    return {
        "departments": [
            (1, "snacks"),
            (2, "snacks"),
            (3, None),
            (4, "Tea"),
            (5, "épices"),
        ],
        "aisles": [(1, "a, b "), (2, None), (3, "same"), (4, "same"), (5, "")],
        "products": [
            (
                product_id,
                EDGE_CASE_NAMES[index % len(EDGE_CASE_NAMES)],
                rng.choice([1, 2, 3, 4, 77, None]),
                rng.choice([1, 2, 3, 4, 5, 66, None]),
            )
            for index, product_id in enumerate(product_ids)
        ],
        "grocery_orders": rng.sample(orders, len(orders)),
        "prior_lines": rng.sample(prior_lines, len(prior_lines)),
        "train_lines": train_lines,
        "order_files": [
            (7, 2, "23,1,prior,1,0,0,1"),
            *make_order_file_rows(EDGE_CASE_FILES),
        ],
        "recommendation_requests": requests + requests[:10] + requests[:1] * 30,
    }


def make_order_file_rows(files: Mapping[int, Sequence[str]]) -> list[tuple]:
    """Build ``order_files`` rows from a mapping of file ID to lines."""
    return [
        (file_id, line_no, text)
        for file_id, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def write_table(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Write rows as one Parquet file with the named input table's schema."""
    schema = to_arrow_schema(INPUT_TABLES[table_name])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_shop(folder: Path, shop: ShopData) -> str:
    """Write all input tables and return the folder path. Tables missing from ``shop`` are empty."""
    for name in INPUT_TABLES:
        write_table(folder / f"{name}.parquet", name, shop.get(name, []))
    return str(folder)


def _make_edge_case_order(
    rng: random.Random, order_id: int, user_id: int, order_number: int, order_count: int
) -> tuple:
    if order_number == order_count:
        eval_set = rng.choice(["train"] * 4 + ["test", "train "])
    else:
        eval_set = rng.choice(["prior"] * 20 + ["Prior", "train", None])
    days_since_prior = rng.choice([0.0, 1.0, 2.5, 7.0, 7.0, 30.0, math.nan, None])
    return (
        order_id,
        user_id,
        eval_set,
        order_number + rng.choice([0] * 8 + [1]),
        rng.choice([*range(-1, 8), None]),
        rng.choice([0, 9, 9, 17, 24, None]),
        days_since_prior if order_number > 1 or user_id % 9 == 0 else None,
    )


def _make_edge_case_lines(
    rng: random.Random, order_id: int, preferred_products: Sequence[int | None]
) -> list[tuple]:
    product_ids = rng.choices(preferred_products, k=rng.randint(0, 4))
    product_ids += rng.choice(
        [[], [1], [1, 2, 3], [1, 2, 3, LARGE_ID], [7, 8], [8, 999]]
    )
    return [
        (
            order_id,
            product_id,
            rng.choice([cart_position] * 9 + [None]),
            rng.choice([0, 0, 1, 1, 1, None]),
        )
        for cart_position, product_id in enumerate(product_ids, start=1)
    ]
