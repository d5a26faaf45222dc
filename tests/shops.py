"""Small retail test datasets. All names, contact details and malformed lines are synthetic."""

import random
from collections.abc import Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.sources.retail import SCHEMAS

Extracts = Mapping[str, list[tuple]]

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(5,2)": pa.decimal128(5, 2),
}

FLEET_ORDER_ID = 5

EDGE_CASE_TEXTS = [
    *(None, "", " ", "NA", "null", "\\N", "00123", " padded ", "#hash", "tab\there"),
    *('a "q", b', '"', '""', "back\\slash", "ends in \\", '\\"'),
    *("two\nlines", "windows\r\nbreak", "lone\rreturn", "\n"),
    *("e\u0301", "é", "ゼ\U0001f600", "\ufeffmark", "long " * 8000),
]


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    fields = (field.split() for field in SCHEMAS[name].split(", "))
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_extracts(data_dir: Path, extracts: Extracts) -> str:
    """Write every source table as Parquet. Tables missing from ``extracts`` are written empty."""
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, extracts.get(name, []))
    return str(data_dir)


def append_extracts(data_dir: Path, extracts: Extracts, batch_id: int) -> str:
    """Append one Parquet file to each table in ``extracts``. The tables must be stored as directories."""
    for name, rows in extracts.items():
        write_table(
            data_dir / f"{name}.parquet" / f"delivery-{batch_id}.parquet", name, rows
        )
    return str(data_dir)


def corner_shop() -> Extracts:
    """Build a 20-order dataset small enough to verify by hand.

    Orders 16 to 20 are each excluded from the sales fact table for a different reason.
    """
    recorded_at = datetime(2024, 12, 1)
    orders = [
        *(
            (1, 1, "2024-05-31", 1),
            (2, 1, "2024-05-31", 2),
            (3, 2, "2023-01-15", 1),
            (4, 3, "2023-06-30", 1),
        ),
        *(
            (5, 4, "2023-12-31", 2),
            (6, 5, "2024-06-01", 2),
            (7, 6, "2024-01-10", 1),
            (8, 6, "2024-02-29", 1),
        ),
        *(
            (9, 7, "2024-01-10", 2),
            (10, 7, "2024-03-31", 2),
            (11, 8, "2024-03-31", 1),
            (12, 8, "2024-04-01", 1),
        ),
        *((13, 9, "2023-01-15", 1), (14, 9, "2024-04-01", 2), (15, 9, "2024-06-01", 1)),
        *((16, None, "2024-07-01", 1), (17, 2, "2024-08-01", 9), (18, 2, None, 1)),
        *((19, 3, "2024-09-01", 1), (20, 3, "2024-10-01", 1)),
    ]
    # order, product, quantity, price, discount
    order_items = [
        *(
            (1, 1, 2, 1000, "0.20"),
            (1, 3, 1, 100, 0),
            (2, 2, 1, 500, "0.10"),
            (3, 3, 1, 100, 0),
        ),
        *(
            (4, 2, 1, 500, 0),
            (5, 1, 1, 1000, "0.05"),
            (6, 3, 3, 100, 0),
            (7, 1, 1, 1000, 0),
            (8, 2, 1, 500, 0),
        ),
        *(
            (9, 2, 1, 500, 0),
            (10, 3, 2, 100, 0),
            (11, 3, 1, 100, 0),
            (12, 3, 1, 100, 0),
            (12, 2, 1, 500, None),
        ),
        *((order, 1, 1, 1000, 0) for order in (13, 14, 15, 15, 16, 17, 18)),
        (20, 4, 1, 50, 0),
    ]
    return {
        "production_brands": [(1, "Alder"), (2, "Birch")],
        "production_categories": [(1, "Road"), (2, "Mountain"), (3, "Kids")],
        "production_products": [
            (1, "R1", 1, 1, 2023, Decimal(1000)),
            (2, "M1", 2, 2, 2023, Decimal(500)),
            (3, "K1", 1, 3, 2024, Decimal(120)),
            (4, "X1", 9, 1, 2024, Decimal(50)),
        ],
        "sales_stores": [(1, "North", "Albany", "NY"), (2, "South", "Austin", "TX")],
        "sales_customers": [
            (n, "Pat", f"Doe {n}", None, f"{n}@example.com", "Albany", "NY")
            for n in range(1, 11)
        ],
        "sales_orders": [
            (order, customer, day and date.fromisoformat(day), store, recorded_at)
            for order, customer, day, store in orders
        ],
        "sales_order_items": [
            (
                order,
                n,
                product,
                quantity,
                Decimal(price),
                None if discount is None else Decimal(discount),
                recorded_at,
            )
            for n, (order, product, quantity, price, discount) in enumerate(
                order_items, 1
            )
        ],
    }


def messy_shop(seed: int = 7) -> Extracts:
    """Generate a few hundred orders with frequent nulls, duplicate rows, duplicate keys and orphaned foreign keys.

    Timestamps fall on and around midnight and quarter ends to exercise the jobs' date boundaries.
    """
    rng = random.Random(seed)
    pick = rng.choice

    def maybe_null(value):
        return None if rng.random() < 0.06 else value

    def make_rows_with_duplicates(ids, row_factory) -> list[tuple]:
        rows = [row_factory(key) for key in ids for _ in range(pick([1] * 8 + [2]))]
        rows += rng.sample(rows, max(1, len(rows) // 12))
        return rng.sample(rows, len(rows))

    def make_timestamp(day: date) -> datetime:
        offset = timedelta(
            days=pick([0, 0, 0, 1, 1, 2, -1, 45]),
            microseconds=pick([0, 0, 1, -1, 4 * 10**10]),
        )
        return datetime.combine(day, datetime.min.time()) + offset

    def make_contact() -> tuple:
        number = rng.randrange(60)
        phone = pick(
            [f"(000) 555-01{number:02}", f"00055501{number:02}", "555-01", "n/a", None]
        )
        email = pick(
            [
                f" P{number}@Example.com ",
                f"p{number}@example.com",
                f"É{number}@x",
                "none",
                "",
                None,
            ]
        )
        state = maybe_null(pick(["NA", "ny", "NY"]))
        return (
            pick(EDGE_CASE_TEXTS),
            pick(["Doe", "Roe"]),
            phone,
            email,
            pick(EDGE_CASE_TEXTS),
            state,
        )

    def make_price() -> Decimal | None:
        return maybe_null(Decimal(pick(["0", "9.99", "20", "149.50", "9999999.99"])))

    boundary_dates = [
        date(2024, 6, 30),
        date(2024, 7, 1),
        date(2024, 9, 30),
        date(2024, 10, 1),
        date(2024, 12, 31),
    ]
    dates = [
        *boundary_dates,
        date(1900, 1, 1),
        date(2023, 12, 31),
        date(2024, 1, 1),
        date(2024, 2, 29),
    ]
    dates += [date(2021, 1, 1) + timedelta(days=rng.randrange(1400)) for _ in range(25)]
    order_dates = {order: pick(dates) for order in range(-2, 420)}
    discounts = [
        Decimal(text)
        for text in ("0", "0", "0.10", "1", "10", "33.33", "100", "150", "-5")
    ]

    def make_order_item(order: int) -> tuple:
        product = (
            rng.randrange(1, 75)
            if order == FLEET_ORDER_ID
            else pick([1, 2, 3, 4, 9, 10, rng.randrange(1, 70)])
        )
        quantity = maybe_null(pick([1, 1, 2, 5, 0, -3]))
        discount = maybe_null(pick(discounts))
        return (
            order,
            pick([1, 2, 3]),
            maybe_null(product),
            quantity,
            make_price(),
            discount,
            make_timestamp(order_dates[order]),
        )

    def make_order(order: int) -> tuple:
        customer = pick([1, rng.randrange(-1, 66), rng.randrange(-1, 66)])
        store = pick([1, 1, 1, 2, 2, 3, 99])
        return (
            order,
            maybe_null(customer),
            maybe_null(order_dates[order]),
            maybe_null(store),
            make_timestamp(order_dates[order]),
        )

    def make_product(key: int) -> tuple:
        brand, category = key % 6, key % 9
        if key > 10:
            brand = maybe_null(brand)
            category = maybe_null(category)
        return (
            key,
            pick(EDGE_CASE_TEXTS),
            brand,
            category,
            maybe_null(2024),
            make_price(),
        )

    def make_customer_edit(key: int) -> tuple:
        op = pick(["upsert", "upsert", "delete", "Delete"])
        contact = (None,) * 6 if op == "delete" else make_contact()
        return (
            key,
            pick([1, 2, rng.randrange(70)]),
            op,
            *contact,
            make_timestamp(pick(dates[:14])),
            make_timestamp(pick(dates[:14])),
        )

    categories = [
        "Locks",
        "Bags, Racks",
        "NA",
        "locks",
        None,
        "Locks",
        'Wheels 29"',
        "Misc. Parts",
    ]
    item_order_ids = [
        order
        for order in order_dates
        for _ in range(90 if order == FLEET_ORDER_ID else rng.randrange(7))
    ]
    edits = [make_customer_edit(key) for key in range(90)]
    return {
        "production_brands": [
            (1, "Alder"),
            (2, "alder "),
            (3, None),
            (4, "Alder"),
            (5, "Birch"),
            (5, "Øak"),
        ],
        "production_categories": [
            *enumerate(categories, 1),
            (2, "Bags, Racks"),
            (7, "Électriques"),
            (20, "Unused"),
        ],
        "production_products": make_rows_with_duplicates(range(1, 66), make_product),
        "sales_stores": [
            (1, "Web", None, None),
            (2, "Mill", "Ayr", "NA"),
            (2, "Old Mill", "Ayr", "na"),
            (3, "Mill", "", "NY"),
        ],
        "sales_customers": make_rows_with_duplicates(
            range(-1, 62), lambda key: (key, *make_contact())
        ),
        "sales_customer_edits": edits + rng.sample(edits, 10),
        "sales_orders": make_rows_with_duplicates(range(-2, 410), make_order),
        "sales_order_items": make_rows_with_duplicates(item_order_ids, make_order_item),
        "basket_uploads": _messy_uploads(rng),
    }


def _messy_uploads(rng: random.Random) -> list[tuple]:
    names = [
        "Locks",
        "Locks",
        '"Bags, Racks"',
        '"Bags, Racks"',
        '"Wheels 29"""',
        "NA",
        " Locks",
        "",
    ]
    bad_lines = [
        "",
        " ",
        ",",
        '1,"open',
        '1,in"side',
        '1,"closed"x',
        "1",
        "1,Locks,extra,more",
        ",Locks",
        '"",Locks',
    ]
    templates_by_header = {
        "order_id,category_name": "{order},{name}",
        '\ufeff"category_name",note,order_id': '{name},"a, ""b""",{order}',
        "order_id,order_id,category_name": '"{order}",0,{name}',
        "Order_ID,category_name": "{order},{name}",
        "order_id;category_name": "{order};{name}",
        '"order_id,category_name': "{order},{name}",
        None: "{order},{name}",
    }
    rows = [(99, 1, "empty.csv", "order_id,category_name")]
    for upload_id, (header, template) in enumerate(templates_by_header.items()):
        lines = [
            template.format(
                order=rng.choice(["01", *range(25)]), name=rng.choice(names)
            )
            for _ in range(30)
        ]
        lines = rng.sample(lines + bad_lines, len(lines + bad_lines))
        rows += [
            (upload_id, n, "till.csv", text)
            for n, text in enumerate([header, *lines], 1)
            if text is not None
        ]
    return rows
