"""Generate a small dataset of edge cases that the table schemas allow.

All names, addresses and malformed values are synthetic. The data covers fractional cents, ties,
nulls in every nullable column, keys that are not hashes, a hot key with a third of the rows,
oversized baskets, and a long chain of linked customers.
"""

from __future__ import annotations

import csv
import datetime as dt
import random

from support import csv_text

from tillhouse.functions.keys import KEY_SEPARATOR
from tillhouse.model import (
    CONVERTED_TYPES,
    CUSTOMER,
    ENTITIES,
    FEED_COLUMNS,
    FEED_TYPES,
)

AMOUNTS = [
    0.0,
    0.005,
    -0.005,
    1.005,
    2.675,
    0.1 + 0.2,
    10.0,
    10.0,
    10.01,
    -19.99,
    1234567890.125,
]
TEXTS = [
    "",
    " ",
    "a",
    "A",
    " a ",
    "b",
    "a||b",
    "é",
    "é",
    "ß",
    "😀",
    "￮",
    'say "hi", x\ny\\',
]
NUMBER_TEXTS = [
    *(
        "12",
        " 12 ",
        "12.7",
        "12.",
        "-12.7",
        ".5",
        "+7",
        "007",
        "12.00",
        "3000000000",
        "1e3",
    ),
    *(
        "9223372036854775808",
        "1e999",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        ".",
        "-",
        " ",
        "",
        "1 2",
    ),
    *("12,50", "$19.99", "\t5", "5\n", "١٢"),
]
DATE_TEXTS = [
    *(
        "1/2/2021",
        "01/02/2021",
        "12/31/2024",
        "2/29/2024",
        "2/29/2023",
        "13/1/2021",
        "0/1/2021",
    ),
    *(
        "1/2/21",
        "2021-01-02",
        " 1/2/2021",
        "1/2/2021 ",
        "1/2/2021 x",
        "1/2/0000",
        "1/1/1500",
        "",
    ),
]
FIRST_DAY = dt.date(2021, 11, 20)


class _RandomDataGenerator(random.Random):
    def maybe(self, values, null_rate: float = 0.12):
        return None if self.random() < null_rate else self.choice(values)

    def skewed(self, prefix: str, num_keys: int) -> str:
        return f"{prefix}{0 if self.random() < 1 / 3 else self.randrange(num_keys)}"

    def value(self, dtype: str):
        dates = [
            FIRST_DAY + dt.timedelta(offset)
            for offset in (0, 1, 30, 61, 62, 400, 7000, -19000)
        ]
        values_by_type = {"string": TEXTS, "double": AMOUNTS, "date": dates}
        return self.maybe(values_by_type.get(dtype, [-1, 0, 1, 1, 2, 19, 120, 999]))


def _generate_star_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    def generate_dimension(entity, num_rows: int) -> list[dict]:
        rows = [
            {name: rng.value(dtype) for name, dtype in entity.column_types.items()}
            for _ in range(num_rows)
        ]
        for i, row in enumerate(rows):
            row[entity.key] = f"{entity.name}{i}"
            if entity.parents:
                row["supplier_key"] = rng.skewed("supplier", 6)
        return rows

    row_counts = {
        "customer": 90,
        "seller": 12,
        "product": 150,
        "store": 9,
        "supplier": 7,
    }
    tables = {
        f"wh_{entity.name}s": generate_dimension(entity, row_counts[entity.name])
        for entity in ENTITIES
    }
    for i, row in enumerate(tables["wh_customers"][:40]):
        row["customer_email"] = f"{' Link' if i % 2 else 'link'}{i // 2}@example.com"
        row["customer_first_name"] = row["customer_last_name"] = "Link"
        row["customer_postal_code"] = str((i + 1) // 2)
    for row in tables["wh_products"][:12]:
        row |= dict.fromkeys(
            ("product_brand", "product_material", "product_color", "product_size")
        )
        row |= {
            "product_name": rng.choice(["Ball", " ball"]),
            "product_category": "Toy",
        }

    days = [FIRST_DAY + dt.timedelta(rng.randrange(800)) for _ in range(120)]
    tables["wh_dates"] = [{}] + [
        {
            "date_key": i,
            "full_date": rng.maybe([day], 0.05),
            "year": rng.maybe([day.year], 0.05),
            "month": rng.maybe([day.month], 0.05),
        }
        for i, day in enumerate(days)
    ]
    for row in tables["wh_dates"][1:]:
        row["quarter"] = row["month"] and (row["month"] + 2) // 3
    for row in tables["wh_customers"][::2]:
        row["customer_pet_type"] = "cat"

    def generate_sale(**overrides) -> dict:
        foreign_keys = {
            f"{name}_key": rng.skewed(name, count + 2)
            for name, count in row_counts.items()
        }
        return foreign_keys | {
            "source_sale_id": rng.maybe(range(50)),
            "date_key": rng.maybe(range(len(days) + 3), 0.05),
            "sale_quantity": rng.value("int"),
            "sale_total_price": rng.value("double"),
            **overrides,
        }

    def generate_basket(date_key: int, product_ids) -> list[dict]:
        basket_keys = {
            "customer_key": "customer0",
            "store_key": "store0",
            "date_key": date_key,
        }
        return [
            generate_sale(product_key=f"product{i}", **basket_keys) for i in product_ids
        ]

    sales = [generate_sale() for _ in range(900)]
    sales += (
        generate_basket(1, range(0, 140))
        + generate_basket(2, range(70, 150))
        + generate_basket(3, [*range(64), 75, 76, 77])
    )
    for date_key in range(4, 8):
        sales += generate_basket(
            date_key, [70, 71, 72, 145][: date_key - 3]
        ) + generate_basket(date_key + 10, [5, 100, 149])
    tables["wh_sales"] = sales + sales[:40] + sales[:1] * 250
    return tables


def _generate_staged_sales(rng: _RandomDataGenerator) -> list[dict]:
    natural_keys = {
        entity: [
            {name: rng.value("string") for name in entity.natural_key}
            for _ in range(12)
        ]
        for entity in ENTITIES
    }
    colliding_keys = [
        ("a", None, "b"),
        ("a", "b", None),
        (f"a{KEY_SEPARATOR}b", None, None),
        (None,) * 3,
    ]
    natural_keys[CUSTOMER] += [
        dict.fromkeys(CUSTOMER.natural_key) | dict(zip(CUSTOMER.natural_key, parts))
        for parts in colliding_keys
    ]
    load_times = [
        dt.datetime(2021, 11, day, hour, tzinfo=dt.timezone.utc)
        for day in (20, 27, 28)
        for hour in (0, 23)
    ]
    sales = []
    for _ in range(400):
        sale = {name: rng.value(dtype) for name, dtype in FEED_TYPES.items()}
        for entity in ENTITIES:
            sale |= (
                natural_keys[entity][0]
                if rng.random() < 1 / 3
                else rng.choice(natural_keys[entity])
            )
        sales.append(
            sale | {"id": rng.maybe(NUMBER_TEXTS), "loaded_at": rng.choice(load_times)}
        )
    redelivered_sales = [sale | {"loaded_at": load_times[-1]} for sale in sales[:30]]
    sales += redelivered_sales + sales[:1] * 150
    rng.shuffle(sales)
    return sales


def _generate_feed_record(rng: _RandomDataGenerator) -> dict:
    def generate_raw_value(column: str):
        if column not in CONVERTED_TYPES:
            return rng.maybe([*TEXTS, "two\r\nlines", "#hash", "null"])
        candidates = DATE_TEXTS if CONVERTED_TYPES[column] == "date" else NUMBER_TEXTS
        is_price = column in ("sale_total_price", "product_price")
        return rng.maybe(
            candidates[:3]
            if rng.random() < 0.85
            else candidates[: 11 if is_price else None]
        )

    return {column: generate_raw_value(column) for column in FEED_COLUMNS}


def _generate_feed_files(rng: _RandomDataGenerator) -> list[dict]:
    def generate_csv(columns=FEED_COLUMNS, **dialect) -> str:
        return csv_text(
            [_generate_feed_record(rng) for _ in range(8)], columns, **dialect
        )

    def replace_header(header: str, text: str) -> str:
        return header + text[text.index("\n") :]

    header = ",".join(FEED_COLUMNS)
    standard_csv = generate_csv()
    unknown_columns = [f"note_{i}" for i in range(30)]
    contents = [
        standard_csv,
        standard_csv,
        "﻿" + generate_csv(quoting=csv.QUOTE_ALL, lineterminator="\r\n"),
        "\r\n\r\n"
        + generate_csv(lineterminator="\r\n")
        + "\r\n7,1/2/2021\r\n8,\r\n9,1/2/2021\n",
        "﻿\n" + generate_csv().rstrip("\n"),
        generate_csv() + f"\n \n{header}\n,\n" + "1," * 60 + "surplus\n",
        replace_header(
            ",".join(f" {name.upper()}\t" for name in FEED_COLUMNS), generate_csv()
        ),
        generate_csv(FEED_COLUMNS[::-1], lineterminator="\r\n"),
        generate_csv(FEED_COLUMNS[:-1]),
        generate_csv([*FEED_COLUMNS, "note"]),
        generate_csv([*unknown_columns, *FEED_COLUMNS]),
        replace_header(f"{header},", generate_csv()),
        replace_header(header.replace("store_name", "ID"), generate_csv()),
        replace_header(header.replace("sale_date", '"sale,\ndate"'), generate_csv()),
        "a,b\n1,2\n",
        header,
        "",
        "﻿",
        "\n\r\n",
    ]
    file_names = [f"export ({i}).csv" for i in range(len(contents))]
    file_names[:4] = [
        "_hidden.csv",
        ".dot/slash é 100%+[1].csv",
        "x" * 300 + ".csv",
        ".csv",
    ]
    files = [
        *zip(file_names, contents),
        ("upload.csv.tmp", standard_csv),
        ("LOUD.CSV", generate_csv()),
    ]
    arrived_at = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    return [
        {
            "file_id": 5 - i,
            "file_name": name,
            "arrived_at": arrived_at,
            "content": content,
        }
        for i, (name, content) in enumerate(files)
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    return {
        **_generate_star_tables(rng),
        "staged_sales": _generate_staged_sales(rng),
        "feed_records": [
            _generate_feed_record(rng) | {"record_id": i} for i in range(400)
        ],
        "feed_files": _generate_feed_files(rng),
    }
