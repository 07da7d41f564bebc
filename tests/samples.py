"""Builders for small test tables. All names, addresses and malformed values are synthetic."""

import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillstar.plans.staged import ID_COLUMNS, TYPED_COLUMNS, get_staging_attributes
from tillstar.tables import (
    CONTENT_KEYED_DIMENSIONS,
    DIMENSIONS,
    EXPORT_ARCHIVE,
    EXPORT_COLUMNS,
    FACT_SALES,
    STAGING,
    STAR_TABLES,
    Table,
)

HEADER = ",".join(EXPORT_COLUMNS)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(3,1)": pa.decimal128(3, 1),
}

# The fullwidth letter sorts before the emoji by code point, but after it in UTF-16.
TEXTS = [
    None,
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "b",
    "é",
    "é",
    "Ａ",
    "😀",
    "a|b",
    "x:y",
    "5%",
    "%00",
    'say "hi"',
]
TEXTS += ["two\nlines", "two\r\nlines", "back\\", "one, two", "#note", "😀" * 20]
COUNTRIES = (
    ["Veskia"] * 12
    + ["Ostra"] * 12
    + ["veskia", " Veskia", "Veski", "Vskia ", "Ostre", "Ostraa", "Õstra"]
)
COUNTRIES += ["Osta", "O", "", " ", None]
INTEGER_STRINGS = ["1", "2", "2", "-3", "+4", "007", " 5\t", "12.7", "-0.9"]
INTEGER_STRINGS += ["abc", "", None, "1,200", "1e2", "٣", "2147483648"]
AMOUNTS = [
    "9.99",
    "20",
    "-4.50",
    "0.005",
    "-0.005",
    "1.5e2",
    " 3.25\n",
    ".5",
    "$4",
    "NaN",
    "",
    None,
    "99999999.995",
]
RATINGS = ["4.5", "1", "3.25", "99.95", "good", None]
DATE_STRINGS = [
    "1/5/2024",
    "01/05/2024",
    "2/29/2024",
    "12/31/2023",
    "2/30/2024",
    "2024-01-05",
    "1/5/24",
    " 1/5/2024",
    "",
    None,
]
LOCAL_IDS = [str(number) for number in range(1, 13)]
LOCAL_IDS += ["1", "1", "1000", "003", " 4", "5.9", "0", "1001", "-1", "x", None]

# File ids in three different blocks, plus one whose global ids overflow a bigint.
FILE_IDS = [0, 1, 1, 2, 10_000, 2**40, 2**63 - 1]
KNOWN_IDS = [
    1,
    2,
    3,
    1001,
    1002,
    1003,
    2005,
    10_000_001,
    10_000_002,
    2**40 * 1000 + 1,
    -7,
]

# Two strings with the same CRC-32. They still collide when the same suffix is appended.
CHECKSUM_COLLISION_PAIR = ("plumless", "buckeroo")


def write_table(path: Path, table: Table, rows: list[dict]) -> None:
    """Write rows to a single Parquet file, filling missing columns with nulls."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in table.types.items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder: Path, rows_by_table: dict[Table, list[dict]]) -> str:
    """Write all input tables. Tables missing from ``rows_by_table`` are written empty."""
    for table in (EXPORT_ARCHIVE, STAGING, *STAR_TABLES):
        write_table(
            folder / f"{table.name}.parquet", table, rows_by_table.get(table, [])
        )
    return str(folder)


def write_corpus(folder: Path, texts: list[str | None]) -> Path:
    """Write the texts to both the ``documents`` and ``pages`` tables."""
    documents = Table("documents", {"doc_id": "bigint", "text": "string"})
    pages = Table("pages", {"page_id": "bigint", "url": "string", "html": "string"})
    rows = [
        {
            "doc_id": index,
            "text": text,
            "page_id": index,
            "url": f"https://shop.example/{index}",
            "html": text,
        }
        for index, text in enumerate(texts)
    ]
    for table in (documents, pages):
        write_table(folder / f"{table.name}.parquet", table, rows)
    return folder


def make_sale(sale_id: int, amount: str | None = "1.00", **columns) -> dict:
    return {"sale_id": sale_id, "total_price": amount and Decimal(amount), **columns}


def make_staging_row(file_id: int, local_id: int | str | None, **columns) -> dict:
    """Build a staging row that uses ``local_id`` as its sale, customer, seller and product id."""
    return {
        "file_id": file_id,
        **dict.fromkeys(ID_COLUMNS, local_id and str(local_id)),
        **columns,
    }


def csv_record(row: dict) -> str:
    def format_field(value: str | None) -> str:
        needs_quotes = value == "" or any(
            character in (value or "") for character in '",\r\n'
        )
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value or ""

    return ",".join(format_field(row.get(name)) for name in EXPORT_COLUMNS)


def make_csv_text(rows: list[dict], header: str = HEADER) -> str:
    return "".join(f"{line}\n" for line in [header, *map(csv_record, rows)])


def write_exports(folder: Path, files: dict[str, str]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(content.encode())
    return str(folder)


def _generate_staging_rows(rng: random.Random, count: int) -> list[dict]:
    values_by_type = {
        "bigint": LOCAL_IDS,
        "int": INTEGER_STRINGS,
        "decimal(10,2)": AMOUNTS,
        "decimal(3,1)": RATINGS,
        "date": DATE_STRINGS,
    }
    dimension_rows = [[rng.choice(TEXTS) for _ in range(7)] for _ in range(6)] + [
        [None] * 7,
        [""] * 7,
    ]
    dimension_rows += [
        ["a|b", "c", *"defgh"],
        ["a", "b|c", *"defgh"],
        *[[name, *"cdefgh"] for name in CHECKSUM_COLLISION_PAIR],
    ]
    dimension_rows += [["x" * 201, *"cdefgh"]] + [dimension_rows[0]] * 6
    rows = []
    for _ in range(count):
        row = {
            name: rng.choice(values_by_type.get(TYPED_COLUMNS.get(name), TEXTS))
            for name in EXPORT_COLUMNS
        }
        for dimension in CONTENT_KEYED_DIMENSIONS:
            row.update(
                zip(get_staging_attributes(dimension), rng.choice(dimension_rows))
            )
        rows.append({"file_id": rng.choice(FILE_IDS), **row})
    return (
        rows
        + rows[:20]
        + [{**row, "sale_quantity": "8", "product_size": None} for row in rows[20:40]]
    )


def _generate_archive_rows(rng: random.Random) -> list[dict]:
    def make_records(count: int) -> list[dict]:
        return _generate_staging_rows(rng, count)[:count]

    mixed_eol_lines = [
        csv_record(row) + rng.choice(["\n", "\r\n", "\n\n", "\r\n\r\n"])
        for row in make_records(30)
    ]
    files = {
        "till (1).csv": make_csv_text(make_records(40)),
        "till (1) copy.CSV": make_csv_text(make_records(5)),
        "till (east) (007) (2).csv": "\r\n\n"
        + HEADER
        + "\r\n"
        + "".join(mixed_eol_lines).rstrip("\r\n"),
        "till (30000).csv": make_csv_text(
            make_records(20), ",".join(f'"{name}"' for name in EXPORT_COLUMNS)
        ),
        "till.csv": f'{HEADER}\n1,short\n \n""\n{"," * 49}\n{"2," * 60}\n3,nul\0,￿,"￿\0"\n4,"cr\r"\r\n',
        "till (99999999999999999999).csv": make_csv_text(make_records(3)),
        "_odd: [name] 100%20+/é (5).csv": make_csv_text(make_records(3)),
        "header only (2).csv": HEADER,
        "no header (10000).csv": make_csv_text(
            make_records(3), csv_record(make_records(1)[0])
        ),
        "reordered (6).csv": make_csv_text(
            make_records(3), ",".join(reversed(EXPORT_COLUMNS))
        ),
        "one column more (6).csv": make_csv_text(make_records(3), HEADER + ","),
        "nothing (8).csv": "",
        "blank (8).csv": "\n\r\n",
        "till (9).csv.bak": make_csv_text(make_records(3)),
        "notes.txt": "call the supplier",
    }
    latest_arrival = datetime(2024, 7, 1, 12, 0, 0, 123456, timezone.utc)
    return [
        {
            "file_name": name,
            "arrived_at": latest_arrival - timedelta(days=40 * index),
            "content": content,
        }
        for index, (name, content) in enumerate(files.items())
    ]


def _generate_dimension_rows(
    rng: random.Random, dimension: Table, ids: list[int]
) -> list[dict]:
    values_by_type = {
        "string": TEXTS,
        "int": [None, 0, 3, 3, 40, -1],
        "decimal(10,2)": [
            None,
            Decimal("0.00"),
            Decimal("2.50"),
            Decimal("9.99"),
            Decimal("10.00"),
        ],
        "decimal(3,1)": [None, Decimal("1.0"), Decimal("4.5"), Decimal("4.5")],
        "date": [None, date(2020, 2, 29), date(1900, 1, 1)],
    }
    values_by_column = {
        "country": COUNTRIES,
        "name": TEXTS[:8] + ["x:y", "5%", "😀", "Ａ"],
        "category": [None, "", "toys", "toys", "Toys", "x:y"],
        "email": [
            None,
            " ",
            *[
                f"{letter}{number}@shop.example "
                for letter in "nN"
                for number in range(40)
            ],
        ],
        "phone": [
            None,
            "n/a",
            *[f"{prefix}{number}" for prefix in ("+0 ", "(0)") for number in range(30)],
        ],
        "first_name": ["Ann", " ann", None],
        "last_name": ["Öz", "öz", ""],
        "postal_code": ["1", "2", "3", None, "😀" * 20, "9" * 21],
        "description": [None, "", "long\n" * 8000],
    }
    types = dimension.types
    return [
        {
            dimension.id: key,
            **{
                name: rng.choice(
                    values_by_column.get(name, values_by_type[types[name]])
                )
                for name in dimension.attributes
            },
        }
        for key in ids
    ]


def _generate_sales_rows(rng: random.Random, ids: list[int]) -> list[dict]:
    foreign_keys = [1001] * 30 + ids[:55] + [None, None, 4, 1004, 77_777]
    sale_dates = [
        date(2022, 11, 1) + timedelta(days=offset)
        for offset in (0, 1, 27, 28, 59, 60, 61, 62, 120, 365, 400, 426)
    ]
    amounts = [
        "0.01",
        "0.02",
        "-0.03",
        "0.00",
        "19.99",
        "-19.99",
        "5.00",
        "99999999.99",
        None,
    ]
    sale_ids = [
        file_id * 1000 + local_id
        for file_id in (0, 1, 10_000)
        for local_id in range(2, 300)
    ]
    rows = [
        make_sale(
            sale_id,
            rng.choice(amounts),
            **{dimension.id: rng.choice(foreign_keys) for dimension in DIMENSIONS},
            sale_date=rng.choice([*sale_dates, None]),
            quantity=rng.choice([None, 0, 1, 1, 2, -1, 2**31 - 1]),
        )
        for sale_id in sale_ids
    ]
    bulk_orders = {1: range(0, 100), 2: range(80, 150), 3: range(140, 230)}
    for customer_id, product_offsets in bulk_orders.items():
        basket_key = {
            "customer_id": customer_id,
            "store_id": 2,
            "sale_date": sale_dates[0],
        }
        rows += [
            make_sale(
                50_000 * customer_id + offset,
                None,
                product_id=ids[0] + 5000 + offset,
                **basket_key,
            )
            for offset in product_offsets
        ]
    return rows


def generate_edge_case_tables() -> dict[Table, list[dict]]:
    """Generate tables with nulls, ties, duplicates and hot keys, using ids that span several blocks."""
    rng = random.Random(7)
    ids = KNOWN_IDS + list(range(5001, 5050))
    dimensions = {
        dimension: _generate_dimension_rows(rng, dimension, ids)
        for dimension in DIMENSIONS
    }
    return {
        EXPORT_ARCHIVE: _generate_archive_rows(rng),
        STAGING: _generate_staging_rows(rng, 400),
        FACT_SALES: _generate_sales_rows(rng, ids),
        **dimensions,
    }
