"""Generate small snapshot directories of edge-case data: nulls, duplicates, ties, invalid values and malformed CSVs.

All content, including the deliberately corrupted text, is synthetic test data.
"""

import csv
import io
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")


def _ids(prefix: str, count: int) -> list[str]:
    """Return IDs skewed toward the first (a hot key), plus its case and whitespace variants and an empty ID."""
    variants = [f"{prefix.upper()}0", f" {prefix}0", ""]
    return (
        [f"{prefix}{i}" for i in range(count)]
        + [f"{prefix}0"] * (count // 3)
        + variants
    )


DAYS = [
    "2023-12-31",
    "2024-02-29",
    "2024-03-01",
    "2024-09-24",
    "2024-09-30",
    "2024-10-01",
    "2024-10-09",
    "2024-12-30",
]
TIMES = [
    *(
        f"{day}{time}"
        for day in DAYS
        for time in ("", " 00:00:01", "T09:00:00", " 23:59:59")
    ),
    *(
        " 2024-03-05 08:15:00 ",
        "01/03/2024 08:15:00",
        "31/04/2024 10:00:00",
        "2024-02-30 10:00:00",
        "n/a",
        "",
    ),
]
AMOUNTS = [
    "10",
    "10.0",
    "10.50",
    " 7.25 ",
    "0",
    "-0.0",
    "-3.9",
    "1e2",
    "199.99",
    "12,50",
    "-1,5",
    "1,234",
    "?",
    "",
]
SCORES = [
    "1",
    "2",
    "3",
    "4",
    "5",
    "4.0",
    "2.5",
    "0",
    "10",
    " 2 ",
    "n/a",
    "2024-03-01 00:00:00",
]
COMMENTS = [
    'so "so", really',
    "two\nlines",
    "two\r\nlines",
    "back\\slash\\",
    "  ",
    "#1 ótimo 🎉",
    "bad " * 2000,
]
ZIPS = ["01234", "1234", " 01234", "20000", "30000", "40000", "7", "abc", ""]
CITIES = [
    "São Tomé",
    "Sa\u0303o Tome\u0301",
    " SAO \t TOME ",
    "Vila",
    "vila",
    "Ｖila",
    "𝐕ila",
    " ",
    "",
]
STATES = ["AA", "AA", "BB", "aa", " BB ", ""]
CATEGORIES = ["toys", "toys", "garden", "TOYS", "Unknown", "café", " "]
COORDINATES = [
    "1.5",
    "1.50",
    "-23.25",
    "-10",
    "0",
    "0.0",
    "45",
    "90",
    "91",
    "-180",
    "181",
    "n/a",
]
ORDER_ITEM_IDS = ["1", "1", "2", "3", "4", "01"]

# Candidate values to sample for each data column, by dataset.
COLUMN_VALUES = {
    "orders": {
        "order_id": _ids("o", 90),
        "customer_id": _ids("c", 34),
        "order_status": ["delivered"] * 9
        + ["Delivered", " delivered", "shipped", "canceled"],
        "order_purchase_timestamp": TIMES,
        "order_approved_at": TIMES,
        "order_delivered_carrier_date": TIMES,
        "order_delivered_customer_date": TIMES,
        "order_estimated_delivery_date": TIMES,
    },
    "order_items": {
        "order_id": _ids("o", 100),
        "order_item_id": ORDER_ITEM_IDS,
        "product_id": _ids("p", 16),
        "seller_id": _ids("s", 8),
        "shipping_limit_date": TIMES,
        "price": AMOUNTS,
        "freight_value": AMOUNTS,
    },
    "order_payments": {
        "order_id": _ids("o", 100),
        "payment_sequential": ORDER_ITEM_IDS,
        "payment_type": ["card", "card", "CARD", "voucher"],
        "payment_installments": ["1", "3", "0", "2.5", "n/a"],
        "payment_value": AMOUNTS,
    },
    "order_reviews": {
        "review_id": _ids("r", 150),
        "order_id": [*_ids("o", 100), "2024-03-01 00:00:00"],
        "review_score": SCORES,
        "review_comment_title": COMMENTS[:-1],
        "review_comment_message": COMMENTS,
        "review_creation_date": TIMES,
        "review_answer_timestamp": TIMES,
    },
    "customers": {
        "customer_id": _ids("c", 30),
        "customer_unique_id": [*(f"u{i}" for i in range(900)), *["c1"] * 30],
        "customer_zip_code_prefix": ZIPS,
        "customer_city": CITIES,
        "customer_state": STATES,
    },
    "sellers": {
        "seller_id": _ids("s", 7),
        "seller_zip_code_prefix": ZIPS,
        "seller_city": CITIES,
        "seller_state": STATES,
    },
    "products": {
        "product_id": _ids("p", 14),
        "product_category_name": CATEGORIES,
        "product_photos_qty": ORDER_ITEM_IDS,
        "product_weight_g": AMOUNTS,
        "product_length_cm": ["20", "20.0"],
        "product_height_cm": ["5"],
        "product_width_cm": ["10", "0"],
    },
    "geolocation": {
        "geolocation_zip_code_prefix": ZIPS[:-2],
        "geolocation_lat": COORDINATES,
        "geolocation_lng": COORDINATES,
        "geolocation_city": CITIES,
        "geolocation_state": STATES,
    },
    "category_translation": {
        "product_category_name": CATEGORIES[:-2],
        "product_category_name_english": ["Toys", "Garden, outdoor"],
    },
}

STOCK_RECEIPT_VALUES = {
    "receipt_id": [*range(200), *[0] * 60],
    "product_id": _ids("p", 16),
    "seller_id": _ids("s", 8),
    "received_at": TIMES,
    "units": ["1", "2", "12.0", " 3 ", "0", "-2", "0.5", "n/a"],
}

# Some load timestamps fall exactly on the cutoffs used by the incremental queries.
LOAD_TIMESTAMPS = [
    datetime.fromisoformat(timestamp).replace(tzinfo=UTC)
    for timestamp in (
        *(
            "2024-01-02 02:00:00.123456",
            "2024-03-01 09:00",
            "2024-03-01 21:00",
            "2024-06-30 23:59:59.999999",
        ),
        *(
            "2024-07-01",
            "2024-09-30",
            "2024-10-01",
            "2024-10-09",
            "2024-12-01",
            "2024-12-29",
            "2025-01-01",
        ),
    )
]


def write_edge_case_snapshot(output_dir: Path, seed: int = 1, rows: int = 400) -> Path:
    """Write a snapshot with ``rows`` base rows per bronze table. If 0, the landing zone and audit log are empty too."""
    rng = random.Random(seed)
    landing_files, audit_entries = [], []
    for name, column_values in COLUMN_VALUES.items():
        lineage = [
            (rng.choice(LOAD_TIMESTAMPS), f"{name}_{rng.randrange(3)}.csv")
            for _ in range(rows)
        ]
        records = [
            (*record, *metadata)
            for record, metadata in zip(
                _records(rng, column_values, rows), lineage, strict=True
            )
        ]
        fields = [
            *_build_string_fields(*column_values),
            ("_ingestion_timestamp", TIMESTAMP_TYPE),
            *_build_string_fields("_source_file"),
        ]
        _write(output_dir, f"raw_{name}", records + records[: rows // 10], fields)
        if rows:
            landing_files += _generate_landing_files(rng, name, column_values)
            audit_entries += _generate_audit_entries(rng, name)
    receipts = [
        (*record, rng.choice(LOAD_TIMESTAMPS), "receipts.csv")
        for record in _records(rng, STOCK_RECEIPT_VALUES, rows)
    ]
    fields = [
        ("receipt_id", pa.int64()),
        *_build_string_fields(*list(STOCK_RECEIPT_VALUES)[1:]),
        ("_ingestion_timestamp", TIMESTAMP_TYPE),
    ]
    _write(
        output_dir,
        "raw_stock_receipts",
        receipts,
        [*fields, *_build_string_fields("_source_file")],
    )
    manifest = [
        (name, f"shop_{name}*.csv", "csv", "true", _get_delimiter(name))
        for name in ("inventory", *COLUMN_VALUES)
    ]
    manifest_fields = _build_string_fields(
        "table_name", "file_pattern", "file_format", "has_header", "field_delimiter"
    )
    _write(output_dir, "ingestion_config", manifest, manifest_fields)
    _write(
        output_dir,
        "landing_files",
        landing_files,
        [
            *_build_string_fields("file_path"),
            ("modified_at", TIMESTAMP_TYPE),
            *_build_string_fields("file_text"),
        ],
    )
    timestamp_fields = [
        ("load_start_time", TIMESTAMP_TYPE),
        ("load_end_time", TIMESTAMP_TYPE),
    ]
    result_fields = [
        *_build_string_fields("status"),
        ("records_inserted", pa.int64()),
        *_build_string_fields("error_message"),
    ]
    _write(
        output_dir,
        "ingestion_audit_log",
        audit_entries,
        [
            *_build_string_fields("log_id", "table_name"),
            *timestamp_fields,
            *result_fields,
        ],
    )
    return output_dir


def _records(
    rng: random.Random, column_values: dict[str, list[str]], count: int
) -> list[list[str | None]]:
    """Generate random records, many of which duplicate an earlier record exactly or with one value changed."""
    value_pools = list(column_values.values())
    records = []
    for _ in range(count):
        record = [
            None if rng.random() < 0.08 else rng.choice(pool) for pool in value_pools
        ]
        if records and rng.random() < 0.3:
            changed_index = rng.randrange(2 * len(value_pools))
            record = [
                record[i] if i == changed_index else old_value
                for i, old_value in enumerate(rng.choice(records))
            ]
        records.append(record)
    return records


def _generate_landing_files(
    rng: random.Random, name: str, column_values: dict[str, list[str]]
) -> list[tuple]:
    base_layout = list(column_values.items())
    layouts = [base_layout, base_layout[::-1], base_layout[:-1], base_layout]
    if name == "customers":
        layouts.append(
            [*base_layout[:2], ("customer_channel", ["web", "app"]), *base_layout[2:]]
        )
    csv_texts = [
        _generate_csv_text(rng, dict(layout), _get_delimiter(name), 12)
        for layout in layouts
    ]
    csv_texts += [
        csv_texts[0],
        _generate_csv_text(rng, column_values, _get_delimiter(name), 0),
        "",
    ]
    modified_times = [
        datetime(2025, 1, 12 + i // 2 * 4, tzinfo=UTC) for i in range(len(csv_texts))
    ]
    files = [
        (f"shop_{name}/part [{i}]{{a,b}}*+%20é.csv", modified_times[i], text)
        for i, text in enumerate(csv_texts)
    ]
    return [*files, (f"shop_{name}_old/unlisted.csv", modified_times[0], csv_texts[0])]


def _generate_csv_text(
    rng: random.Random, column_values: dict[str, list[str]], delimiter: str, count: int
) -> str:
    buffer = io.StringIO()
    writer = csv.writer(
        buffer, delimiter=delimiter, lineterminator=rng.choice(["\n", "\r\n"])
    )
    writer.writerow(column_values)
    for record in _records(rng, column_values, count):
        writer.writerow(
            rng.choice(
                [record] * 8 + [record[:-1], [*record, "surplus"], [*record, None], []]
            )
        )
    return buffer.getvalue()


def _generate_audit_entries(rng: random.Random, name: str) -> list[tuple]:
    entries = []
    for i, load_time in enumerate(LOAD_TIMESTAMPS + LOAD_TIMESTAMPS[:3]):
        end_time = load_time + timedelta(seconds=rng.choice([0, 5]))
        status = rng.choice(["SUCCESS", "SUCCESS", "SUCCESS", "FAILED", "success"])
        entries.append(
            (
                f"{name}-{i}",
                name,
                end_time,
                end_time,
                status,
                0,
                "" if status == "SUCCESS" else "it's down",
            )
        )
    return entries


def _get_delimiter(name: str) -> str:
    return ";" if name == "sellers" else ","


def _build_string_fields(*names: str) -> list[tuple]:
    return [(name, pa.string()) for name in names]


def _write(output_dir: Path, name: str, rows: list[tuple], fields: list[tuple]) -> None:
    schema = pa.schema(fields)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
    )
