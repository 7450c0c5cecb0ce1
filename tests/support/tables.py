"""Builders for raw test tables from Python rows. All names and amounts are synthetic."""

import calendar
import random
from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from adtally.sources.schemas import (
    AUDIENCE,
    DELIVERY,
    FORMATS,
    MODELS,
    PAYMENTS,
    REQUESTS,
    SCHEMAS,
    TERMS,
)

Rows = Mapping[str, Sequence[Mapping]]

BILLED_BY_VIEWS = "100% досмотр"
BILLED_BY_IMPRESSIONS = "показы"


def day(month: int, day_of_month: int) -> date:
    return date(2024, month, day_of_month)


def records(columns: str, *rows: Sequence, **constants) -> list[dict]:
    """Build row dictionaries from space-separated column names, row values and constant columns."""
    return [
        {**constants, **dict(zip(columns.split(), row, strict=True))} for row in rows
    ]


def make_arrow_table(table: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table]))


def make_dataframe(
    spark: SparkSession, table: str, rows: Sequence[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), SCHEMAS[table])


def write_tables(directory: Path, rows_by_table: Rows) -> str:
    """Write all seven tables as Parquet and return the directory. Omitted tables are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table, [])),
            directory / f"{table}.parquet",
            row_group_size=500,
        )
    return str(directory)


_MESSY_MODELS = records(
    "eid2 model surface_group",
    ("x1", "Model X", "TV"),
    ("x2", "Model X", "Box"),
    ("partner", "Model X02", "Partner"),
    ("both", "Model X", "TV"),
    ("both", "Model X02", "Devices"),
    ("twice", "Model Y", "Mobile"),
    ("twice", "Model Y", "Mobile"),
    ("bare", "Model Y", None),
    ("lower", "model x", "TV"),
    ("nameless", None, "Devices"),
    ("placeholder", "no data", "no data"),
    (None, "Model Y", "Mobile"),
)
_MESSY_FORMATS = records(
    "pad_id block_id adv_format1 block_inventar bp_format adv_format_com",
    (1, 1, "Rewarded Video", "Video", "in-app", "RV"),
    (1, 2, "Fullscreen(COM)", "Video", "in-app", "FS"),
    (1, 2, "Fullscreen(COM)", "Video", "in-app", "FS"),
    (2, 1, "Fullscreen(House)", "Video", "platform", "FS"),
    (2, 2, "Banner", "Display", None, "BN-S"),
    (2, 2, "Banner", "Display", "in-app", "bn-l "),
    (3, 1, None, None, "in-app", "BN-S"),
    (3, 2, "Подсказка", "Display", "platform", None),
    (3, 2, "Tile", "Display", "platform", "TILE"),
    (None, 1, "Rewarded Video", "Video", "in-app", "RV"),
)


def generate_messy_rows(seed: int, size: int = 3000) -> dict[str, list[dict]]:
    """Generate four months of random, messy rows keyed by table. Only the first three months are invoiced."""
    rng = random.Random(seed)
    days = [day(1, 1) + timedelta(offset) for offset in range(115)]
    flight_ids = list(range(1, 15))
    campaign_names = [
        f"{brand} | sale {n}" for brand in ("Orla", "Зима", "orla") for n in range(6)
    ] + [" ", " Orla | sale 1"]

    def skewed_choice(values: Sequence):
        return values[0] if rng.random() < 1 / 3 else rng.choice(values)

    def add_nulls_and_duplicates(rows: list[dict]) -> list[dict]:
        rows = [
            {
                k: None if k != "load_date" and rng.random() < 0.04 else v
                for k, v in r.items()
            }
            for r in rows
        ]
        return rows + rng.choices(rows, k=len(rows) // 12)

    def make_traffic_fields() -> dict:
        event_date = skewed_choice(days[40:] + days[:40])
        return {
            "date": event_date,
            "pad_id": skewed_choice([1, 2, 3, 4]),
            "block_id": skewed_choice([1, 2]),
            "adv_format": rng.choice(
                ["video", " Video", "БАННЕР", "баннер ", "", "tile"]
            ),
            "eid2": skewed_choice(
                [row["eid2"] for row in _MESSY_MODELS] + ["unlisted", ""]
            ),
            "app_id": skewed_choice(["hot", "a", "A", "b", "no data", "я", "😀", "￮"]),
            "space_id": skewed_choice(["s", "t"]),
            "load_date": event_date + timedelta(rng.choice([1, 1, 1, 2, 9, 45, -1])),
        }

    def make_delivery_row(row_id: int) -> dict:
        flight_id = skewed_choice(flight_ids)
        impressions = rng.choice([0, -3, *range(1, 400)])
        return make_traffic_fields() | {
            "id": row_id if rng.random() < 0.8 else rng.randrange(size),
            "income_source": skewed_choice(
                ["Com", "Com", "Special projects", "Self-promo", "com", "Com "]
            ),
            "flight_id": flight_id,
            "campaign": campaign_names[
                flight_id + rng.choice([0, 0, 0, flight_id % 4 * 2 - 1])
            ],
            "loads": impressions + 5,
            "impressions": impressions,
            "viewable_impressions": impressions - 2,
            "complete_views": impressions // 2,
            "clicks": rng.randrange(12),
        }

    def make_request_row() -> dict:
        return make_traffic_fields() | {
            "requests": rng.choice([0, -7, 20_000, *range(1, 90)])
        }

    def make_invoice_row() -> dict:
        month = rng.randint(1, 3)
        flight_id = skewed_choice(flight_ids + [99])
        gross = Decimal(rng.randrange(-3_000, 90_000)) / 100
        last_day = day(month, calendar.monthrange(2024, month)[1])
        name = rng.choice(campaign_names)
        return {
            "period1": day(month, rng.choice([1, 1, 17])),
            "number1": rng.choice(["RV", "RV", "FS", "BN-S", "bn-l ", "BN-L", " rv"]),
            "id_im": rng.choice(
                [
                    *[f"{flight_id}"] * 7,
                    f"00{flight_id}",
                    f"RK-{flight_id}-2",
                    "n/a",
                    "000",
                ]
            ),
            "rk_name": rng.choice([name, name.upper(), name[1:], f"{name}xyz"]),
            "gross_revenue": (gross * Decimal("0.85")).quantize(Decimal("0.01")),
            "amount": gross,
            # The last cutoff falls mid-month, so that month has rows on both sides of it.
            "month_end": last_day if month < 3 else day(3, 20),
            "end_date": last_day + timedelta(rng.randrange(60)),
            "load_date": last_day + timedelta(rng.choice([22, 25, 25, 55])),
        }

    audience_rows = [
        {
            "server_received_date": event_date,
            "model": model,
            "surface_group": "TV",
            "active_users": rng.choice([0, 25, 50, 50, 75, rng.randrange(1000)]),
            "metric": metric,
        }
        for event_date in days
        for model in ("Model X", "Model X02", "Model Y")
        for metric in ("dau", "wau", "mau", "DAU")
    ]
    term_rows = [
        {
            "flight_id": flight_id,
            "month_": day(month, rng.choice([1] * 9 + [15])),
            "measure": measure,
        }
        for flight_id in flight_ids
        for month in (1, 2, 3, 4)
        for measure in rng.choices(
            [BILLED_BY_VIEWS, BILLED_BY_IMPRESSIONS, "Показы"],
            k=rng.choice([0, 1, 1, 1, 2]),
        )
    ]
    return {
        DELIVERY: add_nulls_and_duplicates(
            [make_delivery_row(row_id) for row_id in range(size)]
        ),
        REQUESTS: add_nulls_and_duplicates([make_request_row() for _ in range(size)]),
        PAYMENTS: add_nulls_and_duplicates(
            [make_invoice_row() for _ in range(size // 8)]
        ),
        AUDIENCE: add_nulls_and_duplicates(audience_rows),
        TERMS: add_nulls_and_duplicates(term_rows),
        MODELS: _MESSY_MODELS,
        FORMATS: _MESSY_FORMATS,
    }
