"""Synthetic traffic and revenue datasets, small enough to verify the results by hand."""

from decimal import Decimal

from adtally.sources.schemas import (
    AUDIENCE,
    DELIVERY,
    FORMATS,
    MODELS,
    PAYMENTS,
    REQUESTS,
    TERMS,
)
from tests.support.tables import BILLED_BY_VIEWS, day, records


def example_lookups() -> dict[str, list[dict]]:
    return {
        MODELS: records(
            "eid2 model surface_group",
            ("ex", "Model X", "TV"),
            ("ex2", "Model X02", "Partner"),
            ("ey", "Model Y", "Mobile"),
        ),
        FORMATS: records(
            "pad_id adv_format1 block_inventar bp_format adv_format_com",
            (1, "Rewarded Video", "Video", "in-app", "RV"),
            (2, "Banner", "Display", "platform", "BN"),
            block_id=1,
        ),
    }


def traffic_example() -> dict[str, list[dict]]:
    common = {"block_id": 1, "space_id": "s", "load_date": day(1, 4)}
    return example_lookups() | {
        AUDIENCE: records(
            "server_received_date model metric active_users",
            (day(1, 1), "Model X", "dau", 75),
            (day(1, 1), "Model X02", "dau", 25),
            (day(1, 1), "Model Y", "dau", 900),
            (day(1, 1), "Model X", "wau", 500),
            (day(1, 2), "Model X", "dau", 50),
            (day(1, 2), "Model X02", "dau", 50),
            (day(1, 3), "Model X02", "dau", 40),
        ),
        REQUESTS: records(
            "date pad_id eid2 app_id requests",
            (day(1, 1), 1, "ex", "a", 600),
            (day(1, 1), 1, "ex", "a", 400),
            (day(1, 1), 2, "ey", None, 200),
            (day(1, 1), None, "ez", "a", 7),
            (day(1, 2), 1, "ex", "a", 5),
            (day(1, 3), 1, "ex", "a", 80),
            **common,
        ),
        DELIVERY: records(
            "date pad_id eid2 app_id impressions clicks",
            (day(1, 1), 1, "ex", "a", 600, 30),
            (day(1, 1), 1, "ex2", "a", 100, 2),
            (day(1, 1), 2, "ey", None, 50, 1),
            (day(1, 1), None, "ez", "a", 3, 0),
            (day(1, 2), 2, "ex2", "a", 9, 0),
            **common,
        ),
    }


def invoice(
    flight: str, billing_format: str, gross: int | str, net: int | str, **overrides
) -> dict:
    """Build an invoice line, defaulting to the January billing period."""
    return {
        "id_im": flight,
        "number1": billing_format,
        "amount": Decimal(gross),
        "gross_revenue": Decimal(net),
        "period1": day(1, 1),
        "month_end": day(1, 31),
        "end_date": day(1, 31),
        "load_date": day(2, 22),
        **overrides,
    }


def february_invoice() -> dict:
    dates = {
        "period1": day(2, 1),
        "month_end": day(2, 29),
        "end_date": day(2, 29),
        "load_date": day(3, 22),
    }
    return invoice("10", "RV", 260, 200, **dates)


def revenue_example() -> dict[str, list[dict]]:
    return example_lookups() | {
        DELIVERY: records(
            "id date pad_id flight_id income_source impressions complete_views",
            (1, day(1, 10), 1, 10, "Com", 600, 300),
            (2, day(1, 20), 1, 10, "Com", 400, 100),
            (3, day(1, 15), 1, 20, "Com", 500, 200),
            (4, day(1, 12), 2, 30, "Special projects", 1000, 0),
            (5, day(1, 31), 2, 40, "Self-promo", 1000, 0),
            (6, day(2, 5), 1, 10, "Com", 200, 50),
            (7, day(2, 5), 2, 40, "Self-promo", 500, 0),
            (8, day(2, 6), 9, 50, "Com", 100, 0),
            (9, day(2, 1), 2, 30, "Special projects", 300, 0),
            block_id=1,
            eid2="ex",
            load_date=day(2, 7),
        ),
        TERMS: records("flight_id month_ measure", (20, day(1, 1), BILLED_BY_VIEWS)),
        PAYMENTS: [
            invoice("10", "RV", 700, 560),
            invoice("10", "RV", 300, 240),
            invoice("20", "RV", 600, 500),
            invoice("30", "BN", 500, 450),
            invoice("99", "BN", 70, 60),
        ],
    }
