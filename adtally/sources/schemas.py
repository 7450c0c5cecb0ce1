"""Declared schemas of the seven raw tables.

The sources enforce no key constraints: rows may be duplicated, and every column except ``load_date`` may be null.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

REQUESTS = "requests_report"
DELIVERY = "impressions_report"
PAYMENTS = "payment"
TERMS = "complete_views"
AUDIENCE = "xau_b2b2c"
FORMATS = "adv_format_mapping"
MODELS = "model_mapping"

# The two large fact tables, which record daily activity.
FACTS = (REQUESTS, DELIVERY)

_DATE = DateType()
_LONG = LongType()
_TEXT = StringType()
_MONEY = DecimalType(18, 2)


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    REQUESTS: schema_of(
        date=_DATE,
        pad_id=_LONG,
        block_id=_LONG,
        adv_format=_TEXT,
        eid2=_TEXT,
        app_id=_TEXT,
        space_id=_TEXT,
        requests=_LONG,
        load_date=_DATE,
    ),
    DELIVERY: schema_of(
        id=_LONG,
        date=_DATE,
        income_source=_TEXT,
        pad_id=_LONG,
        block_id=_LONG,
        adv_format=_TEXT,
        flight_id=_LONG,
        campaign=_TEXT,
        eid2=_TEXT,
        app_id=_TEXT,
        space_id=_TEXT,
        loads=_LONG,
        impressions=_LONG,
        viewable_impressions=_LONG,
        complete_views=_LONG,
        clicks=_LONG,
        load_date=_DATE,
    ),
    # ``amount`` is the gross amount; ``gross_revenue``, despite its name, is net of the selling agency's commission.
    PAYMENTS: schema_of(
        period1=_DATE,
        number1=_TEXT,
        id_im=_TEXT,
        rk_name=_TEXT,
        gross_revenue=_MONEY,
        amount=_MONEY,
        month_end=_DATE,
        end_date=_DATE,
        load_date=_DATE,
    ),
    TERMS: schema_of(flight_id=_LONG, month_=_DATE, measure=_TEXT),
    AUDIENCE: schema_of(
        server_received_date=_DATE,
        model=_TEXT,
        surface_group=_TEXT,
        active_users=_LONG,
        metric=_TEXT,
    ),
    FORMATS: schema_of(
        pad_id=_LONG,
        block_id=_LONG,
        adv_format1=_TEXT,
        block_inventar=_TEXT,
        bp_format=_TEXT,
        adv_format_com=_TEXT,
    ),
    MODELS: schema_of(eid2=_TEXT, model=_TEXT, surface_group=_TEXT),
}

# The expected unique key of each lookup table.
LOOKUP_KEYS = {
    MODELS: ("eid2",),
    FORMATS: ("pad_id", "block_id"),
    TERMS: ("flight_id", "month_"),
    AUDIENCE: ("server_received_date", "model", "metric"),
}

# Funnel metrics that the ad server reports for each delivery row, from ad load to click.
DELIVERY_COUNTS = (
    "loads",
    "impressions",
    "viewable_impressions",
    "complete_views",
    "clicks",
)


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def check_schema(
    table: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    """Raise ``SchemaError`` listing every missing column and type mismatch. Extra columns are allowed."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in expected_schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{table}.{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{table}.{field.name} is {actual_types[field.name]}, expected {expected_type}"
            )
    if errors:
        raise SchemaError("; ".join(errors))
