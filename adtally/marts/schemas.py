"""Schemas of the traffic and revenue marts, in stored column order. See the README for column definitions."""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
)

from adtally.sources.schemas import schema_of

_DATE = DateType()
_LONG = LongType()
_TEXT = StringType()
_DOUBLE = DoubleType()
_INVOICED = DecimalType(28, 2)

TRAFFIC_SCHEMA = schema_of(
    date=_DATE,
    format=_TEXT,
    pad_id=_LONG,
    block_id=_LONG,
    format_group=_TEXT,
    bp_format=_TEXT,
    model=_TEXT,
    surface_group=_TEXT,
    app_id=_TEXT,
    space_id=_TEXT,
    requests=_LONG,
    impressions=_LONG,
    clicks=_LONG,
    channel=_TEXT,
)

REVENUE_SCHEMA = schema_of(
    id=_LONG,
    date=_DATE,
    pad_id=_LONG,
    block_id=_LONG,
    adv_format=_TEXT,
    eid2=_TEXT,
    app_id=_TEXT,
    space_id=_TEXT,
    flight_id=_TEXT,
    income_source=_TEXT,
    campaign=_TEXT,
    loads=_LONG,
    impressions=_LONG,
    viewable_impressions=_LONG,
    complete_views=_LONG,
    clicks=_LONG,
    month=_DATE,
    measure=_TEXT,
    billable_units=_LONG,
    platform_share=_DOUBLE,
    app_name=_TEXT,
    campaign_units=_LONG,
    campaign_net=_INVOICED,
    revenue_actual=_DOUBLE,
    format=_TEXT,
    format_group=_TEXT,
    model=_TEXT,
    surface_group=_TEXT,
    bp_format=_TEXT,
    developer_actual=_DOUBLE,
    campaign_gross=_INVOICED,
    campaign_seller=_INVOICED,
    gross_actual=_DOUBLE,
    seller_actual=_DOUBLE,
    paying_units=_LONG,
    month_seller=_DOUBLE,
    month_units=_LONG,
    month_gross=_DOUBLE,
    month_paying_units=_LONG,
    unit_price=_DOUBLE,
    seller_share=_DOUBLE,
    paying_ratio=_DOUBLE,
    forecast_unit_price=_DOUBLE,
    forecast_seller_share=_DOUBLE,
    is_paid=IntegerType(),
    revenue_forecast=_DOUBLE,
    developer_forecast=_DOUBLE,
    gross_forecast=_DOUBLE,
    seller_forecast=_DOUBLE,
    revenue_blended=_DOUBLE,
    developer_blended=_DOUBLE,
    seller_blended=_DOUBLE,
    gross_blended=_DOUBLE,
    sum_app=_DOUBLE,
    client=_TEXT,
    channel=_TEXT,
)
