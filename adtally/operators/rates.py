"""Realised monthly rates, and forecasts that carry the latest rates forward into open months."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.measures import deterministic_sum, sums
from adtally.rules import Rules

RATE_KEY = ("billing_format", "month", "measure")
MONTHLY_RATES = (
    "month_seller",
    "month_units",
    "month_gross",
    "month_paying_units",
    "unit_price",
    "seller_share",
    "paying_ratio",
)
FORECASTS = (
    "gross_forecast",
    "revenue_forecast",
    "developer_forecast",
    "seller_forecast",
)
BLENDED = ("gross_blended", "revenue_blended", "developer_blended", "seller_blended")

# Relative tolerance for the floating-point error that remains when invoices and credit notes cancel out.
_CANCELLATION_TOLERANCE = 1e-13


def realised_rates(
    ledger: DataFrame, rules: Rules, by: Sequence[str] = ()
) -> DataFrame:
    """Compute rates per billing format, month and measure from a ledger with actuals.

    Rates are repeated for each display ``format`` they occur in, along with its latest delivery ``date``.
    The windows run over pre-aggregated rows, whose count scales with formats and months rather than traffic volume.
    """
    totals = ledger.groupBy(*by, *RATE_KEY, "format").agg(
        F.max("date").alias("date"),
        deterministic_sum("gross_actual").alias("gross"),
        deterministic_sum("seller_actual").alias("seller"),
        F.sum(F.abs("gross_actual")).alias("turnover"),
        *sums("billable_units", "paying_units"),
    )
    measure_window = Window.partitionBy(*by, *RATE_KEY)
    all_measures_window = Window.partitionBy(*by, "billing_format", "month")
    gross = F.sum("gross").over(measure_window).cast("double")
    nets_to_zero = F.abs(gross) <= _CANCELLATION_TOLERANCE * F.sum("turnover").over(
        measure_window
    )
    seller = F.sum("seller").over(
        measure_window if rules.seller_share_by_measure else all_measures_window
    )
    monthly = totals.select(
        *by,
        *RATE_KEY,
        "format",
        "date",
        seller.cast("double").alias("month_seller"),
        F.sum("billable_units").over(measure_window).alias("month_units"),
        F.when(nets_to_zero, 0.0).otherwise(gross).alias("month_gross"),
        F.sum("paying_units").over(measure_window).alias("month_paying_units"),
    )
    return monthly.withColumns(
        {
            "unit_price": F.try_divide("month_gross", "month_paying_units"),
            "seller_share": F.try_divide("month_seller", "month_gross"),
            "paying_ratio": F.when(
                F.col("month_units") > 0,
                F.try_divide("month_paying_units", "month_units"),
            ),
        }
    )


def latest_known(rate_col: str) -> Column:
    """Aggregate ``realised_rates`` rows to the ``date`` and ``value`` of the latest non-null rate.

    Ties on date are broken by the greatest billing format, then the greatest measure.
    """
    candidate = F.struct(
        "date", "billing_format", "measure", F.col(rate_col).alias("value")
    )
    return F.max(F.when(F.col(rate_col).isNotNull(), candidate))


def last_rates(rates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each display format's latest known price and seller share, selected independently with no age limit."""
    price = latest_known("unit_price")
    share = latest_known("seller_share")
    return rates.groupBy(*by, "format").agg(
        price["value"].alias("last_unit_price"),
        price["date"].alias("price_date"),
        share["value"].alias("last_seller_share"),
        share["date"].alias("share_date"),
    )


def with_forecast(df: DataFrame, forecast_cutoff: Column, rules: Rules) -> DataFrame:
    """Add forecasts by pricing units delivered after the cutoff at the latest known rates. Self-promotion earns 0."""
    is_open = F.col("date") > forecast_cutoff
    price = F.when(is_open, F.col("last_unit_price"))
    seller_share = F.when(is_open, F.col("last_seller_share"))
    delivery_value = price * F.col("billable_units")
    gross = F.col("is_paid") * delivery_value
    net = gross * (1 - seller_share)
    return df.withColumns(
        {
            "forecast_unit_price": price,
            "forecast_seller_share": seller_share,
            "gross_forecast": gross,
            "revenue_forecast": net * F.col("platform_share"),
            "developer_forecast": net * (1 - F.col("platform_share")),
            "seller_forecast": (gross if rules.gate_seller_forecast else delivery_value)
            * seller_share,
        }
    )


def with_blend(df: DataFrame) -> DataFrame:
    """Add a blended column for each monetary measure, using the actual and falling back to the forecast."""
    measures = ("gross", "revenue", "developer", "seller")
    return df.withColumns(
        {
            f"{name}_blended": F.coalesce(f"{name}_actual", f"{name}_forecast")
            for name in measures
        }
    )
