"""The revenue mart: every delivery row with its invoiced, forecast and blended amounts."""

from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.dates import date_literal, in_month
from adtally.functions.measures import sums
from adtally.marts.schemas import REVENUE_SCHEMA
from adtally.operators import allocation, billing, rates
from adtally.operators.allocation import ACTUALS, PRICE_KEY
from adtally.operators.joins import (
    fits_broadcast,
    join_lookup,
    materialise_unless_small,
)
from adtally.operators.rates import BLENDED, FORECASTS, MONTHLY_RATES, RATE_KEY
from adtally.rules import DEFAULT_RULES, Rules
from adtally.session import get_shuffle_partitions
from adtally.sources.inputs import Source, open_inputs
from adtally.sources.schemas import DELIVERY, FORMATS, MODELS, PAYMENTS, TERMS
from adtally.sources.workspace import materialize

REVENUE_INPUTS = (DELIVERY, TERMS, PAYMENTS, MODELS, FORMATS)
MONEY = (*ACTUALS, *FORECASTS, *BLENDED)


class RevenueMart:
    """Prices delivery using the full delivery and invoice history.

    The first pass over delivery builds the ledger, from which all campaign totals and rates are derived. The
    second pass prices either individual ``rows`` or, for reports, ``summable`` rows. Reuse the instance to run
    several queries against the same ledger.

    Args:
        other_rates: The ``format_rates`` of the remaining months, if the delivery in ``source`` covers only a
            subset of complete months.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        rules: Rules = DEFAULT_RULES,
        other_rates: DataFrame | None = None,
    ) -> None:
        self.inputs = open_inputs(spark, source, REVENUE_INPUTS)
        self.rules = rules
        self._other_rates = other_rates
        self._delivery = billing.with_billing_labels(
            self.inputs.delivery, self.inputs.formats, rules
        )

    @cached_property
    def cutoffs(self) -> billing.Cutoffs:
        """The cutoff dates up to which delivery is settled and after which it is forecast."""
        return billing.Cutoffs(*billing.find_cutoffs(self.inputs.payments).first())

    @cached_property
    def actuals(self) -> DataFrame:
        """The ledger with invoiced amounts, containing a few rows per campaign, format and month."""
        return self._with_actuals(allocation.with_floating_totals(self._ledger))

    @cached_property
    def format_rates(self) -> DataFrame:
        """The realised rates per billing format, month, measure and display format."""
        return materialise_unless_small(rates.realised_rates(self.actuals, self.rules))

    @cached_property
    def monthly_rates(self) -> DataFrame:
        """The realised rates, deduplicated to one row per billing format, month and measure."""
        return self.format_rates.select(*RATE_KEY, *MONTHLY_RATES).distinct()

    @cached_property
    def all_rates(self) -> DataFrame:
        """The ``format_rates`` for the full history."""
        return (
            self.format_rates
            if self._other_rates is None
            else self.format_rates.unionByName(self._other_rates)
        )

    @cached_property
    def last_rates(self) -> DataFrame:
        """The rates used for forecasting, one row per display format."""
        return rates.last_rates(self.all_rates)

    def rows(self, where: Column | None = None) -> DataFrame:
        """Return one priced row per delivery row, with the mart's columns and ``billing_format``.

        ``where`` filters on source columns or labels and never affects prices.
        """
        if where is None:
            return self._mart_rows(self._delivery, self._campaigns)
        return self._with_mart_columns(
            self._price(self._labelled(where), self._campaigns)
        )

    def month(self, month_start: date | None) -> DataFrame:
        """Return the ``rows`` for one month (null dates for ``None``), joining only that month's campaigns."""
        month_filter = in_month("date", month_start)
        campaigns = allocation.campaign_totals(self._ledger.filter(month_filter))
        return self._mart_rows(self._delivery.filter(month_filter), campaigns)

    def summable(self, *dimensions: str, where: Column | None = None) -> DataFrame:
        """Return counts, ``row_count`` and amounts whose sums by ``dimensions`` match those of ``rows``.

        If the campaign table is too large to broadcast, delivery is pre-aggregated before the shuffle join. This
        is skipped for app-level dimensions, because grouping by app and campaign barely reduces the row count.
        """
        delivery = self._labelled(where).withColumn("row_count", F.lit(1).cast("long"))
        pre_aggregate = self._sums_first(dimensions)
        if pre_aggregate:
            keys = dict.fromkeys((*PRICE_KEY, *dimensions))
            max_date_agg = [] if "date" in keys else [F.max("date").alias("date")]
            delivery = delivery.groupBy(
                *keys, billing.cutoffs_passed(self.cutoffs).alias("cutoffs_passed")
            ).agg(
                *sums("row_count", "impressions", "complete_views", "clicks"),
                *max_date_agg,
            )
        # Aggregates don't need exact invoice totals, and dropping them lets more campaigns fit in a broadcast.
        priced = self._price(
            delivery, self._campaigns.drop(*billing.INVOICED), summed=pre_aggregate
        )
        return priced.selectExpr(
            *dimensions, "row_count", "impressions", "clicks", *MONEY
        )

    def totals(
        self,
        keys: Sequence[str],
        measures: Sequence[str],
        where: Column | None = None,
        together: Sequence[str] = (),
    ) -> DataFrame:
        """Sum ``measures`` by ``keys``, repartitioning by the subset of keys in ``together`` if given.

        These partitions are not coalesced by size, leaving headroom for a downstream step that multiplies rows.
        """
        df = self.summable(*keys, where=where)
        num_partitions = get_shuffle_partitions(self.inputs.spark)
        if together and self._sums_first(keys):
            # The rows are pre-aggregated, so one shuffle covers both repartitioning and the final aggregation.
            return (
                df.repartition(num_partitions, *together)
                .groupBy(*keys)
                .agg(*sums(*measures))
            )
        totals = df.groupBy(*keys).agg(*sums(*measures))
        return totals.repartition(num_partitions, *together) if together else totals

    def _sums_first(self, dimensions: Sequence[str]) -> bool:
        return {"app_name", "app_id", "space_id"}.isdisjoint(
            dimensions
        ) and not fits_broadcast(self._campaigns)

    @cached_property
    def _ledger(self) -> DataFrame:
        cutoffs_passed = billing.cutoffs_passed(self.cutoffs)
        summary = allocation.summarise_delivery(
            self._delivery, self.inputs.models, cutoffs_passed
        )
        invoices = billing.sum_invoices(self.inputs.payments)
        return materialize(
            allocation.build_ledger(summary, self.inputs.terms, invoices, self.rules)
        )

    @cached_property
    def _campaigns(self) -> DataFrame:
        return allocation.campaign_totals(self._ledger)

    def _labelled(self, where: Column | None) -> DataFrame:
        labelled = billing.with_dashboard_labels(
            self._delivery, self.inputs.models, self.rules
        )
        return labelled if where is None else labelled.filter(where)

    def _mart_rows(self, delivery: DataFrame, campaigns: DataFrame) -> DataFrame:
        """Build mart rows, adding dashboard labels after any shuffle because pricing does not depend on them."""
        priced = self._price(delivery, campaigns)
        return self._with_mart_columns(
            billing.with_dashboard_labels(priced, self.inputs.models, self.rules)
        )

    def _price(
        self, delivery: DataFrame, campaigns: DataFrame, *, summed: bool = False
    ) -> DataFrame:
        allocated = self._with_actuals(
            allocation.with_campaign_totals(
                delivery, campaigns, self.rules, summed=summed
            )
        )
        with_rates = join_lookup(allocated, self.last_rates, ["format"])
        return rates.with_blend(
            rates.with_forecast(
                with_rates, date_literal(self.cutoffs.forecast), self.rules
            )
        )

    def _with_mart_columns(self, priced: DataFrame) -> DataFrame:
        # Use a null-safe join: rows with a null billing format or measure also have monthly rates.
        with_rates = join_lookup(priced, self.monthly_rates, RATE_KEY, match_nulls=True)
        # Downstream consumers expect these two columns, although no source populates them.
        reserved_cols = {
            "sum_app": F.lit(None).cast("double"),
            "client": F.lit(None).cast("string"),
        }
        return with_rates.withColumns(reserved_cols).selectExpr(
            *REVENUE_SCHEMA.names, "billing_format"
        )

    def _with_actuals(self, billed: DataFrame) -> DataFrame:
        return allocation.with_actuals(
            billed, date_literal(self.cutoffs.settlement), self.rules
        )


def revenue_mart(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return every delivery row with its invoiced, forecast and blended amounts, without writing the mart."""
    return RevenueMart(spark, source, rules).rows().drop("billing_format")


def billable_delivery(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return every delivery row with its labels, billable units and revenue terms."""
    inputs = open_inputs(spark, source)
    labelled = billing.with_billing_labels(inputs.delivery, inputs.formats, rules)
    billed = billing.with_billable_units(labelled, inputs.terms, rules)
    return billing.with_dashboard_labels(billed, inputs.models, rules).select(
        *("id", "date", "month", F.col("flight_id").cast("string"), "app_name"),
        *(
            "model",
            "surface_group",
            "channel",
            "format",
            "format_group",
            "bp_format",
            "billing_format",
        ),
        *("measure", "billable_units", "platform_share", "is_paid"),
    )


def campaign_delivery(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return delivery row counts and billable units per campaign, billing format and month."""
    inputs = open_inputs(spark, source)
    labelled = billing.with_billing_labels(inputs.delivery, inputs.formats, rules)
    return allocation.sum_campaign_units(labelled, inputs.terms, rules)


def campaign_invoices(spark: SparkSession, source: Source) -> DataFrame:
    """Return invoice line counts and gross, net and seller amounts per campaign, billing format and month."""
    return billing.sum_invoices(open_inputs(spark, source).payments)


def payment_cutoffs(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cutoff dates up to which delivery counts as invoiced and after which revenue is forecast."""
    return billing.find_cutoffs(open_inputs(spark, source).payments)


def payment_allocation(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return every delivery row with its campaign's invoice totals and the amounts allocated to the row."""
    priced = RevenueMart(spark, source, rules).rows()
    return priced.select(
        *(
            "id",
            "date",
            "month",
            "flight_id",
            "billing_format",
            "format",
            "measure",
            "billable_units",
        ),
        *("campaign_units", *billing.INVOICED),
        *(
            "gross_actual",
            "seller_actual",
            "revenue_actual",
            "developer_actual",
            "paying_units",
        ),
    )


def monthly_format_rates(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the realised unit price, seller share and paying ratio per billing format, month and measure."""
    return RevenueMart(spark, source, rules).monthly_rates


def last_known_rates(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the unit price and seller share used to forecast each display format, with their dates."""
    return RevenueMart(spark, source, rules).last_rates


def revenue_forecast(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return every delivery row with its forecast amounts and the blend of actual and forecast."""
    priced = RevenueMart(spark, source, rules).rows()
    return priced.select(
        *(
            "id",
            "date",
            "flight_id",
            "format",
            "billing_format",
            "measure",
            "billable_units",
        ),
        *("forecast_unit_price", "forecast_seller_share", *FORECASTS, *BLENDED),
    )
