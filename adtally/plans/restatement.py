"""Restatement of the stored revenue mart when a finance report arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.dates import date_literal, month_of
from adtally.functions.measures import sums
from adtally.marts.revenue import REVENUE_INPUTS, revenue_mart
from adtally.operators.joins import union_all
from adtally.rules import DEFAULT_RULES, Rules
from adtally.sources.inputs import Source, open_inputs
from adtally.sources.schemas import PAYMENTS
from adtally.sources.versioned import VersionedTable
from adtally.sources.workspace import new_target_location


def publish_revenue_mart(
    spark: SparkSession, source: Source, target: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rebuild the whole mart and commit it atomically; readers see the previous version until then.

    Late invoice lines affect earlier months and new rates affect later ones, so no month can be assumed unchanged.
    """
    table = VersionedTable(spark, target, F.col("month"), clustered=False)
    table.overwrite(revenue_mart(spark, source, rules=rules))
    return table.read()


def revenue_mart_restatement(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Restate the revenue mart after a finance report and return before/after totals per month and campaign.

    An empty target is first initialised with a mart that excludes the latest month's finance report.
    """
    inputs = open_inputs(spark, source, REVENUE_INPUTS)
    target = target or new_target_location(spark, "revenue-mart")
    table = VersionedTable(spark, target)
    if not table.exists():
        latest_report_month = inputs.payments.agg(month_of(F.max("load_date"))).first()[
            0
        ]
        prior_inputs = inputs.restrict(
            [PAYMENTS], F.col("load_date") < date_literal(latest_report_month)
        )
        publish_revenue_mart(spark, prior_inputs, target, rules=rules)
    before = table.read()
    return compare_versions(
        before, publish_revenue_mart(spark, inputs, target, rules=rules)
    )


def compare_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two mart versions by settled row count, blended gross and blended revenue, per month and campaign."""
    versions = union_all(
        mart.selectExpr(
            "month",
            "flight_id",
            f"'{version}' AS version",
            f"gross_actual AS settled_{version}",
            f"gross_blended AS gross_{version}",
            f"revenue_blended AS revenue_{version}",
        )
        for version, mart in (("before", before), ("after", after))
    )
    return versions.groupBy("month", "flight_id").agg(
        F.count_if(F.col("version") == "after").alias("row_count"),
        *(F.count(name).alias(name) for name in ("settled_before", "settled_after")),
        *sums("gross_before", "gross_after", "revenue_before", "revenue_after"),
    )
