"""Click-through rate (CTR) models with placement, device, app and campaign effects."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.dates import date_literal
from adtally.functions.measures import sums
from adtally.models.effects import EffectModel
from adtally.operators.dimensions import PLACEMENT
from adtally.operators.joins import join_skewed, materialise_unless_small, union_all
from adtally.sources.inputs import Source, open_inputs
from adtally.sources.workspace import materialize, new_target_location

CLICK_LEVELS = {
    "overall": (),
    "placement": PLACEMENT,
    "device": ("eid2",),
    "app": ("app_id",),
    "campaign": ("flight_id",),
}

# Pseudo-count added to both observed and expected clicks to shrink every factor towards 1.
PRIOR_CLICKS = 10

_VALID_COUNTS_FILTER = "impressions > 0 AND clicks BETWEEN 0 AND impressions"
_MIN_PROBABILITY = 1e-9


def _shrunk_factor(expected_clicks: Column) -> Column:
    return (F.sum("clicks") + PRIOR_CLICKS) / (F.sum(expected_clicks) + PRIOR_CLICKS)


def click_rate_factors(
    spark: SparkSession, source: Source, *, sweeps: int = 10
) -> DataFrame:
    """Estimate campaign and app CTR multipliers, controlling for placement and for each other.

    Campaign and app factors are updated alternately, holding the other fixed, on one row per campaign-app pair.
    """
    if sweeps < 1:
        raise ValueError(f"sweeps must be at least 1, not {sweeps}")
    counts = materialize(
        open_inputs(spark, source)
        .delivery.filter(_VALID_COUNTS_FILTER)
        .dropna(subset=["flight_id", "app_id", *PLACEMENT])
        .groupBy("flight_id", "app_id", *PLACEMENT)
        .agg(*sums("impressions", "clicks"))
    )
    placement_ctr = materialise_unless_small(
        counts.groupBy(*PLACEMENT).agg(
            (F.sum("clicks") / F.sum("impressions")).alias("ctr")
        )
    )
    pairs = materialize(
        join_skewed(counts, placement_ctr, PLACEMENT, "inner")
        .groupBy("flight_id", "app_id")
        .agg(
            *sums("impressions", "clicks"),
            F.sum(F.col("impressions") * F.col("ctr")).alias("base"),
        )
    )
    app_factors = None
    for _ in range(sweeps):
        campaign_factors = _update_factors(pairs, "flight_id", "app_id", app_factors)
        app_factors = _update_factors(pairs, "app_id", "flight_id", campaign_factors)
    return union_all(
        factors.selectExpr(
            f"'{kind}' AS kind",
            f"string({key}) AS entity",
            "impressions",
            "clicks",
            "factor",
        )
        for kind, key, factors in (
            ("campaign", "flight_id", campaign_factors),
            ("app", "app_id", app_factors),
        )
    )


def _update_factors(
    pairs: DataFrame, key: str, fixed_key: str, fixed_factors: DataFrame | None
) -> DataFrame:
    """Update the factors for ``key`` given ``fixed_factors`` (initially 1), materializing to truncate lineage."""
    if fixed_factors is None:
        weighted = pairs.withColumn("factor", F.lit(1.0))
    else:
        weighted = join_skewed(
            pairs,
            fixed_factors.select(fixed_key, "factor"),
            [fixed_key],
            key_counts=fixed_factors,
        )
    factor = _shrunk_factor(F.col("base") * F.col("factor")).alias("factor")
    return materialize(
        weighted.groupBy(key).agg(
            F.count("*").alias("row_count"), *sums("impressions", "clicks"), factor
        )
    )


def train_click_model(train_df: DataFrame, target: str) -> EffectModel:
    """Fit and save one CTR multiplier per placement, device, app and campaign."""
    effect_expr = F.log(_shrunk_factor(F.col("impressions") * F.exp("score")))
    return EffectModel.fit(train_df, CLICK_LEVELS, effect_expr, target)


def load_click_model(spark: SparkSession, location: str) -> EffectModel:
    """Load a model saved by ``train_click_model``."""
    return EffectModel.load(spark, CLICK_LEVELS, location)


def predict_clicks(model: EffectModel, df: DataFrame) -> DataFrame:
    """Add ``predicted_ctr``, the probability that an impression is clicked."""
    probability = F.least(
        F.greatest(F.exp("score"), F.lit(_MIN_PROBABILITY)), F.lit(1 - _MIN_PROBABILITY)
    )
    return model.score(df).withColumn("predicted_ctr", probability).drop("score")


def click_rate_model(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    held_out_days: int = 28,
) -> DataFrame:
    """Train on all but the last ``held_out_days``, save the model to ``target`` and predict CTR on the holdout."""
    delivery = open_inputs(spark, source).delivery.filter(
        f"date IS NOT NULL AND {_VALID_COUNTS_FILTER}"
    )
    max_date = date_literal(delivery.agg(F.max("date")).first()[0])
    is_held_out = (F.datediff(max_date, "date") < held_out_days).alias("held_out")
    counts = materialize(
        delivery.groupBy("flight_id", *PLACEMENT, "eid2", "app_id", is_held_out).agg(
            *sums("impressions", "clicks")
        )
    )
    model = train_click_model(
        counts.filter("NOT held_out"),
        target or new_target_location(spark, "click-model"),
    )
    return predict_clicks(model, counts.filter("held_out").drop("held_out"))
