"""Split of the shared request log based on each app's delivery, calibrated to the daily audience share."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.labels import fill_missing_labels
from adtally.functions.measures import or_zero, sum_where
from adtally.operators.dimensions import PLACEMENT, with_split_flags
from adtally.operators.joins import join_lookup, join_skewed, union_all
from adtally.operators.traffic import logged_model_share, split_audience
from adtally.rules import DEFAULT_RULES, Rules
from adtally.sources.inputs import Source, open_inputs
from adtally.sources.workspace import materialize

_CELL = ("date", *PLACEMENT, "app_id")

# Odds are within 4.5% of their band's centre, so a 12-term series is accurate to double precision.
_BANDS_PER_DOUBLING = 8
_SERIES_TERMS = 12
_BISECTION_STEPS = 60
_LOG_TILT_LIMIT = 100.0


def balanced_request_split(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Split the logged model's requests per day, placement and app between the two device models sharing the log.

    A cell's ``odds`` are the ratio of hidden-model to logged-model impressions, with add-one smoothing. Each day's
    odds are scaled by a single ``tilt`` factor, chosen so the logged model's request share equals its audience share.
    """
    inputs = open_inputs(spark, source)
    facts = with_split_flags(
        union_all([inputs.requests, inputs.delivery]), inputs.models, rules
    )
    is_logged = F.col("is_logged")
    is_hidden = F.col("is_hidden")
    is_served = F.col("impressions") > 0
    odds = (1 + sum_where(is_hidden & is_served, "impressions")) / (
        1 + sum_where(is_logged & is_served, "impressions")
    )
    cells = materialize(
        facts.where(is_logged | is_hidden)
        .dropna(subset=["date", *PLACEMENT])
        .withColumns(fill_missing_labels("app_id"))
        .groupBy(*_CELL)
        .agg(
            sum_where(is_logged & (F.col("requests") > 0), "requests").alias(
                "requests"
            ),
            odds.alias("odds"),
        )
        .where("requests > 0")
    )
    shares = logged_model_share(
        split_audience(inputs.audience, rules).where("active_users > 0"), rules
    )
    tilts = materialize(
        _solve_tilts(
            join_lookup(
                _band_moments(cells), shares.where("share < 1"), ["date"], "inner"
            )
        )
    )
    scaled_odds = or_zero("tilt") * F.col("odds")
    return join_skewed(cells, tilts, ["date"]).select(
        *_CELL,
        "requests",
        (F.col("requests") / (1 + scaled_odds)).alias("x_requests"),
        (F.col("requests") * scaled_odds / (1 + scaled_odds)).alias("x02_requests"),
    )


def _band_moments(cells: DataFrame) -> DataFrame:
    """Bucket cells into narrow odds bands (at most about 1,000 per day) and compute each band's moments.

    With odds = centre * (1 + e), the logged model's share 1 / (1 + tilt * odds) is a geometric series in e. The sums
    of requests * e^n therefore give a band's logged-model requests at any tilt, so the cells are scanned only once.
    """
    band = F.rint(F.log2("odds") * _BANDS_PER_DOUBLING)
    banded = cells.withColumn("centre", F.pow(2.0, band / _BANDS_PER_DOUBLING))
    deviation = F.col("odds") / F.col("centre") - 1
    moments = [
        F.sum(F.col("requests") * F.pow(deviation, power))
        for power in range(_SERIES_TERMS)
    ]
    return banded.groupBy("date", "centre").agg(F.array(*moments).alias("moments"))


def _solve_tilts(bands: DataFrame) -> DataFrame:
    """Find each day's tilt by bisection; the logged model's requests decrease monotonically with the tilt."""

    def solve_daily_tilt(day_bands: pd.DataFrame) -> pd.DataFrame:
        centres = day_bands["centre"].to_numpy()[:, None]
        moments = np.stack(day_bands["moments"])
        target_total = day_bands["share"].iloc[0] * moments[:, 0].sum()
        low, high = -_LOG_TILT_LIMIT, _LOG_TILT_LIMIT
        for _ in range(_BISECTION_STEPS):
            mid = (low + high) / 2
            logged_share = 1 / (1 + np.exp(mid) * centres)
            total = (
                logged_share
                * moments
                * np.vander(logged_share[:, 0] - 1, _SERIES_TERMS, increasing=True)
            ).sum()
            low, high = (mid, high) if total > target_total else (low, mid)
        return day_bands[["date"]].head(1).assign(tilt=np.exp(mid))

    return bands.groupBy("date").applyInPandas(
        solve_daily_tilt, "date date, tilt double"
    )
