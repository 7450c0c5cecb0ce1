"""Additive models with one effect per category, scaling to billions of categories."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.measures import or_zero
from adtally.operators.joins import join_skewed
from adtally.sources.tables import read_table, table_in, write_table

Levels = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class EffectModel:
    """An additive model whose ``score`` sums one ``effect`` per level, such as placement, app and campaign.

    Coefficients are stored as tables and applied with joins, so they never need to fit on one machine.
    A category unseen in training contributes zero, so its score falls back on the other levels.
    """

    effects: Sequence[DataFrame]

    @classmethod
    def fit(
        cls, train_df: DataFrame, levels: Levels, effect_expr: Column, target: str
    ) -> EffectModel:
        """Fit the levels sequentially, each to the residuals of the previous levels, and save them.

        Args:
            levels: Maps each level's table name to its key columns. An empty key fits a global intercept.
            effect_expr: An aggregate expression that estimates a category's effect from its training rows and
                their current ``score``.
        """
        model = cls(())
        for name, key_cols in levels.items():
            effect_df = (
                model.score(train_df)
                .groupBy(*key_cols)
                .agg(effect_expr.alias("effect"))
            )
            model = cls(
                (*model.effects, write_table(effect_df, table_in(target, name)))
            )
        return model

    @classmethod
    def load(cls, spark: SparkSession, levels: Levels, location: str) -> EffectModel:
        """Load a model saved by ``fit``."""
        return cls([read_table(spark, table_in(location, name)) for name in levels])

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``score`` column. ``df`` must contain the key columns of every level."""
        counts = df.withColumn("row_count", F.lit(1))
        scored = df.withColumn("score", F.lit(0.0))
        for effect_df in self.effects:
            if key_cols := effect_df.drop("effect").columns:
                scored = join_skewed(
                    scored, effect_df, key_cols, match_nulls=True, key_counts=counts
                )
            else:
                scored = scored.withColumn(
                    "effect", effect_df.agg(F.max("effect")).scalar()
                )
            scored = scored.withColumn(
                "score", F.col("score") + or_zero("effect")
            ).drop("effect")
        return scored
