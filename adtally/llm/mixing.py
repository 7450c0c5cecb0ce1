"""Source mixing to target weights with weighted fair queueing, using only DataFrame functions.

Each source's documents are put in random order and enqueued once per epoch. An entry's virtual finish time is
its source's cumulative word count, including the entry, divided by the source's target. Sorting by finish time
interleaves the sources in their target proportions, and the mix is the prefix of the queue that fits the budget.

Documents are never truncated, so a source falls short of its target by less than its longest document. A null
source is treated like any other source. Documents with no words are never sampled. Duplicate rows are enqueued
separately.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.rows import apply_row_decisions, row_key
from adtally.llm.text import text_or_empty, word_count
from adtally.operators.joins import join_skewed
from adtally.operators.ranking import with_positions
from adtally.sources.workspace import materialize


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling limits for a data mix.

    Attributes:
        weights: A mapping from source name to weight, where unlisted sources get zero weight, or a sequence
            assigned round-robin to the sources in code point order (nulls last).
        budget_share: Size of the mix as a fraction of the corpus's total word count.
        max_epochs: Maximum number of times a document can be sampled. Any budget that a source cannot fill
            within this limit is redistributed to the other sources by weight.
        seed: Random seed for the document order. The same seed and documents produce the same mix regardless
            of partitioning.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1, 2, 3)
    budget_share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(weights) < 0
            or self.budget_share < 0
            or self.max_epochs < 1
        ):
            raise ValueError(
                "a recipe needs weights and a budget of 0 or more, and at least one epoch"
            )


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Compute how many times to sample each row of ``docs``, which must have a ``source`` column.

    Returns one row per input row with ``key``, ``doc_id``, ``source``, ``size`` (word count), ``turn`` (position
    in the source's random order), ``source_size``, ``target``, ``positions`` (where it appears in the mix),
    ``copies`` (times sampled) and ``taken`` (total words sampled).
    """
    doc_sizes = materialize(
        docs.select(
            row_key(docs).alias("key"),
            "source",
            word_count(text_or_empty()).alias("size"),
        )
    )
    source_totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("row_count")
    )
    sources = materialize(_with_weights(source_totals, config.weights))
    budget = config.budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = _with_targets(sources, budget, config.max_epochs).select(
        "source", "source_size", "target"
    )

    with_random_key = doc_sizes.withColumn(
        "draw", F.xxhash64(F.lit(config.seed), "key")
    )
    shuffled = with_positions(
        with_random_key, ["source"], ["draw", "key"], ["size"]
    ).withColumnRenamed("position", "turn")
    doc_cols = ["key", "source", "size", "turn", "source_size", "target"]
    finish_time = F.try_divide(
        F.col("epoch") * F.col("source_size") + F.col("running_size"), "target"
    )
    entries = (
        join_skewed(
            shuffled, targets, ["source"], "inner", match_nulls=True, key_counts=sources
        )
        .withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(config.max_epochs - 1)))
        )
        .select(
            *doc_cols, "epoch", F.when(F.col("size") > 0, finish_time).alias("finish")
        )
    )
    queue = with_positions(
        materialize(entries),
        [],
        [F.asc_nulls_last("finish"), "source", "turn", "epoch"],
        ["size"],
    )

    sampled_position = F.when(
        F.col("finish").isNotNull() & (F.col("running_size") <= budget),
        F.col("position"),
    )
    copies = F.size("positions")
    return (
        queue.groupBy(*doc_cols)
        .agg(F.sort_array(F.collect_list(sampled_position)).alias("positions"))
        .withColumns(
            {
                "doc_id": F.col("key.doc_id"),
                "copies": copies,
                "taken": copies * F.col("size"),
            }
        )
    )


def mix_documents(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return the mixed corpus, with one row per sampled copy of a document and all columns preserved.

    Rows are sorted in queue order, so any contiguous range, such as an output file, contains the sources in
    their target proportions. A document repeats only after every other document from its source has appeared.
    """
    return (
        apply_row_decisions(docs, plan_mix(docs, config), F.col("positions"))
        .orderBy("pick")
        .select("document.*")
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    round_robin_weight = F.get(
        F.lit([float(weight) for weight in weights]),
        ((F.col("position") - 1) % len(weights)).cast("int"),
    )
    return with_positions(sources, [], [F.asc_nulls_last("source")]).select(
        *sources.columns, round_robin_weight.alias("weight")
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, iteratively capping sources at capacity and redistributing the remainder."""
    capacity = F.col("source_size") * max_epochs
    weight = F.col("weight")
    words_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = capacity <= weight * words_per_weight
        capped_count, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, capacity).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(capacity.cast("double"), weight * words_per_weight)
            )
        words_per_weight = (budget - capped_words) / uncapped_weight
        prev_capped_count = capped_count
