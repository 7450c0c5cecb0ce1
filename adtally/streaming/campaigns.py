"""Streaming jobs for sliding-window click-through rate (CTR) and delivery runs per campaign."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally.functions.dates import period_start
from adtally.functions.measures import sums
from adtally.operators.joins import join_lookup
from adtally.sources.versioned import VersionedTable
from adtally.streaming.sinks import (
    Fold,
    append,
    cached,
    result_folder,
    start_stream,
    summed,
    upsert,
)


def keep_sliding_click_rate(
    delivery: DataFrame,
    target: str,
    *,
    days: int = 7,
    grain: str = "day",
    interval: str | None = None
) -> StreamingQuery:
    """Maintain each campaign's CTR over sliding windows of ``days`` calendar days, with a one-day slide.

    The table is partitioned by ``window_start`` truncated to ``grain``.
    """
    table = VersionedTable(
        delivery.sparkSession,
        result_folder(target),
        period_start("window_start", grain),
    )
    agg_spec = Fold(
        ("flight_id", "window_start", "window_end"),
        summed("impressions", "clicks")
        | {"ctr": "try_divide(sum(clicks), sum(impressions))"},
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        window_totals = (
            batch_df.groupBy("flight_id", "date")
            .agg(*sums("impressions", "clicks"))
            .withColumn(
                "window_start",
                F.explode(
                    F.array(*(F.date_sub("date", offset) for offset in range(days)))
                ),
            )
            .groupBy(
                "flight_id",
                "window_start",
                F.date_add("window_start", days - 1).alias("window_end"),
            )
            .agg(*(F.expr(sql).alias(name) for name, sql in agg_spec.totals.items()))
        )
        upsert(table, window_totals, batch_id, agg_spec)

    valid_df = delivery.filter("date IS NOT NULL AND flight_id IS NOT NULL")
    return start_stream(
        valid_df.select("flight_id", "date", "impressions", "clicks"),
        target,
        process_batch,
        interval,
    )


def keep_campaign_runs(
    delivery: DataFrame,
    target: str,
    *,
    max_gap_days: int = 2,
    grain: str = "day",
    interval: str | None = None
) -> StreamingQuery:
    """Sessionize each campaign's delivery into runs whose consecutive dates are at most ``max_gap_days`` apart.

    A late row may extend a run or merge two. Spark's session windows need a watermark to emit results and
    would drop such rows, so each micro-batch's dates are instead merged with the stored runs within the gap.
    The table is partitioned by ``run_end`` truncated to ``grain``. Partitions too old for the micro-batch to
    affect are pruned, and only partitions containing a changed run are rewritten.
    """
    table = VersionedTable(
        delivery.sparkSession, result_folder(target), period_start("run_end", grain)
    )
    merge_bounds = F.date_sub("run_start", max_gap_days), F.date_add(
        "run_end", max_gap_days
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        by_day = batch_df.groupBy(
            "flight_id",
            F.col("date").alias("run_start"),
            F.col("date").alias("run_end"),
        )
        with cached(
            by_day.agg(F.count("*").alias("row_count"), *sums("impressions"))
        ) as new_runs:
            (min_partition,) = table.partitions_of(
                new_runs.agg(F.min(merge_bounds[0]).alias("run_end"))
            )
            campaign_days = new_runs.groupBy("flight_id").agg(
                F.collect_list("run_start").alias("days")
            )
            within_gap = F.coalesce(
                F.exists("days", lambda day: day.between(*merge_bounds)), F.lit(False)
            )

            candidate_partitions = [
                p for p in table.partitions() if min_partition and p >= min_partition
            ]
            candidates = join_lookup(
                table.read(candidate_partitions, new_runs.schema),
                campaign_days,
                ["flight_id"],
            )
            affected = table.partitions_of(candidates.filter(within_gap))
            existing = join_lookup(
                table.read(affected, new_runs.schema), campaign_days, ["flight_id"]
            )
            merged = merge_campaign_runs(
                existing.filter(within_gap).drop("days").unionByName(new_runs),
                max_gap_days,
            )
            append(
                table,
                existing.filter(~within_gap).drop("days").unionByName(merged),
                batch_id,
                replacing=affected,
            )

    valid_df = delivery.filter(
        "flight_id IS NOT NULL AND date IS NOT NULL AND impressions > 0"
    )
    return start_stream(
        valid_df.select("flight_id", "date", "impressions"),
        target,
        process_batch,
        interval,
    )


def merge_campaign_runs(runs: DataFrame, max_gap_days: int) -> DataFrame:
    """Merge each campaign's runs that overlap or are at most ``max_gap_days`` apart.

    Window partitions stay small because a campaign has at most two input runs per day.
    """
    campaign_window = Window.partitionBy("flight_id").orderBy("run_start", "run_end")
    max_previous_end = F.max("run_end").over(
        campaign_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn(
            "follows_gap", F.datediff("run_start", max_previous_end) > max_gap_days
        )
        .withColumn("run", F.count_if("follows_gap").over(campaign_window))
        .groupBy("flight_id", "run")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            *sums("row_count", "impressions"),
        )
        .drop("run")
    )
