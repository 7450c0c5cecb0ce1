"""Tests for partitioning the traffic mart by day before writing."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adtally.marts import traffic
from adtally.rules import Rules
from adtally.sources.schemas import DELIVERY, REQUESTS
from tests.support.compare import assert_same_rows
from tests.support.examples import example_lookups
from tests.support.sessions import get_final_plan
from tests.support.tables import day, records, write_tables


def test_shuffles_each_fact_table_once_and_preserves_rows(spark, messy_tables):
    mart_df = traffic.traffic_mart_by_day(spark, messy_tables)
    shuffles = [
        line
        for line in get_final_plan(mart_df).splitlines()
        if "Exchange hashpartitioning" in line
    ]
    assert sum("REPARTITION_BY_NUM" in line for line in shuffles) == 2
    assert not [line for line in shuffles if "pad_id" in line or "REBALANCE" in line]
    assert_same_rows(mart_df, traffic.traffic_mart(spark, messy_tables))


def test_skips_repartition_when_day_exceeds_max_rows(spark, messy_tables, monkeypatch):
    monkeypatch.setattr(traffic, "MAX_DAY_ROWS", 1)
    assert "REPARTITION_BY_NUM" not in get_final_plan(
        traffic.traffic_mart_by_day(spark, messy_tables)
    )


def test_large_day_is_split_across_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(traffic, "ROWS_PER_TASK", 50)
    apps = [(f"app {n}",) for n in range(400)]
    fact_rows = records(
        "app_id", *apps, date=day(1, 1), pad_id=1, block_id=1, eid2="ey", impressions=1
    )
    mart_df = traffic.traffic_mart_by_day(
        spark,
        write_tables(
            tmp_path, example_lookups() | {REQUESTS: fact_rows, DELIVERY: fact_rows}
        ),
    )
    partition_sizes = Counter(
        row.task for row in mart_df.withColumn("task", F.spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 400 and max(partition_sizes.values()) < 200


@pytest.mark.parametrize("merged", [False, True])
def test_salting_days_preserves_rows_without_extra_shuffle(
    spark, messy_tables, monkeypatch, merged
):
    monkeypatch.setattr(traffic, "ROWS_PER_TASK", 50)
    rules = Rules(merge_split_rows=merged)
    mart_df = traffic.traffic_mart_by_day(spark, messy_tables, rules=rules)
    plan = get_final_plan(mart_df)
    assert re.search(r"42\), (?!1\))\d+\) AS slice", plan)
    assert not [
        line
        for line in plan.splitlines()
        if "Exchange hashpartitioning" in line and "pad_id" in line
    ]
    assert_same_rows(mart_df, traffic.traffic_mart(spark, messy_tables, rules=rules))
