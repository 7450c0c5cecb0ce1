"""Test Spark session configuration and concurrent step execution."""

from threading import Barrier

import pytest

from adtally.session import RECOMMENDED_SETTINGS, build_session, run_concurrently


def test_recommended_settings_do_not_override_existing_config(spark):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    assert spark.conf.get(key) == RECOMMENDED_SETTINGS[key]
    spark.conf.set(key, "3")
    try:
        assert build_session().conf.get(key) == "3"
    finally:
        spark.conf.set(key, RECOMMENDED_SETTINGS[key])


def test_steps_run_concurrently_and_inherit_job_group(spark):
    sc, barrier = spark.sparkContext, Barrier(2)

    def get_job_group():
        barrier.wait(timeout=30)
        return sc.getLocalProperty("spark.jobGroup.id")

    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert run_concurrently(spark, get_job_group, get_job_group) == [
            "nightly",
            "nightly",
        ]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def test_step_exception_propagates_after_other_steps_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
