"""Tests for the command-line interface."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from adtally.catalogue import BATCH_JOBS, SERVING_JOBS, STREAMING_JOBS
from adtally.cli import build_parser, main
from adtally.sources.schemas import PAYMENTS
from tests.support.compare import assert_same_rows
from tests.support.examples import revenue_example
from tests.support.tables import day, write_tables


@pytest.fixture
def source(tmp_path):
    return write_tables(tmp_path / "source", revenue_example())


@pytest.mark.parametrize(
    "job", [*BATCH_JOBS, *SERVING_JOBS, *STREAMING_JOBS], ids=lambda job: job.__name__
)
def test_every_job_has_help_and_docs(job, capsys):
    assert job.__name__ in build_parser().format_help()
    assert f"`{job.__name__}`" in (
        Path(__file__).parents[1] / "docs" / "jobs.md"
    ).read_text(encoding="utf-8")
    with pytest.raises(SystemExit, match="0"):
        main([job.__name__, "--help"])
    assert "--target" in capsys.readouterr().out


def test_report_applies_options_and_rules_and_writes_to_target(spark, source, tmp_path):
    rules_path = tmp_path / "rules.json"
    target = str(tmp_path / "report")
    rules_path.write_text(json.dumps({"shared_formats": []}))
    main(
        [
            "revenue_timeseries",
            "--source",
            source,
            "--target",
            target,
            "--grains",
            '["month"]',
            "--rules",
            str(rules_path),
        ]
    )
    output_df = spark.read.parquet(target).select("period_start", "revenue_blended")
    assert_same_rows(output_df, [(day(1, 1), 1750.0), (day(2, 1), 275.0)])


def test_report_without_target_prints_to_stdout(spark, source, capsys):
    main(["payment_cutoffs", "--source", source])
    assert "2024-01-31" in capsys.readouterr().out


def test_load_respects_write_mode(spark, source, tmp_path):
    for _ in range(2):
        main(
            [
                "load_revenue_mart",
                "--source",
                source,
                "--target",
                str(tmp_path / "mart"),
                "--mode",
                "overwrite",
            ]
        )
    assert spark.read.parquet(str(tmp_path / "mart")).count() == 9


def test_unknown_rule_error_includes_name(tmp_path, capsys):
    (tmp_path / "rules.json").write_text('{"commission": 1}')
    with pytest.raises(SystemExit, match="2"):
        main(
            [
                "revenue_mart",
                "--source",
                "anywhere",
                "--rules",
                str(tmp_path / "rules.json"),
            ]
        )
    assert "commission" in capsys.readouterr().err
