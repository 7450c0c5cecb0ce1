"""Tests that each streaming job matches the full-input result despite out-of-order input and interruptions."""

import random

import pyarrow.parquet as pq
import pytest
from adtally.marts.revenue import campaign_invoices
from adtally.operators.rates import FORECASTS
from adtally.sources.schemas import AUDIENCE, DELIVERY, PAYMENTS, REQUESTS
from adtally.streaming.campaigns import keep_campaign_runs, keep_sliding_click_rate
from adtally.streaming.revenue import (
    freeze_rates,
    keep_invoice_totals,
    keep_revenue_accrual,
)
from tests.support.compare import assert_same_rows
from tests.support.examples import february_invoice, revenue_example
from tests.support.tables import records, write_tables


def test_frozen_rates_are_unchanged_by_new_invoices(spark, tmp_path):
    tables = revenue_example()
    initial_rates = (
        freeze_rates(
            spark, write_tables(tmp_path / "january", tables), str(tmp_path / "job")
        )
        .read()
        .collect()
    )
    tables[PAYMENTS].append(february_invoice())
    rerun_snapshot = freeze_rates(
        spark, write_tables(tmp_path / "february", tables), str(tmp_path / "job")
    )
    assert_same_rows(rerun_snapshot.read(), initial_rates)
    assert rerun_snapshot.notes() == {"forecast_cutoff": "2024-01-31"}
