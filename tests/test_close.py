"""Tests for the month-end close, using a worked example and a SQL reference on messy tables."""

from decimal import Decimal

import pyarrow.parquet as pq

from adtally.definitions import sql_definition
from adtally.finance.close import month_end_close
from adtally.marts.schemas import REVENUE_SCHEMA
from adtally.sources.schemas import DELIVERY, FORMATS, MODELS, PAYMENTS, SCHEMAS, TERMS
from adtally.sources.tables import read_table
from tests.support.compare import (
    assert_matches_definition,
    assert_same_rows,
    run_sql,
    sql_rows,
)
from tests.support.examples import invoice, revenue_example
from tests.support.tables import day, write_tables


def test_close_records_quarantined_and_repaired_rows_and_is_idempotent(spark, tmp_path):
    rows = revenue_example()
    first_row = rows[DELIVERY][0]
    rows[DELIVERY] += [
        first_row,
        first_row | {"impressions": 9, "load_date": day(1, 11)},
        first_row | {"id": None, "clicks": 601},
    ]
    rows[MODELS] += [{"eid2": "ex"}, {}, {}]
    rows[PAYMENTS] += [
        rows[PAYMENTS][0] | {"load_date": day(3, 1)},
        invoice("RK-030", " bn", 40, 30),
    ]
    source = write_tables(tmp_path / "source", rows)
    target = str(tmp_path / "close")

    january = (
        day(1, 1),
        *map(Decimal, (2910, 700, 2140, 40, 70)),
        5,
        3500,
        2140.0,
        2140.0,
        740.0,
        1040.0,
        360.0,
    )
    february = (day(2, 1), *[Decimal(0)] * 5, 4, 1100, 0.0, 362.0, 172.0, 112.0, 108.0)
    for _ in range(2):
        assert_same_rows(month_end_close(spark, source, target), [january, february])

    def read_output(table, *columns):
        return [
            tuple(row.values())
            for row in pq.read_table(
                f"{target}/{table}", columns=list(columns)
            ).to_pylist()
        ]

    dropped_rows = [
        (1, 600, "superseded"),
        (1, 9, "superseded"),
        (None, 600, "excess_clicks"),
    ]
    assert_same_rows(
        read_output(f"quarantine_{DELIVERY}", "id", "impressions", "reason"),
        dropped_rows,
    )
    assert read_output(f"quarantine_{MODELS}", "eid2", "model", "reason") == [
        ("ex", None, "repeated_key")
    ]
    assert read_output(f"quarantine_{PAYMENTS}", "load_date", "reason") == [
        (day(3, 1), "repeated_line")
    ]
    repaired_rows = read_output(
        "repaired_invoices", "typed_id", "typed_format", "id_im", "number1"
    )
    assert repaired_rows == [("RK-030", " bn", "30", "BN")]
    assert read_output("unallocated_invoices", "id_im", "status") == [
        ("99", "no_delivery")
    ]


def test_close_matches_sql_definitions_on_messy_tables(
    scaled_spark, messy_tables, tmp_path
):
    clean_dir = write_tables(tmp_path / "clean", {})
    target = str(tmp_path / "close")
    cleaning_steps = {DELIVERY: "clean_delivery", PAYMENTS: "first_invoice_lines"}
    cleaning_steps |= {
        MODELS: "clean_models",
        FORMATS: "clean_formats",
        TERMS: "clean_terms",
    }
    for table, step in cleaning_steps.items():
        pq.write_table(
            run_sql(messy_tables, sql_definition(step)), f"{clean_dir}/{table}.parquet"
        )
    pq.write_table(
        run_sql(clean_dir, sql_definition("repaired_invoice_lines")),
        f"{clean_dir}/{PAYMENTS}.parquet",
    )

    monthly_summary = month_end_close(scaled_spark, messy_tables, target).collect()
    assert_matches_definition(
        read_table(scaled_spark, f"{target}/revenue_mart", REVENUE_SCHEMA),
        clean_dir,
        "revenue_mart",
    )
    for table in cleaning_steps:
        row_counts = (
            len(pq.read_table(f"{directory}/{table}.parquet"))
            for directory in (messy_tables, clean_dir)
        )
        quarantine = pq.read_table(f"{target}/quarantine_{table}")
        assert len(quarantine) == next(row_counts) - next(row_counts) > 0
        assert quarantine.column_names == [*SCHEMAS[table].names, "reason"]

    reconciliation_sql = f"FROM ({sql_definition('invoice_reconciliation')}) WHERE status = 'allocated' GROUP BY 1"
    allocated_by_month = dict(
        sql_rows(clean_dir, f"SELECT month, sum(campaign_gross) {reconciliation_sql}")
    )
    assert any(row.recovered for row in monthly_summary)
    for row in monthly_summary:
        assert (
            row.allocated
            == allocated_by_month.get(row.month, 0)
            == round(Decimal(row.gross_actual), 2)
        )
        assert row.invoiced == row.repeated + row.allocated + row.unallocated
