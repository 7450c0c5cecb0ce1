"""Tests for ingesting invoice CSV files. All files, including any malformed ones, are synthetic."""

import os
from decimal import Decimal
from pathlib import Path

import pytest

from adtally.plans.invoice_files import load_invoice_files
from adtally.sources.schemas import PAYMENTS, SCHEMAS
from tests.support.compare import assert_same_rows

HEADER = ",".join(SCHEMAS[PAYMENTS].names)


def invoice_csv_line(id_im="1", name="name", amount="1.00", period="2024-01-01") -> str:
    return f"{period},RV,{id_im},{name},0.50,{amount},2024-01-31,,2024-02-21"


@pytest.fixture
def report(tmp_path):
    def write_report(
        name: str, *lines: str, header: str = HEADER, newline: str = "\n"
    ) -> Path:
        path = tmp_path / "reports" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(newline.join([header, *lines, ""]).encode())
        return path

    return write_report


@pytest.fixture
def load(spark, tmp_path):
    return lambda: load_invoice_files(
        spark, str(tmp_path / "reports"), str(tmp_path / "loaded")
    )


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_preserves_special_characters_and_decimal_precision(report, load, newline):
    names = [
        "",
        " padded ",
        'the "big", draw',
        "back\\slash\\",
        "зима 🎈",
        "null",
        "\\N",
        "#",
        '"',
    ]
    names += ["a\nb", "a\r\nb", "a\rb"]
    quoted_names = ['"' + name.replace('"', '""') + '"' for name in names]
    lines = [
        invoice_csv_line("007", name, "-9999999999999999.99")
        for name in [*quoted_names, "", " bare "]
    ]
    report("january/a.csv", *lines, newline=newline)
    expected = [
        ("007", name, Decimal("-9999999999999999.99"), None)
        for name in [*names, None, " bare "]
    ]
    assert_same_rows(load().select("id_im", "rk_name", "amount", "end_date"), expected)


def test_each_file_is_ingested_once_regardless_of_modification_time(report, load):
    report("january/a.csv", invoice_csv_line("1"), invoice_csv_line("1"))
    assert load().count() == 2
    assert load().count() == 2
    os.utime(report("february/a.csv", invoice_csv_line("2")), (10**9, 10**9))
    assert_same_rows(load().select("id_im"), [("1",), ("1",), ("2",)])
