"""Tests for the revenue mart's Parquet column encodings."""

import pyarrow.parquet as pq

from adtally.marts.revenue import MONEY
from adtally.plans.loads import load_revenue_mart


def test_dictionary_encoding_is_used_for_labels_but_not_monetary_columns(
    spark, messy_tables, tmp_path
):
    for mode in ("append", "overwrite"):
        load_revenue_mart(spark, messy_tables, str(tmp_path), mode)
        row_groups = [
            pq.read_metadata(file).row_group(0).to_dict()
            for file in tmp_path.rglob("part-*.parquet")
        ]
        columns = [
            column for row_group in row_groups for column in row_group["columns"]
        ]
        dict_encoded = {
            column["path_in_schema"]
            for column in columns
            if "DICTIONARY" in str(column["encodings"])
        }
        assert "format" in dict_encoded and dict_encoded.isdisjoint(MONEY)
