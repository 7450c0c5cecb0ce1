"""Tests for reading source tables and writing results safely."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from adtally import Inputs, Rules
from adtally.plans.dashboard import refresh_dashboard
from adtally.plans.loads import load_revenue_mart, load_traffic_mart
from adtally.quality.sources import source_validation
from adtally.sources.files import Journal
from adtally.sources.schemas import DELIVERY, MODELS, PAYMENTS, SCHEMAS, SchemaError
from adtally.sources.tables import read_table, replace_partitions, write_table
from adtally.sources.workspace import (
    SHUFFLE_CLEANUP_SETTING,
    materialize,
    releasing_shuffles,
    get_shared_folder,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import make_arrow_table


def make_key_value_df(spark, *rows):
    values = ", ".join(
        f"({'NULL' if key is None else key}, '{value}')" for key, value in rows
    )
    return spark.sql(
        f"SELECT CAST(col1 AS INT) AS key, col2 AS value FROM VALUES {values}"
    )


def test_sample_tables_match_declared_schemas(spark, small_tables):
    inputs = Inputs(spark, small_tables)
    assert {name: inputs.table(name).schema for name in SCHEMAS} == SCHEMAS


def test_schema_error_lists_all_missing_and_mistyped_columns(
    spark, small_tables, tmp_path
):
    invalid_df = (
        Inputs(spark, small_tables)
        .payments.drop("id_im")
        .withColumn("amount", F.col("amount").cast("double"))
    )
    invalid_df.write.parquet(str(tmp_path / f"{PAYMENTS}.parquet"))
    with pytest.raises(
        SchemaError,
        match=r"payment.id_im is missing; payment.amount is double, expected decimal",
    ):
        Inputs(spark, str(tmp_path)).check(PAYMENTS)


def write_two_file_tables(base_dir: Path, transform) -> str:
    """Write each table as two files of one all-null row each, applying ``transform`` to the second delivery file."""
    for table in SCHEMAS:
        (base_dir / f"{table}.parquet").mkdir(parents=True)
        rows = make_arrow_table(table, [{}])
        pq.write_table(
            rows.append_column("extra", pa.array([1])),
            base_dir / f"{table}.parquet/a.parquet",
        )
        pq.write_table(
            transform(rows) if table == DELIVERY else rows,
            base_dir / f"{table}.parquet/b [1].parquet",
        )
    return str(base_dir)


def test_reads_files_with_all_null_rows_and_conflicting_extra_columns(spark, tmp_path):
    source = write_two_file_tables(
        tmp_path, lambda rows: rows.append_column("extra", pa.array(["text"]))
    )
    assert Inputs(spark, source).delivery.count() == 2


def test_reads_and_validates_partitioned_table(spark, small_tables, tmp_path):
    models_df = Inputs(spark, small_tables).models
    models_df.write.partitionBy("surface_group").parquet(
        str(tmp_path / f"{MODELS}.parquet")
    )
    assert_same_rows(Inputs(spark, str(tmp_path)).models, models_df)
    models_df.drop("model").write.partitionBy("surface_group").parquet(
        str(tmp_path / f"{MODELS}.parquet"), "append"
    )
    with pytest.raises(SchemaError, match=r"^model_mapping.model is missing in "):
        Inputs(spark, str(tmp_path)).check(MODELS)


def test_input_dataframes_are_validated_and_projected_to_schema(spark, small_tables):
    models_df = Inputs(spark, small_tables).models
    inputs = Inputs(
        spark,
        frames={
            MODELS: models_df.select(
                F.lit(1).alias("extra"), *reversed(models_df.columns)
            )
        },
    )
    assert inputs.models.columns == SCHEMAS[MODELS].names
    with pytest.raises(LookupError, match=PAYMENTS):
        inputs.check(PAYMENTS)
    with pytest.raises(SchemaError, match="model_mapping.eid2"):
        inputs.replace({MODELS: models_df.drop("eid2")})


def test_inputs_and_targets_can_be_catalog_tables(spark, small_tables):
    spark.sql("CREATE DATABASE raw_ads")
    models_df = Inputs(spark, small_tables).models
    write_table(models_df, f"catalog:raw_ads.{MODELS}")
    write_table(
        models_df.select(*reversed(models_df.columns)),
        f"catalog:raw_ads.{MODELS}",
        "append",
    )
    assert_same_rows(
        Inputs(spark, "catalog:raw_ads").models, models_df.union(models_df)
    )


@pytest.mark.parametrize(
    "changes", [{"shared_platform_share": 20}, {"hidden_model": "Model X"}]
)
def test_invalid_rules_are_rejected(changes):
    with pytest.raises(ValueError):
        Rules(**changes)


def test_append_matches_columns_by_name_and_overwrite_replaces(spark, tmp_path):
    target = str(tmp_path / "table")
    write_table(make_key_value_df(spark, (1, "a")), target, "append", ["key"])
    appended_df = write_table(
        make_key_value_df(spark, (None, "b")).select("value", "key"),
        target,
        "append",
        ["key"],
    )
    assert_same_rows(appended_df, [("a", 1), ("b", None)])
    assert_same_rows(
        write_table(make_key_value_df(spark, (3, "c")), target, "overwrite", ["key"]),
        [(3, "c")],
    )
    with pytest.raises(ValueError, match="mode"):
        write_table(make_key_value_df(spark, (3, "c")), target, "ignore")


@pytest.mark.parametrize(
    ("kind", "partition_by"),
    [("folder", ["key"]), ("folder", []), ("catalog", ["key"])],
)
def test_failed_overwrite_preserves_existing_table(spark, tmp_path, kind, partition_by):
    target = str(tmp_path / "a table") if kind == "folder" else "catalog:survivor"
    original_df = make_key_value_df(spark, (1, "a"), (9, "b"))
    write_table(original_df, target, partition_by=partition_by)
    failing_df = spark.range(8).selectExpr(
        "int(id) AS key", "if(id = 7, raise_error('lost'), 'b') AS value"
    )
    with pytest.raises(PySparkException):
        write_table(failing_df, target, partition_by=partition_by)
    assert_same_rows(read_table(spark, target, original_df.schema), original_df)
    assert_same_rows(
        write_table(
            make_key_value_df(spark, (1, "c")), target, partition_by=partition_by
        ),
        [(1, "c")],
    )


def test_overwrite_rejects_directory_containing_another_table(spark, tmp_path):
    write_table(spark.range(3), str(tmp_path / "numbers"))
    for target in (tmp_path / "numbers", tmp_path):
        with pytest.raises(SchemaError):
            write_table(make_key_value_df(spark, (1, "a")), str(target))
    assert read_table(spark, str(tmp_path / "numbers")).count() == 3


def test_overwrite_rejects_directory_containing_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not a table")
    with pytest.raises(SchemaError):
        write_table(make_key_value_df(spark, (1, "a")), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_replace_partitions_preserves_other_partitions(spark, tmp_path):
    replace_partitions(
        make_key_value_df(spark, (1, "a"), (2, "b"), (None, "c")), str(tmp_path), "key"
    )
    replace_partitions(
        make_key_value_df(spark, (2, "B"), (None, "C")), str(tmp_path), "key"
    )
    assert_same_rows(
        read_table(spark, str(tmp_path)).select("key", "value"),
        [(1, "a"), (2, "B"), (None, "C")],
    )


def test_journal_preserves_record_order_and_ignores_drafts(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    (tmp_path / "_draft").write_text('{"half')
    assert journal.last() == {}
    for index in range(11):
        assert len(journal) == index
        journal.add({"number": index, "text": "ё"})
    assert [record["number"] for record in journal.records()] == list(range(11))
    assert journal.last() == {"number": 10, "text": "ё"}


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        Path(get_shared_folder(spark)).name in file
        for file in materialized_df.inputFiles()
    )


def test_materialized_result_is_readable_after_shuffle_cleanup(spark):
    with releasing_shuffles(spark):
        materialized_df = materialize(spark.range(5).repartition(2))
    assert materialized_df.count() == 5
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
