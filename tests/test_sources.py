"""Tests for mapping sheets, file sinks, catalog tables, versioned tables and scratch storage."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from mergeproof.errors import MigrationError, SchemaError
from mergeproof.session import run_concurrently
from mergeproof.settings import REPARTITION_BYTES
from mergeproof.sources import sinks
from mergeproof.sources.layout import repartition_if_needed
from mergeproof.sources.schemas import validate_schema
from mergeproof.sources.scratch import (
    materialize,
    materialize_steps,
    scratch_folder,
    scratch_scope,
)
from mergeproof.sources.sheets import read_sheet, write_sheet
from mergeproof.sources.versioned import MAX_CHANGE_SETS, VersionedTable
from mergeproof.sources.views import register_views
from tests.support import to_multiset, configured, max_partition_fraction, table

KEY_VALUE_SCHEMA = "key int, value string"


def test_codes_round_trip_through_csv(spark, tmp_path):
    codes = [
        "007",
        " a ",
        " ",
        "a,b",
        '"',
        '""',
        'a"b',
        "\\",
        '\\"',
        "NA",
        "NULL",
        "#1",
        "é😀",
    ]
    codes += ["a\nb", "a\r\nb", "a\rb", "\n", "data1 STATUS_CODE"]
    entries = [("STATUS", code, code, code) for code in codes] + [
        ("STATUS", None, "x", None)
    ]
    schema = "map_name string, source_code string, dest_code string, remark string"
    excluded_entries = ("STATUS", "", None, "no codes"), ("CURRENCY", "1", "2", None)
    write_sheet(table(schema, *entries, *excluded_entries), "STATUS", str(tmp_path))
    assert to_multiset(read_sheet(spark, "STATUS", str(tmp_path))) == to_multiset(
        entries
    )


def test_read_sheet_resolves_columns_by_header(spark, tmp_path):
    path = tmp_path / "currencies.csv"
    path.write_bytes(
        "data1_CODE,note,data2_CODE\r\nNGN,x,001\r\n,,002\r\n".encode("utf-8-sig")
    )
    assert to_multiset(read_sheet(spark, "CURRENCY", str(path))) == to_multiset(
        [("CURRENCY", "001", "NGN", None), ("CURRENCY", "002", None, None)]
    )
    with pytest.raises(
        SchemaError, match="the CATEGORY sheet has no column data2_CATEGORY"
    ):
        read_sheet(spark, "CATEGORY", str(path))


def test_read_sheet_resolves_headers_per_file(spark, tmp_path):
    (tmp_path / "first part.csv").write_text(
        'data2_CODE,data1_CODE,REMARK\n001,NGN,a 5" disk\n'
    )
    (tmp_path / "second.csv").write_text("data1_CODE,data2_CODE\nUSD,002\n\n")
    assert to_multiset(
        read_sheet(spark, "CURRENCY", str(tmp_path)).drop("map_name")
    ) == to_multiset([("001", "NGN", 'a 5" disk'), ("002", "USD", None)])


# These sheets are intentionally malformed.
@pytest.mark.parametrize(
    ("lines", "fault"),
    [
        ('001,NGN,"open\n002,USD,\n003,EUR,', "quote"),
        ('001,NGN,"open\n002,USD,"again\n', "quote"),
        ("001,NGN,a comma, unquoted\n", "cells"),
        ("001\n", "cells"),
    ],
)
def test_read_sheet_rejects_malformed_csv(spark, tmp_path, lines, fault):
    (tmp_path / "sheet.csv").write_text(f"data2_CODE,data1_CODE,REMARK\n{lines}")
    with pytest.raises(SchemaError, match=fault):
        read_sheet(spark, "CURRENCY", str(tmp_path))


def test_validate_schema_rejects_type_mismatch():
    with pytest.raises(SchemaError, match="dest_customer is int, not string"):
        validate_schema(
            table("source_customer string, dest_customer int"), "customer_mapping"
        )


def test_repartitions_only_tables_with_too_few_row_groups(spark, tmp_path):
    df = spark.range(8_000).select(F.lit("same"))
    single_file_df = sinks.write_folder(df, str(tmp_path / "lumped"), files=1)
    multi_file_df = sinks.write_folder(df, str(tmp_path / "divided"), files=8)
    assert repartition_if_needed(single_file_df) is single_file_df
    with configured(spark, {REPARTITION_BYTES: 0}):
        assert repartition_if_needed(multi_file_df) is multi_file_df
        assert max_partition_fraction(repartition_if_needed(single_file_df)) < 0.2
        assert to_multiset(repartition_if_needed(single_file_df)) == {("same",): 8_000}


def test_output_file_count_is_configurable(spark, tmp_path):
    assert (
        sinks.write_folder(spark.range(1_000), str(tmp_path), files=5).count() == 1_000
    )
    assert len(list(tmp_path.glob("*.parquet"))) == 5


def test_overwrite_and_append_keep_folder_and_table_in_sync(spark, tmp_path):
    folder = str(tmp_path / "report")
    sinks.ensure_database(spark, "sink_test", str(tmp_path / "database"))
    for row, mode in [
        ((1, "a"), "overwrite"),
        ((2, "b"), "overwrite"),
        ((3, "c"), "append"),
    ]:
        sinks.write_table(
            table(KEY_VALUE_SCHEMA, row), folder, "sink_test.report", mode
        )
    assert to_multiset(spark.table("sink_test.report")) == to_multiset(
        [(2, "b"), (3, "c")]
    )
    assert to_multiset(spark.read.parquet(folder)) == to_multiset([(2, "b"), (3, "c")])


def test_overwrite_clears_partition_with_no_new_rows(spark, tmp_path):
    folder = str(tmp_path)
    with configured(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        sinks.write_partitions(
            table(KEY_VALUE_SCHEMA, (1, "a"), (2, "b")), folder, "value", ["a", "b"]
        )
        written_df = sinks.write_partitions(
            table(KEY_VALUE_SCHEMA, (3, "a")), folder, "value", ["a", "b"]
        )
    assert to_multiset(written_df) == to_multiset([(3, "a")])
    assert spark.read.parquet(sinks.partition_folder(folder, "value", "b")).isEmpty()


def test_append_batch_is_idempotent(spark, tmp_path):
    folder = str(tmp_path / "batches")
    df = table(KEY_VALUE_SCHEMA, (1, "a"))
    assert sinks.read_batches(spark, folder, df.schema).isEmpty()
    for batch_no in (0, 1, 1):
        assert sinks.append_batch(df, folder, batch_no).count() == 1
    assert sinks.read_batches(spark, folder, df.schema).count() == 2


def test_compaction_preserves_upserts(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), "key")
    expected = {}
    for version in range(MAX_CHANGE_SETS + 3):
        changes = {version: "first", version // 2: f"again {version}"}
        versioned_table.upsert(table(KEY_VALUE_SCHEMA, *changes.items()), version)
        expected.update(changes)
    assert len(list(tmp_path.glob("*.whole"))) == 1
    assert to_multiset(versioned_table.read()) == to_multiset(expected.items())
    assert to_multiset(versioned_table.read(before=1)) == to_multiset([(0, "again 0")])


def test_disabling_history_retains_two_snapshots_and_other_writers_versions(
    spark, tmp_path
):
    VersionedTable(spark, str(tmp_path)).replace(
        table(KEY_VALUE_SCHEMA, (0, "earlier run")), 0
    )
    versioned_table = VersionedTable(spark, str(tmp_path), "key", keep_history=False)
    for version in (1, 3, 5):
        versioned_table.replace(table(KEY_VALUE_SCHEMA, (version, "whole")), version)
        versioned_table.upsert(
            table(KEY_VALUE_SCHEMA, (version + 1, "change")), version + 1
        )
    assert {int(path.stem.partition("=")[2]) for path in tmp_path.iterdir()} == {
        0,
        3,
        4,
        5,
        6,
    }
    assert to_multiset(versioned_table.read()) == to_multiset(
        [(5, "whole"), (6, "change")]
    )
    assert to_multiset(versioned_table.read(before=5)) == to_multiset(
        [(3, "whole"), (4, "change")]
    )


def test_failed_write_preserves_existing_versions(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), keep_history=False)
    for version in range(2):
        versioned_table.replace(table(KEY_VALUE_SCHEMA, (version, "kept")), version)
    with pytest.raises(Exception, match="disk full"):
        versioned_table.replace(
            table(KEY_VALUE_SCHEMA, (2, "x")).filter(
                F.raise_error("disk full").isNull()
            ),
            2,
        )
    assert to_multiset(versioned_table.read(before=1)) == to_multiset([(0, "kept")])


def test_ignores_uncommitted_versions_and_preserves_committed_ones(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(MigrationError, match="no finished version"):
        versioned_table.read()
    versioned_table.replace(table(KEY_VALUE_SCHEMA, (1, "old")), 0)
    versioned_table.replace(table(KEY_VALUE_SCHEMA, (1, "ignored")), 0)
    with pytest.raises(Exception, match="disk full"):
        versioned_table.replace(
            table(KEY_VALUE_SCHEMA, (1, "x")).filter(
                F.raise_error("disk full").isNull()
            ),
            1,
        )
    assert to_multiset(versioned_table.read()) == to_multiset([(1, "old")])
    versioned_table.replace(table(KEY_VALUE_SCHEMA, (2, "new")), 1)
    assert to_multiset(versioned_table.read()) == to_multiset([(2, "new")])


def test_materialize_writes_to_shared_scratch_folder(spark, scratch):
    materialized_df = materialize(table(KEY_VALUE_SCHEMA, (1, "a")))
    assert Path(scratch_folder(spark, "test")).parent == scratch
    assert all(str(scratch) in path for path in materialized_df.inputFiles())
    assert to_multiset(materialized_df) == to_multiset([(1, "a")])


def doubled(rows):
    return materialize(rows).selectExpr("2 * key AS key", "value")


def test_materialize_steps_retains_only_final_result(scratch):
    input_df = materialize(table(KEY_VALUE_SCHEMA, (1, "a")))
    with scratch_scope():
        result_df = materialize_steps(
            input_df, [doubled] * 9, until=lambda rows: rows.first().key > 5
        )
        assert (
            to_multiset(result_df) == to_multiset([(8, "a")])
            and len(list(scratch.iterdir())) == 2
        )
    assert (
        to_multiset(input_df) == to_multiset([(1, "a")])
        and len(list(scratch.iterdir())) == 1
    )


def test_registered_views_are_queryable_with_sql(spark):
    register_views(
        {
            "some_keys": table("key int", (1,)),
            "some_rows": table(KEY_VALUE_SCHEMA, (1, "a")),
        }
    )
    assert to_multiset(
        spark.sql("SELECT value FROM some_rows JOIN some_keys USING (key)")
    ) == to_multiset(["a"])


def test_run_concurrently_raises_after_all_actions_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
