"""Tests for table storage, change feed consumers and the shared checkpoint directory."""

from __future__ import annotations

import gc
import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewlake import runtime
from reviewlake.schemas import LONG, TEXT, build_schema
from reviewlake.sources.change_feed import Consumer, process_new_batches
from reviewlake.sources.files import Folder, Journal, resolve_arrow_filesystem
from reviewlake.sources.folded import MergeOnReadTable, make_sum_reducer
from reviewlake.sources.tables import (
    BatchedTable,
    Table,
    encode_batch_names,
    decode_batch_names,
)
from tests.faults import write_fails
from tests.support import assert_same_rows, frame, collect_tuples

KEY_VALUE_SCHEMA = build_schema(key=TEXT, n=LONG)


@pytest.fixture
def rows(spark):
    return lambda *pairs: frame(
        spark, KEY_VALUE_SCHEMA, ({"key": key, "n": n} for key, n in pairs)
    )


@pytest.fixture
def table(spark, tmp_path):
    return BatchedTable(spark, str(tmp_path / "a table"), KEY_VALUE_SCHEMA)


def test_append_matches_columns_by_name_and_is_idempotent_per_batch(table, rows):
    assert table.read().columns == KEY_VALUE_SCHEMA.names and table.read().isEmpty()
    table.append(rows(("a", 1)).select("n", "key"), "first")
    table.append(rows(("b", 2)).drop("n"), "second")
    table.append(rows(("c", 3)), "first")
    assert_same_rows(table.read(), [("a", 1), ("b", None)])


def test_failed_write_leaves_table_unchanged_and_can_be_retried(table, rows):
    table.reload(rows(("a", 1)))
    failing_df = rows(("b", 2), ("c", 0)).withColumn(
        "n", F.expr("if(n = 0, raise_error('lost'), n)")
    )
    for write in (
        lambda: table.append(failing_df, "next"),
        lambda: table.reload(failing_df),
    ):
        with pytest.raises(Exception, match="lost"):
            write()
        assert_same_rows(table.read(), [("a", 1)])
    table.append(rows(("b", 2)), "next")
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])


def test_uncommitted_files_are_not_read(lake, table, rows):
    report = lake.gold("report")
    report.replace(rows(("a", 1)))
    with write_fails("report"):
        report.replace(rows(("half", 1)))
    with write_fails("broken"):
        table.append(rows(("half", 1)), "broken")
    assert table.read().isEmpty() and not table.batches()
    assert (
        collect_tuples(lake.gold("report").read()) == [("a", 1)]
        and len(report.superseded()) == 1
    )


def test_compacted_batches_remain_individually_readable(table, rows):
    table.pack_after = 2
    for i in range(7):
        table.append(rows(("a", i)), f"b{i}")
    table.append(rows(("again", 0)), "b0")
    assert len(table.parts()) <= 4 and len(table.batches()) == 7
    assert_same_rows(table.read(excluding="b6"), [("a", i) for i in range(6)])
    assert_same_rows(table.read_batches(["b1", "b6"]), [("a", 1), ("a", 6)])


@given(st.sets(st.text("ab-0189", max_size=4)))
def test_batch_name_encoding_round_trips(names):
    assert decode_batch_names(encode_batch_names(names)) == names


def test_state_stays_compact_and_lookup_cheap_with_thousands_of_batches(
    spark, tmp_path, monkeypatch
):
    names = {f"ingest-{i:08}" for i in range(5000)}
    assert encode_batch_names(names) == [["ingest-00000000", 5000]]
    for i in range(1, 5001):
        (tmp_path / f"{i:010}.json").write_text(f'{{"n": {i}}}')
    existence_checks, original_has = [], Folder.has
    monkeypatch.setattr(
        Folder,
        "has",
        lambda *args: existence_checks.append(args) or original_has(*args),
    )
    journal = Journal(spark, str(tmp_path))
    assert (
        journal.latest() == journal.latest() == {"n": 5000}
        and len(existence_checks) < 30
    )
    assert journal.first_where(lambda state: state["n"] > 77) == {"n": 78}


def test_hadoop_object_store_uri_resolves_to_arrow_filesystem():
    filesystem, path = resolve_arrow_filesystem("s3a://bucket/lake?region=eu-west-1")
    assert (filesystem.type_name, path) == ("s3", "bucket/lake")


def test_add_columns_update_and_delete(table, rows):
    table.append(rows(("a", 1), ("b", 2), ("c", None)), "first")
    for _ in range(2):
        table.add_columns(build_schema(note=TEXT))
    assert_same_rows(table.read(), [("a", 1, None), ("b", 2, None), ("c", None, None)])
    table.update({"note": F.upper("key")})
    table.delete(F.col("n") == 1)
    table.append(rows(("a", 1)), "first")
    assert_same_rows(table.read(), [("b", 2, "B"), ("c", None, "C")])
    table.delete(F.lit(True))
    assert table.read().isEmpty()


def test_reload_resets_batch_history_and_keeps_old_version_readable(table, rows):
    table.append(rows(("a", 1)), "first")
    table.reload(rows(("b", 2)))
    table.append(rows(("c", 3)), "first")
    assert_same_rows(table.read(), [("b", 2), ("c", 3)])
    assert_same_rows(table.read(version=0), [("a", 1)])
    assert table.superseded() == [f"{table.path}/version=0"]


def test_writes_to_attached_table_leave_source_unchanged(lake, table, rows):
    source = lake.gold("elsewhere")
    source.replace(rows(("a", 1)))
    table.attach(source.location())
    table.append(rows(("b", 2)), "more")
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])
    assert 0 < table.appended_share() < 1
    assert source.location() in table.sources()
    table.delete(F.col("n") == 1)
    assert collect_tuples(table.read()) == [("b", 2)] and collect_tuples(
        source.read()
    ) == [("a", 1)]


def test_replace_is_atomic_and_can_read_from_same_table(lake, rows):
    table = lake.gold("report")
    stored_df = table.replace(rows(("a", 1)))
    with pytest.raises(Exception, match="lost"):
        table.replace(stored_df.selectExpr("if(n = 1, raise_error('lost'), n) AS n"))
    assert collect_tuples(table.replace(stored_df.selectExpr("n + 1 AS next"))) == [
        (2,)
    ]


def test_replace_preserves_existing_files_in_table_directory(spark, tmp_path, rows):
    (tmp_path / "notes.txt").write_text("keep")
    assert Table(spark, str(tmp_path)).replace(rows()).isEmpty()
    assert (tmp_path / "notes.txt").exists()


def test_merge_on_read_compaction_preserves_results(spark, tmp_path, rows):
    table = MergeOnReadTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, make_sum_reducer(["key"], ["n"])
    )
    table.merge_after = 2
    table.start_from(rows(("gone", 3)))
    for batch_index in range(6):
        for _ in range(2):
            table.add(
                rows(("kept", 1), ("gone", -(batch_index % 2))), f"b{batch_index}"
            )
            previous_df = table.look_up(
                rows(("kept", 0)).select("key"), before=f"b{batch_index}"
            )
            assert collect_tuples(previous_df) == (
                [("kept", batch_index)] if batch_index else []
            )
    table.start_from(rows(("ignored", 1)))
    assert collect_tuples(table.read()) == [("kept", 6)]
    assert len(table.rows.parts()) <= 3


def test_consumer_processes_rows_once_and_replays_failed_batch(lake, rows):
    initial_rows = [("old", 1), ("a", 2), ("a", 2)]
    new_rows = [("b", 3)]
    with pytest.raises(ZeroDivisionError), Consumer(lake, "c", "n", 1).take(
        rows(*initial_rows)
    ) as failed_batch:
        raise ZeroDivisionError
    consumer = Consumer(lake, "c", "n", 1)
    assert consumer.offset == "1"
    for expected in (initial_rows[1:], new_rows, []):
        with consumer.take(rows(*initial_rows, *new_rows)) as batch:
            assert (batch.name == failed_batch.name) == (expected == initial_rows[1:])
            assert batch.row_count == len(expected)
            assert_same_rows(batch.rows, [("INSERT", *row) for row in expected])
    with Consumer(lake, "another", "n").take(rows(*initial_rows)) as batch:
        assert batch.row_count == 3


def test_failed_batch_is_retried_before_new_batches(lake, table, rows):
    processed_rows = []
    table.append(rows(("first", 1)), "z")
    with pytest.raises(ZeroDivisionError):
        process_new_batches(lake, table, "reader", lambda *_: 1 / 0)
    table.append(rows(("second", 2)), "a")
    for _ in range(2):
        process_new_batches(
            lake,
            table,
            "reader",
            lambda df, _: processed_rows.extend(collect_tuples(df)),
        )
    assert processed_rows == [("first", 1), ("second", 2)]
    table.reload(rows())
    with pytest.raises(RuntimeError, match="reloaded"):
        process_new_batches(lake, table, "reader", print)


def test_checkpoints_are_written_to_configured_directory(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = runtime.pin(spark.range(3))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        and checkpointed_df.count() == 3
    )
    assert runtime.new_folder_path(spark, "lake").startswith(f"{checkpoint_dir}/")


def test_unreferenced_checkpoints_are_cleaned_up(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    retained_df = runtime.pin(spark.range(3))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    temp_df = runtime.pin(spark.range(3))
    (checkpoint_path,) = set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    del temp_df
    deadline = time.monotonic() + 60
    while checkpoint_path.exists() and time.monotonic() < deadline:
        gc.collect()
        spark._jvm.System.gc()
        time.sleep(0.5)
    assert not checkpoint_path.exists() and retained_df.count() == 3


def test_cluster_requires_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_error_reports_failed_step(spark):
    with pytest.raises(runtime.StepFailedError) as exc_info, runtime.step("outer"):
        runtime.run_concurrently(spark, {"fine": lambda: 1, "broken": lambda: 1 / 0})
    assert exc_info.value.step == "outer/broken"
    assert isinstance(exc_info.value.__cause__, ZeroDivisionError)


def test_read_by_key_reduces_only_duplicate_keys(spark, tmp_path):
    schema = build_schema(key=LONG, copies=LONG)
    reduced_keys = []

    def record_and_reduce(df):
        reduced_keys.extend(row.key for row in df.collect())
        return make_sum_reducer(["key"], ["copies"])(df)

    table = MergeOnReadTable(spark, str(tmp_path / "counts"), schema, record_and_reduce)
    table.replace(spark.createDataFrame([(1, 1), (2, 1), (3, 1)], schema))
    table.add(spark.createDataFrame([(2, -1), (4, 1), (5, 1)], schema), "first")
    table.add(spark.createDataFrame([(5, 2), (6, -1)], schema), "second")
    assert_same_rows(table.read_by("key"), [(1, 1), (3, 1), (4, 1), (5, 3), (6, -1)])
    assert sorted(reduced_keys) == [2, 2, 5, 5]
