"""Tests for atomic, idempotent writes to published tables."""

import random
from itertools import count
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shelfcast import scratch
from shelfcast.storage import files, tables
from shelfcast.storage.day_table import DayTable, PartitionSpec
from shelfcast.storage.layout import (
    store_bucket_layout,
    filter_by_store,
    with_store_bucket,
)
from shelfcast.storage.tables import Table, replace_atomically
from tests.helpers import (
    assert_rows,
    day,
    make_df,
    history,
    get_physical_plan,
    collect_rows,
)

SCHEMA = "name string, units int"


def make_failing_df(spark):
    error = F.raise_error(F.lit("disk full")).cast("int")
    return make_df(spark, SCHEMA, [("a", 1)]).withColumn("units", error)


def test_replace_overwrites_all_rows_even_with_empty_input(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    (tmp_path / "notes.txt").write_text("not part of the table")
    assert table.replace(make_df(spark, SCHEMA, [("a", 1), ("b", 2)])) == 2
    snapshot_df = table.read()
    assert table.replace(make_df(spark, SCHEMA, [])) == 0
    assert_rows(table.read(), [])
    assert_rows(snapshot_df, [("a", 1), ("b", 2)])
    assert len(table.folder.unused_locations()) == 1
    assert (tmp_path / "notes.txt").exists()


def test_failed_write_raises_and_leaves_tables_unchanged(spark, tmp_path):
    existing_table = Table(spark, f"{tmp_path}/first")
    new_table = Table(spark, f"{tmp_path}/other")
    existing_table.replace(make_df(spark, SCHEMA, [("old", 1)]))
    with pytest.raises(Exception, match="disk full"):
        replace_atomically(
            {
                existing_table: make_df(spark, SCHEMA, [("new", 2)]),
                new_table: make_failing_df(spark),
            }
        )
    assert_rows(existing_table.read(), [("old", 1)])
    with pytest.raises(FileNotFoundError):
        new_table.read()


def test_multi_table_replace_is_atomic_when_interrupted_at_any_step(
    spark, tmp_path, monkeypatch
):
    def replace_both(name: str) -> None:
        df = make_df(spark, SCHEMA, [(name, 1)])
        replace_atomically(
            {Table(spark, f"{tmp_path}/{table_name}"): df for table_name in "ab"}
        )

    def make_failing_writer(fail_at_step: int):
        call_counter = count()

        def create_text(*args) -> None:
            if next(call_counter) == fail_at_step:
                raise InterruptedError
            original_create_text(*args)

        return create_text

    original_create_text = files.create_text
    visible_names = []
    replace_both("old")
    for step in range(5):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(files, "create_text", make_failing_writer(step))
            replace_both(f"new {step}")
        visible_names += {
            Table(spark, f"{tmp_path}/{table_name}").read().first().name
            for table_name in "ab"
        }
    assert visible_names == ["old", "old", "old", "new 3", "new 4"]


def test_merge_into_stale_version_fails_and_preserves_concurrent_write(spark, tmp_path):
    def make_sales_df(units: float):
        return history(spark, [(day(1), -3, "TEA", units, 0)])

    DayTable(spark, str(tmp_path), PartitionSpec(days=1, buckets=7)).merge(
        make_sales_df(1.0)
    )
    table = DayTable(spark, str(tmp_path))
    concurrent_writer = DayTable(spark, str(tmp_path))
    concurrent_writer.merge(make_sales_df(2.0))
    with pytest.raises(FileExistsError):
        table.merge(make_sales_df(3.0))
    assert collect_rows(DayTable(spark, str(tmp_path)).read(-3, day(1)), "sales") == [
        (2.0,)
    ]


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = scratch.materialize(make_df(spark, SCHEMA, [("a", 1)]), "lasting")
    with scratch.passing_scratch(spark):
        scoped_files = scratch.materialize(outer_df, "passing").inputFiles()
    assert not any(files.exists(spark, path) for path in scoped_files)
    assert_rows(outer_df, [("a", 1)])


def test_upserts_and_deletes_match_reference_dict(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PARTS", 3)
    table = Table(spark, str(tmp_path), key=["name"])
    rng = random.Random(3)
    expected = dict.fromkeys([None, "", *map(str, range(50))], 1)
    table.replace(make_df(spark, SCHEMA, expected.items()))
    base_part = table.folder.latest()["parts"][0]
    for _ in range(6):
        names = rng.sample([None, "", "1", "2", "new"], 3)
        changes = {name: rng.randint(-2, 2) for name in names}
        table.upsert(
            make_df(spark, SCHEMA, changes.items()), withdraw=F.col("units") < 0
        )
        expected = {
            name: units for name, units in (expected | changes).items() if units >= 0
        }
        assert_rows(Table(spark, str(tmp_path)).read(), expected.items())

    parts = table.folder.latest()["parts"]
    assert len(parts) <= 3 and parts[0] == base_part
    table.compact()
    assert len(table.folder.latest()["parts"]) == 1
    assert_rows(table.read(), expected.items())


def test_concurrent_upserts_do_not_lose_updates(spark, tmp_path, monkeypatch):
    table, concurrent_writer = (
        Table(spark, str(tmp_path), key=["name"]) for _ in range(2)
    )
    table.upsert(make_df(spark, SCHEMA, [("a", 1)]))
    original_commit = table.folder.commit

    def commit_after_concurrent_upsert(*args):
        monkeypatch.undo()
        concurrent_writer.upsert(make_df(spark, SCHEMA, [("b", 2)]))
        original_commit(*args)

    monkeypatch.setattr(table.folder, "commit", commit_after_concurrent_upsert)
    table.upsert(make_df(spark, SCHEMA, [("c", 3)]))
    assert_rows(table.read(), [("a", 1), ("b", 2), ("c", 3)])


def test_upsert_rejects_schema_mismatch_and_missing_key(spark, tmp_path):
    table = Table(spark, str(tmp_path), key=["name"])
    table.create_if_missing(make_df(spark, SCHEMA, []).schema)
    with pytest.raises(ValueError, match="has columns"):
        table.upsert(make_df(spark, "name string, units double", []))
    with pytest.raises(ValueError, match="needs a key"):
        Table(spark, str(tmp_path)).upsert(make_df(spark, SCHEMA, []))


def test_append_is_idempotent_per_batch_and_detects_lost_checkpoint(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    df = make_df(spark, SCHEMA, [("a", 1)])
    for batch_id in (0, 1, 1):
        table.append(df, batch_id)
    assert_rows(table.read(), [("a", 1)] * 2)
    with pytest.raises(ValueError, match="ahead of"):
        table.append(df, 0)


def test_store_filter_prunes_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), layout=store_bucket_layout(["sale_date"]))
    stores = [None, -1, 1, 2, 700, 2**40]
    table.replace(
        with_store_bucket(history(spark, [(day(1), s, "TEA", 1.0, 0) for s in stores]))
    )
    assert_rows(
        filter_by_store(table.read()).select("store_nbr"),
        [(store,) for store in stores],
    )
    store_df = filter_by_store(table.read(), 700)
    assert collect_rows(store_df, "store_nbr") == [(700,)]
    plan = get_physical_plan(store_df)
    assert (
        "PartitionFilters: [isnotnull(store_bucket" in plan
        and "EqualTo(store_nbr,700)" in plan
    )


def make_fake_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={scratch.CHECKPOINT_DIR: checkpoint_dir}, sparkContext=context
    )


def test_scratch_root_uses_shared_checkpoint_dir():
    assert (
        scratch.scratch_root(make_fake_session("yarn", "/shared/checkpoints/"))
        == "/shared/checkpoints"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR):
        scratch.scratch_root(make_fake_session(master, None))
