from types import SimpleNamespace

import pytest

from reeltag.sources import versioned
from reeltag.sources.storage import (
    StoragePath,
    get_checkpoint_root,
    materialize,
    scratch_scope,
)
from reeltag.sources.versioned import VersionedTable
from tests.helpers import Stopped, create_df, inject_failure, collect_sorted

KEY_VALUE_SCHEMA = "key string, value int"


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    root = get_checkpoint_root(spark).path.removeprefix("file:")
    assert all(root in file for file in materialize(spark.range(3)).inputFiles())


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_file = StoragePath(spark, materialize(outer_df).inputFiles()[0])
        assert scoped_file.exists()
    assert not scoped_file.exists() and outer_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_failure_before_commit_preserves_previous_version(spark, tmp_path):
    VersionedTable(spark, tmp_path).replace(
        create_df(spark, [("a", 1)], KEY_VALUE_SCHEMA), origin="first"
    )
    with inject_failure(StoragePath, "create_json", 1), pytest.raises(Stopped):
        VersionedTable(spark, tmp_path).replace(
            create_df(spark, [("a", 2)], KEY_VALUE_SCHEMA), origin="second"
        )
    table = VersionedTable(spark, tmp_path)
    assert (collect_sorted(table.read()), table.notes) == (
        [("a", 1)],
        {"origin": "first"},
    )
    table.replace(create_df(spark, [("a", 3)], KEY_VALUE_SCHEMA))
    assert collect_sorted(table.read()) == [("a", 3)]


def test_replaying_latest_version_is_idempotent(spark, tmp_path):
    for version in (1, 2, 2):
        VersionedTable(spark, tmp_path).add(
            create_df(spark, [("a", version)], KEY_VALUE_SCHEMA), version
        )
    assert collect_sorted(VersionedTable(spark, tmp_path).read()) == [
        ("a", 1),
        ("a", 2),
    ]
    with pytest.raises(ValueError, match="past version 1"):
        VersionedTable(spark, tmp_path).add(
            create_df(spark, [("a", 1)], KEY_VALUE_SCHEMA), 1
        )


def test_compaction_preserves_appended_and_upserted_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "FOLDERS_PER_TIER", 2)
    append_table = VersionedTable(spark, tmp_path / "log")
    upsert_table = VersionedTable(spark, tmp_path / "state")
    written_rows = []
    for version, keys in enumerate(["ab", "bc", "", "ad", "d", "a"]):
        batch = [(key, version) for key in keys]
        written_rows += batch
        append_table.add(create_df(spark, batch, KEY_VALUE_SCHEMA), version)
        upsert_table.add(
            create_df(spark, batch, KEY_VALUE_SCHEMA), version, key=["key"]
        )
        assert collect_sorted(append_table.read()) == sorted(written_rows)
        assert collect_sorted(upsert_table.read()) == sorted(dict(written_rows).items())
    assert len(list(tmp_path.glob("state/rows-*"))) == 3
    assert len(list(tmp_path.glob("state/version-*"))) == 2


def test_writer_cleans_up_only_its_own_versions(spark, tmp_path):
    df = create_df(spark, [("a", 1)], KEY_VALUE_SCHEMA)
    VersionedTable(spark, tmp_path).replace(df)
    table = VersionedTable(spark, tmp_path)
    for _ in range(3):
        table.replace(df)
    remaining_versions = sorted(
        data_dir.name.split("-")[1] for data_dir in tmp_path.glob("rows-*")
    )
    assert remaining_versions == ["0", "2", "3"]


def test_reading_missing_table(spark, tmp_path):
    table = VersionedTable(spark, tmp_path / "missing")
    assert table.read_or_empty(KEY_VALUE_SCHEMA).isEmpty()
    with pytest.raises(FileNotFoundError):
        table.read()
