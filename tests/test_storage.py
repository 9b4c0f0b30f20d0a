from pathlib import Path
from shutil import copytree, ignore_patterns
from types import SimpleNamespace

import pytest

from linemill.session import create_child_session
from linemill.storage import filesystem, workspace
from linemill.storage.versioned import KeyedTable, PartitionedTable, VersionedTable
from tests.support import (
    assert_same_rows,
    fail_on_read,
    create_df,
    settings,
    write_files,
)

KEY_VALUE_SCHEMA = "key string, value int"


def create_key_value_df(spark, **values):
    return create_df(spark, values.items(), KEY_VALUE_SCHEMA)


def test_versioned_table_append_and_replace(spark, tmp_path):
    table = VersionedTable(spark, tmp_path / "a table", KEY_VALUE_SCHEMA)
    assert table.read().collect() == []
    assert table.append(create_key_value_df(spark, a=1), "first")
    assert table.append(create_key_value_df(spark, a=2), "second")
    assert not table.append(create_key_value_df(spark, a=3), "first")
    snapshot_df = table.read()
    assert table.replace(create_key_value_df(spark, b=4), "third")
    assert_same_rows(table.read(), [("b", 4)])
    assert_same_rows(snapshot_df, [("a", 1), ("a", 2)])
    assert table.labels() == ["first", "second", "third"]
    path_without_index = copytree(
        table.path, tmp_path / "copy", ignore=ignore_patterns("_notes")
    )
    assert (
        VersionedTable(spark, path_without_index, KEY_VALUE_SCHEMA).labels()
        == table.labels()
    )


def test_incomplete_commit_is_ignored(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, KEY_VALUE_SCHEMA)
    table.replace(create_key_value_df(spark, a=1), "first")
    with pytest.raises(Exception, match="stopped"):
        table.replace(fail_on_read(create_key_value_df(spark, a=2)), "second")
    table.replace(create_key_value_df(spark, a=3), "second")
    next(tmp_path.glob("*.second/_SUCCESS")).unlink()
    assert_same_rows(table.read(), [("a", 1)])
    assert table.replace(create_key_value_df(spark, a=4), "second")
    assert_same_rows(table.read(), [("a", 4)])


def test_commit_label_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        VersionedTable(spark, tmp_path, KEY_VALUE_SCHEMA).append(
            create_key_value_df(spark, a=1), "../x"
        )


def test_keyed_table_keeps_latest_row_and_compacts_deltas(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"], max_deltas=2)
    table.upsert(create_key_value_df(spark, a=1, b=1, c=1), "1")
    table.upsert(create_key_value_df(spark, a=None), "2")
    assert_same_rows(table.read(), [("a", None), ("b", 1), ("c", 1)])
    table.upsert(create_key_value_df(spark, b=0), "3")
    assert len(table.live_folders()) == 1
    assert not table.upsert(create_key_value_df(spark, a=9), "2")
    table.upsert(create_key_value_df(spark, d=4), "4")
    assert_same_rows(table.read(), [("a", None), ("b", 0), ("c", 1), ("d", 4)])


def test_partitioned_table_overwrites_only_given_partitions(spark, tmp_path):
    table = PartitionedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"])
    table.replace_partitions(create_key_value_df(spark, a=1, b=1))
    table.replace_partitions(create_key_value_df(spark, b=2, c=2))
    table.replace_partitions(create_key_value_df(spark))
    table.replace_partitions(create_key_value_df(spark, a=3), "unfinished")
    next(tmp_path.glob("*.unfinished/_SUCCESS")).unlink()
    assert_same_rows(table.read(), [("a", 1), ("b", 2), ("c", 2)])


def test_commit_makes_bounded_filesystem_calls_with_long_history(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"])
    for version in range(1, 501):
        commit_dir = f"version={version:010d}.full.0.old-{version}"
        index_paths = f"_notes/number-{version}", f"_notes/label-old-{version}"
        write_files(
            tmp_path,
            {
                **dict.fromkeys(index_paths, commit_dir.encode()),
                f"{commit_dir}/_SUCCESS": b"",
            },
        )
    original_locate, calls = filesystem.locate, []
    monkeypatch.setattr(
        filesystem, "locate", lambda *args: calls.append(args) or original_locate(*args)
    )
    monkeypatch.delattr(filesystem, "names_in")
    assert table.upsert(create_key_value_df(spark, a=1), "new")
    assert len(calls) < 100
    assert table.commit_count() == 501 and not table.upsert(
        create_key_value_df(spark, a=2), "old-7"
    )
    assert_same_rows(table.read(), [("a", 1)])


def test_path_qualification_and_globbing_match_spark(spark, tmp_path):
    for path, expected in [
        ("a/../b c/", f"file:{Path.cwd()}/b c"),
        ("file:///x//y", "file:/x/y"),
        ("/x/10:30", "file:/x/10:30"),
        ("hdfs://host:8020/x/", "hdfs://host:8020/x"),
        ("s3a://bucket", "s3a://bucket/"),
    ]:
        assert filesystem.qualify_path(spark, path) == expected
    write_files(tmp_path, {"a/b.txt": b"1"})
    assert filesystem.glob_exists(spark, f"{tmp_path}/{{a,z}}/*.txt")
    assert not filesystem.glob_exists(spark, f"{tmp_path}/*/c*")


def test_temporary_folder_cleanup_preserves_siblings(spark, tmp_path):
    session = SimpleNamespace(
        conf={workspace.CHECKPOINT_DIR_KEY: f"file:{tmp_path}"},
        sparkContext=spark.sparkContext,
    )
    sibling_dir = Path(workspace.new_temp_path(session, "kept").removeprefix("file:"))
    sibling_dir.mkdir(parents=True)
    with workspace.temporary_folder(session) as folder:
        assert Path(folder.removeprefix("file:")).parent == sibling_dir.parent
        assert tmp_path in sibling_dir.parents
    assert list(sibling_dir.parent.iterdir()) == [sibling_dir]


def test_materialize_and_clean_up_removes_only_intermediate_tables(spark):
    input_df = workspace.materialize(create_key_value_df(spark, a=1))
    intermediate_files = []

    def build_result():
        intermediate_df = workspace.materialize(input_df.union(input_df))
        intermediate_files.extend(
            Path(uri.removeprefix("file:")) for uri in intermediate_df.inputFiles()
        )
        assert all(map(Path.exists, intermediate_files))
        return intermediate_df.union(input_df)

    assert_same_rows(workspace.materialize_and_clean_up(build_result), [("a", 1)] * 3)
    assert intermediate_files and not any(map(Path.exists, intermediate_files))
    assert_same_rows(input_df, [("a", 1)])


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )


def test_child_session_inherits_config_without_modifying_parent(spark):
    original_value = spark.conf.get("spark.sql.files.maxPartitionBytes")
    with settings(spark, {"spark.sql.shuffle.partitions": "5"}):
        child_session = create_child_session(
            spark, {"spark.sql.files.maxPartitionBytes": "77"}
        )
    assert child_session.conf.get("spark.sql.shuffle.partitions") == "5"
    assert child_session.conf.get("spark.sql.files.maxPartitionBytes") == "77"
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == original_value
