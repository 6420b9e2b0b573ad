import pytest

from reeltag.sources.storage import StoragePath
from reeltag.sources.textfiles import write_named_files
from tests.helpers import create_df, collect_sorted


def write(spark, root, rows):
    rows_with_paths = [
        (f"file://{root}/{name}", position, text) for name, position, text in rows
    ]
    write_named_files(
        create_df(spark, rows_with_paths, "path string, place int, line_text string"),
        str(root),
    )


def test_tasks_write_named_files_without_driver_renames(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        StoragePath, "take_over", lambda *_: pytest.fail("renamed one at a time")
    )
    write(
        spark,
        tmp_path,
        [("a b/x.txt", 2, ""), ("y.txt", 1, "é"), ("a b/x.txt", 1, " one")],
    )
    assert (tmp_path / "a b" / "x.txt").read_text("utf-8") == " one\n\n"
    assert (tmp_path / "y.txt").read_text("utf-8") == "é\n"


def test_file_written_by_hadoop_is_replaced_and_backed_up(spark, tmp_path, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(StoragePath, "is_mounted", lambda _: False)
        write(spark, tmp_path, [("x.txt", 1, "earlier")])
    write(spark, tmp_path, [("x.txt", 1, "later")])
    assert collect_sorted(spark.read.text(str(tmp_path / "x.txt"))) == [("later",)]
    assert [backup.read_text() for backup in tmp_path.glob("_replaced/x.txt-*")] == [
        "earlier\n"
    ]
