import gzip

import pytest
from pyspark.errors import SparkRuntimeException

from reeltag.sources.textfiles import LATIN_1, scan_lines, scan_run_folders, write_lines
from tests.helpers import create_df, read_part_lines, collect_sorted


def group_lines_by_file(lines_df):
    lines_by_file = {}
    for row in lines_df.orderBy("line_no").collect():
        file_lines = lines_by_file.setdefault(row.file_name.rsplit("/", 1)[1], [])
        file_lines.append(row.line_text)
        assert row.line_no == len(file_lines)
    return lines_by_file


@pytest.mark.parametrize("split_bytes", [97, 2**27])
def test_line_order_is_preserved_for_any_split_size(spark, tmp_path, split_bytes):
    lines = ["" if i % 7 == 0 else f" é{'x' * (i % 150)} " for i in range(140, 200)]
    content = "".join(f"{line}\n" for line in lines).encode()
    (tmp_path / "plain +100%.list").write_bytes(content)
    (tmp_path / "unended.list").write_bytes(content[:-1])
    (tmp_path / "packed.list.gz").write_bytes(gzip.compress(content))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    expected = dict.fromkeys(
        ["plain +100%.list", "unended.list", "packed.list.gz"], lines
    )
    assert group_lines_by_file(scan_lines(session, str(tmp_path))) == expected


def test_decodes_latin_1_without_treating_0x85_as_newline(spark, tmp_path):
    non_newline_bytes = bytes(byte for byte in range(256) if byte not in b"\r\n")
    (tmp_path / "actors.list").write_bytes(b"Zo\xeb\r\n" + non_newline_bytes + b"\n")
    lines_df = scan_lines(spark, str(tmp_path / "actors.list"), LATIN_1)
    assert group_lines_by_file(lines_df) == {
        "actors.list": ["Zoë", non_newline_bytes.decode("latin-1")]
    }


def test_run_folder_names_are_parsed_from_path(spark, tmp_path):
    report_paths = (
        "a b/res5/part-0",
        "a b/res5/part-1",
        "c/res10/part-0",
        "c/res2/report/part-0",
    )
    other_paths = (
        "c/res10/_SUCCESS",
        "c/res10.txt",
        "c/res3.txt",
        "c/res2/quarantine/a/b",
    )
    for path in (*report_paths, *other_paths):
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text("line\n")
    assert collect_sorted(
        scan_run_folders(spark, str(tmp_path)).drop("sweep_folder")
    ) == [
        ("a b", "res5", "part-0", 1, "line"),
        ("a b", "res5", "part-1", 1, "line"),
        ("c", "res10", "part-0", 1, "line"),
        ("c", "res2", "part-0", 1, "line"),
        ("c", "res3", "res3.txt", 1, "line"),
    ]


def test_rerun_replaces_output_and_archives_previous_version(spark, tmp_path):
    output_dir = tmp_path / "list"
    write_lines(create_df(spark, [("old",)], "line_text string"), str(output_dir))
    write_lines(
        spark.read.text(str(output_dir)).selectExpr("upper(value) AS line_text"),
        str(output_dir),
    )
    assert read_part_lines(output_dir) == ["OLD"]
    assert [
        read_part_lines(archive_dir)
        for archive_dir in (tmp_path / "_replaced").iterdir()
    ] == [["old"]]


def test_failed_rerun_preserves_previous_output(spark, tmp_path):
    output_dir = tmp_path / "list"
    write_lines(create_df(spark, [("old",)], "line_text string"), str(output_dir))
    failing_df = spark.range(1).selectExpr(
        "string(raise_error('broken ' || id)) AS line_text"
    )
    with pytest.raises(SparkRuntimeException, match="broken"):
        write_lines(failing_df, str(output_dir))
    assert read_part_lines(output_dir) == ["old"]
