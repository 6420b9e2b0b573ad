import pytest
from pyspark.sql import DataFrameWriter

from reeltag.sources.textfiles import write_lines
from tests.helpers import create_df, read_part_lines


def test_partitioned_output_matches_spark_writer_layout(spark, tmp_path, monkeypatch):
    keys = [None, "", "..", "é😀/ x", *(f"a{chr(code)}" for code in range(1, 128))]
    rows = [(key, text) for text in ("z", "", "a") for key in keys]
    lines_df = create_df(spark, rows, "key string, line_text string").coalesce(1)
    lines_df.write.partitionBy("key").text(str(tmp_path / "spark"))
    monkeypatch.setattr(
        DataFrameWriter, "text", lambda *_: pytest.fail("costs much per file")
    )
    write_lines(lines_df, str(tmp_path / "tasks"), divide_by=["key"])
    actual, expected = (
        {
            partition_dir.name: read_part_lines(partition_dir)
            for partition_dir in (tmp_path / name).glob("key=*")
        }
        for name in ("tasks", "spark")
    )
    default_partition = "key=__HIVE_DEFAULT_PARTITION__"
    assert sorted(actual.pop(default_partition)) == sorted(
        expected.pop(default_partition)
    )
    assert actual == expected
    assert (tmp_path / "tasks" / "_SUCCESS").exists()
