"""Write large numbers of small files to a mounted file system directly from executor tasks.

On these file systems, Spark's writer spawns a process for every file and folder unless Hadoop's
native library is installed, and the driver commits the output files sequentially.
"""

from __future__ import annotations

import os
import sys
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def write_files(lines: DataFrame, working_folder: str) -> None:
    """Write each ``line_text`` to the file in ``path``, which may be relative or a file URI.

    A file's lines must be contiguous within one partition. Each file is written atomically, so
    tasks are safe to retry. An existing file is archived in the sibling folder ``_replaced``.
    """
    path = F.regexp_replace("path", "^file:(//[^/]*)?", "")
    binary_df = lines.select(
        path.cast("binary"), F.coalesce("line_text", F.lit("")).cast("binary")
    )
    write_df = binary_df.mapInArrow(
        partial(_write_batches, working_folder.encode()), "unused int"
    )
    write_df.write.format("noop").mode("append").save()


def _write_batches(
    working_folder: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    rows = (
        row
        for batch in batches
        for row in zip(batch[0].to_pylist(), batch[1].to_pylist())
    )
    for path, file_rows in groupby(rows, itemgetter(0)):
        target = os.path.join(working_folder, path)
        suffix = uuid.uuid4().hex.encode()
        folder, name = os.path.split(target)
        os.makedirs(folder, exist_ok=True)
        temp_path = os.path.join(folder, b".draft-" + suffix)
        with open(temp_path, "xb") as file:
            file.writelines(line + b"\n" for _, line in file_rows)
        if os.path.lexists(target):
            _archive_replaced_file(folder, name, suffix)
        os.rename(temp_path, target)
    return iter(())


def _archive_replaced_file(folder: bytes, name: bytes, suffix: bytes) -> None:
    """Move a file to ``_replaced`` with any Hadoop checksum, which would not match the new file."""
    archive_folder = os.path.join(folder, b"_replaced")
    os.makedirs(archive_folder, exist_ok=True)
    for name_template in (b".%s.crc", b"%s"):
        old_path = os.path.join(folder, name_template % name)
        if os.path.lexists(old_path):
            os.rename(
                old_path,
                os.path.join(archive_folder, name_template % (name + b"-" + suffix)),
            )
