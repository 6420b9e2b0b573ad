"""Versioned Parquet tables with atomic commits."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reeltag.sources.storage import StoragePath, OwnedPath

MANIFEST = "version-%d.json"
MANIFEST_PATTERN = re.compile(r"version-(\d+)\.json")
VERSION_COLUMN = "_written_in"
FOLDERS_PER_TIER = 16


class VersionedTable:
    """A single-writer table whose readers always see a consistent snapshot.

    Each change is written to a new folder and committed with a small manifest that lists the
    version's folders. An interrupted write therefore leaves the previous version intact, and
    rewriting the current version is a no-op, which makes batch replays idempotent.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._root = StoragePath(spark, path)
        self._own: dict[str, OwnedPath] = {}
        matches = (MANIFEST_PATTERN.fullmatch(name) for name in self._root.names())
        self.version = max((int(match[1]) for match in matches if match), default=-1)
        manifest_path = self._root / (MANIFEST % self.version)
        self._manifest = manifest_path.read_json() if self.exists() else {}

    def exists(self) -> bool:
        return self.version >= 0

    @property
    def notes(self) -> dict[str, Any]:
        """Custom metadata committed with the current version."""
        return self._manifest.get("notes", {})

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        if not self.exists():
            raise FileNotFoundError(f"no finished table at {self._root.path}")
        df = self._rows_in(self._folders)
        key = self._manifest["key"]
        return (
            _get_latest_records(df, key)
            if key and len(self._folders) > 1
            else df.drop(VERSION_COLUMN)
        )

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the current version, or return an empty DataFrame if the table does not exist."""
        return self.read() if self.exists() else self._spark.createDataFrame([], schema)

    def replace(self, df: DataFrame, version: int | None = None, **notes: Any) -> None:
        """Overwrite the table with ``df`` as the given version, or the next version by default."""
        self._publish(
            df, self.version + 1 if version is None else version, [], 0, [], notes
        )

    def add(self, df: DataFrame, version: int, key: Sequence[str] = ()) -> None:
        """Append rows, or upsert them on ``key`` if one is given.

        Usually only the new rows are written. When a tier reaches `FOLDERS_PER_TIER` folders, they
        are compacted into one folder in the next tier, which keeps the folder count logarithmic.
        """
        kept, tier, df = self._folders, 0, _with_version(df, version)
        while (
            len(tier_folders := [f for f in kept if f["tier"] == tier]) + 1
            >= FOLDERS_PER_TIER
        ):
            df, kept, tier = (
                df.unionByName(self._rows_in(tier_folders)),
                kept[: -len(tier_folders)],
                tier + 1,
            )
        self._publish(
            _get_latest_records(df, key) if key and tier else df,
            version,
            kept,
            tier,
            key,
            {},
        )

    @property
    def _folders(self) -> list[dict]:
        """The ``name`` and ``tier`` of the current version's folders, oldest first."""
        return self._manifest.get("folders", [])

    def _rows_in(self, folders: list[dict]) -> DataFrame:
        paths = [posixpath.join(self._root.path, folder["name"]) for folder in folders]
        schema = StructType.fromJson(self._manifest["schema"])
        return self._spark.read.schema(schema).parquet(*paths)

    def _publish(
        self,
        df: DataFrame,
        version: int,
        kept: list[dict],
        tier: int,
        key: Sequence[str],
        notes: dict[str, Any],
    ) -> None:
        if version == self.version:
            return
        if version < self.version:
            raise ValueError(
                f"{self._root.path} is past version {version}; was progress lost?"
            )
        folder = self._root.new_folder(f"rows-{version}")
        df = _with_version(df, version)
        df.write.parquet(folder.path)
        name = posixpath.basename(folder.path)
        manifest = {
            "folders": [*kept, {"name": name, "tier": tier}],
            "schema": df.schema.jsonValue(),
            "key": list(key),
            "notes": notes,
        }
        manifest_path = (self._root / (MANIFEST % version)).create_json(manifest)
        # Retain the previous version for in-flight readers.
        in_use = {MANIFEST % self.version, *(entry["name"] for entry in self._folders)}
        for stale_name in self._own.keys() - in_use:
            self._own.pop(stale_name).remove()
        self._own |= {name: folder, MANIFEST % version: manifest_path}
        self.version, self._manifest = version, manifest


def _with_version(df: DataFrame, version: int) -> DataFrame:
    return df.withColumn(VERSION_COLUMN, F.lit(version).cast("long"))


def _get_latest_records(df: DataFrame, key: Sequence[str]) -> DataFrame:
    row = F.struct(*df.drop(VERSION_COLUMN).columns)
    return (
        df.groupBy(*key).agg(F.max_by(row, VERSION_COLUMN).alias("row")).select("row.*")
    )
