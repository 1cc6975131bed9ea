"""Versions of a set of tables that readers open whole.

Each version has a folder of its own, ``v<number>``. A small pointer names the current one. Pointers are numbered
too and never replaced; the last complete one counts. So readers see a version only after all its tables are
stored, a run that stops midway changes nothing for them, and going back is one more pointer.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from orderlake.sources import lake


class TableVersions:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _pointers(self) -> list[int]:
        found = lake.list_versions(self.spark, f"{self.folder}/current")
        return [p for p in found if lake.path_exists(self.spark, f"{self.folder}/current/v{p}/_SUCCESS")]

    def current(self) -> int | None:
        """Number of the version that readers see; None before the first."""
        pointers = self._pointers()
        return lake.read_marker(self.spark, f"{self.folder}/current/v{pointers[-1]}") if pointers else None

    def published(self) -> list[int]:
        """All versions that have been current."""
        return sorted({lake.read_marker(self.spark, f"{self.folder}/current/v{p}") for p in self._pointers()})

    def point_to(self, version: int) -> None:
        """Make a stored version the current one."""
        if not lake.path_exists(self.spark, f"{self.folder}/v{version}/complete/_SUCCESS"):
            raise ValueError(f"version {version} isn't stored")
        taken = lake.list_versions(self.spark, f"{self.folder}/current")
        lake.write_marker(self.spark, f"{self.folder}/current/v{taken[-1] + 1 if taken else 1}", version)

    def start(self) -> str:
        """Folder of a new version; its tables are written there and then ``publish`` is called with it."""
        taken = lake.list_versions(self.spark, self.folder)
        return f"{self.folder}/v{taken[-1] + 1 if taken else 1}"

    def publish(self, path: str) -> int:
        """Make the new version in ``path`` the current one."""
        version = int(path.rpartition("/v")[2])
        lake.write_marker(self.spark, f"{path}/complete", version)
        self.point_to(version)
        return version

    def read(self, schemas: Mapping[str, str], version: int | None = None) -> dict[str, DataFrame]:
        """Tables by name, all of one version: the current one unless another is named."""
        version = self.current() if version is None else version
        return {name: self.spark.read.schema(schema).parquet(f"{self.folder}/v{version}/{name}") for name, schema in schemas.items()}
