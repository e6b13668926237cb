"""Checkpoint the results of pipeline stages so that an interrupted run can resume."""

import hashlib
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tierwise.files import SharedPath


@dataclass(frozen=True)
class StageCheckpointStore:
    """A directory with one Parquet table per completed stage. Concurrent runs are not supported.

    Each result is written to a staging directory and renamed only once complete. An interrupted run
    leaves its staging directories behind, prefixed with ``_draft``; they are never read.
    """

    spark: SparkSession
    folder: str

    def claim(self, input_paths: Sequence[str]) -> None:
        """Bind the directory to these input tables using a fingerprint of their paths and sizes.

        Raises ``ValueError`` if the directory holds results for different inputs. Changes that
        leave a table's byte size unchanged are not detected.
        """
        tables = [SharedPath(self.spark, path) for path in input_paths]
        manifest = repr([(table.qualified(), table.size()) for table in tables])
        marker = f"_inputs-{hashlib.sha256(manifest.encode()).hexdigest()}"
        existing_markers = [
            name for name in self._path("").names() if name.startswith("_inputs-")
        ]
        if not existing_markers:
            self._path(marker).create(manifest.encode())
        elif existing_markers != [marker]:
            raise ValueError(
                f"{self.folder} holds results of another corpus; use a new folder."
            )

    def get(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read the named checkpoint, computing and writing it first if it does not exist."""
        if not self._path(name).exists():
            staging_dir = f"_draft-{name}-{uuid.uuid4().hex}"
            compute().write.parquet(f"{self.folder}/{staging_dir}")
            if not self._path(staging_dir).publish_as(self._path(name)):
                raise OSError(f"Could not publish {name} in {self.folder}.")
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def _path(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.folder}/{name}")
