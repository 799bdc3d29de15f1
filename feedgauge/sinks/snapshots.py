"""Snapshot tables that are fully rewritten on each commit, often from their previous version."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from feedgauge.sinks import files
from feedgauge.sinks.tables import TableLayout

_COMMIT_MARKER_PREFIX = "_version-"
_METADATA_FILE = "_note.json"
# One slot each for the current version, the version being written, and the previous one for in-flight reads.
_SLOTS = 3


class SnapshotTable:
    """A versioned table whose readers see the latest committed snapshot.

    Versions rotate through three subdirectories. A marker file written after the data commits a
    version, so a job that fails mid-write leaves the previous version current. A version can include
    metadata, such as its job's read offset. To update several tables atomically, read and commit
    them all using the version numbers of the table that is committed last.
    """

    def __init__(self, spark: SparkSession, folder: str, layout: TableLayout):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.layout = layout

    def version(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        markers = files.glob_names(
            self.spark, f"{self.folder}/slot-*/{_COMMIT_MARKER_PREFIX}*"
        )
        return max(
            (int(marker.removeprefix(_COMMIT_MARKER_PREFIX)) for marker in markers),
            default=0,
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest committed version, or the previous one if given as `version`. Version 0 is empty."""
        version = self.version() if version is None else version
        if version == 0:
            return self.layout.no_rows(self.spark)
        return self.spark.read.schema(self.layout.schema).parquet(self._slot(version))

    def note(self) -> dict:
        """Return the latest committed version's metadata, or an empty dict if it has none."""
        return json.loads(
            files.read_text(
                self.spark, f"{self._slot(self.version())}/{_METADATA_FILE}"
            )
            or "{}"
        )

    def commit(
        self, df: DataFrame, metadata: Mapping | None = None, version: int | None = None
    ) -> None:
        """Commit `df` as `version` (the next version by default). It may be derived from the preceding version."""
        version = version or self.version() + 1
        self.layout.typed(df).write.parquet(self._slot(version), mode="overwrite")
        if metadata:
            files.write_text(
                self.spark,
                f"{self._slot(version)}/{_METADATA_FILE}",
                json.dumps(metadata),
            )
        files.touch(
            self.spark, f"{self._slot(version)}/{_COMMIT_MARKER_PREFIX}{version}"
        )

    def _slot(self, version: int) -> str:
        return f"{self.folder}/slot-{version % _SLOTS}"
