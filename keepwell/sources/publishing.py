"""Publish outputs to fixed paths as plain Parquet or CSV directories that any tool can read."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrameWriter, SparkSession

from keepwell.errors import KeepwellError, MissingInputError
from keepwell.sources import files

MARKER_FILE = "_KEEPWELL"


class PublishedTable:
    """A table at a fixed ``path`` that is fully replaced on each write.

    Unlike ``mode("overwrite")``, the old table stays readable until the new one is complete, and is then archived under
    ``<path>.versions``. The swap takes two renames; a failure between them leaves ``path`` missing until the next run.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def replace(self, writer: DataFrameWriter) -> str:
        """Replace the table with the output of ``writer`` and return its ``location``.

        Fails before writing if ``path`` exists but was not published by this class.
        """
        path_exists = files.exists(self.spark, files.literal_path(self.path))
        if path_exists and not self._is_published():
            raise KeepwellError(
                f"{self.path} was not published by keepwell, and is left alone; choose another path"
            )
        version_prefix = f"{self.path}.versions/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        writer.save(f"{version_prefix}-new")
        files.create_if_absent(self.spark, f"{version_prefix}-new/{MARKER_FILE}")
        if self._is_published():
            files.rename(self.spark, self.path, f"{version_prefix}-previous")
        files.rename(self.spark, f"{version_prefix}-new", self.path)
        return self.location()

    def location(self) -> str:
        """Return the glob-escaped path for Spark readers. Fails if the table has not been published."""
        if not self._is_published():
            raise MissingInputError(f"There is no complete table at {self.path}")
        return files.literal_path(self.path)

    def superseded(self) -> list[str]:
        """Return the paths of previous versions, oldest first."""
        return sorted(
            files.glob(
                self.spark, f"{files.literal_path(self.path)}.versions/*-previous"
            )
        )

    def _is_published(self) -> bool:
        return files.exists(
            self.spark, f"{files.literal_path(self.path)}/{MARKER_FILE}"
        )
