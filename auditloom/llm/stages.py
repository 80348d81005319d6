"""Checkpoint the tables of a multi-stage job so that an interrupted run can be resumed."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from auditloom.llm.frames import step_settings
from auditloom.sources import files


class StageTables:
    """A checkpoint directory for one source table, with a subdirectory per stage.

    Each stage attempt writes its own Parquet table, then records its id in the stage's ``_done``
    marker file. Partial output is therefore never read, and nothing is overwritten. The source's
    path and size are recorded, and resuming with a different source raises ``ValueError``.
    """

    def __init__(self, spark: SparkSession, folder: str, source: str):
        files.validate_no_overlap(spark, source, folder)
        self._spark, self._folder = spark, folder
        fingerprint_path = files.join(folder, "_source")
        fingerprint = f"{files.size(spark, source)} bytes at {files.canonicalize_path(spark, source)}"
        if not files.exists(spark, fingerprint_path):
            files.create_text(spark, fingerprint_path, fingerprint)
        if (
            stored_fingerprint := files.read_text(spark, fingerprint_path)
        ) != fingerprint:
            raise ValueError(
                f"{folder} was begun with {stored_fingerprint}, not with {fingerprint}."
            )

    def table(self, stage: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return a stage's table, computing and writing it only if no run has completed it."""
        marker_path = files.join(self._folder, stage, "_done")
        if not files.exists(self._spark, marker_path):
            attempt_id = uuid.uuid4().hex
            result_df = compute()
            with step_settings(self._spark):
                result_df.write.parquet(files.join(self._folder, stage, attempt_id))
            files.create_text(self._spark, marker_path, attempt_id)
        path = files.join(
            self._folder, stage, files.read_text(self._spark, marker_path)
        )
        return self._spark.read.parquet(files.escaped(path))
