"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A written table cuts lineage, outlives any executor and gives the planner a measured size. A session
in local mode may leave the setting out; its tables then go to its warehouse folder.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from auditloom.sources import files

# Parent directory of all scratch tables, unique to this process.
_RUN_FOLDER = f"scratch-{uuid.uuid4().hex}"


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path in shared storage."""
    return files.join(_get_shared_root(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and store it for the lifetime of the application."""
    return Scratch(df.sparkSession).table(df)


class Scratch:
    """A temporary directory of intermediate tables, deleted when the application exits.

    When used as a context manager, it is deleted as soon as the block exits.
    """

    def __init__(self, spark: SparkSession):
        run_dir = files.join(_get_shared_root(spark), _RUN_FOLDER)
        fs, hadoop_path = files.get_filesystem_and_path(spark, run_dir)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        self._spark = spark
        self._folder = files.join(run_dir, uuid.uuid4().hex)
        self._paths: dict[DataFrame, str] = {}

    def table(self, df: DataFrame, superseding: DataFrame | None = None) -> DataFrame:
        """Write ``df`` and read it back, then delete the ``superseding`` table if one is given."""
        path = files.join(self._folder, uuid.uuid4().hex)
        df.write.parquet(path)
        materialized_df = self._spark.read.schema(df.schema).parquet(path)
        self._paths[materialized_df] = path
        if superseding is not None:
            self._remove(self._paths.pop(superseding))
        return materialized_df

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._remove(self._folder)

    def _remove(self, scratch_path: str) -> None:
        fs, hadoop_path = files.get_filesystem_and_path(self._spark, scratch_path)
        fs.delete(hadoop_path, True)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        root = spark.conf.get("spark.sql.warehouse.dir")
    return files.join(root, "auditloom")
