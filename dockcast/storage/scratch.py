"""Shared scratch space that survives executor loss."""

import posixpath
import tempfile

from pyspark.sql import DataFrame, SparkSession

from dockcast.session import is_local
from dockcast.storage.files import generate_unique_name

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder.

    A local session falls back to a temporary folder. On a cluster the folder must be configured,
    because nodes cannot access each other's temporary files.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dockcast-"))
    return sc.getCheckpointDir()


def resolve_work_folder(
    spark: SparkSession, job_name: str, work_dir: str | None = None
) -> str:
    """Return ``work_dir`` if given, or a unique path for this job run under the shared folder."""
    return work_dir or posixpath.join(
        get_shared_folder(spark), "dockcast", f"{job_name}-{generate_unique_name()}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, for plans that read it repeatedly."""
    sc = df.sparkSession.sparkContext
    checkpoint_dir = get_shared_folder(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()
