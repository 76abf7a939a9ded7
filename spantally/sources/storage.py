"""Where jobs keep checkpoints, quarantine tables and other outputs.

Jobs write only below a folder the cluster shares: the session's
``spark.checkpoint.dir`` when it is set, else the SQL warehouse folder.  Each
run that is not given an explicit output location takes a fresh sub-folder, so
it never touches another run's files.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared work folder of this session."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_spantally"
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name`` below the shared work folder."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext`` checkpoints at the shared folder if nothing is configured yet."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    target = shared_dir(spark) + "/rdd-checkpoints"
    spark.sparkContext.setCheckpointDir(target)
    return target


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """The file system that holds ``path``, and the path as that file system takes it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def file_mover(spark: SparkSession, folder: str) -> Callable[[JavaObject, str], None]:
    """A function that moves a file of ``folder``'s file system to a path in one step, over a file that is there already.

    It creates the folders above that path where they are missing.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    as_path, rename = hadoop.Path, getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    fs, _ = hadoop_path(spark, folder)
    context = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())

    def move(source: JavaObject, target: str) -> None:
        path = as_path(target)
        fs.mkdirs(path.getParent())
        # The plain rename costs less, on local disks above all, but does not replace files.
        if fs.exists(path):
            context.rename(source, path, options)
        elif not fs.rename(source, path):
            raise OSError(f"cannot move {source.toString()} to {target}")

    return move
