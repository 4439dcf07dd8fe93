"""Where jobs keep durable state.

Outputs and restartable job state live in the shared folder the session
names in ``spark.checkpoint.dir``. When a session has none (a notebook or a
test), a folder under the session's warehouse directory is registered as the
checkpoint folder, so lineage cuts and job state still land on shared
storage rather than on one machine's local disk.
"""

from __future__ import annotations

import posixpath
import warnings

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def work_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, registering one if unset; on a cluster that comes with a warning."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    folder = posixpath.join(warehouse.rstrip("/"), "casetrend-checkpoints")
    if not spark.sparkContext.master.startswith("local"):
        warnings.warn(f"spark.checkpoint.dir is not set, so job state goes to {folder}, which all machines must share", stacklevel=2)
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str, base: str, *tables: str) -> str:
    """A folder for one job's outputs on the tables as they are now.

    A new application finds what an earlier one left there and goes on. Once a
    file of the tables changes, the job starts in a new folder.
    """
    paths = [posixpath.join(base, f"{table}.parquet") for table in tables]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    version = files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[0] or 0
    return posixpath.join(work_dir(spark), "jobs", job, f"{version % (1 << 64):016x}")


def file_exists(spark: SparkSession, path: str) -> bool:
    """True when there is a file or folder at ``path``, hidden ones included."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a file that Spark reads; what a stopped write left behind doesn't count."""
    return file_exists(spark, path) and not spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path").isEmpty()
