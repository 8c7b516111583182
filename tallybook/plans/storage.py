"""Where jobs write, and how a group of written tables becomes visible at once.

A job writes its tables into a fresh attempt folder under
``<root>/<namespace>/runs/<run>/`` and, only after every table is written, appends one
row naming the run and that folder to ``<root>/<namespace>/commits``.  Readers take the
newest committed run and its committed folder, so a failed or half-written attempt is
never seen, and the tables of one run become visible together.  Nothing is overwritten
or deleted: a retry writes a new attempt folder, a later run a new run folder.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.session import ensure_checkpoint_dir

# Session setting naming a run, so that a job that stopped can be run again under its name.
RUN_SETTING = "spark.tallybook.run"

# Session setting naming the folder where jobs write their tables and reports.
OUTPUT_DIR_SETTING = "spark.tallybook.output.dir"


def output_root(spark: SparkSession) -> str:
    """The configured output folder, else a folder inside the shared checkpoint folder."""
    configured = spark.conf.get(OUTPUT_DIR_SETTING, None)
    if configured:
        return configured
    return os.path.join(ensure_checkpoint_dir(spark), "tallybook-output")


def new_run_id() -> str:
    """A sortable, unique run name."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def run_name(spark: SparkSession) -> str:
    """The configured run name, else a new one."""
    return spark.conf.get(RUN_SETTING, None) or new_run_id()


def move_into_place(spark: SparkSession, written: str, path: str) -> None:
    """Give a completely written folder its final name, in one step of the file system."""
    jvm = spark._jvm
    source, target = jvm.org.apache.hadoop.fs.Path(written), jvm.org.apache.hadoop.fs.Path(path)
    files = source.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(target.getParent())
    if files.exists(target) or not files.rename(source, target):
        raise FileExistsError(f"{path} could not be put in place")


def folder_exists(spark: SparkSession, path: str) -> bool:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def run_dir(root: str, namespace: str, run: str) -> str:
    return os.path.join(root, namespace, "runs", run)


def new_attempt(root: str, namespace: str, run: str) -> str:
    """A fresh folder for one attempt at writing a run; nothing is ever written twice."""
    return os.path.join(run_dir(root, namespace, run), f"attempt-{new_run_id()}")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a committed Parquet dataset is readable at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def _commits(root: str, namespace: str) -> str:
    return os.path.join(root, namespace, "commits")


def commit(spark: SparkSession, root: str, namespace: str, run: str, attempt: str, tables: list[str]) -> None:
    """Make a written attempt the visible version of ``run``: append its commit row."""
    row = spark.range(1).select(
        F.lit(run).alias("run"),
        F.lit(attempt).alias("path"),
        F.current_timestamp().alias("committed_at"),
        F.lit(",".join(tables)).alias("tables"),
    )
    row.coalesce(1).write.mode("append").parquet(_commits(root, namespace))


def latest_run(spark: SparkSession, root: str, namespace: str) -> str | None:
    """Name of the newest committed run, or None."""
    if not exists(spark, _commits(root, namespace)):
        return None
    return spark.read.parquet(_commits(root, namespace)).agg(F.max_by("run", "committed_at")).first()[0]


def committed_path(spark: SparkSession, root: str, namespace: str, run: str) -> str | None:
    """Folder of the committed attempt of ``run`` (the latest commit wins), or None."""
    if not exists(spark, _commits(root, namespace)):
        return None
    rows = spark.read.parquet(_commits(root, namespace)).filter(F.col("run") == run)
    row = rows.agg(F.max_by("path", "committed_at")).first()
    return row[0] if row else None


def is_committed(spark: SparkSession, root: str, namespace: str, run: str) -> bool:
    return committed_path(spark, root, namespace, run) is not None


def read_table(spark: SparkSession, root: str, namespace: str, run: str, table: str) -> DataFrame:
    path = committed_path(spark, root, namespace, run)
    if path is None:
        raise FileNotFoundError(f"run {run} of {namespace} is not committed")
    return spark.read.parquet(os.path.join(path, table))


def materialize(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared checkpoint folder and read it back.

    Later steps that read the result several times then scan a file instead of
    recomputing its lineage, and a lost executor costs a re-read, not a recomputation.
    """
    spark = df.sparkSession
    path = os.path.join(ensure_checkpoint_dir(spark), "tallybook-materialized", f"{name}-{new_run_id()}")
    df.write.parquet(path, compression=compression)
    return spark.read.parquet(path)
