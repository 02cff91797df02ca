"""Where jobs keep their stages.

Every job writes its intermediate tables (count table, totals, scores, top terms,
report) so that a later step, or a later run, can start from them and so that a
long lineage is cut. Stages live under a *work root*, a folder that every executor
can reach: the session's checkpoint folder (``spark.checkpoint.dir``), unless the
caller passes one explicitly. A machine-local temporary folder would not survive the
loss of an executor on a cluster, so one is only chosen for a local session.

Each run of a job gets a fresh folder ``<root>/termlens/<job>/run-<time>-<id>``.
Nothing is ever deleted: a new run supersedes the previous one by being newer, and
``latest_stage`` finds its stages. Retention of old runs is left to the storage's own policy.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def work_root(spark: SparkSession, root: str | None = None) -> str:
    """The shared folder for stages: ``root`` if given, else the checkpoint folder.

    A cluster session without a checkpoint folder is an error; a local session gets a
    fresh temporary one.
    """
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and sc.master.startswith("local"):
        # A local session runs on one machine, so a private temporary folder is shared
        # by all of its tasks; it is only ever chosen when nothing is configured.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="termlens-"))
        configured = sc.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "No shared folder for job stages: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach, "
            "or pass work_dir explicitly."
        )
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A fresh, unique folder for one run of ``job``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{work_root(spark, root)}/termlens/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def stage_table(df: DataFrame, path: str, partition_by: list[str] = ()) -> DataFrame:
    """Store ``df`` as Parquet at a new ``path`` and return the stored table.

    Reading the stored copy back cuts the lineage: later steps, and task retries
    after an executor loss, start from the files instead of recomputing the input.
    With ``partition_by`` (low-cardinality columns such as the count kind) readers that
    filter on those columns only list and read the matching folders. The stored table
    keeps the column order of ``df``.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def read_stage(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stage stored by an earlier run, with the columns of ``schema`` in their order."""
    stage = spark.read.schema(schema).parquet(path)
    return stage.select(*(field.split()[0] for field in schema.split(", ")))


def latest_stage(spark: SparkSession, job: str, stage: str, root: str | None = None) -> str:
    """Where the newest run of ``job`` that finished ``stage`` (such as ``report``) stored it."""
    runs = f"{work_root(spark, root)}/termlens/{job}/run-*/{stage}"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(runs)
    run = F.regexp_extract("path", rf"^(.*/run-[^/]+/{stage})/", 1)
    return files.agg(F.max(run)).first()[0]


def write_json_object(df: DataFrame, path: str) -> None:
    """Write a one-row DataFrame of one STRING column as a single JSON text file."""
    df.coalesce(1).write.mode("errorifexists").text(path)
