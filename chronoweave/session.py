"""Session helpers: where jobs keep checkpoints and intermediate tables."""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs put streaming checkpoints and written intermediate tables there, so a
    lost executor never takes state with it.  On a cluster the setting must be
    present: a machine-local folder would not survive a lost executor.  Only a
    ``local[...]`` session, whose executors all live on one machine, gets a
    fresh folder of its own when none is named.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; point it at a folder shared by the cluster"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="chronoweave-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    run_id = run_id or uuid.uuid4().hex
    return posixpath.join(checkpoint_root(spark), "chronoweave", job, run_id)


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet under the checkpoint root and read back.

    This cuts the lineage as a checkpoint does.  The copy also has a known
    size, so joins that repeat over many rounds are planned by it and not by an
    estimate that grows with every round.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    """Path of one Parquet table inside a data folder."""
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str):
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))
