"""Reading tables and keeping intermediate results where every executor can reach them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoweave.session import checkpoint_root, run_folder, table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def written(df: DataFrame, job: str, codec: str | None = None) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and read back, packed by ``codec`` if given.

    The copy cuts the lineage, survives lost executors and lets later steps
    read only the columns they need.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.parquet(path, compression=codec)
    return spark.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder (for narrow tables)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``most_rows`` rows; beyond that Spark joins by shuffle.

    ``df`` is counted, so it should be cheap to read, and its rows narrow.
    """
    return F.broadcast(df) if df.count() <= most_rows else df
