"""Repeat or thin out documents so that their sources reach target weights.

Each source has a mean repetition rate: its target share of the mix over its
present share.  A document's number of copies is drawn from a Poisson
distribution with that mean, by inverting the distribution at a number between
0 and 1 that a hash of the document gives.  No counter or random state is
shared between tasks, and a task that runs again draws the same copies.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronoweave.llm.storage import checkpointed, read

#: Exponent that flattens the sources' sizes when no weights are given.
FLATTEN = 0.5
#: Sources up to which the table of rates is sent to every executor.
MOST_BROADCAST = 10_000


def _uniform(*parts: Column) -> Column:
    """A number from 0 (included) to 1 (excluded) that depends on ``parts`` alone."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(2**53))


def repetition_rates(docs: DataFrame, weights: Mapping[str | None, float] | None = None, size: float = 1.0) -> DataFrame:
    """Mean copies per document of each source: ``(source, n, rate)``.

    ``weights`` are target shares in any unit; a source that is not listed has
    weight 0.  Without weights a source weighs the square root of its size, so
    large sources give way to small ones.  The mix has ``size`` times as many
    documents as ``docs``.
    """
    counts = docs.groupBy("source").agg(F.count("*").alias("n"))
    if weights is None:
        weighed = counts.withColumn("weight", F.pow("n", F.lit(FLATTEN)))
    else:
        listed = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "name string, weight double")
        weighed = counts.join(listed, F.col("source").eqNullSafe(F.col("name")), "left").drop("name").fillna(0.0, "weight")
    weighed = checkpointed(weighed)
    total = weighed.agg(F.sum("n").alias("n"), F.sum("weight").alias("weight")).first()
    if not total["n"] or not total["weight"]:
        return weighed.select("source", "n", F.lit(0.0).alias("rate"))
    return weighed.select("source", "n", (F.col("weight") / total["weight"] * (total["n"] * size) / F.col("n")).alias("rate"))


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None, size: float = 1.0, seed: int = 1) -> DataFrame:
    """Bring the sources of ``docs`` to their target weights and shuffle the result.

    Returns the columns of ``docs`` and ``copy``, from 1 for each document that
    is drawn; a column of that name in ``docs`` is replaced.  See
    :func:`repetition_rates` for ``weights`` and ``size``.

    Documents without a source form a source of their own.  Copies depend on
    doc_id and text, so repeated rows are drawn alike, and null ids and texts
    do no harm.
    """
    docs = docs.drop("copy")
    rates = repetition_rates(docs, weights, size)
    # The distribution function of each source, up to where less than 1e-15 is left.
    steps = F.explode(F.sequence(F.lit(0), F.ceil(F.col("rate") + 10 * F.sqrt("rate") + 20).cast("int")))
    along = Window.partitionBy("source").orderBy("k")
    terms = rates.where("rate > 0").select("source", "rate", steps.alias("k"))
    terms = terms.withColumn("log_k", F.sum(F.log(F.greatest(F.col("k"), F.lit(1)))).over(along))
    terms = terms.withColumn("below", F.sum(F.exp(F.col("k") * F.log("rate") - F.col("rate") - F.col("log_k"))).over(along))
    tables = terms.groupBy("source").agg(F.array_sort(F.collect_list("below")).alias("_below")).withColumnRenamed("source", "_source")
    tables = checkpointed(tables)
    if tables.count() <= MOST_BROADCAST:
        tables = F.broadcast(tables)
    drawn = docs.join(tables, docs["source"].eqNullSafe(F.col("_source")))
    at = _uniform(F.lit(seed), F.col("doc_id"), F.col("text"))
    copies = F.size(F.filter("_below", lambda x: x <= F.col("_at")))
    drawn = drawn.withColumn("_at", at).withColumn("_n", copies).where("_n > 0").drop("_source", "_below", "_at")
    drawn = drawn.select("*", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("copy")).drop("_n")
    # Dealing rows out by a hash and sorting each part by it is a global shuffle that can be repeated.
    place = F.xxhash64(F.lit(seed + 1), "doc_id", "copy")
    return drawn.withColumn("_place", place).repartition("_place").sortWithinPartitions("_place").drop("_place")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, mixed so that each source weighs the square root of its size."""
    return mix_sources(read(spark, data_dir, "documents"))
