"""Token totals of a changing corpus, kept current by adding signed changes.

Totals per source, language and tokenizer version are sums, so a new document
adds its tokens, a deleted one takes them back and a revised count does both.
A batch of changes is summed first and appended to a small ledger as one
attempt; a mark then says which attempt counts for the batch id.  A batch that
is sent again changes nothing, whatever it holds, and an attempt that broke off
half-way never gets a mark.
"""

from __future__ import annotations

import os
import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoweave.llm.token_alignment import BYTE_FILE, byte_tokenizer

KEYS = ["source", "lang", "tokenizer"]
LEDGER = "attempt string, source string, lang string, tokenizer string, documents long, tokens long"
MARKS = "batch string, attempt string"


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokens of every row of ``docs(doc_id, text, source, lang)``.

    Returns ``doc_id, source, lang, tokenizer, tokens``.  The tokenizer is
    named after its rank file, so a new version is a new file.  Null and empty
    texts have 0 tokens.  Other columns are ignored.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    name = posixpath.basename(tokenizer_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, _ = byte_tokenizer(SparkFiles.get(name))
        for batch in batches:
            sizes = [len(encode(x)) if (x := text.as_py()) else 0 for text in batch.column("text")]
            rest = [batch.column(c) for c in ("doc_id", "source", "lang")]
            yield pa.RecordBatch.from_arrays([*rest, pa.array(sizes, pa.int64())], ["doc_id", "source", "lang", "tokens"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *[F.col(c).cast("string").alias(c) for c in ("source", "lang", "text")])
    counted = rows.mapInArrow(count, "doc_id long, source string, lang string, tokens long")
    return counted.select("doc_id", "source", "lang", F.lit(name.rpartition(".")[0]).alias("tokenizer"), "tokens")


def changes(added: DataFrame | None = None, removed: DataFrame | None = None) -> DataFrame:
    """Signed changes from counted documents that came and that went.

    A revised document is in both, with its new and its old count.
    """
    parts = [df.select(*KEYS, F.lit(sign).alias("documents"), (sign * F.col("tokens")).alias("tokens")) for df, sign in ((added, 1), (removed, -1)) if df is not None]
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


class TokenTotals:
    """The ledger of token totals in one folder.

    One writer at a time commits to it.  An empty ledger has no totals.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _read(self, part: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/{part}")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def commit(self, batch: str, change: DataFrame) -> None:
        """Add the summed ``change`` (see :func:`changes`) under a batch id; nothing happens if that id is marked already."""
        if not self._read("marks", MARKS).where(F.col("batch") == batch).isEmpty():
            return
        attempt = uuid.uuid4().hex
        sums = change.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        sums.select(F.lit(attempt).alias("attempt"), *KEYS, "documents", "tokens").write.mode("append").parquet(f"{self.path}/sums")
        self.spark.createDataFrame([(batch, attempt)], MARKS).coalesce(1).write.mode("append").parquet(f"{self.path}/marks")

    def totals(self) -> DataFrame:
        """Documents and tokens per source, language and tokenizer version; groups that are empty again go."""
        rows = self._read("sums", LEDGER).join(self._read("marks", MARKS), "attempt")
        sums = rows.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return sums.where("documents != 0 or tokens != 0")


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """The vocabulary that documents are counted with, by default in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], BYTE_FILE)
