"""Removal of lines that many documents share.

Boilerplate such as menus, footers and disclaimers repeats line by line across
documents.  Lines are compared by a normalised key; a key found in enough documents
stays in only one of them.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.context import cut_lineage

SPACES = " \t\n\x0b\x0c\r"
MIN_LENGTH = 20
MIN_DOCUMENTS = 3


def line_key(line: Column) -> Column:
    """A line without ASCII white space at both ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(SPACES)), string.ascii_uppercase, string.ascii_lowercase)


def shared_lines(docs: DataFrame, min_length: int, min_documents: int) -> DataFrame:
    """The positions of the lines to drop: ``doc_id``, ``text_hash``, ``dropped`` (array of int).

    Keys travel as 128-bit hashes.  The count of documents combines on the map side,
    so a line that sits in a third of all documents costs one row for each task.  Both
    sides of the join that follows are written tables, which lets Spark split a hot key.
    """
    lines = docs.select("doc_id", "text_hash", F.posexplode("lines").alias("pos", "line"))
    keyed = cut_lineage(lines.withColumn("key", line_key(F.col("line"))).where(F.length("key") >= min_length).select(
        "doc_id", "text_hash", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")
    ))
    shared = cut_lineage(
        keyed.groupBy("h1", "h2")
        .agg(F.count_distinct("doc_id").alias("n"), F.max("doc_id").alias("keeper"))
        .where(F.col("n") >= min_documents)
        .drop("n")
    )
    return (
        keyed.join(shared, ["h1", "h2"])
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("pos").alias("dropped"))
    )


def drop_shared_lines(docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Each document without the lines that at least ``min_documents`` documents share.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``n_lines`` (before dropping), ``n_dropped`` and ``kept_text``.

    * A shared line stays, with all its repeats, in the document of the largest
      ``doc_id`` that holds it; every other document loses it.
    * Lines whose key is shorter than ``min_length`` code points always stay.
    * A null or empty text is one empty line and comes back as an empty text.
    * Rows that repeat a ``doc_id`` count as one document and each comes back; a row
      without ``doc_id`` counts towards no line and loses every shared one.
    * An empty table gives an empty table.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), F.split(text, "\n", -1).alias("lines"))
    dropped = shared_lines(docs, min_length, min_documents).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "dropped"
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    gone = F.coalesce("dropped", F.array().cast("array<int>"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), gone)
    return docs.join(dropped, same, "left").select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        F.size(gone).cast("long").alias("n_dropped"),
        F.array_join(F.transform(kept, lambda p: F.get("lines", p)), "\n").alias("kept_text"),
    )


def run_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Line counts and the digest of what is left of every document below ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256")
    )
