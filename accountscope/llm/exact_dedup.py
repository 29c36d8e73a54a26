"""Exact duplicate texts, by content hash and then byte by byte.

Texts are grouped by a 128-bit hash.  Only texts whose hash occurs again are read a
second time and compared with each other in full, so a hash collision never joins
different texts.  Copies are counted before anything is shuffled, so a text with any
number of copies puts no load on a single task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountscope.llm.keys import maybe_in, not_in, not_in_buckets


def md5_bytes(text: Column) -> Column:
    return F.unhex(F.md5(text))


def exact_duplicates(
    documents: DataFrame, id_col: str, text_col: str, keep: str = "smallest", content_hash: Callable[[Column], Column] = md5_bytes
) -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept, text_sha256.

    ``keep`` names the id that stays, ``smallest`` or ``largest``.  Null texts count as
    empty.  Null ids rank last.  Of rows with the same id and text, one stays.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = documents.select(F.col(id_col).alias("id"), text.alias("text"))
    rows = (
        texts.select("id", content_hash(F.col("text")).alias("hash"), F.sha2("text", 256).alias("text_sha256"))
        .groupBy("id", "hash", "text_sha256")
        .agg(F.count("*").alias("copies"))
    )
    repeated = texts.groupBy(content_hash(F.col("text")).alias("hash")).count().where("count > 1")
    groups = (
        maybe_in(texts, [content_hash(F.col("text"))], repeated, ["hash"])
        .groupBy(content_hash(F.col("text")).alias("hash"), "text")
        .agg(best("id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    found = rows.join(groups, ["hash", "text_sha256"], "left").select(
        "id",
        F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        "text_sha256",
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"),
    )
    return found.select(
        "id", "keep_id", "group_size", (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"), "text_sha256"
    )


def without_exact_duplicates(documents: DataFrame, id_col: str, text_col: str, keep: str = "smallest") -> DataFrame:
    """The input rows that stay, with all their columns."""
    key = ["id", "text_sha256"]
    row_key = [F.col(id_col), F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)]
    dropped = exact_duplicates(documents, id_col, text_col, keep).where("not kept")
    replaced = dropped.where("not (id <=> keep_id)").select(key)
    repeated = dropped.where("id <=> keep_id").select(key).distinct()
    kept = not_in(documents, row_key, replaced, key)
    mark = max(documents.columns, key=len) + "_sha256"  # longer than every name, so it is none of them
    suspects = maybe_in(kept, row_key, repeated, key).withColumn(mark, row_key[1])
    return not_in_buckets(kept, row_key, repeated, key).unionByName(suspects.dropDuplicates([id_col, mark]).drop(mark))
