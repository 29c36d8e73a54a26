"""Cleans a document table for training, encodes what is left and decodes it again.

``STAGES`` lists the steps in order.  Each takes a session, the documents that the step
before kept and the folder with the labels and benchmark tables.  ``run`` applies them,
writing each result to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountscope.config import run_path
from accountscope.llm import jobs
from accountscope.llm.decontamination import benchmark_matcher
from accountscope.llm.exact_dedup import without_exact_duplicates
from accountscope.llm.near_duplicates import without_near_duplicates
from accountscope.llm.sentencepiece_codec import round_trip


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality classifier takes for bad."""
    score = jobs.trained_quality_model(spark, data_dir).scorer()
    return docs.where(score(F.col("text")) >= jobs.QUALITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the newest of equal texts."""
    return without_exact_duplicates(docs, "doc_id", "text", keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return without_near_duplicates(docs, "doc_id", "text")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that are benchmark passages to a notable part."""
    match = benchmark_matcher(jobs.table(spark, data_dir, "benchmark"), "item_id", "text")(F.col("text"))
    return docs.where(~jobs.is_contaminated(match["n_words"], match["n_hit"]))


def encode_and_decode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document that is left, and the text that they decode to."""
    both = round_trip(jobs.tokenizer_file("piece_bpe_32k.model"))(F.col("text"))
    return docs.select("doc_id", both.alias("both")).select("doc_id", "both.ids", "both.decoded")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("SentencePiece encoding and decoding", encode_and_decode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    folder, docs = run_path(spark, "corpus_pipeline"), jobs.table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
