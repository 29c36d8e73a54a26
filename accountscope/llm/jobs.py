"""Jobs that apply the corpus operators to the tables of a data folder.

Each takes a session and the folder and returns one row per document or page, with
digests in place of long texts and id lists.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountscope.config import run_path
from accountscope.llm import byte_pair_codec
from accountscope.llm.centroid_clusters import cluster_vectors
from accountscope.llm.chat_format import format_turns, read_turns
from accountscope.llm.decontamination import benchmark_matcher
from accountscope.llm.exact_dedup import exact_duplicates
from accountscope.llm.near_duplicates import near_duplicates
from accountscope.llm.periodic_runs import run_finder
from accountscope.llm.quality_classifier import QualityModel, fit_quality_model
from accountscope.llm.secret_scan import BASE_RULES, find_secrets
from accountscope.llm.sentencepiece_codec import round_trip
from accountscope.llm.token_counts import token_counter
from accountscope.llm.token_files import read_token_files, write_token_files
from accountscope.llm.token_table import SentencePieceTable, read_model
from accountscope.llm.url_filter import UrlRule, judge_urls

#: Texts with more tokens than this do not fit one training sequence.
SEQUENCE_TOKENS = 4096
#: A document scoring lower is taken for bad.
QUALITY_THRESHOLD = 0.3
#: One document in so many is held out from the fit.
HELD_OUT = 5
#: A document is contaminated if at least one in so many of its words lies in a benchmark passage.
CONTAMINATED_SHARE = 20
URL_RULES = [
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> bytes:
    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], name))


def link_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of each document."""
    found = near_duplicates(table(spark, data_dir, "documents"), "doc_id", "text")
    return found.select(F.col("id").alias("doc_id"), "class_id", "n_links")


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of each document and the text they decode to, as digests."""
    both = round_trip(tokenizer_file("piece_bpe_32k.model"))
    coded = table(spark, data_dir, "documents").select("doc_id", both(F.col("text")).alias("coded")).select("doc_id", "coded.*")
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def is_held_out(doc_id: str) -> Column:
    return F.crc32(F.col(doc_id).cast("string")) % HELD_OUT == 0


def trained_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fits the quality model on the labelled documents that are not held out."""
    labels = table(spark, data_dir, "labels").where(~is_held_out("doc_id"))
    return fit_quality_model(table(spark, data_dir, "documents"), labels, "doc_id", "text", "quality")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document."""
    score = trained_quality_model(spark, data_dir).scorer()
    scored = table(spark, data_dir, "documents").select("doc_id", score(F.col("text")).alias("score"))
    return scored.select(
        "doc_id",
        F.coalesce(is_held_out("doc_id"), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def is_contaminated(n_words: Column, n_hit: Column) -> Column:
    return (n_hit > 0) & (n_hit * CONTAMINATED_SHARE >= n_words)


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in each document."""
    match = benchmark_matcher(table(spark, data_dir, "benchmark"), "item_id", "text")
    found = table(spark, data_dir, "documents").select("doc_id", match(F.col("text")).alias("m")).select("doc_id", "m.*")
    items = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        is_contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"),
    )


def write_and_read_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the documents as token files and describes what is read back."""
    model, folder = tokenizer_file("byte_bpe_50k.json"), run_path(spark, "token_files")
    write_token_files(table(spark, data_dir, "documents"), "doc_id", "text", model, 0, folder)
    return read_token_files(spark, folder).select(
        F.col("id").alias("doc_id"),
        "start",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"),
    )


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document."""
    documents = table(spark, data_dir, "documents")
    count = token_counter(documents, "text", SentencePieceTable, tokenizer_file("piece_bpe_32k.model"))
    counted = documents.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), count(F.col("text")).alias("n_tokens"))
    return counted.select("*", (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"))


def describe_formatted_chats(turns: DataFrame) -> DataFrame:
    """Formats conversations, reads them back and describes each by digests of its turns and trained texts."""
    read = read_turns(format_turns(turns, "conv_id", "turn", "role", "text"))
    ordered = read.repartition("conversation_id").sortWithinPartitions("conversation_id", "position")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if current is None or row["conversation_id"] != current["conv_id"]:
                    done += [current] if current else []
                    current = {"conv_id": row["conversation_id"], "n_turns": 0, "turns": hashlib.sha256(), "loss_chars": 0,
                               "loss": hashlib.sha256(), "formatted_chars": 0, "in_order": True}
                current["n_turns"] += 1
                current["turns"].update(f"{row['role']}\n{row['text']}\n".encode())
                current["loss"].update(row["trained_text"].encode())
                current["loss_chars"] += len(row["trained_text"])
                current["formatted_chars"] += row["n_chars"]
                current["in_order"] &= row["in_order"]
            yield described(done)
            done = []
        yield described([current] if current else [])

    def described(conversations: list[dict]) -> pa.RecordBatch:
        rows = [
            (c["conv_id"], c["n_turns"], c["turns"].hexdigest(), c["loss_chars"], c["loss"].hexdigest(), c["formatted_chars"], c["in_order"])
            for c in conversations
        ]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
        columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types)]
        return pa.RecordBatch.from_arrays(columns, names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"])

    return ordered.select("conversation_id", "role", "text", "trained_text", "n_chars", "in_order").mapInArrow(
        digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean"
    )


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of equal texts of each document; the newest document, with the largest id, stays."""
    found = exact_duplicates(table(spark, data_dir, "documents"), "doc_id", "text", keep="largest")
    return found.withColumnRenamed("id", "doc_id")


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on each page's URL."""
    judged = judge_urls(table(spark, data_dir, "pages").select("page_id", "url"), "url", URL_RULES)
    return judged.select("page_id", "judged.*")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in each document, as counts and places."""
    found = find_secrets(table(spark, data_dir, "documents"), "doc_id", "text")
    base = [rule.kind for rule in BASE_RULES]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        F.col("id").alias("doc_id"),
        *map(count, base),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


#: Components of an embedding.
EMBEDDING_SIZE = 64


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of each usable embedding, with its squared distance to the centroid and the sums of these distances."""
    found = cluster_vectors(table(spark, data_dir, "embeddings"), "vec_id", "embedding", EMBEDDING_SIZE)
    digests = [hashlib.sha256(",".join(map(str, centre)).encode()).hexdigest() for centre in found.centroids]
    sums = {row.cluster: row.inertia for row in found.assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    clusters = spark.createDataFrame(
        [(c, sums[c], sum(sums.values()), digests[c]) for c in sums], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    )
    return found.assigned.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def describe_repeats(documents: DataFrame) -> DataFrame:
    """Runs of repeated words in each document: their number, the one with most periods, and digests of all and of the collapsed text."""
    found = documents.select("doc_id", run_finder()(F.col("text")).alias("found")).select("doc_id", "found.*")
    most = F.reduce(
        "runs", F.lit(None).cast("struct<start: long, length: long, period: long>"),
        lambda best, run: F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best),
    )
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.select("*", most.alias("most")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.*",
        F.expr("most.length * 1000 div most.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level token ids of each document and the text they decode to, as digests."""
    both = byte_pair_codec.round_trip(tokenizer_file("byte_bpe_50k.json"))
    coded = table(spark, data_dir, "documents").select("doc_id", both(F.col("text")).alias("coded"))
    return coded.select(
        "doc_id",
        (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )
