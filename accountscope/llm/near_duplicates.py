"""Near-duplicate texts: a self-join on the Jaccard similarity of word n-gram sets.

1. Each text gets a MinHash signature, cut into bands.  ``choose_bands`` picks the
   number of bands and of rows in each for a target recall.
2. Texts with equal n-gram sets form one class.  Classes, not copies, are compared.
3. Classes that share a band hash are candidates.  They are put into blocks of bounded
   size, mostly together with their candidates, and full n-gram sets travel only to the
   pairs of blocks that hold candidates.
4. Inside a pair of blocks every candidate pair is checked on its full sets.  What
   leaves is one row per class: its number of links and one link into its local group.
   The number of rows grows with the texts, not with the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from accountscope.config import run_path
from accountscope.llm.exact_dedup import md5_bytes
from accountscope.llm.keys import maybe_in, not_in
from accountscope.llm.ngrams import mixed, ngram_set
from accountscope.operators.components import connected_components

MAX_HASHES = 100
TEXTS_AT_A_TIME = 1_000
#: N-grams in a block, about; two blocks are compared in one task.
BLOCK_NGRAMS = 400_000
#: Steps from bucket to bucket over which texts are drawn into one block.
BLOCK_STEPS = 2


def choose_bands(similarity: float, recall: float, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """(bands, rows in each): the most selective layout that finds a pair of this similarity with this probability."""
    for rows in range(16, 0, -1):
        chance = similarity**rows
        bands = math.ceil(math.log(1 - recall) / math.log(1 - chance)) if chance < 1 else 1
        if bands * rows <= max_hashes:
            return bands, rows
    raise ValueError(f"{max_hashes} hashes cannot reach a recall of {recall} at similarity {similarity}")


def near_duplicates(
    documents: DataFrame, id_col: str, text_col: str, n: int = 5, similarity: float = 0.8, recall: float = 0.999
) -> DataFrame:
    """One row per input row: id, class_id, n_links, stays, text_md5.

    ``class_id`` is the smallest id among all texts that links of at least ``similarity``
    connect, ``n_links`` the number of other rows linked directly.  Of each class the row
    with the smallest id stays; rows alike in id and text share that mark.  Texts without
    words, null among them, have no links and all stay.
    """
    spark, folder = documents.sparkSession, run_path(documents.sparkSession, "near_duplicates")

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    texts = texts.select("id", md5_bytes(F.col("text")).alias("text_md5"), "text")
    bands, rows = choose_bands(similarity, recall)
    signature = signer(n, bands, rows)
    signed = written(texts.select("id", "text_md5", signature(F.col("text")).alias("s")).select("id", "text_md5", "s.*"), "signed")

    sets = signed.where("set_hash is not null").groupBy("set_hash").agg(
        F.min(F.struct("id", "text_md5")).alias("first"), F.count("*").alias("size")
    )
    sets = written(sets, "sets")
    shared = written(_shared_bands(signed, sets), "shared_bands")
    candidates = written(_blocks(shared), "candidates")
    links = written(_links(texts, candidates, n, similarity), "links")

    component = connected_components(links, "set_hash", "linked")
    grouped = component.join(sets, component["node"] == sets["set_hash"]).select("set_hash", "component", "first", "size")
    firsts = grouped.groupBy("component").agg(F.min("first").alias("first"))
    n_links = links.groupBy("set_hash").agg(F.sum("n_links").alias("n_links"))
    linked = grouped.drop("first").join(firsts, "component").join(n_links, "set_hash", "left")
    copied = sets.where("size > 1").join(linked, "set_hash", "left_anti").select("set_hash", "first", "size", F.lit(0).alias("n_links"))
    classes = linked.select("set_hash", "first", "size", "n_links").unionByName(copied)
    first = F.coalesce("first", F.struct("id", "text_md5"))
    return signed.join(classes, "set_hash", "left").select(
        "id",
        first["id"].alias("class_id"),
        (F.coalesce("n_links", F.lit(0)) + F.coalesce("size", F.lit(1)) - 1).cast("long").alias("n_links"),
        F.struct("id", "text_md5").eqNullSafe(first).alias("stays"),
        "text_md5",
    )


def without_near_duplicates(documents: DataFrame, id_col: str, text_col: str, **settings: float) -> DataFrame:
    """The input rows that stay, with all their columns."""
    found = near_duplicates(documents, id_col, text_col, **settings)
    folder = run_path(documents.sparkSession, "near_duplicates")
    found.where("not stays").select("id", "text_md5").write.parquet(f"{folder}/dropped")
    dropped = documents.sparkSession.read.parquet(f"{folder}/dropped")
    key = [F.col(id_col), md5_bytes(F.coalesce(F.col(text_col), F.lit("")))]
    return not_in(documents, key, dropped, ["id", "text_md5"])


def in_parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The batches in parts of ``TEXTS_AT_A_TIME``, so that results do not pile up in a worker."""
    for batch in batches:
        yield from (batch.slice(i, TEXTS_AT_A_TIME) for i in range(0, len(batch), TEXTS_AT_A_TIME))


def signer(n: int, bands: int, rows: int) -> Callable:
    """Text -> (set_hash, n_grams, bands); all null for texts without words."""
    random = np.random.default_rng(20)
    masks = random.integers(0, 2**63, (bands * rows, 1), np.uint64)
    factors = random.integers(0, 2**63, (bands * rows, 1), np.uint64) | np.uint64(1)

    @F.arrow_udf("set_hash binary, n_grams int, bands array<long>")
    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in in_parts(batches):
            hashes, sizes, banded = [], [], []
            for value in batch:
                grams = ngram_set(value.as_py(), n)
                if not len(grams):
                    hashes.append(None), sizes.append(None), banded.append(None)
                    continue
                least = np.full(bands * rows, 2**64 - 1, np.uint64)
                for start in range(0, len(grams), 1024):
                    np.minimum(least, ((grams[start:start + 1024] ^ masks) * factors).min(axis=1), out=least)
                band = np.arange(bands, dtype=np.uint64)
                for column in least.reshape(bands, rows).T:
                    band = mixed(band + column)
                hashes.append(xxh3_128_digest(grams.tobytes())), sizes.append(len(grams)), banded.append(band.view(np.int64))
            yield pa.StructArray.from_arrays(
                [pa.array(hashes, pa.binary()), pa.array(sizes, pa.int32()), pa.array(banded, pa.list_(pa.int64()))],
                ["set_hash", "n_grams", "bands"],
            )

    return sign


def _shared_bands(signed: DataFrame, sets: DataFrame) -> DataFrame:
    """set_hash, first, size, n_grams, band, n: a row for each band of a class that ``n`` > 1 classes have."""
    same = signed["id"].eqNullSafe(sets["first.id"]) & (signed["text_md5"] == sets["first.text_md5"])
    one_each = (
        signed.join(sets, (signed["set_hash"] == sets["set_hash"]) & same)
        .select(sets["set_hash"], "first", "size", "n_grams", "bands")
        .dropDuplicates(["set_hash"])
    )
    banded = one_each.select("set_hash", "first", "size", "n_grams", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    return banded.join(buckets, "band")


def _blocks(shared: DataFrame) -> DataFrame:
    """Classes with candidates: set_hash, first, size, bands and block.

    A class starts in its fullest band bucket and moves to the fullest one that any class
    in that bucket has, so that candidates mostly meet in one block.  Buckets that gather
    more than ``BLOCK_NGRAMS`` n-grams are spread over several blocks.
    """
    classes = shared.groupBy("set_hash").agg(
        F.first("first").alias("first"),
        F.first("size").alias("size"),
        F.first("n_grams").alias("n_grams"),
        F.collect_list("band").alias("bands"),
        F.max(F.struct("n", "band")).alias("home"),
    )
    for _ in range(BLOCK_STEPS):
        homes = classes.select("set_hash", "home")
        fullest = shared.join(homes, "set_hash").groupBy(F.col("band").alias("_band")).agg(F.max("home").alias("_home"))
        classes = classes.join(fullest, F.col("home.band") == F.col("_band")).drop("home", "_band").withColumnRenamed("_home", "home")
    loads = classes.groupBy(F.col("home.band").alias("_band")).agg(F.sum("n_grams").alias("grams"))
    part = F.pmod(F.xxhash64("set_hash"), F.ceil(F.col("grams") / BLOCK_NGRAMS))
    return classes.join(loads, F.col("home.band") == F.col("_band")).select(
        "set_hash", "first", "size", "bands", F.xxhash64("_band", part).alias("block")
    )


def _links(texts: DataFrame, candidates: DataFrame, n: int, similarity: float) -> DataFrame:
    """(set_hash, linked, n_links) for each class with a link, from each pair of blocks."""

    @F.arrow_udf("array<long>")
    def grams(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in in_parts(batches):
            yield pa.array([ngram_set(value.as_py(), n).view(np.int64) for value in batch], pa.list_(pa.int64()))

    firsts = candidates.select("set_hash", "size", "bands", "block", "first.*")
    chosen = maybe_in(texts, [F.col("id"), F.col("text_md5")], firsts, ["id", "text_md5"])
    full = chosen.select("id", "text_md5", grams(F.col("text")).alias("grams"))
    same = full["id"].eqNullSafe(firsts["id"]) & (full["text_md5"] == firsts["text_md5"])
    members = firsts.join(full, same).select("set_hash", "size", "bands", "block", "grams")

    present = candidates.select(F.explode("bands").alias("band"), "block").distinct()
    met = present.alias("a").join(present.alias("b"), "band").where("a.block <= b.block")
    pairs = met.select(F.col("a.block").alias("low"), F.col("b.block").alias("high")).distinct()
    sides = pairs.select("low", "high", F.explode(F.array_distinct(F.array("low", "high"))).alias("block"))

    def compare(block: pa.Table) -> pa.Table:
        return compared(block, similarity)

    return sides.join(members, "block").groupBy("low", "high").applyInArrow(compare, "set_hash binary, linked binary, n_links long")


def compared(block: pa.Table, similarity: float) -> pa.Table:
    """Checks the candidate pairs of one block, or those across two, on their full n-gram sets."""
    hashes, order = np.unique(np.array(block["set_hash"].to_pylist(), object), return_index=True)
    block = block.take(pa.array(order))
    sizes, side = block["size"].to_numpy(), block["block"].to_numpy() == block["low"].to_numpy()
    across = block["low"][0].as_py() != block["high"][0].as_py()
    grams = block["grams"].combine_chunks()
    lengths = grams.value_lengths().to_numpy()
    codes = np.unique(grams.flatten().to_numpy(), return_inverse=True)[1]
    starts = np.cumsum(lengths) - lengths
    bands = block["bands"].combine_chunks()
    owner = np.repeat(np.arange(len(hashes)), bands.value_lengths().to_numpy())
    band = np.unique(bands.flatten().to_numpy(), return_inverse=True)[1]
    by_band = np.argsort(band, kind="stable")
    edges = np.searchsorted(band[by_band], np.arange(band.max() + 2))
    own_bands = np.split(band, np.cumsum(bands.value_lengths().to_numpy())[:-1])

    n_links, group = np.zeros(len(hashes), np.int64), np.arange(len(hashes))
    marked = np.zeros(codes.max() + 1, bool)
    for i in range(len(hashes)):
        others = np.unique(np.concatenate([owner[by_band[edges[b]:edges[b + 1]]] for b in own_bands[i]]))
        others = others[(others > i) & (side[others] != side[i])] if across else others[others > i]
        if not len(others):
            continue
        own = codes[starts[i]:starts[i] + lengths[i]]
        marked[own] = True
        if len(others) * 4 > len(hashes):
            shared = np.add.reduceat(marked[codes], starts, dtype=np.int64)[others]
        else:
            shared = np.array([marked[codes[starts[j]:starts[j] + lengths[j]]].sum() for j in others])
        marked[own] = False
        found = others[shared >= similarity * (lengths[i] + lengths[others] - shared) - 1e-9]
        n_links[i] += sizes[found].sum()
        n_links[found] += sizes[i]
        joined = np.isin(group, group[found]) | (group == group[i])
        if len(found):
            group[joined] = group[joined].min()
    rows = np.flatnonzero(n_links)
    return pa.table(
        {"set_hash": pa.array(hashes[rows], pa.binary()), "linked": pa.array(hashes[group[rows]], pa.binary()), "n_links": pa.array(n_links[rows])}
    )
