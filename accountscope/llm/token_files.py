"""Token ids of a corpus as files for training, readable one document at a time.

A folder of token files holds three Parquet tables:

* ``dictionary``: one row with the zstandard dictionary, its hash and the width of an id.
  The dictionary is trained on the id arrays of a sample of texts.
* ``blocks``: documents in ascending id order.  Each document's ids are compressed on
  their own with the shared dictionary.  A row holds about ``BLOCK_BYTES`` of them, with
  their offsets, so a short document is read without unpacking its neighbours.
* ``parts``: the number of ids before each part of the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accountscope.llm.byte_pair_codec import encoder, split_words, worker_codec

BLOCK_BYTES = 4_000_000
DICTIONARY_BYTES = 65_536
#: Texts that train the dictionary, and the longest that may be among them.
SAMPLE_TEXTS = 1_000
SAMPLE_TEXT_BYTES = 50_000
LEVEL = 3

BLOCK = (
    "part int, before long, first_id long, last_id long, dictionary string, "
    "ids array<long>, n_tokens array<long>, offsets array<long>, payload binary"
)


def write_token_files(documents: DataFrame, id_col: str, text_col: str, model: bytes, end_id: int, folder: str) -> None:
    """Encodes every whole text, appends ``end_id`` and writes the ids in ascending document order.

    ``model`` is a byte-level BPE tokenizer's file.  A null text has the end id alone.  Rows
    without an id come first.  Rows with one id are ordered by text.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    width = 2 if max(end_id + 1, len(worker_codec(model).pieces)) <= 1 << 16 else 4
    dictionary = _trained(texts, model, width)
    name = sha256(dictionary).hexdigest()
    spark = documents.sparkSession
    spark.createDataFrame([(name, bytearray(dictionary), width)], "hash string, content binary, width int").coalesce(1).write.parquet(f"{folder}/dictionary")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, pack = worker_codec(model), _compressor(dictionary)
        part, before = TaskContext.get().partitionId(), 0
        ids, lengths, frames, size = [], [], [], 0

        def block() -> pa.RecordBatch:
            offsets = np.cumsum([0, *map(len, frames)])
            row = [part, before, ids[0], ids[-1], name, ids, lengths, offsets.tolist(), b"".join(frames)]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, BLOCK_TYPES, strict=True)], names=BLOCK_NAMES)

        for batch in batches:
            keys = iter(batch.column(0).to_pylist())
            for tokens, ends in codec.encode(batch.column(1)):
                content = memoryview(np.insert(tokens, ends[1:], end_id).astype(f"<u{width}").tobytes())
                ends = (ends + np.arange(len(ends))).tolist()
                for start, end in zip(ends[:-1], ends[1:], strict=True):
                    frames.append(pack.compress(content[start * width:end * width]))
                    ids.append(next(keys)), lengths.append(end - start)
                    size += len(frames[-1])
                    if size >= BLOCK_BYTES:
                        yield block()
                        before += sum(lengths)
                        ids, lengths, frames, size = [], [], [], 0
        if ids:
            yield block()

    ordered = texts.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.select("id", split_words(F.col("text"))).mapInArrow(blocks, BLOCK).write.parquet(f"{folder}/blocks")
    sizes = spark.read.parquet(f"{folder}/blocks").groupBy("part").agg(
        F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n")
    )
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start")).write.parquet(f"{folder}/parts")


BLOCK_NAMES = [column.split()[0] for column in BLOCK.split(", ")]
BLOCK_TYPES = [
    pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()
]


def read_token_files(spark: SparkSession, folder: str, document: int | None = None) -> DataFrame:
    """(id, start, tokens): the ids before each document, and its own as little-endian unsigned 32-bit integers.

    With ``document``, only that document is read and unpacked.
    """
    header = spark.read.parquet(f"{folder}/dictionary").first()
    dictionary, name, width = bytes(header.content), header.hash, header.width

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary))
        for batch in batches:
            for row in range(batch.num_rows):
                start, used, ids, lengths, offsets, payload = (column[row].as_py() for column in batch.columns)
                if used != name:
                    raise ValueError(f"a block needs dictionary {used}, the folder has {name}")
                starts = (start + np.cumsum([0, *lengths])).tolist()
                wanted = [i for i, key in enumerate(ids) if document is None or key == document]
                for some in (wanted[i:i + 1000] for i in range(0, len(wanted), 1000)):
                    frames = (unpack.decompress(payload[offsets[i]:offsets[i + 1]]) for i in some)
                    tokens = [np.frombuffer(f, f"<u{width}").astype("<u4").tobytes() for f in frames]
                    yield pa.RecordBatch.from_pydict(
                        {
                            "id": pa.array([ids[i] for i in some], pa.int64()),
                            "start": pa.array([starts[i] for i in some], pa.int64()),
                            "tokens": pa.array(tokens, pa.binary()),
                        }
                    )

    blocks = spark.read.parquet(f"{folder}/blocks")
    if document is not None:
        blocks = blocks.where((F.col("first_id") <= document) & (F.col("last_id") >= document))
    placed = blocks.join(F.broadcast(spark.read.parquet(f"{folder}/parts")), "part")
    columns = [(F.col("part_start") + F.col("before")).alias("start"), "dictionary", "ids", "n_tokens", "offsets", "payload"]
    return placed.select(*columns).mapInArrow(documents, "id long, start long, tokens binary")


def _trained(texts: DataFrame, model: bytes, width: int) -> bytes:
    """A dictionary from an even sample of short texts; empty where there are too few to train one."""
    one_in = max(1, texts.count() // SAMPLE_TEXTS)
    chosen = texts.where(F.octet_length("text").between(1, SAMPLE_TEXT_BYTES) & (F.pmod(F.xxhash64("id", "text"), F.lit(one_in)) == 0))
    rows = chosen.limit(2 * SAMPLE_TEXTS).select(encoder(model)(F.col("text")).alias("ids")).collect()
    samples = [np.frombuffer(r.ids, "<u4").astype(f"<u{width}").tobytes() for r in rows]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if content else None


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=_dictionary(dictionary))
