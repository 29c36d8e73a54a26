"""Byte-level token ids and decoded texts against the tokenizers library."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from accountscope.llm import byte_pair_codec
from accountscope.llm.jobs import byte_pair_round_trip, tokenizer_file

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")

PARTS = ["a", "b ", " ", "  ", "\n", "\t", "é", "😀", "1", "'s", "<|endoftext|>", "　", "\x00", "\x1c", "'", "́", " the", "\x85", "don't. "]


def texts():
    rng = random.Random(3)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 30))) for _ in range(2500)] + [None, "", " ", "long words " * 20_000, "x" * 50_000]


def test_ids_and_texts_equal_the_library(spark, tmp_path):
    model = tokenizer_file("byte_bpe_50k.json")
    library = byte_pair_codec.WordCodec(model).tokenizer
    rows = [(i, t, "x") for i, t in enumerate(texts())]
    table = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    coded = table.select("doc_id", byte_pair_codec.encoder(model)(F.col("text")).alias("ids"))
    decoded = {r.doc_id: r for r in coded.select("*", byte_pair_codec.decoder(model)(F.col("ids")).alias("text")).collect()}
    table.write.parquet(f"{tmp_path}/documents.parquet")
    digests = {r.doc_id: r for r in byte_pair_round_trip(spark, str(tmp_path)).collect()}
    for i, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        back, content = library.decode(ids, skip_special_tokens=False), np.array(ids, "<u4").tobytes()
        assert (bytes(decoded[i].ids), decoded[i].text) == (content, back)
        assert tuple(digests[i]) == (i, len(ids), hashlib.sha256(content).hexdigest(), hashlib.sha256(back.encode()).hexdigest())
    assert table.where("false").select(byte_pair_codec.round_trip(model)(F.col("text"))).count() == 0


def test_ids_that_are_no_text_decode_like_the_library():
    codec, rng = byte_pair_codec.WordCodec(tokenizer_file("byte_bpe_50k.json")), random.Random(1)
    for _ in range(500):
        ids = [rng.randrange(50_300) for _ in range(rng.randint(0, 9))]  # the last of these are unknown
        found = codec.decode(np.array(ids, np.uint32), np.array([0, len(ids)]))
        assert found.to_pylist() == [codec.tokenizer.decode(ids, skip_special_tokens=False)]
