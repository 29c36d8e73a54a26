"""The last stage of the corpus pipeline on small built rows."""

import os

import pytest

import corpus_pipeline
from accountscope.llm.jobs import tokenizer_file
from accountscope.llm.token_table import SentencePieceTable


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_last_stage_returns_ids_and_decoded_text(spark):
    texts = ["one two  three", "é€😀", "", None]
    library = SentencePieceTable(tokenizer_file("piece_bpe_32k.model")).processor
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in corpus_pipeline.STAGES[-1][1](spark, table, "").collect():
        ids = library.encode(texts[r.doc_id] or "")
        assert (r.ids, r.decoded) == (ids, library.decode(ids))
