"""Registered corpus jobs and pipeline stages on small built tables, against plain versions."""

import hashlib
import os
import zlib

import pytest

import corpus_pipeline
from accountscope.llm import jobs, ngrams
from accountscope.llm.token_table import SentencePieceTable

WORDS = "the river runs past an old mill where nobody has ground corn since the flood of last spring".split()
PASSAGE = " ".join(WORDS)
TEXTS = [
    None, "", " ", "é€😀 a  b ", PASSAGE, PASSAGE.upper(), "Before it: " + PASSAGE + ", and after it.", " ".join(WORDS[:12]), PASSAGE, "x y", "x y",
    "long words " * 5_000 + PASSAGE,
]

needs_tokenizers = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([(i, t, "en") for i, t in enumerate(TEXTS)], "doc_id long, text string, lang string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(2, PASSAGE), (10, "x y"), (3, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(12)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return str(path)


@needs_tokenizers
def test_token_jobs(spark, folder):
    library = SentencePieceTable(jobs.tokenizer_file("piece_bpe_32k.model")).processor
    coded = {r.doc_id: tuple(r) for r in jobs.sentencepiece_round_trip(spark, folder).collect()}
    counted = {r.doc_id: tuple(r) for r in jobs.count_tokens(spark, folder).collect()}
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "")
        assert coded[i] == (i, len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids)))
        assert counted[i] == (i, len((text or "").encode()), len(ids), len(ids) > 4096)


@needs_tokenizers
def test_token_file_job(spark, folder):
    from tokenizers import Tokenizer

    library, start = Tokenizer.from_str(jobs.tokenizer_file("byte_bpe_50k.json").decode()), 0
    for r in sorted(jobs.write_and_read_token_files(spark, folder).collect()):
        ids = library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids + [0]
        assert tuple(r) == (r.doc_id, start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids)))
        start += len(ids)


def test_contamination_job(spark, folder):
    items = {2: ngrams.words(PASSAGE), 10: [b"x", b"y"]}
    windows = [(name, words[i:i + 13]) for name, words in items.items() for i in range(max(1, len(words) - 12))]
    for r in jobs.find_contamination(spark, folder).collect():
        words, hit, named = ngrams.words(TEXTS[r.doc_id]), set(), set()
        for name, window in windows:
            for at in (i for i in range(len(words) - len(window) + 1) if words[i:i + len(window)] == window):
                named.add(name)
                hit.update(range(at, at + len(window)))
        dirty = bool(hit) and 20 * len(hit) >= len(words)
        assert tuple(r) == (r.doc_id, len(words), len(hit), len(named), sha(",".join(sorted(map(str, named)))), dirty)


def test_duplicate_and_quality_jobs(spark, folder):
    same = {}
    for i, text in enumerate(TEXTS):
        same.setdefault(text or "", []).append(i)
    expected = [(i, max(same[t or ""]), len(same[t or ""]), i == max(same[t or ""]), sha(t or "")) for i, t in enumerate(TEXTS)]
    assert sorted(map(tuple, jobs.find_exact_duplicates(spark, folder).collect())) == expected
    for r in jobs.score_quality(spark, folder).collect():
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)


@needs_tokenizers
@pytest.mark.parametrize("stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_no_rows(spark, folder, stage):
    documents = jobs.table(spark, folder, "documents").where("false")
    found = stage[1](spark, documents, folder)
    assert found.count() == 0
    if stage is not corpus_pipeline.STAGES[-1]:
        assert found.columns == documents.columns


def test_stages_keep_one_copy_and_drop_contaminated(spark, folder):
    documents = jobs.table(spark, folder, "documents")
    stages = dict(corpus_pipeline.STAGES)
    assert sorted(r.doc_id for r in stages["exact dedup"](spark, documents, folder).collect()) == [1, 2, 3, 5, 6, 7, 8, 10, 11]
    assert sorted(r.doc_id for r in stages["n-gram Jaccard join"](spark, documents, folder).collect()) == [0, 1, 2, 3, 4, 6, 7, 9, 11]
    assert sorted(r.doc_id for r in stages["benchmark decontamination"](spark, documents, folder).collect()) == [0, 1, 2, 3, 7, 11]
