"""Corpus operators on small built rows, against brute force, round trips and held-out labels."""

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from accountscope.llm import decontamination, exact_dedup, near_duplicates, ngrams, secret_scan, token_files, token_table
from accountscope.llm.chat_format import format_turns, read_turns
from accountscope.operators.components import connected_components
from accountscope.llm.jobs import URL_RULES, describe_formatted_chats, tokenizer_file
from accountscope.llm.quality_classifier import fit_quality_model
from accountscope.llm.sentencepiece_codec import decoder, encoder
from accountscope.llm.token_counts import token_counter
from accountscope.llm.url_filter import judge_urls

DOCS = "doc_id long, text string, id string, hash string"  # the last two clash with names used inside
LONG = "word " * 30_000
ODD_TEXTS = [None, "", " ", "a  b ", "\n\n x\t\ty ", "▁a <s> b</s>", "x<|endoftext|> y", "é€😀 ﬁ\x00", "!!! ...", LONG, "a b c", "a b c"]

needs_tokenizers = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")


def docs(spark, texts, first=0):
    return spark.createDataFrame([(i + first, t, "x", "y") for i, t in enumerate(texts)], DOCS)


def shingles(text, n=5):
    w = ngrams.words(text)
    return {tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(4)
    seeds = [[rng.choice("abcdefghijklmnopqrstuvwxyz") * rng.randint(1, 3) for _ in range(60)] for _ in range(4)]
    texts = []
    for i in range(60):
        words = list(seeds[i % 4])
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(60)] = "new" + str(i)
        texts.append(" ".join(words))
    texts += ODD_TEXTS + texts[:5]
    sets = [shingles(t) for t in texts]
    linked = {i: {j for j in range(len(texts)) if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
              for i in range(len(texts))}
    group = {i: i for i in linked}
    for _ in texts:
        group = {i: min([group[i], *(group[j] for j in linked[i])]) for i in linked}
    found = near_duplicates.near_duplicates(docs(spark, texts), "doc_id", "text").collect()
    assert {r.id: (r.class_id, r.n_links) for r in found} == {i: (group[i], len(linked[i])) for i in linked}
    kept = near_duplicates.without_near_duplicates(docs(spark, texts), "doc_id", "text").collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(group.values()))


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates.near_duplicates(docs(spark, []), "doc_id", "text").count() == 0


def test_band_choice_reaches_recall():
    for similarity in (0.6, 0.8, 0.95):
        bands, rows = near_duplicates.choose_bands(similarity, 0.99)
        assert bands * rows <= near_duplicates.MAX_HASHES and 1 - (1 - similarity**rows) ** bands >= 0.99


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges, "a", "b").collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_exact_duplicates_survive_hash_collisions(spark):
    rows = [(1, "aa", "", ""), (2, "bb", "", ""), (3, "aa", "", ""), (3, "aa", "", ""), (4, None, "", ""), (5, "", "", ""), (None, "bb", "", "")]
    table = spark.createDataFrame(rows, DOCS)
    for content_hash in (exact_dedup.md5_bytes, F.length):  # lengths collide
        found = exact_dedup.exact_duplicates(table, "doc_id", "text", "largest", content_hash).collect()
        assert sorted((r.id or 0, r.keep_id, r.group_size, r.kept) for r in found) == [
            (0, 2, 2, False), (1, 3, 3, False), (2, 2, 2, True), (3, 3, 3, False), (3, 3, 3, True), (4, 5, 2, False), (5, 5, 2, True)
        ]
    named = table.withColumnRenamed("hash", "_text_sha256")
    left = exact_dedup.without_exact_duplicates(named, "doc_id", "text")
    assert sorted(r.doc_id for r in left.collect()) == [1, 2, 4] and left.columns == named.columns
    assert exact_dedup.exact_duplicates(docs(spark, []), "doc_id", "text").count() == 0


def test_benchmark_windows_match_brute_force():
    rng = random.Random(1)
    for _ in range(150):
        items = [(i, " ".join(rng.choices("abc", k=rng.choice([0, 1, 3, 13, 16])))) for i in range(rng.randint(0, 4))]
        texts = [" ".join(rng.choices("abcD", k=rng.randint(0, 40))) for _ in range(4)] + [None, ""]
        found = decontamination.matches(texts, decontamination.windows_of(items)).to_pylist()
        for text, got in zip(texts, found, strict=True):
            words, hit, named = ngrams.words(text), set(), set()
            for item, passage in items:
                whole = ngrams.words(passage)
                for window in (whole[i:i + 13] for i in range(max(1, len(whole) - 12)) if whole):
                    for at in range(len(words) - len(window) + 1):
                        if words[at:at + len(window)] == window:
                            named.add(item)
                            hit.update(range(at, at + len(window)))
            assert (got["n_words"], got["n_hit"], got["items"]) == (len(words), len(hit), sorted(named))
            assert sum(len(ngrams.words(text[s["start"]:s["end"]])) for s in got["spans"]) == len(hit)


def test_benchmark_in_blocks_matches_like_a_whole(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "PIECE_WORDS", 5)
    rng = random.Random(6)
    items = [(i, " ".join(rng.choices("ab", k=rng.choice([0, 2, 13, 40])))) for i in range(12)] + [(12, None)]
    texts = [" ".join(rng.choices("abC", [9, 9, 1], k=rng.randint(0, 60))) for _ in range(40)] + [items[5][1], items[7][1], None, ""]
    benchmark = spark.createDataFrame([*items, (None, "a b")], "item long, text string")
    whole = decontamination.matches(texts, decontamination.windows_of(items)).to_pylist()
    for block_words in (30, 10_000):
        match = decontamination.benchmark_matcher(benchmark, "item", "text", block_words=block_words)
        found = docs(spark, texts).select("doc_id", match(F.col("text")).alias("m")).collect()
        assert [r.m.asDict(recursive=True) for r in sorted(found)] == whole


@needs_tokenizers
def test_sentencepiece_ids_counts_and_round_trip(spark):
    model = tokenizer_file("piece_bpe_32k.model")
    library = token_table.SentencePieceTable(model).processor
    table = docs(spark, ODD_TEXTS)
    count = token_counter(table, "text", token_table.SentencePieceTable, model)
    rows = table.select("text", encoder(model)(F.col("text")).alias("ids"), count(F.col("text")).alias("n"))
    for r in rows.select("*", decoder(model)(F.col("ids")).alias("back")).collect():
        ids = library.encode(r.text or "")
        assert (r.ids, r.n, r.back) == (ids, len(ids), library.decode(ids))
    assert docs(spark, []).select(encoder(model)(F.col("text"))).count() == 0


@needs_tokenizers
def test_token_files_round_trip(spark, tmp_path):
    model = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_str(model.decode())
    token_files.write_token_files(docs(spark, ODD_TEXTS), "doc_id", "text", model, 0, f"{tmp_path}/files")
    start = 0
    for r in sorted(token_files.read_token_files(spark, f"{tmp_path}/files").collect()):
        ids = library.encode(ODD_TEXTS[r.id] or "", add_special_tokens=False).ids + [0]
        assert (r.start, bytes(r.tokens)) == (start, b"".join(i.to_bytes(4, "little") for i in ids))
        start += len(ids)
    assert token_files.read_token_files(spark, f"{tmp_path}/files", document=6).count() == 1
    token_files.write_token_files(docs(spark, []), "doc_id", "text", model, 0, f"{tmp_path}/none")
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_quality_on_held_out_texts(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("aeinorst", k=rng.randint(2, 7))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=80)) for _ in range(400)]
    texts = [t if i % 2 else t.upper().replace(" ", "!! ") for i, t in enumerate(texts)]
    table = docs(spark, texts + [None, "", LONG])
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(9999, 1), (None, 0)], "doc_id long, quality int")
    score = fit_quality_model(table, labels, "doc_id", "text", "quality").scorer()
    scores = {r.doc_id: r.s for r in table.select("doc_id", score(F.col("text")).alias("s")).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 403
    assert sum((scores[i] >= 0.5) == (i % 2 == 1) for i in range(300, 400)) >= 97


def test_chats_are_read_back_unchanged(spark):
    # Made-up turns, some out of order and some with the template's own marks inside.
    marks = r"<|im_end|> <\|x <\\| <|"
    turns = [(1, 0, "user", marks), (1, 1, "assistant", marks), (2, 0, "assistant", "a"), (2, 1, None, None), (3, 0, "odd\nrole", ""), (None, 0, "user", "u")]
    table = spark.createDataFrame(turns, "conv long, turn long, role string, text string")
    read = read_turns(format_turns(table, "conv", "turn", "role", "text")).collect()
    assert sorted((r.conversation_id or 0, r.position - 1, r.role, r.text) for r in read) == sorted((c or 0, t, r or "", x or "") for c, t, r, x in turns)
    assert {r.conversation_id for r in read if r.in_order} == {1, None}
    assert [r.trained_text for r in read if r.conversation_id == 1] == ["", marks]
    named = table.toDF("conv_id", "turn", "role", "text")
    assert describe_formatted_chats(named).count() == 4 and describe_formatted_chats(named.where("false")).count() == 0


def test_urls_follow_the_longest_rule_then_mined_ones(spark):
    urls = ["http://A.Example.ORG/es/1?x", "https://b.org/es/2", "http://c.com/de/x", "http://c.com/fr/x", "http://org", "no scheme", "", None]
    urls += ["http://d.com/de/y"] * 40 + ["http://new.net/de/z"]
    table = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls)], "page long, url string, host string")
    found = {r.page: r.judged for r in judge_urls(table, "url", URL_RULES).collect()}
    assert [found[i].rule for i in range(8)] == ["example.org/es/", "org/", "com/de/", "com/fr/", None, None, None, None]
    assert (found[0].host, found[0].path, found[7].host) == ("a.example.org", "/es/1", "")
    assert found[len(urls) - 1].verdict == "block" and found[7].verdict == "allow"  # most known /de/ pages are blocked
    assert judge_urls(table.where("false"), "url", URL_RULES).count() == 0


def test_url_rules_are_mined_from_labels_on_all_parts(spark):
    # Made-up URLs and labels; the long path would give 2**30 combinations if each word counted by itself.
    long_path = "/".join(f"w{i}" for i in range(30))
    seen = [("http://www.spam-farm.example.com/en/", "block"), ("http://www.fine.example.com/en/", "allow"),
            ("http://www.other.example.com/en/deep/pills/", "block"), ("http://www.other.example.com/en/deep/books/", "allow"),
            ("http://www.last.example.com/en/?ad=1&n=", "block"), (f"http://www.last.example.com/{long_path}/", "allow")]
    rows = [(f"{url}{i}", label) for url, label in seen for i in range(20)]
    new = {"http://spam-farm.example.com/fr/x": "block", "http://fine.example.com/fr/x": "allow", "http://example.com/a/pills/x": "block",
           "http://example.com/a/books/x": "allow", "http://example.com/?ad=1": "block", "http://example.com/a/w29": "allow"}
    table = spark.createDataFrame(rows + [(url, None) for url in new], "url string, label string")
    found = judge_urls(table, "url", [], default="none", label_col="label").where("label is null").collect()
    assert {r.url: r.judged.verdict for r in found} == new


def test_secrets_and_their_places(spark):
    # Made-up credentials.
    texts = ["😀 PassWord = 'abcdef12' token=ab api_key: AKIA" + "Z" * 16, "x" + "0a" * 13 + " secret=token:abcdefg", *ODD_TEXTS]
    found = {r.id: [(s.kind, s.start, s.end) for s in r.spans] for r in secret_scan.find_secrets(docs(spark, texts), "doc_id", "text").collect()}
    assert found[0] == [("assign", 2, 22), ("assign", 33, 62), ("access", 42, 62)]
    # The value "token" is too short, and the match takes it away from what follows.
    assert found[1] == [("hex", 1, 27)] and not any(found[i] for i in range(2, len(texts)))
    assert secret_scan.find_secrets(docs(spark, []), "doc_id", "text").count() == 0


def test_trigram_queries():
    assert secret_scan.trigram_query("AKIA[A-Z0-9]+") == [frozenset({"aki", "kia"})]
    assert secret_scan.trigram_query("(abcd|xyz)?q+") == [] == secret_scan.trigram_query("[0-9a-f]{24,}")
    assert len(secret_scan.trigram_query(secret_scan.BASE_RULES[0].pattern)) == 6


def test_texts_are_candidates_for_their_own_rules_only(spark):
    rules = dict(enumerate(secret_scan.BASE_RULES[:2]))
    # Made-up credentials.
    for text, bits in (("AKIA" + "Q" * 16, {2}), ("password = hunter22", {1}), ("token: AKIA1", {3}), ("nothing", set())):
        texts = spark.createDataFrame([(text,)], "text string")
        assert {r.rules for r in secret_scan.candidate_buckets(texts, rules).collect()} == bits
