"""The text operators against brute force, round trips and held-out texts.

All texts and dialogues here are made up for the tests.
"""

import base64
import gzip
import hashlib
import itertools
import os
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from scorewatch.llm import (chat, class_lm, decontaminate, jaccard_join, licenses, line_dedup, pieces, quality,
                            sharding, warc)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed, n, vocabulary=4000):
    r = random.Random(seed)
    return " ".join(f"w{int(r.paretovariate(0.6)) % vocabulary}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Prose, near and equal copies, and odd rows; with extra columns named like internal ones."""
    r, texts = random.Random(7), []
    for i in range(60):
        texts.append("\n".join(prose(i * 100 + j, r.randint(5, 70)) for j in range(r.randint(1, 6))))
    for i in range(20):  # copies with a few words changed
        words = texts[i].split(" ")
        for _ in range(i % 4):
            words[r.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [texts[3], texts[3], texts[5] + "\n\n  \n" + texts[6], None, "", " \n\t", "one", "one", "a b c",
              "x " * 3000, "\n".join(["the same line of eleven words stands here again and again"] * 30)]
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}", "extra", 1) for i, t in enumerate(texts)]
    rows += [rows[3], (None, texts[4], None, None, None, None)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, `set` string, n_words int").repartition(4).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_every_operator_takes_an_empty_table(spark, empty, tmp_path):
    items = spark.createDataFrame([(1, "some words here")], "item_id long, text string")
    model = pieces.read_model()
    for df in (quality.judge_documents(empty), line_dedup.delete_repeated_lines(empty),
               jaccard_join.near_duplicates(empty), decontaminate.find_leaks(empty, items),
               decontaminate.find_leaks(empty, items.limit(0)), pieces.encode_texts(empty, model),
               licenses.scan_licenses(empty), sharding.assign_shards(empty),
               class_lm.fit_and_score(empty, F.lit(False)),
               warc.read_records(warc.write_archives(empty, str(tmp_path / "w"), "doc_id", "source", "text"))):
        assert df.count() == 0


# Quality rules

def test_text_statistics_match_brute_force(docs):
    for r in docs.select("text", *[c.alias(f"_{n}") for n, c in quality.text_statistics(F.col("text")).items()]).collect():
        text = r["text"] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        found = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if found[w] > 1 for k in range(5)}
        of = r["_of_words"]
        assert (of["n_words"], of["word_chars"], of["n_repeat_words"], r["_n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))


def test_quality_rejects_outliers_and_keeps_prose(spark):
    r = random.Random(1)
    def text(n, after=" "):
        return after.join(f"word{r.randrange(10 ** r.randint(1, 6))}" for _ in range(n))
    rows = [(i, text(r.randint(20, 300)), "en", "s") for i in range(300)]
    rows += [(1000 + i, text(100, "## | "), "en", "s") for i in range(30)]
    got = by_id(quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    assert {i for i, x in got.items() if not x["kept"] and not x["base_failed"]} == set(range(1000, 1030))


def test_quality_judges_small_sources_and_languages(spark):
    """Junk in a source or language of its own, too small for estimates of its own."""
    r = random.Random(2)
    def text(n, after=" "):
        return after.join(f"word{r.randrange(10 ** r.randint(1, 6))}" for _ in range(n))
    rows = [(i, text(r.randint(20, 300)), "en", "large") for i in range(400)]
    rows += [(1000 + i, text(100, "## | "), "en", "small") for i in range(20)]
    rows += [(2000 + i, text(100, "## | "), "xx", "small") for i in range(20)]
    rows += [(3000 + i, text(100), "yy" if i % 2 else None, None) for i in range(20)]
    got = by_id(quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    assert len(got) == len(rows)
    assert {i for i, x in got.items() if not x["kept"]} == {*range(1000, 1020), *range(2000, 2020)}


def test_distances_match_a_plain_computation(spark):
    """With all rows as support the estimates are the plain mean and covariance."""
    draw = np.random.default_rng(4)
    values = draw.normal(size=(300, 2)) @ np.array([[1.0, 0.6], [0.0, 0.5]])
    rows = spark.createDataFrame([(i, "g", *map(float, v)) for i, v in enumerate(values)], "i int, g string, x double, y double")
    least = {"x": 0.1, "y": 0.1}
    got = {r["i"]: r["distance"] for r in quality.robust_distances(rows, ["g"], least, support=1.0).collect()}
    off = values - values.mean(0)
    inverse = np.linalg.inv(np.cov(values.T, bias=True) + np.diag([0.01, 0.01]))
    assert [got[i] for i in range(300)] == pytest.approx(list(np.einsum("ij,jk,ik->i", off, inverse, off)))


def test_quality_gives_one_verdict_per_row(docs):
    got = quality.judge_documents(docs).collect()
    assert len(got) == docs.count()
    assert all(x["kept"] is not None and not (x["base_failed"] and x["kept"]) for x in got)


# Line dedup

def test_places_are_hashed_in_compiled_steps(spark, capsys):
    """Functions of arrays are not compiled, nor is a step that holds one: it would copy a text's hashes for each place."""
    line_dedup.spans(spark.createDataFrame([(1, "a b c")], "doc long, text string"), 50).explain()
    steps = [x for x in capsys.readouterr().out.splitlines() if "Generate" in x or "xxhash64(slice" in x]
    assert len(steps) == 2 and not any("lambda" in x for x in steps)


def test_line_dedup_matches_brute_force(docs):
    texts = {-1 if r["doc_id"] is None else r["doc_id"]: r["text"] or "" for r in docs.collect()}
    first, places = {}, []
    for d, text in sorted(texts.items()):
        words = WORD.findall(text)
        for i in range(len(words) - 49):
            places.append((d, i, tuple(words[i:i + 50])))
            first.setdefault(places[-1][2], (d, i))
    gone = {(d, k) for d, i, run in places if first[run] < (d, i) for k in range(i, i + 50)}
    got = {-1 if r["doc_id"] is None else r["doc_id"]: r for r in line_dedup.delete_repeated_lines(docs).collect()}
    for d, text in texts.items():
        words = WORD.findall(text)
        left = [w for i, w in enumerate(words) if (d, i) not in gone]
        assert WORD.findall(got[d]["text"] or "") == left, d
        assert got[d]["n_deleted_words"] == len(words) - len(left)
        if len(left) == len(words):
            assert (got[d]["text"] or "") == text


def test_passages_inside_lines_are_cut_and_line_ends_stay(spark):
    shared = " ".join(f"s{i}" for i in range(60))
    broken = shared.replace("s30 ", "s30\n")
    rows = [(0, f"one {shared} two"), (1, f"  three {broken} four\nfive"), (2, f"six\n{shared}"), (3, f"seven \u2028 {shared}\neight"),
            (4, " ".join(shared.split()[:49]))]
    got = by_id(line_dedup.delete_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [got[i]["text"] for i in range(5)] == [rows[0][1], "  three four\nfive", "six", "seven \u2028\neight", rows[4][1]]


@pytest.mark.parametrize("min_words", [1, 2, 5, 12])
def test_short_passages_match_brute_force(spark, min_words):
    """Few different words, so that places tie and passages overlap in every way."""
    r = random.Random(min_words)
    texts = [" ".join(r.choice("abc" if min_words > 2 else "abcdefghijklmnop") for _ in range(r.randint(0, 40))) for _ in range(30)]
    first, gone = {}, set()
    for d, text in enumerate(texts):
        words = text.split()
        for i in range(len(words) - min_words + 1):
            if first.setdefault(tuple(words[i:i + min_words]), (d, i)) < (d, i):
                gone |= {(d, k) for k in range(i, i + min_words)}
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_deleted_words", F.lit("old"))
    got = by_id(line_dedup.delete_repeated_lines(df, min_words=min_words))
    for d, text in enumerate(texts):
        left = [w for i, w in enumerate(text.split()) if (d, i) not in gone]
        assert (got[d]["text"].split(), got[d]["n_deleted_words"]) == (left, len(text.split()) - len(left)), d


# Near duplicates

def brute_classes(rows):
    def grams(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    sets = [grams(t) for _, t in rows]
    links, label = [0] * len(rows), list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= 0.8 * len(a | b):
                links[i] += 1
                links[j] += 1
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {}
    for (d, _), c in zip(rows, label):
        if d is not None:
            least[c] = min(least.get(c, d), d)
    return sorted(((d, least.get(c), n) for (d, _), c, n in zip(rows, label, links)), key=str)


@pytest.mark.parametrize("block", [1024, 3])
def test_near_duplicates_match_brute_force(docs, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    got = sorted(((r["doc_id"], r["class_id"], r["n_links"]) for r in jaccard_join.near_duplicates(docs).collect()), key=str)
    assert got == brute_classes(rows)


def test_near_duplicates_in_split_buckets_match_brute_force(docs, monkeypatch):
    monkeypatch.setattr(jaccard_join, "LARGE", 2)
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    got = sorted(((r["doc_id"], r["class_id"], r["n_links"]) for r in jaccard_join.near_duplicates(docs).collect()), key=str)
    assert got == brute_classes(rows)


def test_likeness_of_a_group_is_its_mean_overlap(spark):
    r = np.random.default_rng(5)
    shared = r.integers(0, 2 ** 63, 300).astype(np.uint64)
    for own, overlap in ((0, 1.0), (100, 0.6), (300, 1 / 3), (3000, 0.05)):
        sets = [np.unique(np.concatenate([shared, r.integers(0, 2 ** 63, own).astype(np.uint64)])) for _ in range(400)]
        rows = spark.createDataFrame([(jaccard_join.signs(s),) for s in sets], "signs long")
        assert abs(rows.agg(jaccard_join.likeness()).first()[0] - overlap) < 0.2


def test_buckets_of_unrelated_documents_with_one_notice_are_split(spark, monkeypatch):
    notice, found = prose(1, 60, 10 ** 6), []
    texts = [prose(100 + i, 90, 10 ** 6) + " " + notice for i in range(150)]
    texts += [t + " more" for t in texts[:20]] + [prose(99, 80) + f" {i}" for i in range(60)]
    rows = list(enumerate(texts))
    split = jaccard_join.split_large_buckets

    def watched(members, *rest):
        found.append(members.groupBy("end").count())
        placed, buckets = split(members, *rest)
        found.append(buckets.withColumnRenamed("n", "count"))
        assert {r["end"]: r["count"] for r in placed.groupBy("end").count().where("count > 1").collect()} == {
            r["end"]: r["count"] for r in found[1].collect()}
        return placed, buckets
    monkeypatch.setattr(jaccard_join, "split_large_buckets", watched)
    monkeypatch.setattr(jaccard_join, "LARGE", 50)
    got = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert sorted(((r["doc_id"], r["class_id"], r["n_links"]) for r in got), key=str) == brute_classes(rows)
    before, after = ([r["count"] for r in b.where("count > 50").collect()] for b in found)
    # The notice's buckets are gone; those of near copies stay whole.
    assert max(before) >= 150 and after and max(after) <= 60


def test_long_chains_are_one_component(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {r["node"]: r["label"] for r in jaccard_join.connect(edges).collect()} == {
        **{i: 0 for i in range(41)}, 100: 100, 101: 100}


# Decontamination

def test_search_finds_all_items_above_the_threshold():
    items = [(i, prose(i, 30, 300)) for i in range(300)]
    index = decontaminate.ItemIndex(items)
    for seed in range(40):
        terms = set(pairwise(decontaminate.tokens(prose(seed + 1000, 300, 300) + " " + items[seed][1][:60])))
        sums = Counter()
        for t in terms & index.postings.keys():
            for item, impact in zip(*index.postings[t][:2]):
                sums[item] += impact
        for threshold in (0.05, 0.3):
            assert {i: pytest.approx(s) for i, s in sums.items() if s >= threshold} == dict(index.search(terms, threshold))


def test_leaks_are_found_across_blocks_and_clean_texts_left_alone(spark, docs):
    asked = [(i, f"{prose(5000 + i, 25)}? {prose(6000 + i, 12)}.") for i in range(9)] + [(9, None), (10, "word")]
    items = spark.createDataFrame(asked, "item_id long, text string")
    held = spark.createDataFrame([(100 + i, f"{prose(i, 200)} {asked[i][1].upper()} {prose(i + 50, 90)}") for i in range(9)]
                                 + [(200, asked[0][1].split("?")[0])], "doc_id long, text string")
    got = decontaminate.find_leaks(held.unionByName(docs.select("doc_id", "text")), items, per_block=4).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in got) == [(100 + i, i) for i in range(9)]


def test_scores_do_not_depend_on_the_blocks_of_items(spark):
    asked = [(i, f"{prose(i, 10 + 5 * i, 60)}? {prose(50 + i, 8, 60)}.") for i in range(12)]
    items = spark.createDataFrame(asked, "item_id long, text string")
    held = spark.createDataFrame([(i, f"{prose(100 + i, 90)} {t[:-len(t) // 4]}") for i, t in asked], "doc_id long, text string")
    one, many = ({(r["doc_id"], r["item_id"]): (r["start"], r["score"]) for r in decontaminate.find_leaks(
        held, items, threshold=0.1, overlap=0.1, per_block=n).collect()} for n in (100, 3))
    assert len(one) >= 12 and one.keys() == many.keys()
    assert all(many[k] == pytest.approx(one[k]) for k in one)


# Pieces

@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_proto=pieces.read_model())


def test_pieces_equal_the_library_and_decode_to_the_text(docs, library):
    rows = pieces.encode_texts(docs.select("doc_id", "text", F.col("text").alias("copy")), pieces.read_model()).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r["ids"] == (None if r["copy"] is None else library.encode(r["copy"]))
        assert r["exact"] in (None, True)


def test_tables_of_ids_decode_to_their_texts(spark, docs):
    model = pieces.read_model()
    encoded = pieces.encode_texts(docs.select("doc_id", "text", F.col("text").alias("copy")), model)
    rows = pieces.decode_texts(encoded, model).collect()
    assert len(rows) == docs.count() and all(r["text"] == r["copy"] for r in rows)
    odd = spark.createDataFrame([(1, None, "old"), (2, [], "old"), (3, [None], "old"), (4, [1, 2], "old")],
                                "id int, given array<long>, text string")
    assert {r["id"]: r["text"] for r in pieces.decode_texts(odd, model, ids="given").collect()} == {
        1: None, 2: "", 3: "", 4: ""}
    assert pieces.decode_texts(odd.limit(0), model, ids="given").collect() == []


def test_streaming_commits_the_same_ids_in_a_bounded_window(library):
    model, text = pieces.load_model(pieces.read_model()), "thethe" * 400 + "=" * 500 + "éa　字\U0001f600" * 50
    parts = list(model.stream(pieces.SPACE + text))
    assert [i for p in parts for i in p] == library.encode(text)
    assert len(parts) > 20
    for odd in (" a", "a  b ", " " * 40, "x\x00y", "0" * 60, "\t\n "):
        assert model.encode(odd).tolist() == library.encode(odd) and model.decode(model.encode(odd)) == odd


def test_long_stretches_without_spaces_are_encoded_in_a_bounded_window(library, monkeypatch):
    model, text, windows = pieces.PieceModel(pieces.read_model()), "thethe" * 4000 + "éa字" * 500, []
    extend = model._extend
    monkeypatch.setattr(model, "_extend", lambda window, last: (windows.append(len(window)), extend(window, last)))
    assert model.encode(text).tolist() == library.encode(text)
    assert max(windows) <= 8 * model.longest


# Web archives

def test_archives_come_back_whole(spark, tmp_path):
    html = ["<p>é</p>\r\n\r\nWARC/1.1", "", None, "<p>é</p>\r\n\r\nWARC/1.1", "x" * 200_000, ""]
    pages = spark.createDataFrame([(9 - i, f"http://a/{i}\n" if i else None, h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string").repartition(2)
    index = warc.write_archives(pages, str(tmp_path / "w"))
    got = {r["page_id"]: r for r in warc.read_records(index, gap=0).collect()}
    payloads = {9 - i: (h or "").encode() for i, h in enumerate(html)}
    for page, r in got.items():
        first = min(p for p, x in payloads.items() if x == payloads[page])
        assert r["payload_bytes"] == len(payloads[page])
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(payloads[page]).digest()).decode()
        assert (r["record_type"], r["refers_to"]) == (("response", None) if first == page else ("revisit", first))
        assert r["payload"] == (bytearray(payloads[page]) if first == page else None)
    shared = warc.read_records(index, most=100, tasks=5)
    assert shared.rdd.getNumPartitions() == 5 and shared.count() == len(html)
    one = warc.read_records(index.where("page_id = 5")).collect()
    assert [bytes(r["payload"]) for r in one] == [b"x" * 200_000]
    files = [p for p in (tmp_path / "w" / "archives").iterdir() if p.name.endswith(".gz")]
    assert sum(gzip.decompress(p.read_bytes()).count(b"WARC-Type") for p in files) == len(html)


# Shards

def test_only_overfull_buckets_split(spark):
    rows = [(i, "x" * (i % 50)) for i in range(2000)] + [(5, "y" * 40)] * 100 + [(9999, "z" * 3000), (None, None)]
    got = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), limit=2000).collect()
    assert sorted((r["n_bytes"] for r in got)) == sorted(len(t or "") for _, t in rows)
    sums = Counter()
    for r in got:
        sums[r["shard"]] += r["n_bytes"]
        assert len(r["shard"]) == r["depth"]
    assert all(sums[r["shard"]] == r["shard_bytes"] for r in got)
    assert [s for s in sums.values() if s > 2000] == [3000]
    assert not any(a != b and b.startswith(a) for a in sums for b in sums)
    for shard in sums:  # what it was split from is too large
        assert sum(n for s, n in sums.items() if s.startswith(shard[:-1])) > 2000


# Licenses

def test_licenses_are_told_apart_by_their_wording():
    from scorewatch.llm.license_texts import LICENSE_TEXTS

    for name, _, text in LICENSE_TEXTS:
        assert [x[0] for x in licenses.findings(f"{prose(1, 40)}.\n{text}\n{prose(2, 40)}.")] == [name], text
    assert not list(licenses.findings("She lost her driving license in May. Permission to land was refused."))
    changed = next(iter(licenses.findings("Licensed under the terms of the Apache License, Version 2.0.")))
    # "the terms of" and "terms of the" are equally short accounts of what was added.
    assert changed[0] == "Apache-2.0" and sorted(changed[6]) == ["of", "terms", "the"]


def test_every_license_of_a_block_is_found():
    from scorewatch.llm.license_texts import LICENSE_TEXTS

    texts = {}
    for name, _, text in LICENSE_TEXTS:
        texts.setdefault(name, text)
    for names in (["Apache-2.0", "MIT"], ["MIT", "BSD-3-Clause"], ["BSD-2-Clause", "MIT"], ["MIT", "MIT"],
                  ["ISC", "MPL-2.0", "BSD-3-Clause", "GPL-3.0", "MIT", "Apache-2.0"]):
        block = "\n".join(texts[n] for n in names)
        assert [x[0] for x in licenses.findings(f"{prose(1, 40)}.\n{block}")] == names


# Dialogues

def test_each_speaker_is_the_assistant_once(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", "Hello"), (1, 2, "bob", "Hello"),
             (1, 3, "cleo", None), (1, None, None, "who?"), (2, 0, "system", "alone"), (None, 1, "ann", "lost")]
    got = {(r["conv_id"], r["perspective"]): r for r in chat.rotate_perspectives(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert set(got) == {(1, "ann"), (1, "bob"), (1, "cleo"), (None, "ann")}
    bob = got[1, "bob"]
    assert bob["text"] == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=ann\nHi <| im_end|><|im_end|>\n"
                           "<|im_start|>assistant\nHello<|im_end|>\n<|im_start|>user name=cleo\n<|im_end|>\n"
                           "<|im_start|>user\nwho?<|im_end|>\n")
    assert [bob["text"][s["start"]:s["end"]] for s in bob["loss_spans"]] == ["Hello<|im_end|>"]


def test_long_dialogues_are_cut_by_rank_and_keep_system_turns_and_speakers(spark):
    # Made up for the test.
    turns = [(1, 4090, "system", "Be kind."), *[(1, 4091 + i, "ann" if i < 3 else "bob", f"t{i}") for i in range(6)],
             (1, None, "bob", "late")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    assert [(r["part"], r["n_turns"]) for r in chat.rotate_perspectives(frame).collect()] == [(0, 8)] * 2
    got = {(r["part"], r["perspective"]): r for r in chat.rotate_perspectives(frame, turns_per_part=4).collect()}
    assert set(got) == {(p, who) for p in (0, 1) for who in ("ann", "bob")}
    assert [WORD.findall(got[p, "ann"]["text"].replace("<|im_end|>", ""))[-1] for p in (0, 1)] == ["t2", "late"]
    assert got[1, "ann"]["text"].startswith("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=bob\nt3")
    assert (got[1, "ann"]["n_turns"], got[1, "ann"]["n_loss_chars"]) == (5, 0)


def test_dialogues_of_any_length_stay_whole(spark):
    frame = spark.range(5000).selectExpr("1L AS conv_id", "id AS turn", "if(id % 2 = 0, 'ann', 'bob') AS role", "'hi' AS text")
    got = chat.rotate_perspectives(frame).collect()
    assert [(r["part"], r["n_turns"], len(r["loss_spans"])) for r in got] == [(0, 5000, 2500)] * 2


# Language model

def test_exchange_finds_the_classes_and_scores_unseen_texts_better(spark):
    r = random.Random(3)
    kinds = [[f"n{i}" for i in range(40)], [f"v{i}" for i in range(40)], [f"d{i}" for i in range(40)]]
    rows = [(i, " ".join(r.choice(kinds[k % 3]) for k in range(60))) for i in range(200)] + [(500, None), (501, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = class_lm.fit_and_score(frame, F.col("doc_id") % 5 == 0).collect()
    train = Counter(w for i, t in rows if i % 5 for w in [*(t or "").split(), " "])
    total = sum(train.values())
    texts = dict(rows)
    for x in got:
        words = [*(texts[x["doc_id"]] or "").split(), " "]
        assert (x["n_tokens"], x["n_known"], x["train_tokens"]) == (len(words), sum(w in train for w in words), total)
        assert x["base_score"] == pytest.approx(sum(np.log10((train[w] + 1) / (total + len(train) + 1)) for w in words))
        if x["held_out"] and len(words) > 1:
            assert x["score"] > x["base_score"] + 20
    types = [w for k in kinds for w in k]
    place, bigrams = {w: i for i, w in enumerate(types)}, np.zeros((120, 120))
    for _, t in rows[:200]:
        for a, b in pairwise(t.split()):
            bigrams[place[a], place[b]] += 1
    of = class_lm.exchange(bigrams, classes=3)
    assert [len(set(of[i:i + 40])) for i in (0, 40, 80)] == [1, 1, 1] and len(set(of)) == 3


def test_words_beyond_the_most_frequent_are_clustered_by_their_neighbours(spark):
    r = random.Random(5)
    kinds = [[f"{k}{i}" for i in range(2000)] for k in "nvd"]
    rows = [(i, " ".join(r.choice(kinds[k % 3]) for k in range(300))) for i in range(600)]
    got = class_lm.fit_and_score(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 10 == 0)
    gains = [(x["score"] - x["base_score"]) / x["n_tokens"] for x in got.collect() if x["held_out"]]
    # Knowing which of three kinds comes next is worth log10(3) = 0.48 a word.
    assert min(gains) > 0.4


def test_model_folder_is_a_parameter(tmp_path):
    source = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert pieces.read_model(source) == pieces.read_model()


def test_spellings_of_all_words_sum_to_one():
    """Words of three letters: all up to a length that hardly any exceeds."""
    pairs = np.zeros((256, 256))
    text = b" ab abb b ac cab a ba "
    np.add.at(pairs, (np.frombuffer(text[:-1], np.uint8), np.frombuffer(text[1:], np.uint8)), 100)
    log, ends = class_lm.spelling(pairs)
    chance = {b: 10 ** log[ord(" "), b] for b in b"abc"}
    total = 0.0
    for _ in range(40):
        total += sum(c * 10 ** log[b, ord(" ")] for b, c in chance.items())
        chance = {b: sum(c * 10 ** log[a, b] for a, c in chance.items()) for b in b"abc"}
    assert 0.95 < total <= 1 and ends.sum() == pytest.approx(1, abs=1e-2)


def test_many_unseen_words_share_one_probability(spark):
    """Texts that differ in one unseen word only: together they are no likelier than certain."""
    seen = [(i, f"the cat{i % 7} sat on the mat{i} and slept", False) for i in range(60)]
    new = ["the " + "".join(x) for x in itertools.product("abcdmst", repeat=4)]
    df = spark.createDataFrame(seen + [(1000 + i, t, True) for i, t in enumerate(new)], "doc_id long, text string, held boolean")
    got = class_lm.fit_and_score(df, F.col("held")).where("held_out").collect()
    assert len(got) == len(new) and sum(10 ** r["score"] for r in got) < 0.5
    likely = {r["doc_id"]: r["score"] for r in got}
    assert likely[1000 + new.index("the matt")] > likely[1000 + new.index("the dddd")]
