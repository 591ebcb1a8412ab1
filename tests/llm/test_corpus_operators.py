"""Corpus operators against brute force on small texts made up here, odd rows included."""

from __future__ import annotations

import collections
import hashlib
import itertools
import json
import os
import zlib
from pathlib import Path

import numpy as np
import pytest
from corpus_pipeline import in_known_language
from tokenizers import Tokenizer

from loam.llm.contamination import benchmark_overlaps, masks_for
from loam.llm.exact_duplicates import exact_duplicates, without_copies
from loam.llm.language import fit_languages, predicted_languages, training_windows
from loam.llm.licenses import NOTICES, licenses
from loam.llm.near_duplicates import near_duplicates
from loam.llm.packing import byte_letters, packed_sequences, sequence_plan
from loam.llm.quality import fit_quality, quality_scores
from loam.llm.secrets import secret_spans
from loam.llm.token_counts import token_counts
from pyspark.sql import functions as F

# Extra columns carry names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, node string, row string"
RNG = np.random.default_rng(11)


def words(n: int) -> list[str]:
    return ["".join(RNG.choice(list("abcdefghij"), 4)) for _ in range(n)]


def changed(source: list[str], n: int) -> list[str]:
    out = list(source)
    for i in RNG.choice(len(out), n, replace=False):
        out[i] = "changed"
    return out


@pytest.fixture(scope="module")
def rows():
    base, other = words(120), words(90)
    texts = [" ".join(base), *[" ".join(changed(base, k % 8)) for k in range(40)],
             " ".join(other), " ".join(other).upper(), None, "", " \n", "one", "one two", "One Two",
             "é ñ", "1234 !!", "x" * 5000, "a  b   c\n \nd ", *[" ".join(words(60)) for _ in range(20)]]
    made = [(100 - k, t, "en", "n", "r") for k, t in enumerate(texts)]
    return [*made, made[0], (None, texts[0], None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text("utf-8")


def test_empty_tables(spark, tokenizer):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert fit_languages(none, F.lit(True)) is None
    assert fit_quality(none, labels, F.lit(True)) is None
    for result in (near_duplicates(none), exact_duplicates(none), benchmark_overlaps(none, items),
                   secret_spans(none), licenses(none), token_counts(none, tokenizer),
                   packed_sequences(none, tokenizer), predicted_languages(none, None),
                   quality_scores(none, None), without_copies(none)):
        assert result.collect() == []


def test_near_duplicates_equal_brute_force(docs, rows):
    named = [(i, (t or "").lower().split()) for i, t, *_ in rows if i is not None]
    sets = [{tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set() for _, w in named]
    group = list(range(len(named)))
    for a, b in itertools.combinations(range(len(named)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    least = collections.defaultdict(lambda: 1 << 40)
    for (i, _), g in zip(named, group):
        least[g] = min(least[g], i)
    want = {i: (len(s), least[g]) for (i, _), s, g in zip(named, sets, group)}
    found = near_duplicates(docs, shingle_words=4).filter("doc_id IS NOT NULL").collect()
    assert len(found) == len(named)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_exact_duplicates(docs, rows):
    groups = collections.defaultdict(list)
    for i, t, *_ in rows:
        groups[t or ""].append(-1 if i is None else i)
    found = exact_duplicates(docs).collect()
    assert len(found) == len(rows)
    by_hash = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for r in found:
        ids = by_hash[r.text_sha256]
        assert (r.keep_id, r.group_size) == (max(ids), len(ids))
    left = without_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)


def test_benchmark_passages_with_replaced_words(spark):
    items = [(1, " ".join(words(30))), (2, "six words that stand right here"), (3, "too short"),
             (4, None)]
    own = items[0][1].split()
    own[9] = own[19] = "other"
    texts = [(1, " ".join(words(40) + own + words(9)), "", "", ""), (2, " ".join(words(80)), "", "", ""),
             (3, "x y " + items[1][1].upper(), "", "", ""), (4, None, "", "", ""), (5, "too short", "", "", "")]
    found = benchmark_overlaps(spark.createDataFrame(texts, SCHEMA),
                               spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.first_word, r.equal_words) for r in found} == \
        {(1, 1, 40, 28), (3, 2, 2, 6), (5, 3, 0, 2)}


def test_benchmark_items_with_any_fifth_of_their_words_replaced(spark):
    items = [(n, " ".join(words(n))) for n in (5, 7, 9, 10, 12, 14, 15, 18, 20, 25)]
    texts = [(100 * n + k, " ".join(words(6) + changed(t.split(), n // 5) + words(6)), "", "", "")
             for n, t in items for k in range(30)]
    item = items[6][1].split()
    item[2] = item[12] = "changed"
    texts.append((1, " ".join(item), "", "", ""))
    found = benchmark_overlaps(spark.createDataFrame(texts, SCHEMA),
                               spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == \
        {(i, i // 100) for i, *_ in texts if i > 1} | {(1, 15)}
    assert [(r.first_word, r.end_word, r.equal_words) for r in found if r.doc_id == 1] == [(0, 15, 13)]


@pytest.mark.parametrize("needed, stretches", [
    (4, [(4, 0), (5, 1)]), (8, [(8, 0), (9, 1), (10, 2), (15, 3)]),
    (12, [(12, 0), (13, 1), (14, 2), (15, 3), (20, 4), (25, 5)])])
def test_some_mask_fits_between_any_replaced_words(needed, stretches):
    # Longer stretches hold one of these, as their replaced words are one in five at most.
    for n, replaced in stretches:
        places = [sum(1 << k + i for i, c in enumerate(mask) if c == "1")
                  for mask in masks_for(needed) for k in range(n - len(mask) + 1)]
        for gone in itertools.combinations(range(n), replaced):
            assert not all(place & sum(1 << i for i in gone) for place in places)


def test_packing_is_a_round_trip(docs, rows, tokenizer):
    tool = Tokenizer.from_str(tokenizer)
    ids = {i: tool.encode(t or "", add_special_tokens=False).ids + [0] for i, t, *_ in rows if i}
    found = packed_sequences(docs, tokenizer, capacity=256).collect()
    sequences = collections.defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
        if r.doc_id:
            piece = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4").tobytes()
            assert r.ids_crc32 == zlib.crc32(piece)
    for held in sequences.values():
        held.sort()
        assert [o for o, _ in held] == [sum(n for _, n in held[:k]) for k in range(len(held))]
        assert sum(n for _, n in held) <= 256
    total = sum(r.length for r in found)
    assert len(sequences) <= -(-total // 256) + 1


def test_two_pieces_replace_the_smallest():
    counts = np.bincount([6, 3, 2, 2], minlength=11)
    assert list(sequence_plan(counts)) == [([6, 2, 2], 1), ([3], 1)]


def test_token_counts_equal_greedy_matching(docs, rows, tokenizer):
    letters = byte_letters()
    pieces = {bytes(letters[c] for c in p) for p in json.loads(tokenizer)["model"]["vocab"]
              if all(c in letters for c in p)}

    def greedy(word: bytes) -> int:
        n = 0
        while word:
            word = word[next(k for k in range(len(word), 0, -1) if word[:k] in pieces):]
            n += 1
        return n

    want = {i: sum(greedy(b" " + w.encode()) for w in (t or "").split()) for i, t, *_ in rows if i}
    found = token_counts(docs, tokenizer).filter("doc_id IS NOT NULL").collect()
    assert {r.doc_id: r.n_tokens for r in found} == want


def test_secrets_and_linked_parts(spark):
    # Credentials made up for this test.
    texts = ['Token = "abcdef12" from 10.0.0.1', "see 10.0.0.1 for more", "é AKIA" + "A1" * 9,
             "ab" * 12, "password: short", None]
    docs = spark.createDataFrame([(k, t, "", "", "") for k, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r for r in secret_spans(docs).collect()}
    assert [found[k].spans for k in range(6)] == [
        "assign:0:17,endpoint:24:32", "", "access:2:24", "hex:0:24", "", ""]
    assert found[0].base_sha256 == hashlib.sha256(b"assign:0:17").hexdigest()
    assert [(found[k].n_assign, found[k].n_access, found[k].n_hex) for k in range(4)] == \
        [(1, 0, 0), (0, 0, 0), (0, 1, 0), (0, 0, 1)]


def test_license_phrases_and_notices(spark):
    texts = ["The MIT License, or the\nApache-License. mit license", "general public", None,
             "Redistribution and use in source and also binary forms, with or without modification, "
             "are permitted", "ümit license"]
    docs = spark.createDataFrame([(k, t, "", "", "") for k, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r for r in licenses(docs).collect()}
    assert (found[0].n_words, found[0].n_base, found[0].first_word, found[0].last_word,
            found[0].base_labels) == (9, 3, 1, 7, "apache,mit")
    assert [(found[k].n_base, found[k].first_word, found[k].labels) for k in range(1, 5)] == \
        [(0, None, ""), (0, None, ""), (0, None, "bsd"), (0, None, "")]


def test_long_notices_with_changed_words(spark):
    made = []
    for notice, label in NOTICES.items():
        own = notice.split()
        if len(own) > 10:
            made += [(own[:4] + ["other"] + own[5:], label), (own[:4] + own[5:], label),
                     (own[:4] + ["other"] + own[4:], label),
                     (own[:3] + ["other"] + own[4:7] + ["other"] + own[8:], label)]
    made += [("permission to use copy modify and distribute this software for any purpose".split(), "isc"),
             ("licensed under cc by sa 4 0".split(), "cc-by-sa"), ("all rights sold".split(), "")]
    docs = spark.createDataFrame([(k, " ".join(t), "", "", "") for k, (t, _) in enumerate(made)], SCHEMA)
    found = {r.doc_id: r.labels for r in licenses(docs).collect()}
    assert [found[k] for k in range(len(made))] == [label for _, label in made]


def test_language_and_quality_on_held_out_texts(spark):
    sounds = {"aa": "aeiou", "zz": "zkxqw"}  # two made-up languages
    texts = [(k, " ".join("".join(RNG.choice(list(sounds[lang] + "rst"), 6)) for _ in range(30)),
              lang, "", "") for k, lang in enumerate(["aa", "zz"] * 60)] + [(500, "12 !", "aa", "", "")]
    docs = spark.createDataFrame(texts, SCHEMA)
    learned = F.col("doc_id") < 80
    found = {r.doc_id: r for r in predicted_languages(docs, fit_languages(docs, learned)).collect()}
    assert (found[500].lang_pred, found[500].score) == ("und", 0.0)
    assert np.mean([found[k].lang_pred == lang for k, _, lang, *_ in texts[80:120]]) > 0.95
    labels = docs.select("doc_id", (F.col("lang") == "aa").cast("int").alias("quality"))
    scores = {r.doc_id: r.score for r in quality_scores(docs, fit_quality(docs, labels, learned)).collect()}
    assert np.mean([(scores[k] >= 0.5) == (lang == "aa") for k, _, lang, *_ in texts[80:120]]) > 0.95


def test_rare_languages_are_learned_and_copies_count_once(spark):
    sounds = {"aa": "aeiou", "zz": "zkxqw"}  # two made-up languages
    def text(lang):
        return " ".join("".join(RNG.choice(list(sounds[lang] + "rst"), 6)) for _ in range(20))
    often, rare = [text("aa") for _ in range(3000)], [text("zz") for _ in range(60)]
    made = [*((t, "aa") for t in [*often, *often[:1] * 2000]), *((t, "zz") for t in rare)]
    docs = spark.createDataFrame([(k, t, lang, "", "") for k, (t, lang) in enumerate(made)], SCHEMA)
    _, labels, hashes, languages = training_windows(docs, F.lit(True), 50, 6)
    assert languages == ["aa", "zz"]
    assert [len(set(hashes[labels == k])) for k in range(2)] == [50, 50]
    assert len(hashes) == 100
    new = spark.createDataFrame([(k, text("zz"), "", "", "") for k in range(50)], SCHEMA)
    found = predicted_languages(new, fit_languages(docs, F.lit(True), texts=50)).collect()
    assert np.mean([r.lang_pred == "zz" for r in found]) > 0.95


@pytest.mark.parametrize("labelled", [["en"], ["de", "en", "es", "fr"]])
def test_texts_in_unlabelled_languages_go(spark, small, labelled):
    docs = spark.read.parquet(f"{small}/documents.parquet").filter(F.col("lang").isin(labelled))
    foreign = ["Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw",
               "Все люди рождаются свободными и равными в своем достоинстве и правах",
               "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan",
               "人人生而自由，在尊严和权利上一律平等", "Όλοι οι άνθρωποι γεννιούνται ελεύθεροι"]
    clean = ["The end.", "in", "This is then the other one", "WHERE?", "on 12 34 56 78 90"]
    made = spark.createDataFrame([(-1 - k, t) for k, t in enumerate([*foreign, *clean])],
                                 "doc_id long, text string")
    kept = in_known_language(spark, docs.unionByName(made, allowMissingColumns=True), "")
    assert {r.text for r in kept.filter("doc_id < 0").collect()} == set(clean)
    lettered = docs.filter(F.col("text").rlike(r"\p{L}")).count()
    assert kept.filter("doc_id >= 0").count() == lettered
