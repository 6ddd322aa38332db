"""Spot signatures against a plain loop, and the search by length classes against comparing all pairs."""

import random
import re

import pytest
from pyspark.sql import functions as F

from leadspark.llm.fingerprints import COMMON_WORDS, PICKED_WORDS, fingerprint, likeness, similar_documents


def plain_signatures(text, picked, chain=2):
    words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    content = [k for k, w in enumerate(words) if w not in COMMON_WORDS]
    found = set()
    for n, k in enumerate(content):
        if k and (words[k - 1] in COMMON_WORDS or words[k - 1] in picked):
            found.add((words[k - 1], *(words[j] for j in content[n : n + chain])))
    return found or ({tuple(words)} if words else set())


def made_texts():
    """Made-up prose, copies with edits, and odd texts."""
    rng = random.Random(2)
    words = [f"word{k}" for k in range(400)] + list(COMMON_WORDS[:20]) * 12
    rows = []
    for start in range(0, 120, 6):
        text = rng.choices(words, k=rng.choice([20, 90, 400]))
        for k in range(6):
            rows.append((start + k, " ".join(text)))
            text = list(text)
            for _ in range(max(1, len(text) // 40)):
                text[rng.randrange(len(text))] = rng.choice(words)
    odd = [None, "", " \n", "the", "The THE the", "one", "One, two!", "é ñ | ü", "menu | list | item | " * 30, "of gold " * 20_000]
    return rows + [(200 + k, x) for k, x in enumerate(odd)]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(*r, 0) for r in made_texts()], "doc_id long, text string, signature int").cache()


def test_signatures_equal_a_plain_loop(spark, texts):
    words = texts.select(F.explode(F.split(F.lower("text"), r"[^\p{L}\p{M}\p{N}]+")).alias("w")).distinct()
    picked = {r.w for r in words.where(F.pmod(F.xxhash64("w"), F.lit(PICKED_WORDS)) == 0).collect()}
    assert 20 < len(picked) < 90
    expected = {i: plain_signatures(t, picked) for i, t in made_texts()}
    found = {r.doc_id: r.found for r in texts.select("doc_id", fingerprint(F.col("text")).alias("found")).collect()}
    assert all(found[i] == sorted(set(found[i])) and len(found[i]) == len(expected[i]) for i in found)
    for a in expected:
        for b in (a + 1, a + 5):
            if b in expected:
                assert len(set(found[a]) & set(found[b])) == len(expected[a] & expected[b])


def test_search_finds_all_similar_pairs(spark, texts):
    sets = {r.doc_id: set(r.found) for r in texts.select("doc_id", fingerprint(F.col("text")).alias("found")).collect()}
    for least in (0.5, 0.8, 1.0):
        expected = {(a, b): len(x & y) / len(x | y) for a, x in sets.items() for b, y in sets.items() if a % 3 == 0 and x and len(x & y) >= least * len(x | y)}
        found = similar_documents(texts.where("doc_id % 3 = 0"), texts, least).collect()
        assert {(r.query_id, r.found_id): r.likeness for r in found} == pytest.approx(expected)
        assert len(found) == len(expected) > 40
    assert similar_documents(texts, texts.limit(0)).count() == 0


def test_search_by_missing_and_repeated_ids(spark):
    rows = [(None, "a house by the sea"), (1, "a house by the sea"), (1, "the road to nowhere"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.query_id, r.found_id, r.likeness) for r in similar_documents(docs, docs).collect()}
    assert found == {(None, None, 1.0), (None, 1, 1.0), (1, None, 1.0), (1, 1, 1.0)}


def test_likeness_is_pruned_by_size(spark):
    sets = spark.createDataFrame([([1, 2, 3, 4], [4]), ([1, 2], [1, 2]), ([], []), ([], [1]), ([1, 2, 3], [2, 3, 4])], "a array<long>, b array<long>")
    found = sets.select(likeness(F.col("a"), F.col("b")).alias("all"), likeness(F.col("a"), F.col("b"), 0.5).alias("near")).collect()
    assert [tuple(r) for r in found] == [(0.25, 0), (1, 1), (1, 1), (0, 0), (0.5, 0.5)]
