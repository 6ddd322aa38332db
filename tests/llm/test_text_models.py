"""Tokens against the tokenizers library, models on held-out texts, matches against plain search."""

import os
import random

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leadspark.llm import decontamination, language_id, secret_scan, toxicity
from leadspark.llm.bpe import Tokenizer, encode_and_decode

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def both():
    with open(FILE, encoding="utf-8") as file:
        return Tokenizer(file.read()), tokenizers.Tokenizer.from_file(FILE)


@settings(max_examples=150, deadline=None)
@given(st.text(st.characters(max_codepoint=0x24F), max_size=60), st.text("aehinorstu'", min_size=1, max_size=12), st.integers(1, 300))
def test_tokens_equal_the_library(both, text, part, times):
    own, library = both
    for x in (text, part * times, f"{text}<|endoftext|>{part}"):
        ids = library.encode(x, add_special_tokens=False).ids
        assert own.encode(x) == ids
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_long_random_words_pass_through_a_bounded_buffer(both):
    own, library = both
    rng = random.Random(2)
    for alphabet in ("ab", "the", "aeiou", "etaoinshrdlu"):
        word = "".join(rng.choices(alphabet, k=3000))
        assert own.encode(word) == library.encode(word, add_special_tokens=False).ids
    assert own.plain_text(own.encode("Ça va, well")).split() == ["ça", "va", ",", "well"]


def test_encoding_keeps_columns_and_odd_rows(spark, both):
    docs = spark.createDataFrame([(1, "Hello", 5), (None, None, 6), (1, "", 7)], "doc_id long, text string, token_ids int")
    found = encode_and_decode(docs, FILE).orderBy("doc_id", "text").collect()
    assert [r.asDict() for r in found] == [
        {"doc_id": None, "text": None, "token_ids": [], "decoded_text": ""},
        {"doc_id": 1, "text": "", "token_ids": [], "decoded_text": ""},
        {"doc_id": 1, "text": "Hello", "token_ids": both[1].encode("Hello").ids, "decoded_text": "hello</w>"},
    ]


def test_languages_of_held_out_texts(spark):
    # Made-up languages of different syllables.
    rng = random.Random(4)
    syllables = {"aa": ["ka", "to", "mi", "re"], "bb": ["sch", "ung", "ein", "ver"], "cc": ["жа", "ло", "ки", "не"]}
    rows = [(k, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(30)), lang) for k in range(120) for lang in syllables]
    rows += [(1000, None, "aa"), (1001, "12 .", "bb"), (1002, "kato", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.identify_languages(docs, learn=F.col("doc_id") % 4 != 2).join(docs.select("doc_id", "text", "lang"), "doc_id").collect()
    pairs = {(r.doc_id, r.lang_pred) for r in found}
    assert {(1000, "und"), (1001, "und"), (1002, "aa")} <= pairs
    texts = {r[1]: r[2] for r in rows[:360]}
    again = language_id.identify_languages(docs.drop("doc_id").withColumn("doc_id", F.col("text")), learn=F.crc32("text") % 2 == 0).collect()
    held = [r for r in again if r.held_out and r.doc_id in texts]
    assert held and all(r.lang_pred == texts[r.doc_id] and r.typical and r.score > 0.9 for r in held)
    assert {r.lang_pred for r in language_id.identify_languages(docs, learn=F.lit(False)).collect()} == {"und"}


def test_secrets_and_inferred_formats(spark):
    # All credentials here are made up for the test.
    rng = random.Random(6)
    keys = ["AKIA" + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=16)) for _ in range(200)]
    rows = [(k, f"é {key} end") for k, key in enumerate(keys)]
    rows += [(500, "BKIA" + keys[0][4:]), (501, "API_key = 'abcdefghijkl' token:short AKIA12"), (502, None), (503, "an-ordinary-hyphenated-word-1")]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[k] == [("access", 2, 22)] for k in range(200))
    assert found[500] == [("inferred", 0, 20)]
    assert found[501] == [("assign", 0, 23)]
    assert found[502] == found[503] == []


def test_secrets_glued_to_text(spark):
    # All credentials here are made up for the test.
    rng = random.Random(7)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    keys = ["".join(rng.choices(letters + "0123456789", k=16)) for _ in range(300)]
    prose = "the confirmation of an ordinary international conversation contains information for every organisation"
    rows = [(k, f"{prose} AKIA{key}") for k, key in enumerate(keys)]
    key, plain = "BKIA" + keys[0], "BKIAQXJWVZKQGXPJ"
    odd = [f"auth={key}", f"see {key}.", f"a/b?sig={key}&x", f"host.example/{key}", f"key {plain}", f"key {key[:14]}", "CONFIRMATION CONVERSATIONS, call 491234567890"]
    rows += [(1000 + k, x) for k, x in enumerate(odd)]
    found = {r.doc_id: [(s.kind, s.value) for s in r.secrets] for r in secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[k] == [("access", "AKIA" + x)] for k, x in enumerate(keys))
    assert [found[1000 + k] for k in range(len(odd))] == [[("inferred", x)] for x in (key, key, key, key, plain, key[:14])] + [[]]


def test_toxicity_of_held_out_texts(spark):
    # Made-up insults "grom..." and "zlat..." stand among neutral made-up words.
    rng = random.Random(8)
    words = ["".join(rng.choices(["ka", "to", "mi", "re", "lu", "ne"], k=3)) for _ in range(200)]

    def text(toxic, stem):
        own = rng.choices(words, k=40)
        return " ".join(own + [stem + rng.choice(["a", "en", "ix"]) for _ in range(3)] * toxic)

    rows = [(k, text(k % 5 == 0, "grom" if k % 2 else "zlat"), int(k % 5 == 0)) for k in range(900)]
    rows += [(1000, None, 1), (1001, "", None)]
    labelled = spark.createDataFrame(rows, "id long, text string, toxic int")
    scored = toxicity.score_toxicity(labelled.withColumn("score", F.lit("x")), labelled.where("id % 3 != 1")).collect()
    assert len(scored) == len(rows)
    assert all((r.score >= 0.7) == (r.toxic == 1) for r in scored if r.text)
    assert all(r.score < 0.7 for r in scored if not r.text)


def test_copies_of_long_toxic_texts_hide_no_terms(spark):
    # Made-up words: near copies of one long toxic text, and fewer toxic texts with the insult "grom".
    rng = random.Random(12)

    def words(n, letters, size=9):
        return ["".join(rng.choices(letters, k=size)) for _ in range(n)]

    long, common = words(3000, "abcdefgh"), words(200, "klmnop")
    texts = [(" ".join([*long, f"x{k}", *words(1, "xyz")]), 1) for k in range(60)]
    texts += [(" ".join([*rng.choices(common, k=30), *["grom"] * (k % 20 == 0)]), int(k % 20 == 0)) for k in range(600)]
    labelled = spark.createDataFrame(texts, "text string, toxic int")
    assert "grom" in {x.removesuffix("*") for x in toxicity.train(labelled)[0]}


def test_equal_texts_count_once(spark):
    # Made-up texts: the copies' own words are no evidence, as they all come from one text.
    rows = [(f"calm day {k}", 0) for k in range(50)] + [("odd words here", 1)] * 40 + [(f"grom again {k}", 1) for k in range(20)]
    places = toxicity.train(spark.createDataFrame(rows, "text string, toxic int"))[0]
    assert "grom" in {x.removesuffix("*") for x in places} and not {"odd", "words", "here"} & set(places)


def fewest_edits(pattern, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(pattern, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


@settings(max_examples=200, deadline=None)
@given(st.text("abc", min_size=1, max_size=10), st.text("abc", max_size=20))
def test_bit_parallel_distance(pattern, text):
    masks = {c: sum(1 << k for k, x in enumerate(pattern) if x == c) for c in pattern}
    assert decontamination.least_distance(masks, len(pattern), text)[0] == fewest_edits(pattern, text)


def test_benchmark_items_with_edits(spark):
    rng = random.Random(9)
    items = [(k, "".join(rng.choices("abcdefgh ", k=100)).strip()) for k in range(20)] + [(None, None), (21, " ")]
    rows = [(900, None), (901, "")]
    for k in range(100):
        letters = list(items[k % 20][1])
        for _ in range(k // 10):
            letters[rng.randrange(len(letters))] = rng.choice("xyz")
        rows.append((k, "start " + "".join(letters).upper().replace(" ", "\n ") + " end"))
    normal = decontamination.normalise
    expected = {(i, k) for i, t in rows for k, x in items[:20] if t and fewest_edits(normal(x), normal(t)) <= len(normal(x)) * 5 // 100}
    docs, table = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_items(docs, table).collect()} == expected
    clean = {r.doc_id for r in decontamination.drop_contaminated(docs, table).collect()}
    assert clean == {i for i, _ in rows} - {i for i, _ in expected}
    assert decontamination.find_benchmark_items(docs, table.limit(0)).count() == 0
