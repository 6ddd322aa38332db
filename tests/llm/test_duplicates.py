"""Near-duplicate operators against brute force on small rows, odd ones included."""

import random
import re

import numpy as np
import pytest

from leadspark.llm.components import connected_components
from leadspark.llm.embedding_dedup import near_duplicate_vectors
from leadspark.llm.line_dedup import drop_repeated_lines
from leadspark.llm.minhash_dedup import near_duplicates


def smallest_reachable(ids, links):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 120)] + [(5, 5), (101, 100)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    expected = smallest_reachable({x for link in links for x in link}, links)
    assert found == {k: v for k, v in expected.items() if k != v}


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def test_near_duplicates_equal_brute_force(spark):
    # Made-up texts: chains of copies, each a few words further from the first.
    rng = random.Random(5)
    words = [f"w{k}" for k in range(300)]
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "One"), (5, "one"), (6, "é é"), (7, "É é"), (8, "a b " * 50_000)]
    for start in range(100, 700, 60):
        text = rng.choices(words, k=80)
        for k in range(60):
            text = list(text) if k % 20 else rng.choices(words, k=80)
            text[rng.randrange(80)] = rng.choice(words)
            rows.append((start + k, " ".join(text)))
    for size in (2, 5):
        sets = {i: shingles(t, size) for i, t in rows}
        links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
        expected = smallest_reachable(sets, links)
        docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, kept int, bucket string")
        found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, shingle_words=size).collect()}
        assert found == {i: (len(sets[i]), expected[i], expected[i] == i) for i in sets}


def test_near_duplicates_of_repeated_and_missing_ids(spark):
    text = "one two three four five six"
    docs = spark.createDataFrame([(3, text), (3, text), (9, text), (None, text)], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.component_id) for r in near_duplicates(docs).collect())
    assert found == [(0, None), (3, 3), (3, 3), (9, 3)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    vectors = [(centres[k % 12] + rng.normal(size=16) * 0.12).tolist() for k in range(400)]
    rows = [(k, v, k % 3) for k, v in enumerate(vectors)]
    rows += [(1000 + k, vectors[0], 0) for k in range(30)]  # copies
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    rows += [(2000 + k, v, 0) for k, v in enumerate(odd)] + [(3000, vectors[0], None)]
    sound = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in rows if i < 2000}
    links = [(a, b) for a in sound for b in sound if a != b and sound[a][1] == sound[b][1] and sound[a][0] @ sound[b][0] >= 0.93]
    group = smallest_reachable([r[0] for r in rows], links)
    degree = {r[0]: 0 for r in rows}
    for a, _ in links:
        degree[a] += 1
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int, cell int")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(frame).collect()}
    assert found == {i: (degree[i], group[i], group[i] == i) for i in degree}
    assert near_duplicate_vectors(frame.limit(0)).count() == 0


@pytest.mark.parametrize("keep_first", [False, True])
def test_repeated_lines(spark, keep_first):
    rows = [(k, f"own line {k}\n  Shared\tLINE \nshared line\n\n{'also here' if k < 3 else k}") for k in range(5)]
    rows += [(10, None), (11, ""), (12, "shared\tline"), (None, "x\nSHARED\tline")]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, n_dropped int")
    found = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(docs, least_documents=5, keep_first=keep_first).collect()}
    for k in range(5):
        lines = rows[k][1].split("\n")
        left = [x for n, x in enumerate(lines) if n not in (1, 2) or keep_first and k == 0]
        assert found[k] == ("\n".join(left), 5, 5 - len(left))
    assert found[10] == found[11] == ("", 1, 0)
    assert found[12] == ("", 1, 1)
    assert found[None] == ("x", 2, 1)
    assert drop_repeated_lines(docs.limit(0)).count() == 0
