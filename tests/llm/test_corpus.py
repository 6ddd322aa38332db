"""Stages of the corpus pipeline on small made-up documents."""

import random

import corpus_pipeline


def test_shared_passages_stay_in_one_document(spark):
    rng = random.Random(11)

    def line(words):
        return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(words))

    passage, short = line(60), line(50)
    whole = f"{line(60)}\n{line(20)}"
    texts = {k: f"{line(90)}\n{short}\n{passage}" for k in (1, 2, 3)}
    texts |= {4: whole, 5: whole, 6: passage.upper(), 7: None}
    docs = spark.createDataFrame([(k, x, len(x or "")) for k, x in texts.items()], "doc_id long, text string, n_chars long")
    for stage in (corpus_pipeline.drop_repeated_lines, corpus_pipeline.drop_near_duplicates):
        docs = stage(spark, docs, "")
    found = {r.doc_id: (r.text, r.n_chars) for r in docs.collect()}
    expected = {1: texts[1], 2: texts[2].removesuffix("\n" + passage), 3: texts[3].removesuffix("\n" + passage), 4: whole, 7: ""}
    assert found == {k: (x, len(x)) for k, x in expected.items()}
