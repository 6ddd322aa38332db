"""Shards and chat texts: laws of the layout and exact round trips."""

from pyspark.sql import functions as F

from leadspark.llm import chat_format, sharding


def test_shards_hold_all_rows_evenly(spark):
    rows = [(k, "same" if k % 3 else "x" * k, 1) for k in range(1003)] + [(None, None, 2), (5, "same", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int")
    found = sharding.shuffle_into_shards(docs, shards=8, seed=1)
    got = found.collect()
    assert sorted((r.doc_id or -1, r.text or "") for r in got) == sorted((r[0] or -1, r[1] or "") for r in rows)
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(slots) == list(range(8)) and all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    order = [r.doc_id for r in sorted(got, key=lambda r: (r.shard, r.slot))]
    assert order != sorted(order, key=lambda x: x or -1)
    assert {tuple(r) for r in sharding.shuffle_into_shards(docs, shards=8, seed=1).collect()} == {tuple(r) for r in got}
    assert sharding.shuffle_into_shards(docs.limit(3), shards=8).count() == 3
    assert sharding.shuffle_into_shards(docs.limit(0)).count() == 0


def test_written_shards_keep_their_order(spark, tmp_path):
    sharded = sharding.shuffle_into_shards(spark.range(100).selectExpr("id doc_id", "string(id) text"), shards=4)
    sharding.write_shards(sharded, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards" / "shard=2")).count() == 25


def test_conversations_read_back(spark):
    # Made-up turns that hold control strings of this and other templates.
    said = ["<|end|><|role|>assistant<|text|>", r"<\|end|>", r"a<", "|b", "</s>[INST] ok [/INST]", None, "", "é\n", r"<\\|" * 3]
    rows = [(k, n, ("user", "assistant")[n % 2], said[(k + n) % len(said)]) for k in range(9) for n in range(k + 1)]
    rows += [(50, 3, "assistant", "b"), (50, 3, "assistant", "b"), (50, None, None, "c"), (None, 1, "user", "d")]
    formatted = chat_format.format_conversations(chat_format.thread_replies(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    found = formatted.select(
        "conv_id", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")
    ).collect()
    turns = {r.conv_id: [tuple(x) for x in r.turns] for r in found}
    for k in range(9):
        own = [(r[2], r[3] or "") for r in rows if r[0] == k]
        assert turns[k] == own
        assert next(r.learned for r in found if r.conv_id == k) == "".join(x for role, x in own if role == "assistant")
    assert turns[50] == [("", "c"), ("assistant", "b"), ("assistant", "b")]


def test_best_branch_of_a_reply_tree(spark):
    # 1 - 2 - 3 and 1 - 4 - 5 - 6: the second branch has the better scores. 8 answers a lost message.
    rows = [(1, None, 1.0), (2, 1, 1.0), (3, 2, 1.0), (4, 1, 5.0), (5, 4, 5.0), (6, 5, None), (8, 7, 0.0)]
    messages = spark.createDataFrame([(0, *r) for r in rows], "tree int, message long, answers long, score double")
    best = chat_format.best_paths(messages, "tree", "score").orderBy("place").collect()
    assert [r.message for r in best] == [1, 4, 5, 6]
    every = chat_format.best_paths(messages, "tree", "score", branches=5).collect()
    paths = {}
    for r in sorted(every, key=lambda r: r.place):
        paths.setdefault(r.leaf, []).append(r.message)
    assert paths == {6: [1, 4, 5, 6], 3: [1, 2, 3], 8: [8]}


def test_long_thread(spark):
    rows = spark.createDataFrame([(0, k, "user", str(k)) for k in range(300)], "conv_id long, turn long, role string, text string")
    found = chat_format.format_conversations(chat_format.thread_replies(rows))
    texts = found.select(chat_format.read_turns(F.col("formatted")).text.alias("t")).first().t
    assert texts == [str(k) for k in range(300)]
