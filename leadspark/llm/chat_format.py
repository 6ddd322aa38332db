"""Turn reply trees into training conversations, with Spark's own functions only.

Each message names the message it answers. Repeated self-joins double the distance that a message
looks up its tree, so a thread of n replies takes log2(n) joins. Each tree's branches are then
ranked by the scores of their messages, and every chosen path becomes one text.

A turn is written as ``<|role|>`` role ``<|text|>`` text ``<|end|>``. A ``<|`` inside a role or text
gets a backslash between its characters, one more than it had, so no text can open or close a turn
and the original can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadspark.session import ensure_checkpoint_dir

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def thread_replies(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Messages of plain conversations as a reply tree: each row answers the one before it.

    Rows follow ``turn``; equal turns follow role and text, and null turns come first, so every row
    keeps a place. Adds ``message`` and ``answers``, both counted from 1; the first row answers null.
    """
    order = Window.partitionBy(conversation).orderBy(F.col(turn).asc_nulls_first(), "role", "text")
    message = F.row_number().over(order).cast("long")
    return rows.withColumn("message", message).withColumn("answers", F.when(F.col("message") > 1, F.col("message") - 1))


def best_paths(messages: DataFrame, tree: str, score: str | None = None, branches: int = 1) -> DataFrame:
    """The ``branches`` best root-to-leaf paths of each tree, one row per message on a path.

    ``messages`` holds ``message`` and ``answers``, unique within ``tree``. A path's rank is its mean
    message score (null counts as 0; without ``score`` all are equal), then its length, then its leaf.
    Returns ``tree``, ``leaf``, ``place`` (from 1) and ``message``. Replies to missing messages start
    trees of their own.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    own = F.coalesce(F.col(score).cast("double"), F.lit(0.0)) if score else F.lit(0.0)
    nodes = messages.select(F.col(tree).alias("tree"), "message", "answers", own.alias("score"))
    present = nodes.select("tree", F.col("message").alias("answers"), F.lit(True).alias("there"))
    # ``up`` is the message 2^k replies above; ``depth`` and ``total`` cover the stretch below it.
    step = nodes.join(present, ["tree", "answers"], "left").select(
        "tree", "message", F.when(F.col("there"), F.col("answers")).alias("up"), F.lit(1).cast("long").alias("depth"), F.col("score").alias("total")
    )
    step = step.checkpoint()
    answered = step.where("up is not null").selectExpr("tree", "up message").distinct()
    # Messages whose stretch has reached the root are settled and join no further.
    settled, rising, steps = step.where("up is null"), step.where("up is not null"), []
    while not rising.isEmpty():
        steps.append(rising)
        above = settled.unionAll(rising).selectExpr("tree", "message up", "up further", "depth more", "total added")
        step = (
            rising.join(above, ["tree", "up"])
            .selectExpr("tree", "message", "further up", "depth + more depth", "total + added total")
            .checkpoint()
        )
        settled, rising = settled.unionAll(step.where("up is null")), step.where("up is not null")
    leaves = settled.join(answered, ["tree", "message"], "left_anti")
    rank = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("depth")), F.desc("depth"), "message")
    path = leaves.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= branches).selectExpr("tree", "message leaf", "message", "depth place")
    # Each join adds the messages 2^k above those found so far, so every message is met once.
    for k, step in enumerate(steps):
        up = path.join(step.select("tree", "message", "up"), ["tree", "message"])
        path = path.unionByName(up.selectExpr("tree", "leaf", "up message", f"place - {2**k} place"))
        path = path.checkpoint()
    return path.withColumnRenamed("tree", tree)


def format_conversations(messages: DataFrame, tree: str = "conv_id", score: str | None = None, branches: int = 1) -> DataFrame:
    """One row per chosen path: ``tree``, ``leaf``, ``formatted``, and ``loss_spans``.

    ``messages`` also holds ``role`` and ``text``; null counts as empty. ``loss_spans`` lists the start
    and length, in characters of ``formatted``, of each assistant text as written there.
    """
    said = messages.select(tree, "message", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = (
        best_paths(messages, tree, score, branches)
        .join(said, [tree, "message"])
        .select(tree, "leaf", "place", F.concat(F.lit(ROLE), escape(F.col("role")), F.lit(TEXT)).alias("head"), escape(F.col("text")).alias("body"), (F.col("role") == "assistant").alias("learned"))
        .withColumns({"before": F.length("head"), "chars": F.length("body")})
    )
    order = Window.partitionBy(tree, "leaf").orderBy("place")
    whole = F.col("before") + F.col("chars") + len(END)
    start = F.sum(whole).over(order) - F.col("chars") - len(END)
    span = F.when(F.col("learned"), F.struct(start.alias("start"), F.col("chars").cast("long").alias("length")))
    return (
        turns.withColumn("span", span)
        .groupBy(tree, "leaf")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", F.concat("head", "body", F.lit(END)).alias("written")))).alias("turns"),
            F.sort_array(F.collect_list("span")).alias("loss_spans"),
        )
        .select(tree, "leaf", F.array_join("turns.written", "").alias("formatted"), "loss_spans")
    )


def read_turns(formatted: Column) -> Column:
    """The roles and texts that a formatted conversation holds, in order."""
    turns = F.slice(F.split(formatted, r"<\|role\|>"), 2, 1 << 30)
    return F.transform(
        turns,
        lambda x: F.struct(
            unescape(F.substring_index(x, TEXT, 1)).alias("role"),
            unescape(F.substring_index(F.substring_index(x, TEXT, -1), END, 1)).alias("text"),
        ),
    )


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(spans, lambda x: unescape(F.substring(formatted, (x["start"] + 1).cast("int"), x["length"].cast("int")))), "")
