"""Delivered files against staged lines, with Python's own CSV reader as the reference."""

import csv
import io
from collections import Counter

from pyspark.sql import functions as F

from leadspark.config import FEATURES, LABEL, TEXT_COLUMNS
from leadspark.plans import storage

COLUMNS = (*TEXT_COLUMNS, *FEATURES, LABEL)


def lines_of(content):
    records = [r for r in csv.reader(io.StringIO(content.removeprefix("﻿"), newline="")) if r]
    return Counter(tuple((dict(zip(reversed(records[0]), reversed(r))).get(c) or None) for c in COLUMNS) for r in records[1:])


def test_differences_are_counted_and_set_aside(spark, sf0001, tmp_path):
    files = spark.read.parquet(f"{sf0001}/delivered_csv.parquet")
    base = spark.read.parquet(f"{sf0001}/campaign_base.parquet")
    some = base.join(files, "file_id", "left_semi").orderBy("rec_id").limit(1).first()
    # Made up: one line staged three times more, one with another amount, and a file without records.
    more = base.where(F.col("rec_id") == some.rec_id).dropDuplicates(["rec_id"])
    changed = base.withColumn("monto", F.when((F.col("rec_id") % 97 == 5) & F.col("monto").isNotNull(), F.concat("monto", F.lit(" "))).otherwise(F.col("monto")))
    for _ in range(3):
        changed = changed.unionByName(more)
    changed.write.parquet(str(tmp_path / "campaign_base.parquet"))
    files.unionByName(spark.createDataFrame([(-1, "empty.csv", "x\n")], files.schema)).write.parquet(str(tmp_path / "delivered_csv.parquet"))
    found = {r.file_id: r for r in storage.verify_load(spark, str(tmp_path), str(tmp_path / "out")).collect()}

    staged = {}
    for r in spark.read.parquet(str(tmp_path / "campaign_base.parquet")).select("file_id", *COLUMNS).collect():
        staged.setdefault(r.file_id, Counter())[tuple((None if x is None else str(x)) or None for x in r[1:])] += 1
    contents = {r.file_id: r.content for r in files.collect()}
    for file_id, content in contents.items():
        delivered, own, r = lines_of(content), staged.get(file_id, Counter()), found[file_id]
        both = (delivered & own).total()
        assert (r.csv_lines, r.staged_lines, r.matched) == (delivered.total(), own.total(), both)
        assert (r.only_delivered, r.only_staged, r.load_ok) == (delivered.total() - both, own.total() - both, delivered == own)
    assert len(found) == len(contents) + 1 and found[-1].csv_lines == 0 and found[-1].load_ok
    left = spark.read.parquet(str(tmp_path / "out" / "compared_lines")).where("side = 'only_staged'")
    assert left.agg(F.sum("copies_over")).first()[0] == sum(r.only_staged for r in found.values()) >= 3
    assert left.where("line is null").count() == 0


def test_lines_are_counted_without_their_text(spark):
    rows = [(1, ["a", None], 1), (1, ["a", None], 0), (1, ["a", None], 0), (1, ["a", "null"], 1), (1, ["a,", "b"], 1), (1, ["a", ",b"], 0), (2, ["a", None], 1)]
    counted = storage.copies_on_each_side(storage.with_digest(spark.createDataFrame(rows, "file_id long, line array<string>, delivered int")))
    assert counted.columns == ["file_id", "digest", "delivered", "staged"]
    assert sorted((r.file_id, r.delivered, r.staged) for r in counted.collect()) == [(1, 0, 1), (1, 1, 0), (1, 1, 0), (1, 1, 2), (2, 1, 0)]
