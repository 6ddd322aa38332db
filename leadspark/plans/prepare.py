"""Preparation jobs: from delivered text lines to typed, encoded model inputs.

Raw lines carry every value as text, with null spellings, junk and comma decimals. These
jobs normalise null tokens, parse the 58 numeric features (missing or unparsable values get
the sentinel), collapse and encode the lending entity, split the history lines by a seeded
stratified rule and lay the period's inputs out as a registered model expects them.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspark.config import (
    DEFAULT_SCORED_PERIOD,
    ENTITY_INDICATORS,
    EXPECTED_COLUMNS,
    FEATURES,
    LABEL,
    MODEL_INPUTS,
    SPLIT_SEED,
    TEST_SHARE_PERCENT,
    TEXT_COLUMNS,
)
from leadspark.functions import features as fx
from leadspark.functions.text import is_missing, is_number, null_if_token
from leadspark.operators.alignment import align_columns
from leadspark.operators.selection import values_at
from leadspark.plans.registry import latest_version
from leadspark.session import fresh_output_dir
from leadspark.sources.lines import all_lines, history_lines, period_lines
from leadspark.sources.scores import resolve_version
from leadspark.sources.tables import read_table

BUSINESS = ("partition", "key_value", "codunicocli", "grp_campecs06m", "prob_value_contact", "monto")


def _label() -> Column:
    return F.col(LABEL).cast("int").alias(LABEL)


def normalised_business() -> list[Column]:
    return [null_if_token(c).alias(c) for c in BUSINESS]


def parsed_feature_map() -> Column:
    return F.map_from_arrays(F.array(*[F.lit(f) for f in FEATURES]), fx.parsed_features())


def rounded_feature_map() -> Column:
    return F.map_from_arrays(F.array(*[F.lit(f) for f in FEATURES]), fx.rounded_features())


# Column-level jobs over every distinct line.


def encode_entity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entity indicator columns of every line: exactly one of INTERBANK or OTRO is 1."""
    return all_lines(spark, base_dir).select("rec_id", *fx.entity_indicators())


def freshness_weight(spark: SparkSession, base_dir: str) -> DataFrame:
    """Freshness weight of every line's campaign freshness group."""
    return all_lines(spark, base_dir).select("rec_id", "grp_campecs06m", fx.freshness_weight().alias("prob_frescura"))


def impute_business_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed contact probability and amount of every line, with fixed defaults."""
    return all_lines(spark, base_dir).select(
        "rec_id", fx.contact_probability().alias("prob_value_contact"), fx.amount().alias("monto")
    )


def normalize_null_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line's text columns and raw feature map with null tokens as real nulls."""
    return all_lines(spark, base_dir).select(
        "rec_id",
        *[null_if_token(c).alias(c) for c in TEXT_COLUMNS],
        fx.feature_map((f, null_if_token(f)) for f in FEATURES).alias("features"),
    )


def parse_numeric_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 58 features of every line as floats; missing or unparsable values get the sentinel."""
    return all_lines(spark, base_dir).select("rec_id", *[fx.parsed_feature(f).alias(f) for f in FEATURES])


def round_model_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model-input values of every line: features rounded to four decimals, integer indicators."""
    return all_lines(spark, base_dir).select(
        "rec_id", rounded_feature_map().alias("features"), *fx.entity_indicators()
    )


# Scans of delivered files.


def _raw_lines(lines: DataFrame) -> DataFrame:
    return lines.select(
        "rec_id",
        "file_name",
        *TEXT_COLUMNS,
        fx.raw_feature_map().alias("features"),
        _label(),
    )


def scan_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """All history lines with raw text, label and raw feature map; fails without training files."""
    return _raw_lines(history_lines(spark, base_dir))


def scan_period(spark: SparkSession, base_dir: str, period: str = DEFAULT_SCORED_PERIOD) -> DataFrame:
    """The lines of exactly one scored period's files; fails when the period has none."""
    return _raw_lines(period_lines(spark, base_dir, period))


def scan_scores(
    spark: SparkSession, base_dir: str, period: str = DEFAULT_SCORED_PERIOD, version: int | None = None
) -> DataFrame:
    """One version's handed-over scores of one period as a score vector keyed by line."""
    v = resolve_version(spark, base_dir, period, version)
    return (
        read_table(spark, base_dir, "period_scores")
        .filter((F.col("partition") == F.lit(str(period))) & (F.col("version_id") == F.lit(v)))
        .select("rec_id", F.col("predictions").cast("double").alias("predictions"))
    )


def check_training_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label counts of the history lines; evaluating ``ok`` fails when a label is null or not 0/1."""
    lines = history_lines(spark, base_dir)
    t = F.col(LABEL)
    counts = lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(t == 1).alias("positives"),
        F.count_if(t == 0).alias("negatives"),
        F.count_if(t.isNull()).alias("null_labels"),
        F.count_if(t.isNotNull() & ~t.isin(0, 1)).alias("other_labels"),
    )
    good = (F.col("null_labels") == 0) & (F.col("other_labels") == 0)
    ok = F.when(good, F.lit(True)).otherwise(
        F.raise_error(
            F.concat(
                F.lit("training lines without a usable label: "),
                F.col("null_labels").cast("string"), F.lit(" null, "),
                F.col("other_labels").cast("string"), F.lit(" other"),
            )
        )
    )
    return counts.select("lines", "positives", "negatives", "null_labels", "other_labels", ok.cast("boolean").alias("ok"))


# Stratified split.


def split_quotas(class_counts: list[tuple[int, int]], share_percent: int = TEST_SHARE_PERCENT) -> dict[int, int]:
    """Test rows per class: floor of the proportional share, leftovers by largest remainder.

    ``class_counts`` holds (label, lines). The test size is ``ceil(share * n / 100)``; ties
    between equal remainders go to the lower label.
    """
    n = sum(c for _, c in class_counts)
    test = -(-share_percent * n // 100)
    quotas = {label: c * test // n for label, c in class_counts} if n else {}
    left = test - sum(quotas.values())
    order = sorted(class_counts, key=lambda lc: (-(lc[1] * test % n), lc[0] is not None, lc[0] or 0))
    for label, _ in order[:left]:
        quotas[label] += 1
    return quotas


def with_split(lines: DataFrame, seed: int = SPLIT_SEED, share_percent: int = TEST_SHARE_PERCENT) -> DataFrame:
    """Adds ``split``: per class, lines ordered by md5('seed:' + rec_id) then rec_id; the first
    quota are ``test``, the rest ``train``.

    Only the last test line of each class is sought; every line is then compared with it, so none is
    sorted or sent anywhere. ``lines`` is evaluated once more to find them.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("rec_id").cast("string")))
    # The first 13 digits make a number that a double holds exactly.
    place = F.conv(F.substring(digest, 1, 13), 16, 10).cast("double")
    slim = lines.select(LABEL, "rec_id", digest.alias("digest"), place.alias("place")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # One row per label, a null label first.
        counts = [(r[LABEL], r["n"]) for r in slim.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n")).orderBy(F.col(LABEL).asc_nulls_first()).collect()]
        is_test = F.lit(False)
        for label, quota in split_quotas(counts, share_percent).items():
            if quota:
                own = slim.where(F.col(LABEL).eqNullSafe(F.lit(label)))
                last = values_at(own.select(F.array("place").alias("inputs")), 1, lambda _, quota=quota: [quota])[1][0][quota]
                # Lines that agree in 13 digits are very few.
                same = own.where(F.col("place") == last.value).orderBy("digest", "rec_id").select("digest", "rec_id").collect()[quota - last.first]
                before = (digest < same["digest"]) | ((digest == same["digest"]) & (F.col("rec_id") <= same["rec_id"]))
                is_test = is_test | (F.col(LABEL).eqNullSafe(F.lit(label)) & before)
    finally:
        slim.unpersist()
    return lines.withColumn("split", F.when(is_test, F.lit("test")).otherwise(F.lit("train")))


def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded 67/33 split of the history lines that keeps each label's share."""
    lines = history_lines(spark, base_dir).select("rec_id", _label())
    return with_split(lines).select("rec_id", LABEL, "split")


# Prepared model inputs.


def required_label() -> Column:
    t = F.col(LABEL)
    return F.when(t.isNotNull(), t.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit("history line "), F.col("rec_id").cast("string"), F.lit(" has no label")))
    ).cast("int").alias(LABEL)


def history_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """``rec_id, target, split`` of the history lines; fails when one has no label."""
    return with_split(history_lines(spark, base_dir).select("rec_id", required_label())).select("rec_id", LABEL, "split")


def training_sets(spark: SparkSession, base_dir: str, rounded: bool = False) -> DataFrame:
    """History lines as split, label, feature map, indicators and business columns.

    Only line ids and labels are sorted for the split; the features join it afterwards.
    """
    lines = history_lines(spark, base_dir).select(
        "rec_id",
        (rounded_feature_map() if rounded else parsed_feature_map()).alias("features"),
        *fx.entity_indicators(),
        *normalised_business(),
    )
    return lines.join(history_split(spark, base_dir), "rec_id").select(
        "rec_id", "split", LABEL, "features", *ENTITY_INDICATORS, *BUSINESS
    )


def write_training_sets(sets: DataFrame, out_dir: str) -> dict[str, str]:
    """Writes train and test model inputs (label first) and business tables, by split."""
    paths = {
        "model_inputs": os.path.join(out_dir, "model_inputs"),
        "business": os.path.join(out_dir, "business"),
    }
    sets.select(LABEL, "rec_id", "features", *ENTITY_INDICATORS, "split").write.partitionBy(
        "split"
    ).parquet(paths["model_inputs"])
    sets.select("rec_id", *BUSINESS, "split").write.partitionBy("split").parquet(paths["business"])
    return paths


def prepare_training_sets(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """History lines to cleaned, encoded, split model inputs; writes them and returns them."""
    out_dir = out_dir or fresh_output_dir(spark, "training_sets")
    sets = training_sets(spark, base_dir)
    staged = os.path.join(out_dir, "prepared")
    sets.write.parquet(staged)
    stored = spark.read.parquet(staged)
    write_training_sets(stored, out_dir)
    return stored


def period_sets(spark: SparkSession, base_dir: str, period: str = DEFAULT_SCORED_PERIOD, rounded: bool = False) -> DataFrame:
    """A scored period's lines as feature map, indicators and business columns."""
    return period_lines(spark, base_dir, period).select(
        "rec_id",
        (rounded_feature_map() if rounded else parsed_feature_map()).alias("features"),
        *fx.entity_indicators(),
        *normalised_business(),
    )


def write_period_sets(sets: DataFrame, out_dir: str, period: str) -> dict[str, str]:
    """Writes the feature and business tables partitioned by period, replacing only this period."""
    paths = {"features": os.path.join(out_dir, "features"), "business": os.path.join(out_dir, "business")}
    tagged = sets.withColumn("period", F.lit(str(period)))
    writer = {"partitionOverwriteMode": "dynamic"}
    tagged.select("rec_id", "features", *ENTITY_INDICATORS, "period").write.mode("overwrite").options(
        **writer
    ).partitionBy("period").parquet(paths["features"])
    tagged.select("rec_id", *BUSINESS, "period").write.mode("overwrite").options(**writer).partitionBy(
        "period"
    ).parquet(paths["business"])
    return paths


def prepare_period_sets(
    spark: SparkSession, base_dir: str, period: str = DEFAULT_SCORED_PERIOD, out_dir: str | None = None
) -> DataFrame:
    """One scored period's lines to cleaned, encoded inputs; writes them and returns them."""
    out_dir = out_dir or fresh_output_dir(spark, "period_sets")
    write_period_sets(period_sets(spark, base_dir, period), out_dir, period)
    return read_period_sets(spark, out_dir, period)


def read_period_sets(spark: SparkSession, out_dir: str, period: str) -> DataFrame:
    """One period's inputs as ``prepare_period_sets`` stored them."""
    features, business = (
        spark.read.parquet(os.path.join(out_dir, name)).filter(F.col("period") == str(period)).drop("period") for name in ("features", "business")
    )
    return features.join(business, "rec_id")


# Model registry reports.


def _registry(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "model_registry")


def feature_alignment_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per registered version: listed features the prepared inputs lack, and prepared inputs it ignores."""
    prepared = F.array(*[F.lit(c) for c in MODEL_INPUTS])
    listed = F.col("feature_columns")
    missing = F.filter(listed, lambda x: ~F.array_contains(prepared, x))
    extra = F.filter(prepared, lambda x: ~F.array_contains(listed, x))
    return _registry(spark, base_dir).select(
        "version_id",
        F.size(listed).cast("int").alias("n_features"),
        missing.alias("missing"),
        extra.alias("extra"),
        F.size(missing).cast("int").alias("n_missing"),
        F.size(extra).cast("int").alias("n_extra"),
    )


def auc_decay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overfitting decay ``100 (train - test) / train`` of each version's recorded AUCs."""
    tr, te = F.col("auc_train"), F.col("auc_test")
    decay = F.when(tr.isNotNull() & te.isNotNull() & (tr != 0), F.lit(100.0) * (tr - te) / tr)
    return _registry(spark, base_dir).select("version_id", "auc_train", "auc_test", decay.alias("decay_percent"))


def latest_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest version by the training time its folder name states; fails without one."""
    return latest_version(_registry(spark, base_dir))


def align_to_model_features(
    spark: SparkSession, base_dir: str, period: str = DEFAULT_SCORED_PERIOD, version: int | None = None
) -> DataFrame:
    """The period's rounded inputs laid out as the version's feature list; absent ones are 0."""
    registry = _registry(spark, base_dir)
    if version is None:
        version = latest_version(registry).first()["version_id"]
    row = registry.filter(F.col("version_id") == F.lit(int(version))).select("feature_columns").first()
    if row is None:
        raise LookupError(f"model version {version} is not registered")
    return aligned_long(period_sets(spark, base_dir, period, rounded=True), list(row["feature_columns"]))


def input_map() -> Column:
    """All prepared model inputs (rounded features and indicators) as one double map."""
    return F.map_concat(
        F.col("features"),
        fx.feature_map((c, F.col(c).cast("double")) for c in ENTITY_INDICATORS),
    )


def aligned_long(prepared: DataFrame, feature_columns: list[str]) -> DataFrame:
    """One row per line and listed feature: ``rec_id, position, feature, value`` (absent is 0)."""
    listed = F.array(*[F.lit(c) for c in feature_columns])
    exploded = prepared.select("rec_id", input_map().alias("_inputs"), F.posexplode(listed).alias("_pos", "feature"))
    return exploded.select(
        "rec_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "feature",
        F.coalesce(F.element_at(F.col("_inputs"), F.col("feature")), F.lit(0.0)).cast("double").alias("value"),
    )


def align_train_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and test lines prepared for different model versions, given the same inputs in the same order.

    The train lines have the inputs of the version with the fewest features, the test lines those of the
    version with the most.
    """
    listed = _registry(spark, base_dir).select("version_id", F.array_distinct("feature_columns").alias("names"))
    fewest, most = (listed.orderBy(order, "version_id").first()["names"] for order in (F.size("names"), -F.size("names")))
    inputs = {f: fx.rounded_feature(f) for f in FEATURES} | dict(zip(ENTITY_INDICATORS, fx.entity_indicators()))
    lines = with_split(history_lines(spark, base_dir))

    def prepared(split: str, names: list[str]) -> DataFrame:
        values = [inputs.get(c, F.lit(0)).cast("double").alias(c) for c in names]
        return lines.where(F.col("split") == split).select("rec_id", "split", *values)

    train, test = align_columns(prepared("train", fewest), prepared("test", most), ("rec_id", "split"))
    return train.unionAll(test).select("rec_id", "split", F.array(*[F.col(f"`{c}`") for c in train.columns[2:]]).alias("feature_values"))


def model_info(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the registry records of the newest version: accuracy, settings, features and libraries."""
    newest = latest_model(spark, base_dir)
    recorded = _registry(spark, base_dir).drop("folder_name", "trained_at")
    # The newest version is one row.
    return (
        recorded.join(F.broadcast(newest), "version_id")
        .join(auc_decay(spark, base_dir).select("version_id", "decay_percent"), "version_id")
        .select(
            "version_id", "folder_name", "trained_at", "model_name", "ml_name", "auc_train", "auc_test", "decay_percent",
            "best_auc_hpo", F.col("n_trials").cast("int"), "hyperparameters", "feature_columns", "library_versions",
        )
    )


# File reconciliation, validation and feature quality.


def reconcile_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each delivered file against its manifest row: lines, repeats, misfiled lines and header gaps."""
    files = read_table(spark, base_dir, "campaign_files")
    base = read_table(spark, base_dir, "campaign_base").select("rec_id", "file_id", F.col("partition").alias("_lp"))
    per_line = base.groupBy("file_id", "rec_id").agg(F.count(F.lit(1)).alias("_copies"), F.first("_lp").alias("_lp"))
    fp = files.select("file_id", F.col("partition").alias("_fp"))
    per_file = (
        per_line.join(fp, "file_id")
        .groupBy("file_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.col("_copies") - 1).alias("repeated"),
            F.count_if(F.col("_lp").isNull() | (F.col("_lp") != F.col("_fp"))).alias("misfiled"),
        )
    )
    expected = F.array(*[F.lit(c) for c in EXPECTED_COLUMNS])
    features = F.array(*[F.lit(c) for c in FEATURES])
    header = F.col("header")
    return (
        files.join(per_file, "file_id", "left")
        .fillna(0, ["lines", "repeated", "misfiled"])
        .select(
            "file_id",
            "file_name",
            "partition",
            "declared_rows",
            F.col("lines").cast("long"),
            F.col("repeated").cast("long"),
            F.col("misfiled").cast("long"),
            F.size(F.filter(features, lambda f: ~F.array_contains(header, f))).cast("int").alias("missing_features"),
            F.size(F.filter(header, lambda h: ~F.array_contains(expected, h))).cast("int").alias("extra_columns"),
            (F.col("declared_rows") == F.col("lines")).alias("count_ok"),
        )
    )


def validate_raw_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per line and broken input rule, with the times the line appears.

    Rules: repeated export, misfiled period, missing customer key, training line without a
    label and an amount at or below -1. The flagged lines are written under ``out_dir`` (a fresh
    folder by default), apart from the staged lines.
    """
    base = read_table(spark, base_dir, "campaign_base")
    per_line = base.groupBy("rec_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("file_id").alias("file_id"),
        F.first("partition").alias("_lp"),
        F.first("key_value").alias("_key"),
        F.first(LABEL).alias("_label"),
        F.first("monto").alias("_monto"),
    )
    files = read_table(spark, base_dir, "campaign_files").select("file_id", F.col("partition").alias("_fp"), "mode")
    lines = per_line.join(files, "file_id", "left")
    amount = F.when(is_number("_monto"), F.col("_monto").try_cast("double"))
    rules = [
        ("repeated", F.col("copies") > 1),
        ("misfiled", F.col("_lp").isNull() | F.col("_fp").isNull() | (F.col("_lp") != F.col("_fp"))),
        ("missing_key", is_missing("_key")),
        ("missing_label", (F.col("mode") == "training") & F.col("_label").isNull()),
        ("amount_at_most_minus_one", F.coalesce(amount <= -1, F.lit(False))),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda r: r.isNotNull())
    flagged = lines.select("rec_id", "file_id", F.explode(reasons).alias("reason"), F.col("copies").cast("long"))
    path = os.path.join(out_dir or fresh_output_dir(spark, "validate"), "flagged_lines")
    flagged.write.partitionBy("reason").parquet(path)
    return spark.read.schema(flagged.schema).parquet(path).select("rec_id", "file_id", "reason", "copies")


def feature_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per period and feature: lines, missing, unparsable and parsed values, and the sentinel share.

    One aggregation per period computes all 58 x 3 conditional counts at once; only that small
    result is unpivoted.
    """
    lines = all_lines(spark, base_dir)
    aggs = [F.count(F.lit(1)).alias("lines")]
    for f in FEATURES:
        miss = is_missing(f)
        aggs += [
            F.count_if(miss).alias(f"{f}__missing"),
            F.count_if(~miss & ~is_number(f)).alias(f"{f}__unparsable"),
        ]
    wide = lines.groupBy("partition").agg(*aggs)
    stack = ", ".join(f"'{f}', `{f}__missing`, `{f}__unparsable`" for f in FEATURES)
    long = wide.selectExpr("partition", "lines", f"stack({len(FEATURES)}, {stack}) AS (feature, missing, unparsable)")
    return long.select(
        "partition",
        "feature",
        F.col("lines").cast("long"),
        F.col("missing").cast("long"),
        F.col("unparsable").cast("long"),
        (F.col("lines") - F.col("missing") - F.col("unparsable")).cast("long").alias("parsed"),
        ((F.col("missing") + F.col("unparsable")) / F.col("lines")).alias("sentinel_share"),
    )

