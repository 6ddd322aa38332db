"""Reference SQL (DuckDB dialect) for the preparation jobs at their default parameters."""

from __future__ import annotations

from leadspark.config import ENTITY_INDICATORS, EXPECTED_COLUMNS, FEATURES, MODEL_INPUTS
from leadspark.plans.prioritize_sql import nulled, parsed

_TEXT = ("partition", "key_value", "codunicocli", "grp_campecs06m", "prob_value_contact", "monto", "ent_1erlntcrallsfm01")
_BUSINESS = _TEXT[:-1]


def _map(values: dict[str, str]) -> str:
    keys = ", ".join(f"'{k}'" for k in values)
    vals = ", ".join(values.values())
    return f"map([{keys}], [{vals}])"


def _feature(f: str) -> str:
    return f"coalesce({parsed(f, 'FLOAT')}, CAST(-9999999 AS FLOAT))"


def _shortest(x: str) -> str:
    """SQL for the shortest decimal text that reads back as the same float."""
    tries = [f"CASE WHEN CAST(printf('%.{p}g', {x}) AS FLOAT) = {x} THEN printf('%.{p}g', {x}) END" for p in range(1, 10)]
    return f"coalesce({', '.join(tries)})"


def _rounded(f: str) -> str:
    widened = f"CAST({_shortest(_feature(f))} AS DOUBLE)"
    return f"round_even({widened} * 10000, 0) / 10000"


_ALL = "lines AS (SELECT DISTINCT ON (rec_id) * FROM campaign_base)"
_HIST = """lines AS (SELECT DISTINCT ON (rec_id) b.*, f.file_name FROM campaign_base b JOIN campaign_files f USING (file_id)
                  WHERE f.mode = 'training')"""
_PERIOD = """lines AS (SELECT DISTINCT ON (rec_id) b.*, f.file_name FROM campaign_base b JOIN campaign_files f USING (file_id)
                    WHERE f.mode = 'inference' AND f.partition = '202612')"""
_INDICATORS = (
    "CAST(coalesce(ent_1erlntcrallsfm01 = 'INTERBANK', false) AS INTEGER) AS ent_1erlntcrallsfm01_INTERBANK, "
    "1 - CAST(coalesce(ent_1erlntcrallsfm01 = 'INTERBANK', false) AS INTEGER) AS ent_1erlntcrallsfm01_OTRO"
)

ENCODE_ENTITY_SQL = f"WITH {_ALL} SELECT rec_id, {_INDICATORS} FROM lines"

FRESHNESS_WEIGHT_SQL = f"""WITH {_ALL} SELECT rec_id, grp_campecs06m,
  CASE grp_campecs06m WHEN 'G1' THEN 0.066 WHEN 'G2' THEN 0.028 WHEN 'G3' THEN 0.022 WHEN 'G4' THEN 0.008
       ELSE 0.004 END::DOUBLE AS prob_frescura FROM lines"""

IMPUTE_BUSINESS_VALUES_SQL = f"""WITH {_ALL} SELECT rec_id,
  coalesce({parsed('prob_value_contact')}, 0.000001::DOUBLE) AS prob_value_contact,
  coalesce({parsed('monto')}, 0::DOUBLE) AS monto FROM lines"""

NORMALIZE_NULL_TOKENS_SQL = (
    f"WITH {_ALL} SELECT rec_id, "
    + ", ".join(f"{nulled(c)} AS {c}" for c in _TEXT)
    + f", {_map({f: nulled(f) for f in FEATURES})} AS features FROM lines"
)

PARSE_NUMERIC_FEATURES_SQL = (
    f"WITH {_ALL} SELECT rec_id, " + ", ".join(f"{_feature(f)} AS {f}" for f in FEATURES) + " FROM lines"
)

ROUND_MODEL_INPUTS_SQL = (
    f"WITH {_ALL} SELECT rec_id, {_map({f: _rounded(f) for f in FEATURES})} AS features, {_INDICATORS} FROM lines"
)

_RAW = (
    "SELECT rec_id, file_name, "
    + ", ".join(_TEXT)
    + f", {_map({f: f for f in FEATURES})} AS features, CAST(target AS INTEGER) AS target FROM lines"
)

SCAN_HISTORY_SQL = f"WITH {_HIST} {_RAW}"

SCAN_PERIOD_SQL = f"WITH {_PERIOD} {_RAW}"

SCAN_SCORES_SQL = """SELECT rec_id, CAST(predictions AS DOUBLE) AS predictions FROM period_scores
WHERE partition = '202612' AND version_id = (SELECT min(version_id) FROM period_scores WHERE partition = '202612')"""

CHECK_TRAINING_LABELS_SQL = f"""WITH {_HIST} SELECT CAST(count(*) AS BIGINT) AS lines,
  CAST(count_if(target = 1) AS BIGINT) AS positives, CAST(count_if(target = 0) AS BIGINT) AS negatives,
  CAST(count_if(target IS NULL) AS BIGINT) AS null_labels, CAST(count_if(target NOT IN (0, 1)) AS BIGINT) AS other_labels,
  count_if(target IS NULL) = 0 AND count_if(target NOT IN (0, 1)) = 0 AS ok FROM lines"""

_PREPARED = "[" + ", ".join(f"'{c}'" for c in MODEL_INPUTS) + "]"

FEATURE_ALIGNMENT_REPORT_SQL = f"""SELECT version_id, CAST(len(feature_columns) AS INTEGER) AS n_features,
  list_filter(feature_columns, lambda x: NOT list_contains({_PREPARED}, x)) AS missing,
  list_filter({_PREPARED}, lambda x: NOT list_contains(feature_columns, x)) AS extra,
  CAST(len(list_filter(feature_columns, lambda x: NOT list_contains({_PREPARED}, x))) AS INTEGER) AS n_missing,
  CAST(len(list_filter({_PREPARED}, lambda x: NOT list_contains(feature_columns, x))) AS INTEGER) AS n_extra
FROM model_registry"""

AUC_DECAY_SQL = """SELECT version_id, auc_train, auc_test,
  CASE WHEN auc_train IS NOT NULL AND auc_test IS NOT NULL AND auc_train <> 0
       THEN 100 * (auc_train - auc_test) / auc_train END AS decay_percent FROM model_registry"""

_LATEST = """latest AS (SELECT version_id, folder_name, try_strptime(folder_name, '%Y-%m-%d_%H-%M-%S') AS trained_at
                  FROM model_registry
                  WHERE regexp_full_match(folder_name, '\\d{4}-\\d{2}-\\d{2}_\\d{2}-\\d{2}-\\d{2}')
                    AND try_strptime(folder_name, '%Y-%m-%d_%H-%M-%S') IS NOT NULL
                  ORDER BY trained_at DESC, version_id DESC LIMIT 1)"""

LATEST_MODEL_SQL = f"WITH {_LATEST} SELECT * FROM latest"

_INPUTS = _map({**{f: _rounded(f) for f in FEATURES},
                **{c: f"CAST({c} AS DOUBLE)" for c in ENTITY_INDICATORS}})

ALIGN_TO_MODEL_FEATURES_SQL = f"""WITH {_LATEST}, {_PERIOD},
  enc AS (SELECT rec_id, {_INDICATORS}, {', '.join(f for f in FEATURES)} FROM lines),
  inputs AS (SELECT rec_id, {_INPUTS} AS m FROM enc),
  listed AS (SELECT unnest(feature_columns) AS feature, generate_subscripts(feature_columns, 1) AS position
             FROM model_registry WHERE version_id = (SELECT version_id FROM latest))
SELECT rec_id, CAST(position AS INTEGER) AS position, feature, coalesce(m[feature], 0::DOUBLE) AS value
FROM inputs, listed"""

_EXPECTED = "[" + ", ".join(f"'{c}'" for c in EXPECTED_COLUMNS) + "]"
_FEATS = "[" + ", ".join(f"'{c}'" for c in FEATURES) + "]"

RECONCILE_FILES_SQL = f"""WITH per_line AS (SELECT file_id, rec_id, count(*) AS copies, first(partition) AS lp
                                FROM campaign_base GROUP BY ALL),
  per_file AS (SELECT p.file_id, count(*) AS lines, sum(copies - 1) AS repeated,
                      count_if(lp IS NULL OR lp <> f.partition) AS misfiled
               FROM per_line p JOIN campaign_files f USING (file_id) GROUP BY 1)
SELECT f.file_id, f.file_name, f.partition, f.declared_rows, CAST(coalesce(lines, 0) AS BIGINT) AS lines,
  CAST(coalesce(repeated, 0) AS BIGINT) AS repeated, CAST(coalesce(misfiled, 0) AS BIGINT) AS misfiled,
  CAST(len(list_filter({_FEATS}, lambda x: NOT list_contains(f.header, x))) AS INTEGER) AS missing_features,
  CAST(len(list_filter(f.header, lambda x: NOT list_contains({_EXPECTED}, x))) AS INTEGER) AS extra_columns,
  f.declared_rows = coalesce(lines, 0) AS count_ok
FROM campaign_files f LEFT JOIN per_file USING (file_id)"""

VALIDATE_RAW_LINES_SQL = f"""WITH per_line AS (SELECT rec_id, count(*) AS copies, first(file_id) AS file_id, first(partition) AS lp,
                                first(key_value) AS k, first(target) AS t, first(monto) AS monto
                         FROM campaign_base GROUP BY rec_id),
  l AS (SELECT p.*, f.partition AS fp, f.mode FROM per_line p LEFT JOIN campaign_files f USING (file_id)),
  r AS (SELECT rec_id, file_id, CAST(copies AS BIGINT) AS copies, unnest([
          CASE WHEN copies > 1 THEN 'repeated' END,
          CASE WHEN lp IS NULL OR fp IS NULL OR lp <> fp THEN 'misfiled' END,
          CASE WHEN {nulled('k')} IS NULL THEN 'missing_key' END,
          CASE WHEN mode = 'training' AND t IS NULL THEN 'missing_label' END,
          CASE WHEN coalesce({parsed('monto')} <= -1, false) THEN 'amount_at_most_minus_one' END]) AS reason FROM l)
SELECT rec_id, file_id, reason, copies FROM r WHERE reason IS NOT NULL"""


def _quality_row(f: str) -> str:
    miss = f"({nulled(f)} IS NULL)"
    unparsable = f"(NOT {miss} AND {parsed(f)} IS NULL)"
    return (
        f"SELECT partition, '{f}' AS feature, CAST(count(*) AS BIGINT) AS lines, CAST(count_if({miss}) AS BIGINT) AS missing, "
        f"CAST(count_if({unparsable}) AS BIGINT) AS unparsable FROM lines GROUP BY partition"
    )


FEATURE_QUALITY_REPORT_SQL = (
    f"WITH {_ALL}, q AS ("
    + " UNION ALL ".join(_quality_row(f) for f in FEATURES)
    + ") SELECT partition, feature, lines, missing, unparsable, lines - missing - unparsable AS parsed, "
    "(missing + unparsable) / lines AS sentinel_share FROM q"
)

_SPLIT = """cls AS (SELECT target, count(*) AS c FROM lines GROUP BY target),
  tot AS (SELECT sum(c) AS n, CAST(ceil(33 * sum(c) / 100.0) AS BIGINT) AS t FROM cls),
  quota0 AS (SELECT target, c, (c * t) // n AS base, (c * t) % n AS rem, t FROM cls, tot),
  quota AS (SELECT target, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, target NULLS FIRST) <=
                                         (SELECT max(t) FROM quota0) - (SELECT sum(base) FROM quota0) THEN 1 ELSE 0 END AS q
            FROM quota0),
  ordered AS (SELECT l.*, row_number() OVER (PARTITION BY l.target ORDER BY md5('123:' || CAST(rec_id AS VARCHAR)), rec_id) AS r
              FROM lines l),
  split AS (SELECT o.*, CASE WHEN r <= q THEN 'test' ELSE 'train' END AS split FROM ordered o
            JOIN quota ON o.target IS NOT DISTINCT FROM quota.target)"""

STRATIFIED_SPLIT_SQL = f"WITH {_HIST}, {_SPLIT} SELECT rec_id, CAST(target AS INTEGER) AS target, split FROM split"

PREPARE_TRAINING_SETS_SQL = (
    f"WITH {_HIST}, {_SPLIT} SELECT rec_id, split, CAST(target AS INTEGER) AS target, "
    f"{_map({f: _feature(f) for f in FEATURES})} AS features, {_INDICATORS}, "
    + ", ".join(f"{nulled(c)} AS {c}" for c in _BUSINESS)
    + " FROM split"
)

PREPARE_PERIOD_SETS_SQL = (
    f"WITH {_PERIOD} SELECT rec_id, {_map({f: _feature(f) for f in FEATURES})} AS features, {_INDICATORS}, "
    + ", ".join(f"{nulled(c)} AS {c}" for c in _BUSINESS)
    + " FROM lines"
)

ALIGN_TRAIN_TEST_SQL = f"""WITH r AS ({ROUND_MODEL_INPUTS_SQL}), s AS ({STRATIFIED_SPLIT_SQL}),
    v AS (SELECT version_id, list_distinct(feature_columns) AS names FROM model_registry),
    few AS (SELECT 'train' AS split, names FROM v ORDER BY len(names), version_id LIMIT 1),
    most AS (SELECT 'test' AS split, names FROM v ORDER BY len(names) DESC, version_id LIMIT 1),
    own AS (SELECT * FROM few UNION ALL SELECT * FROM most),
    common AS (SELECT DISTINCT unnest(names) AS name FROM own),
    vals AS (SELECT rec_id, unnest(map_keys(features)) AS name, unnest(map_values(features)) AS value FROM r
             UNION ALL SELECT rec_id, 'ent_1erlntcrallsfm01_INTERBANK', ent_1erlntcrallsfm01_INTERBANK FROM r
             UNION ALL SELECT rec_id, 'ent_1erlntcrallsfm01_OTRO', ent_1erlntcrallsfm01_OTRO FROM r)
SELECT s.rec_id, s.split, list(CASE WHEN list_contains(own.names, c.name) THEN coalesce(x.value, 0.0) ELSE 0.0 END ORDER BY c.name) AS feature_values
FROM s JOIN own USING (split) CROSS JOIN common c LEFT JOIN vals x ON x.rec_id = s.rec_id AND x.name = c.name
GROUP BY s.rec_id, s.split"""
