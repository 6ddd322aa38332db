"""Reference SQL (DuckDB dialect) for the customer jobs; tests compare the two."""

from __future__ import annotations

from leadspark.plans.prioritize_sql import _PAD, nulled

_LINES = """lines AS (SELECT DISTINCT ON (rec_id) b.*, f.partition AS period FROM campaign_base b JOIN campaign_files f USING (file_id))"""

RECOVER_CUSTOMER_KEYS_SQL = f"""WITH raw AS (
      SELECT DISTINCT ON (rec_id) rec_id, partition, {nulled('key_value')} AS key, {nulled('codunicocli')} AS codunicocli FROM campaign_base),
    lines AS (SELECT rec_id, partition, key, {_PAD} AS code FROM raw),
    known AS (SELECT code, count(DISTINCT key) AS n, min(key) AS k FROM lines WHERE key <> '00000000' GROUP BY code)
SELECT rec_id, partition, l.code, CAST(coalesce(n, 0) AS BIGINT) AS keys_known, CASE WHEN n = 1 THEN k END AS recovered_key,
       CASE WHEN l.code IS NULL THEN 'no_code' WHEN n IS NULL THEN 'unknown' WHEN n = 1 THEN 'found' ELSE 'ambiguous' END AS status
FROM lines l LEFT JOIN known ON known.code = l.code WHERE key IS NULL OR key = '00000000'"""

CUSTOMER_HISTORY_FEATURES_SQL = f"""WITH {_LINES},
    keyed AS (SELECT rec_id, period, {nulled('key_value')} AS key, target,
                     CAST(left(period, 4) AS INTEGER) * 12 + CAST(right(period, 2) AS INTEGER) AS m FROM lines),
    months AS (SELECT DISTINCT key, period, m FROM keyed WHERE key IS NOT NULL),
    history AS (
      SELECT a.key, a.period, count(b.rec_id) AS prior_lines, count(DISTINCT b.period) AS prior_periods, count(b.target) AS prior_labelled,
             coalesce(count_if(b.target = 1), 0) AS prior_responses, a.m - max(b.m) AS months_since_last,
             a.m - max(CASE WHEN b.target = 1 THEN b.m END) AS months_since_response
      FROM months a LEFT JOIN keyed b ON b.key = a.key AND b.m < a.m GROUP BY a.key, a.period, a.m)
SELECT k.rec_id, k.period, prior_lines, prior_periods, prior_labelled, CAST(prior_responses AS BIGINT) AS prior_responses,
       months_since_last, months_since_response
FROM keyed k LEFT JOIN history h ON h.key = k.key AND h.period = k.period"""

SEGMENT_PERFORMANCE_SQL = f"""WITH {_LINES},
    scored AS (SELECT l.period, s.version_id, CAST(s.predictions AS DOUBLE) AS v, l.target,
                      CASE WHEN grp_campecs06m IN ('G1', 'G2', 'G3', 'G4') THEN grp_campecs06m ELSE 'other' END AS freshness,
                      CASE WHEN ent_1erlntcrallsfm01 = 'INTERBANK' THEN 'INTERBANK' ELSE 'OTRO' END AS entity
               FROM lines l JOIN period_scores s USING (rec_id)),
    own AS (SELECT * FROM scored JOIN (SELECT period, min(version_id) AS version_id FROM scored GROUP BY period) USING (period, version_id)
            WHERE target IS NOT NULL),
    segments AS (SELECT period, unnest([freshness, 'all']) AS freshness, entity, v, target FROM own),
    both_all AS (SELECT period, freshness, unnest([entity, 'all']) AS entity, v, target FROM segments),
    ranked AS (SELECT *, rank() OVER (PARTITION BY period, freshness, entity ORDER BY v)
                         + (count(*) OVER (PARTITION BY period, freshness, entity, v) - 1) / 2.0 AS r FROM both_all)
SELECT period, freshness, entity, count(*) AS labelled, CAST(sum(target) AS BIGINT) AS positives, sum(target) / count(*) AS response_rate,
       avg(v) AS prob_mean,
       CASE WHEN sum(target) BETWEEN 1 AND count(*) - 1
            THEN (sum(CASE WHEN target = 1 THEN r END) - sum(target) * (sum(target) + 1) / 2.0) / (sum(target) * (count(*) - sum(target))) END AS auc
FROM ranked GROUP BY ALL"""
