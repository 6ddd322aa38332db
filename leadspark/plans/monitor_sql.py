"""Reference SQL (DuckDB dialect) for the monitoring jobs at their default parameters."""

from __future__ import annotations

from leadspark.config import FEATURES
from leadspark.plans.prioritize_sql import parsed

_P = "202611"


def _samples(period: str = _P) -> str:
    return f"""
    hist AS (SELECT DISTINCT rec_id FROM campaign_base JOIN campaign_files USING (file_id) WHERE mode = 'training'),
    plines AS (SELECT DISTINCT ON (rec_id) b.rec_id, b.target FROM campaign_base b JOIN campaign_files f USING (file_id)
               WHERE f.mode = 'inference' AND f.partition = '{period}'),
    ver AS (SELECT min(version_id) AS version_id FROM period_scores WHERE partition = '{period}'),
    base AS (SELECT CAST(predictions AS DOUBLE) AS v FROM period_scores WHERE rec_id IN (SELECT rec_id FROM hist)),
    act AS (SELECT s.rec_id, CAST(s.predictions AS DOUBLE) AS v, l.target FROM period_scores s JOIN ver USING (version_id)
            JOIN plines l USING (rec_id))"""


def psi_ctes(base: str = "base", act: str = "act", by: str | None = None) -> str:
    """CTEs ``qe`` (all quantile edges), ``edges`` (binning edges) and ``bins`` over two samples.

    With ``by``, both samples carry a grouping column ``g`` and everything is per group.
    """
    g = "g, " if by else ""
    gp = "PARTITION BY g " if by else ""
    gj = "USING (g)" if by else "ON TRUE"
    return f"""
    sorted AS (SELECT {g}v, CAST(row_number() OVER (ORDER BY {g}v) AS BIGINT) AS r FROM {base}),
    stats AS (SELECT {g}min(r) AS r0, count(*) AS n FROM sorted GROUP BY ALL),
    pos AS (SELECT {g}j, CAST(r0 + (j * (n - 1)) // 10 AS BIGINT) AS lo_r,
                   CAST(r0 + (j * (n - 1)) // 10 + CASE WHEN (j * (n - 1)) % 10 > 0 THEN 1 ELSE 0 END AS BIGINT) AS hi_r,
                   CAST((j * (n - 1)) % 10 AS DOUBLE) / 10 AS frac
            FROM stats, range(0, 11) t(j)),
    qe AS (SELECT {'p.g, ' if by else ''}p.j AS edge_no, a.v + (b.v - a.v) * p.frac AS edge FROM pos p
           JOIN sorted a ON a.r = p.lo_r JOIN sorted b ON b.r = p.hi_r),
    rng AS (SELECT {g}min(v) AS lo, max(v) AS hi FROM (SELECT {g}v FROM {base} UNION ALL SELECT {g}v FROM {act}) GROUP BY ALL),
    qarr AS (SELECT {g}list_sort(list_distinct(list(edge))) AS q FROM qe GROUP BY ALL),
    edges AS (SELECT {'r.g, ' if by else ''}CASE WHEN len(coalesce(q, [])) > 2 THEN q
                     ELSE [r.lo + (r.hi - r.lo) * CAST(j AS DOUBLE) / 10 FOR j IN range(0, 11)] END AS e
              FROM rng r LEFT JOIN qarr {gj}),
    bins AS (SELECT {'edges.g, ' if by else ''}CAST(i AS INTEGER) AS bin_no, e[i] AS lower, e[i + 1] AS upper
             FROM edges, range(1, 11) t(i) WHERE i < len(e)),
    binned_b AS (SELECT {'x.g, ' if by else ''}CASE WHEN v >= e[1] AND v <= e[len(e)]
                        THEN 1 + len(list_filter(e[2:len(e) - 1], lambda y: v >= y)) END AS bin_no
                 FROM {base} x {'JOIN edges USING (g)' if by else ', edges'}),
    binned_a AS (SELECT {'x.g, ' if by else ''}CASE WHEN v >= e[1] AND v <= e[len(e)]
                        THEN 1 + len(list_filter(e[2:len(e) - 1], lambda y: v >= y)) END AS bin_no
                 FROM {act} x {'JOIN edges USING (g)' if by else ', edges'}),
    cb AS (SELECT {g}bin_no, count(*) AS c FROM binned_b WHERE bin_no IS NOT NULL GROUP BY ALL),
    ca AS (SELECT {g}bin_no, count(*) AS c FROM binned_a WHERE bin_no IS NOT NULL GROUP BY ALL),
    counted AS (SELECT {'bins.g, ' if by else ''}bins.bin_no, lower, upper, coalesce(cb.c, 0) AS expected_count,
                       coalesce(ca.c, 0) AS actual_count
                FROM bins LEFT JOIN cb ON cb.bin_no = bins.bin_no {'AND cb.g = bins.g' if by else ''}
                LEFT JOIN ca ON ca.bin_no = bins.bin_no {'AND ca.g = bins.g' if by else ''}),
    shared AS (SELECT *, greatest(expected_count / greatest(sum(expected_count) OVER ({gp}), 1), 0.000001) AS expected_share,
                         greatest(actual_count / greatest(sum(actual_count) OVER ({gp}), 1), 0.000001) AS actual_share
               FROM counted),
    psi AS (SELECT {g}sum((actual_share - expected_share) * ln(actual_share / expected_share)) AS psi,
                   CAST(sum(expected_count) AS BIGINT) AS expected_in_range,
                   CAST(sum(actual_count) AS BIGINT) AS actual_in_range
            FROM shared GROUP BY ALL),
    outside AS (SELECT {g}CAST(count(*) AS BIGINT) AS actual_out_of_range FROM binned_a WHERE bin_no IS NULL GROUP BY ALL)"""


def _flag(col: str) -> str:
    return f"CASE WHEN {col} < 0.10 THEN 'OK' WHEN {col} < 0.25 THEN 'WARN' ELSE 'ALERT' END"


def _auc_ctes(src: str, score: str = "v", by: str = "") -> str:
    g = f"{by}, " if by else ""
    gp = f"PARTITION BY {by} " if by else ""
    return f"""
    per AS (SELECT {g}{score} AS s, count_if(target = 1) AS p, count_if(target = 0) AS q FROM {src} GROUP BY ALL),
    cum AS (SELECT *, coalesce(sum(q) OVER ({gp}ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS b FROM per),
    auc AS (SELECT {g}CAST(sum(p) AS BIGINT) AS positives, CAST(sum(q) AS BIGINT) AS negatives,
                   CASE WHEN sum(p) > 0 AND sum(q) > 0 THEN sum(p * (b + q / 2.0)) / (sum(p) * sum(q)) END AS auc
            FROM cum GROUP BY ALL)"""


_LABELLED = "lab AS (SELECT * FROM act WHERE target IS NOT NULL)"

ATTACH_LABELS_SQL = f"WITH {_samples()} SELECT rec_id, v AS predictions, CAST(target AS INTEGER) AS target FROM act"

SCAN_PERIOD_LABELS_SQL = (
    f"WITH {_samples()} SELECT rec_id, CAST(target AS INTEGER) AS target FROM plines WHERE target IS NOT NULL"
)

ROC_AUC_SQL = f"""WITH {_samples()}, {_LABELLED}, {_auc_ctes('lab')}
SELECT (SELECT auc FROM auc) AS auc, coalesce((SELECT positives FROM auc), 0) AS positives,
       coalesce((SELECT negatives FROM auc), 0) AS negatives"""

RECALL_AT_THRESHOLD_SQL = f"""WITH {_samples()}, {_LABELLED}
SELECT CASE WHEN count(*) = 0 THEN NULL WHEN count_if(target = 1) = 0 THEN 0.0
            ELSE count_if(target = 1 AND v >= 0.5) / count_if(target = 1) END AS recall_at_50,
       CAST(count_if(target = 1) AS BIGINT) AS positives FROM lab"""

_DECILED = """dec AS (SELECT rec_id, v, target, row_number() OVER (ORDER BY v DESC, rec_id) AS r, count(*) OVER () AS n FROM lab),
    deciled AS (SELECT rec_id, v AS predictions, CAST(target AS INTEGER) AS target,
                       CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, (10 * (r - 1) + (n - 1) - 1) // (n - 1)) END AS INTEGER) AS decil
                FROM dec),
    counts AS (SELECT CAST(d.i AS INTEGER) AS decil, CAST(count(x.rec_id) AS BIGINT) AS clientes,
                      CAST(count_if(x.target = 1) AS BIGINT) AS positivos_decil
               FROM range(1, 11) d(i) LEFT JOIN deciled x ON x.decil = d.i
               WHERE (SELECT count(*) FROM lab) > 0 GROUP BY 1)"""

SCORE_DECILES_SQL = f"WITH {_samples()}, {_LABELLED}, {_DECILED} SELECT * FROM deciled"

DECILE_COUNTS_SQL = f"WITH {_samples()}, {_LABELLED}, {_DECILED} SELECT * FROM counts"

RECALL_BY_DECILE_SQL = f"""WITH {_samples()}, {_LABELLED}, {_DECILED}
SELECT decil, clientes, positivos_decil,
       CASE WHEN sum(positivos_decil) OVER () > 0
            THEN sum(positivos_decil) OVER (ORDER BY decil) / sum(positivos_decil) OVER () ELSE 0.0 END AS recall_acumulado
FROM counts"""

QUANTILE_EDGES_SQL = f"""WITH {_samples()}, {psi_ctes()}
SELECT CAST(row_number() OVER (ORDER BY edge) AS INTEGER) AS edge_no, edge FROM (SELECT DISTINCT edge FROM qe)"""

EQUAL_WIDTH_EDGES_SQL = f"""WITH {_samples()}, {psi_ctes()}
SELECT CAST(j AS INTEGER) AS edge_no, lo + (hi - lo) * CAST(j AS DOUBLE) / 10 AS edge FROM rng, range(0, 11) t(j)"""

PSI_BIN_SHARES_SQL = f"""WITH {_samples()}, {psi_ctes()}
SELECT bin_no, lower, upper, CAST(expected_count AS BIGINT) AS expected_count, CAST(actual_count AS BIGINT) AS actual_count,
       expected_share, actual_share FROM shared"""

PSI_SCORE_SQL = f"""WITH {_samples()}, {psi_ctes()}
SELECT psi, expected_in_range, actual_in_range, coalesce((SELECT actual_out_of_range FROM outside), 0) AS actual_out_of_range
FROM psi"""

DRIFT_STATUS_SQL = f"""WITH {_samples()}, {psi_ctes()}
SELECT psi AS psi_score, {_flag('psi')} AS psi_flag, psi >= 0.25 AS requires_retraining FROM psi"""

MONITOR_PERIOD_SQL = f"""WITH {_samples()}, {psi_ctes()}, {_LABELLED}, {_auc_ctes('lab')}
SELECT psi AS psi_score, {_flag('psi')} AS psi_flag, psi >= 0.25 AS requires_retraining,
       coalesce((SELECT actual_out_of_range FROM outside), 0) AS actual_out_of_range,
       CAST((SELECT count(*) FROM lab) AS BIGINT) AS labelled,
       (SELECT auc FROM auc) AS auc,
       (SELECT CASE WHEN count(*) = 0 THEN NULL WHEN count_if(target = 1) = 0 THEN 0.0
                    ELSE count_if(target = 1 AND v >= 0.5) / count_if(target = 1) END FROM lab) AS recall_at_50
FROM psi"""

SCORE_SUMMARY_SQL = """SELECT version_id, partition, CAST(count(*) AS BIGINT) AS rows_scored, avg(predictions) AS score_mean,
       CAST(min(predictions) AS DOUBLE) AS score_min, CAST(max(predictions) AS DOUBLE) AS score_max
FROM period_scores GROUP BY ALL"""

PSI_BY_PERIOD_SQL = f"""WITH base AS (SELECT CAST(predictions AS DOUBLE) AS v FROM period_scores
                      WHERE partition BETWEEN '202501' AND '202603'),
    act AS (SELECT partition || '|' || version_id AS g, CAST(predictions AS DOUBLE) AS v FROM period_scores),
    base_g AS (SELECT g, v FROM base, (SELECT DISTINCT g FROM act)),
    {psi_ctes('base_g', 'act', 'g')}
SELECT split_part(g, '|', 1) AS partition, CAST(split_part(g, '|', 2) AS BIGINT) AS version_id,
       CAST((SELECT count(*) FROM act a WHERE a.g = psi.g) AS BIGINT) AS rows, psi AS psi_score, {_flag('psi')} AS psi_flag
FROM psi"""

AUC_BY_PERIOD_SQL = f"""WITH lab_ids AS (SELECT DISTINCT rec_id, target FROM campaign_base WHERE target IS NOT NULL),
    src AS (SELECT s.partition || '|' || s.version_id AS g, CAST(s.predictions AS DOUBLE) AS v, l.target
            FROM period_scores s JOIN lab_ids l USING (rec_id)),
    {_auc_ctes('src', 'v', 'g')}
SELECT split_part(a.g, '|', 1) AS partition, CAST(split_part(a.g, '|', 2) AS BIGINT) AS version_id,
       CAST(r.labelled AS BIGINT) AS labelled, a.positives, a.auc, r.recall_at_50
FROM auc a JOIN (SELECT g, count(*) AS labelled,
                        CASE WHEN count_if(target = 1) = 0 THEN 0.0
                             ELSE count_if(target = 1 AND v >= 0.5) / count_if(target = 1) END AS recall_at_50
                 FROM src GROUP BY g) r USING (g)"""

CHAMPION_CHALLENGER_SQL = f"""WITH pairs AS (SELECT partition, min(version_id) AS champion_version, max(version_id) AS challenger_version
                   FROM period_scores GROUP BY partition HAVING count(DISTINCT version_id) >= 2),
    common AS (SELECT p.partition AS g, a.rec_id, CAST(a.predictions AS DOUBLE) AS champ, CAST(b.predictions AS DOUBLE) AS chall
               FROM pairs p JOIN period_scores a ON a.partition = p.partition AND a.version_id = p.champion_version
               JOIN period_scores b ON b.partition = p.partition AND b.version_id = p.challenger_version AND b.rec_id = a.rec_id),
    lab_ids AS (SELECT DISTINCT rec_id, target FROM campaign_base WHERE target IS NOT NULL),
    labelled AS (SELECT c.*, l.target FROM common c JOIN lab_ids l USING (rec_id)),
    base AS (SELECT g, champ AS v FROM common),
    act AS (SELECT g, chall AS v FROM common),
    {psi_ctes('base', 'act', 'g')},
    auc_a AS (SELECT g, CASE WHEN sum(p) > 0 AND sum(q) > 0 THEN sum(p * (b + q / 2.0)) / (sum(p) * sum(q)) END AS auc
              FROM (SELECT *, coalesce(sum(q) OVER (PARTITION BY g ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS b
                    FROM (SELECT g, champ AS s, count_if(target = 1) AS p, count_if(target = 0) AS q FROM labelled GROUP BY ALL))
              GROUP BY g),
    auc_b AS (SELECT g, CASE WHEN sum(p) > 0 AND sum(q) > 0 THEN sum(p * (b + q / 2.0)) / (sum(p) * sum(q)) END AS auc
              FROM (SELECT *, coalesce(sum(q) OVER (PARTITION BY g ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS b
                    FROM (SELECT g, chall AS s, count_if(target = 1) AS p, count_if(target = 0) AS q FROM labelled GROUP BY ALL))
              GROUP BY g)
SELECT p.partition, p.champion_version, p.challenger_version,
       CAST((SELECT count(*) FROM common c WHERE c.g = p.partition) AS BIGINT) AS common_lines,
       a.auc AS champion_auc, b.auc AS challenger_auc, psi.psi AS psi_challenger_vs_champion
FROM pairs p LEFT JOIN auc_a a ON a.g = p.partition LEFT JOIN auc_b b ON b.g = p.partition
LEFT JOIN psi ON psi.g = p.partition"""


def _feature_values(lines: str) -> str:
    cols = ", ".join(FEATURES)
    raw = f"(SELECT rec_id, {cols} FROM {lines}) UNPIVOT INCLUDE NULLS (raw FOR g IN ({cols}))"
    value = f"CAST(coalesce({parsed('raw', 'FLOAT')}, CAST(-9999999 AS FLOAT)) AS DOUBLE)"
    return f"SELECT rec_id, g, {value} AS v FROM {raw}"


FEATURE_PSI_SQL = f"""WITH hist AS (SELECT DISTINCT ON (rec_id) b.* FROM campaign_base b JOIN campaign_files f USING (file_id)
                   WHERE f.mode = 'training'),
    per AS (SELECT DISTINCT ON (rec_id) b.* FROM campaign_base b JOIN campaign_files f USING (file_id)
            WHERE f.mode = 'inference' AND f.partition = '202612'),
    base AS MATERIALIZED ({_feature_values('hist')}),
    act AS MATERIALIZED ({_feature_values('per')}),
    {psi_ctes('base', 'act', 'g')}
SELECT g AS feature, psi, {_flag('psi')} AS psi_flag FROM psi"""


RETRAIN_DECISIONS_SQL = f"""WITH hist AS (SELECT DISTINCT rec_id FROM campaign_base JOIN campaign_files USING (file_id) WHERE mode = 'training'),
    base0 AS (SELECT CAST(predictions AS DOUBLE) AS v FROM period_scores WHERE rec_id IN (SELECT rec_id FROM hist)),
    req AS (SELECT DISTINCT partition AS g FROM run_requests),
    has AS (SELECT DISTINCT partition AS g FROM campaign_files WHERE mode = 'inference' AND partition IN (SELECT g FROM req)),
    lines AS (SELECT DISTINCT f.partition AS g, b.rec_id FROM campaign_base b JOIN campaign_files f USING (file_id)
              WHERE f.mode = 'inference' AND f.partition IN (SELECT g FROM has)),
    champ AS (SELECT partition AS g, min(version_id) AS version_id FROM period_scores WHERE partition IN (SELECT g FROM has) GROUP BY 1),
    act AS (SELECT l.g, CAST(s.predictions AS DOUBLE) AS v FROM lines l JOIN champ c USING (g)
            JOIN period_scores s ON s.rec_id = l.rec_id AND s.version_id = c.version_id),
    base AS (SELECT g, v FROM base0, (SELECT DISTINCT g FROM act)),
    {psi_ctes('base', 'act', 'g')}
SELECT r.run_id, r.partition, CASE WHEN h.g IS NULL THEN 'no_period_files' ELSE 'ok' END AS status,
       CASE WHEN h.g IS NOT NULL THEN psi.psi END AS psi_score,
       (CASE WHEN h.g IS NOT NULL THEN psi.psi END) >= r.psi_threshold AS requires_retraining,
       coalesce(((CASE WHEN h.g IS NOT NULL THEN psi.psi END) >= r.psi_threshold) AND r.auto_retrain, false) AS retrain,
       'scr_' || replace(lower(r.table_name), ' ', '_') || '_' || r.partition || '.txt' AS delivery_file
FROM run_requests r LEFT JOIN has h ON h.g = r.partition LEFT JOIN psi ON psi.g = r.partition"""
