"""Reference SQL (DuckDB dialect) for the prioritisation jobs at their default parameters.

Each statement reads the tables as views named after them and states, in plain SQL, what
the matching Spark job returns; tests compare the two.
"""

from __future__ import annotations

from leadspark.config import NULL_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
_NUMBER = r"^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))$"


def nulled(col: str) -> str:
    """SQL for a text column with null tokens as null."""
    return f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END"


def parsed(col: str, dtype: str = "DOUBLE") -> str:
    """SQL for a text column's numeric value, null when it is not a number."""
    t = rf"regexp_replace({col}, '^\s+|\s+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({t}, '{_NUMBER}') THEN TRY_CAST({t} AS {dtype}) END"


def period_lines_cte(period: str) -> str:
    return f"""
    files AS (SELECT file_id FROM campaign_files WHERE mode = 'inference' AND partition = '{period}'),
    lines AS (SELECT DISTINCT ON (rec_id) b.* FROM campaign_base b JOIN files USING (file_id))"""


def scored_cte(period: str, version: str = "min") -> str:
    return f"""{period_lines_cte(period)},
    v AS (SELECT {version}(version_id) AS version_id FROM period_scores WHERE partition = '{period}'),
    s AS (SELECT rec_id, predictions FROM period_scores JOIN v USING (version_id)),
    scored AS (
      SELECT l.rec_id,
             {nulled('l.partition')} AS partition,
             {nulled('l.key_value')} AS key_value,
             {nulled('l.codunicocli')} AS codunicocli,
             CAST(s.predictions AS DOUBLE) AS prob,
             coalesce({parsed('l.prob_value_contact')}, CAST(0.000001 AS DOUBLE)) AS prob_value_contact,
             coalesce({parsed('l.monto')}, CAST(0 AS DOUBLE)) AS monto,
             CASE l.grp_campecs06m WHEN 'G1' THEN CAST(0.066 AS DOUBLE) WHEN 'G2' THEN CAST(0.028 AS DOUBLE)
                  WHEN 'G3' THEN CAST(0.022 AS DOUBLE) WHEN 'G4' THEN CAST(0.008 AS DOUBLE)
                  ELSE CAST(0.004 AS DOUBLE) END AS prob_frescura
      FROM lines l JOIN s USING (rec_id)),
    tlv AS (
      SELECT *, CASE WHEN monto > -1 THEN ((prob * prob_value_contact) * ln(monto + 1)) * prob_frescura END
                AS puntuacion_tlv
      FROM scored),
    ranked AS (
      SELECT *, CASE WHEN puntuacion_tlv IS NOT NULL THEN
                  row_number() OVER (PARTITION BY puntuacion_tlv IS NULL ORDER BY puntuacion_tlv, rec_id) END AS tlv_rank,
                count(puntuacion_tlv) OVER () AS n
      FROM tlv),
    grouped AS (
      SELECT *, CASE WHEN tlv_rank IS NOT NULL THEN CAST(10
                  - (CASE WHEN 1000 * (tlv_rank - 1) > 35 * (n - 1) THEN 1 ELSE 0 END)
                  - (CASE WHEN 1000 * (tlv_rank - 1) > 87 * (n - 1) THEN 1 ELSE 0 END)
                  - (CASE WHEN 1000 * (tlv_rank - 1) > 237 * (n - 1) THEN 1 ELSE 0 END)
                  - (CASE WHEN 1000 * (tlv_rank - 1) > 393 * (n - 1) THEN 1 ELSE 0 END)
                  - (CASE WHEN 1000 * (tlv_rank - 1) > 529 * (n - 1) THEN 1 ELSE 0 END)
                  - (CASE WHEN 1000 * (tlv_rank - 1) > 664 * (n - 1) THEN 1 ELSE 0 END)
                  - (CASE WHEN 1000 * (tlv_rank - 1) > 787 * (n - 1) THEN 1 ELSE 0 END)
                  - (CASE WHEN 1000 * (tlv_rank - 1) > 862 * (n - 1) THEN 1 ELSE 0 END)
                  - (CASE WHEN 1000 * (tlv_rank - 1) > 950 * (n - 1) THEN 1 ELSE 0 END) AS INTEGER) END
                AS grupo_ejec_tlv
      FROM ranked),
    best AS (
      SELECT * FROM grouped WHERE puntuacion_tlv IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY key_value ORDER BY puntuacion_tlv DESC, rec_id) = 1),
    ordered AS (
      SELECT *, row_number() OVER (ORDER BY puntuacion_tlv DESC, rec_id) AS orden FROM best)"""


_P = "202612"

ATTACH_SCORES_SQL = f"WITH {scored_cte(_P)} SELECT rec_id, partition, key_value, prob FROM scored"

TLV_SCORE_SQL = (
    f"WITH {scored_cte(_P)} "
    "SELECT rec_id, prob, prob_value_contact, monto, prob_frescura, puntuacion_tlv FROM tlv"
)

ORDINAL_RANK_TLV_SQL = f"WITH {scored_cte(_P)} SELECT rec_id, puntuacion_tlv, tlv_rank FROM ranked"

EXECUTION_GROUPS_SQL = f"WITH {scored_cte(_P)} SELECT rec_id, puntuacion_tlv, grupo_ejec_tlv FROM grouped"

BEST_PER_CUSTOMER_SQL = f"WITH {scored_cte(_P)} SELECT key_value, rec_id, puntuacion_tlv FROM best"

CONTACT_ORDER_SQL = f"WITH {scored_cte(_P)} SELECT orden, key_value, rec_id, puntuacion_tlv FROM ordered"

_LAYOUT = """codmes_col AS codmes, '1' AS tipdoc, key_value AS coddoc, puntuacion_tlv AS puntuacion,
       'EC_OMNICANAL' AS modelo, strftime(current_date, '%Y%m%d') AS fec_replica,
       grupo_ejec_tlv AS grupo_ejec, prob AS score"""

_PAD = """CASE WHEN codunicocli IS NULL THEN NULL
            WHEN left(codunicocli, 1) IN ('-', '+') THEN
              left(codunicocli, 1) || CASE WHEN length(codunicocli) - 1 >= 9 THEN substr(codunicocli, 2)
                                           ELSE lpad(substr(codunicocli, 2), 9, '0') END
            WHEN length(codunicocli) >= 10 THEN codunicocli
            ELSE lpad(codunicocli, 10, '0') END"""

REPLICA_LAYOUT_SQL = (
    f"WITH {scored_cte(_P)} SELECT rec_id, "
    + _LAYOUT.replace("codmes_col", "partition")
    + f", {_PAD} AS variable1, monto AS variable2, '' AS variable3 FROM grouped"
)

PRIORITIZE_PERIOD_SQL = (
    f"WITH {scored_cte(_P)} SELECT "
    + _LAYOUT.replace("codmes_col", "partition")
    + f", orden, {_PAD} AS variable1, monto AS variable2, '' AS variable3 FROM ordered"
)

REDELIVER_PERIOD_SQL = (
    f"WITH {scored_cte(_P, 'max')} SELECT destination, "
    + _LAYOUT.replace("codmes_col", "partition")
    + f", orden, {_PAD} AS variable1, monto AS variable2, CAST(NULL AS VARCHAR) AS variable3 "
    "FROM ordered CROSS JOIN (VALUES ('s3'), ('athena'), ('onpremise')) AS d(destination)"
)

GROUP_DISTRIBUTION_SQL = (
    f"WITH {scored_cte(_P)} SELECT grupo_ejec_tlv, count(*) AS rows FROM grouped "
    "WHERE grupo_ejec_tlv IS NOT NULL GROUP BY 1 ORDER BY 1"
)

AMOUNT_BY_GROUP_SQL = (
    f"WITH {scored_cte(_P)} SELECT grupo_ejec_tlv, avg(monto) AS monto_mean FROM grouped "
    "WHERE grupo_ejec_tlv IS NOT NULL GROUP BY 1 ORDER BY 1"
)

GROUP_REPORT_SQL = (
    f"WITH {scored_cte(_P)} SELECT grupo_ejec_tlv, count(*) AS rows, avg(prob) AS prob_mean, "
    "avg(puntuacion_tlv) AS tlv_mean, min(puntuacion_tlv) AS tlv_min, avg(monto) AS monto_mean "
    "FROM grouped WHERE grupo_ejec_tlv IS NOT NULL GROUP BY 1 ORDER BY 1"
)

CAMPAIGN_KPIS_SQL = (
    f"WITH {scored_cte(_P)} SELECT count(*) AS rows, avg(prob) AS prob_mean, "
    "avg(puntuacion_tlv) AS tlv_mean FROM tlv"
)

TOP_CUSTOMERS_SQL = (
    f"WITH {scored_cte(_P)} SELECT CAST(row_number() OVER (ORDER BY puntuacion_tlv DESC, rec_id) AS INTEGER) "
    "AS position, key_value, prob, puntuacion_tlv, grupo_ejec_tlv, monto FROM grouped "
    "WHERE puntuacion_tlv IS NOT NULL ORDER BY puntuacion_tlv DESC, rec_id LIMIT 20"
)
