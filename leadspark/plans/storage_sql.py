"""Reference SQL (DuckDB dialect) for the storage and streaming jobs."""

from __future__ import annotations

from leadspark.config import FEATURES
from leadspark.plans.prepare_sql import _INDICATORS, _feature, _map

_RAW_MAP = _map({f: f for f in FEATURES})

STORE_PERIOD_SCORES_SQL = """SELECT rec_id, version_id, arg_max(partition, (scored_at, predictions)) AS partition,
       arg_max(CAST(predictions AS DOUBLE), (scored_at, predictions)) AS predictions, max(scored_at) AS scored_at
FROM period_scores GROUP BY rec_id, version_id"""

LOAD_RAW_LINES_INCREMENTAL_SQL = f"""SELECT DISTINCT ON (rec_id) b.rec_id, b.file_id, f.file_name, f.partition AS file_partition,
       b.loaded_at, (b.partition IS NULL OR b.partition <> f.partition) AS misfiled, b.partition, b.key_value, b.codunicocli,
       b.grp_campecs06m, b.prob_value_contact, b.monto, b.ent_1erlntcrallsfm01, {_RAW_MAP} AS features,
       CAST(b.target AS INTEGER) AS target
FROM campaign_base b JOIN campaign_files f USING (file_id)"""

STREAM_RAW_LINES_SQL = f"""SELECT rec_id, partition, key_value, loaded_at, {_map({f: _feature(f) for f in FEATURES})} AS features,
       {_INDICATORS}, CAST(target AS INTEGER) AS target
FROM (SELECT DISTINCT ON (rec_id) * FROM campaign_base)"""
