"""Fixed vocabularies and constants of the campaign workload.

These values define the data contract of the delivered customer files and the
business rules of prioritisation; jobs take them as defaults and accept
overrides where a rule is a parameter.
"""

from __future__ import annotations

# The 58 numeric model features, in the order the source systems deliver them.
FEATURES: tuple[str, ...] = tuple(
    """
    nro_producto_6m prom_uso_tc_rccsf3m ctd_sms_received max_usotcribksf06m ctd_camptot06m
    dsv_svppallsf06m prm_svprmecs06m ctd_app_productos_m1 ctd_campecsm01 lin_tcrrstsf03m mnt_ptm
    dif_no_gestionado_4meses max_campecs06m beta_pctusotcr12m rat_disefepnm01 flg_saltotppe12m
    prom_sow_lintcribksf3m openhtml_1m nprod_1m nro_transfer_6m max_usotcrrstsf03m prm_cnt_fee_amt_u7d
    pas_avg6m_max12m beta_saltotppe12m seg_un ant_ultprdallsf avg_sald_pas_3m pas_1m_avg3m
    num_incrsaldispefe06m cnl_age_p4m_p12m cnl_atm_p4m_p12m cre_lin_tc_rccibk_m07 prm_svprmlibdis06m
    ingreso_neto max_nact_12m cre_sldtotfinprm03 dif_contacto_efectivo_10meses act_1m_avg3m
    monto_consumos_ecommerce_tc ctd_camptotm01 prop_atm_4m prom_pct_saldopprcc6m apppag_1m
    nro_configuracion_6m act_avg6m_max12m sldvig_tcrsrcf prom_score_acepta_12meses telefonos_6meses
    pas_1m_avg6m ctd_camptototrcnl06m prm_saltotrdpj03m bpitrx_1m prm_lintcribksf03m ctd_entrdm01
    avg_openhtml_6m tea pct_usotcrm01 senthtml_1m
    """.split()
)

# Lending-entity category: the one kept value, the catch-all, and the indicator columns.
# The customer key that stands for all customers without a document.
UNIDENTIFIED_KEY = "00000000"

ENTITY_COLUMN = "ent_1erlntcrallsfm01"
ENTITY_KEPT = ("INTERBANK",)
ENTITY_OTHER = "OTRO"
ENTITY_INDICATORS: tuple[str, ...] = tuple(
    f"{ENTITY_COLUMN}_{v}" for v in (*ENTITY_KEPT, ENTITY_OTHER)
)

# Model inputs: the numeric features, then the entity indicators.
MODEL_INPUTS: tuple[str, ...] = FEATURES + ENTITY_INDICATORS

# Business columns carried next to the model inputs.
BUSINESS_COLUMNS = (
    "partition",
    "key_value",
    "codunicocli",
    "grp_campecs06m",
    "prob_value_contact",
    "monto",
)
TEXT_COLUMNS = BUSINESS_COLUMNS + (ENTITY_COLUMN,)
LABEL = "target"

# Every column name a delivered file may legitimately carry in its header.
EXPECTED_COLUMNS: tuple[str, ...] = FEATURES + TEXT_COLUMNS + (LABEL,)

# Texts read as missing: empty text plus the null spellings of CSV tooling.
NULL_TOKENS = (
    "",
    "null",
    "None",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Value written for a feature that is missing or not a number.
FEATURE_SENTINEL = -9999999.0

# Defaults for business values that are missing or not a number.
DEFAULT_CONTACT_PROBABILITY = 0.000001
DEFAULT_AMOUNT = 0.0

# Freshness weight per campaign freshness group; any other value gets the default.
FRESHNESS_WEIGHTS = {"G1": 0.066, "G2": 0.028, "G3": 0.022, "G4": 0.008}
FRESHNESS_DEFAULT = 0.004

# Execution-group cut points, in thousandths of the ascending TLV ranking.
GROUP_CUTS_PER_MILLE = (35, 87, 237, 393, 529, 664, 787, 862, 950)
GROUP_COUNT = len(GROUP_CUTS_PER_MILLE) + 1

# Drift limits of the population stability index.
PSI_WARN = 0.10
PSI_ALERT = 0.25
PSI_BUCKETS = 10
PSI_SHARE_FLOOR = 0.000001

# Deciles of the labelled score report.
DECILES = 10

# Stratified split: test share in percent and seed.
TEST_SHARE_PERCENT = 33
SPLIT_SEED = 123

# Delivery file layout.
DELIVERY_COLUMNS = (
    "codmes",
    "tipdoc",
    "coddoc",
    "puntuacion",
    "modelo",
    "fec_replica",
    "grupo_ejec",
    "score",
    "orden",
    "variable1",
    "variable2",
    "variable3",
)
DELIVERY_TABLE = "EC_OMNICANAL"
DELIVERY_DESTINATIONS = ("s3", "athena", "onpremise")
CUSTOMER_CODE_WIDTH = 10

# Default run parameters.
DEFAULT_SCORED_PERIOD = "202612"
DEFAULT_LABELLED_PERIOD = "202611"
DEFAULT_LAST_TRAINING_MONTH = "202606"
DRIFT_BASELINE_PERIODS = ("202501", "202603")
MODEL_NAME = "extrac"
ML_NAME = "gbt"

# Version folder names state the training time in this layout.
VERSION_FOLDER_PATTERN = r"^\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2}$"
VERSION_FOLDER_FORMAT = "yyyy-MM-dd_HH-mm-ss"
