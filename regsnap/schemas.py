"""Schemas of the input tables and of the log tables that the jobs write."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def _build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


# Schema of a delivered snapshot file.
SOURCE = _build_schema(
    siren=TEXT,
    nic=TEXT,
    siret=TEXT,
    statut_diffusion=TEXT,
    date_creation_etab=LONG,
    tranche_effectif=TEXT,
    activite_principale_etab=TEXT,
    etablissement_siege=TEXT,
    code_postal=TEXT,
    commune=TEXT,
    code_commune=TEXT,
    departement=TEXT,
    code_departement=TEXT,
    region=TEXT,
    code_region=TEXT,
    etat_admin_etab=TEXT,
    date_fermeture_etab=TEXT,
    denomination_unite_legale=TEXT,
    categorie_entreprise=TEXT,
    etat_admin_ul=TEXT,
    caractere_employeur=TEXT,
    activite_principale_ul=TEXT,
    categorie_juridique=TEXT,
    date_creation_ul=TEXT,
    annee=INT,
    mois=INT,
    date_creation_etab_parsed=TEXT,
)
SOURCE_COLUMNS = tuple(SOURCE.names)

# These columns are nearly unique within a month, so Parquet dictionary encoding would not help.
HIGH_CARDINALITY_COLUMNS = (
    "etablissement_sk",
    "siret",
    "denomination",
    "denomination_unite_legale",
)

RAW = _build_schema(*SOURCE, file_id=LONG, loaded_at=TIMESTAMP)

REMOVED_ROWS = _build_schema(*RAW, removed_at=TIMESTAMP)

SCREENED_RAW = _build_schema(*RAW, suppressed=BOOLEAN)

DISTINCT_ROWS = _build_schema(*SOURCE, content_digest=BinaryType())

REJECTED_ROWS = _build_schema(
    delivery=TEXT,
    file_id=LONG,
    row_no=LONG,
    siren=TEXT,
    siret=TEXT,
    statut_diffusion=TEXT,
    code_postal=TEXT,
    commune=TEXT,
    denomination_unite_legale=TEXT,
    bad_column=TEXT,
    bad_value=TEXT,
    bad_columns=INT,
    delivered_values=TEXT,
)

LOAD_HISTORY = _build_schema(
    file_id=LONG,
    file_path=TEXT,
    outcome=TEXT,
    rows_loaded=LONG,
    rows_rejected=LONG,
    loaded_at=TIMESTAMP,
)

FILE_EVENTS = _build_schema(
    event_id=LONG, file_id=LONG, event_name=TEXT, file_path=TEXT, event_time=TIMESTAMP
)

PRIVACY_REQUESTS = _build_schema(
    request_id=LONG,
    kind=TEXT,
    siren=TEXT,
    motif=TEXT,
    demandeur=TEXT,
    requested_at=TIMESTAMP,
)

AUDIT_LOG = _build_schema(
    log_id=LONG,
    action=TEXT,
    siren_concerne=TEXT,
    nb_lignes_modifiees=LONG,
    motif=TEXT,
    demandeur=TEXT,
    effectue_par=TEXT,
    effectue_le=TIMESTAMP,
    statut=TEXT,
    commentaire=TEXT,
)

PROCESSED_REQUESTS = _build_schema(*AUDIT_LOG, request_id=LONG, message=TEXT)

ERASURE_EXPOSURE = _build_schema(
    stage=TEXT,
    annee=INT,
    mois=INT,
    raw_rows=LONG,
    raw_exposed=LONG,
    fact_rows=LONG,
    fact_exposed=LONG,
    mart_establishments=LONG,
)

MONITORING_VOLUME = _build_schema(
    check_date=DATE,
    table_name=TEXT,
    total_rows=LONG,
    rows_actifs=LONG,
    rows_fermes=LONG,
    rows_statut_p=LONG,
    pct_nd_code_postal=DOUBLE,
    checked_at=TIMESTAMP,
)

RUN_DATE = _build_schema(run_date=DATE)

TEST_RESULTS = _build_schema(
    result_id=LONG,
    run_id=LONG,
    model_name=TEXT,
    column_name=TEXT,
    kind=TEXT,
    severity=TEXT,
    status=TEXT,
    failures=LONG,
    detected_at=TIMESTAMP,
)

TEST_HISTORY = _build_schema(*TEST_RESULTS, rows_tested=LONG, rule_id=LONG)

BUILD_LOG = _build_schema(
    layer=TEXT,
    status=TEXT,
    row_count=LONG,
    tests_run=INT,
    tests_passed=INT,
    tests_warned=INT,
    tests_failed=INT,
    built_at=TIMESTAMP,
)

DAILY_ARRIVALS = _build_schema(
    partition_annee_mois=TEXT,
    load_date=DATE,
    row_count=LONG,
    late=BOOLEAN,
    out_of_order=BOOLEAN,
)

QUALITY_RULES = _build_schema(
    rule_id=LONG,
    column_name=TEXT,
    kind=TEXT,
    accepted=ArrayType(TEXT),
    min_value=LONG,
    max_value=LONG,
    mostly=DOUBLE,
    severity=TEXT,
)

MODEL_COLUMNS = _build_schema(
    column_id=LONG,
    model_name=TEXT,
    layer=TEXT,
    column_name=TEXT,
    pii=BOOLEAN,
    rgpd_category=TEXT,
)

COLUMN_LINEAGE = _build_schema(source_column_id=LONG, target_column_id=LONG)
