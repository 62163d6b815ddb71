"""Generate a small synthetic dataset with frequent dirty values and ties.

The data is skewed, with a third of the raw rows on one establishment, and every table is split
across multiple files.
"""

from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from pyspark.sql.types import StructField, StructType

from regsnap import schemas
from regsnap.schemas import DATE, INT, LONG, SOURCE_COLUMNS, TEXT
from tests.made_up import (
    NULL_ATTRIBUTES,
    append_parquet_file,
    raw_row,
    privacy_request_row,
    siren_of,
)

_DIRTY_STRINGS = [
    None,
    "",
    "  ",
    "[ND]",
    " [ND] ",
    "[nd]",
    "\t[ND]",
    " ",
    "[EFFACE]",
    "￮",
    "𝔘",
]
_DIRTY_DATES = [
    *(
        None,
        "",
        "[ND]",
        "2021",
        "2021-02",
        "2021-2-3",
        "2021-02-30",
        "01/02/2021",
        "0000-01-01",
    ),
    *(
        " 2021-02-03",
        "2021-02-03\n",
        "２０２１-02-03",
        "-85276800",
        "2024-02-29",
        "1500-03-01",
    ),
    "2030-12-31",
]
_DIRTY_VALUES = {
    "siren": [None, "", "00000001", " 000000001", "00000000１"],
    "nic": [None, "", "01", "00002"],
    "siret": [
        None,
        "0000000010000",
        "0000000010000é",
        "0000000010000\n",
        "000000001 00001",
    ],
    "statut_diffusion": ["P", "P", " P", " O ", "o", *_DIRTY_STRINGS[:4]],
    "date_creation_etab": [
        None,
        0,
        -1,
        -(2**63),
        2**63 - 1,
        4133980800000000,
        -2208988800000000,
    ],
    "tranche_effectif": _DIRTY_STRINGS,
    "activite_principale_etab": [None, "[ND]", "20.00B", "30.00C", "￮", "𝔘"],
    "etablissement_siege": [None, "non", "Oui"],
    "code_postal": [*_DIRTY_STRINGS, " 44100", "4410", "44100\n"],
    "commune": [*_DIRTY_STRINGS, "Bourg-Fictif"],
    "code_commune": [None, "44002", "2A004"],
    "code_departement": [None, "45", "44 "],
    "code_region": [None, "62"],
    "etat_admin_etab": [None, "Fermé", "Fermé", "Fermé", " Actif"],
    "date_fermeture_etab": _DIRTY_DATES,
    "denomination_unite_legale": [*_DIRTY_STRINGS, "X" * 2000, '", null, "'],
    "categorie_entreprise": [*_DIRTY_STRINGS[:4], "Non renseignée", " ETI "],
    "etat_admin_ul": [None, "Cessée", "Actif"],
    "caractere_employeur": [None, "Oui", "oui"],
    "date_creation_ul": _DIRTY_DATES,
    "date_creation_etab_parsed": _DIRTY_DATES,
}
_MONTHS = [(2025, 6), (2025, 11), (2025, 12), (2026, 1), (2026, 4), (2026, 6)]
_EDGE_CASE_MONTHS = [
    *((None, 1), (2026, None), (None, None), (1900, 1), (2026, 0), (2026, 13)),
    *((1899, 12), (0, 1), (-1, 12), (100, 1), (-(2**31), 1), (2_000_000_000, 12)),
]
# Includes loads exactly at the cutoff, exactly at a daily check, and in a daylight saving gap.
_LOAD_TIMES = [
    datetime(2025, 10, 26, 4, 0, 0, 1),
    datetime(2026, 1, 2, 4),
    datetime(2026, 1, 2, 23, 59, 59, 999_999),
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 3, 29, 3),
    datetime(2026, 4, 1),
    datetime(2026, 7, 2, 3, 0, 0, 1),
    datetime(2026, 8, 9),
]
_NUMERIC_STRINGS = [
    *(" 7 ", "+7", "007", "7,0", "7.0", "", "7\n", "\t7", "٧", "1e1", "-"),
    *(str(2**31), "9" * 22),
]
_SIRENS = [None, "", " 000000001", *map(siren_of, (1, 1, 2, 3, 5, 8, 99))]
_MODELS = ["raw_etablissements", "a", "b", "c", "B", "￮", "𝔘", "d", "e"]


def _corrupt_row(rng: Random, row: dict) -> dict:
    row |= {
        name: rng.choice(values)
        for name, values in _DIRTY_VALUES.items()
        if rng.random() < 0.12
    }
    if rng.random() < 0.12:
        row["annee"], row["mois"] = rng.choice(_EDGE_CASE_MONTHS)
    return row


def _generate_raw_rows(rng: Random) -> list[dict]:
    rows = []
    for file_id, loaded_at in enumerate(_LOAD_TIMES):
        for _ in range(90):
            unit, establishment = (
                (1, 1) if rng.random() < 1 / 3 else divmod(rng.randrange(40), 2)
            )
            year, month = rng.choice(_MONTHS[: max(file_id, 1)][-3:])
            metadata = {
                "annee": year,
                "mois": month,
                "file_id": file_id,
                "loaded_at": loaded_at,
            }
            row = raw_row(unit, establishment, code_commune=f"44{unit:03d}", **metadata)
            rows.append(_corrupt_row(rng, row))
    first_file = rows[:90]
    rows += [row | {"file_id": 20} for row in reversed(first_file)]
    rows += [row | {"file_id": 21} for row in first_file + first_file[:1]]
    rows += [
        row | NULL_ATTRIBUTES | {"file_id": 22}
        for row in first_file[:20] + [raw_row(annee=2024)]
    ]
    rows += [
        raw_row(30, annee=2025, file_id=23),
        raw_row(31, annee=2025, file_id=24, **NULL_ATTRIBUTES),
    ]
    return rows + rng.sample(rows[90:720], 60)


def _generate_removed_rows(rng: Random) -> list[dict]:
    """Generate rows of files that were reloaded, removed twice, or expire around midnight."""
    expiry = datetime(2026, 7, 29)
    removals = [
        (3, expiry),
        (40, expiry),
        (40, _LOAD_TIMES[0]),
        (41, expiry - timedelta.resolution),
    ]
    rows = [
        _corrupt_row(rng, raw_row(unit, file_id=file_id, removed_at=removed_at))
        for file_id, removed_at in removals
        for unit in range(12)
    ]
    return rows + rows[::5]


def _delivery_schema(**column_types) -> StructType:
    columns = {"file_id": LONG, "row_no": LONG, **column_types}
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _generate_deliveries(rng: Random) -> dict[str, tuple[list[dict], StructType]]:
    def generate_rows(*file_ids: int) -> list[dict]:
        return [
            _corrupt_row(
                rng,
                raw_row(n, file_id=file_id, row_no=n * 2, mois=rng.choice([2, 6, 7])),
            )
            for file_id in file_ids
            for n in range(25)
        ]

    date_columns = (
        "date_creation_etab_parsed",
        "date_creation_ul",
        "date_fermeture_etab",
    )
    typed_rows = generate_rows(30, 31)
    text_rows = generate_rows(3, 32, 33)
    renamed_rows = generate_rows(34, 35)
    for row in typed_rows:
        row |= {
            name: rng.choice([None, date(987, 6, 5), date(2020, 1, 1)])
            for name in date_columns
        }
        row |= {"date_creation_etab": None, "categorie_juridique": 1000}
        row["annee"] = rng.choice([row["annee"]] * 5 + [2**31])
    for row in text_rows:
        for name in ("date_creation_etab", "annee", "mois"):
            string_value = None if row[name] is None else str(row[name])
            row[name] = (
                rng.choice(_NUMERIC_STRINGS) if rng.random() < 0.2 else string_value
            )
        row |= {"mois": "juin"} if row["file_id"] == 33 else {"enseigne": ""}
    for row in renamed_rows:
        row |= {"code_region": 61, "raison_sociale": row["denomination_unite_legale"]}

    text_types = dict.fromkeys(SOURCE_COLUMNS, TEXT)
    numeric_types = {
        "annee": LONG,
        "mois": LONG,
        "date_creation_etab": INT,
        "categorie_juridique": INT,
    }
    renamed_types = {
        "siret": TEXT,
        "code_region": INT,
        "annee": INT,
        "mois": INT,
        "raison_sociale": TEXT,
    }
    native_types = text_types | dict.fromkeys(date_columns, DATE) | numeric_types
    return {
        "delivery_typed": (typed_rows, _delivery_schema(**native_types)),
        "delivery_text": (
            text_rows,
            _delivery_schema(**dict(sorted(text_types.items())), enseigne=TEXT),
        ),
        "delivery_renamed": (renamed_rows, _delivery_schema(**renamed_types)),
    }


def _generate_random_rows(
    rng: Random, count: int, id_column: str, **choices: list
) -> list[dict]:
    """Generate rows with ascending ids, sampling the other columns from the given lists."""
    return [
        {id_column: 3 * n}
        | {name: rng.choice(values) for name, values in choices.items()}
        for n in range(count)
    ]


def _generate_volume_checks(rng: Random) -> list[dict]:
    days = [date(2026, 7, 1) + timedelta(days=n) for n in range(40)]
    checks = _generate_random_rows(
        rng,
        150,
        "rows_actifs",
        check_date=days,
        table_name=["busy"] * 6 + ["Busy", "rare"],
        total_rows=[None, 0, -5, 10**13, *range(10**6, 10**6 + 60)],
        checked_at=[None, *_LOAD_TIMES[:2]],
    )
    steady_checks = [
        {"check_date": day, "table_name": "steady", "total_rows": 7}
        for day in days[:12]
    ]
    single_check = [{"check_date": days[-1], "table_name": "future", "total_rows": 1}]
    zero_rows_check = [steady_checks[0] | {"check_date": days[12], "total_rows": 0}]
    return checks + checks[:9] + steady_checks + zero_rows_check + single_check


def _generate_catalogue(rng: Random) -> list[dict]:
    return _generate_random_rows(
        rng,
        70,
        "column_id",
        model_name=[_MODELS[0], *_MODELS],
        layer=["raw", "staging", "mart", "report", "Raw"],
        column_name=["siren", "SIREN", "commune", "annee", "file_id", "unknown"],
        pii=[True, True, False, None],
        rgpd_category=["identifier", None],
    )


def _generate_quality_rules(rng: Random) -> list[dict]:
    return _generate_random_rows(
        rng,
        40,
        "rule_id",
        column_name=[
            None,
            "siret",
            "COMMUNE",
            "mois",
            "Annee",
            "file_id",
            "loaded_at",
            "a.b`",
        ],
        kind=[
            "not_null",
            "unique",
            "accepted_values",
            "length",
            "between",
            "row_count",
            "other",
        ],
        accepted=[None, [], [None], ["1", "12", None], ["BOURG-FICTIF", "it's"]],
        min_value=[None, 1, 14],
        max_value=[None, 12, 14, 2**40],
        mostly=[None, 0.5, 1.0],
        severity=[None, "warn", "error"],
    )


def _tables(rng: Random) -> dict[str, tuple[list[dict], StructType]]:
    events = _generate_random_rows(
        rng,
        45,
        "event_id",
        file_id=[None, 0, 3, 4, 30, 32, 33, 34, 77],
        event_name=["created"] * 4 + ["tagged", "Created"],
        event_time=_LOAD_TIMES,
    )
    requests = _generate_random_rows(
        rng,
        25,
        "request_id",
        kind=["EFFACEMENT", "EFFACEMENT", "ACCES", "effacement"],
        siren=_SIRENS,
        motif=[None, "m" * 900],
        requested_at=_LOAD_TIMES[:3],
    )
    audit_log = _generate_random_rows(
        rng,
        30,
        "log_id",
        action=["ANONYMISATION"] * 4 + ["AUTRE"],
        siren_concerne=_SIRENS,
        effectue_le=[None, *_LOAD_TIMES[2:]],
        statut=["SUCCES", "SUCCES", "PARTIEL", None],
    )
    results = _generate_random_rows(
        rng,
        250,
        "result_id",
        run_id=range(30),
        model_name=["a"] * 9 + _MODELS + ["uncatalogued"],
        column_name=[None, "siren"],
        kind=["not_null"] * 5 + ["unique"],
        status=["pass"] * 12 + ["warn", "fail", "error", "skipped", "PASS"],
        failures=[None, None, 0, 4],
        detected_at=_LOAD_TIMES,
    )
    column_ids = range(0, 225, 3)
    lineage = _generate_random_rows(
        rng, 85, "edge", source_column_id=column_ids, target_column_id=column_ids
    )
    tables = _generate_deliveries(rng) | {
        "raw_etablissements": (_generate_raw_rows(rng), schemas.RAW),
        "file_events": (events + events[:9], schemas.FILE_EVENTS),
        "privacy_requests": (
            [privacy_request_row(0, 0) | row for row in requests],
            schemas.PRIVACY_REQUESTS,
        ),
        "audit_log": (audit_log, schemas.AUDIT_LOG),
        "monitoring_volume": (_generate_volume_checks(rng), schemas.MONITORING_VOLUME),
        "test_results": (results + results[:30], schemas.TEST_RESULTS),
        "quality_rules": (_generate_quality_rules(rng), schemas.QUALITY_RULES),
        "model_columns": (_generate_catalogue(rng), schemas.MODEL_COLUMNS),
        "column_lineage": (lineage + lineage[:9], schemas.COLUMN_LINEAGE),
    }
    return tables | {"raw_removed": (_generate_removed_rows(rng), schemas.REMOVED_ROWS)}


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> Path:
    for name, (rows, schema) in _tables(Random(seed)).items():
        for part in range(2):
            append_parquet_file(data_dir / f"{name}.parquet", rows[part::2], schema)
    return data_dir


def write_empty_tables(data_dir: Path) -> Path:
    for name, (_, schema) in _tables(Random(0)).items():
        append_parquet_file(data_dir / f"{name}.parquet", [], schema)
    return data_dir
