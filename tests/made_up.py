"""Test data builders and helpers. All identifiers, names and addresses are synthetic."""

from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from regsnap import schemas
from regsnap.sources.frames import records_to_df


def siren_of(unit: int) -> str:
    return f"{unit:09d}"


def raw_row(unit: int = 1, branch: int = 1, **overrides) -> dict:
    """Build an active, public raw row that passes all quality checks, then apply ``overrides``."""
    return {
        "siren": siren_of(unit),
        "nic": f"{branch:05d}",
        "siret": f"{unit:09d}{branch:05d}",
        "statut_diffusion": "O",
        "date_creation_etab": 1_577_836_800_000_000,
        "tranche_effectif": "Sans salarié",
        "activite_principale_etab": "10.00A",
        "etablissement_siege": "oui",
        "code_postal": "44100",
        "commune": "BOURG-FICTIF",
        "code_commune": "44001",
        "departement": "Fictif",
        "code_departement": "44",
        "region": "Fictive",
        "code_region": "61",
        "etat_admin_etab": "Actif",
        "date_fermeture_etab": None,
        "denomination_unite_legale": f"FIRME {unit}",
        "categorie_entreprise": "PME",
        "etat_admin_ul": "Active",
        "caractere_employeur": "Non",
        "activite_principale_ul": "10.00A",
        "categorie_juridique": "1000",
        "date_creation_ul": "2019-06-01",
        "annee": 2026,
        "mois": 1,
        "date_creation_etab_parsed": "2020-01-01",
        "file_id": 1,
        "loaded_at": datetime(2026, 2, 2),
    } | overrides


NULL_ATTRIBUTES = dict.fromkeys(
    (
        "etat_admin_etab",
        "commune",
        "code_postal",
        "etablissement_siege",
        "statut_diffusion",
    )
)


def privacy_request_row(request_id: int, unit: int | None, **overrides) -> dict:
    return {
        "request_id": request_id,
        "kind": "EFFACEMENT",
        "siren": None if unit is None else siren_of(unit),
        "motif": "courrier",
        "demandeur": "sender@example.invalid",
        "requested_at": datetime(2026, 7, 1),
    } | overrides


def make_raw_df(spark: SparkSession, rows: Sequence[Mapping]) -> DataFrame:
    return records_to_df(spark, rows, schemas.RAW)


def make_df(spark: SparkSession, schema_ddl: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    return records_to_df(
        spark, [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def append_parquet_file(
    directory: Path, rows: Sequence[Mapping], schema: StructType = schemas.RAW
) -> Path:
    """Write the rows to a new Parquet file in the directory and return its path."""
    directory.mkdir(parents=True, exist_ok=True)
    path = directory / f"part-{len(list(directory.iterdir())):03d}.parquet"
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)
    return path


def count_values(df: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each row, or of each value when there is only one column."""
    rows = (df.select(*columns) if columns else df).collect()
    return Counter(row[0] if len(row) == 1 else tuple(row) for row in rows)


def data_files(directory: str | Path) -> set[Path]:
    """List the Parquet files under a directory recursively. Spark never reuses a file name."""
    return set(Path(directory).rglob("*.parquet"))


def count_files_containing(directory: str | Path, text: str) -> int:
    """Count the Parquet files under a directory that contain the text, including hidden files."""
    contents = (
        pq.ParquetFile(file).read().to_pylist() for file in data_files(directory)
    )
    return sum(text in str(rows) for rows in contents)
