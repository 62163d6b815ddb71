"""Expose warehouse tables to SQL as temporary views or persistent catalog views."""

from regsnap.functions.text import quoted
from regsnap.plans.models.staging import (
    STAGING_VIEW,
    build_actives,
    publish_staging_view,
    build_staging,
)
from regsnap.plans.monitoring.volume import (
    RECENT_VIEW,
    get_recent_checks,
    set_up_monitoring,
)
from regsnap.sources.files import parquet_table_sql
from regsnap.sources.tables import AppendTable, Table
from regsnap.sources.warehouse import Warehouse

ACTIVES_VIEW = "active_establishments"


def _get_model_tables(warehouse: Warehouse) -> list[Table]:
    models = (warehouse.fact, warehouse.current_fact, warehouse.mart)
    return [table for table in models if table.exists()]


def _get_log_tables(warehouse: Warehouse) -> list[AppendTable]:
    return [
        warehouse.load_history,
        warehouse.rejected_rows,
        warehouse.removed_rows,
        warehouse.build_log,
        warehouse.test_history,
        warehouse.audit_log,
        warehouse.volume_checks,
    ]


def register_temp_views(warehouse: Warehouse) -> None:
    """Register temporary views over the current contents of the raw table, models and logs."""
    raw_df = warehouse.raw.rows_by_month()
    staging_df = build_staging(raw_df)
    views = {
        warehouse.raw.name: raw_df,
        STAGING_VIEW: staging_df,
        ACTIVES_VIEW: build_actives(staging_df),
        **{table.name: table.rows() for table in _get_model_tables(warehouse)},
        **{log.name: log.rows() for log in _get_log_tables(warehouse)},
        RECENT_VIEW: get_recent_checks(warehouse.volume_checks.rows()),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def register_catalog_views(warehouse: Warehouse, database: str) -> None:
    """Create persistent views for staging, the models, the logs and the recent checks.

    The views reflect the current files in each table directory and infer their schema from them,
    so empty tables are skipped.
    """
    spark = warehouse.spark
    database = quoted(database)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    set_up_monitoring(warehouse, f"{database}.{RECENT_VIEW}")
    if not warehouse.raw.read().isEmpty():
        view_name = f"{database}.{STAGING_VIEW}"
        publish_staging_view(spark, warehouse.raw.path, view_name, temporary=False)
    for table in _get_model_tables(warehouse) + _get_log_tables(warehouse):
        if not (df := table.rows()).isEmpty():
            columns = ", ".join(map(quoted, df.columns))
            spark.sql(
                f"CREATE OR REPLACE VIEW {database}.{table.name} "
                f"AS SELECT {columns} FROM {parquet_table_sql(table.path)}"
            )
