"""Ingest, model, monitor and erase data in a warehouse of registry snapshots."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta
from itertools import batched, chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsnap import schemas
from regsnap.functions.dates import utc_now
from regsnap.jobs import discover_jobs
from regsnap.operators.rules import FAIL
from regsnap.plans.ingestion import compaction, undo
from regsnap.plans.models.build import LAYERS, Build
from regsnap.plans.models.cycle import merge_deliveries
from regsnap.plans.models.fact import (
    is_loaded_before,
    merge_corrections,
    reload_late_months,
)
from regsnap.plans.models.staleness import repair_months
from regsnap.plans.monitoring.volume import log_volume, get_recent_checks
from regsnap.plans.privacy import erasure, reports
from regsnap.plans.views import register_catalog_views, register_temp_views
from regsnap.session import build_session
from regsnap.sources.dataset import read_deliveries
from regsnap.sources.frames import records_to_df
from regsnap.sources.sample import generate_sample_snapshots
from regsnap.sources.warehouse import MONTH_LABEL, Warehouse
from regsnap.streaming.ingestion import load_landing_folder

Options = argparse.Namespace

_PAGE_SIZE = 1_000
_JOB_OPTIONS = ("run_date", "cutoff", "month", "root")


def _open_warehouse(options: Options) -> Warehouse:
    return Warehouse(build_session(), options.warehouse)


def _open_existing_warehouse(options: Options) -> Warehouse:
    """Open the warehouse, exiting if it has no raw table so that a mistyped path fails fast."""
    warehouse = _open_warehouse(options)
    if not warehouse.raw.exists():
        raise SystemExit(f"regsnap: nothing has been ingested into {options.warehouse}")
    return warehouse


def _write_or_print(df: DataFrame, output_path: str | None = None) -> None:
    """Write the DataFrame to a new Parquet directory, or print all rows one page at a time."""
    if output_path:
        return df.write.parquet(output_path)
    pages = batched(df.toLocalIterator(), _PAGE_SIZE)
    for page in chain([next(pages, ())], pages):
        df.sparkSession.createDataFrame(page, df.schema).show(
            _PAGE_SIZE, truncate=False
        )


def _file_ids_to_df(warehouse: Warehouse, file_ids: Sequence[int]) -> DataFrame:
    return records_to_df(
        warehouse.spark,
        [{"file_id": file_id} for file_id in file_ids],
        schemas.LOAD_HISTORY,
    )


def _ingest(options: Options) -> None:
    """Load new Parquet files from a landing folder into the raw table."""
    warehouse = _open_warehouse(options)
    load_landing_folder(
        options.folder, warehouse, every=options.every
    ).awaitTermination()
    by_outcome = warehouse.load_history.rows().groupBy("outcome")
    _write_or_print(
        by_outcome.agg(F.count("*").alias("files"), F.sum("rows_loaded").alias("rows"))
    )


def _undo(options: Options) -> None:
    """Soft-delete loaded files from the raw table; they can be restored later."""
    warehouse = _open_existing_warehouse(options)
    if options.hollow:
        removed_count = undo.undo_hollow_loads(warehouse)
    else:
        removed_count = undo.remove_files(
            warehouse, _file_ids_to_df(warehouse, options.files)
        )
    print(f"{removed_count} rows removed")


def _restore(options: Options) -> None:
    """Restore soft-deleted files to the raw table."""
    warehouse = _open_existing_warehouse(options)
    files_df = _file_ids_to_df(warehouse, options.files) if options.files else None
    print(f"{undo.restore_files(warehouse, files_df)} rows restored")


def _purge(options: Options) -> None:
    """Permanently remove soft-deleted rows and old fact versions past their retention period."""
    warehouse = _open_existing_warehouse(options)
    retention = timedelta(days=options.days)
    warehouse.fact.expire_versions()
    removed_table = warehouse.removed_rows
    raw_df = warehouse.raw.rows()
    _write_or_print(
        undo.purge_removed_rows(removed_table, raw_df, options.run_date, retention)
    )


def _compact(options: Options) -> None:
    """Compact small files in the raw table."""
    raw_table = _open_existing_warehouse(options).raw
    compaction.compact(raw_table, options.megabytes * 2**20)
    print(
        f"{compaction.list_data_files(raw_table).select('file').distinct().count()} data files"
    )


def _build(options: Options) -> int:
    """Build and test the models. The exit status is 1 if a test fails."""
    warehouse = _open_existing_warehouse(options)
    build = Build.of(warehouse, options.run_date)
    build = replace(
        build, full_refresh=options.full_refresh, hold_future=options.hold_future
    )
    log_df = build.run_gated() if options.gated else build.run(options.select)
    if options.database:
        register_catalog_views(warehouse, options.database)
    _write_or_print(
        log_df.orderBy(F.array_position(F.lit(list(LAYERS)), F.col("layer")))
    )
    return int(not log_df.filter(F.col("status") == FAIL).isEmpty())


def _reload(options: Options) -> None:
    """Rebuild monthly fact partitions that are out of sync with the raw table."""
    warehouse = _open_existing_warehouse(options)
    raw_df = warehouse.raw.rows_by_month()
    model = erasure.get_fact_model_with_erasures(warehouse)
    if options.since:
        months = reload_late_months(warehouse.fact, raw_df, options.since, model)
    else:
        repaired_df = repair_months(warehouse.fact, raw_df, model).filter("reloaded")
        months = sorted(row[MONTH_LABEL] for row in repaired_df.collect())
    print(f"reloaded: {', '.join(months) or 'nothing'}")


def _merge(options: Options) -> None:
    """Upsert delivered corrections into the fact table, or raw rows into the current fact table."""
    warehouse = _open_existing_warehouse(options)
    if options.deliveries:
        merge_deliveries(
            warehouse, read_deliveries(warehouse.spark, options.deliveries)
        )
        actions_df = warehouse.corrections.rows()
    else:
        raw_df = warehouse.raw.rows().filter(~is_loaded_before(options.since))
        model = erasure.get_fact_model_with_erasures(warehouse)
        actions_df = merge_corrections(
            warehouse.current_fact, raw_df, model, only_newer=True
        )
    _write_or_print(actions_df.groupBy("merge_action").count())


def _roll_back(options: Options) -> None:
    """Roll back the last full refresh of the fact table, within seven days of that refresh."""
    _open_existing_warehouse(options).fact.roll_back()


def _monitor(options: Options) -> None:
    """Log the raw table's volume and show checks from the last seven days."""
    warehouse = _open_existing_warehouse(options)
    log_volume(warehouse.volume_checks, warehouse.raw.rows(), options.run_date)
    _write_or_print(get_recent_checks(warehouse.volume_checks.rows(), options.run_date))


def _erase(options: Options) -> None:
    """Erase one legal unit, or all units in a requests table, from every stored layer."""
    warehouse = _open_existing_warehouse(options)
    policy = erasure.ErasurePolicy(include_null_status=options.include_null_status)
    if options.siren:
        print(
            erasure.erase_unit(
                warehouse, options.siren, options.reason, options.sender, policy
            )
        )
    else:
        requests_df = warehouse.spark.read.parquet(options.requests)
        audit_df = erasure.process_erasure_requests(
            warehouse, requests_df, policy=policy
        )
        _write_or_print(audit_df.groupBy("statut").count())
    if warehouse.mart.exists():
        Build.of(warehouse, utc_now().date()).store_mart()


def _access(options: Options) -> None:
    """Generate a data access report for a legal unit from the raw table."""
    raw_df = _open_existing_warehouse(options).raw.rows()
    _write_or_print(
        reports.build_unit_access_report(raw_df, options.siren), options.output
    )


def _audit_log(options: Options) -> None:
    """Show the erasure audit log, newest entry first."""
    _write_or_print(
        reports.number_audit_entries(
            _open_existing_warehouse(options).audit_log.rows()
        ),
        options.output,
    )


def _sql(options: Options) -> None:
    """Query the warehouse's models and logs by name. SHOW VIEWS lists them."""
    warehouse = _open_existing_warehouse(options)
    register_temp_views(warehouse)
    _write_or_print(warehouse.spark.sql(options.query), options.output)


def _sample(options: Options) -> None:
    """Add synthetic snapshot files to a landing folder."""
    df = generate_sample_snapshots(
        build_session(), options.establishments, options.months, options.start
    )
    df.write.parquet(options.folder, mode="append", compression="snappy")


def _run(options: Options) -> None:
    """Run a job on a directory of Parquet tables or on a warehouse."""
    job = discover_jobs()[options.job]
    job_params = inspect.signature(job).parameters.keys()
    kwargs = {name: value for name in _JOB_OPTIONS if (value := getattr(options, name))}
    if unsupported := kwargs.keys() - job_params:
        raise SystemExit(
            f"regsnap: {options.job} takes no {' and no '.join(sorted(unsupported))}"
        )
    if "run_date" in job_params:
        kwargs.setdefault("run_date", utc_now().date())
    _write_or_print(job(build_session(), options.data_dir, **kwargs), options.output)


def _jobs(_: Options) -> None:
    """List the jobs that can be run by name."""
    for name, job in discover_jobs().items():
        print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")


def _parse_year_month(text: str) -> tuple[int, int]:
    first_day = date.fromisoformat(f"{text}-01")
    return first_day.year, first_day.month


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="regsnap", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    date_arg = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    run_date_arg = date_arg | {"default": utc_now().date(), "help": "default: today"}
    file_ids_arg = {
        "nargs": "+",
        "type": int,
        "metavar": "ID",
        "help": "ids from the load history",
    }
    output_arg = {"help": "write the rows to this new folder instead of printing them"}

    ingest = add_command("ingest", _ingest, "warehouse", "folder")
    ingest.add_argument(
        "--every", help="keep watching at this interval, such as '5 minutes'"
    )

    undo_group = add_command("undo", _undo, "warehouse").add_mutually_exclusive_group(
        required=True
    )
    undo_group.add_argument("--files", **file_ids_arg)
    undo_group.add_argument(
        "--hollow", action="store_true", help="files whose columns did not match"
    )
    add_command("restore", _restore, "warehouse").add_argument(
        "--files", **file_ids_arg
    )

    purge = add_command("purge", _purge, "warehouse")
    purge.add_argument(
        "--days", type=int, default=undo.RETENTION.days, help="for removed rows"
    )
    purge.add_argument("--run-date", **run_date_arg)
    add_command("compact", _compact, "warehouse").add_argument(
        "--megabytes",
        type=int,
        default=compaction.TARGET_FILE_BYTES // 2**20,
        help="size of a file",
    )

    build = add_command("build", _build, "warehouse")
    build_group = build.add_mutually_exclusive_group()
    build_group.add_argument("--select", nargs="+", choices=LAYERS, default=LAYERS)
    build_group.add_argument(
        "--gated", action="store_true", help="stop at the first layer that fails"
    )
    build.add_argument("--full-refresh", action="store_true", help="replace the fact")
    build.add_argument(
        "--hold-future", action="store_true", help="keep future months out of it"
    )
    build.add_argument(
        "--database", help="keep views of the tables in this catalog database"
    )
    build.add_argument("--run-date", **run_date_arg)

    add_command("reload", _reload, "warehouse").add_argument(
        "--since",
        type=datetime.fromisoformat,
        help="only months with rows loaded since (UTC)",
    )
    merge_group = add_command(
        "merge", _merge, "warehouse"
    ).add_mutually_exclusive_group(required=True)
    merge_group.add_argument(
        "--deliveries", help="data folder with the delivery tables"
    )
    merge_group.add_argument(
        "--since", type=datetime.fromisoformat, help="raw rows loaded since (UTC)"
    )
    add_command("roll-back", _roll_back, "warehouse")
    add_command("monitor", _monitor, "warehouse").add_argument(
        "--run-date", **run_date_arg
    )

    erase = add_command("erase", _erase, "warehouse")
    erase_group = erase.add_mutually_exclusive_group(required=True)
    erase_group.add_argument("--requests", help="Parquet table of privacy requests")
    erase_group.add_argument("--siren")
    erase.add_argument("--reason")
    erase.add_argument("--sender")
    erase.add_argument(
        "--include-null-status", action="store_true", help="hollow rows too"
    )

    add_command("access", _access, "warehouse", "siren").add_argument(
        "--output", **output_arg
    )
    add_command("audit-log", _audit_log, "warehouse").add_argument(
        "--output", **output_arg
    )
    add_command("sql", _sql, "warehouse", "query").add_argument(
        "--output", **output_arg
    )

    sample = add_command("sample", _sample, "folder")
    sample.add_argument("--establishments", type=int, default=1_000)
    sample.add_argument("--months", type=int, default=3)
    sample.add_argument(
        "--start", default=date(2026, 1, 1), help="a day of the first month", **date_arg
    )

    run = add_command("run", _run)
    run.add_argument("job", choices=discover_jobs(), metavar="job")
    run.add_argument("data_dir")
    run.add_argument("--run-date", help="default: today", **date_arg)
    run.add_argument(
        "--cutoff", type=datetime.fromisoformat, help="for the jobs that replay loads"
    )
    run.add_argument(
        "--month", type=_parse_year_month, metavar="YYYY-MM", help="the month to score"
    )
    run.add_argument("--root", help="the warehouse, for the jobs that write")
    run.add_argument("--output", **output_arg)

    add_command("jobs", _jobs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    return options.action(options) or 0
