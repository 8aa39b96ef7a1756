"""Command-line interface: ``python -m claimspark <command>``.

Each command is a function below. Its parameters after the session are the command's options, and
its docstring is the help text.
"""

import argparse
import inspect
import sys
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from claimspark.functions.draws import DEFAULT_SEED
from claimspark.jobs.corrections import (
    merge_provider_changes,
    restate_year,
    upsert_feed,
)
from claimspark.jobs.deliveries import load_deliveries
from claimspark.jobs.export import publish_outputs
from claimspark.jobs.ingest import ingest_claims, ingest_providers, validate_claims
from claimspark.jobs.live_summary import refresh_state_summary
from claimspark.jobs.load import (
    KeyCheck,
    LoadRefusedError,
    generate_and_load,
    price_and_load,
    replace_tables,
)
from claimspark.jobs.refresh import RefreshPipeline
from claimspark.jobs.report_suite import run_report_suite
from claimspark.jobs.sql_script import STANDARD_REPORTS, run_sql_script
from claimspark.registry import discover_queries
from claimspark.schemas import DRG_CATALOG
from claimspark.session import build_session, build_local_session
from claimspark.sources.catalog import drg_catalog
from claimspark.sources.csv_lines import read_lines
from claimspark.sources.formats import FILE_FORMATS, MissingTableError, scan
from claimspark.sources.store import Store
from claimspark.sources.tables import (
    read_table,
    read_tables,
    scan_claims,
    scan_providers,
)
from claimspark.streaming import feed, landing, monitors

# Maps each streaming job to its writer factory and the static tables it requires.
_STREAMING_JOBS = {
    "land": (landing.land_messages, []),
    "flat-export": (landing.export_flat_claims, ["providers", "claims"]),
    "alerts": (landing.raise_charge_alerts, ["claims"]),
    "state-readmissions": (monitors.track_state_readmissions, ["providers"]),
    "daily-intake": (monitors.track_daily_intake, []),
    "rolling-readmissions": (monitors.track_rolling_readmissions, []),
}
_OPTION_CHOICES = {
    "in_format": FILE_FORMATS,
    "line_breaks": ("in-fields", "between-records"),
    "out_format": FILE_FORMATS,
    "table": ("claims", "providers"),
    "job": tuple(_STREAMING_JOBS),
    "name": tuple(discover_queries()),
}
_MAX_DISPLAY_ROWS = 100


def generate(
    spark: SparkSession,
    store: str,
    providers: int = 50,
    claims: int = 1000,
    seed: int = DEFAULT_SEED,
    catalog: str = "",
) -> None:
    """Load a store with synthetic data, priced from the built-in catalog or a Parquet one."""
    catalog_df = scan(spark, catalog, DRG_CATALOG) if catalog else drg_catalog(spark)
    _print_load_counts(generate_and_load(catalog_df, store, providers, claims, seed))


def load(
    spark: SparkSession,
    store: str,
    claims: str,
    providers: str,
    in_format: str = "parquet",
    line_breaks: str = "in-fields",
) -> None:
    """Replace a store's tables. CSV with line breaks only between records is read in parallel."""
    options = {"multiLine": line_breaks == "in-fields"} if in_format == "csv" else {}
    tables = (
        scan_claims(spark, claims, in_format, **options),
        scan_providers(spark, providers, in_format, **options),
    )
    _print_load_counts(replace_tables(*tables, store))


def price(spark: SparkSession, store: str, data: str) -> None:
    """Replace a store's tables with the priced claim drafts and providers from a data directory."""
    inputs = read_tables(spark, data, "claim_drafts", "providers", "drg_catalog")
    _print_load_counts(price_and_load(*inputs, store))


def report(spark: SparkSession, store: str, out: str) -> None:
    """Publish the reports, dashboard datasets and findings, and print the reports and findings."""
    output = run_report_suite(spark, store, out)
    for name in output.tables:
        if not name.startswith("panel_"):
            _print_table(name, output.read_in_order(name))
    _print_paths(output)


def sql(spark: SparkSession, store: str, out: str, script: str = "") -> None:
    """Run a Spark SQL script, or the six standard reports if no script is given."""
    sql_text = Path(script).read_text(encoding="utf-8") if script else STANDARD_REPORTS
    output = run_sql_script(spark, store, out, sql_text)
    for name in output.tables:
        _print_table(name, output.read_in_order(name))
    _print_paths(output)


def export(spark: SparkSession, store: str, out: str) -> None:
    """Overwrite the CSV tables, typed bundle and findings that BI tools read."""
    for output in publish_outputs(spark, store, out).values():
        for name, row_count in output.row_counts.items():
            print(f"{name}: {row_count:,} rows in {output.path(name)}")


def refresh(spark: SparkSession, data: str, out: str, run_id: str = "") -> None:
    """Price and load claim drafts, then report and export. Reuse a run ID to resume that run."""
    RefreshPipeline(spark, out).run(data, run_id)


def ingest(spark: SparkSession, table: str, files: str, out: str) -> None:
    """Ingest delivered CSV files and quarantine invalid lines."""
    job = ingest_claims if table == "claims" else ingest_providers
    _print_paths(job(read_lines(spark, files), out))


def deliver(
    spark: SparkSession, store: str, claims: str, providers: str, catalog: str
) -> None:
    """Repair, validate and append delivered CSV files to a store, and print claim line outcomes."""
    lines = read_lines(spark, claims), read_lines(spark, providers)
    outcomes = load_deliveries(
        Store(spark, store), *lines, scan(spark, catalog, DRG_CATALOG)
    )
    _print_table("outcomes", outcomes.orderBy("file_name", "outcome"))


def validate(spark: SparkSession, store: str, out: str) -> None:
    """Split the stored claims into valid claims and those that violate a data quality rule."""
    _print_paths(validate_claims(read_table(spark, store, "claims"), out))


def upsert(spark: SparkSession, store: str, data: str) -> None:
    """Upsert the claim feed from a data directory into a store, one month at a time."""
    months = upsert_feed(Store(spark, store), read_table(spark, data, "claim_feed"))
    print(f"Applied months: {', '.join(months) or 'none'}")


def restate(spark: SparkSession, store: str, data: str, year: int) -> None:
    """Replace one discharge year in a store using the claim feed from a data directory."""
    restate_year(Store(spark, store), read_table(spark, data, "claim_feed"), year)


def history(spark: SparkSession, store: str, data: str, out: str) -> None:
    """Publish the version history of a store's providers using a data directory's provider feed."""
    changes = read_table(spark, data, "provider_feed")
    _print_paths(
        merge_provider_changes(read_table(spark, store, "providers"), changes, out)
    )


def summarize(spark: SparkSession, store: str, data: str, out: str) -> None:
    """Update the state summary from a data directory's feeds without modifying the store."""
    _print_table(
        "summary_by_state", refresh_state_summary(spark, store, data, out).read()
    )


def stream(
    spark: SparkSession,
    job: str,
    inbox: str,
    out: str,
    store: str = ".",
    every: str = "",
    max_batch_bytes: int = 0,
    state_partitions: int = 0,
) -> None:
    """Run a streaming job at a trigger interval such as '1 minute', or until input is drained."""
    make_writers, required_tables = _STREAMING_JOBS[job]
    messages = feed.read_feed(spark, inbox, max_batch_bytes)
    writers = make_writers(messages, out, *read_tables(spark, store, *required_tables))
    feed.await_queries(feed.start(spark, writers, every, state_partitions))


def query(
    spark: SparkSession,
    name: str,
    data: str,
    out: str = "",
    out_format: str = "parquet",
) -> None:
    """Run a named query and publish its result, or print the first rows if no output is given."""
    result = discover_queries()[name](spark, data)
    if out:
        _print_paths(Store(spark, out).publish({name: result}, out_format))
    else:
        _print_table(name, result)


def tables(spark: SparkSession, store: str) -> None:
    """Print the current table paths and superseded directories of a store or output."""
    table_store = Store(spark, store)
    _print_paths(table_store)
    for folder in table_store.superseded_folders():
        print(f"superseded: {folder}")


def compact(spark: SparkSession, store: str) -> None:
    """Compact corrections into a store's tables and print the directories no longer needed."""
    for folder in Store(spark, store).expire():
        print(folder)


_COMMANDS = (
    generate,
    load,
    price,
    report,
    sql,
    export,
    refresh,
    ingest,
    deliver,
    validate,
    upsert,
    restate,
    history,
    summarize,
    stream,
    query,
    tables,
    compact,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = argparse.ArgumentParser(prog="claimspark")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine alone"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("queries", help="List the named queries.").set_defaults(
        command=None
    )
    for command in _COMMANDS:
        name, summary = command.__name__, command.__doc__
        _add_options(
            subparsers.add_parser(name, help=summary, description=summary), command
        )
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    cores = options.pop("local")

    if command is None:
        for name, named_query in discover_queries().items():
            print(f"{name}: {named_query.__doc__}")
        return 0
    try:
        command(build_local_session(cores) if cores else build_session(), **options)
    except (MissingTableError, LoadRefusedError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command)
    for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            required=parameter.default is parameter.empty,
            default=parameter.default,
            type=parameter.annotation,
            choices=_OPTION_CHOICES.get(name),
            metavar="QUERY" if name == "name" else None,
        )


def _print_table(title: str, table: DataFrame) -> None:
    print(title)
    table.show(_MAX_DISPLAY_ROWS, truncate=60)


def _print_load_counts(checks: Mapping[str, KeyCheck]) -> None:
    for name, check in checks.items():
        print(f"{name}: {check.offered_rows:,} rows loaded")


def _print_paths(output: Store) -> None:
    for name in output.tables:
        print(f"{name}: {' '.join(output.paths(name))}")
