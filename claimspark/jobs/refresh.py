"""Full refresh pipeline: price and load claims, then build reports and exports."""

import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.sql import SparkSession

from claimspark.jobs.export import bi_tables, export_csv_and_bundle
from claimspark.jobs.load import price_and_load
from claimspark.jobs.report_suite import SharedTotals, run_report_suite
from claimspark.session import run_concurrently
from claimspark.sources.formats import MissingTableError
from claimspark.sources.outlet import Outlet
from claimspark.sources.store import Store
from claimspark.sources.tables import read_table, read_tables

_EXPORT_STAGES = ("csv", "bundle")


@dataclass(frozen=True)
class RefreshPipeline:
    """Refreshes the ``store``, ``reports``, ``csv`` and ``bundle`` directories under ``work_dir``.

    Each stage commits its input version atomically with its output, and is skipped if that version
    is unchanged. To resume an interrupted run, rerun it with the same ``run_id``.
    """

    spark: SparkSession
    work_dir: str

    def run(self, input_dir: str, run_id: str | None = None) -> None:
        """Run all stages. Without a ``run_id``, the input is always reloaded."""
        self.load(input_dir, run_id or uuid.uuid4().hex)
        self._update("reports", *_EXPORT_STAGES)

    def load(self, input_dir: str, run_id: str) -> None:
        """Price and load the claim drafts in ``input_dir``, unless this run has already done so."""
        if self.output("store").notes.get("run_id") != run_id:
            inputs = read_tables(
                self.spark, input_dir, "claim_drafts", "providers", "drg_catalog"
            )
            price_and_load(*inputs, self._folder("store"), run_id=run_id)

    def report(self) -> None:
        """Rebuild the reports, dashboard panels and findings if they are stale."""
        self._update("reports")

    def export(self) -> None:
        """Rebuild the CSV export and the bundle if they are stale."""
        self._update(*_EXPORT_STAGES)

    def output(self, name: str) -> Store | Outlet:
        """Return the current output of the named stage."""
        return (Outlet if name in _EXPORT_STAGES else Store)(
            self.spark, self._folder(name)
        )

    def _update(self, *stages: str) -> None:
        """Rebuild the stale stages from a single shared aggregation of the claims."""
        spark = self.spark
        store_dir = self._folder("store")
        store_version = self._store_edition()
        stale_stages = {name for name in stages if self._is_stale(name, store_version)}
        if not stale_stages:
            return
        totals = SharedTotals.of(read_table(spark, store_dir, "claims"))
        jobs = []
        if stale_stages.intersection(_EXPORT_STAGES):
            tables = bi_tables(spark, store_dir, totals)
            jobs.append(partial(export_csv_and_bundle, tables, self.work_dir))
        if "reports" in stale_stages:
            out_dir = self._folder("reports")
            jobs.append(partial(run_report_suite, spark, store_dir, out_dir, totals))
        run_concurrently(
            spark, [partial(job, store_edition=store_version) for job in jobs]
        )

    def _folder(self, name: str) -> str:
        return f"{self.work_dir}/{name}"

    def _is_stale(self, name: str, store_edition: int) -> bool:
        return self.output(name).notes.get("store_edition") != store_edition

    def _store_edition(self) -> int:
        store = self.output("store")
        if "claims" not in store:
            raise MissingTableError(store.root)
        return store.number
