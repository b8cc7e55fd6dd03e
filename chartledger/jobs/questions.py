"""Named read-only reports on a loaded store."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from chartledger.jobs.ingest import FILE_LOG
from chartledger.jobs.quality_runs import read_assets
from chartledger.model import CURRENT, HISTORY, MARTS, RAW, Table
from chartledger.operators.constraints import find_duplicate_keys
from chartledger.plans import lookups
from chartledger.plans.audits import find_invalid_intervals
from chartledger.plans.identity import find_near_duplicates
from chartledger.quality.spec import Rule
from chartledger.quality.suite import find_failing_rows
from chartledger.sources.store import Store


class NoRequestsError(ValueError):
    """Raised when a patient report is run without lookup requests."""


@dataclass(frozen=True)
class ReportContext:
    """Report inputs: a `store`, quality `rules`, `today` and optional lookup `requests`."""

    store: Store
    rules: Sequence[Rule]
    today: date
    requests: DataFrame | None = None

    def ask(self, report_name: str) -> DataFrame:
        """Run the named report from `REPORTS`. Nothing is written to the store."""
        return REPORTS[report_name](self)

    def table(self, table: Table) -> DataFrame:
        """Read a table. Raises `UnknownTableError` if it does not exist."""
        return self.store.read(self.store.table(table.name)).select(table.columns)

    def asked(self) -> DataFrame:
        """Return the lookup requests. Raises `NoRequestsError` if none were provided."""
        if self.requests is None:
            raise NoRequestsError("this question needs a table of lookup requests")
        return self.requests


REPORTS: dict[str, Callable[[ReportContext], DataFrame]] = {
    "refused_file": lambda ctx: ctx.table(FILE_LOG).filter("NOT readable"),
    "table_rows": lambda ctx: lookups.table_counts(
        {t.name: ctx.table(t) for t in (RAW, *MARTS)}
    ),
    "repeated_number": lambda ctx: find_duplicate_keys(
        ctx.table(RAW), ["insurance_number"]
    ),
    "open_version": lambda ctx: lookups.open_versions(ctx.table(HISTORY)),
    "broken_interval": lambda ctx: find_invalid_intervals(ctx.table(HISTORY)),
    "near_duplicate": lambda ctx: find_near_duplicates(ctx.table(CURRENT)),
    "failed_test": lambda ctx: find_failing_rows(
        ctx.store.spark, ctx.rules, read_assets(ctx.store, ctx.rules)
    ),
    "current": lambda ctx: lookups.lookup_current_records(
        ctx.asked(), ctx.table(CURRENT)
    ),
    "history": lambda ctx: lookups.histories(ctx.asked(), ctx.table(HISTORY)),
    "as_of": lambda ctx: lookups.lookup_versions_as_of(
        ctx.asked(), ctx.table(HISTORY), ctx.today
    ),
}
