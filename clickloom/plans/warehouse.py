"""Warehouse tables and the daily job stages that keep them in sync.

Each published table records the source state it was built from in its commit metadata. A stage compares
that with the current source and processes only what changed. The job is therefore idempotent: it can be
restarted after stopping at any point, and a run with no new data writes nothing.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from clickloom.config import DEFAULT_ACCOUNT_KEYS, AccountKeys
from clickloom.functions.keys import row_hash
from clickloom.operators.companies import company_days, dimension_of_days
from clickloom.operators.fact import build_fact_partitioned_by_day
from clickloom.operators.flatten import flatten_events
from clickloom.operators.marts import content_mart, main_mart
from clickloom.operators.skew import Lookup
from clickloom.plans.fact_merge import merge_rows, recompute_visitor_facts
from clickloom.plans.loads import load_missing_shards
from clickloom.plans.quarantine import quarantined, require_valid_dates
from clickloom.schemas import EVENT_FACTS, FACT_DAY, SHARD, VISITOR, in_order
from clickloom.session import run_concurrently
from clickloom.sources.scratch import scratch_scope
from clickloom.sources.shards import read_shard, resolve_run_day
from clickloom.sources.tables import Output, VersionedTable, refresh

FLAT_TABLE = "flat"


@dataclass(frozen=True)
class RunReport:
    """Result of a daily run: the requested shard, whether it was found, and the tables that changed."""

    day: str
    shard_found: bool
    changed: tuple[str, ...] = ()


class Warehouse(Output):
    """The flat, quarantine and fact tables, both marts and the company dimension under one root directory."""

    TABLES = (
        "flat",
        "quarantine",
        "fact",
        "main_mart",
        "content_mart",
        "company_dimension",
    )

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        keys: AccountKeys = DEFAULT_ACCOUNT_KEYS,
        flat_table: str = FLAT_TABLE,
    ) -> None:
        super().__init__(spark, root)
        self.keys = keys
        self.flat = self.shards(flat_table)
        self.quarantine = self.table("quarantine")
        self.fact = self.table("fact", FACT_DAY)
        self.main_mart = self.table("main_mart", "event_day")
        self.content_mart = self.table("content_mart", "event_day")
        self.company_dimension = self.table("company_dimension")
        self._company_days = self.table("company_days", FACT_DAY)
        self._reissued_visitors = self.table("reissued_visitors", SHARD)

    def run_day(
        self,
        export_path: str,
        run_date: str | None = None,
        now: datetime | None = None,
        strict: bool = False,
    ) -> RunReport:
        """Run the daily job: load one export shard (yesterday's by default) and publish all tables.

        Nothing is written if the shard is missing. Rows with an invalid date are quarantined;
        with `strict`, they fail the run before anything is written.
        """
        day = resolve_run_day(run_date, now)
        shard = read_shard(self.spark, export_path, day)
        if shard is None:
            return RunReport(day, shard_found=False)
        if strict:
            require_valid_dates(shard)
        changed = (
            *self.load_shard(day, shard),
            *self.publish_fact({day: shard}),
            *self.publish_marts(),
        )
        return RunReport(day, shard_found=True, changed=changed)

    def catch_up(self, export: DataFrame) -> tuple[str, ...]:
        """Backfill shards missing from the flat table, publish all tables and return the names of those that changed."""
        loaded_tables = ["flat"] if load_missing_shards(self.flat, export) else []
        return (*loaded_tables, *self.publish_fact(), *self.publish_marts())

    def read(self, name: str) -> DataFrame:
        """Read one of TABLES with its public schema, which excludes the fact table's internal merge columns."""
        df = getattr(self, name).read()
        return in_order(df, EVENT_FACTS.names) if name == "fact" else df

    def create_views(self) -> None:
        """Register the current snapshot of each table in TABLES as a temporary view of the same name."""
        for name in self.TABLES:
            self.read(name).createOrReplaceTempView(name)

    def superseded(self) -> list[str]:
        """List unreferenced directories left by earlier versions and failed writes. The job never deletes them."""
        tables = (
            table for table in vars(self).values() if isinstance(table, VersionedTable)
        )
        return [path for table in tables for path in table.superseded()]

    def load_shard(self, day: str, shard: DataFrame) -> list[str]:
        """Flatten a shard into its day partition, skipping the write if the contents are unchanged."""
        flattened = flatten_events(shard)
        if day in self.flat.days():
            existing = self.flat.read([day])
            if _checksum(flattened) == _checksum(existing):
                return []
            # Record the partition's visitors before overwriting it, so their facts can be recomputed.
            replaced_shards = [
                *self._reissued_visitors.note("replaced", []),
                [day, self.flat.fingerprints()[day]],
            ]
            self._reissued_visitors.append(
                existing.select(SHARD, VISITOR).distinct(),
                {"replaced": replaced_shards},
            )
        self.flat.replace_days(flattened)
        return ["flat"]

    def publish_fact(
        self, nested_shards: Mapping[str, DataFrame] | None = None
    ) -> list[str]:
        """Sync the fact and quarantine tables with the flat table and return the names of those that changed.

        New shards are merged incrementally, and visitors in reissued shards are recomputed. A single new shard
        supplied in `nested_shards` is merged from its nested form, which has far fewer rows.
        """
        fingerprints = self.flat.fingerprints()
        update_fact = partial(self._update_fact, fingerprints, nested_shards or {})
        return self._run(
            fact=update_fact, quarantine=partial(self._update_quarantine, fingerprints)
        )

    def publish_marts(self) -> list[str]:
        """Refresh the marts and company dimension from the fact table and return the names of those that changed."""
        return self._run(
            main_mart=partial(refresh, self.main_mart, self.fact, main_mart),
            content_mart=partial(refresh, self.content_mart, self.fact, content_mart),
            company_dimension=self._update_companies,
        )

    def _update_companies(self) -> bool:
        refresh(self._company_days, self.fact, company_days)
        return refresh(self.company_dimension, self._company_days, dimension_of_days)

    def _update_fact(
        self, fingerprints: dict[str, str], nested_shards: Mapping[str, DataFrame]
    ) -> bool:
        applied = self.fact.note("shards")
        metadata = {"shards": fingerprints}
        if applied == fingerprints:
            return False
        stale_shards = (applied or {}).items() - fingerprints.items()
        pending_days = sorted(dict(fingerprints.items() - (applied or {}).items()))
        # A shard replaced externally has no record of its previous visitors, so it forces a full rebuild.
        if applied is None or not stale_shards <= set(
            map(tuple, self._reissued_visitors.note("replaced", []))
        ):
            self.fact.overwrite(
                build_fact_partitioned_by_day(self.flat.read(), self.keys),
                metadata,
                arranged=True,
            )
        elif stale_shards:
            previous_visitors = self._reissued_visitors.read(dict(stale_shards))
            incoming = self.flat.read(pending_days)
            visitors = Lookup(
                previous_visitors.select(VISITOR)
                .union(incoming.select(VISITOR))
                .distinct(),
                [VISITOR],
            )
            recompute_visitor_facts(
                self.fact, visitors, self.flat.read(), self.keys, metadata
            )
        else:
            merge_rows(
                self.fact,
                (
                    nested_shards[pending_days[0]]
                    if pending_days == list(nested_shards)[:1]
                    else self.flat.read(pending_days)
                ),
                self.keys,
                metadata,
            )
        return True

    def _update_quarantine(self, fingerprints: dict[str, str]) -> bool:
        added_days = _added_shards(self.quarantine, fingerprints)
        if added_days is None:
            self.quarantine.overwrite(
                quarantined(self.flat.read()), {"shards": fingerprints}
            )
        elif added_days:
            self.quarantine.append(
                quarantined(self.flat.read(added_days)), {"shards": fingerprints}
            )
        return added_days != []

    def _run(self, **stages: Callable[[], bool]) -> list[str]:
        with scratch_scope(self.spark):
            results = run_concurrently(self.spark, *stages.values())
        return [name for name, changed in zip(stages, results, strict=True) if changed]


def _added_shards(
    table: VersionedTable, fingerprints: dict[str, str]
) -> list[str] | None:
    """Return shards not yet applied to `table`, or None if it has no shard metadata or an applied shard changed or was removed."""
    applied = table.note("shards")
    if applied is None or not applied.items() <= fingerprints.items():
        return None
    return sorted(fingerprints.keys() - applied.keys())


def _checksum(df: DataFrame) -> tuple:
    """Return an order-independent checksum: the row count and the sum of row hashes."""
    return tuple(df.agg(count("*"), F.sum(row_hash(df.columns))).first())
