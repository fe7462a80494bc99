"""A persisted star schema, with fact-level and aggregate queries."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.concurrency import run_in_parallel
from starwright.functions.totals import compute_partial_totals
from starwright.operators.joins import Lookup, fits_broadcast, look_up
from starwright.plans.star import Label, Role, Star, Table
from starwright.sources.store import TableStore

# Filter predicates on labels, combined with AND.
Selection = Collection[tuple[Label, Callable[[Column], Column]]]


@dataclass(frozen=True)
class Warehouse:
    """A snapshot of a star schema's tables as of one committed load. Later loads don't affect it."""

    star: Star
    store: TableStore

    @staticmethod
    def open(
        spark: SparkSession, location: str, star: Star, *, allow_new: bool = False
    ) -> Warehouse:
        """Open the warehouse at ``location``. With ``allow_new``, return an empty warehouse if none exists."""
        store = TableStore.open(spark, location)
        if not (
            allow_new
            or store.number
            or any(store.folders(table.name) for table in star.tables)
        ):
            raise FileNotFoundError(f"There is no warehouse at {location}")
        return Warehouse(star, store)

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to read the tables."""
        return self.store.spark

    def read(self, table: Table) -> DataFrame:
        """Read all rows of a table."""
        return self.store.read(table.name, table.schema)

    def last_id(self, table: Table) -> int:
        """Return the table's maximum id, or 0 if it is empty. Prefer the value recorded by loads to avoid a scan."""
        recorded_ids = self.store.progress.get("last_ids", {})
        if table.name in recorded_ids:
            return recorded_ids[table.name]
        if not self.store.folders(table.name):
            return 0
        return self.read(table).agg(F.max(table.id)).first()[0] or 0

    def last_ids(self) -> dict[str, int]:
        """Return the :meth:`last_id` of every table, keyed by table name."""
        ids = run_in_parallel(
            self.spark, [partial(self.last_id, table) for table in self.star.tables]
        )
        return {table.name: last_id for table, last_id in zip(self.star.tables, ids)}

    def copy(self, location: str) -> Warehouse:
        """Return a copy that can be modified independently. It becomes visible at ``location`` on its first commit."""
        return Warehouse(
            self.star,
            self.store.copy(location, [table.name for table in self.star.tables]),
        )

    def emptied(self) -> Warehouse:
        """Return an empty view of this warehouse, so the next load overwrites instead of appending."""
        return Warehouse(
            self.star, self.store.without([table.name for table in self.star.tables])
        )

    def sql(self, query: str) -> DataFrame:
        """Run a Spark SQL query against the warehouse's tables. Table names are case-insensitive."""
        tables = {table.name: self.read(table) for table in self.star.tables}
        ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
        escaped_query = query.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
        return self.spark.sql(f"WITH {ctes} ({escaped_query}\n)", **tables)

    def facts(
        self,
        *,
        required: Collection[Role] = (),
        selection: Selection = (),
        **labels: Label,
    ) -> DataFrame:
        """Return one row per fact with its lineage and the given labels, e.g. ``facts(origin=ORIGIN["airport_code"])``.

        Roles that are ``required`` or filtered by ``selection`` are inner joined. Other roles are left joined, so
        unmatched facts get null labels. The left joins run in argument order, so pass wide labels last.
        """
        facts = self._in_selected_periods(selection)
        return look_up(
            facts,
            self.lookups(labels, required, selection).values(),
            [self.star.fact.id],
        )

    def totals(
        self,
        *,
        where: Column | None = None,
        required: Collection[Role] = (),
        selection: Selection = (),
        **labels: Label,
    ) -> DataFrame:
        """Return partial aggregates of the facts matching ``where`` and ``selection``, with the given labels.

        Group the result by the labels and finalize it with :mod:`starwright.functions.totals`. Facts are
        pre-aggregated by foreign key before the dimension joins, which keeps those joins small and avoids skew.
        This assumes that at most one role has a large dimension; use :meth:`facts` otherwise.
        Filters on small dimensions are applied during the scan as broadcast semi joins.
        """
        lookups = self.lookups(labels, required, selection)
        facts = self._in_selected_periods(selection)
        if where is not None:
            facts = facts.filter(where)
        for role in dict.fromkeys(label.role for label, _ in selection):
            if fits_broadcast(
                selected_ids := lookups[role].table.select(role.foreign_key)
            ):
                facts = facts.join(
                    F.broadcast(selected_ids), role.foreign_key, "left_semi"
                )
                if not any(label.role is role for label in labels.values()):
                    del lookups[role]
        totals = facts.groupBy(*[role.foreign_key for role in lookups]).agg(
            *compute_partial_totals(self.star.measures)
        )
        for members, join_keys, join_type in lookups.values():
            totals = totals.join(members, join_keys, join_type)
        return totals

    def _in_selected_periods(self, selection: Selection) -> DataFrame:
        """Read the fact table, pruning the partitions that ``selection`` excludes."""
        facts = self.read(self.star.traced_fact)
        period = self.star.period
        for label, predicate in selection:
            if period and label == period.label:
                facts = facts.filter(
                    predicate(F.col(period.column)) | F.isnull(period.column)
                )
        return facts

    def lookups(
        self,
        labels: Mapping[str, Label],
        required: Collection[Role] = (),
        selection: Selection = (),
    ) -> dict[Role, Lookup]:
        """Build a lookup of filtered members and labels for each role in ``labels``, ``required`` or ``selection``."""
        lookups = {}
        required = [*(label.role for label, _ in selection), *required]
        for role in dict.fromkeys(
            [*required, *(label.role for label in labels.values())]
        ):
            members = self.read(role.dimension)
            for label, predicate in selection:
                members = (
                    members.filter(predicate(F.col(label.column)))
                    if label.role is role
                    else members
                )
            columns = [
                f"{label.column} AS {name}"
                for name, label in labels.items()
                if label.role is role
            ]
            members = members.selectExpr(
                f"{role.dimension.id} AS {role.foreign_key}", *columns
            )
            lookups[role] = Lookup(
                members, [role.foreign_key], "inner" if role in required else "left"
            )
        return lookups
