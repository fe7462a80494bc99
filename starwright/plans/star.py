"""Star schema definitions: tables and their source-to-target mappings from flat records."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame

_VARCHAR = re.compile(r"varchar\((\d+)\)")


@dataclass(frozen=True, eq=False)
class Table:
    """A warehouse table. ``columns`` maps names to SQL types, and the first column is the surrogate key."""

    name: str
    columns: Mapping[str, str]

    @property
    def id(self) -> str:
        """The name of the surrogate key column."""
        return next(iter(self.columns))

    @property
    def definition(self) -> str:
        """The column list of a ``CREATE TABLE`` statement."""
        return ", ".join(
            f"{column} {sql_type}" for column, sql_type in self.columns.items()
        )

    @property
    def schema(self) -> str:
        """The DataFrame schema as a DDL string, with ``varchar(n)`` replaced by ``string``."""
        return _VARCHAR.sub("string", self.definition)

    def text_limits(self) -> dict[str, int]:
        """Return the maximum length of each ``varchar`` column."""
        matches = {
            column: _VARCHAR.fullmatch(sql_type)
            for column, sql_type in self.columns.items()
        }
        return {column: int(match[1]) for column, match in matches.items() if match}

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns by name, in schema order, and cast them to its types."""
        types = {
            column: _VARCHAR.sub("string", sql_type)
            for column, sql_type in self.columns.items()
        }
        return df.selectExpr(
            *[
                f"CAST({column} AS {sql_type}) AS {column}"
                for column, sql_type in types.items()
            ]
        )


@dataclass(frozen=True, eq=False)
class Dimension(Table):
    """A dimension table whose members are identified by their natural ``key``.

    Source records may represent the key differently from the table, such as one timestamp for a date and
    a time of day. ``key_as_named`` then defines the source form as SQL over a stored row, and ``derived``
    defines the stored columns as SQL over the source form. ``ranged_by`` names a derived column that spans
    a narrow range within one load, so a range filter can skip most of the table.
    """

    key: tuple[str, ...]
    key_as_named: Mapping[str, str] = field(default_factory=dict)
    derived: Mapping[str, str] = field(default_factory=dict)
    ranged_by: str | None = None

    @property
    def match_key(self) -> list[str]:
        """The join key columns used to match source records to stored members."""
        return list(self.key_as_named or self.key)

    @property
    def attributes(self) -> list[str]:
        """The non-key columns supplied by source records. Their values may conflict between records."""
        return [
            column
            for column in self.columns
            if column not in (self.id, *self.key, *self.derived)
        ]

    def matchable(self, dimension_df: DataFrame) -> DataFrame:
        """Select the surrogate key and the ``match_key`` from stored dimension rows."""
        key_exprs = [
            f"{self.key_as_named.get(column, column)} AS {column}"
            for column in self.match_key
        ]
        return dimension_df.selectExpr(self.id, *key_exprs)


@dataclass(frozen=True, eq=False)
class Role:
    """A role that a dimension plays in the fact table, such as the origin airport.

    ``sources`` maps each match key column and attribute of the dimension to a SQL expression over a flat record.
    """

    foreign_key: str
    dimension: Dimension
    sources: Mapping[str, str]

    def __getitem__(self, column: str) -> Label:
        if column not in self.dimension.columns:
            raise KeyError(f"{self.dimension.name} has no column {column}")
        return Label(self, column)


class Label(NamedTuple):
    """A reference to a dimension column through a specific role. Create one with ``role["column"]``."""

    role: Role
    column: str


class Period(NamedTuple):
    """The fact table's integer partition ``column``: a denormalized copy of ``label``, null where unknown.

    ``source`` is the SQL expression that computes it from a flat record.
    """

    column: str
    label: Label
    source: str


@dataclass(frozen=True, eq=False)
class Star:
    """A star schema: a fact table and its dimension roles.

    ``measures`` are the additive fact columns. ``lineage`` holds the names and types of the extra
    columns that loads write to each fact row to record its source.
    """

    fact: Table
    roles: tuple[Role, ...]
    measures: tuple[str, ...]
    lineage: Mapping[str, str] = field(default_factory=dict)
    period: Period | None = None

    @property
    def dimensions(self) -> list[Dimension]:
        """The distinct dimensions across all roles."""
        return list(dict.fromkeys(role.dimension for role in self.roles))

    @property
    def tables(self) -> list[Table]:
        """All tables in load order, dimensions first."""
        return [*self.dimensions, self.fact]

    @property
    def traced_fact(self) -> Table:
        """The fact table including its lineage and partition columns."""
        partition_columns = {self.period.column: "int"} if self.period else {}
        return Table(
            self.fact.name, {**self.fact.columns, **self.lineage, **partition_columns}
        )

    def partition_column(self, table: Table) -> str | None:
        """Return the table's partition column, or ``None`` if it is unpartitioned."""
        return (
            self.period.column if self.period and table.name == self.fact.name else None
        )

    def roles_of(self, dimension: Dimension) -> list[Role]:
        """Return the roles that a dimension plays."""
        return [role for role in self.roles if role.dimension is dimension]

    def text_limits(self) -> dict[str, int]:
        """Return the maximum length of each source column that is stored unchanged in a ``varchar`` column."""
        limits = self.fact.text_limits()
        for role in self.roles:
            for column, limit in role.dimension.text_limits().items():
                if role.sources.get(column, "").isidentifier():
                    limits[role.sources[column]] = limit
        return limits
