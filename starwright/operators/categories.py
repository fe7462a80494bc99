"""Standardize categorical values by mapping spelling variants to a canonical form."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starwright.functions.text import tidy, title_case
from starwright.operators.joins import Lookup, look_up
from starwright.sources.scratch import checkpoint

SYNONYM_COLUMNS = ("column_name", "spelling", "canonical")

# Rule sets up to this size are inlined as map literals, which avoids one join per column.
MAX_INLINE_RULES = 200


def _build_synonym_rules(synonyms: DataFrame) -> DataFrame:
    """Return one canonical value per column and spelling.

    The synonym list is maintained by hand and may have conflicts, which resolve to the minimum value.
    """
    normalized = synonyms.select(
        "column_name", F.lower(tidy(F.col("spelling"))).alias("spelling"), "canonical"
    )
    return (
        normalized.dropna()
        .groupBy("column_name", "spelling")
        .agg(F.min("canonical").alias("canonical"))
    )


def standardize_columns(
    df: DataFrame, columns: Sequence[str], synonyms: DataFrame
) -> DataFrame:
    """Map text columns already cleaned with ``tidy`` to their canonical values, falling back to title case.

    Matching is case-insensitive and not transitive. Canonical values are used verbatim.
    """
    rules = _build_synonym_rules(synonyms)
    collected_rules = rules.take(MAX_INLINE_RULES + 1)
    if len(collected_rules) <= MAX_INLINE_RULES:
        matched, canonical = df, {
            column: _inline_lookup(column, collected_rules) for column in columns
        }
    else:
        matched, canonical = _join_rules(df, columns, checkpoint(rules)), {
            c: f"_{c}_listed" for c in columns
        }
    standardized = {
        column: F.coalesce(canonical[column], title_case(F.col(column)))
        for column in columns
    }
    return matched.withColumns(standardized).select(*df.columns)


def _inline_lookup(column: str, rules: Sequence[Row]) -> Column:
    literals = [
        F.lit(text)
        for rule in rules
        if rule.column_name == column
        for text in (rule.spelling, rule.canonical)
    ]
    return (
        F.try_element_at(F.create_map(*literals), F.lower(column))
        if literals
        else F.lit(None)
    )


def _join_rules(df: DataFrame, columns: Sequence[str], rules: DataFrame) -> DataFrame:
    lookups = []
    for column in columns:
        column_rules = rules.filter(F.col("column_name") == column).drop("column_name")
        lookups.append(
            Lookup(
                column_rules.toDF(f"_{column}_spelling", f"_{column}_listed"),
                [f"_{column}_spelling"],
            )
        )
    keyed_df = df.withColumns(
        {f"_{column}_spelling": F.lower(column) for column in columns}
    )
    return look_up(keyed_df, lookups, df.columns)


def standardize_cells(cells: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Add ``standard_value`` to rows of ``column_name`` and ``raw_value``, using the ``standardize_columns`` rules."""
    keyed_df = cells.withColumn("tidied", tidy(F.col("raw_value"))).withColumn(
        "spelling", F.lower("tidied")
    )
    matched = look_up(
        keyed_df,
        [Lookup(_build_synonym_rules(synonyms), ["column_name", "spelling"])],
        ["raw_value"],
    )
    return matched.select(
        *cells.columns,
        F.coalesce("canonical", title_case(F.col("tidied"))).alias("standard_value"),
    )
