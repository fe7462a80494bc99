"""Dashboard tables: one per chart, plus a single-row table for the KPI cards."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from starwright.operators.reshaping import union_all
from starwright.sources.store import TableStore

CARD = "card"


def union_visual_data(
    store: TableStore, axes: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Union all dashboard data points into ``visual``, ``label`` and ``amount`` columns.

    ``axes`` maps each chart to SQL expressions over its table for the label and amount. The card table
    is unpivoted to one row per column, with the column name as the label.
    """
    chart_dfs = [
        store.read(name).selectExpr(
            f"'{name}' AS visual",
            f"string({label}) AS label",
            f"double({amount}) AS amount",
        )
        for name, (label, amount) in axes.items()
    ]
    card_df = store.read(CARD)
    stack_args = ", ".join(
        f"'{column}', double({column})" for column in card_df.columns
    )
    unpivoted_df = card_df.selectExpr(
        f"'{CARD}' AS visual",
        f"stack({len(card_df.columns)}, {stack_args}) AS (label, amount)",
    )
    return union_all([*chart_dfs, unpivoted_df])
