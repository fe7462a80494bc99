"""Helpers for building small test corpora. All text is synthetic."""

import random
import string
from collections.abc import Iterable, Sequence
from pathlib import Path
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_df, write_parquet

Document = tuple[int | None, str | None]

# Column names the operators use internally, added to the input to test for name collisions.
CLASHING_COLUMNS = (
    "row",
    "document",
    "line",
    "lines",
    "numbers",
    "words",
    "count",
    "key",
    "ids",
    "root",
    "score",
)
EDGE_CASE_DOCUMENTS: list[Document] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r\n "),
    (9004, "Twice the very same row."),
    (9004, "Twice the very same row."),
    (9004, "One id, but quite another text!"),
    (None, "A text that has no id at all"),
    (-9005, "ÉTÉ naïve 漢字 Ωμέγα 🙂🙂 it's  they'll  x\x1c\x00 <|endoftext|> 12345"),
    (9006, "ab" * 20_000),
    (9007, " ".join(f"w{i * 7919 % 30_011}" for i in range(60_000))),
]


def random_text(
    seed: int, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    """Generate space-separated random words, determined by the seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def make_documents_df(spark: SparkSession, rows: Sequence[Document]) -> DataFrame:
    """Build a documents DataFrame with extra columns that could collide with internal column names."""
    return make_df(spark, rows, "doc_id long, text string").selectExpr(
        "*", *[f"'x' AS {c}" for c in CLASHING_COLUMNS]
    )


def write_documents(directory: Path, rows: Sequence[Document]) -> str:
    """Write a ``documents`` table with null ``lang`` and ``source`` columns, and return the directory."""
    schema = ", ".join(
        [
            "doc_id long",
            *(
                f"{name} string"
                for name in ("text", "lang", "source", *CLASHING_COLUMNS)
            ),
        ]
    )
    return write_parquet(directory / "documents.parquet", rows, schema)


def is_held_out(doc_id: int | None, num_folds: int) -> bool:
    return doc_id is None or crc32(str(doc_id).encode()) % num_folds == 0


def min_node_per_component(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each node from 0 to ``num_nodes - 1`` with the smallest node in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InPandas", "InArrow"))
