"""Helpers for documents: rows with an integer ``doc_id`` and a ``text``, both nullable."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.operators.ordering import top_per_group


def sanitize_text(column: str = "text") -> Column:
    """Return the column as ``text`` that Python can decode: nulls become empty and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit(""))).alias("text")


def select_id_and_text(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id`` as a long, the text from :func:`sanitize_text`, and any extra columns."""
    return documents.select(
        F.col("doc_id").cast("long"), sanitize_text(), *extra_columns
    )


def document_key() -> Column:
    """Return a key that distinguishes documents even with null or duplicate ids. Keys sort by id, nulls last."""
    # Cast to the type the key has when read from Parquet, so joins can reuse an existing partitioning on it.
    key = F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text"))
    return key.cast("struct<unnumbered: boolean, doc_id: long, text_hash: long>")


def deduplicate_by_document_key(documents: DataFrame) -> DataFrame:
    """Return one row per ``document`` key, nesting all input columns in a ``row`` struct to avoid name collisions.

    Among rows with the same id and text, keep the one whose other columns sort first when cast to a string.
    """
    keyed = documents.select(
        document_key().alias("document"), F.struct("*").alias("row")
    )
    tiebreaker = F.col("row").dropFields("text").cast("string")
    return top_per_group(keyed, ["document"], [tiebreaker], 1, "copy").drop("copy")


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the holdout fold (one of ``num_folds``). Null ids are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == 0, F.lit(True)
    )
