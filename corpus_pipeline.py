"""Pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All but the last
preserve the document schema. Intermediate results are written as Parquet between stages, so an executor failure
only recomputes tasks of the current stage.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm import line_dedup, packing, pseudonyms, quality, simhash
from starwright.llm.queries import (
    PACKING_TOKENIZER,
    get_pseudonym_key,
    read_documents,
    resolve_tokenizer_file,
)
from starwright.sources.scratch import materialize, eager_shuffle_cleanup, staging_area


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail a quality rule or come from a rejected host."""
    return quality.filter_by_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical or similar lines, keeping one per group."""
    return line_dedup.remove_repeated_lines(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate group. Documents emptied by line deduplication form one group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymize PII using the session's key."""
    return pseudonyms.pseudonymize(docs, get_pseudonym_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return the segments with their token ids and CRC32 checksum."""
    return packing.pack_documents(
        docs, resolve_tokenizer_file(PACKING_TOKENIZER)
    ).withColumn("ids_crc32", F.crc32("ids"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", pseudonymize),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    *upstream_stages, (final_name, final_transform) = STAGES
    docs = read_documents(spark, sf_dir)
    with eager_shuffle_cleanup(spark), staging_area(spark) as stage:
        for _, transform in upstream_stages:
            docs = stage(transform(spark, docs, sf_dir))
        return materialize(final_transform(spark, docs, sf_dir), final_name)
