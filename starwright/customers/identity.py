"""Entity resolution for customer records. A person may move and keep their id, or re-register under a new one."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.customers.cleaning import (
    CUSTOMER_COLUMNS,
    UNKNOWN_CITY,
    get_cleaned_customers,
)
from starwright.functions.text import comparable, is_blank, strip
from starwright.operators.joins import Lookup, look_up
from starwright.operators.matching import (
    hash_key,
    group_by_shared_key,
    one_edit_candidates,
    one_edit_keys,
    summarize_groups,
)
from starwright.operators.reshaping import union_all
from starwright.sources.scratch import new_scratch_path, staging_area
from starwright.sources.store import TableStore

# Normalized placeholders entered at the point of sale when a customer gives no name.
PLACEHOLDER_NAMES = (
    "cliente de mostrador",
    "consumidor final",
    "cliente general",
    "sin nombre",
    "desconocido",
)

# Normalized spellings of each gender code. Any other value maps to a third category, "unknown".
GENDER_SPELLINGS = {
    "f": ("f", "fem", "femenino", "femenina", "mujer", "female", "woman"),
    "m": ("m", "masc", "masculino", "hombre", "varon", "male", "man"),
}

MATCHED_TABLE = "matched_records"
MASTER_TABLE = "master_records"


def _is_known_city() -> Column:
    return ~F.col("ciudad").isin("", UNKNOWN_CITY)


def link_ids(customers_df: DataFrame) -> DataFrame:
    """Group cleaned customers' ids into connected components, linked by exact matches on name and city."""
    match_key = F.when(
        (F.col("nombre") != "") & _is_known_city(), hash_key("nombre", "ciudad")
    )
    aggregations = [F.min("node").alias("group_id"), F.count("*").alias("group_size")]
    with staging_area(customers_df.sparkSession) as stage:
        node_keys_df = stage(
            customers_df.filter(~is_blank(F.col("id_cliente")))
            .select("id_cliente", match_key)
            .toDF("node", "key")
        )
        groups_df = summarize_groups(
            node_keys_df.select("node").distinct(),
            group_by_shared_key(node_keys_df.dropna()),
            *aggregations
        )
    return groups_df.withColumnRenamed("node", "id_cliente")


def build_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer id in ``folder`` with its group's minimum id and size."""
    return link_ids(get_cleaned_customers(spark, folder))


def match_records(
    customers_df: DataFrame, placeholders: Sequence[str] = PLACEHOLDER_NAMES
) -> DataFrame:
    """Fuzzy-match cleaned records that belong to the same person, allowing for typos and new ids.

    Two records match if they have the same id, or the same city and gender and names within edit distance 1,
    ignoring accents and punctuation. Matching is transitive. Records with a name in ``placeholders`` or an
    unknown city match only by id. Adds ``person_key``, ``records`` (the person's record count) and
    ``is_master``, which flags one master record per person. Survivorship prefers a non-placeholder name in
    its most frequent spelling, then a known city, then the latest registration.
    """
    normalized_gender = comparable(F.col("genero"))
    gender_cases = [
        F.when(normalized_gender.isin(*spellings), code)
        for code, spellings in GENDER_SPELLINGS.items()
    ]
    match_columns = {
        "node": F.monotonically_increasing_id(),
        "name": comparable(F.col("nombre")),
        "city": F.when(_is_known_city(), comparable(F.col("ciudad"))),
        "gender": F.coalesce(*gender_cases, F.lit("unknown")),
        "account": F.nullif(strip(F.col("id_cliente")), F.lit("")),
    }
    row_hash = hash_key(*CUSTOMER_COLUMNS)
    master_priority = F.struct(
        ~F.col("is_placeholder"),
        "name_uses",
        F.isnotnull("city"),
        "fecha_registro",
        row_hash,
        "node",
    )
    aggregations = [
        F.coalesce(F.min("account"), F.format_string("no-id-%d", F.min("node"))).alias(
            "person_key"
        ),
        F.count("*").alias("records"),
        F.max(master_priority)["node"].alias("master"),
    ]
    with staging_area(customers_df.sparkSession) as stage:
        records_df = stage(customers_df.withColumns(match_columns))
        records_df = stage(
            look_up(
                records_df,
                [Lookup(_compute_name_stats(records_df, placeholders), ["name"])],
                ["node"],
            )
        )
        matched_df = summarize_groups(
            records_df,
            group_by_shared_key(_build_match_keys(records_df)),
            *aggregations
        )
    return matched_df.selectExpr(
        "person_key", "records", "node = master AS is_master", *CUSTOMER_COLUMNS
    )


def _build_match_keys(records_df: DataFrame) -> DataFrame:
    """Build the keys that matching records share. Fuzzy keys use one record per distinct name, city and gender."""
    key_columns = ("name", "city", "gender")
    matchable_df = records_df.filter("NOT is_placeholder AND city != ''")
    representatives_df = matchable_df.groupBy(*key_columns).agg(
        F.min("node").alias("node")
    )
    return union_all(
        [
            records_df.dropna(subset="account").select(
                "node", hash_key("account").alias("key")
            ),
            matchable_df.select("node", hash_key(*key_columns).alias("key")),
            one_edit_keys(
                one_edit_candidates(representatives_df, "node", *key_columns),
                "node",
                *key_columns
            ),
        ]
    )


def _compute_name_stats(
    records_df: DataFrame, placeholders: Sequence[str]
) -> DataFrame:
    """Count records per normalized name, and flag names that are too short or within one edit of a placeholder."""
    normalized_placeholders = F.array(
        *[comparable(F.lit(name)) for name in placeholders]
    ).cast("array<string>")
    matches_placeholder = F.exists(
        normalized_placeholders,
        lambda placeholder: F.levenshtein("name", placeholder, 1) >= 0,
    )
    name_counts_df = records_df.groupBy("name").agg(F.count("*").alias("name_uses"))
    return name_counts_df.withColumn(
        "is_placeholder", (F.length("name") < 2) | matches_placeholder
    )


def fuzzy_match(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    placeholders: Sequence[str] = PLACEHOLDER_NAMES,
) -> DataFrame:
    """Match the customers in ``folder``, and write the matched records and one master record per person.

    Returns all matched records, with the master records flagged.
    """
    revision = TableStore.open(
        spark, output or new_scratch_path(spark, "customers")
    ).revise()
    revision.replace(
        MATCHED_TABLE, match_records(get_cleaned_customers(spark, folder), placeholders)
    )
    revision.replace(
        MASTER_TABLE, revision.read(MATCHED_TABLE).filter("is_master").drop("is_master")
    )
    return revision.commit().read(MATCHED_TABLE)
