"""Run the operators with production settings on a folder's ``documents``, ``embeddings`` and ``pages`` tables."""

import os
import warnings
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm import bpe, context_mixing, extraction, language, packing, quality
from starwright.llm.documents import document_key, is_held_out
from starwright.llm.inner_products import quantize, find_top_inner_products
from starwright.llm.line_dedup import remove_repeated_lines
from starwright.llm.pseudonyms import pseudonymize
from starwright.llm.simhash import find_near_duplicates
from starwright.llm.unigrams import unigram_scores
from starwright.session import small_arrow_batches
from starwright.sources.scratch import materialize
from starwright.sources.tables import table_location, repartition_small_input

PACKING_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
PSEUDONYM_KEY_SETTING = "spark.starwright.pseudonyms.secret"
_DEMO_KEY = "for trials only"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read all columns of the ``documents`` table."""
    return repartition_small_input(
        spark.read.parquet(table_location(folder, "documents")), "doc_id"
    )


def resolve_tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path in any Spark-readable directory, defaulting to the local ``$TOKENIZER_DIR``."""
    return f"{tokenizer_dir or 'file://' + str(Path(os.environ['TOKENIZER_DIR']).resolve())}/{name}"


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key. If unset, warn and fall back to an insecure, public demo key."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        warnings.warn(
            f"{PSEUDONYM_KEY_SETTING} is not set, so anyone can undo the pseudonyms",
            stacklevel=2,
        )
    return key or _DEMO_KEY


def nearest_embeddings(
    spark: SparkSession, folder: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the top ``k`` quantized embeddings by inner product for each ID divisible by ``query_every``."""
    embeddings = spark.read.parquet(table_location(folder, "embeddings"))
    vectors = embeddings.select("vec_id", quantize(F.col("embedding")).alias("vector"))
    return find_top_inner_products(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors, k
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences and return each chunk's position and token ID checksum."""
    chunks = packing.pack_documents(
        read_documents(spark, folder),
        resolve_tokenizer_file(PACKING_TOKENIZER, tokenizer_dir),
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token IDs and decoded bytes."""
    ranks = bpe.read_ranks(
        spark, resolve_tokenizer_file(MULTILINGUAL_RANKS, tokenizer_dir)
    )
    ids_csv = F.concat_ws(",", F.col("ids").cast("array<string>"))
    token_stats = {
        "n_tokens": F.size("ids").cast("long"),
        "ids_sha256": F.sha2(ids_csv, 256),
    }
    with small_arrow_batches(spark):
        decoded = bpe.decode(
            bpe.encode(read_documents(spark, folder), ranks).withColumns(token_stats),
            ranks,
        )
        digests = decoded.select(
            "doc_id", *token_stats, F.sha2("decoded", 256).alias("decoded_sha256")
        )
        return materialize(digests, "token-digests")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under context-mixing and unigram models trained on a 90% split."""
    # Join the two scores on the full document key, since IDs may be null or duplicated.
    columns = [
        document_key().alias("doc_id"),
        "text",
        is_held_out(10).alias("held_out"),
    ]
    keyed = read_documents(spark, folder).select(*columns)
    is_training = ~F.col("held_out")
    with small_arrow_batches(spark):
        model = context_mixing.train(keyed.filter(is_training))
        unigrams = unigram_scores(keyed, is_training).withColumnRenamed(
            "score", "base_score"
        )
        baseline = materialize(unigrams.dropDuplicates(["doc_id"]), "unigram-scores")
        scores = context_mixing.score(keyed, model).join(baseline, "doc_id", "left")
    metric_cols = [
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits",
        "bits_per_byte",
    ]
    return scores.select("doc_id.doc_id", "held_out", *metric_cols)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on the labels of an 80% split."""
    documents = read_documents(spark, folder)
    held_out = is_held_out(5)
    predictions = language.predict_languages(
        documents, language.train_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report quality metrics and results per document. ``base_failed`` means too short or mostly repeated phrases."""
    base_failed = F.arrays_overlap(
        "broken_rules", F.lit(["too_short", "repeated_phrases"])
    ).alias("base_failed")
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    reason_cols = [
        F.array_join("broken_rules", ",").alias("broken_rules"),
        "domain",
        "host_failure_rate",
        "host_rejected",
    ]
    return quality.evaluate_quality(read_documents(spark, folder)).select(
        "doc_id", *metric_cols, base_failed, "kept", *reason_cols
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash (three-word shingles) and the minimum ID in its component (Hamming radius 2)."""
    return find_near_duplicates(read_documents(spark, folder))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return all documents, keeping only the first occurrence of each duplicate or near-duplicate line."""
    return remove_repeated_lines(read_documents(spark, folder))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text using weights trained on pages with article markup."""
    pages = repartition_small_input(
        spark.read.parquet(table_location(folder, "pages")), "page_id"
    )
    return extraction.extract(pages, extraction.train_weights(pages))


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return all documents with personal identifiers replaced by pseudonyms."""
    return pseudonymize(read_documents(spark, folder), get_pseudonym_key(spark))
