"""A word unigram model with exact counts, used as a baseline for other language model scores."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.batches import get_segment_ids
from starwright.llm.word_blocks import BLOCK_BYTES, Positions, WordBlocks
from starwright.sources.scratch import materialize, eager_shuffle_cleanup, staging_area

# Words are lowercased, so none can collide with this end-of-document token.
_END = "END"


def unigram_scores(
    documents: DataFrame,
    is_training: Column,
    smoothing: float = 0.1,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score every document with a unigram model trained on the rows where ``is_training`` is true.

    Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end token. With ``N`` training
    tokens and vocabulary size ``V``, a token seen ``c`` times has probability
    ``(c + smoothing) / (N + smoothing * (V + 1))``. The result has ``doc_id``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``score`` (log10 probability) and ``train_tokens`` (N).

    Returns one row per input row, and duplicate rows are counted separately. Null or empty text yields only the
    end token. N and V are 0 if there are no training documents. Other columns are ignored.
    """
    spark = documents.sparkSession
    with eager_shuffle_cleanup(spark), staging_area(spark) as stage:
        blocks = WordBlocks(documents, _split_tokens, is_training, block_bytes)
        words = blocks.words()
        vocabulary = stage(
            words.filter("count > 0").groupBy("word").agg(F.sum("count").alias("value"))
        )
        total_tokens, vocab_size = vocabulary.agg(
            F.coalesce(F.sum("value"), F.lit(0)), F.count("*")
        ).first()
        counts = materialize(
            words.join(vocabulary, "word", "left").select("block", "slot", "value"),
            "word-counts",
        )
    score_fn = partial(
        _aggregate_scores, smoothing, total_tokens + smoothing * (vocab_size + 1)
    )
    scores = blocks.reassemble(
        counts, score_fn, "n_tokens long, n_known long, score double"
    )
    return scores.withColumn("train_tokens", F.lit(total_tokens).cast("long"))


def _split_tokens(texts: pa.Array) -> pa.ListArray:
    with_end_token = pc.binary_join_element_wise(pc.ascii_lower(texts), _END, " ")
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(with_end_token))


def _aggregate_scores(
    smoothing: float, denominator: float, positions: Positions, word_counts: pa.Array
) -> dict:
    counts = word_counts.take(positions.slots).fill_null(0).to_numpy()
    segment_ids = get_segment_ids(positions.lengths)
    return {
        "n_tokens": positions.lengths.astype(np.int64),
        "n_known": np.bincount(segment_ids, counts > 0).astype(np.int64),
        "score": np.bincount(segment_ids, np.log10((counts + smoothing) / denominator)),
    }
