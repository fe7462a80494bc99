"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword, and each codeword bit is predicted by a separate logistic classifier over hashed
character n-grams. Loss-weighted decoding picks the language whose codeword has the lowest loss, weighting each
bit by its classifier's accuracy on that language (Escalera, Pujol and Radeva, 2008). This makes predictions
robust to a few misclassified bits.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.errors import DataQualityError
from starwright.llm.batches import (
    to_code_points,
    find_run_boundaries,
    slice_text_batches,
)
from starwright.llm.documents import select_id_and_text, sanitize_text
from starwright.llm.draws import compute_sampling_thresholds
from starwright.operators.ordering import top_per_group
from starwright.sources.scratch import staging_area

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_FEATURE_BITS = 16
_MAX_NGRAM_LENGTH = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TEXTS_PER_LEARNER = 500
_EPOCHS = 2
_MIN_UPDATES = 1000
_LEARNING_RATE = 2.0
_EXCERPT_LENGTHS = (8, 80)


@dataclass
class LanguageModel:
    """A trained ECOC language classifier.

    ``codewords`` (-1 or 1) and ``reliability`` have one row per language, and ``weights`` has one row per hashed
    n-gram. All three have one column per bit.
    """

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray


def train_language_model(
    labelled: DataFrame, texts_per_language: int = 1000
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` of at most ``texts_per_language`` documents per language.

    Documents are sampled by a hash of ``doc_id``. Rows with a null language or no letters are ignored. The sample
    is partitioned across learners that train in parallel, and their weights are averaged.
    """
    with staging_area(labelled.sparkSession) as stage:
        sample = stage(
            _sample_per_language(
                labelled.filter(F.isnotnull("lang")), texts_per_language
            )
        )
        language_counts = dict(sample.groupBy("lang").count().collect())
        languages = sorted(language_counts)
        codewords = make_codewords(len(languages))
        weights = np.zeros((1 << _FEATURE_BITS, codewords.shape[1]), np.float32)
        if len(languages) < 2:
            return LanguageModel(
                languages, codewords, weights, np.ones(codewords.shape)
            )

        examples = sample.select(
            "draw",
            "text",
            (F.array_position(F.lit(languages), F.col("lang")) - 1).alias("label"),
        )
        num_learners = ceil(
            sum(language_counts.values()) / max(_TEXTS_PER_LEARNER, 50 * len(languages))
        )
        by_learner = examples.withColumn(
            "learner", F.pmod("draw", F.lit(num_learners))
        ).groupBy("learner")
        fitted = by_learner.applyInArrow(
            lambda group: _fit_bit_classifiers(group, codewords),
            "bit long, weights binary",
        )
        for bit, mean in (
            fitted.groupBy("bit")
            .applyInArrow(_average_weights, fitted.schema)
            .collect()
        ):
            weights[:, bit] = np.frombuffer(mean, np.float32)
        return LanguageModel(
            languages,
            codewords,
            weights,
            _estimate_bit_accuracy(examples, codewords, weights),
        )


def predict_languages(
    documents: DataFrame, model: LanguageModel, min_lead: float = 0.5
) -> DataFrame:
    """Predict each document's language, returning ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    Predictions use the full text and nothing else. Scores sum to 1 across languages, and a text is ambiguous if
    the top two differ by less than ``min_lead``; ties are broken alphabetically. A text that is null or has no
    letters is labelled ``und``, flagged ambiguous and scored 0, as is every text if the model has no languages.
    There is one output row per input row. Other columns are ignored.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))
    schema = "doc_id long, lang_pred string, score double, ambiguous boolean"
    return select_id_and_text(documents).mapInArrow(
        partial(_predict_batches, broadcast_model, min_lead), schema
    )


def make_codewords(num_languages: int) -> np.ndarray:
    """Build well-separated codewords: an exhaustive code for up to five languages, else the best of 50 random codes."""
    if num_languages <= 5:
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
        return 2 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    balanced_code = np.tile(
        np.resize([1, -1], num_languages)[:, None], ceil(10 * log2(num_languages))
    )
    return max(
        (rng.permuted(balanced_code, axis=0) for _ in range(50)),
        key=_min_hamming_distance,
    )


def decode(model: LanguageModel, margins: np.ndarray) -> np.ndarray:
    """Convert each row of classifier margins to per-language scores using loss-weighted decoding."""
    bit_weights = model.reliability / model.reliability.sum(axis=1, keepdims=True)
    losses = sum(
        np.logaddexp(0, -sign * margins) @ (bit_weights * (model.codewords == sign)).T
        for sign in (-1, 1)
    )
    # Two codewords differ in about half their bits, so twice the loss gap approximates the mean margin on those bits.
    odds = np.exp(2 * (losses.min(axis=1, keepdims=True) - losses))
    return odds / odds.sum(axis=1, keepdims=True)


def _min_hamming_distance(codewords: np.ndarray) -> float:
    agreement = codewords.astype(float) @ codewords.T
    return (
        codewords.shape[1] - agreement[np.triu_indices(len(codewords), 1)].max()
    ) / 2


def _sample_per_language(labelled: DataFrame, sample_size: int) -> DataFrame:
    """Sample the rows with the lowest ``doc_id`` hashes in each language.

    The exact hash cutoffs are computed first, so only the sampled texts are shuffled.
    """
    hashed = labelled.select("lang", "text", F.xxhash64("doc_id").alias("draw"))
    thresholds = dict(
        compute_sampling_thresholds(hashed, "lang", sample_size).take(MAX_LANGUAGES + 1)
    )
    if len(thresholds) > MAX_LANGUAGES:
        raise DataQualityError(f"The column lang has more than {MAX_LANGUAGES} values")
    if not thresholds:
        return hashed.limit(0)

    def filter_by_hash(cutoffs: dict[str, int]) -> DataFrame:
        cutoff = F.map_from_arrays(F.lit(list(cutoffs)), F.lit(list(cutoffs.values())))[
            F.col("lang")
        ]
        return hashed.filter(F.col("draw") <= cutoff)

    lowest_hashes = top_per_group(
        filter_by_hash(thresholds).drop("text"),
        ["lang"],
        ["draw"],
        sample_size,
        "place",
    )
    exact_cutoffs = dict(lowest_hashes.groupBy("lang").agg(F.max("draw")).collect())
    sample = top_per_group(
        filter_by_hash(exact_cutoffs), ["lang"], ["draw", "text"], sample_size, "place"
    )
    return sample.filter(F.col("text").rlike(r"\p{L}")).select(
        "lang", sanitize_text(), "draw"
    )


def _extract_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse unit vector: hashed n-gram indices and the square roots of their relative frequencies."""
    code_points = to_code_points(f" {text.lower()} ")
    ngram_hashes = [code_points * _HASH_MULTIPLIER]
    for offset in range(1, _MAX_NGRAM_LENGTH):
        ngram_hashes.append(
            (ngram_hashes[-1][:-1] + code_points[offset:]) * _HASH_MULTIPLIER
        )
    features = np.sort(np.concatenate(ngram_hashes) >> 32 - _FEATURE_BITS)
    bounds = find_run_boundaries(features)
    return features[bounds[:-1]].astype(np.intp), np.sqrt(
        (bounds[1:] - bounds[:-1]) / len(features), dtype=np.float32
    )


def _compute_margins(texts: list[str], weights: np.ndarray) -> np.ndarray:
    return np.array(
        [
            values @ weights.take(features, axis=0)
            for features, values in map(_extract_features, texts)
        ]
    )


def _fit_bit_classifiers(examples: pa.Table, codewords: np.ndarray) -> pa.Table:
    """Fit all bit classifiers with SGD, augmenting each text with a random excerpt to handle short texts."""
    examples = examples.sort_by([("draw", "ascending"), ("text", "ascending")])
    rng = np.random.default_rng(0)
    labels = examples["label"].to_numpy()
    weights = np.zeros((1 << _FEATURE_BITS, codewords.shape[1]), np.float32)
    for _ in range(max(_EPOCHS, _MIN_UPDATES // len(examples))):
        for row in rng.permutation(len(examples)):
            text = examples["text"][row].as_py()
            length = rng.integers(*_EXCERPT_LENGTHS)
            start = rng.integers(max(1, len(text) - length))
            targets = codewords[labels[row]].astype(np.float32)
            for features, values in map(
                _extract_features, (text, text[start : start + length])
            ):
                active_weights = weights.take(features, axis=0)
                step = (
                    _LEARNING_RATE
                    * targets
                    * np.exp(-np.logaddexp(0, targets * (values @ active_weights)))
                )
                weights[features] = active_weights + values[:, None] * step
    return pa.table(
        {
            "bit": np.arange(weights.shape[1]),
            "weights": [column.tobytes() for column in weights.T],
        }
    )


def _average_weights(fitted: pa.Table) -> pa.Table:
    mean = np.mean(
        [
            np.frombuffer(buffer, np.float32)
            for buffer in sorted(fitted["weights"].to_pylist())
        ],
        axis=0,
    )
    return pa.table({"bit": fitted["bit"][:1], "weights": [mean.tobytes()]})


def _estimate_bit_accuracy(
    examples: DataFrame, codewords: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the Laplace-smoothed training accuracy for each language and bit."""
    broadcast = examples.sparkSession.sparkContext.broadcast(weights)

    def evaluate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            is_correct = (
                _compute_margins(batch["text"].to_pylist(), broadcast.value)
                * codewords[batch["label"].to_numpy()]
                > 0
            )
            yield pa.record_batch(
                {"label": batch["label"], "is_right": is_correct.tolist()}
            )

    evaluated = examples.mapInArrow(
        evaluate_batches, "label long, is_right array<boolean>"
    )
    per_bit = evaluated.select(
        "label", F.posexplode("is_right").alias("bit", "is_right")
    ).groupBy("label", "bit")
    reliability = np.zeros(codewords.shape)
    for label, bit, accuracy in per_bit.agg(
        (F.count_if("is_right") + 1) / (F.count("*") + 2)
    ).collect():
        reliability[label, bit] = accuracy
    broadcast.destroy()
    return reliability


def _predict_batches(
    shared: Broadcast, min_lead: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model = LanguageModel(**shared.value)
    languages = pa.array([*model.languages, UNDETERMINED])
    for batch in slice_text_batches(batches):
        texts = batch["text"].to_pylist()
        labels = np.full(len(texts), len(model.languages))
        top_scores = np.zeros(len(texts))
        lead = np.zeros(len(texts))
        valid_rows = [
            row for row, text in enumerate(texts) if any(map(str.isalpha, text))
        ]
        if valid_rows and model.languages:
            scores = decode(
                model,
                _compute_margins([texts[row] for row in valid_rows], model.weights),
            )
            second, first = np.sort(np.pad(scores, [(0, 0), (1, 0)]))[:, -2:].T
            labels[valid_rows], top_scores[valid_rows], lead[valid_rows] = (
                scores.argmax(axis=1),
                first,
                first - second,
            )
        columns = {
            "lang_pred": languages.take(labels),
            "score": top_scores,
            "ambiguous": lead < min_lead,
        }
        yield pa.record_batch({"doc_id": batch["doc_id"], **columns})
