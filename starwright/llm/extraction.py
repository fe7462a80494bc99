"""Main-text extraction from web pages by maximum subsequence segmentation, based on Pasternack and Roth (WWW 2009).

Words get positive scores and tags get negative scores, and a linear scan finds the contiguous region with the
highest sum. Token scores are learned from labelled pages, using the fraction of similar tokens that occur in the
main text. A token's features are its kind (word, link or tag), element and zone: ``article`` inside the marked
article, ``beside`` outside the marked region, or ``open`` where the markup is inconclusive. The zone around a
partial article is ``open``, so the word and tag weights determine what is extracted there.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.batches import slice_text_batches
from starwright.llm.documents import sanitize_text
from starwright.llm.draws import compute_sampling_thresholds
from starwright.llm.html_tokens import BLOCK_TAGS, BOILERPLATE, Page, Token, parse_page

Feature = tuple[str, str, str]
Weights = Mapping[Feature, float]

# Penalty, measured in words, for a tag that never occurs in the main text.
_TAG_COST = 8.0
# Pseudocount, in tokens, for the prior from :func:`_prior_probability`.
_PRIOR_STRENGTH = 20
_PROSE_TAGS = frozenset("blockquote br dd dt h1 h2 h3 h4 h5 h6 inline p pre".split())
_LIST_TAGS = frozenset(
    "a caption dl figcaption figure li ol table tbody td th thead tr ul".split()
)


def train_weights(
    pages: DataFrame, main_text: Column | None = None, max_pages: int = 10_000
) -> Weights:
    """Train feature weights on at most ``max_pages`` pages, sampled by a hash of ``page_id``.

    ``main_text`` is a page's ground-truth main text, one block per line. If it is null or omitted, pages with a
    complete ``<article>`` are labelled from that element and other pages are skipped. Every token is also counted
    in the ``open`` zone, which provides the weights for pages without content markup.
    """
    label = F.lit(None) if main_text is None else main_text
    hashed_pages = pages.select(
        F.xxhash64("page_id").alias("draw"),
        sanitize_text("html"),
        label.cast("string").alias("known"),
    )
    hashes = hashed_pages.select(F.lit("all").alias("pages"), "draw")
    threshold = dict(
        compute_sampling_thresholds(hashes, "pages", max_pages).collect()
    ).get("all")
    max_hash = (
        hashes.filter(F.col("draw") <= threshold)
        .orderBy("draw")
        .limit(max_pages)
        .agg(F.max("draw"))
        .first()[0]
    )
    # Duplicate ids can make any number of pages tie at the cutoff hash, so include them only if they all fit.
    include_ties = (
        hashed_pages.filter(F.col("draw") <= F.lit(max_hash)).count() <= max_pages
    )
    sample = hashed_pages.filter(
        F.col("draw") <= F.lit(max_hash) if include_ties else F.col("draw") < max_hash
    )
    partial_counts = sample.mapInArrow(
        _count_features,
        "kind string, tag string, zone string, inside boolean, count long",
    )
    inside_count = F.sum(F.when(F.col("inside"), F.col("count")).otherwise(0))
    totals = (
        partial_counts.groupBy("kind", "tag", "zone")
        .agg(inside_count, F.sum("count"))
        .collect()
    )
    return {
        (kind, tag, zone): _compute_weight((kind, tag, zone), *counts)
        for kind, tag, zone, *counts in totals
    }


def extract(pages: DataFrame, weights: Weights) -> DataFrame:
    """Extract the main text from each page's full ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Blocks are trimmed, whitespace-normalized and joined with line feeds. Boilerplate inside the selected region,
    such as an advert between two paragraphs, is dropped. If regions tie, the first is selected.

    Returns one row per input row. Null html or a page with no words produces an empty text. Other columns
    are ignored.
    """

    def extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            texts = pa.array(
                [
                    extract_main_text(html, weights)
                    for html in batch["text"].to_pylist()
                ],
                pa.string(),
            )
            yield batch.drop_columns("text").append_column("text", texts)

    markup = pages.select("page_id", "url", sanitize_text("html"))
    return markup.mapInArrow(extract_batches, markup.schema).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def extract_main_text(html: str, weights: Weights) -> str:
    """Return the text of the blocks that overlap the highest-scoring region or the page's partial article, if any."""
    page = parse_page(html)
    scores = [
        count * (weights.get(feature) or _compute_weight(feature))
        for feature, count in _extract_features(page)
    ]
    regions = [find_max_score_region(scores), *([page.article] if page.goes_on else [])]
    return "\n".join(
        text
        for span, text in _iter_text_blocks(page.tokens)
        if any(
            span.start < region.stop and region.start < span.stop for region in regions
        )
    )


def find_max_score_region(scores: Sequence[float]) -> range:
    """Return the maximum-sum contiguous range (Kadane's algorithm), or an empty range if no score is positive."""
    best_region = range(0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = index, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_region = range(start, index + 1)
            best_sum = running_sum
    return best_region


def _extract_features(page: Page) -> Iterator[tuple[Feature, int]]:
    """Yield each token's feature and count. Unknown elements share one name to keep feature cardinality low."""
    marked_span, inner_zone = (
        (page.article, "article") if page.article else (page.main, "open")
    )
    outer_zone = "open" if page.goes_on else "beside"
    for index, (kind, tag, _, word_count) in enumerate(page.tokens):
        zone = inner_zone if marked_span is None or index in marked_span else outer_zone
        name = tag if tag in BLOCK_TAGS or tag in ("a", BOILERPLATE) else "inline"
        yield (kind, name, zone), 1 if kind == "tag" else word_count


def _prior_probability(feature: Feature) -> float:
    """Return the prior probability that a token with this feature is in the main text."""
    kind, tag, zone = feature
    if zone != "open":
        return 0.99 if zone == "article" else 0.01
    if kind != "tag":
        return 0.9 if kind == "word" else 0.2
    return 0.96 if tag in _PROSE_TAGS else 0.8 if tag in _LIST_TAGS else 0.2


def _compute_weight(
    feature: Feature, inside_count: int = 0, total_count: int = 0
) -> float:
    probability = (inside_count + _PRIOR_STRENGTH * _prior_probability(feature)) / (
        total_count + _PRIOR_STRENGTH
    )
    return -_TAG_COST * (1 - probability) if feature[0] == "tag" else probability


def _iter_text_blocks(tokens: list[Token]) -> Iterator[tuple[range, str]]:
    """Yield the token span and whitespace-normalized text of each non-empty block."""
    start = 0
    for _, group in groupby(tokens, lambda token: token.ends_block):
        runs = [token.text for token in group]
        if text := " ".join("".join(runs).split()):
            yield range(start, start + len(runs)), text
        start += len(runs)


def _find_labelled_region(page: Page, label: str | None) -> range | None:
    if label is None:
        return None if page.goes_on else page.article
    lines = set(label.split("\n"))
    spans = [span for span, text in _iter_text_blocks(page.tokens) if text in lines]
    return range(spans[0].start, spans[-1].stop) if spans else range(0)


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()
    for batch in slice_text_batches(batches):
        for html, label in zip(batch["text"].to_pylist(), batch["known"].to_pylist()):
            page = parse_page(html)
            if (region := _find_labelled_region(page, label)) is None:
                continue
            for index, ((kind, tag, token_zone), count) in enumerate(
                _extract_features(page)
            ):
                for zone in {token_zone, "open"}:
                    counts[kind, tag, zone, index in region] += count
    if counts:
        columns = [*map(list, zip(*counts)), list(counts.values())]
        yield pa.record_batch(columns, names=["kind", "tag", "zone", "inside", "count"])
