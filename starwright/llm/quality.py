"""Rule-based document quality filtering, with host-level rejection based on document failure rates.

Failure rates are noisy for hosts with few documents, so each host's rate is shrunk towards the mean across hosts
using a beta prior fitted to all hosts (empirical Bayes). Only built-in Spark expressions are used.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.operators.joins import Lookup, look_up
from starwright.sources.scratch import materialize

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_CAPITALS = r"\p{Lu}\p{Lu}+"
_WINDOW = ("first", "second", "third")
_DOMAIN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
# Lower and upper bounds on the prior's effective sample size, in documents.
_PRIOR_STRENGTH = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts. Ratios are relative to a document's words or non-blank lines."""

    min_words: int = 50
    max_repeated_words: float = 0.5
    max_symbols_per_word: float = 0.2
    max_duplicate_lines: float = 0.5
    max_capitalised_words: float = 0.4
    # A host is rejected if its pass rate is below this fraction of the mean pass rate across hosts.
    min_relative_pass_rate: float = 0.5

    def broken(self) -> dict[str, Column]:
        """Map each rule name to a predicate on the metric columns that is true when the rule is violated."""
        n_words = F.col("n_words")
        return {
            "too_short": n_words < self.min_words,
            "repeated_phrases": F.col("n_repeat_words")
            > self.max_repeated_words * n_words,
            "symbols": F.col("n_symbols") > self.max_symbols_per_word * n_words,
            "duplicate_lines": F.col("n_dup_lines")
            > self.max_duplicate_lines * F.col("n_lines"),
            "shouting": F.col("n_capitalised") > self.max_capitalised_words * n_words,
        }


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Return each document's quality metrics, ``broken_rules``, and ``host_rejected`` and ``kept`` flags.

    A document is kept if it passes every rule and its host is not rejected. ``host`` names a column of host names
    or URLs, which are normalized to ``domain``; ``host_failure_rate`` is the domain's smoothed failure rate.

    Returns one row per input row, and duplicate rows are counted separately. Null text has zero words. Documents
    without a domain are evaluated on their text only. A value equal to a threshold passes. Other columns are ignored.
    """
    violations = F.array_compact(
        F.array(
            *[F.when(condition, name) for name, condition in rules.broken().items()]
        )
    )
    metrics = materialize(
        _compute_metrics(documents, host).withColumn("broken_rules", violations),
        "quality-measures",
    )
    joined = look_up(
        metrics,
        [Lookup(evaluate_hosts(metrics, rules), ["domain"])],
        ["doc_id", "content_hash"],
    )
    is_rejected = F.coalesce("host_rejected", F.lit(False))
    return joined.withColumns(
        {
            "host_rejected": is_rejected,
            "kept": (F.size("broken_rules") == 0) & ~is_rejected,
        }
    )


def filter_by_quality(
    documents: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all columns unchanged. IDs may be null or duplicated."""
    evaluated = evaluate_quality(documents, rules, host)
    rejected = materialize(
        evaluated.filter(~F.col("kept")).select("doc_id", "content_hash").distinct(),
        "rejected",
    )
    keyed = documents.select("doc_id", _content_hash(host), F.struct("*").alias("row"))
    join_cond = keyed["doc_id"].eqNullSafe(rejected["doc_id"]) & (
        keyed["content_hash"] == rejected["content_hash"]
    )
    return keyed.join(rejected, join_cond, "left_anti").select("row.*")


def evaluate_hosts(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the posterior mean failure rate and rejection flag for each ``domain``."""
    by_domain = metrics.filter(F.isnotnull("domain")).groupBy("domain")
    totals = by_domain.agg(
        F.count("*").alias("documents"),
        F.count_if(F.size("broken_rules") > 0).alias("failures"),
    )
    hosts = materialize(totals, "quality-hosts")
    prior_mean, prior_strength = _estimate_beta_prior(hosts)
    failure_rate = (F.col("failures") + prior_mean * prior_strength) / (
        F.col("documents") + prior_strength
    )
    is_rejected = 1 - failure_rate < rules.min_relative_pass_rate * (1 - prior_mean)
    return hosts.select(
        "domain",
        failure_rate.alias("host_failure_rate"),
        is_rejected.alias("host_rejected"),
    )


def _estimate_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Estimate the prior's mean and strength (alpha + beta) by the method of moments.

    Hosts are weighted equally so that a large host can't dominate the prior. Only variance beyond sampling noise
    (overdispersion) reduces the strength.
    """
    min_strength, max_strength = _PRIOR_STRENGTH
    rate = F.col("failures") / F.col("documents")
    mean, variance, sampling_noise = hosts.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("documents"))
    ).first()
    if not variance or sampling_noise == 1:
        return mean or 0.0, max_strength
    correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    return mean, max(min_strength, 1 / max(correlation, 1 / (max_strength + 1)) - 1)


def _content_hash(host: str) -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")), host).alias("content_hash")


def _compute_metrics(documents: DataFrame, host: str) -> DataFrame:
    """Compute the counts used by the rules. Each step is a separate projection so its arrays are built only once."""
    text = F.col("text")
    words = F.col("words")
    trigrams = F.col("windows")
    domain = F.nullif(
        F.regexp_extract(F.lower(F.trim(host)), _DOMAIN, 1), F.lit("")
    ).alias("domain")
    df = documents.select(
        "doc_id", _content_hash(host), domain, F.coalesce(text, F.lit("")).alias("text")
    )
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    df = df.withColumns(
        {"words": F.regexp_extract_all(text, F.lit(_WORD), 0), "lines": lines}
    )

    # Sort the word trigrams so duplicates are adjacent. Trigrams that run past the end contain a null and never match.
    shifted = [
        F.slice(words, start, F.size(words)).alias(name)
        for start, name in enumerate(_WINDOW, 1)
    ]
    starts = F.sequence(F.lit(0), F.size(words)).alias("start")
    df = df.withColumn("windows", F.sort_array(F.arrays_zip(*shifted, starts)))

    def equals_previous(current: Column, previous: Column) -> Column:
        return reduce(
            and_, [current[name] == previous[name] for name in reversed(_WINDOW)]
        )

    def get_repeated_positions(current: Column, previous: Column) -> Column:
        positions = [
            trigram["start"] + offset
            for trigram in (current, previous)
            for offset in range(len(_WINDOW))
        ]
        return F.when(
            equals_previous(current, previous), F.array(*positions)
        ).otherwise(F.array())

    repeated_positions = F.zip_with(
        F.slice(trigrams, 2, F.size(trigrams)), trigrams, get_repeated_positions
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
        "n_capitalised": F.regexp_count(text, F.lit(_CAPITALS)),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.size(F.array_distinct(F.flatten(repeated_positions))),
    }
    metric_cols = [count.cast("long").alias(name) for name, count in counts.items()]
    return df.select("doc_id", "content_hash", "domain", *metric_cols)
