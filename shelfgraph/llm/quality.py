"""Document quality filters calibrated to bound the false rejection rate.

Each rule scores one sign of low-quality text as a *level* on a fixed scale. Labelled documents are
split by a hash of their id. Rules and cutoffs are selected on the training fold. On the holdout,
each stratum then gets the smallest *slack* (a margin added to all cutoffs) that passes an exact
binomial test. Slacks are tested from loosest to strictest, which needs no multiple-testing
correction; the Bonferroni correction is applied across strata.

Only the DataFrame API is used. Texts are read once and never shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from shelfgraph.llm.expressions import evaluate_once, null_to_empty
from shelfgraph.operators.skew import HotKeys, salted_join
from shelfgraph.workspace import materialize, materialize_with_count

# Fixed base rules: minimum word count and maximum percentage of words in repeated n-grams.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# Calibrated rules. Each is a ratio of two counts that is high for low-quality text.
RULES = {
    "symbols": ("n_symbols", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "non_letters": ("n_non_letters", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "long_words": ("word_chars", "n_words"),
    "short_words": ("n_words", "word_chars"),
}

# A ratio r maps to level floor(8 * log2(1 + 100 r)).
_LEVELS_PER_DOUBLING = 8

# One fold of the labelled documents is used to select cutoffs; the rest form the holdout.
_FOLDS = 4


@dataclass(frozen=True)
class RiskBound:
    """The maximum false rejection rate for any stratum, guaranteed at the given ``confidence``.

    The bound applies to good documents that pass the base rules, and assumes that the labelled ones
    are an independent sample of them.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95


def compute_quality_metrics(documents: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return ``doc_id``, ``stratum``, counts over the full text, and ``base_failed`` for each row.

    Words are delimited by ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate
    an earlier line, and ``n_repeat_words`` counts words covered by a 5-gram repeated in the text.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized = documents.select(
        "doc_id", F.col(stratum).alias("stratum"), null_to_empty("text").alias("text")
    ).withColumns(
        {
            "words": F.regexp_extract_all(text, F.lit(r"\S+"), 0),
            "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")),
        }
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\s\p{M}]")),
    }
    count_columns = (count.cast("long").alias(name) for name, count in counts.items())
    metrics = tokenized.select("doc_id", "stratum", *count_columns)
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return metrics.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams, skipping the sort if all n-gram hashes are distinct."""
    n_ngrams = F.size(words) - (REPEAT_WINDOW - 1)
    starts = F.sequence(F.lit(1), n_ngrams)

    def ngram_at(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW)

    def to_sort_key(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", ngram_at(start)).alias("text"), start.alias("start")
        )

    def find_repeat_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram.text.isin(F.get(ngrams, i - 1).text, F.get(ngrams, i + 1).text)

        return F.sort_array(F.filter(ngrams, is_duplicate).start)

    def count_covered_words(repeat_starts: Column) -> Column:
        gaps = F.transform(
            repeat_starts, lambda start, i: start - F.get(repeat_starts, i - 1)
        )
        return F.aggregate(
            gaps, F.lit(0), lambda acc, gap: acc + F.least(gap, F.lit(REPEAT_WINDOW))
        )

    hashes = F.transform(starts, lambda start: F.xxhash64(ngram_at(start)))
    exact_count = evaluate_once(
        evaluate_once(
            F.sort_array(F.transform(starts, to_sort_key)), find_repeat_starts
        ),
        count_covered_words,
    )
    has_no_repeats = (n_ngrams < 2) | (F.size(F.array_distinct(hashes)) == n_ngrams)
    return F.when(has_no_repeats, 0).otherwise(exact_count)


def _rule_level(rule: str) -> Column:
    ratio = F.coalesce(F.try_divide(*RULES[rule]), F.lit(0))
    return F.floor(_LEVELS_PER_DOUBLING * F.log2(1 + 100 * ratio))


def _worst_violation(cutoffs: dict[str, int]) -> Column:
    """Return the ``rule`` furthest above its cutoff and its ``excess`` in levels (0 if none is)."""
    no_violation = F.struct(
        F.lit(0).cast("long").alias("excess"), F.lit("").alias("rule")
    )
    excesses = (
        F.struct(
            (_rule_level(rule) - cutoff).alias("excess"), F.lit(rule).alias("rule")
        )
        for rule, cutoff in cutoffs.items()
    )
    return F.array_max(F.array(no_violation, *excesses))


@dataclass(frozen=True)
class Thresholds:
    """A document is rejected if a rule's level exceeds its cutoff by more than the stratum's slack.

    ``strata`` has one row per ``stratum`` that passed the binomial test: its ``slack``, the number
    of good holdout documents (``n_good``), the ``n_rejected`` among them, and the ``p_value``.
    """

    cutoffs: dict[str, int]
    strata: DataFrame

    @classmethod
    def calibrate(
        cls, metrics: DataFrame, labels: DataFrame, risk: RiskBound = RiskBound()
    ) -> Thresholds:
        """Fit thresholds on all labelled rows of the `compute_quality_metrics` output.

        ``labels`` has ``doc_id`` and ``quality`` columns, where quality 0 is bad. A document is
        good if any of its labels is nonzero; null labels are ignored.
        """
        doc_labels = labels.groupBy("doc_id").agg(
            F.bool_or(F.col("quality") != 0).alias("is_good")
        )
        labelled = materialize(
            metrics.filter("NOT base_failed").join(doc_labels.dropna(), "doc_id")
        )
        is_train = F.pmod(F.xxhash64("doc_id"), F.lit(_FOLDS)) == 0
        cutoffs = _select_cutoffs(labelled.filter(is_train))
        return cls(
            cutoffs,
            _calibrate_slack(
                labelled.filter(~is_train & F.col("is_good")), cutoffs, risk
            ),
        )

    def apply(self, metrics: DataFrame, row_count: int | None = None) -> DataFrame:
        """Add ``kept`` and ``failed_rule`` columns to the `compute_quality_metrics` output."""
        # Structs with null fields compare equal, so a struct join key also matches a null stratum.
        keyed = metrics.withColumn("key", F.struct("stratum"))
        slacks = self.strata.select(F.struct("stratum").alias("key"), "slack")
        hot_keys = HotKeys.of(keyed, "key", row_count=row_count)
        violation = _worst_violation(self.cutoffs)
        return (
            salted_join(keyed, slacks, "key", "left", hot_keys)
            .withColumn(
                "failed_rule", F.when(violation.excess > F.col("slack"), violation.rule)
            )
            .withColumn("kept", ~F.col("base_failed") & F.col("failed_rule").isNull())
            .drop("key", "slack")
        )


def evaluate_quality(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: RiskBound = RiskBound(),
) -> DataFrame:
    """Compute metrics for all documents, calibrate `Thresholds` on labelled ones, and apply them.

    Null or empty text has no words and fails the base rules. Null is treated as a separate stratum.
    If a stratum has too few labels to guarantee the bound, only the base rules apply. A level equal
    to the threshold passes. Rows are evaluated independently, including duplicates, and empty input
    gives empty output. Other columns are ignored.
    """
    metrics, row_count = materialize_with_count(
        compute_quality_metrics(documents, stratum)
    )
    return Thresholds.calibrate(metrics, labels, risk).apply(metrics, row_count)


def _select_cutoffs(labelled: DataFrame) -> dict[str, int]:
    """Greedily add the highest-gain rule until none has enough gain on the remaining rows."""
    cutoffs: dict[str, int] = {}
    while best := _find_best_cutoff(
        labelled.filter(_worst_violation(cutoffs).excess == 0), list(cutoffs)
    ):
        cutoffs[best.rule] = best.cutoff
    return cutoffs


def _find_best_cutoff(labelled: DataFrame, used_rules: list[str]) -> Row | None:
    """Return the ``rule`` and ``cutoff`` (midway between two levels) with the highest gain, if any.

    Gain is bad rows rejected minus good rows rejected. It must exceed twice the standard deviation
    it would have if each rejected row were equally likely to be good or bad.
    """
    levels = F.create_map(
        *(part for rule in RULES for part in (F.lit(rule), _rule_level(rule)))
    )
    histogram = (
        labelled.select("is_good", F.explode(levels).alias("rule", "level"))
        .filter(~F.col("rule").isin(used_rules))
        .groupBy("rule", "level")
        .agg(F.expr("sum(if(is_good, -1, 1)) AS gain"), F.count("*").alias("rejected"))
    )
    rule_window = Window.partitionBy("rule").orderBy(F.desc("level"))
    candidates = histogram.select(
        "rule",
        *(F.sum(name).over(rule_window).alias(name) for name in ("gain", "rejected")),
        F.floor((F.col("level") + F.lead("level").over(rule_window)) / 2).alias(
            "cutoff"
        ),
    )
    significant = candidates.filter("gain > 2 * sqrt(rejected) AND cutoff IS NOT NULL")
    return significant.orderBy(F.desc("gain"), "rejected", "rule").first()


def _calibrate_slack(
    good_docs: DataFrame, cutoffs: dict[str, int], risk: RiskBound
) -> DataFrame:
    """Find the smallest slack per stratum for which the binomial test confirms the risk bound."""
    excess = _worst_violation(cutoffs).excess.alias("slack")
    histogram = materialize(good_docs.groupBy("stratum", excess).count())
    n_strata = max(histogram.select("stratum").distinct().count(), 1)
    stratum_window = Window.partitionBy("stratum")
    n_good = F.sum("count").over(stratum_window)
    n_rejected = n_good - F.sum("count").over(stratum_window.orderBy("slack"))
    p_value = binomial_cdf(
        F.col("n_rejected"), F.col("n_good"), risk.max_false_rejection
    )
    valid_slacks = (
        histogram.withColumns({"n_good": n_good, "n_rejected": n_rejected})
        .filter(F.col("n_rejected") <= risk.max_false_rejection * F.col("n_good"))
        .withColumn("p_value", p_value)
        .filter(F.col("p_value") <= (1 - risk.confidence) / n_strata)
    )
    strictest = F.min(F.struct("slack", "n_good", "n_rejected", "p_value")).alias(
        "strictest"
    )
    return materialize(
        valid_slacks.groupBy("stratum").agg(strictest).select("stratum", "strictest.*")
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return the exact binomial P(X <= successes), computing each term in log space."""

    def make_state(log_term: Column, total: Column) -> Column:
        return F.struct(log_term.alias("log_term"), total.alias("total"))

    def add_term(acc: Column, k: Column) -> Column:
        log_ratio = F.log((trials - k) / (k + 1) * (probability / (1 - probability)))
        return make_state(acc.log_term + log_ratio, acc.total + F.exp(acc.log_term))

    initial_state = make_state(trials * math.log1p(-probability), F.lit(0.0))
    return F.aggregate(F.sequence(F.lit(0), successes), initial_state, add_term).total
