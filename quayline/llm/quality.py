"""Quality filters whose cutoffs are calibrated to bound the false-rejection rate.

Two fixed rules reject short and repetitive documents. Cutoffs for the other rules are fitted per
stratum from labels, using only built-in Spark functions:

1. A quarter of the labelled texts is used to estimate each rule's mean and standard deviation among
   good documents. A document's severity is its maximum z-score across all rules.
2. The remaining texts form the holdout set. Severity cutoffs are tested from least to most strict,
   and a cutoff is certified if an exact binomial test rules out a false-rejection rate above the
   limit. Fixed-sequence testing corrects for multiple comparisons, and the significance level is
   split across strata (Bonferroni correction), so the guarantee holds for all strata at once.
3. The certified cutoff with the fewest misclassifications on the holdout set is selected.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.frames import LookupTable, MaterializedFrame
from quayline.functions.columns import (
    nested_literal,
    prevent_filter_pushdown,
    named,
    zero_if_null,
)
from quayline.llm.corpus import row_key, spread
from quayline.llm.expressions import let

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
# Candidate severity cutoffs, from 2 to 512 standard deviations.
CANDIDATE_CUTOFFS = [2 ** (step / 4) for step in range(4, 37)]
_TERMS_PER_BATCH = 1024


class QualityRule(NamedTuple):
    """A signal that is high for bad documents, as a SQL expression over ``text_counts`` fields.

    ``min_spread`` is a lower bound on the standard deviation. It prevents inflated z-scores for
    signals that have little variance among good documents.
    """

    name: str
    signal: str
    min_spread: float


RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 0.01),
    QualityRule("punctuation", "try_divide(n_punctuation, word_chars)", 0.01),
    QualityRule("capitals", "try_divide(n_capitals, word_chars)", 0.01),
    QualityRule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.03),
    QualityRule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.03),
    QualityRule("long_words", "try_divide(word_chars, n_words)", 0.5),
    QualityRule("short_words", "try_divide(n_words, word_chars)", 0.02),
)


@dataclass(frozen=True)
class RiskPolicy:
    """The statistical guarantee that fitted cutoffs must satisfy.

    With probability ``confidence``, the cutoffs reject at most ``max_false_rejection`` of the good
    texts that pass the fixed rules, for every value of the ``stratum`` column. Strata with fewer
    than ``pool_below`` good holdout texts are pooled and certified together; 0 disables pooling.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    stratum: str = "lang"
    pool_below: int = 100
    rules: Sequence[QualityRule] = RULES

    def __post_init__(self) -> None:
        if not (
            0 < self.max_false_rejection < 1
            and 0.5 < self.confidence < 1
            and self.rules
        ):
            raise ValueError(
                "needs a rate in (0, 1), a confidence in (0.5, 1) and a rule"
            )


class QualityAssessment(NamedTuple):
    """Per-document ``verdicts`` and per-stratum ``cutoffs`` with their calibration statistics."""

    verdicts: DataFrame
    cutoffs: DataFrame


def assess_quality(
    docs: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> QualityAssessment:
    """Evaluate every document. ``labels`` has ``doc_id`` and ``quality`` (1 is good, 0 is bad).

    Each verdict has ``doc_id``, the ``text_counts`` fields, ``base_failed``, ``kept``, and the
    ``severity`` and name of the ``worst_rule``. Texts are not truncated; null and empty texts have
    no words and fail the fixed rules. Null is treated as its own stratum. Null labels are ignored,
    a document with conflicting labels counts as bad, and duplicate texts count as one example. A
    stratum with no labels or no certified cutoff uses only the fixed rules. A severity equal to the
    cutoff passes. Rows with duplicate or null ids are evaluated normally, and empty inputs produce
    empty results. Other columns are ignored regardless of their names.
    """
    metrics_df = MaterializedFrame(
        _compute_metrics(docs, row_key().alias("key"), policy)
    ).rows
    cutoffs = _calibrate_cutoffs(
        _build_labelled_examples(metrics_df, _build_label_lookup(labels), policy),
        policy,
    )
    verdicts = _evaluate_cutoffs(metrics_df, cutoffs, policy)
    return QualityAssessment(
        verdicts.select("key.doc_id", "*").drop("key", "stratum"), cutoffs
    )


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving all columns."""
    return apply_cutoffs(docs, fit_cutoffs(docs, labels, policy), policy)


def fit_cutoffs(
    docs: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Fit the same ``cutoffs`` as ``assess_quality``, as a table to save for ``apply_cutoffs``.

    If the labels are small enough to broadcast, documents are filtered before metrics are computed.
    Otherwise labels are joined to the metrics of all documents, so the join never shuffles text.
    """
    label_lookup = _build_label_lookup(labels)
    candidate_docs = (
        label_lookup.join(docs, "doc_id", "left_semi")
        if label_lookup.is_small
        else docs
    )
    metrics_df = MaterializedFrame(
        _compute_metrics(candidate_docs, row_key().alias("key"), policy)
    ).rows
    return _calibrate_cutoffs(
        _build_labelled_examples(metrics_df, label_lookup, policy), policy
    )


def apply_cutoffs(
    docs: DataFrame, cutoffs: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Return the rows that pass the fixed rules and the cutoffs fitted with the same ``policy``.

    As in ``assess_quality``, each row is evaluated independently, so ``docs`` may be a streaming
    DataFrame. The guarantee applies to texts from the same distribution as the labelled ones.
    """
    metrics_df = _compute_metrics(docs, F.struct("*").alias("row"), policy)
    return _evaluate_cutoffs(metrics_df, cutoffs, policy).filter("kept").select("row.*")


def text_counts(text: Column) -> Column:
    """Return a struct of the counts used by the quality rules. ``text`` must not be null."""

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_punctuation": F.regexp_count(text, F.lit(r"\p{P}")),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
        lambda words: let(lines, lambda lines: build_counts(words, lines)),
    )


def max_allowed_rejections(trials: Column, rate: float, alpha: float) -> Column:
    """Return the largest k with P(Binomial(trials, rate) <= k) <= alpha, or -1 if there is none.

    Terms are summed in log space and in batches to support any number of trials.
    """

    def build_state(log_pmf: Column, log_cdf: Column, allowed: Column) -> Column:
        return F.struct(
            log_pmf.alias("term"), log_cdf.alias("total"), allowed.alias("allowed")
        )

    def add_term(acc: Column, k: Column) -> Column:
        log_pmf = acc["term"] + F.log((trials - k) / (k + 1) * rate / (1 - rate))
        log_cdf = F.greatest(acc["total"], log_pmf) + F.log1p(
            F.exp(-F.abs(acc["total"] - log_pmf))
        )
        allowed = F.when(acc["total"] <= F.log(F.lit(alpha)), k).otherwise(
            acc["allowed"]
        )
        return build_state(log_pmf, log_cdf, allowed)

    def add_batch(acc: Column, batch_start: Column) -> Column:
        batch_end = F.least(batch_start + _TERMS_PER_BATCH - 1, mean)
        return F.aggregate(F.sequence(batch_start, batch_end), acc, add_term)

    mean = F.floor(trials * rate)
    log_pmf_zero = trials * F.log1p(F.lit(-rate))
    batch_starts = F.sequence(F.lit(0), mean, F.lit(_TERMS_PER_BATCH))
    return F.aggregate(
        batch_starts,
        build_state(log_pmf_zero, log_pmf_zero, F.lit(-1).cast("bigint")),
        add_batch,
    )["allowed"]


def _stratum_key(name: Column) -> Column:
    """Wrap the stratum name in a struct to make it a null-safe join key."""
    return F.struct(name.cast("string").alias("name")).alias("stratum")


def _compute_metrics(
    docs: DataFrame, passthrough_col: Column, policy: RiskPolicy
) -> DataFrame:
    """Return ``passthrough_col``, ``stratum``, the text counts and ``base_failed`` for each row."""
    counts = prevent_filter_pushdown(text_counts(F.coalesce("text", F.lit("")))).alias(
        "counts"
    )
    counts_df = spread(docs).select(
        passthrough_col, _stratum_key(named(policy.stratum)), counts
    )
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    return (
        counts_df.select("*", "counts.*")
        .drop("counts")
        .withColumn("base_failed", base_failed)
    )


def _evaluate_cutoffs(
    metrics_df: DataFrame, cutoffs: DataFrame, policy: RiskPolicy
) -> DataFrame:
    cutoff_lookup = LookupTable(
        cutoffs.select(_stratum_key(F.col("stratum")), "norms", "cutoff")
    )
    worst_rule = _most_severe_rule(_compute_signals(policy), policy)
    exceeds_cutoff = (worst_rule["severity"] > F.col("cutoff")).eqNullSafe(True)
    return cutoff_lookup.join(metrics_df, "stratum", "left").select(
        *metrics_df.columns,
        (~F.col("base_failed") & ~exceeds_cutoff).alias("kept"),
        worst_rule["severity"].alias("severity"),
        F.when(F.isnotnull("norms"), worst_rule["rule"]).alias("worst_rule"),
    )


def _compute_signals(policy: RiskPolicy) -> Column:
    return F.array(
        *(zero_if_null(F.expr(rule.signal)).cast("double") for rule in policy.rules)
    )


def _most_severe_rule(signals: Column, policy: RiskPolicy) -> Column:
    """Return the ``severity`` and name of the ``rule`` with the highest z-score given ``norms``."""

    def score_rule(index: int, rule: QualityRule) -> Column:
        stats = F.col("norms")[index]
        severity = (signals[index] - stats["mean"]) / stats["spread"]
        return F.struct(severity.alias("severity"), F.lit(rule.name).alias("rule"))

    return F.array_max(
        F.array(*(score_rule(index, rule) for index, rule in enumerate(policy.rules)))
    )


def _build_label_lookup(labels: DataFrame) -> LookupTable:
    """Map each labelled ``doc_id`` to ``is_good``, which is true if all its labels are good."""
    is_good = F.min(F.col("quality") == 1).alias("is_good")
    return LookupTable(
        labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(is_good)
    )


def _build_labelled_examples(
    metrics_df: DataFrame, label_lookup: LookupTable, policy: RiskPolicy
) -> DataFrame:
    """Return the labelled texts that pass the fixed rules, deduplicated within each stratum."""
    candidates = metrics_df.filter(~F.col("base_failed"))
    candidates = candidates.select(
        "key.*", "stratum", _compute_signals(policy).alias("signals")
    )
    examples = label_lookup.join(candidates, "doc_id").groupBy(
        "stratum", "text_hash", "signals"
    )
    examples = examples.agg(F.min("is_good").alias("is_good"))
    return MaterializedFrame(
        examples.withColumn("is_held_out", F.pmod("text_hash", F.lit(4)) > 0)
    ).rows


def _calibrate_cutoffs(examples: DataFrame, policy: RiskPolicy) -> DataFrame:
    """Compute ``norms``, ``cutoff`` and the supporting holdout counts for each labelled stratum."""
    is_good = F.col("is_good")
    is_held_out = F.col("is_held_out")
    is_pooled = F.count_if(is_good & is_held_out) < policy.pool_below
    group = F.struct(
        is_pooled.alias("pooled"), F.when(~is_pooled, F.col("stratum")).alias("alone")
    )
    group_lookup = LookupTable(examples.groupBy("stratum").agg(group.alias("group")))
    examples = group_lookup.join(examples, "stratum")

    def compute_stats(index: int, rule: QualityRule) -> Column:
        signal = F.col("signals")[index]
        stddev = F.greatest(F.stddev_pop(signal), F.lit(rule.min_spread))
        # Round so that floating-point summation order across tasks does not affect the result.
        mean = F.round(F.avg(signal), 9)
        stddev = F.round(stddev, 9)
        return F.struct(mean.alias("mean"), stddev.alias("spread"))

    norms = F.array(
        *(compute_stats(index, rule) for index, rule in enumerate(policy.rules))
    ).alias("norms")
    norms_lookup = LookupTable(
        examples.filter(is_good & ~is_held_out).groupBy("group").agg(norms)
    )

    candidate_cutoffs = nested_literal(CANDIDATE_CUTOFFS, "array<double>")
    max_exceeded_cutoff = let(
        _most_severe_rule(F.col("signals"), policy)["severity"],
        lambda severity: F.array_max(
            F.filter(candidate_cutoffs, lambda cutoff: cutoff < severity)
        ),
    )
    holdout_counts = (
        norms_lookup.join(examples.filter(is_held_out), "group")
        .groupBy("group", "norms", max_exceeded_cutoff.alias("exceeded"))
        .agg(F.count_if(is_good).alias("good"), F.count_if(~is_good).alias("bad"))
        .groupBy("group", "norms")
        .agg(
            F.sum("good").alias("good"),
            F.sum("bad").alias("bad"),
            F.collect_list(F.struct("exceeded", "good", "bad")).alias("histogram"),
        )
    )
    alpha = (1 - policy.confidence) / max(norms_lookup.row_count, 1)
    max_rejections = max_allowed_rejections(
        F.col("good"), policy.max_false_rejection, alpha
    )
    best_cutoff = let(
        max_rejections,
        lambda limit: _select_certified_cutoff(
            candidate_cutoffs, F.col("histogram"), limit
        ),
    )
    cutoff_lookup = LookupTable(
        holdout_counts.select(
            "group", "norms", "good", "bad", best_cutoff.alias("choice")
        )
    )
    return cutoff_lookup.join(group_lookup.rows, "group").select(
        F.col("stratum.name").alias("stratum"),
        "group.pooled",
        "norms",
        "good",
        "bad",
        "choice.*",
    )


def _select_certified_cutoff(
    candidate_cutoffs: Column, histogram: Column, max_rejections: Column
) -> Column:
    """Return the certified cutoff with the fewest errors (the median of any ties), or null."""

    def evaluate_cutoff(cutoff: Column) -> Column:
        rejected = F.filter(histogram, lambda bucket: bucket["exceeded"] >= cutoff)
        good_rejected, bad_rejected = (
            F.aggregate(
                rejected[label], F.lit(0).cast("bigint"), lambda total, n: total + n
            )
            for label in ("good", "bad")
        )
        return F.struct(
            cutoff.alias("cutoff"),
            good_rejected.alias("good_rejected"),
            bad_rejected.alias("bad_rejected"),
        )

    def net_gain(result: Column) -> Column:
        return result["bad_rejected"] - result["good_rejected"]

    def select_best(certified: Column) -> Column:
        best = F.filter(
            certified,
            lambda result: net_gain(result)
            == F.array_max(F.transform(certified, net_gain)),
        )
        return let(best, lambda tied: F.get(tied, (F.size(tied) / 2).cast("int")))

    results = F.transform(candidate_cutoffs, evaluate_cutoff)
    return let(
        F.filter(results, lambda result: result["good_rejected"] <= max_rejections),
        select_best,
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams of ``REPEAT_WINDOW`` words.

    Candidates are found cheaply by sorting integers that pack an n-gram's hash in the high bits and
    its position in the low bits. Only the candidates are then compared by their words, so hash
    collisions do not affect the result.
    """

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW)

    def pack_hash_and_position(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(get_ngram(start)), 32).bitwiseOR(
            start.cast("bigint")
        )

    def resolve_ngram(candidate: Column) -> Column:
        start = candidate.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.array_join(get_ngram(start), " ").alias("words"), start.alias("start")
        )

    def find_duplicates(items: Column, key_fn: Callable[[Column], Column]) -> Column:
        def keep_adjacent_duplicates(sorted_items: Column) -> Column:
            def is_duplicate(item: Column, index: Column) -> Column:
                prev_key = key_fn(F.get(sorted_items, index - 1))
                next_key = key_fn(F.get(sorted_items, index + 1))
                return (key_fn(item) == prev_key) | (key_fn(item) == next_key)

            return F.filter(sorted_items, is_duplicate)

        return let(F.sort_array(items), keep_adjacent_duplicates)

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, index: F.least(
                start - F.get(starts, index - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(
            new_word_counts, F.lit(0), lambda total, count: total + count
        )

    ngram_count = F.size(words) - REPEAT_WINDOW + 1
    hashes = F.transform(F.sequence(F.lit(1), ngram_count), pack_hash_and_position)
    candidates = find_duplicates(hashes, lambda item: F.shiftright(item, 32))
    duplicates = find_duplicates(
        F.transform(candidates, resolve_ngram), lambda item: item["words"]
    )
    return F.when(
        ngram_count > 1, let(F.sort_array(duplicates["start"]), count_covered_words)
    ).otherwise(0)
