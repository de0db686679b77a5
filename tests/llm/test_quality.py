import random
import re
from collections import Counter
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quayline import frames
from quayline.llm import plans
from quayline.llm.quality import (
    RiskPolicy,
    max_allowed_rejections,
    apply_cutoffs,
    assess_quality,
    fit_cutoffs,
    filter_by_quality,
)
from tests.llm.corpora import EDGE_CASE_ROWS, sort_rows, prose, collect_sorted_tuples
from tests.support import get_query_plan

LABEL_SCHEMA = "doc_id bigint, quality int"
BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def reference_counts(text):
    def split_words(part):
        return re.findall(r"[^\x20\x09-\x0D]+", part)

    words = split_words(text := text or "")
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = len(
        {i + n for i, gram in enumerate(ngrams) if counts[gram] > 1 for n in range(8)}
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        repeated,
        len(words) < 20 or 100 * repeated > 30 * len(words),
    )


def exact_allowed_failures(trials, alpha):
    """Return the largest k with Binomial(trials, 1/20) CDF <= alpha, or -1, in exact arithmetic."""
    allowed = -1
    total = 0
    term = 19**trials
    limit = Fraction(alpha) * 20**trials
    while (total := total + term) <= limit:
        allowed += 1
        term = term * (trials - allowed) // (19 * (allowed + 1))
    return allowed


def make_noisy_text(seed, noise_ratio):
    """Generate low-quality text by appending a symbol to the given fraction of its words."""
    words = prose(seed, 100).split(" ")
    return " ".join(
        word + "|" * (i < noise_ratio * len(words)) for i, word in enumerate(words)
    )


def test_stored_corpus_matches_reference_counts(spark, data_dir, documents):
    verdicts = plans.quality_verdicts(spark, data_dir).collect()
    expected = {doc_id: reference_counts(text) for doc_id, text in documents.items()}
    assert {row.doc_id: row[1:7] for row in verdicts} == expected
    assert not any(row.kept for row in verdicts if row.base_failed)
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pydict()
    quality = dict(zip(labels["doc_id"], labels["quality"]))
    outcomes = Counter(
        (quality.get(r.doc_id), r.kept) for r in verdicts if not r.base_failed
    )
    assert outcomes[1, False] <= 0.02 * outcomes[1, True]
    assert outcomes[0, True] <= 0.1 * outcomes[0, False]


def test_only_base_rules_apply_to_unlabelled_edge_case_rows(corpus, frame):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "a ", "b\n", "# "], k=size))
        for size in range(0, 200, 3)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(texts),
        (500, "a " * 8),
        (501, "a " * 9),
        (502, "x\r\nx\n \n \n"),
    ]
    verdicts, cutoffs = assess_quality(
        corpus(rows), frame([(None, 1), (9007, None)], LABEL_SCHEMA)
    )
    assert collect_sorted_tuples(verdicts.select(BASE_COLUMNS)) == sort_rows(
        (i, *reference_counts(t)) for i, t in rows
    )
    assert verdicts.filter("kept = base_failed").isEmpty() and cutoffs.isEmpty()


@pytest.mark.parametrize("level", [0.05, 0.001])
def test_binomial_bound_is_exact(frame, level):
    trials = [0, 1, 58, 59, 93, 134, 135, 1000, 30_000]
    sizes_df = frame([(size,) for size in trials], "n bigint")
    actual = sizes_df.select(
        "n", max_allowed_rejections(F.col("n"), 0.05, level)
    ).collect()
    assert dict(actual) == {
        size: exact_allowed_failures(size, level) for size in trials
    }


def test_false_rejection_rate_is_bounded_per_stratum_on_holdout_documents(frame):
    # The classes overlap and bad documents are the majority, so minimizing classification error
    # alone would reject too many good documents.
    rng, docs, truth = random.Random(1), [], {}
    for lang, base_noise in (("en", 0.0), (None, 0.3)):
        for _ in range(3000):
            is_good, doc_id = rng.random() < 0.4, len(docs)
            noise_ratio = base_noise + (
                rng.uniform(0, 0.2) if is_good else rng.uniform(0.1, 0.5)
            )
            docs.append(
                (
                    doc_id,
                    make_noisy_text(doc_id, noise_ratio + rng.expovariate(25)),
                    lang,
                )
            )
            truth[doc_id] = lang, is_good
    labels = frame(
        [(i, int(good)) for i, (_, good) in truth.items() if i % 2], LABEL_SCHEMA
    )
    verdicts, cutoffs = assess_quality(
        frame(docs, "doc_id long, text string, lang string"), labels
    )

    holdout = Counter(
        (*truth[r.doc_id], r.kept) for r in verdicts.collect() if r.doc_id % 2 == 0
    )
    stats = {row.stratum: row for row in cutoffs.collect()}
    for lang in ("en", None):
        assert holdout[lang, True, False] <= 0.05 * holdout[lang, True, True]
        assert holdout[lang, False, False] >= 0.6 * holdout[lang, False, True]
        assert stats[lang].good_rejected <= exact_allowed_failures(
            stats[lang].good, 0.05 / 2
        )


def test_strata_with_too_few_labels_get_no_cutoff_unless_pooled(corpus, frame):
    rows = [(n, make_noisy_text(n, n % 7 == 0)) for n in range(160)]
    docs = corpus([*rows, *rows[:2], *EDGE_CASE_ROWS[:4]]).withColumn(
        "lang", F.col("doc_id") % 4
    )
    labels = frame([(n, int(n % 7 > 0)) for n in range(160)] * 2, LABEL_SCHEMA)
    assert filter_by_quality(docs, labels, RiskPolicy(pool_below=0)).count() == 162
    filtered = filter_by_quality(docs, labels)
    assert filtered.columns == docs.columns
    assert sorted(row.doc_id for row in filtered.collect()) == [
        1,
        *(n for n in range(160) if n % 7),
    ]


def test_texts_are_not_shuffled_above_broadcast_limit(
    corpus, frame, stop_broadcasts, monkeypatch
):
    stop_broadcasts()
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 5)
    docs = corpus([(n, make_noisy_text(n, n % 7 == 0)) for n in range(160)])
    filtered = filter_by_quality(
        docs, frame([(n, int(n % 7 > 0)) for n in range(160)], LABEL_SCHEMA)
    )
    assert not re.search(r"\bExchange", get_query_plan(filtered))
    assert sorted(row.doc_id for row in filtered.collect()) == [
        n for n in range(160) if n % 7
    ]


def test_stored_cutoffs_filter_a_stream_of_new_documents(
    spark, corpus, frame, tmp_path
):
    rows = [(n, make_noisy_text(n, n % 7 == 0)) for n in range(200)]
    labels = frame([(n, int(n % 7 > 0)) for n in range(160)], LABEL_SCHEMA)
    cutoffs_dir, source, sink, checkpoint = (
        str(tmp_path / n) for n in ("cutoffs", "in", "out", "state")
    )
    fit_cutoffs(corpus(rows[:160]), labels).write.parquet(cutoffs_dir)
    (new_docs := corpus(rows[160:])).write.parquet(source)

    stream_df = spark.readStream.schema(new_docs.schema).parquet(source)
    writer = apply_cutoffs(stream_df, spark.read.parquet(cutoffs_dir)).writeStream
    writer.trigger(availableNow=True).start(
        sink, checkpointLocation=checkpoint
    ).awaitTermination()
    assert collect_sorted_tuples(spark.read.parquet(sink)) == collect_sorted_tuples(
        new_docs.filter("doc_id % 7 > 0")
    )


def test_duplicate_texts_count_as_one_labelled_sample(corpus, frame):
    docs = corpus([(n, prose(n % 12)) for n in range(600)])
    cutoffs = assess_quality(
        docs, frame([(n, 1) for n in range(600)], LABEL_SCHEMA)
    ).cutoffs
    assert [(row.good < 12, row.cutoff) for row in cutoffs.collect()] == [(True, None)]


def test_empty_input_returns_empty_result(corpus, frame):
    assert filter_by_quality(corpus([]), frame([], LABEL_SCHEMA)).isEmpty()
