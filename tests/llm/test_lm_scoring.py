"""Tests for language model scoring and its unigram baseline."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldledger.llm.lm_scoring import ModelConfig, score_texts, train_language_model
from fieldledger.llm.log_bilinear import LogBilinear
from fieldledger.llm.queries import likelihood_report
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    to_dataframe,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
    words_of,
)


@pytest.mark.parametrize("spread", [0.3, 1.0])
def test_output_probabilities_sum_to_one(spread):
    rng = np.random.default_rng(1)
    network = LogBilinear.untrained(
        9, rng.dirichlet(np.ones(700)), context=2, dimensions=8
    )
    network = replace(
        network,
        parameters=rng.normal(0, spread, network.parameters.shape).astype(np.float32),
    )
    assert np.exp(
        network.log_probabilities(np.tile([3, 8], (700, 1)), np.arange(700))
    ).sum() == pytest.approx(1, 1e-4)


@pytest.mark.parametrize("shipped_words", [30, 100_000])
def test_counts_are_exact_whether_vocabulary_is_broadcast_or_joined(
    spark, awkward_docs, awkward_rows, shipped_words
):
    training_rows = awkward_rows[::2]
    counts = Counter(
        token for _, text in training_rows for token in [*words_of(text), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    def compute_expected_stats(text: str | None) -> tuple:
        freqs = [counts[token] for token in [*words_of(text), None]]
        return (
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((count + 0.5) / smoothed_total) for count in freqs),
        )

    model = train_language_model(
        to_dataframe(spark, training_rows), ModelConfig(shipped_words=shipped_words)
    )
    assert (
        len(model.vocabulary.tokens) <= shipped_words
        and model.vocabulary.total_tokens == counts.total()
    )
    # The class masses sum to each word's smoothed count plus one unseen word for each of the 256 spelling classes.
    assert model.vocabulary.class_masses.sum() == counts.total() + 0.5 * (
        len(counts) + 256
    )
    scored_rows = check_and_drop_conflicting_columns(
        score_texts(add_conflicting_columns(awkward_docs, "n_tokens"), model)
    )
    assert_same_rows(
        [row[:-1] for row in scored_rows],
        [(*row, *compute_expected_stats(row[1])) for row in awkward_rows],
    )
    assert all(-math.inf < row[-1] < 0 for row in scored_rows)


def test_model_learns_word_order(spark):
    rng = random.Random(4)
    cycle = "ka ro mu ne sha te vo di".split()
    texts = [" ".join((cycle * 20)[rng.randrange(8) :]) for _ in range(2000)]
    model = train_language_model(to_dataframe(spark, enumerate(texts)))
    eval_df = to_dataframe(
        spark, enumerate([" ".join(cycle * 10), " ".join(rng.sample(cycle * 10, 80))])
    )
    ordered, shuffled = sorted(score_texts(eval_df, model).collect())
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert (
        shuffled.score < shuffled.base_score and ordered.score > ordered.base_score / 4
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, medium_tables):
    report_df = likelihood_report(spark, medium_tables).filter("held_out")
    assert (
        report_df.agg(
            F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")
        ).first()[0]
        > 0.25
    )


def test_model_trained_on_empty_corpus_treats_all_tokens_as_unknown(spark, no_docs):
    model = train_language_model(no_docs)
    assert_same_rows(
        score_texts(to_dataframe(spark, [(1, "ka")]), model),
        [(1, "ka", 2, 0, 0.0, 2 * math.log10(1 / 256))],
    )
    assert score_texts(no_docs, model).isEmpty()
