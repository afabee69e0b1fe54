import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest

from boxmart.llm.language_model.scoring import score_documents
from boxmart.llm.language_model.seating import Prior
from boxmart.llm.language_model.training import train_language_model
from boxmart.llm.queries import language_model_scores
from tests.llm.texts import frame, to_sorted_tuples, prose, with_conflicting_columns


def generate_markov_text(seed, length=60):
    """Generate synthetic text from a Markov chain in which each word depends strongly on the previous one."""
    rng, state, tokens = Random(seed), 0, []
    for _ in range(length):
        state = (state * 7 + rng.choice([1, 1, 1, 2, 3])) % 40
        tokens.append(f"w{state}")
    return " ".join(tokens)


def enumerate_seatings(num_customers):
    """Yield the table sizes for every seating of labelled customers in a Chinese restaurant process."""
    if not num_customers:
        yield []
        return
    for sizes in enumerate_seatings(num_customers - 1):
        yield [*sizes, 1]
        yield from (
            [*sizes[:k], sizes[k] + 1, *sizes[k + 1 :]] for k in range(len(sizes))
        )


def test_sampled_table_counts_match_exact_posterior():
    prior = Prior(discount=0.6, strength=2.0)
    parent_prob = 0.3
    num_customers = 6
    num_chains = 40_000
    exact_weights = Counter()
    for sizes in enumerate_seatings(num_customers):
        new_table_weight = math.prod(
            prior.opening_weight(num_tables) * parent_prob
            for num_tables in range(len(sizes))
        )
        exact_weights[len(sizes)] += new_table_weight * math.prod(
            n - prior.discount for size in sizes for n in range(1, size)
        )
    rng = np.random.default_rng(0)
    table_counts = np.ones(num_chains, int)
    for _ in range(12):
        table_counts = prior.draw_tables(
            np.full(num_chains, num_customers),
            prior.draw_pulls(table_counts, rng) * parent_prob,
            rng,
        )
    for count, weight in exact_weights.items():
        assert np.mean(table_counts == count) == pytest.approx(
            weight / exact_weights.total(), abs=0.01
        )


def test_table_counts_are_within_bounds_for_any_customer_count():
    customer_counts = np.array([0, 1, 2, 256, 257, 10**12])
    table_counts = Prior().draw_tables(
        customer_counts, np.full(6, 3.0), np.random.default_rng(0)
    )
    assert np.all(
        (np.sign(customer_counts) <= table_counts) & (table_counts <= customer_counts)
    )


def test_counts_and_baseline_match_brute_force_and_model_beats_baseline_on_held_out_text(
    spark, tmp_path
):
    edge_cases = [
        None,
        "",
        " \t\n",
        "É é W1 w1\x0bw2\xa0w3",
        prose(1),
        generate_markov_text(0, 200_000),
    ]
    rows = [
        *enumerate(edge_cases),
        *((n, generate_markov_text(n)) for n in range(10, 200)),
        (10, generate_markov_text(10)),
        (None, "w1 unseen"),
    ]
    with_conflicting_columns(frame(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    def tokenise(text):
        return [*(text or "").encode().lower().split(), None]

    def is_held_out(doc_id):
        return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % 10 == 0

    counts = Counter(
        token
        for doc_id, text in rows
        if is_held_out(doc_id) is False
        for token in tokenise(text)
    )
    total = counts.total()
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenise(text)]
        baseline = sum(math.log10((n + 0.1) / smoothed_total) for n in token_counts)
        expected.append(
            (
                doc_id,
                is_held_out(doc_id),
                len(token_counts),
                sum(map(bool, token_counts)),
                total,
                baseline,
            )
        )
    result = language_model_scores(spark, str(tmp_path)).collect()
    assert len(result) == len(expected)
    for actual_row, expected_row in zip(
        to_sorted_tuples(row[:6] for row in result), to_sorted_tuples(expected)
    ):
        assert actual_row == pytest.approx(expected_row)
    assert all(
        row.base_score / 2 < row.score < 0
        for row in result
        if row.held_out and row.doc_id >= 10
    )


def test_next_token_probabilities_sum_to_one(spark):
    corpus = frame(spark, enumerate(["a a b once", "a b b", "b a lone a", ""]))
    model = train_language_model(corpus, burn_in=1, samples=2)
    vocabulary = ["a", "b", "once", "lone", "unseen"]
    texts = [
        "",
        *vocabulary,
        *(f"{first} {second}" for first in vocabulary for second in vocabulary),
    ]
    scores = score_documents(frame(spark, enumerate(texts)), model).collect()
    text_probs = {texts[row.doc_id]: 10**row.score for row in scores}
    # If next-token probabilities sum to one for each x, then P(x) + Σ P(x y) / P(end | y) = P(x) / P(end | x).
    one_word_probs = np.array([text_probs[word] for word in vocabulary])
    two_word_probs = np.array(
        [
            [text_probs[f"{first} {second}"] for second in vocabulary]
            for first in vocabulary
        ]
    )
    first_word_probs = one_word_probs * np.linalg.solve(
        np.diag(one_word_probs) - two_word_probs, one_word_probs
    )
    assert first_word_probs.sum() + text_probs[""] == pytest.approx(1)


def test_singleton_words_keep_their_own_contexts_and_bigrams(spark):
    # Each bigram has one customer and so one table, which fixes its probability except for the backoff term.
    prior = Prior()
    corpus = frame(spark, [(n, f"a{n} b{n} c{n}") for n in range(5000)])
    model = train_language_model(corpus, prior, burn_in=1, samples=1)
    texts = [text for n in range(100) for text in (f"a{n} b{n}", f"a{n} b{n + 1}")]
    scores = np.array(
        [
            row.score
            for row in sorted(
                score_documents(frame(spark, enumerate(texts)), model).collect()
            )
        ]
    )
    expected_ratio = 1 + (1 - prior.discount) / (prior.opening_weight(1) / 20_000)
    assert 10 ** (scores[::2] - scores[1::2]) == pytest.approx(expected_ratio, rel=0.01)


def test_scores_are_independent_of_partitioning(spark):
    docs = frame(
        spark, [(n, f"{generate_markov_text(n)} {prose(n)}") for n in range(200)]
    )

    def train_and_score(df):
        return sorted(
            score_documents(
                df, train_language_model(df, burn_in=1, samples=1)
            ).collect()
        )

    assert train_and_score(docs.coalesce(1)) == train_and_score(docs.repartition(5))


def test_empty_tables(spark):
    model = train_language_model(frame(spark, []), burn_in=0, samples=1)
    assert score_documents(frame(spark, []), model).collect() == []
    (row,) = score_documents(frame(spark, [(1, "two words")]), model).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        0,
    ) and -math.inf < row.score < 0
