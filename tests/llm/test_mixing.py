from collections import Counter

import pytest

from boxmart.llm.mixing import Mixture, Weights, leaf_budgets, mix_sources
from tests.llm.texts import (
    frame,
    to_sorted_tuples,
    uses_python_udf,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string"
TOKENS = {
    ("en", "crawl"): 9000,
    ("en", "blogs"): 50,
    ("de", "crawl"): 5000,
    ("en", "novels"): 100,
    ("de", "novels"): 600,
}
RECIPE = {
    "domains": {"novels": "books"},
    "domain": Weights({"other": 3, "books": 1}),
    "max_epochs": 2,
}


def make_corpus(spark, *extra_rows):
    """Build a corpus of alternating three- and seven-token documents with the totals in ``TOKENS``."""
    leaves = [leaf for leaf, tokens in TOKENS.items() for _ in range(tokens // 5)]
    return frame(
        spark,
        [
            *((n, "w " * (3, 7)[n % 2], *leaf) for n, leaf in enumerate(leaves)),
            *extra_rows,
        ],
        SCHEMA,
    )


@pytest.mark.parametrize(
    ("tokens", "budgets"),
    [
        # The blogs' 650-token shortfall goes to the English crawl; the English novels' 300 goes to German novels.
        (4000, [1400, 100, 1500, 200, 800]),
        # The books domain is now 600 tokens short overall; only that amount is reallocated to the other domain.
        (8000, [3200, 100, 3300, 200, 1200]),
        (10**6, [18_000, 100, 10_000, 200, 1200]),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(spark, tokens, budgets):
    actual = leaf_budgets(
        make_corpus(spark), Mixture(tokens=tokens, **RECIPE)
    ).collect()
    assert {(row.lang, row.source): row.budget for row in actual} == dict(
        zip(TOKENS, budgets)
    )


def test_each_leaf_samples_a_prefix_of_its_seeded_epochs(spark, written_plans):
    def collect_samples(docs, **overrides):
        mixed_df = mix_sources(docs, Mixture(**RECIPE, **overrides))
        assert not uses_python_udf(mixed_df)
        return set(
            mixed_df.select("doc_id", "epoch", "lang", "source", "n_tokens").collect()
        )

    small = collect_samples(make_corpus(spark), tokens=4000)
    large = collect_samples(make_corpus(spark).repartition(5), tokens=8000)
    assert small < large
    assert small != collect_samples(make_corpus(spark), tokens=4000, seed=1)
    for leaf, budget in zip(TOKENS, [1400, 100, 1500, 200, 800]):
        tokens_by_epoch = Counter()
        for row in small:
            tokens_by_epoch[row.epoch] += row.n_tokens * (
                (row.lang, row.source) == leaf
            )
        assert budget <= tokens_by_epoch.total() < budget + 7
        assert tokens_by_epoch[0] == min(TOKENS[leaf], tokens_by_epoch.total())
    assert not any("Python" in plan or "Arrow" in plan for plan in written_plans)


def test_handles_edge_case_rows(spark):
    included = [
        (None, "a b", None, None),
        (1, "c", "en", None),
        (1, "c", "en", None),
        (2, "d " * 300_000, None, "x"),
    ]
    excluded = [
        (3, None, "en", "x"),
        (4, "", "en", None),
        (5, " \n", None, None),
        (6, "e", "none wanted", "x"),
    ]
    docs = with_conflicting_columns(frame(spark, included + excluded, SCHEMA))
    mixed_df = mix_sources(docs, Mixture(lang=Weights({"none wanted": 0})))
    assert mixed_df.columns == [*docs.columns, "domain", "n_tokens"]
    rows = mixed_df.collect()
    assert to_sorted_tuples(row[:4] for row in rows) == to_sorted_tuples(included)
    assert {(row.epoch, row.plan, row.leaf) for row in rows} == {(0, "mine", "mine")}


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        Weights({"en": -1})
