import math
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from boxmart.llm.hashing import mix64
from boxmart.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from boxmart.llm.shingles import fit_shingle_weights, weighted_samples
from tests.llm.texts import (
    replace_words,
    frame,
    to_sorted_tuples,
    prose,
    with_conflicting_columns,
)


def tf_idf(texts, rare_share):
    tokenized = [(text or "").lower().split() for text in texts]
    counts = [
        Counter(tuple(doc[i : i + 5]) for i in range(max(len(doc) - 4, bool(doc))))
        for doc in tokenized
    ]
    doc_freqs = Counter(shingle for tf in counts for shingle in tf)
    min_freq = max(2, rare_share * len(texts))
    smoothing = math.log(len(texts) / min_freq)
    idf = {
        shingle: smoothing + math.log(len(texts) / max(n, min_freq))
        for shingle, n in doc_freqs.items()
    }
    return [
        Counter(
            {shingle: (1 + math.log(n)) * idf[shingle] for shingle, n in tf.items()}
        )
        for tf in counts
    ]


def brute_force_classes(texts, config):
    vectors, classes = tf_idf(texts, config.rare_share), list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(vectors), 2):
        if (
            not left.keys().isdisjoint(right)
            and (left & right).total() >= config.threshold * (left | right).total()
        ):
            low, high = sorted((classes[i], classes[j]))
            classes = [low if class_id == high else class_id for class_id in classes]
    return classes


def make_corpus():
    """Build a corpus with clusters near the threshold, a transitive chain, and documents sharing only a passage."""
    rng, texts = Random(0), []
    for seed in range(6):
        texts += [
            replace_words(prose(seed, 300), *rng.sample(range(300), rng.randint(1, 5)))
            for _ in range(20)
        ]
    texts += [
        replace_words(prose(10, 300), *range(0, 30 * step, 15)) for step in range(10)
    ]
    texts += [f"{prose(11, 90)} {prose(seed, 12)}" for seed in range(100, 140)]
    texts += (
        [prose(12)] * 30
        + [prose(12).upper()]
        + [prose(seed) for seed in range(200, 240)]
    )
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("tile_shingles", [1 << 18, 800])
def test_classes_match_brute_force_regardless_of_tile_size(spark, tile_shingles):
    texts = make_corpus()
    config = SimilarityConfig(tile_shingles=tile_shingles)
    classes = brute_force_classes(texts, config)
    assert 60 < len(set(classes)) < len(texts) - 50
    expected = [
        (n, class_id, classes.count(class_id), n == class_id)
        for n, class_id in enumerate(classes)
    ]
    assert to_sorted_tuples(
        near_duplicate_classes(frame(spark, enumerate(texts)), config).collect()
    ) == to_sorted_tuples(expected)


def test_detects_near_duplicate_when_original_dominates_corpus(spark):
    original = prose(1, 200)
    texts = [
        replace_words(original, 50, 150),
        *[original] * 300,
        *map(prose, range(2, 101)),
    ]
    classes = (
        near_duplicate_classes(frame(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.class_id for row in classes] == [0] * 301 + list(range(301, 400))


def test_texts_sharing_a_repeated_line_are_not_duplicates(spark):
    texts = [prose(seed, 60) + f"\n{prose(0, 10)}" * 100 for seed in (1, 2)]
    assert all(
        row.kept
        for row in near_duplicate_classes(frame(spark, enumerate(texts))).collect()
    )


def test_keeps_one_row_per_class_and_preserves_columns(spark):
    long_text = prose(3, 60_000)
    expected = [
        (1, None),
        (3, " "),
        (4, "two words"),
        (6, prose(1)),
        (7, prose(2)),
        (7, long_text),
        (None, prose(4)),
    ]
    duplicates = [
        (2, ""),
        (5, "Two  WORDS"),
        (6, prose(1)),
        (None, prose(2)),
        (8, replace_words(long_text, 5, 59_000)),
    ]
    docs = with_conflicting_columns(frame(spark, duplicates + expected))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    rows = deduplicated_df.collect()
    assert to_sorted_tuples(row[:2] for row in rows) == to_sorted_tuples(expected)
    assert {value for row in rows for value in row[2:]} == {"mine"}


def test_weights_use_exact_document_frequencies(spark):
    texts = make_corpus()
    weights = fit_shingle_weights(
        frame(spark, enumerate(texts)).repartition(5), 5, rare_share=0.05
    )
    scale = 2 * math.log(1 / 0.05)
    for (_, actual), expected in zip(
        weights.vectors(pa.array(texts)), tf_idf(texts, 0.05)
    ):
        assert np.allclose(np.sort(actual) * scale, sorted(expected.values()))


@pytest.mark.parametrize("size", [5, 300, 20_000])
def test_sample_collision_rate_approximates_weighted_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    shingles = mix64(np.arange(size))
    left = rng.choice([0.3, 1, 1, 2, 7], size)
    right = left * rng.choice([0.5, 1, 1, 3], size)
    collisions = [
        weighted_samples(shingles, left, 125, seed)
        == weighted_samples(shingles[1:], right[1:], 125, seed)
        for seed in range(8)
    ]
    right[0] = 0
    assert np.mean(collisions) == pytest.approx(
        np.minimum(left, right).sum() / np.maximum(left, right).sum(), abs=0.05
    )
