from collections import Counter
from itertools import groupby
from random import Random

import pytest

from boxmart.llm.queries import repeated_passages
from boxmart.llm.repeats import remove_repeats
from tests.llm.texts import (
    replace_words,
    frame,
    to_sorted_tuples,
    prose,
    with_conflicting_columns,
    words,
)


def brute_force_remove_repeats(rows, size):
    contents = [(text or "").encode() for _, text in rows]
    counts = Counter(
        content[i : i + size]
        for content in contents
        for i in range(len(content) - size + 1)
    )
    for (doc_id, _), content in zip(rows, contents):
        removal_mask = bytearray(len(content))
        for i in range(len(content) - size + 1):
            if counts[content[i : i + size]] > 1:
                removal_mask[i : i + size] = b"\1" * size
        runs = [
            list(offsets)
            for removed, offsets in groupby(
                range(len(content)), removal_mask.__getitem__
            )
            if removed
        ]
        kept_bytes = bytes(
            byte for byte, removed in zip(content, removal_mask) if not removed
        )
        yield doc_id, len(content), [(run[0], run[-1] + 1) for run in runs], kept_bytes


def assert_matches_brute_force(spark, rows, size):
    result = remove_repeats(
        with_conflicting_columns(frame(spark, rows)), size
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in result
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        brute_force_remove_repeats(rows, size)
    )


def test_matches_brute_force_on_prose_and_edge_cases(spark):
    rng = Random(1)
    passage = prose(1, 70)
    base_text = prose(2, 300)
    digits = [
        "".join(rng.choices("0123456789", k=size)) for size in (399, 400, 401, 420, 500)
    ]
    texts = [
        *(f"{delimiter}{shared}{delimiter}" for shared in digits for delimiter in "<>"),
        *(
            f"{prose(seed, seed % 40)} {passage} {prose(seed + 1000, 9)}"
            for seed in range(100, 400)
        ),
        *(replace_words(base_text, *rng.sample(range(300), 5)) for _ in range(6)),
        *(
            "a" * 400,
            "b" * 401,
            "xyz" * 134,
            "uvw" * 135,
            "é" * 300 + "ê",
            "é" * 250 + "ë",
        ),
        # A passage split across two adjacent documents.
        *(prose(3, 90)[:350], prose(3, 90)[350:], prose(3, 90)),
        prose(4, 30_000) + prose(4, 60),
        *(None, "", "short", "short"),
    ]
    rows = [
        *enumerate(texts),
        (None, prose(5)),
        (900, prose(6)),
        (900, prose(6)),
        (900, prose(7)),
    ]
    assert_matches_brute_force(spark, rows, 400)


@pytest.mark.parametrize("size", [10, 23])
def test_matches_brute_force_on_highly_repetitive_text(spark, size):
    rng = Random(size)
    alphabet = "abc" if size == 10 else "aaaab"
    assert_matches_brute_force(
        spark,
        [(n, "".join(rng.choices(alphabet, k=rng.randrange(300)))) for n in range(60)],
        size,
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(frame(spark, [])).collect() == []


def brute_force_shared_spans(rows, size):
    tokenized = [(text or "").encode().split() for _, text in rows]
    ngrams_by_doc = [
        [tuple(tokens[i : i + size]) for i in range(len(tokens) - size + 1)]
        for tokens in tokenized
    ]
    doc_freqs = Counter(ngram for ngrams in ngrams_by_doc for ngram in set(ngrams))
    for tokens, ngrams in zip(tokenized, ngrams_by_doc):
        shared = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if doc_freqs[ngram] > 1
            for offset in range(size)
        }
        runs = [
            list(offsets)
            for is_shared, offsets in groupby(range(len(tokens)), shared.__contains__)
            if is_shared
        ]
        yield [(run[0], run[-1] + 1) for run in runs]


def assert_matches_brute_force_with_shared(spark, rows, min_bytes, min_words):
    result = remove_repeats(
        with_conflicting_columns(frame(spark, rows)),
        min_bytes,
        min_shared_words=min_words,
    ).collect()
    actual = [
        (
            row.doc_id,
            row.n_bytes,
            list(map(tuple, row.removed)),
            bytes(row.kept),
            list(map(tuple, row.shared)),
        )
        for row in result
    ]
    expected = zip(
        brute_force_remove_repeats(rows, min_bytes),
        brute_force_shared_spans(rows, min_words),
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (*deduplicated, shared) for deduplicated, shared in expected
    )


def test_counts_shared_passages_of_at_least_51_words_below_removal_threshold(
    spark, tmp_path
):
    passages = {
        size: " ".join(f"{size}w{i}" for i in range(size)) for size in (50, 51, 59)
    }
    rows = [
        (doc_id, f"{prose(doc_id)} {passage} {prose(doc_id + 1000)}")
        for size, passage in passages.items()
        for doc_id in (size, size + 100)
    ]
    frame(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = repeated_passages(spark, str(tmp_path))
    assert result.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
        "n_shared_words",
    ]
    actual = {
        row.doc_id: (row.n_removed, row.n_shared_words) for row in result.collect()
    }
    assert actual == {
        50: (0, 0),
        150: (0, 0),
        51: (0, 51),
        151: (0, 51),
        59: (0, 59),
        159: (0, 59),
    }


def test_shared_passages_match_brute_force_on_prose_and_edge_cases(spark):
    rng = Random(2)
    passage = prose(1, 51)
    base_text = prose(2, 300)
    minimal_passage = " ".join("x" * 51)
    texts = [
        *(
            f"{prose(seed, seed % 40)} {passage} {prose(seed + 1000, 9)}"
            for seed in range(100, 400)
        ),
        *(replace_words(base_text, *rng.sample(range(300), 5)) for _ in range(6)),
        *(separator.join(words(3, 55)) for separator in (" ", "\n\t ", "\u00a0")),
        # A passage split across two adjacent documents.
        *(
            " ".join(part)
            for part in (words(4, 90)[:45], words(4, 90)[45:], words(4, 90))
        ),
        f"{prose(8)} {prose(8)}",
        *(f"{prose(9, 30_000)} {prose(10, 60)}", prose(10, 60)),
        *(
            minimal_passage,
            minimal_passage,
            "y " * 200,
            "z " * 60,
            "z " * 70,
            prose(11, 50),
            prose(11, 50),
            " " * 500,
            None,
            "",
        ),
    ]
    rows = [
        *enumerate(texts),
        (None, prose(5)),
        (None, prose(5, 70)),
        (900, prose(6)),
        (900, prose(6)),
    ]
    assert_matches_brute_force_with_shared(spark, rows, 400, 51)


@pytest.mark.parametrize("size", [1, 12])
def test_shared_passages_match_brute_force_with_limited_vocabulary(spark, size):
    rng = Random(size)
    vocabulary = words(0, 5000) if size == 1 else ["a", "b"]
    rows = [
        (n, " ".join(rng.choices(vocabulary, k=rng.randrange(60)))) for n in range(40)
    ]
    assert_matches_brute_force_with_shared(spark, rows, 40, size)


def test_texts_below_min_words_have_no_shared_spans(spark):
    assert_matches_brute_force_with_shared(
        spark, [(1, " " * 200), (2, "a" * 200), (3, None)], 400, 51
    )


def test_high_frequency_passage_with_pairwise_shared_context_matches_brute_force(spark):
    passage = prose(1, 14)
    rows = [
        (n, f"{prose(n // 2 + 10, 3)} {passage} {prose((n + 1) // 2 + 5000, 3)}")
        for n in range(3000)
    ]
    assert_matches_brute_force_with_shared(spark, rows, 60, 12)


def test_results_are_independent_of_arrow_batch_boundaries(spark, settings):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng, base_text = Random(3), prose(2, 300)
    rows = [(n, replace_words(base_text, *rng.sample(range(300), 6))) for n in range(8)]
    assert_matches_brute_force_with_shared(
        spark, [*rows, (8, f"{prose(8)} {prose(8)}")], 400, 51
    )


def test_restores_session_config(spark, settings):
    threshold_key = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
    settings(threshold_key, "1k")
    assert remove_repeats(frame(spark, []), min_shared_words=51).collect() == []
    assert spark.conf.get(threshold_key) == "1k"
