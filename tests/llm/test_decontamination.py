from random import Random

import pytest

from boxmart.llm.decontamination import drop_contaminated, report_contamination
from boxmart.llm.stretches import find_closest_span, substring_distance
from tests.llm.texts import (
    replace_words,
    frame,
    to_sorted_tuples,
    prose,
    with_conflicting_columns,
    words,
)

ITEM_SCHEMA = "item_id long, text string"


def reference_substring_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for pattern_token in pattern:
        previous_row, row = row, [row[0] + 1]
        for i, text_token in enumerate(text):
            row.append(
                min(
                    previous_row[i] + (pattern_token != text_token),
                    previous_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return min(row)


def test_bit_parallel_distance_matches_dynamic_programming_reference():
    rng = Random(0)
    for _ in range(300):
        pattern, text = (
            rng.choices("abc", k=rng.randrange(size)) for size in (90, 120)
        )
        distance, start, end = find_closest_span(pattern, text)
        assert (
            distance
            == substring_distance(pattern, text)
            == reference_substring_distance(pattern, text)
        )
        assert distance == reference_substring_distance(pattern, text[start:end])


@pytest.mark.parametrize(
    ("distinct_words", "opening"), [(12, []), (5000, words(1, 10))]
)
def test_leaks_match_brute_force_across_multiple_benchmark_blocks(
    spark, distinct_words, opening
):
    rng = Random(1)
    vocabulary = words(0, distinct_words)
    items = [opening + rng.choices(vocabulary, k=rng.randint(8, 40)) for _ in range(12)]
    docs = []
    for _ in range(120):
        mutated_item = list(rng.choice(items))
        for _ in range(rng.randrange(len(mutated_item) // 2)):
            position = rng.randrange(len(mutated_item))
            mutated_item[position : position + rng.randint(0, 1)] = rng.choices(
                vocabulary, k=rng.randint(0, 1)
            )
        prefix, suffix = (rng.choices(vocabulary, k=rng.randrange(9)) for _ in range(2))
        docs.append(prefix + mutated_item + suffix)
    expected = [
        [
            (item_id, distance)
            for item_id, item in enumerate(items)
            if (distance := reference_substring_distance(item, doc)) <= len(item) // 5
        ]
        for doc in docs
    ]
    assert 20 < sum(map(bool, expected)) < 110

    input_dfs = frame(spark, enumerate(map(" ".join, docs))), frame(
        spark, enumerate(map(" ".join, items)), ITEM_SCHEMA
    )
    report = sorted(report_contamination(*input_dfs, block_chars=900).collect())
    assert [list(map(tuple, row.leaks)) for row in report] == expected
    assert [row.contaminated for row in report] == list(map(bool, expected))


def test_handles_edge_case_rows(spark):
    question = f"Straße, {prose(1, 12)}"
    cjk_text = "天地玄黄宇宙洪荒日月盈昃"
    items = [
        (1, question),
        (1, question),
        (None, cjk_text),
        (2, "Yes it is."),
        (3, None),
        (4, ""),
        (5, "?!"),
    ]
    contaminated_rows = [
        (1, f"{prose(2, 200_000)} {question.upper()}!!"),
        (None, f"始{cjk_text}终"),
        (2, "yes, it is"),
        (3, question),
        (3, question),
    ]
    clean_rows = [
        (3, "Yes it is clean."),
        (None, prose(3)),
        (4, None),
        (5, ""),
        (6, question[:45]),
        (7, question[45:]),
    ]
    docs = with_conflicting_columns(frame(spark, contaminated_rows + clean_rows))
    items = with_conflicting_columns(frame(spark, items, ITEM_SCHEMA))

    report = report_contamination(docs, items).collect()
    expected = [
        (row[0], int(row in contaminated_rows))
        for row in contaminated_rows + clean_rows
    ]
    assert to_sorted_tuples(
        (row.doc_id, len(row.leaks)) for row in report
    ) == to_sorted_tuples(expected)
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns and to_sorted_tuples(
        row[:2] for row in clean_df.collect()
    ) == to_sorted_tuples(clean_rows)


def test_item_with_two_variants_is_reported_once_with_minimum_distance(spark):
    question = prose(1, 20)
    items = frame(
        spark,
        [(7, replace_words(question, 3, 9)), (7, replace_words(question, 5))],
        ITEM_SCHEMA,
    )
    report = report_contamination(
        frame(spark, [(1, f"{prose(2)} {question}")]), items, block_chars=1
    )
    assert list(map(tuple, report.first().leaks)) == [(7, 1)]


def test_empty_tables(spark):
    assert (
        report_contamination(
            frame(spark, []), frame(spark, [(1, prose(1))], ITEM_SCHEMA)
        ).collect()
        == []
    )
    assert (
        not report_contamination(
            frame(spark, [(1, prose(1))]), frame(spark, [], ITEM_SCHEMA)
        )
        .first()
        .contaminated
    )
