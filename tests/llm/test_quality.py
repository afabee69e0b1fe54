import re
from collections import Counter
from random import Random

from boxmart.llm.quality import assess_quality, filter_by_quality
from boxmart.llm.queries import document_quality, read_table
from tests.llm.texts import (
    frame,
    to_sorted_tuples,
    prose,
    uses_python_udf,
    with_conflicting_columns,
)

BODY = f"{prose(1)}\n\n{prose(2)}"

# Synthetic low-quality lines, each mapped to the rule it fails.
JUNK_LINES = {
    "a heading without an end": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "one### two$$$ three.": "punctuation",
    "Home | News | Sport | Weather.": "navigation",
    "» Next page": "navigation",
    "This site uses cookies.": "boilerplate",
    "Tous droits RÉSERVÉS.": "boilerplate",
    "spam " * 11 + "spam.": "boilerplate",
}


def brute_force_quality_stats(text):
    def tokenize(segment):
        return re.findall(r"[^\x20\x09-\x0D]+", segment)

    words = tokenize(text)
    lines = [line for line in text.split("\n") if tokenize(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_metrics_match_brute_force(spark):
    rng, fragments = Random(0), [
        "a ",
        "b ",
        "c ",
        "é😀 ",
        "#|",
        "\n",
        "\n",
        "\r",
        "\x0b",
        "\xa0",
        "\u2028",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(100)]
    texts += [None, "", " \n \n ", "a a a a", prose(0, 49), prose(0, 50)]
    texts += ["x\n" * 50_000, prose(3, 100_000), "y" * 10**6]
    rows = [*enumerate(texts), (None, BODY), (None, BODY)]
    result = assess_quality(with_conflicting_columns(frame(spark, rows)))
    assert not uses_python_udf(result)
    actual = result.drop("clean_text").collect()
    assert to_sorted_tuples(row[:7] for row in actual) == to_sorted_tuples(
        (n, *brute_force_quality_stats(text or "")) for n, text in rows
    )
    assert not any(row.kept for row in actual if row.base_failed)


def test_failing_lines_are_removed_and_counted(spark):
    for row in assess_quality(
        frame(spark, [(n, f"{line}\n{BODY}") for n, line in enumerate(JUNK_LINES)])
    ).collect():
        assert (
            row.kept,
            row.clean_text,
            row[f"n_{list(JUNK_LINES.values())[row.doc_id]}_lines"],
        ) == (True, BODY, 1)


def test_filter_drops_documents_with_too_much_text_removed_and_preserves_columns(spark):
    menu = " | ".join(prose(4, 200).split())
    repeated_line = "So it goes."
    texts = [
        BODY,
        f"{BODY}\n{menu}",
        f"{repeated_line}\n{BODY}\n{repeated_line}",
        None,
        "",
    ]
    docs = with_conflicting_columns(
        frame(spark, enumerate(texts), "doc_id long, text string, n_chars long")
    )
    filtered_df = filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    rows = to_sorted_tuples(filtered_df.collect())
    assert [row[:3] for row in rows] == [
        (0, BODY, len(BODY)),
        (2, f"{repeated_line}\n{BODY}", len(BODY) + 12),
    ]
    assert set(rows[0][3:]) == {"mine"}


def test_predictions_match_labels(spark, sample_dir):
    labeled_rows = (
        document_quality(spark, sample_dir)
        .join(read_table(spark, sample_dir, "labels"), "doc_id")
        .collect()
    )
    eligible_rows = [row for row in labeled_rows if row.n_words >= 50]
    assert (
        sum(row.kept == row.quality for row in eligible_rows)
        >= 0.98 * len(eligible_rows)
        > 100
    )


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(frame(spark, [])).collect() == []
