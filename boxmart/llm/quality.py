"""Line-first cleaning: judge every line, remove those that fail, and reject documents that lose too much.

A document is judged within its own row by built-in functions, in time n log n of its words. Nothing is shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    sqrt,
    transform,
    when,
)

from boxmart.functions.columns import record, pipe_column
from boxmart.llm.rows import WORD_PATTERN, unique_column_name, text_or_empty, with_text

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_SENTENCE_END_PATTERN = r"""[.!?:…؟।]["'”’»)\]]*(?:\s|$)|[。！？]"""
_PUNCTUATION_RUN_PATTERN = r"[!?#*$%&<>~^=]{2,}"
_MENU_SEPARATOR_PATTERN = r"[|>»›·•]\s"

# What menus and site furniture say, in English, German, French and Spanish.
_MENU_ENTRY_PATTERN = (
    r"home|menu|search|next|previous|(?:next|previous) page|page \d+(?: of \d+)?|back to top|read more|share this"
    r"|skip to (?:main )?content|(?:sign|log) ?(?:in|up|out)|contact us|about us"
    r"|startseite|weiterlesen|anmelden|accueil|lire la suite|connexion|inicio|leer más|iniciar sesión"
)
_BOILERPLATE_PATTERN = (
    r"all rights reserved|privacy policy|cookie policy|uses? cookies|terms of (?:use|service)|enable javascript"
    r"|subscribe to our newsletter|lorem ipsum|alle rechte vorbehalten|datenschutzerklärung|tous droits réservés"
    r"|politique de confidentialité|todos los derechos reservados|política de privacidad"
)


@dataclass(frozen=True)
class QualityRules:
    """Limits for lines and documents.

    A line fails on ``punctuation`` if no sentence ends in it, or if it has more than ``max_mark_share`` piles of
    marks (``!!``, ``###``) per word; as ``navigation`` if it has as many menu separators per word, or is one
    ``menu_entry``; as ``boilerplate`` if it is a short line with a ``notice``, repeats an earlier line of three or
    more words, or says the same few words over and over.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.4
    max_mark_share: float = 0.25
    short_line_words: int = 20
    menu_entry: str = _MENU_ENTRY_PATTERN
    notice: str = _BOILERPLATE_PATTERN


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """One row per document: ``doc_id``, its measures, the verdict and the cleaned text.

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier line) and
      ``n_repeat_words`` (words in a three-word window that occurs twice) describe the text as it came.
    - ``base_failed``: it has too few words, or too many of them are repeats.
    - ``n_punctuation_lines``, ``n_navigation_lines`` and ``n_boilerplate_lines`` were removed, and with them
      ``lost_share`` of the word characters. ``clean_text`` is the rest; blank lines stay.
    - ``kept``: it has not failed and has not lost too much.

    A null text counts as empty: all counts are 0 and it is rejected. Texts of any length are read whole. Each row
    is judged alone, so null ids and repeated rows pass through. Other columns are ignored; no rows give no rows.
    """
    return docs.select("doc_id", inline(array(_build_assessment(rules))))


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The documents that ``assess_quality`` keeps, with cleaned texts and all their other columns."""
    name = unique_column_name(docs, "assessment")
    # Behind a generator the assessment is computed once; in a projection the filter would get a copy of it.
    kept = docs.withColumn(name, explode(array(_build_assessment(rules)))).filter(
        col(name)["kept"]
    )
    return with_text(kept, col(name)["clean_text"]).drop(name)


def _build_assessment(rules: QualityRules) -> Column:
    return pipe_column(
        split(text_or_empty(), "\n"),
        lambda texts: sort_array(
            transform(texts, lambda text, number: record(text=text, number=number))
        ),
        _flag_duplicate_lines,
        lambda lines: transform(
            lines, lambda line: line.withField("fault", _get_failed_rule(line, rules))
        ),
        _compute_metrics,
        lambda measures: _with_verdict(measures, rules),
    )


def _flag_duplicate_lines(by_text: Column) -> Column:
    """From lines sorted by text to lines in reading order, each with its words and whether it came before."""

    def described(line: Column, index: Column) -> Column:
        return record(
            number=line["number"],
            text=line["text"],
            words=regexp_extract_all(line["text"], lit(WORD_PATTERN), 0),
            repeated=line["text"].eqNullSafe(get(by_text, index - 1)["text"]),
        )

    return sort_array(transform(by_text, described))


def _get_failed_rule(line: Column, rules: QualityRules) -> Column:
    """The rule that a line fails, or null."""
    text = line["text"]
    n_words = size(line["words"])
    short = n_words <= rules.short_line_words

    def crowded_with(pattern: str) -> Column:
        return regexp_count(text, lit(pattern)) > greatest(
            n_words * rules.max_mark_share, lit(1)
        )

    navigation = crowded_with(_MENU_SEPARATOR_PATTERN) | (
        short & text.rlike(rf"(?iu)^\W*+(?:{rules.menu_entry})\W*+$")
    )
    # Prose of any length has far more distinct words than the root of its word count.
    monotonous = (n_words >= 10) & (size(array_distinct(line["words"])) < sqrt(n_words))
    boilerplate = (
        (line["repeated"] & (n_words >= 3))
        | (short & text.rlike(f"(?iu){rules.notice}"))
        | monotonous
    )
    punctuation = ~text.rlike(_SENTENCE_END_PATTERN) | crowded_with(
        _PUNCTUATION_RUN_PATTERN
    )
    fault = (
        when(navigation, "navigation")
        .when(boilerplate, "boilerplate")
        .when(punctuation, "punctuation")
    )
    return when(n_words > 0, fault)


def _compute_metrics(lines: Column) -> Column:
    def count(holds) -> Column:
        return size(F.filter(lines, holds)).cast("long")

    def word_chars(some_lines: Column) -> Column:
        return length(concat_ws("", flatten(some_lines["words"]))).cast("long")

    words = flatten(lines["words"])
    return record(
        n_words=size(words).cast("long"),
        word_chars=word_chars(lines),
        n_symbols=regexp_count(text_or_empty(), lit(_SYMBOL_PATTERN)).cast("long"),
        n_dup_lines=count(lambda line: line["repeated"] & (size(line["words"]) > 0)),
        n_repeat_words=pipe_column(
            words, _sorted_trigrams, _count_words_in_repeats
        ).cast("long"),
        n_punctuation_lines=count(lambda line: line["fault"] == "punctuation"),
        n_navigation_lines=count(lambda line: line["fault"] == "navigation"),
        n_boilerplate_lines=count(lambda line: line["fault"] == "boilerplate"),
        lost_chars=word_chars(F.filter(lines, lambda line: line["fault"].isNotNull())),
        clean_text=concat_ws(
            "\n", F.filter(lines, lambda line: line["fault"].isNull())["text"]
        ),
    )


def _sorted_trigrams(words: Column) -> Column:
    """Every three-word window with the index of its first word, equal windows side by side."""

    def window(first: Column, at: Column) -> Column:
        return record(words=concat_ws(" ", first, words[at + 1], words[at + 2]), at=at)

    return sort_array(
        transform(F.slice(words, 1, greatest(size(words) - 2, lit(0))), window)
    )


def _count_words_in_repeats(windows: Column) -> Column:
    def has_twin(window: Column, index: Column) -> Column:
        before = get(windows, index - 1)
        after = get(windows, index + 1)
        return (window["words"] == before["words"]) | (
            window["words"] == after["words"]
        )

    covered = transform(
        F.filter(windows, has_twin)["at"], lambda at: array(at, at + 1, at + 2)
    )
    return size(array_distinct(flatten(covered)))


def _with_verdict(measures: Column, rules: QualityRules) -> Column:
    n_words = measures["n_words"]
    base_failed = (n_words < rules.min_words) | (
        100 * measures["n_repeat_words"] > rules.max_repeat_percent * n_words
    )
    lost_share = measures["lost_chars"] / greatest(measures["word_chars"], lit(1))

    def carried(*names: str) -> dict[str, Column]:
        return {name: measures[name] for name in names}

    return record(
        **carried(
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
        ),
        base_failed=base_failed,
        kept=~base_failed & (lost_share <= rules.max_lost_share),
        lost_share=lost_share,
        **carried(
            "n_punctuation_lines",
            "n_navigation_lines",
            "n_boilerplate_lines",
            "clean_text",
        ),
    )
