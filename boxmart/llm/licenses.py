"""Detect license texts and notices using conditional compression.

Text blocks around legal keywords (cues) are compressed once per template, using the template as the dictionary. The
templates with the highest compression savings for their size are then compared with the block word by word. Each
document is scanned independently, so no shuffle is needed.
"""

import re
from array import array
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import cache
from itertools import islice
from typing import NamedTuple

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, coalesce, sort_array

from boxmart.llm.license_texts import TEMPLATES
from boxmart.llm.stretches import find_closest_span, merge_spans
from boxmart.llm.tasks import map_matching_texts

_CUE_PATTERN = (
    r"licen[sc]|copyright|rights\W+reserved|permission|permitted|redistribut|warrant|disclaimer|public\W+domain"
    r"|creative\W+commons|cc\W+by|cc0"
)
_WORD_PATTERN = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")
# A suffix on a license name that indicates a different license, as in MIT-0.
_NAME_SUFFIX_PATTERN = re.compile(r"-\w")
_CANONICAL_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "v": "version",
    "noderivs": "noderivatives",
}
# Adding or removing any of these words changes which license a text describes.
_SIGNIFICANT_WORDS = frozenset(
    "not no non only later lesser affero commercial noncommercial noderivatives sharealike nc nd sa".split()
)
_FINDINGS_SCHEMA = (
    "array<struct<license: string, start: int, end: int, saving: double, differences: array<string>, "
    "confirmed: boolean>>"
)


@dataclass(frozen=True)
class LicenseScanConfig:
    """License scan settings: the ``templates`` to detect, as (license, text) pairs, and the matching thresholds.

    The search window extends on both sides of each ``cues`` match by the longest template's word count plus its allowed
    differences. A block is compared with its top ``finalists`` templates among those that save at least ``min_saving``
    of their own size. A template matches if the fraction of differing words is at most ``max_difference``. The match is
    confirmed if no difference involves a version number, part of the license name or a significant word (e.g. "not").
    """

    templates: tuple[tuple[str, str], ...] = TEMPLATES
    cues: str = _CUE_PATTERN
    finalists: int = 8
    min_saving: float = 0.25
    max_difference: float = 0.2


class Finding(NamedTuple):
    license: str
    start: int
    end: int
    saving: float
    differences: list[str]
    confirmed: bool


def scan_licenses(
    docs: DataFrame, config: LicenseScanConfig = LicenseScanConfig()
) -> DataFrame:
    """Return one row per document with ``doc_id``, its confirmed ``licenses`` sorted by name, and all ``findings``.

    Each finding holds the license, its code point offsets, the bytes saved per template byte, and the word-level
    ``differences``: ``-words`` for deletions and ``+words`` for insertions. Case, punctuation and line breaks are
    ignored. Findings do not overlap.

    Null and empty texts have no findings, and long texts are never truncated. Rows are scanned independently, so null
    ids and duplicate rows pass through. Ties between templates are broken by name. Other columns are ignored. Empty
    input returns an empty DataFrame.
    """
    findings = map_matching_texts(
        docs.sparkSession,
        config.cues,
        lambda text: _get_scanner(config).findings(text),
        _FINDINGS_SCHEMA,
    )
    confirmed = F.filter("findings", lambda finding: finding["confirmed"])["license"]
    scanned = docs.select("doc_id", coalesce(findings, F.array()).alias("findings"))
    return scanned.select(
        "doc_id", sort_array(array_distinct(confirmed)).alias("licenses"), "findings"
    )


class _Template:
    def __init__(self, name: str, text: str, max_difference: float):
        self.name = name
        self.name_words = {
            _normalise_word(word) for word in _WORD_PATTERN.findall(name)
        }
        self.words = [_normalise_word(word) for word in _WORD_PATTERN.findall(text)]
        self.reach = len(self.words) + int(max_difference * len(self.words))
        self.content = _encode_words(self.words)
        self.compressor = _build_compressor(self.content)


class _Scanner:
    def __init__(self, config: LicenseScanConfig):
        self.scan = config
        self.cues = re.compile(config.cues, re.IGNORECASE)
        self.templates = [
            _Template(name, text, config.max_difference)
            for name, text in sorted(config.templates)
        ]
        self.reach = max((template.reach for template in self.templates), default=1)
        self.unaided = _build_compressor(bytes(8))

    def findings(self, text: str) -> list[Finding]:
        candidates = sorted(
            (
                finding
                for block in self._blocks(text)
                for finding in self._search(block)
            ),
            key=_finding_sort_key,
        )
        deduplicated = candidates[:1]
        # Overlapping blocks can match the same text twice, or match part of it to a shorter template.
        for finding in candidates[1:]:
            if finding.start >= deduplicated[-1].end:
                deduplicated.append(finding)
        return deduplicated

    def _blocks(self, text: str) -> Iterator[list[re.Match]]:
        """Yield blocks of words around cues, with enough overlap that any template match fits in a single block."""
        radius, stride = self.reach, 2 * self.reach
        offsets = array("q", map(re.Match.start, _WORD_PATTERN.finditer(text)))
        cue_spans = self._cue_words(text, offsets, 0, len(text))
        for start, end in merge_spans(
            (max(0, start - radius), min(end + radius, len(offsets)))
            for start, end in cue_spans
        ):
            for block_start in range(
                start, min(max(end - stride, start + 1), end), stride
            ):
                yield list(
                    islice(
                        _WORD_PATTERN.finditer(text, offsets[block_start]),
                        min(2 * stride, end - block_start),
                    )
                )

    def _cue_words(
        self, text: str, offsets: Sequence[int], start: int, end: int
    ) -> Iterator[tuple[int, int]]:
        """Yield the word index span of each cue in ``text[start:end]``, given the words' start ``offsets``."""
        for cue in self.cues.finditer(text, start, end):
            yield bisect_left(offsets, cue.start()), bisect_left(offsets, cue.end())

    def _search(
        self, block: list[re.Match], rank_fn: Callable | None = None
    ) -> Iterator[Finding]:
        """Yield the finding that matches the most words in a block, then recurse on both sides of it."""
        if not block:
            return
        words = [_normalise_word(word[0]) for word in block]
        rank_fn = rank_fn or cache(self._ranked)
        best, best_score = None, (0, False)
        for saving, template in self._finalists(block, words, rank_fn):
            distance, start, end = find_closest_span(template.words, words)
            if distance > self.scan.max_difference * len(template.words):
                continue
            differences, confirmed = _diff_against_template(template, words[start:end])
            last_word = block[end - 1]
            confirmed &= not _NAME_SUFFIX_PATTERN.match(
                last_word.string, last_word.end()
            )
            if (score := (len(template.words) - 2 * distance, confirmed)) > best_score:
                span = block[start].start(), last_word.end()
                best = (
                    Finding(template.name, *span, saving, differences, confirmed),
                    start,
                    end,
                )
                best_score = score
        if best:
            finding, start, end = best
            yield from (
                finding,
                *self._search(block[:start], rank_fn),
                *self._search(block[end:], rank_fn),
            )

    def _finalists(
        self, block: list[re.Match], words: list[str], rank_fn: Callable
    ) -> list[tuple[float, _Template]]:
        """Return the top templates for the block and for each cue, since short notices score poorly on long blocks."""
        offsets = [word.start() for word in block]
        candidates = [*rank_fn(tuple(words), 0, len(words))]
        for start, end in self._cue_words(
            block[0].string, offsets, offsets[0], block[-1].end()
        ):
            window_start = max(0, start - self.reach)
            candidates += rank_fn(
                tuple(words[window_start : end + self.reach]),
                start - window_start,
                end - window_start,
            )
        best_by_template = {}
        for saving, template in sorted(
            candidates, key=lambda entry: (-entry[0], entry[1].name)
        ):
            best_by_template.setdefault(template, (saving, template))
        return list(best_by_template.values())

    def _ranked(
        self, words: Sequence[str], start: int, end: int
    ) -> list[tuple[float, _Template]]:
        """Return the top templates by compression savings on ``words[start:end]``, padded by each one's ``reach``."""
        radii = {template.reach for template in self.templates}
        windows = {
            radius: _encode_words(words[max(0, start - radius) : end + radius])
            for radius in radii
        }
        baseline_sizes = {
            radius: len(self.unaided.compress(window))
            for radius, window in windows.items()
        }
        savings = [
            (
                (
                    baseline_sizes[template.reach]
                    - len(template.compressor.compress(windows[template.reach]))
                )
                / len(template.content),
                template,
            )
            for template in self.templates
        ]
        ranked = sorted(
            (entry for entry in savings if entry[0] >= self.scan.min_saving),
            key=lambda entry: -entry[0],
        )
        return ranked[: self.scan.finalists]


@cache
def _get_scanner(config: LicenseScanConfig) -> _Scanner:
    return _Scanner(config)


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Build a zstd compressor with the given dictionary.

    The fast strategy with a target length leaves literals uncompressed, so output sizes reflect matches rather than
    character frequencies.
    """
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=6,
        hash_log=14,
        window_log=20,
    )
    raw_dict = zstandard.ZstdCompressionDict(dictionary, zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=raw_dict, compression_params=parameters)


def _normalise_word(word: str) -> str:
    word = word.lower().removesuffix(".0")
    return _CANONICAL_SPELLINGS.get(word, word)


def _encode_words(words: Sequence[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


def _finding_sort_key(finding: Finding) -> tuple[int, int]:
    return finding.start, -finding.end


def _diff_against_template(
    template: _Template, actual: list[str]
) -> tuple[list[str], bool]:
    """Return the word-level differences from the template and whether they are all insignificant."""
    expected = template.words
    differences = []
    confirmed = True
    for tag, start, end, actual_start, actual_end in SequenceMatcher(
        None, expected, actual, False
    ).get_opcodes():
        if tag != "equal":
            missing, added = expected[start:end], actual[actual_start:actual_end]
            differences += [
                sign + " ".join(words)
                for sign, words in (("-", missing), ("+", added))
                if words
            ]
            name_or_version_changed = any(
                word[0].isdigit() or word in template.name_words for word in missing
            )
            confirmed &= (
                _SIGNIFICANT_WORDS.isdisjoint(missing + added)
                and not name_or_version_changed
            )
    return differences, confirmed
