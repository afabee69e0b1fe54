"""Detect benchmark contamination with fuzzy matching that tolerates word substitutions, insertions and deletions.

An item allowed k edits is split into k + 1 segments, at least one of which must match exactly. Documents are searched
for exact segment matches, and the words around each are verified with Myers' bit-parallel edit distance (1999).
Items are broadcast in blocks of bounded size, so the corpus is scanned without a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    isnotnull,
    sort_array,
    struct,
)

from boxmart.functions.columns import alias_columns
from boxmart.llm.hashing import (
    BitmapFilteredIndex,
    HashedWords,
    search_sorted_keys,
    tokenize_alphanumeric,
    hash_windows,
)
from boxmart.llm.rows import row_key, unique_column_name, text_or_empty
from boxmart.llm.stretches import merge_spans, substring_distance
from boxmart.llm.tasks import Batches, split_batches, map_batches
from boxmart.sources.scratch import materialise


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    error_percent: int = 20,
    min_words: int = 8,
    block_chars: int = 16 << 20,
) -> DataFrame:
    """Return one row per matching document and item: the document's ``row_key``, ``item_id`` and ``distance``.

    Words are alphanumeric sequences, compared case-insensitively. ``distance`` is the minimum word-level edit distance
    between the item and any span of the document. An item matches if that is at most ``error_percent`` of its word
    count, rounded down. Items shorter than ``min_words`` can occur in clean text by chance, so they must match the
    entire document. Items are broadcast in blocks of ``block_chars`` characters. Each block takes one scan of the
    documents and is released before the next is built. Items that share an id are treated as variants of one item.
    """
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must be from 0 to 99")
    texts = docs.select(*alias_columns(row_key=row_key(), text=text_or_empty()))
    key_type = texts.schema["row_key"].dataType
    id_type = items.schema["item_id"].dataType
    schema = f"row_key {key_type.simpleString()}, item_id {id_type.simpleString()}, distance int"

    def find_block_leaks(block: list[tuple]) -> DataFrame:
        index = docs.sparkSession.sparkContext.broadcast(
            _PieceIndex(block, error_percent, min_words)
        )
        leaks = materialise(map_batches(texts, partial(_scan, index), schema), "leaks")
        index.destroy()
        return leaks

    all_leaks = reduce(
        DataFrame.union, map(find_block_leaks, _blocks(items, block_chars))
    )
    return all_leaks.groupBy("row_key", "item_id").agg(
        F.min("distance").alias("distance")
    )


def report_contamination(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Return one row per document: ``doc_id``, ``contaminated`` and ``leaks`` (item ids and distances, sorted by id).

    ``items`` must have ``item_id`` and ``text`` columns; see ``find_leaks`` for the matching rules and options. Null
    and empty texts never match on either side, and long texts are not truncated. Null ids are preserved. Duplicate
    documents each get a row, while duplicate items are listed once. Other columns are ignored. Empty ``docs`` gives
    an empty result, and if ``items`` is empty, all documents are reported as clean.
    """
    leaks = sort_array(collect_list(struct("item_id", "distance"))).alias("leaks")
    leaks_by_doc = find_leaks(docs, items, **options).groupBy("row_key").agg(leaks)
    joined = docs.select("doc_id", row_key().alias("row_key")).join(
        leaks_by_doc, "row_key", "left"
    )
    return joined.select(
        "doc_id",
        *alias_columns(
            contaminated=isnotnull("leaks"), leaks=coalesce("leaks", array())
        ),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Drop the documents that ``report_contamination`` would flag and return the rest unchanged."""
    join_key = unique_column_name(docs, "leaking")
    contaminated_keys = find_leaks(docs, items, **options).select(
        col("row_key").alias(join_key)
    )
    return docs.join(contaminated_keys, row_key() == col(join_key), "left_anti")


def _blocks(items: DataFrame, block_chars: int) -> Iterator[list[tuple]]:
    """Yield at least one block of items, each with at most ``block_chars`` characters or a single oversized item."""
    block, size = [], 0
    for item_id, text in (
        items.filter(col("text") != "").select("item_id", "text").toLocalIterator()
    ):
        if block and size + len(text) > block_chars:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text)
    yield block


class _PieceIndex:
    """Index of the segment hashes for a block of items, grouped by segment length in words."""

    def __init__(self, items: list[tuple], error_percent: int, min_words: int):
        self.ids = [item_id for item_id, _ in items]
        self.patterns = [tokenize_alphanumeric([text]).hashes for _, text in items]
        self.min_words = min_words
        edit_budgets = [
            len(words) * error_percent // 100 * (len(words) >= min_words)
            for words in self.patterns
        ]
        self.budgets = np.array(edit_budgets)
        segments_by_length = defaultdict(list)
        for item_idx, (words, max_edits) in enumerate(zip(self.patterns, edit_budgets)):
            if length := len(words) // (max_edits + 1):
                offsets = np.arange(max_edits + 1, dtype=np.uint64) * length
                segment_columns = [
                    hash_windows(words, length)[offsets],
                    np.full_like(offsets, item_idx),
                    offsets,
                ]
                segments_by_length[length].append(np.stack(segment_columns, axis=1))
        self.pieces = {}
        for length, tables in segments_by_length.items():
            table = np.concatenate(tables)
            table = table[np.argsort(table[:, 0])]
            self.pieces[length] = BitmapFilteredIndex(table[:, 0].copy()), table[
                :, 1:
            ].astype(np.int32)

    def matches(self, texts: HashedWords) -> Iterator[tuple[int, object, int]]:
        """Yield (text index, item id, edit distance) for each item found in a text."""
        for (text_idx, item_idx), starts in self._hits(texts).items():
            words = texts.hashes[texts.bounds[text_idx] : texts.bounds[text_idx + 1]]
            pattern, max_edits = (
                self.patterns[item_idx].tolist(),
                self.budgets[item_idx],
            )
            if len(pattern) < self.min_words and len(words) > len(pattern):
                continue
            spans = merge_spans(
                (max(0, start - max_edits), start + len(pattern) + max_edits)
                for start in starts
            )
            distance = min(
                substring_distance(pattern, words[span_start:span_end].tolist())
                for span_start, span_end in spans
            )
            if distance <= max_edits:
                yield text_idx, self.ids[item_idx], distance

    def _hits(self, texts: HashedWords) -> dict[tuple[int, int], set[int]]:
        """Return candidate start offsets per (text, item), assuming no edits around each exact segment match."""
        starts = defaultdict(set)
        for length, (hash_index, postings) in self.pieces.items():
            positions, posting_starts = hash_index.find(
                hash_windows(texts.hashes, length)
            )
            posting_ends = np.searchsorted(
                hash_index.keys, hash_index.keys[posting_starts], side="right"
            )
            text_indices = np.searchsorted(texts.bounds, positions, side="right") - 1
            for text_idx, position, start, end in zip(
                text_indices.tolist(), positions.tolist(), posting_starts, posting_ends
            ):
                for item_idx, offset in self._plausible(
                    postings[start:end], texts.hashes, position
                ).tolist():
                    starts[text_idx, item_idx].add(
                        position - int(texts.bounds[text_idx]) - offset
                    )
        return starts

    def _plausible(
        self, postings: np.ndarray, words: np.ndarray, position: int
    ) -> np.ndarray:
        """Prune the candidate items that share the segment matched at ``position``.

        Thousands of items may share a common phrase. Each item word missing from the surrounding window costs an
        edit, and this lower bound eliminates most candidates in one vectorised step.
        """
        if len(postings) == 1:
            return postings
        patterns = [self.patterns[item_idx] for item_idx in postings[:, 0].tolist()]
        lengths = np.array(list(map(len, patterns)))
        edit_budgets = self.budgets[postings[:, 0]]
        radius = int((lengths + edit_budgets).max())
        in_window, _ = search_sorted_keys(
            np.unique(words[max(0, position - radius) : position + radius]),
            np.concatenate(patterns),
        )
        return postings[
            np.add.reduceat(~in_window, np.cumsum(lengths) - lengths) <= edit_budgets
        ]


def _scan(index: Broadcast, batches: Batches) -> Iterator[dict]:
    for chunk in split_batches(batches):
        if matches := list(
            index.value.matches(tokenize_alphanumeric(chunk["text"].to_pylist()))
        ):
            row_indices, item_ids, distances = zip(*matches)
            yield {
                "row_key": chunk["row_key"].take(pa.array(row_indices)),
                "item_id": item_ids,
                "distance": distances,
            }
