"""Find passages of a given word length that occur in more than one document.

Each sliding window is keyed by an anchor (a minimizer): its n-gram with the minimum hash, where n is a third of the
window size. Identical windows have the same anchor, and consecutive windows with the same anchor form a segment,
identified by its hash in the ``stretch`` column. Only segments whose anchor also occurs in another document are
compared window by window, and identical segments are deduplicated first.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, min_by, struct

from boxmart.functions.columns import alias_columns
from boxmart.llm.hashing import RollingHash, sliding_argmin, tokenize_whitespace
from boxmart.llm.repeated_windows import enumerate_windows, find_repeat_bounds
from boxmart.llm.rows import salted_join_by_counts
from boxmart.llm.tasks import Batches, split_batches, map_batches, encode_texts
from boxmart.sources.scratch import (
    NUMERIC_PARQUET_OPTIONS,
    delete_materialised,
    materialise,
    materialise_with_metrics,
)

_PASSTHROUGH_COLUMNS = ("stretch", "anchor", "count", "copies", "last_owner")


def find_shared_spans(texts: DataFrame, size: int) -> DataFrame:
    """Return word spans (``doc``, ``start``, ``end``) covering exactly the ``size``-word windows shared across texts.

    Each ``text`` must have a unique numeric ``doc`` id. Spans may overlap, but one that starts later also ends later.
    """
    candidates, candidate_count = _find_candidates(texts, size)
    distinct_segments = candidates.groupBy("stretch", "anchor", "count", "windows").agg(
        *alias_columns(
            copies=count("*"),
            doc=F.min("doc"),
            first=min_by("first", "doc"),
            last_owner=F.max("doc"),
        )
    )
    segments_by_doc = distinct_segments.groupBy("doc").agg(
        collect_list(struct(*_PASSTHROUGH_COLUMNS, "first", "windows")).alias(
            "stretches"
        )
    )
    schema = f"{' long, '.join(_PASSTHROUGH_COLUMNS)} long, owner long, windows int, contents array<long>"
    window_hashes = map_batches(
        texts.select("doc", "text").join(segments_by_doc, "doc"),
        partial(_hash_passage_windows, size),
        schema,
    )
    repeat_bounds = find_repeat_bounds(
        window_hashes,
        ["stretch", "copies"],
        lambda batch: batch["contents"].flatten().to_numpy(),
    )
    # All windows in a segment overlap, so the first and last shared windows determine the span.
    shared_segments = repeat_bounds.filter("low <= high").withColumnRenamed(
        "copies", "count"
    )
    spans = salted_join_by_counts(
        candidates, shared_segments, ["stretch"], candidate_count
    ).select(
        "doc",
        *alias_columns(
            start=col("first") + col("low"), end=col("first") + col("high") + size
        ),
    )
    result = materialise(spans, "covers", NUMERIC_PARQUET_OPTIONS)
    delete_materialised(candidates, repeat_bounds)
    return result


def _find_candidates(texts: DataFrame, size: int) -> tuple[DataFrame, int]:
    """Return the segments whose anchor occurs in multiple documents, with a per-anchor ``count``, and the row count."""
    schema = "doc long, anchor long, stretch long, first int, windows int"
    segments = map_batches(
        texts.select("doc", "text"), partial(_extract_segments, size), schema
    )
    segments, segment_metrics = materialise_with_metrics(
        segments, "stretches", NUMERIC_PARQUET_OPTIONS, total=count("*")
    )
    anchor_counts = segments.groupBy("anchor").agg(
        *alias_columns(count=count("*"), several=F.min("doc") < F.max("doc"))
    )
    shared_anchors = materialise(
        anchor_counts.filter("several").drop("several"),
        "anchors",
        NUMERIC_PARQUET_OPTIONS,
    )
    candidates = salted_join_by_counts(
        segments, shared_anchors, ["anchor"], segment_metrics["total"]
    )
    result, candidate_metrics = materialise_with_metrics(
        candidates, "candidates", NUMERIC_PARQUET_OPTIONS, total=count("*")
    )
    delete_materialised(segments, shared_anchors)
    return result, candidate_metrics["total"]


def _extract_segments(size: int, batches: Batches) -> Iterator[dict]:
    """Yield each segment's anchor hash, content hash, ``first`` word offset and number of ``windows``."""
    ngram_size = (size + 2) // 3
    for chunk in split_batches(batches):
        token_hashes, doc_offsets = tokenize_whitespace(encode_texts(chunk["text"]))
        rolling_hash = RollingHash(token_hashes)
        window_starts = np.flatnonzero(
            np.arange(len(token_hashes)) + size
            <= np.repeat(doc_offsets[1:], np.diff(doc_offsets))
        )
        window_anchors = sliding_argmin(
            rolling_hash.runs(ngram_size), size - ngram_size + 1
        )[window_starts]
        boundaries = np.flatnonzero(np.diff(window_anchors, prepend=-1))
        segment_starts = window_starts[boundaries]
        anchor_starts = window_anchors[boundaries]
        window_counts = np.diff(boundaries, append=len(window_starts))
        doc_indices = np.searchsorted(doc_offsets, segment_starts, side="right") - 1
        yield {
            "doc": chunk["doc"].to_numpy()[doc_indices],
            "anchor": rolling_hash.between(
                anchor_starts, anchor_starts + ngram_size
            ).view(np.int64),
            "stretch": rolling_hash.between(
                segment_starts, segment_starts + window_counts - 1 + size
            ).view(np.int64),
            "first": segment_starts - doc_offsets[doc_indices],
            "windows": window_counts,
        }


def _hash_passage_windows(size: int, batches: Batches) -> Iterator[dict]:
    """Explode ``stretches`` to one row per segment, with window hashes in ``contents`` and the doc id in ``owner``."""
    for chunk in split_batches(batches):
        token_hashes, doc_offsets = tokenize_whitespace(encode_texts(chunk["text"]))
        segments = chunk["stretches"].flatten()
        window_counts = segments.field("windows").to_numpy()
        segment_indices, window_offsets = enumerate_windows(window_counts)
        doc_indices = np.repeat(
            np.arange(chunk.num_rows), chunk["stretches"].value_lengths().to_numpy()
        )
        window_starts = (doc_offsets[doc_indices] + segments.field("first").to_numpy())[
            segment_indices
        ] + window_offsets
        window_hashes = (
            RollingHash(token_hashes)
            .between(window_starts, window_starts + size)
            .view(np.int64)
        )
        yield {
            **{name: segments.field(name) for name in _PASSTHROUGH_COLUMNS},
            "owner": chunk["doc"].to_numpy()[doc_indices],
            "windows": window_counts,
            "contents": pa.ListArray.from_arrays(
                np.append(0, np.cumsum(window_counts)), window_hashes
            ),
        }
