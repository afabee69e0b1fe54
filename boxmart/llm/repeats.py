"""Exact substring deduplication using prefix doubling over a sparse suffix array.

Ranking a suffix at every byte would shuffle the corpus hundreds of times over. Instead, each ``min_bytes`` window is
represented by a content-defined anchor (a minimizer) near its start, so identical windows have anchors at the same
offset. Starting at each anchor, the text is split into phrases by content-defined chunking. The phrases contained in
all of an anchor's windows form its core.

1. Rank the suffixes that start at anchors by their first phrase.
2. Pair each suffix's rank with that of the suffix 1, 2, 4, ... phrases ahead, then sort and re-rank. Unique suffixes
   are pruned immediately; the rest continue until their rank identifies their entire core.
3. Combine the rank with the flanking bytes that complete each window, which makes the result byte-exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    get,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from boxmart.functions.columns import alias_columns, record, pipe_column
from boxmart.llm.hashing import RollingHash, sliding_argmin, mix64
from boxmart.llm.repeated_windows import enumerate_windows, find_repeat_bounds
from boxmart.llm.rows import (
    WORD_PATTERN,
    prefer_shuffled_hash_joins,
    salted_join,
    salted_join_by_counts,
    eager_shuffle_cleanup,
    text_digest,
    text_or_empty,
)
from boxmart.llm.shared_passages import find_shared_spans
from boxmart.llm.tasks import Batches, split_batches, map_batches, encode_texts
from boxmart.sources.scratch import (
    NUMERIC_PARQUET_OPTIONS,
    delete_materialised,
    materialise,
    materialise_with_metrics,
)

_DOUBLINGS = 3


@dataclass(frozen=True)
class _ParseSizes:
    """Chunking parameters, in bytes, derived from the window size."""

    window: int

    @property
    def reach(self) -> int:
        """Number of positions searched for the minimum hash when selecting an anchor or phrase boundary."""
        return self.window // 5

    @property
    def gram(self) -> int:
        """Length of the byte n-gram hashed at each position."""
        return min(8, self.reach)

    @property
    def core(self) -> int:
        """Number of bytes from an anchor that all of its windows are guaranteed to cover."""
        return self.window - self.reach + 1

    @property
    def least_phrase(self) -> int:
        """Minimum phrase length, chosen so that the doubling rounds cover any core."""
        return (self.core - self.reach) // (1 << _DOUBLINGS) + 1


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, min_shared_words: int | None = None
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_bytes``, ``removed`` spans (start, end) and ``kept`` bytes.

    Texts are compared as UTF-8. A byte is removed if it lies in a ``min_bytes`` substring that also occurs elsewhere,
    in the same document or another. All occurrences are removed, including overlapping ones. A span boundary may split
    a multi-byte character, so ``kept`` is binary. Phrases and window flanks are compared by 64-bit hashes.

    A copied passage can be too short to remove. Setting ``min_shared_words`` adds a ``shared`` column with the word
    spans (start, end) of passages of at least that many words that also occur in another document, ignoring
    differences in ASCII whitespace. These spans are computed on the input and do not affect what is removed.

    Null texts are treated as empty, texts under ``min_bytes`` are kept intact, and long texts are searched in full.
    Null IDs pass through. A duplicate row counts as a second occurrence of its text, so both are emptied. Other
    columns are ignored; empty input returns no rows.
    """
    if min_bytes < 10:
        raise ValueError("min_bytes must be at least 10")
    if min_shared_words is not None and min_shared_words < 1:
        raise ValueError("min_shared_words must be at least 1")
    docs = docs.select("doc_id", text_or_empty().alias("text"))
    with eager_shuffle_cleanup(docs.sparkSession), prefer_shuffled_hash_joins(
        docs.sparkSession
    ):
        runs_df = _find_repeated_runs(docs, _ParseSizes(min_bytes), min_shared_words)
    joined_df = salted_join(
        docs.withColumn("digest", text_digest()),
        runs_df,
        "digest",
        spread_by="doc_id",
        how="left",
    )
    annotated_df = joined_df.withColumns(
        {"removed": coalesce("removed", array()), "n_bytes": octet_length("text")}
    )
    starts = concat(array(lit(0)), col("removed.end"))
    ends = concat(col("removed.start"), array("n_bytes"))

    def remove_spans(text_bytes: Column) -> Column:
        parts = zip_with(
            starts,
            ends,
            lambda start, end: _slice_bytes(text_bytes, start, end).cast("string"),
        )
        return concat_ws("", parts).cast("binary")

    remaining_bytes = pipe_column(col("text").cast("binary"), remove_spans).alias(
        "kept"
    )
    shared_cols = (
        alias_columns(shared=coalesce("shared", array())) if min_shared_words else []
    )
    return annotated_df.select(
        "doc_id", "n_bytes", "removed", remaining_bytes, *shared_cols
    )


def _slice_bytes(text_bytes: Column, start: Column, end: Column) -> Column:
    return substring(text_bytes, start + 1, end - start)


def _find_repeated_runs(
    docs: DataFrame, sizes: _ParseSizes, min_words: int | None
) -> DataFrame:
    """Return ``removed`` spans, plus ``shared`` spans if ``min_words`` is set, keyed by text ``digest``.

    Texts with no spans are omitted. Exact duplicates are searched only once and, if long enough, get a single span
    covering the entire text.
    """

    def full_span_if_duplicate(length: Column, min_length: int) -> Column:
        return when(
            (col("count") > 1) & (length >= min_length),
            array(record(start=lit(0), end=length)),
        )

    n_bytes = octet_length("text")
    span_cols = {"removed": full_span_if_duplicate(n_bytes, sizes.window)}
    min_text_bytes = sizes.window
    if min_words:
        span_cols["shared"] = full_span_if_duplicate(
            regexp_count("text", lit(WORD_PATTERN)), min_words
        )
        min_text_bytes = min(min_text_bytes, 2 * min_words - 1)
    distinct_df = docs.filter(n_bytes >= min_text_bytes).groupBy("text").count()
    indexed_df = distinct_df.select(
        "text",
        *alias_columns(
            doc=monotonically_increasing_id(), digest=text_digest(), **span_cols
        ),
    )
    texts_df = materialise(indexed_df, "texts")
    metadata_df = materialise(texts_df.drop("text"), "names")

    shared_spans = (
        {"shared": find_shared_spans(texts_df, min_words)} if min_words else {}
    )
    cores_df = _find_repeated_cores(texts_df.filter(n_bytes >= sizes.window), sizes)
    flanks_df = materialise(_with_flanks(cores_df, texts_df, sizes), "flanks")
    delete_materialised(texts_df, cores_df)
    runs_df = metadata_df
    for col_name, spans_df in {
        "removed": _compute_covered_spans(
            flanks_df, _find_unique_flank_bounds(flanks_df), sizes
        ),
        **shared_spans,
    }.items():
        runs_df = (
            runs_df.join(_merge_spans(spans_df), "doc", "left")
            .withColumn(col_name, coalesce(col_name, "runs"))
            .drop("runs")
        )
    result = materialise(
        runs_df.filter(isnotnull(coalesce(*span_cols))).drop("doc"), "runs"
    )
    delete_materialised(metadata_df, flanks_df, *shared_spans.values())
    return result


def _find_repeated_cores(texts_df: DataFrame, sizes: _ParseSizes) -> DataFrame:
    """Return the anchors whose core may be duplicated at another anchor, with a ``rank`` shared by identical cores.

    ``at`` is the anchor's byte offset in ``doc`` and ``windows`` is the number of windows it represents. The first
    window starts ``lead`` bytes before the anchor, and the core is ``length`` bytes long.
    """
    offset_cols = [f"offset_{level}" for level in range(_DOUBLINGS)]
    schema = f"doc long, phrase long, at int, lead int, windows int, length int, {' int, '.join(offset_cols)} int"
    suffixes_df = _ranked(
        map_batches(
            texts_df.select("doc", "text"), partial(_extract_anchors, sizes), schema
        ),
        ["phrase"],
    )
    for offset_col in offset_cols:
        lookahead_df = suffixes_df.select(
            "doc", *alias_columns(later_at=col("at"), later_rank=col("rank"))
        )
        finished_df = suffixes_df.filter(col(offset_col) == 0).drop(offset_col)
        active_df = suffixes_df.filter(col(offset_col) > 0)
        # If the lookahead suffix was pruned as unique, this suffix is unique too and the inner join drops it.
        pairs_df = active_df.withColumn("later_at", col("at") + col(offset_col)).join(
            lookahead_df, ["doc", "later_at"]
        )
        previous_df = suffixes_df
        suffixes_df = _ranked(
            pairs_df.drop("later_at"), ["rank", "later_rank", offset_col], finished_df
        )
        delete_materialised(previous_df)
    return suffixes_df


def _ranked(
    suffixes_df: DataFrame, keys: list[str], finished_df: DataFrame | None = None
) -> DataFrame:
    """Keep the suffixes with duplicate keys and replace the key columns with a ``rank`` assigned in key order.

    New ranks are even. Suffixes in ``finished_df``, whose rank already identifies their entire core, are appended
    with odd ranks.
    """
    suffixes_df, metrics = materialise_with_metrics(
        suffixes_df, "suffixes", NUMERIC_PARQUET_OPTIONS, total=count("*")
    )
    # Materialise first: a global sort reads its input twice and would recompute the counts.
    duplicate_keys_df = materialise(
        suffixes_df.groupBy(*keys).count().filter("count > 1"),
        "repeated",
        NUMERIC_PARQUET_OPTIONS,
    )
    sorted_keys_df = duplicate_keys_df.orderBy(*keys)
    ranks_df = materialise(
        sorted_keys_df.withColumn("new_rank", monotonically_increasing_id() * 2),
        "ranks",
        NUMERIC_PARQUET_OPTIONS,
    )
    ranked_df = salted_join_by_counts(
        suffixes_df, ranks_df, keys, metrics["total"]
    ).drop("count", *keys)
    ranked_df = ranked_df.withColumnRenamed("new_rank", "rank")
    if finished_df is not None:
        ranked_df = ranked_df.unionByName(
            finished_df.withColumn("rank", col("rank") * 2 + 1)
        )
    result = materialise(ranked_df, "ranked", NUMERIC_PARQUET_OPTIONS)
    delete_materialised(suffixes_df, duplicate_keys_df, ranks_df)
    return result


def _with_flanks(
    cores_df: DataFrame, texts_df: DataFrame, sizes: _ParseSizes
) -> DataFrame:
    """Return each anchor's ``first`` window offset and ``flanks``, the window bytes before and after the core."""

    def extract_flanks(text_bytes: Column, anchor: Column) -> Column:
        window_start = anchor["at"] - anchor["lead"]
        left_flank = _slice_bytes(text_bytes, window_start, anchor["at"])
        right_flank = _slice_bytes(
            text_bytes,
            anchor["at"] + anchor["length"],
            window_start + anchor["windows"] - 1 + sizes.window,
        )
        anchor_fields = {name: anchor[name] for name in ("rank", "lead", "windows")}
        return record(
            first=window_start, flanks=concat(left_flank, right_flank), **anchor_fields
        )

    anchors = sort_array(
        collect_list(struct("at", "lead", "windows", "length", "rank"))
    )
    joined_df = texts_df.join(
        cores_df.filter("windows > 0").groupBy("doc").agg(anchors.alias("anchors")),
        "doc",
    )
    flank_structs = pipe_column(
        col("text").cast("binary"),
        lambda text_bytes: transform(
            "anchors", lambda anchor: extract_flanks(text_bytes, anchor)
        ),
    )
    return joined_df.select("doc", inline(flank_structs))


def _find_unique_flank_bounds(flanks_df: DataFrame) -> DataFrame:
    """Return duplicate window bounds (``low``, ``high``) for anchors with unique flanks, e.g. at a repeat's edges.

    Only ranks that contain such an anchor are compared window by window. A group's minimum ``doc`` and ``first``
    identify a real location only if the group has a single row, so they are used only in that case.
    """
    location_aggs = [F.min(name).alias(name) for name in ("doc", "first")]
    distinct_df = flanks_df.groupBy("rank", "lead", "windows", "flanks").agg(
        count("*").alias("copies"), *location_aggs
    )
    indexed_df = distinct_df.withColumn("owner", monotonically_increasing_id() * 2)
    contexts_df, metrics = materialise_with_metrics(
        indexed_df, "contexts", total=F.sum("copies")
    )
    rank_stats_df = contexts_df.groupBy("rank").agg(
        *alias_columns(count=F.sum("copies"), fewest=F.min("copies"))
    )
    unresolved_df = materialise(
        rank_stats_df.filter("fewest = 1").drop("fewest"),
        "undecided",
        NUMERIC_PARQUET_OPTIONS,
    )
    segments_df = salted_join_by_counts(
        contexts_df, unresolved_df, ["rank"], metrics["total"] or 0
    ).withColumnRenamed("rank", "anchor")
    with_owners_df = segments_df.withColumn(
        "last_owner", col("owner") + (col("copies") > 1).cast("long")
    )
    bounds_df = find_repeat_bounds(
        with_owners_df, ["doc", "first", "copies"], _hash_anchor_windows
    )
    delete_materialised(contexts_df, unresolved_df)
    return bounds_df.filter("copies = 1")


def _hash_anchor_windows(batch: pa.RecordBatch) -> np.ndarray:
    """Hash each window in a batch of anchors from its core's rank, the core's offset and the flanking bytes."""
    flanks = batch["flanks"].to_pylist()
    window_counts = batch["windows"].to_numpy()
    flank_offsets = np.cumsum([0, *map(len, flanks)])
    anchor_ids, window_offsets = enumerate_windows(window_counts)
    # Pad with one byte so that trailing empty flanks have a valid start offset.
    hasher = RollingHash(
        np.frombuffer(b"".join([*flanks, b" "]), np.uint8) + np.uint16(1)
    )
    flank_hashes = hasher.between(
        flank_offsets[anchor_ids] + window_offsets,
        (flank_offsets[1:] - window_counts + 1)[anchor_ids] + window_offsets,
    )
    core_offsets = (batch["lead"].to_numpy()[anchor_ids] - window_offsets).astype(
        np.uint64
    )
    return (
        mix64(mix64(batch["anchor"].to_numpy())[anchor_ids] + core_offsets)
        + flank_hashes
    )


def _compute_covered_spans(
    flanks_df: DataFrame, bounds_df: DataFrame, sizes: _ParseSizes
) -> DataFrame:
    """Return the byte span (``doc``, ``start``, ``end``) covered by each anchor's duplicate windows."""
    low = coalesce("low", lit(0))
    high = coalesce("high", col("windows") - 1)
    span_cols = alias_columns(
        start=col("first") + low, end=col("first") + high + sizes.window
    )
    return (
        flanks_df.join(bounds_df, ["doc", "first"], "left")
        .filter(low <= high)
        .select("doc", *span_cols)
    )


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into maximal ``runs`` for each ``doc``."""
    spans_df = spans_df.groupBy("doc").agg(
        *(sort_array(collect_list(name)).alias(name) for name in ("start", "end"))
    )

    def has_gap(end: Column, next_start: Column) -> Column:
        return coalesce(end < next_start, lit(True))

    starts = F.filter(
        "start", lambda start, index: has_gap(get("end", index - 1), start)
    )
    ends = F.filter("end", lambda end, index: has_gap(end, get("start", index + 1)))
    runs = zip_with(starts, ends, lambda start, end: record(start=start, end=end))
    return spans_df.select("doc", runs.alias("runs"))


def _extract_anchors(sizes: _ParseSizes, batches: Batches) -> Iterator[dict]:
    """Yield each anchor with its first phrase's hash and the byte offset to its lookahead suffix per doubling round.

    Anchors near the end of a text have no windows and serve only as lookahead suffixes.
    """
    for batch in split_batches(batches):
        texts = encode_texts(batch["text"])
        text_offsets = np.cumsum([0, *map(len, texts)])
        hasher = RollingHash(np.frombuffer(b"".join(texts), np.uint8) + np.uint16(1))
        minimizers = sliding_argmin(hasher.runs(sizes.gram), sizes.reach)

        first_windows = np.flatnonzero(np.diff(minimizers, prepend=-1))
        anchors, anchor_ids = minimizers[first_windows], np.arange(len(first_windows))
        text_indices = np.searchsorted(text_offsets, anchors, side="right") - 1
        text_starts = text_offsets[text_indices]
        text_ends = text_offsets[text_indices + 1]
        window_stops = np.minimum(
            np.append(first_windows[1:], len(minimizers)), text_ends - sizes.window + 1
        )
        first_windows = np.maximum(first_windows, text_starts)

        # A phrase boundary is valid only if all the bytes used to select it lie within the core.
        max_search_start = np.minimum(anchors + sizes.core, text_ends) - (
            sizes.reach + sizes.gram - 1
        )
        boundaries, phrase_counts = [anchors], np.zeros_like(anchors)
        for _ in range(1 << _DOUBLINGS):
            search_start = boundaries[-1] + sizes.least_phrase
            boundaries.append(
                np.where(
                    search_start <= max_search_start,
                    minimizers.take(search_start, mode="clip"),
                    boundaries[-1],
                )
            )
            phrase_counts += search_start <= max_search_start
        boundaries = np.stack(boundaries)
        # A core's final doubling step overlaps the already ranked prefix so that it ends exactly where the core does.
        steps = [
            np.clip(phrase_counts - (1 << level), 0, 1 << level)
            for level in range(_DOUBLINGS)
        ]
        columns = {
            "doc": batch["doc"].to_numpy()[text_indices],
            "phrase": hasher.between(anchors, boundaries[1]).view(np.int64),
            "at": anchors - text_starts,
            "lead": anchors - first_windows,
            "windows": np.maximum(window_stops - first_windows, 0),
            "length": boundaries[-1] - anchors,
            **{
                f"offset_{level}": boundaries[step, anchor_ids] - anchors
                for level, step in enumerate(steps)
            },
        }
        yield {name: column[phrase_counts > 0] for name, column in columns.items()}
