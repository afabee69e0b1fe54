"""Find duplicate windows in text segments, mostly without exploding to one row per window.

A segment is a run of consecutive windows that share an anchor. Identical windows have identical anchors, so segments
are partitioned by anchor and compared within a batch. Hot anchors are salted across many batches, and their windows
are compared in a second shuffle keyed by content hash.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, isnotnull, isnull, pmod, xxhash64

from boxmart.functions.columns import alias_columns
from boxmart.llm.tasks import Batches, map_batches
from boxmart.sources.scratch import (
    NUMERIC_PARQUET_OPTIONS,
    delete_materialised,
    materialise,
)

WindowContentFn = Callable[[pa.RecordBatch], np.ndarray]

_COPIES_PER_SALT = 1024


def find_repeat_bounds(
    segments_df: DataFrame, keys: list[str], contents: WindowContentFn
) -> DataFrame:
    """Return each segment's ``keys`` and its first (``low``) and last (``high``) duplicate window; low > high if none.

    Each segment has a window count (``windows``) and represents ``copies`` of its ``anchor``'s ``count`` occurrences.
    ``contents`` hashes all windows in a batch, in order. A window is a duplicate if its hash has more than one owner;
    ``owner`` and ``last_owner`` are the segment's minimum and maximum owner IDs.
    """
    salt = pmod(xxhash64(*keys), ceil(col("count") / _COPIES_PER_SALT))
    partitioned_df = segments_df.repartition("anchor", salt).sortWithinPartitions(
        "anchor"
    )
    dtypes = dict(segments_df.dtypes)
    schema = "".join(f"{key} {dtypes[key]}, " for key in keys)
    schema += "low int, high int, content long, owner long, last_owner long"
    batch_results_df = materialise(
        map_batches(
            partitioned_df, partial(_find_batch_repeats, keys, contents), schema
        ),
        "compared",
        NUMERIC_PARQUET_OPTIONS,
    )
    by_content = Window.partitionBy("content")
    cross_batch_df = batch_results_df.filter(isnotnull("content")).withColumn(
        "repeats",
        F.min("owner").over(by_content) < F.max("last_owner").over(by_content),
    )
    bounds_df = batch_results_df.filter(isnull("content")).unionByName(
        cross_batch_df.filter("repeats").drop("repeats")
    )
    result = materialise(
        bounds_df.groupBy(*keys).agg(
            *alias_columns(low=F.min("low"), high=F.max("high"))
        ),
        "ends",
        NUMERIC_PARQUET_OPTIONS,
    )
    delete_materialised(batch_results_df)
    return result


def enumerate_windows(window_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand per-segment window counts into each window's segment index and its offset within that segment."""
    segment_ids = np.repeat(np.arange(len(window_counts)), window_counts)
    return (
        segment_ids,
        np.arange(len(segment_ids))
        - (np.cumsum(window_counts) - window_counts)[segment_ids],
    )


def _find_batch_repeats(
    keys: list[str], contents: WindowContentFn, batches: Batches
) -> Iterator[dict]:
    """Yield in-batch duplicate bounds per segment, then ``content`` hashes of windows that may occur in other batches.

    Windows are deduplicated within each batch before being emitted, which avoids hot keys in the next shuffle.
    """
    for batch in batches:
        window_counts = batch["windows"].to_numpy()
        copies = batch["copies"].to_numpy()
        segment_ids, window_offsets = enumerate_windows(window_counts)
        hashes, first_indices, hash_ids = np.unique(
            contents(batch), return_index=True, return_inverse=True
        )
        window_min_owners, window_max_owners = (
            batch[name].to_numpy()[segment_ids] for name in ("owner", "last_owner")
        )
        min_owners = window_min_owners[first_indices]
        max_owners = window_max_owners[first_indices]
        np.minimum.at(min_owners, hash_ids, window_min_owners)
        np.maximum.at(max_owners, hash_ids, window_max_owners)
        is_duplicate = (min_owners < max_owners)[hash_ids]
        segment_starts = np.flatnonzero(window_offsets == 0)
        yield {
            **{key: batch[key] for key in keys},
            "low": np.minimum.reduceat(
                np.where(is_duplicate, window_offsets, window_counts[segment_ids]),
                segment_starts,
            ),
            "high": np.maximum.reduceat(
                np.where(is_duplicate, window_offsets, -1), segment_starts
            ),
            **dict.fromkeys(
                ("content", "owner", "last_owner"),
                pa.nulls(len(window_counts), pa.int64()),
            ),
        }

        _, anchor_ids = np.unique(batch["anchor"].to_numpy(), return_inverse=True)
        is_cross_batch = (
            np.bincount(anchor_ids, copies)[anchor_ids] < batch["count"].to_numpy()
        )
        emit_indices = np.flatnonzero(
            is_cross_batch[segment_ids]
            & (~is_duplicate | (first_indices[hash_ids] == np.arange(len(hash_ids))))
        )
        yield {
            **{key: batch[key].take(segment_ids[emit_indices]) for key in keys},
            **dict.fromkeys(("low", "high"), window_offsets[emit_indices]),
            "content": hashes[hash_ids[emit_indices]].view(np.int64),
            "owner": min_owners[hash_ids[emit_indices]],
            "last_owner": max_owners[hash_ids[emit_indices]],
        }
