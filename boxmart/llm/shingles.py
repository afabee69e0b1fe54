"""TF-IDF weighting and consistent weighted sampling of word shingles."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from boxmart.llm.hashing import (
    BitmapFilteredIndex,
    mix64,
    hash_windows,
    tokenize_whitespace,
)
from boxmart.llm.tasks import Batches, split_batches, map_batches, encode_texts

# Weight of a shingle that occurs in every document, relative to a rare shingle.
_MIN_WEIGHT = 0.5

_COUNT_CHUNK_BYTES = 16 << 20
_VARIATE_BITS = 13
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class ShingleWeights:
    """Inverse document frequencies of the common shingles, normalised so that all other shingles have weight 1."""

    words: int
    common: BitmapFilteredIndex
    rarity: np.ndarray

    def vectors(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct shingles and their TF-IDF weights.

        Term frequency is sublinear, 1 + ln(count), so that one heavily repeated line does not make two texts similar.
        """
        for shingles, counts in _shingle_counts(texts, self.words):
            weights = 1 + np.log(counts)
            matched, idf_indices = self.common.find(shingles)
            weights[matched] *= self.rarity[idf_indices]
            yield shingles, weights


def fit_shingle_weights(
    docs: DataFrame, words: int, rare_share: float
) -> ShingleWeights:
    """Fit smoothed IDF weights over all N documents, based on ln(N / max(document frequency, floor)).

    The floor is max(2, ``rare_share`` * N), and smoothing adds ln(N / floor) to every IDF. Without them, the few
    shingles that differ between two near-duplicates would outweigh the shared ones, increasingly so in larger
    clusters. With them, texts with a TF-only similarity of 0.89 stay above 0.8 in a cluster of any size.

    Only shingles above the floor need exact counts, so two scans with minimal shuffling suffice: one finds the
    candidates that may exceed the floor, and the other counts them. Each candidate's document frequency is over half
    the floor, so the broadcast is bounded by the shingle count of 2 / ``rare_share`` average documents, for any N.
    """
    texts = docs.select("text")
    num_docs = docs.count()
    frequency_floor = max(2.0, rare_share * num_docs)
    tolerance = rare_share / 2

    def aggregate_counts(count_func) -> DataFrame:
        return (
            map_batches(texts, count_func, "shingle long, n long")
            .groupBy("shingle")
            .agg(F.sum("n").alias("n"))
        )

    candidates = aggregate_counts(
        partial(_count_frequent_shingles, words, tolerance)
    ).filter(col("n") > frequency_floor - tolerance * num_docs)
    candidate_index = BitmapFilteredIndex(
        np.sort(candidates.toArrow()["shingle"].to_numpy().view(np.uint64))
    )
    exact_counts = aggregate_counts(
        partial(
            _count_candidate_shingles,
            words,
            docs.sparkSession.sparkContext.broadcast(candidate_index),
        )
    )
    common = exact_counts.filter(col("n") > frequency_floor).toArrow()

    shingles = common["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    unsmoothed_idf = np.log(num_docs / common["n"].to_numpy()) / np.log(
        max(num_docs / frequency_floor, 1)
    )
    idf = _MIN_WEIGHT + (1 - _MIN_WEIGHT) * unsmoothed_idf
    return ShingleWeights(words, BitmapFilteredIndex(shingles[order]), idf[order])


def weighted_samples(
    shingles: np.ndarray, weights: np.ndarray, num_samples: int, seed: int
) -> np.ndarray:
    """Sample a non-empty vector using improved consistent weighted sampling (Ioffe, 2010).

    With r and c drawn from Gamma(2, 1) and beta uniform, a shingle of weight w has level t = floor(ln w / r + beta).
    The sample is the (shingle, level) pair that minimises a = c * exp(-r * (t - beta + 1)). The probability that two
    vectors produce the same sample equals their weighted Jaccard similarity.

    r * beta and r * (1 - beta) are independent exponentials, so u = exp(-r * (1 - beta)) is uniform. u is derived by
    hashing the shingle, while c and r * beta are looked up by its hash. In the common case w = 1, t = 0 and a = c * u.
    """
    multipliers, c_table, r_beta_table = _generate_variates(num_samples, seed)
    seeds = shingles.astype(np.uint32) | 1
    table_rows = (shingles >> 64 - _VARIATE_BITS).view(np.int64)
    log_weights = np.log(weights).astype(np.float32)
    sample_indices = np.arange(num_samples)
    min_a = np.full(num_samples, np.inf, np.float32)
    signature = np.zeros(num_samples, np.int64)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        batch = slice(start, start + _SHINGLE_BATCH_SIZE)
        u = (seeds[batch, None] * multipliers).astype(np.float32) * np.float32(2**-32)
        a = c_table.take(table_rows[batch], axis=0) * u
        levels = np.zeros(u.shape, np.int32)
        if len(non_unit_indices := np.flatnonzero(log_weights[batch])):
            r_beta = r_beta_table[table_rows[start + non_unit_indices]]
            r = r_beta - np.log(u[non_unit_indices])
            levels[non_unit_indices] = t = np.floor(
                (log_weights[start + non_unit_indices, None] + r_beta) / r
            )
            a[non_unit_indices] *= np.exp(-r * t)
        best = a.argmin(axis=0)
        signature = np.where(
            a[best, sample_indices] < min_a,
            shingles[start + best].view(np.int64) + levels[best, sample_indices],
            signature,
        )
        min_a = np.minimum(min_a, a[best, sample_indices])
    return signature.view(np.uint64)


@cache
def _generate_variates(num_samples: int, seed: int) -> tuple[np.ndarray, ...]:
    """Generate an odd multiplier per sample and lookup tables for c and r * beta."""
    rng = np.random.default_rng(seed)
    shape = (1 << _VARIATE_BITS, num_samples)
    multipliers = rng.integers(1 << 32, size=num_samples, dtype=np.uint32) | 1
    return (
        multipliers,
        rng.standard_gamma(2, shape, np.float32),
        rng.standard_exponential(shape, np.float32),
    )


def _shingle_counts(
    texts: pa.Array, words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the shingle hashes and counts of each lowercased text. A text shorter than ``words`` is one shingle."""
    token_hashes, doc_offsets = tokenize_whitespace(encode_texts(pc.utf8_lower(texts)))
    shingle_hashes = mix64(hash_windows(token_hashes, words))
    for start, end in zip(doc_offsets.tolist(), doc_offsets[1:].tolist()):
        if end - start >= words:
            yield np.unique(shingle_hashes[start : end - words + 1], return_counts=True)
        else:
            yield np.unique(
                mix64(hash_windows(token_hashes[start:end], max(end - start, 1))),
                return_counts=True,
            )


def _distinct_shingles_per_text(batch: pa.RecordBatch, words: int) -> np.ndarray:
    return np.concatenate(
        [
            shingles
            for chunk in split_batches([batch])
            for shingles, _ in _shingle_counts(chunk["text"], words)
        ]
    )


def _count_frequent_shingles(
    words: int, tolerance: float, batches: Batches
) -> Iterator[dict]:
    """Yield per-chunk document frequencies, dropping shingles in at most a ``tolerance`` fraction of the chunk's texts.

    The summed frequencies therefore undercount by at most ``tolerance`` times the number of documents.
    """
    for chunk in split_batches(batches, _COUNT_CHUNK_BYTES):
        shingles, counts = np.unique(
            _distinct_shingles_per_text(chunk, words), return_counts=True
        )
        is_frequent = counts > tolerance * chunk.num_rows
        yield {
            "shingle": shingles[is_frequent].view(np.int64),
            "n": counts[is_frequent],
        }


def _count_candidate_shingles(
    words: int, candidates: Broadcast, batches: Batches
) -> Iterator[dict]:
    candidate_index = candidates.value
    counts = np.zeros(len(candidate_index.keys), np.int64)
    for chunk in split_batches(batches):
        np.add.at(
            counts,
            candidate_index.find(_distinct_shingles_per_text(chunk, words))[1],
            1,
        )
    yield {
        "shingle": candidate_index.keys[counts > 0].view(np.int64),
        "n": counts[counts > 0],
    }
