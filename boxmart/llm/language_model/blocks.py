"""Tokenisation, sharding of words and word pairs (bigrams), and serialisation into compressed blocks.

One row per token would shuffle many times the size of the corpus. With blocks, each chunk of text emits a pair only
once, regardless of its frequency.
"""

from collections.abc import Iterator
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from boxmart.llm.hashing import mix64, tokenize_whitespace
from boxmart.llm.tasks import split_batches, encode_texts

CHUNK_BYTES = 8 << 20
MAX_SHARD_TOKENS = 1 << 22

# End-of-text marker, also the context of a text's first word. It sorts before every word, so its token id is also 0.
END_TOKEN = 0


class Grid(NamedTuple):
    """Partitioning scheme: the first ``size`` shards hold ranges of word hashes, and the next ``size`` hold pairs.

    Pair shards form a square grid, with one row per context range and one column per word range. This spreads a hot
    word's pairs across shards to limit skew, while each word is replicated to at most one row and one column.
    """

    side: int

    @classmethod
    def for_tokens(cls, num_tokens: int) -> "Grid":
        return cls(
            isqrt(max(isqrt(num_tokens) // 32, num_tokens // MAX_SHARD_TOKENS, 1))
        )

    @property
    def size(self) -> int:
        return self.side**2

    def of_words(self, words: np.ndarray) -> np.ndarray:
        return (words >> 31) * self.size >> 32

    def of_pairs(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        return (
            self.size
            + self.of_words(contexts) // self.side * self.side
            + self.of_words(words) // self.side
        )


class Tokens(NamedTuple):
    """Dictionary-encoded texts, each ending in ``END_TOKEN``: ``numbers`` indexes the sorted vocabulary ``words``."""

    words: np.ndarray
    numbers: np.ndarray

    @classmethod
    def of(cls, chunk: pa.RecordBatch) -> "Tokens":
        encoded = pa.array(tokenize_chunk(chunk)).dictionary_encode()
        words, word_indices = np.unique(
            encoded.dictionary.to_numpy(), return_inverse=True
        )
        return cls(words, word_indices[encoded.indices.to_numpy()])

    def pairs(self) -> np.ndarray:
        """Pack each token id and its context's id into one integer. ``decode_pairs`` is the inverse."""
        return np.roll(self.numbers, 1) << 32 | self.numbers


class PairCounts(NamedTuple):
    """Counts (``customers``) of distinct ``pairs``, which index the sorted hashes in ``contexts`` and ``words``."""

    contexts: np.ndarray
    words: np.ndarray
    pairs: np.ndarray
    customers: np.ndarray

    @classmethod
    def of(
        cls, contexts: np.ndarray, words: np.ndarray, counts: np.ndarray
    ) -> "PairCounts":
        (contexts, context_indices), (words, word_indices) = (
            np.unique(values, return_inverse=True) for values in (contexts, words)
        )
        pairs, pair_indices = np.unique(
            context_indices << 32 | word_indices, return_inverse=True
        )
        return cls(contexts, words, pairs, sum_by_index(pair_indices, counts))

    def hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the context hash and word hash of each pair."""
        context_indices, word_indices = decode_pairs(self.pairs)
        return self.contexts[context_indices], self.words[word_indices]


def tokenize_chunk(chunk: pa.RecordBatch) -> np.ndarray:
    """Return a positive hash for each ASCII-lowercased word, with ``END_TOKEN`` appended to each text."""
    tokenized = [
        tokenize_whitespace(text.lower() for text in encode_texts(batch["text"]))
        for batch in split_batches([chunk])
    ]
    terminated = [
        np.insert(np.maximum(hashes >> 1, 1), bounds[1:], END_TOKEN)
        for hashes, bounds in tokenized
    ]
    return np.concatenate(terminated).view(np.int64)


def decode_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split packed pairs into context indices and word indices."""
    return pairs >> 32, pairs & 0xFFFFFFFF


def hash_pairs(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Combine context and word hashes into each pair's lookup key within its shard."""
    return mix64(contexts).view(np.int64) ^ words


def sum_by_index(indices: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.bincount(indices, counts).astype(np.int64)


def group_by_shard(shard_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct shard id with the indices where it occurs, both in ascending order."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(np.diff(shard_ids[order], prepend=-1))
    return zip(shard_ids[order[starts]].tolist(), np.split(order, starts[1:]))


def pack(values: np.ndarray) -> bytes:
    """Serialise integers as compressed byte planes, prefixed with a one-byte mask of the planes in use."""
    values = np.ascontiguousarray(values, "<i8").ravel()
    used_bits = int(np.bitwise_or.reduce(values)) | 1
    raw_bytes = values.view(np.uint8)
    used_positions = [
        position for position in range(8) if used_bits >> 8 * position & 0xFF
    ]
    payload = np.concatenate([raw_bytes[position::8] for position in used_positions])
    return bytes(
        [sum(1 << position for position in used_positions)]
    ) + zstandard.compress(payload, 1)


def unpack(block: bytes) -> np.ndarray:
    used_positions = [position for position in range(8) if block[0] >> position & 1]
    planes = np.frombuffer(zstandard.decompress(block[1:]), np.uint8).reshape(
        len(used_positions), -1
    )
    raw_bytes = np.zeros(8 * planes.shape[1], np.uint8)
    for position, plane in zip(used_positions, planes):
        raw_bytes[position::8] = plane
    return raw_bytes.view("<i8")


def pack_fields(record: Tokens | PairCounts) -> dict[str, bytes]:
    return {name: pack(values) for name, values in record._asdict().items()}


def unpack_fields(
    record_type: type[Tokens | PairCounts], row: dict
) -> Tokens | PairCounts:
    return record_type(*(unpack(row[name]) for name in record_type._fields))
