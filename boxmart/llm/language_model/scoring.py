"""Score documents in chunks by looking up counts in the model's shards and summing token log probabilities."""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
)

from boxmart.llm.hashing import search_sorted_keys
from boxmart.llm.language_model.blocks import (
    CHUNK_BYTES,
    END_TOKEN,
    MAX_SHARD_TOKENS,
    Grid,
    Tokens,
    group_by_shard,
    pack,
    hash_pairs,
    decode_pairs,
    unpack,
    unpack_fields,
)
from boxmart.llm.language_model.seating import ParentDistribution, Prior
from boxmart.llm.language_model.training import LanguageModel
from boxmart.llm.rows import eager_shuffle_cleanup, text_or_empty
from boxmart.llm.tasks import (
    Batches,
    split_batches,
    map_batches,
    map_cogroups,
    map_rows,
)
from boxmart.operators.joins import union_by_name
from boxmart.sources.scratch import materialise, materialise_with_metrics

# Additive smoothing constant for the unigram baseline.
_SMOOTHING = 0.1
# Grid rows are queried in several passes so that only a fraction of the lookup requests is on disk at a time.
_NUM_PASSES = 3


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each document.

    ``n_tokens`` counts the words plus one end token, and ``n_known`` counts the tokens seen in training. ``score`` is
    the log10 probability of the text, with each token's probability averaged over the Gibbs samples. All
    out-of-vocabulary words share one outcome. ``base_score`` is the equivalent under a smoothed unigram baseline.

    Null and empty texts are scored as a single end token, and long texts are not truncated. Null ids and duplicate
    rows are preserved. A model trained on an empty corpus still gives finite scores. Other columns are ignored, and
    empty input gives an empty result.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    encoded = map_batches(
        docs.select("doc_id", text_or_empty().alias("text")),
        _encode_chunks,
        f"doc_ids array<{id_type}>, size long, words binary, numbers binary",
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        with_chunk_ids = encoded.withColumn("chunk", monotonically_increasing_id())
        chunks, metrics = materialise_with_metrics(
            with_chunk_ids, "tokens", tokens=F.sum("size")
        )
        num_tokens = metrics["tokens"] or 0
        grid_side = model.grid.side
        passes = [
            range(start, grid_side, _NUM_PASSES)
            for start in range(min(grid_side, _NUM_PASSES))
        ]
        responses = union_by_name(
            [
                materialise(_lookup_counts(chunks, num_tokens, model, rows), "answers")
                for rows in passes
            ]
        )
    schema = f"doc_id {id_type}, n_tokens long, n_known long, base_score double, score double"
    smoothed_total = model.tokens + _SMOOTHING * (model.distinct + 1)
    score_fn = partial(
        _score_chunk, model.grid, model.prior, model.parents, smoothed_total
    )
    scores = map_cogroups(chunks, responses, ["chunk"], score_fn, schema)
    return scores.withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))


def _lookup_counts(
    chunks: DataFrame, num_tokens: int, model: LanguageModel, rows: range
) -> DataFrame:
    """Look up each chunk's counts for the words in the given grid rows and the pairs with those words as context.

    When the input is much larger than the training corpus, shards are replicated to spread the lookup requests.
    """
    shards = model.counts.filter(
        floor(col("shard") % model.grid.size / model.grid.side).isin(*rows)
    )
    num_replicas = max(1, num_tokens // (model.grid.size * MAX_SHARD_TOKENS))
    requests = map_rows(
        chunks,
        partial(_build_lookup_requests, model.grid, rows),
        "chunk long, shard long, keys binary",
    )
    return map_cogroups(
        shards.withColumn("copy", explode(sequence(lit(0), lit(num_replicas - 1)))),
        requests.withColumn("copy", pmod(F.hash("chunk"), lit(num_replicas))),
        ["shard", "copy"],
        _serve_lookup_requests,
        "chunk long, shard long, values binary",
    )


def _encode_chunks(batches: Batches) -> Iterator[dict]:
    for chunk in split_batches(batches, CHUNK_BYTES):
        words, token_ids = Tokens.of(chunk)
        yield {
            "doc_ids": [chunk["doc_id"].to_pylist()],
            "size": [len(token_ids)],
            "words": [pack(words)],
            "numbers": [pack(token_ids)],
        }


def _build_lookup_requests(
    grid: Grid, rows: range, chunks: Iterator[dict]
) -> Iterator[dict]:
    for chunk in chunks:
        tokens = unpack_fields(Tokens, chunk)
        in_pass = np.isin(grid.of_words(tokens.words) // grid.side, rows)
        pairs, _ = np.unique(
            tokens.pairs()[np.roll(in_pass[tokens.numbers], 1)], return_counts=True
        )
        words = tokens.words[in_pass]
        hashes = [tokens.words[indices] for indices in decode_pairs(pairs)]
        for keys, shard_ids in (words, grid.of_words(words)), (
            hash_pairs(*hashes),
            grid.of_pairs(*hashes),
        ):
            for shard, key_indices in group_by_shard(shard_ids):
                yield {
                    "chunk": chunk["chunk"],
                    "shard": shard,
                    "keys": pack(keys[key_indices]),
                }


def _serve_lookup_requests(held: list[dict], requests: list[dict]) -> dict:
    """Return the values for the requested keys, with 0 for missing keys. An empty shard returns no responses."""
    responses = {"chunk": [], "shard": [], "values": []}
    for block in held:
        keys = unpack(block["keys"])
        shard_values = unpack(block["values"]).reshape(-1, len(keys))
        for request in requests:
            found, indices = search_sorted_keys(keys, unpack(request["keys"]))
            values = np.zeros((len(shard_values), len(found)), np.int64)
            values[:, found] = shard_values[:, indices]
            for column, value in zip(
                responses.values(), (request["chunk"], block["shard"], pack(values))
            ):
                column.append(value)
    return responses


def _merge_lookup_responses(
    answers: list[dict], shard_ids: np.ndarray, rows: int
) -> np.ndarray:
    """Merge per-shard responses into a matrix with one column per key, given each key's shard id."""
    blocks = {response["shard"]: response["values"] for response in answers}
    values = np.zeros((rows, len(shard_ids)), np.int64)
    for shard, key_indices in group_by_shard(shard_ids):
        if shard in blocks:
            values[:, key_indices] = unpack(blocks[shard]).reshape(rows, -1)
    return values


def _score_chunk(
    grid: Grid,
    prior: Prior,
    parents: tuple[ParentDistribution, ...],
    smoothed_total: float,
    held: list[dict],
    answers: list[dict],
) -> dict:
    tokens = unpack_fields(Tokens, held[0])
    pairs, pair_indices = np.unique(tokens.pairs(), return_inverse=True)
    context_indices, word_indices = decode_pairs(pairs)
    pair_counts, table_counts = _merge_lookup_responses(
        answers,
        grid.of_pairs(tokens.words[context_indices], tokens.words[word_indices]),
        2,
    )
    word_stats = _merge_lookup_responses(
        answers, grid.of_words(tokens.words), 1 + 3 * len(parents)
    )
    word_counts = word_stats[0]
    sample_stats = np.split(word_stats[1:], len(parents))

    backoff_mass = sum(
        prior.opening_weight(context_tables)[context_indices]
        * parent.probabilities(root_customers - prior.discount * root_tables)[
            word_indices
        ]
        for parent, (context_tables, root_customers, root_tables) in zip(
            parents, sample_stats
        )
    )
    weights = pair_counts + (backoff_mass - prior.discount * table_counts) / len(
        parents
    )
    pair_probs = weights / (prior.strength + word_counts[context_indices])
    baseline_probs = (word_counts + _SMOOTHING) / smoothed_total

    doc_starts = np.flatnonzero(np.roll(tokens.numbers, 1) == END_TOKEN)
    return {
        "doc_id": held[0]["doc_ids"],
        "n_tokens": np.diff(doc_starts, append=len(tokens.numbers)),
        "n_known": np.add.reduceat(np.sign(word_counts)[tokens.numbers], doc_starts),
        "base_score": np.add.reduceat(
            np.log10(baseline_probs)[tokens.numbers], doc_starts
        ),
        "score": np.add.reduceat(np.log10(pair_probs)[pair_indices], doc_starts),
    }
