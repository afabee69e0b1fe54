"""Train the language model by counting word pairs and Gibbs sampling their table counts.

All per-word and per-pair state stays in sharded DataFrames; only a few global aggregates reach the driver. In each
sweep, word shards send their auxiliary variables (``pulls``) and parent probabilities to pair shards, which sample
table counts and return the totals per word. Messages are routed along links, each identifying a pair shard and one
side of its pairs (context or word). Both ends of a link know its words in order, so only the values are shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from boxmart.llm.language_model.blocks import (
    CHUNK_BYTES,
    Grid,
    PairCounts,
    Tokens,
    group_by_shard,
    pack,
    pack_fields,
    hash_pairs,
    decode_pairs,
    sum_by_index,
    unpack,
    unpack_fields,
)
from boxmart.llm.language_model.seating import ParentDistribution, Prior
from boxmart.llm.rows import eager_shuffle_cleanup, text_or_empty
from boxmart.llm.tasks import (
    Batches,
    split_batches,
    map_batches,
    map_cogroups,
    map_rows,
)
from boxmart.operators.joins import union_by_name
from boxmart.sources.scratch import (
    delete_materialised,
    materialise,
    materialise_with_metrics,
)

_CONTEXT, _WORD = 0, 1
_PAIRS_SCHEMA = (
    "shard long, contexts binary, words binary, pairs binary, customers binary"
)
_WORDS_SCHEMA = (
    "shard long, keys binary, values binary, links array<struct<shard: long, side: long, places: binary>>, "
    "pulls binary, weights binary, served long, root_tables long, weight double"
)
_MESSAGES_SCHEMA = "shard long, sender long, side long, values binary"


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, with its total (``tokens``) and ``distinct`` token counts and one parent per retained sample.

    ``counts`` has one row per shard, holding sorted ``keys`` and a ``values`` matrix with one column per key. A pair
    stores its customer count, followed by its table count summed over the samples. A word stores its frequency,
    followed by three values per sample: its table count as a context, and its customer and table counts in the parent.
    """

    prior: Prior
    tokens: int
    distinct: int
    parents: tuple[ParentDistribution, ...]
    counts: DataFrame
    grid: Grid


@dataclass(frozen=True)
class _Sweep:
    """Settings for one Gibbs sweep. The RNG is seeded per sweep and shard, so task retries are idempotent."""

    prior: Prior
    seed: int
    number: int
    kept: bool = False

    def random(self, shard: int) -> np.random.Generator:
        return np.random.default_rng([self.seed, self.number, shard + 1])


def train_language_model(
    docs: DataFrame,
    prior: Prior = Prior(),
    burn_in: int = 6,
    samples: int = 4,
    seed: int = 0,
) -> LanguageModel:
    """Train on the full ``text`` of every row. Nulls are treated as empty, and rows are not deduplicated.

    Rare contexts and pairs are not pruned. The first ``burn_in`` Gibbs sweeps are discarded and the next ``samples``
    are retained. The result does not depend on the input partitioning.
    """
    with eager_shuffle_cleanup(docs.sparkSession):
        pairs, grid, num_tokens = _build_pair_table(docs)
        word_counts = map_rows(
            pairs, partial(_emit_word_counts, grid), f"{_MESSAGES_SCHEMA}, keys binary"
        )
        words, metrics = _build_word_table(
            map_rows(
                _partition_by_shard(word_counts),
                partial(_build_word_shards, _Sweep(prior, seed, 0)),
                _WORDS_SCHEMA,
            )
        )
        # Each word starts with one parent table. Even an empty corpus has the end and out-of-vocabulary tokens.
        num_distinct = metrics["root_tables"]
        rng = np.random.default_rng(seed)
        vocab_size = max(num_distinct, 1) + 1
        parent, parents, retained_samples = (
            prior.parent(num_tokens, num_distinct, vocab_size),
            [],
            [],
        )
        for iteration in range(1, burn_in + samples + 1):
            sweep, previous_words = (
                _Sweep(prior, seed, iteration, kept=iteration > burn_in),
                words,
            )
            sampled_counts = _sample_table_counts(pairs, words, parent, sweep)
            resample_fn = partial(
                _resample_word_shard,
                sweep,
                prior.draw_pulls(metrics["root_tables"], rng) / vocab_size,
            )
            word_totals = sampled_counts.filter(col("shard") < grid.size)
            words, metrics = _build_word_table(
                map_cogroups(
                    words.drop("pulls", "weights"),
                    word_totals,
                    ["shard"],
                    resample_fn,
                    _WORDS_SCHEMA,
                )
            )
            delete_materialised(previous_words)
            parent = ParentDistribution(
                float(metrics["weight"]),
                rng.gamma(prior.opening_weight(metrics["root_tables"])),
                vocab_size,
            )
            if sweep.kept:
                retained_samples.append(sampled_counts)
                parents.append(
                    prior.parent(metrics["served"], metrics["root_tables"], vocab_size)
                )
        table_counts = union_by_name(retained_samples).filter(col("shard") >= grid.size)
        pair_stats = map_cogroups(
            pairs,
            table_counts,
            ["shard"],
            _attach_table_counts,
            "shard long, keys binary, values binary",
        )
        counts = materialise(
            pair_stats.union(words.select(*pair_stats.columns)), "seated"
        )
    delete_materialised(pairs, words, *retained_samples)
    return LanguageModel(prior, num_tokens, num_distinct, tuple(parents), counts, grid)


def _build_pair_table(docs: DataFrame) -> tuple[DataFrame, Grid, int]:
    """Return the materialised pair counts, the grid used to shard them, and the total token count."""
    encoded = map_batches(
        docs.select(text_or_empty().alias("text")),
        _encode_chunks,
        "size long, words binary, numbers binary",
    )
    chunks, metrics = materialise_with_metrics(encoded, "tokens", tokens=F.sum("size"))
    grid = Grid.for_tokens(num_tokens := metrics["tokens"] or 0)
    blocks = map_rows(chunks, partial(_count_pairs, grid), _PAIRS_SCHEMA)
    pairs = materialise(
        map_rows(_partition_by_shard(blocks), _merge_pair_counts, _PAIRS_SCHEMA),
        "pairs",
    )
    delete_materialised(chunks)
    return pairs, grid, num_tokens


def _build_word_table(shards: DataFrame) -> tuple[DataFrame, dict]:
    """Materialise the word shards and collect parent totals. Decimal sums, unlike doubles, are order-independent."""
    total_weight = F.sum(col("weight").cast("decimal(38, 18)"))
    words, metrics = materialise_with_metrics(
        shards,
        "words",
        served=F.sum("served"),
        root_tables=F.sum("root_tables"),
        weight=total_weight,
    )
    return words, {name: total or 0 for name, total in metrics.items()}


def _sample_table_counts(
    pairs: DataFrame, words: DataFrame, parent: ParentDistribution, sweep: _Sweep
) -> DataFrame:
    messages = map_rows(
        words.select("shard", "links", "pulls", "weights"),
        partial(_send_odds, parent),
        _MESSAGES_SCHEMA,
    )
    sampled_counts = map_cogroups(
        pairs.drop("contexts", "words"),
        messages,
        ["shard"],
        partial(_resample_pair_shard, sweep),
        _MESSAGES_SCHEMA,
    )
    return materialise(sampled_counts, "tables") if sweep.kept else sampled_counts


def _partition_by_shard(blocks: DataFrame) -> DataFrame:
    return blocks.repartition("shard").sortWithinPartitions("shard")


def _encode_chunks(batches: Batches) -> Iterator[dict]:
    for chunk in split_batches(batches, CHUNK_BYTES):
        words, token_ids = Tokens.of(chunk)
        yield {
            "size": [len(token_ids)],
            "words": [pack(words)],
            "numbers": [pack(token_ids)],
        }


def _count_pairs(grid: Grid, chunks: Iterator[dict]) -> Iterator[dict]:
    for chunk in chunks:
        tokens = unpack_fields(Tokens, chunk)
        pairs, counts = np.unique(tokens.pairs(), return_counts=True)
        contexts, words = (tokens.words[indices] for indices in decode_pairs(pairs))
        for shard, pair_indices in group_by_shard(grid.of_pairs(contexts, words)):
            yield {
                "shard": shard,
                **pack_fields(
                    PairCounts.of(
                        contexts[pair_indices],
                        words[pair_indices],
                        counts[pair_indices],
                    )
                ),
            }


def _merge_pair_counts(rows: Iterator[dict]) -> Iterator[dict]:
    for shard, blocks in groupby(rows, itemgetter("shard")):
        partial_counts = (unpack_fields(PairCounts, block) for block in blocks)
        columns = map(
            np.concatenate,
            zip(*((*counts.hashes(), counts.customers) for counts in partial_counts)),
        )
        yield {"shard": shard, **pack_fields(PairCounts.of(*columns))}


def _emit_word_counts(grid: Grid, blocks: Iterator[dict]) -> Iterator[dict]:
    """Emit each pair shard's words and their counts to the word shards, separately for each side of the pairs."""
    for block in blocks:
        pair_counts = unpack_fields(PairCounts, block)
        for side, words, indices in zip(
            (_CONTEXT, _WORD),
            (pair_counts.contexts, pair_counts.words),
            decode_pairs(pair_counts.pairs),
        ):
            link = {"sender": block["shard"], "side": side}
            counts = sum_by_index(indices, pair_counts.customers)
            for shard, word_indices in group_by_shard(grid.of_words(words)):
                yield {
                    "shard": shard,
                    **link,
                    "values": pack(counts[word_indices]),
                    "keys": pack(words[word_indices]),
                }


def _build_word_shards(sweep: _Sweep, rows: Iterator[dict]) -> Iterator[dict]:
    for shard, group in groupby(rows, itemgetter("shard")):
        messages = list(group)
        key_arrays = [unpack(message["keys"]) for message in messages]
        keys, key_indices = np.unique(np.concatenate(key_arrays), return_inverse=True)
        links = [
            {
                "shard": message["sender"],
                "side": message["side"],
                "places": pack(np.diff(link_indices, prepend=0)),
            }
            for message, link_indices in zip(
                messages,
                np.split(key_indices, np.cumsum([len(array) for array in key_arrays])),
            )
        ]
        _, counts = _sum_messages(links, messages, len(keys))
        state = _sample_word_state(
            sweep.prior,
            counts**sweep.prior.discount,
            counts,
            np.sign(counts),
            sweep.random(shard),
        )
        yield {
            "shard": shard,
            "keys": pack(keys),
            "values": pack(counts),
            "links": links,
            **state,
        }


def _sample_word_state(
    prior: Prior,
    context_tables: np.ndarray,
    root_customers: np.ndarray,
    root_tables: np.ndarray,
    rng: np.random.Generator,
) -> dict:
    """Sample the state for the next sweep: each context's auxiliary variable and each word's weight in the parent."""
    weights = rng.standard_gamma(root_customers - prior.discount * root_tables).astype(
        "<f4"
    )
    return {
        "pulls": prior.draw_pulls(context_tables, rng).astype("<f4").tobytes(),
        "weights": weights.tobytes(),
        "served": int(root_customers.sum()),
        "root_tables": int(root_tables.sum()),
        "weight": float(weights.sum(dtype=float)),
    }


def _decode_link_indices(link: dict) -> np.ndarray:
    """Return the indices of a link's words within their shard. They are delta-encoded for better compression."""
    return unpack(link["places"]).cumsum()


def _sum_messages(
    links: list[dict], messages: list[dict], num_words: int
) -> np.ndarray:
    """Sum the message values from all links by side and word."""
    values_by_link = {
        (message["sender"], message["side"]): message["values"] for message in messages
    }
    totals = np.zeros((2, num_words), np.int64)
    for link in links:
        totals[link["side"], _decode_link_indices(link)] += unpack(
            values_by_link[link["shard"], link["side"]]
        )
    return totals


def _send_odds(parent: ParentDistribution, blocks: Iterator[dict]) -> Iterator[dict]:
    for block in blocks:
        aux_variables, weights = (
            np.frombuffer(block[name], "<f4") for name in ("pulls", "weights")
        )
        odds_by_side = {
            _CONTEXT: aux_variables,
            _WORD: parent.probabilities(weights).astype("<f4"),
        }
        for link in block["links"]:
            values = odds_by_side[link["side"]][_decode_link_indices(link)].tobytes()
            yield {
                "shard": link["shard"],
                "sender": block["shard"],
                "side": link["side"],
                "values": values,
            }


def _resample_pair_shard(sweep: _Sweep, held: list[dict], messages: list[dict]) -> dict:
    """Sample a pair shard's table counts and respond to each message with the totals per word.

    Retained sweeps also emit the per-pair counts, addressed to the pair shard itself.
    """
    (block,), messages = held, sorted(messages, key=itemgetter("sender"))
    messages_by_side = [
        [message for message in messages if message["side"] == side]
        for side in (_CONTEXT, _WORD)
    ]
    odds_by_side = [
        [np.frombuffer(message["values"], "<f4") for message in side]
        for side in messages_by_side
    ]
    indices_by_side = decode_pairs(unpack(block["pairs"]))
    aux_variables, parent_probs = (
        np.concatenate(values, dtype=float)[indices]
        for values, indices in zip(odds_by_side, indices_by_side)
    )
    table_counts = sweep.prior.draw_tables(
        unpack(block["customers"]),
        aux_variables * parent_probs,
        sweep.random(block["shard"]),
    )

    responses = [(block["shard"], None, pack(table_counts))] if sweep.kept else []
    for side, values, indices in zip(messages_by_side, odds_by_side, indices_by_side):
        totals = np.split(
            sum_by_index(indices, table_counts),
            np.cumsum([len(array) for array in values]),
        )
        responses += [
            (message["sender"], message["side"], pack(array))
            for message, array in zip(side, totals)
        ]
    return dict(
        zip(("shard", "side", "values"), zip(*responses)),
        sender=[block["shard"]] * len(responses),
    )


def _resample_word_shard(
    sweep: _Sweep, root_table_weight: float, held: list[dict], messages: list[dict]
) -> dict:
    """Aggregate table counts by context and by word, then resample the parent's tables from the per-word totals."""
    (block,) = held
    num_words = len(unpack(block["keys"]))
    rng = sweep.random(block["shard"])
    context_tables, root_customers = _sum_messages(block["links"], messages, num_words)
    root_tables = sweep.prior.draw_tables(
        root_customers, np.full(num_words, root_table_weight), rng
    )
    block |= _sample_word_state(
        sweep.prior, context_tables, root_customers, root_tables, rng
    )
    if sweep.kept:
        block["values"] = pack(
            np.concatenate(
                [unpack(block["values"]), context_tables, root_customers, root_tables]
            )
        )
    return {name: [value] for name, value in block.items()}


def _attach_table_counts(held: list[dict], samples: list[dict]) -> dict:
    (block,) = held
    pair_counts = unpack_fields(PairCounts, block)
    keys = hash_pairs(*pair_counts.hashes())
    order = np.argsort(keys)
    values = np.stack(
        [pair_counts.customers, sum(unpack(sample["values"]) for sample in samples)]
    )
    return {
        "shard": [block["shard"]],
        "keys": [pack(keys[order])],
        "values": [pack(values[:, order])],
    }
