"""Gibbs sampling of table counts for the Pitman-Yor Chinese restaurant process.

Predictions depend on the seating arrangement only through the number of tables per dish (word), so only that count is
sampled. For c customers, the probability of t tables is proportional to S(c, t) x^t, where S is a generalised Stirling
number and the table weight x is the dish's parent probability times the restaurant's auxiliary gamma variable. Given
those two, all dishes in all restaurants are conditionally independent, so each shard can sample them locally.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np

_CUSTOMER_BATCH_SIZE = 256
_ODDS_BATCH_SIZE = 1 << 17


@dataclass(frozen=True)
class ParentDistribution:
    """Shared parent over ``outcomes`` words, with total weight ``seated`` on existing tables and ``opening`` on new."""

    seated: float
    opening: float
    outcomes: int

    def probabilities(self, weights: np.ndarray) -> np.ndarray:
        """Return predictive probabilities for words with the given weights, using a uniform base distribution."""
        return (weights + self.opening / self.outcomes) / (self.seated + self.opening)


@dataclass(frozen=True)
class Prior:
    """Pitman-Yor hyperparameters shared by all restaurants."""

    discount: float = 0.8
    strength: float = 10.0

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "the discount must lie between 0 and 1, and the strength above 0"
            )

    def opening_weight(self, table_counts):
        """Return the weight of a new table, given each restaurant's current table count."""
        return self.strength + self.discount * table_counts

    def draw_pulls(self, table_counts, rng: np.random.Generator):
        """Sample each restaurant's auxiliary gamma variable, given its table count."""
        return self.discount * rng.standard_gamma(
            self.opening_weight(table_counts) / self.discount
        )

    def draw_tables(
        self,
        customer_counts: np.ndarray,
        table_weights: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Sample the table count for each dish.

        To bound the work per dish, more than 256 customers are split into near-equal batches, with the dish's table
        weight divided among them. No customers are dropped.
        """
        num_batches = np.maximum(-(-customer_counts // _CUSTOMER_BATCH_SIZE), 1)
        batch_sizes, remainders = np.divmod(customer_counts, num_batches)
        log_weights = np.log(
            np.maximum(table_weights / num_batches, np.finfo(float).tiny)
        )
        return self._seat(
            batch_sizes, num_batches - remainders, log_weights, rng
        ) + self._seat(batch_sizes + 1, remainders, log_weights, rng)

    def parent(
        self, num_customers: int, num_tables: int, vocab_size: int
    ) -> ParentDistribution:
        """Build the shared parent distribution from its total customer and table counts."""
        return ParentDistribution(
            num_customers - self.discount * num_tables,
            self.opening_weight(num_tables),
            vocab_size,
        )

    def _seat(
        self,
        batch_sizes: np.ndarray,
        num_batches: np.ndarray,
        log_weights: np.ndarray,
        rng,
    ) -> np.ndarray:
        table_counts = num_batches * (batch_sizes > 0)
        log_stirling = _log_stirling(self.discount)
        to_sample = np.flatnonzero((batch_sizes > 1) & (num_batches > 0))
        widths = 1 << np.ceil(np.log2(batch_sizes[to_sample])).astype(int)
        for width in np.unique(widths):
            bucket = to_sample[widths == width]
            candidate_counts = np.arange(1, width + 1)
            for indices in np.array_split(
                bucket, len(bucket) * width // _ODDS_BATCH_SIZE + 1
            ):
                log_odds = (
                    log_stirling[batch_sizes[indices], 1 : width + 1]
                    + log_weights[indices, None] * candidate_counts
                )
                odds = np.exp(log_odds - log_odds.max(axis=1, keepdims=True))
                table_counts[indices] = (
                    rng.multinomial(
                        num_batches[indices], odds / odds.sum(axis=1, keepdims=True)
                    )
                    @ candidate_counts
                )
        return table_counts


@cache
def _log_stirling(discount: float) -> np.ndarray:
    """Compute ln S(c, t) by recurrence: a customer opens a table, or joins one with weight (table size - discount)."""
    log_stirling = np.full(
        (_CUSTOMER_BATCH_SIZE + 1, _CUSTOMER_BATCH_SIZE + 1), -np.inf
    )
    log_stirling[0, 0] = 0
    for num_customers in range(_CUSTOMER_BATCH_SIZE):
        log_stirling[num_customers + 1, 1:] = log_stirling[num_customers, :-1]
        table_counts = np.arange(1, num_customers + 1)
        existing_table_term = log_stirling[num_customers, table_counts] + np.log(
            num_customers - discount * table_counts
        )
        log_stirling[num_customers + 1, table_counts] = np.logaddexp(
            log_stirling[num_customers + 1, table_counts], existing_table_term
        )
    return log_stirling
