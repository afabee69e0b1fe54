"""Mixing sources to target weights, by budgeting tokens down a domain, language and source tree.

Only built-in functions are used. Texts are not sorted or grouped: each leaf's selection comes down to a number of
whole epochs and one cut-off in the seeded order of the next, and a document compares itself with those.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    floor,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from boxmart.functions.columns import alias_columns, record
from boxmart.llm.rows import WORD_PATTERN, row_key, unique_column_name, text_or_empty
from boxmart.sources.scratch import materialise, materialise_with_metrics

_LEVELS = ("domain", "lang", "source")


@dataclass(frozen=True)
class Weights:
    """Relative weights among siblings. Values that are not ``listed``, and null, each weigh ``other``."""

    listed: Mapping[str, float] = field(default_factory=dict)
    other: float = 1.0

    def __post_init__(self) -> None:
        if min([self.other, *self.listed.values()]) < 0:
            raise ValueError("weights cannot be negative")


@dataclass(frozen=True)
class Mixture:
    """A recipe: the weights of each level, the tokens wanted, and how often a document may be used.

    ``domains`` names the domain of each source; the other sources belong to ``other_domain``. ``tokens`` is by
    default the size of the corpus. Tokens are words between white space.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    other_domain: str = "other"
    domain: Weights = field(default_factory=Weights)
    lang: Weights = field(default_factory=Weights)
    source: Weights = field(default_factory=Weights)
    tokens: int | None = None
    max_epochs: int = 1
    seed: int = 0


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """The selected documents, one row per use, with ``domain``, ``epoch`` (from 0) and ``n_tokens`` added.

    A leaf's documents are laid out epoch after epoch, each epoch in its own seeded order, and those that start
    within the leaf's budget are taken. So a leaf overshoots by less than one document, however long that is. The
    result does not depend on how the input is partitioned.

    A null language or source is a value like any other. Null and empty texts have no tokens and are never selected.
    Rows equal in id and text tie in the order and are taken or left together. Input columns stay, except that the
    three added ones replace any of their names. No rows give no rows.
    """
    sizes = _compute_sizes(docs, mixture)
    name = unique_column_name(docs, "plan")
    plans = materialise(
        _compute_cutoffs(sizes, _compute_budgets(sizes, mixture), mixture.seed),
        "mix-plans",
    )
    planned = docs.join(
        plans.select(struct("*").alias(name)), _leaf_key(mixture) == col(name)["leaf"]
    )

    epochs = col(name)["epochs"]
    in_prefix = (
        _shuffle_key(xxhash64(row_key()), epochs, mixture.seed) <= col(name)["cut_off"]
    )
    uses = epochs + when(in_prefix, 1).otherwise(0)
    return (
        planned.filter((uses > 0) & col("text").rlike(WORD_PATTERN))
        .withColumns(
            {"domain": col(name)["leaf"]["domain"], "n_tokens": _count_tokens()}
        )
        .withColumn("epoch", explode(sequence(lit(0), uses - 1)))
        .drop(name)
    )


def leaf_budgets(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Per domain, language and source with a weight: the ``tokens`` that it has and the ``budget`` that it gets."""
    return _compute_budgets(_compute_sizes(docs, mixture), mixture).select(
        "leaf.*", "tokens", "budget"
    )


def _map_with_default(value: Column, mapping: Mapping, other) -> Column:
    if not mapping:
        return lit(other)
    table = create_map(*(lit(item) for entry in mapping.items() for item in entry))
    return coalesce(try_element_at(table, value), lit(other))


def _leaf_key(mixture: Mixture) -> Column:
    source = col("source").cast("string")
    domain = _map_with_default(source, mixture.domains, mixture.other_domain)
    return record(domain=domain, lang=col("lang").cast("string"), source=source)


def _count_tokens() -> Column:
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def _shuffle_key(identity: Column, epoch: Column, seed: int) -> Column:
    """A document's place in the order of an epoch, from 0 to 2**63."""
    return shiftrightunsigned(xxhash64(identity, epoch, lit(seed)), 1)


def _compute_sizes(docs: DataFrame, mixture: Mixture) -> DataFrame:
    sizes = docs.select(
        *alias_columns(
            leaf=_leaf_key(mixture), identity=xxhash64(row_key()), size=_count_tokens()
        )
    )
    return materialise(sizes, "mix-sizes").filter("size > 0")


def _compute_budgets(sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Each leaf with its ``documents``, ``tokens`` and ``budget``.

    A node is given no more than all leaves below it can supply. So what a leaf lacks is made up by its siblings, and
    passes to the next level up only when they are used up too.
    """
    weights = [
        _map_with_default(col("leaf")[level], of_level.listed, of_level.other).cast(
            "double"
        )
        for level, of_level in zip(
            _LEVELS, (mixture.domain, mixture.lang, mixture.source)
        )
    ]
    counted = sizes.groupBy("leaf").agg(
        *alias_columns(documents=count("*"), tokens=F.sum("size"))
    )
    leaves, corpus = materialise_with_metrics(
        counted, "mix-leaves", tokens=F.sum("tokens")
    )
    leaves = leaves.filter(least(*weights) > 0)
    wanted = (corpus["tokens"] or 0) if mixture.tokens is None else mixture.tokens

    def path(depth: int) -> Column:
        return F.slice(array(*(col("leaf")[level] for level in _LEVELS)), 1, depth)

    budgets = leaves.select(
        *alias_columns(node=path(0), budget=lit(wanted).cast("long"))
    ).distinct()
    for depth, weight in enumerate(weights):
        nodes = leaves.groupBy(
            *alias_columns(parent=path(depth), node=path(depth + 1), weight=weight)
        )
        supplies = nodes.agg((F.sum("tokens") * mixture.max_epochs).alias("supply"))
        budgets = _allocate_to_children(
            supplies.join(budgets.toDF("parent", "budget"), "parent")
        )
    return materialise(
        leaves.withColumn("node", path(len(_LEVELS)))
        .join(budgets, "node")
        .drop("node"),
        "mix-budgets",
    )


def _allocate_to_children(children: DataFrame) -> DataFrame:
    """Split each parent's budget by weight, capped by supply, into whole tokens that add up (water filling)."""
    siblings = Window.partitionBy("parent")
    scarcest_first = siblings.orderBy(col("supply") / col("weight"), "node")
    before = scarcest_first.rowsBetween(Window.unboundedPreceding, -1)

    def sum_before(column: str) -> Column:
        return coalesce(F.sum(column).over(before), lit(0))

    # Tokens per unit of weight, if all scarcer siblings give everything they have. The highest such level holds.
    level = try_divide(
        col("budget") - sum_before("supply"),
        F.sum("weight").over(siblings) - sum_before("weight"),
    )
    share = least("supply", col("weight") * F.max("level").over(siblings))
    whole = F.round(sum_before("share") + col("share")) - F.round(sum_before("share"))
    shared = children.withColumn("level", level).withColumn("share", share)
    return shared.select("node", whole.cast("long").alias("budget"))


def _compute_cutoffs(sizes: DataFrame, budgets: DataFrame, seed: int) -> DataFrame:
    """Per leaf: its whole ``epochs``, and the last draw taken from the next one, null if that gives nothing.

    The order of a leaf of n documents is cut into √n ranges. Running totals go over the ranges and then within the
    one where the budget ends, so no task sorts more than about √n rows of the hottest source.
    """
    plans = budgets.select(
        "leaf",
        *alias_columns(
            epochs=expr("budget div tokens"),
            left=col("budget") % col("tokens"),
            ranges=ceil(sqrt("documents")),
        ),
    )
    draw = _shuffle_key(col("identity"), col("epochs"), seed)
    drawn = sizes.join(plans, "leaf").withColumns(
        {"draw": draw, "range": floor(draw / 2.0**63 * col("ranges"))}
    )
    last_range = _find_budget_boundary(drawn, "range")
    last_draw = _find_budget_boundary(
        drawn.drop("left").join(last_range, ["leaf", "range"]), "draw"
    )
    return plans.select("leaf", "epochs").join(
        last_draw.select("leaf", col("draw").alias("cut_off")), "leaf", "left"
    )


def _find_budget_boundary(rows: DataFrame, order: str) -> DataFrame:
    """Per leaf, the value of ``order`` at which the tokens ``left`` run out, and how many are left at its start."""
    steps = rows.groupBy("leaf", "left", order).agg(F.sum("size").alias("size"))
    spent = F.sum("size").over(Window.partitionBy("leaf").orderBy(order)) - col("size")
    reached = steps.withColumn("left", col("left") - spent)
    return reached.filter(col("left").between(1, col("size"))).select(
        "leaf", order, "left"
    )
