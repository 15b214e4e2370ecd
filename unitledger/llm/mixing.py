"""Build a training mix by allocating a token budget over a tree of domains, languages and sources.

The budget is allocated top-down. Each node splits its budget among its children by weight, capped at the capacity
of each child's subtree. Any excess is redistributed to the child's siblings first, and goes to the parent's
siblings only once all the children are at capacity.

Each leaf then samples its documents in a seeded random order, different for every epoch, until its budget is spent.
Only the last epoch is partial. Its cutoff is found without sorting the whole leaf in a single task, and documents
are selected by comparing their sampling key (the ``draw`` column) with that cutoff.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unitledger.llm.corpus import WORD_PATTERN, pack_row, sanitize_text, unpack_row
from unitledger.operators.joins import join_skewed
from unitledger.session import configure
from unitledger.sources.scratch import materialize_for_join, materialize

LEVELS = ("domain", "lang", "source")


@dataclass(frozen=True)
class MixConfig:
    """Weights and token budget for a training mix.

    ``domains`` maps each source to its domain; unmapped sources belong to ``other_domain``. Weights are normalised
    over the siblings that have any tokens. A name without a weight, including null, gets ``default_weight``, and
    weight 0 excludes a subtree. The budget is ``total_tokens`` if set, otherwise ``corpus_share`` times the corpus
    token count. No document is used more than ``max_epochs`` times, even if that leaves the budget unspent.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    language_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    other_domain: str = "other"
    default_weight: float = 1.0
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        weights = [weight for level in self.weights() for weight in level.values()]
        if (
            min(
                *weights, self.default_weight, self.total_tokens or 0, self.corpus_share
            )
            < 0
            or self.max_epochs < 1
        ):
            raise ValueError(
                "Weights and budgets cannot be negative, and there is at least one epoch."
            )

    def weights(self) -> tuple[Mapping[str, float], ...]:
        """Return the weights of each level, from the top down."""
        return self.domain_weights, self.language_weights, self.source_weights


@dataclass(frozen=True)
class MixResult:
    """``budgets`` has a row per leaf: domain, lang, source, documents, tokens and budget. ``rows`` is the mix."""

    budgets: DataFrame
    rows: DataFrame


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    tokens_col: str | None = None,
) -> MixResult:
    """Sample documents by ``config``, one row per document and epoch, adding domain, epoch, n_tokens and tokens_taken.

    Token counts come from ``tokens_col`` if given, otherwise from the word count of the full text. ``tokens_taken``
    is less than ``n_tokens`` only for the document at a leaf's budget cutoff; its text is not truncated.

    A null language or source forms its own node. Documents with a zero or null token count are never selected.
    Rows with the same id (including null) and text get the same sampling key. They are selected or dropped together,
    and at the cutoff they split the remaining budget, rounded up. Empty input gives an empty mix. The result
    depends on the seed, but not on row order or partitioning.
    """
    configure(docs.sparkSession)
    source = F.col(source_col).cast("string")
    level_keys = (
        _map_lookup(config.domains, source, config.other_domain),
        F.col(lang_col).cast("string"),
        source,
    )
    token_count = (
        F.col(tokens_col)
        if tokens_col
        else F.regexp_count(sanitize_text(text_col), F.lit(WORD_PATTERN))
    )
    packed_df = pack_row(
        docs,
        leaf=F.array(*level_keys),
        n_tokens=token_count.cast("long"),
        identity=F.xxhash64(F.col(id_col), sanitize_text(text_col)),
    )
    doc_sizes_df = materialize(packed_df.drop("row")).where("n_tokens > 0")
    leaves_df = materialize(
        doc_sizes_df.groupBy("leaf").agg(
            F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
        )
    )
    budgets_df = materialize_for_join(
        _compute_leaf_budgets(leaves_df, config).selectExpr(
            "*", "budget DIV tokens AS full_epochs", "budget % tokens AS rest"
        )
    )

    sampling_key = F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed).cast("long"), "full_epochs", "identity"), 1
    )
    cutoffs_df = _find_partial_epoch_cutoffs(
        doc_sizes_df.join(budgets_df, "leaf").withColumn("draw", sampling_key)
    )
    sampling_plan_df = materialize_for_join(
        budgets_df.select("leaf", "full_epochs").join(cutoffs_df, "leaf", "left")
    )
    partial_epoch_tokens = F.when(sampling_key < F.col("cut"), F.col("n_tokens")).when(
        sampling_key == F.col("cut"), F.col("tokens_at_cut")
    )
    tokens_per_epoch = F.array_append(
        F.array_repeat("n_tokens", F.col("full_epochs").cast("int")),
        partial_epoch_tokens,
    )
    mixed_df = packed_df.join(sampling_plan_df, "leaf").select(
        "*", F.posexplode(tokens_per_epoch).alias("epoch", "tokens_taken")
    )
    level_cols = [
        F.col("leaf")[depth].alias(level) for depth, level in enumerate(LEVELS)
    ]
    return MixResult(
        budgets_df.select(*level_cols, "documents", "tokens", "budget"),
        unpack_row(
            mixed_df.where("tokens_taken > 0").select("*", *level_cols),
            "domain",
            "epoch",
            "n_tokens",
            "tokens_taken",
        ),
    )


def _map_lookup(
    mapping: Mapping[str, str | float], key: Column, default: str | float
) -> Column:
    entries = [F.lit(part) for entry in mapping.items() for part in entry]
    return (
        F.coalesce(F.try_element_at(F.create_map(*entries), key), F.lit(default))
        if entries
        else F.lit(default)
    )


def _compute_leaf_budgets(leaves_df: DataFrame, config: MixConfig) -> DataFrame:
    """Add each leaf's ``budget``, allocated top-down one level at a time. Nodes are keyed by their path from the root."""

    def get_weight(path_col: str, depth: int) -> Column:
        return _map_lookup(
            config.weights()[depth], F.col(path_col)[depth], config.default_weight
        ).cast("double")

    is_included = (
        F.least(*[get_weight("leaf", depth) for depth in range(len(LEVELS))]) > 0
    )
    total_budget = (
        F.sum("tokens") * config.corpus_share
        if config.total_tokens is None
        else F.lit(config.total_tokens)
    )
    budgets_df = leaves_df.groupBy(F.slice("leaf", 1, 0).alias("node")).agg(
        F.round(total_budget).cast("long").alias("budget")
    )
    for depth in range(len(LEVELS)):
        children_df = (
            leaves_df.where(is_included)
            .groupBy(
                F.slice("leaf", 1, depth).alias("parent"),
                F.slice("leaf", 1, depth + 1).alias("node"),
            )
            .agg((F.sum("tokens") * config.max_epochs).alias("supply"))
            .withColumn("weight", get_weight("node", depth))
        )
        budgets_df = _allocate_child_budgets(
            children_df.join(budgets_df.withColumnRenamed("node", "parent"), "parent")
        )
    return leaves_df.join(
        budgets_df.withColumnRenamed("node", "leaf"), "leaf", "left"
    ).fillna({"budget": 0})


def _allocate_child_budgets(children_df: DataFrame) -> DataFrame:
    """Split each parent's ``budget`` among its children by weight, in whole tokens capped at each child's ``supply``.

    Uses weighted water-filling. Siblings are sorted by supply per unit weight. Each child's candidate rate assumes
    that its preceding siblings are at capacity and the rest share the remainder; the highest candidate is the rate
    that spends the budget.
    """
    sibling_window = Window.partitionBy("parent")
    sort_keys = [F.col("supply") / F.col("weight"), F.col("node")]
    ordered_window = sibling_window.orderBy(*sort_keys)
    prefix_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Spark recomputes an unbounded-following frame for every row, so use a running sum in reverse order instead.
    suffix_window = sibling_window.orderBy(*map(F.desc, sort_keys)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    remaining_budget = (
        F.col("budget") - F.sum("supply").over(prefix_window) + F.col("supply")
    )
    share = F.least("supply", F.max("rate").over(sibling_window) * F.col("weight"))
    rounded_share = F.col("given") - F.lag("given", 1, 0).over(ordered_window)
    return (
        children_df.withColumn(
            "rate", remaining_budget / F.sum("weight").over(suffix_window)
        )
        .withColumn("share", share)
        .withColumn("given", F.round(F.sum("share").over(prefix_window)).cast("long"))
        .select("node", F.least("supply", rounded_share).alias("budget"))
    )


def _find_partial_epoch_cutoffs(keyed_df: DataFrame) -> DataFrame:
    """Return the cutoff sampling key, and the tokens to take at that key, for each leaf with a partial epoch.

    A leaf's keys are split by range into ``ceil(sqrt(documents))`` buckets. The token totals per bucket identify
    the one that contains the cutoff, and only that bucket is sorted.
    """
    bucketed_df = keyed_df.where("rest > 0").withColumn(
        "slice", F.expr("floor(draw / pow(2, 63) * ceil(sqrt(documents)))")
    )
    cutoff_buckets_df = _find_budget_boundary(bucketed_df, "slice").select(
        "leaf", "slice", "rest"
    )
    cutoff_keys_df = _find_budget_boundary(
        join_skewed(
            bucketed_df.drop("rest"), cutoff_buckets_df, ["leaf", "slice"], "inner"
        ),
        "draw",
    )
    return cutoff_keys_df.selectExpr(
        "leaf", "draw AS cut", "ceil(rest / ties) AS tokens_at_cut"
    )


def _find_budget_boundary(df: DataFrame, order_col: str) -> DataFrame:
    """Find the ``order_col`` value at which each leaf's cumulative token count reaches ``rest``.

    In the result, ``ties`` is the number of rows with that value and ``rest`` is the budget remaining before them.
    """
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("leaf").orderBy(order_col)
    ) - F.col("tokens")
    return (
        df.groupBy("leaf", "rest", order_col)
        .agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("ties"))
        .withColumn("rest", F.col("rest") - preceding_tokens)
        .where("rest BETWEEN 1 AND tokens")
    )
