"""Temperature sampling: rebalance the sources of a corpus while limiting how often each is repeated.

A source's weight is its token share raised to an exponent: 1 keeps the original distribution, and 0 weights all
sources equally. Bisection finds the lowest exponent that stays within a target entropy and an epoch limit.

Each source is then hashed into blocks, which are read in a different order every epoch. A source is repeated for as
many epochs as its token quota allows, and the last epoch is truncated at the quota. No text is shuffled, and no Python
runs on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsheet.functions.frames import materialize

# Cap the blocks per source to bound the running-sum window. Larger sources get larger blocks instead.
MAX_BLOCKS = 2**17
MAX_BROADCAST_SOURCES = 1_000_000
# Sets the default target entropy by interpolating between the corpus entropy (0) and the uniform entropy (1).
DEFAULT_BALANCE_FACTOR = 0.75
# Scripts that put no spaces between words: Thai and Lao, Myanmar, Khmer, kana, and the Han ideographs.
_UNSPACED_SCRIPT_RANGES = (
    r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF"
)


def estimate_token_count(text: Column) -> Column:
    """Estimate the token count without a tokenizer: one per word, or one per character in scripts without spaces."""
    script_aware_count = F.regexp_count(
        text, F.lit(rf"[^\s{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]")
    )
    # Pre-check a single range: it is several times faster than testing five, and most texts do not match it.
    return F.when(text.rlike(r"[\u0E00-\u9FFF]"), script_aware_count).otherwise(
        F.regexp_count(text, F.lit(r"\S+"))
    )


def solve_exponent(
    size_counts: dict[int, int],
    budget: int,
    target_entropy: float | None,
    max_epochs: float,
) -> float:
    """Find the lowest exponent in [0, 1] that stays within both ``target_entropy`` and ``max_epochs``.

    ``size_counts`` maps a token total to the number of sources of that size. Entropy and the smallest source's epoch
    count both decrease as the exponent increases. Returns 1 if the unweighted corpus already exceeds the target.
    """

    def compute_entropy_and_epochs(exponent: float) -> tuple[float, float]:
        normalizer = math.fsum(
            n * tokens**exponent for tokens, n in size_counts.items()
        )
        weights = {tokens: tokens**exponent / normalizer for tokens in size_counts}
        entropy = -math.fsum(
            n * weights[tokens] * math.log2(weights[tokens])
            for tokens, n in size_counts.items()
        )
        return entropy, weights[min(size_counts)] * budget / min(size_counts)

    if budget > max_epochs * sum(tokens * n for tokens, n in size_counts.items()):
        raise ValueError(
            f"{budget} tokens are more than {max_epochs} epochs of the corpus"
        )
    if target_entropy is None:
        target_entropy = (1 - DEFAULT_BALANCE_FACTOR) * compute_entropy_and_epochs(1)[
            0
        ] + DEFAULT_BALANCE_FACTOR * compute_entropy_and_epochs(0)[0]
    low, high = 0.0, 1.0
    while high - low > 1e-9:
        mid = (low + high) / 2
        entropy, epochs = compute_entropy_and_epochs(mid)
        low, high = (
            (low, mid)
            if entropy <= target_entropy and epochs <= max_epochs
            else (mid, high)
        )
    return high


def mix_sources(
    docs: DataFrame,
    target_entropy: float | None = None,
    max_epochs: float = 4,
    budget: int | None = None,
    tokens: Column | None = None,
    block_tokens: int = 2**16,
    seed: int = 0,
) -> DataFrame:
    """Resample the corpus by source weight, returning one row per document per epoch in which it is sampled.

    Adds ``n_tokens``, the source's ``weight``, the zero-based ``epoch``, the ``block``, and ``progress``: the block's
    position in training from 0 to 1, so sorting by it interleaves the sources. ``target_entropy`` is in bits,
    ``budget`` defaults to the corpus token count, and ``tokens`` is the per-document token count, which defaults to
    ``estimate_token_count``. Each source gets its weighted share of the budget to within half a document, and the
    repeat counts of its documents differ by at most one.

    A null source is treated as a separate source. Null text has zero tokens; a source with no tokens is included once.
    Rows with the same ID and text are kept or dropped together. Existing columns named like the five outputs are
    overwritten. Documents are never truncated, and empty input gives empty output. A source with more than
    ``MAX_BLOCKS`` times ``block_tokens`` tokens gets larger blocks, which does not affect any quota.
    """
    tokens = estimate_token_count(F.col("text")) if tokens is None else tokens
    counted_docs = docs.withColumn(
        "n_tokens", F.coalesce(tokens.cast("long"), F.lit(0))
    )
    counted_docs = counted_docs.drop("weight", "epoch", "block", "progress")
    # Wrap the source in a struct to get a null-safe join and grouping key.
    keyed_docs = counted_docs.select(
        F.struct("*").alias("row"),
        F.struct("source").alias("key"),
        "n_tokens",
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
    )
    doc_sizes = materialize(keyed_docs.drop("row"))
    source_totals = doc_sizes.groupBy("key").agg(F.sum("n_tokens").alias("total"))

    # Safe to collect: n tokens give fewer than sqrt(2n) distinct totals, regardless of the number of sources.
    size_counts = dict(source_totals.groupBy("total").count().collect())
    can_broadcast = sum(size_counts.values()) <= MAX_BROADCAST_SOURCES
    size_counts.pop(0, None)
    budget = (
        sum(total * n for total, n in size_counts.items()) if budget is None else budget
    )
    exponent = (
        solve_exponent(size_counts, budget, target_entropy, max_epochs)
        if size_counts
        else 1.0
    )
    normalizer = (
        math.fsum(n * total**exponent for total, n in size_counts.items()) or 1.0
    )

    total = F.col("total")
    weight = F.pow(total, exponent) / normalizer
    quota = F.round(weight * budget).cast("long")
    plan = source_totals.select(
        "key",
        weight.alias("weight"),
        F.when(total > 0, F.floor(quota / total)).otherwise(1).alias("full_epochs"),
        F.when(total > 0, quota % total).otherwise(0).alias("rest"),
        F.least(F.floor(total / block_tokens) + 1, F.lit(MAX_BLOCKS)).alias("blocks"),
    )
    plan = materialize(plan)
    block = F.pmod("draw", "blocks")

    def get_block_position(epoch_col: str) -> Column:
        """Return the block's position, from 0 to 1, in the epoch's pseudorandom order."""
        return (
            F.shiftrightunsigned(
                F.xxhash64(F.lit(seed), "key", F.col(epoch_col).cast("long"), block), 11
            )
            / 2**53
        )

    # Find the cutoff of each source's last epoch: first the block, then the document within that block.
    positioned_docs = doc_sizes.join(
        F.broadcast(plan) if can_broadcast else plan, "key"
    ).withColumn("turn", get_block_position("full_epochs"))
    block_totals = positioned_docs.groupBy("key", "turn", "rest").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    remaining_tokens = (
        F.col("rest")
        - F.sum("n_tokens").over(Window.partitionBy("key").orderBy("turn"))
        + F.col("n_tokens")
    )
    last_blocks = block_totals.withColumn("left", remaining_tokens).where(
        F.col("left").between(1, F.col("n_tokens"))
    )
    last_blocks = last_blocks.select("key", "turn", "left")
    last_block_docs = positioned_docs.join(
        F.broadcast(last_blocks) if can_broadcast else last_blocks, ["key", "turn"]
    )
    last_block_docs = last_block_docs.where(F.col("n_tokens") > 0)
    doc_totals = last_block_docs.groupBy("key", "turn", "left", "draw").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    doc_midpoint = (
        F.sum("n_tokens").over(Window.partitionBy("key").orderBy("draw"))
        - F.col("n_tokens") / 2
    )
    cutoffs = (
        doc_totals.withColumn("fits", doc_midpoint <= F.col("left"))
        .groupBy("key", F.col("turn").alias("last_turn"))
        .agg(F.max(F.when(F.col("fits"), F.col("draw"))).alias("last_draw"))
    )
    plan = materialize(plan.join(cutoffs, "key", "left"))

    in_last_block = (get_block_position("full_epochs") == F.col("last_turn")) & (
        F.col("draw") <= F.col("last_draw")
    )
    in_last_epoch = (
        get_block_position("full_epochs") < F.col("last_turn")
    ) | in_last_block
    progress = (F.col("epoch") + get_block_position("epoch")) / (
        F.col("full_epochs") + F.coalesce("last_turn", F.lit(0))
    )
    return (
        keyed_docs.join(F.broadcast(plan) if can_broadcast else plan, "key")
        .withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.col("full_epochs").cast("int")))
        )
        .where((F.col("epoch") < F.col("full_epochs")) | in_last_epoch)
        .select(
            "row.*", "weight", "epoch", block.alias("block"), progress.alias("progress")
        )
    )


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sampling schedule for a corpus-sized mix: each sampled document, its epoch and training position."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return mix_sources(docs).select(
        "doc_id", "source", "n_tokens", "weight", "epoch", "block", "progress"
    )
