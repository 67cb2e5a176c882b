"""Audit what each filter in a data cleaning pipeline removes, for every possible filter ordering.

The documents removed at a step depend only on its filter and on the *set* of filters already applied. Orderings are
therefore paths through the subset lattice, and documents are counted once per edge instead of once per ordering. The
number of paths into an edge times the number of paths out of it gives the number of orderings that use that edge,
which is the weight needed to compute each filter's Shapley value.

Texts are read once and never shuffled. After that, each corpus group is reduced to one count per failure combination.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsheet.functions.frames import typed_literal, materialize, create_literal_df
from callsheet.functions.skew import lookup

MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#$%&*|]"
# Above this limit there are too many orderings to enumerate. ``count_edges`` gives Shapley values without doing so.
MAX_FILTERS_TO_LIST = 8

DOCUMENT_FILTER_AUDIT_SQL = r"""
WITH RECURSIVE letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders(filter_order) AS (
    SELECT '' UNION ALL SELECT filter_order || letter FROM orders, letters WHERE NOT contains(filter_order, letter)
),
steps AS (
    SELECT filter_order, step::INT AS step, filter_order[step] AS letter, left(filter_order, step - 1) AS earlier
    FROM orders, range(1, 6) AS numbers(step) WHERE length(filter_order) = 5
),
texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS (
    SELECT part,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic,
           concat(
               if(len(words) < 50, 'A', ''),
               if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
               if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', ''),
               if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
               if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
           ) AS failed
    FROM texts
),
applied AS (
    SELECT *, contains(failed, letter) AS fails, translate(failed, earlier, '') <> failed AS gone
    FROM (SELECT *, count(*) AS n FROM judged GROUP BY ALL), steps
)
SELECT part, filter_order, step,
       sum(if(NOT gone AND NOT fails, n, 0))::BIGINT AS kept,
       sum(if(NOT gone AND fails, n, 0))::BIGINT AS removed,
       sum(if(gone AND fails, n, 0))::BIGINT AS redundant,
       sum(if(failed = letter, n, 0))::BIGINT AS unique_fails,
       sum(if(NOT gone AND fails AND good, n, 0))::BIGINT AS good_lost,
       sum(if(NOT gone AND fails AND toxic, n, 0))::BIGINT AS toxic_lost,
       (sum(sum(if(NOT gone AND fails, n, 0))) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM applied GROUP BY part, filter_order, step, letter
"""


def lattice_edges(n_filters: int) -> list[dict[str, int]]:
    """Return each edge as the bitmask of filters already ``applied``, the bit it ``adds`` and its ``orders`` count."""
    subsets = range(1 << n_filters)
    bits = [1 << i for i in range(n_filters)]
    edges = [(applied, bit) for applied in subsets for bit in bits if not applied & bit]
    paths_in = [int(mask == subsets[0]) for mask in subsets]
    paths_out = [int(mask == subsets[-1]) for mask in subsets]
    for applied, bit in edges:
        paths_in[applied | bit] += paths_in[applied]
    for applied, bit in reversed(edges):
        paths_out[applied] += paths_out[applied | bit]
    return [
        dict(applied=mask, adds=bit, orders=paths_in[mask] * paths_out[mask | bit])
        for mask, bit in edges
    ]


def count_edges(
    docs: DataFrame,
    fail_conditions: Mapping[str, Column],
    group_key: Column,
    metrics: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count, per group and lattice edge, the effect of the edge's ``filter`` after the filters already ``applied``.

    ``fail_conditions`` maps each filter name to the condition under which it removes a document; a null result removes
    nothing. The output counts documents that are ``kept`` after the edge, ``removed`` by it, ``redundant`` (fail the
    filter but were already removed) and ``unique_fails`` (fail only this filter). Each entry in ``metrics`` adds a
    count of the removed documents that match its condition. ``shapley`` is the filter's removals summed over all
    orderings, i.e. its Shapley value times the number of orderings.

    ``group_key`` is returned as ``part``, and null is a group of its own. Duplicate rows are counted, and empty input
    returns no rows.
    """
    metrics = metrics or {}
    failure_mask = sum(
        F.when(condition, 1 << i).otherwise(0)
        for i, condition in enumerate(fail_conditions.values())
    )
    failure_counts = docs.groupBy(
        group_key.alias("part"), failure_mask.alias("failed")
    ).agg(
        F.count("*").alias("documents"),
        *[F.count_if(condition).alias(name) for name, condition in metrics.items()],
    )
    edges = typed_literal(
        lattice_edges(len(fail_conditions)),
        "array<struct<applied int, adds int, orders long>>",
    )
    failed = F.col("failed")
    filter_bit = F.col("adds")
    already_removed = failed.bitwiseAND(F.col("applied")) != 0
    fails_filter = failed.bitwiseAND(filter_bit) != 0
    count_specs = {
        "kept": ("documents", ~already_removed & ~fails_filter),
        "removed": ("documents", ~already_removed & fails_filter),
        "redundant": ("documents", already_removed & fails_filter),
        "unique_fails": ("documents", failed == filter_bit),
        **{name: (name, ~already_removed & fails_filter) for name in metrics},
    }
    agg_exprs = [
        F.sum(F.when(cond, F.col(col)).otherwise(0)).alias(name)
        for name, (col, cond) in count_specs.items()
    ]
    return (
        failure_counts.select("*", F.inline(edges))
        .groupBy("part", "applied", "adds", "orders")
        .agg(*agg_exprs)
        .withColumn(
            "shapley",
            F.sum(F.col("orders") * F.col("removed")).over(
                Window.partitionBy("part", "adds")
            ),
        )
        .withColumn("filter", F.lit(list(fail_conditions))[F.bit_count(filter_bit - 1)])
        .select("part", "applied", "filter", "orders", *count_specs, "shapley")
    )


def expand_filter_orders(
    edges: DataFrame, filters: Sequence[str], separator: str = ""
) -> DataFrame:
    """Expand edge counts to one row per ``part``, ``filter_order`` and 1-based ``step``."""
    if len(filters) > MAX_FILTERS_TO_LIST:
        raise ValueError(
            f"the orders of more than {MAX_FILTERS_TO_LIST} filters are too many to list"
        )
    bits = {name: 1 << i for i, name in enumerate(filters)}
    step_rows = [
        dict(
            filter_order=separator.join(order),
            step=i + 1,
            applied=sum(map(bits.get, order[:i])),
            filter=name,
        )
        for order in permutations(filters)
        for i, name in enumerate(order)
    ]
    steps = create_literal_df(
        edges.sparkSession,
        step_rows,
        "filter_order string, step int, applied int, filter string",
    )
    count_cols = edges.drop("part", "applied", "filter", "orders").columns
    return edges.join(F.broadcast(steps), ["applied", "filter"]).select(
        "part", "filter_order", "step", *count_cols
    )


def flag_standard_failures(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``source`` and a failure flag for each of five common filters on the full text.

    The filters are: ``A`` too few words, ``B`` too few distinct words, ``C`` too many capitals, ``D`` contains a
    symbol, and ``E`` exact duplicate of a document with a lower id. Identical rows therefore get the same E flag, and a
    null id never fails E. Null text is treated as empty. Each text is tokenized in one piece regardless of its length.
    Other columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    n_words = F.size("words").cast("long")
    tokenized = docs.select(
        "doc_id",
        "source",
        "text",
        F.regexp_extract_all(text, F.lit(WORD), 0).alias("words"),
    )
    n_capitals = F.regexp_count(text, F.lit("[A-Z]")).cast("long")
    flagged = tokenized.select(
        "doc_id",
        "source",
        (n_words < MIN_WORDS).alias("A"),
        (
            100 * F.size(F.array_distinct("words")).cast("long")
            < MIN_DISTINCT_PERCENT * n_words
        ).alias("B"),
        (100 * n_capitals > MAX_CAPITALS_PERCENT * F.length(text).cast("long")).alias(
            "C"
        ),
        text.rlike(SYMBOL).alias("D"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    flagged = materialize(flagged)
    id_ranges = flagged.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    duplicate_digests = materialize(
        id_ranges.where(F.col("first_id") < F.col("last_id")).drop("last_id")
    )
    is_duplicate = (F.col("doc_id") > F.col("first_id")).eqNullSafe(True)
    return (
        lookup(flagged, duplicate_digests, ["digest"])
        .withColumn("E", is_duplicate)
        .drop("digest", "first_id")
    )


def audit_standard_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit each step of all 120 orderings of the ``flag_standard_failures`` filters, per source.

    Includes counts of the good and toxic documents removed. A null source is treated as an empty string. A document
    with multiple labels is good (or toxic) if any of its labels marks it as such.
    """
    label_flags = labels.groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"),
        F.bool_or(F.col("toxic") == 1).alias("toxic"),
    )
    labeled = lookup(
        flag_standard_failures(docs), label_flags, ["doc_id"], sized_by=docs
    )
    fail_conditions = {name: F.col(name) for name in "ABCDE"}
    metrics = {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")}
    return expand_filter_orders(
        count_edges(labeled, fail_conditions, F.coalesce("source", F.lit("")), metrics),
        list(fail_conditions),
    )


def document_filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit the five standard filters on the documents table."""
    docs, labels = (
        spark.read.parquet(f"{sf_dir}/{table}.parquet")
        for table in ("documents", "labels")
    )
    return audit_standard_filters(docs, labels)
