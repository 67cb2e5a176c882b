"""Match URLs against allow and block rules with an equi-join, regardless of the number of rules.

A rule consists of a host and a path. It matches URLs on that host or its subdomains whose path starts with the rule's
path. Each URL is expanded into candidate expressions (a host suffix plus a path prefix), which are joined to the rules
on a hash prefix. Matches are then verified against the full digest, and the longest matching rule takes precedence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.functions.frames import materialize

PREFIX_BYTES = 4
MAX_BROADCAST_RULES = 1_000_000
# When there are too many rules to broadcast, salt the join key to reduce skew from broad rules such as "com/".
N_SALTS = 16

# Small default rule set: (host, path, verdict).
DEFAULT_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

# DuckDB reference query equivalent to ``page_verdicts``. It evaluates the rules sequentially.
PAGE_VERDICTS_SQL = """
WITH parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT *,
       CASE WHEN '.' || host LIKE '%.www.example.com' AND path LIKE '/en/%' THEN 'www.example.com/en/'
            WHEN '.' || host LIKE '%.example.com' AND path LIKE '/en/%' THEN 'example.com/en/'
            WHEN '.' || host LIKE '%.net' AND path LIKE '/es/%' THEN 'net/es/'
            WHEN '.' || host LIKE '%.net' AND path LIKE '/fr/%' THEN 'net/fr/'
            WHEN '.' || host LIKE '%.com' AND path LIKE '/%' THEN 'com/' END AS rule,
       if(rule IN ('example.com/en/', 'net/es/', 'net/fr/'), 'block', 'allow') AS verdict
FROM parsed
"""


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the ``host``, ``path``, best-matching ``rule`` (host and path concatenated) and ``verdict`` of each ``url``.

    ``rules`` has columns ``host``, ``path`` (empty or starting with a slash) and ``verdict``. Malformed rules and rules
    containing nulls are ignored. The longest rule takes precedence; ties go to the longer host, then to "block". If no
    rule matches, ``rule`` is null and the verdict is ``default``.

    The host is everything between the first "://" and the path, query or fragment, with ASCII letters lowercased. A URL
    that is null or lacks "://" gets an empty host and path. All rows are preserved, including duplicates. The four
    output columns are replaced if they exist. URLs can be any length. Empty input returns an empty DataFrame.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lower = "abcdefghijklmnopqrstuvwxyz"
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), r"://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    parsed = pages.drop("rule", "verdict").withColumns(
        {"host": F.translate(host, upper, lower), "path": path}
    )

    is_valid_rule = (
        ~F.col("host").contains("/")
        & F.col("path").rlike(r"\A(/|\z)")
        & F.col("verdict").isNotNull()
    )
    rules = rules.where(is_valid_rule).withColumn(
        "host", F.translate("host", upper, lower)
    )
    # Only generate suffixes and prefixes whose lengths occur in the rules. These sets stay small even with many rules.
    n_rules, label_counts, path_lengths = rules.agg(
        F.count("*"),
        F.collect_set(F.size(F.split("host", r"\."))),
        F.collect_set(F.length("path")),
    ).first()
    expression = F.concat("host", "path")
    precedence = F.struct(
        F.length(expression),
        F.length("host"),
        F.col("verdict") == "block",
        expression.alias("rule"),
        "verdict",
    )
    hashed_rules = rules.select(
        F.unhex(F.sha2(expression, 256)).alias("rule_digest"),
        precedence.alias("precedence"),
    )
    hashed_rules = hashed_rules.withColumn(
        "prefix", F.substring("rule_digest", 1, PREFIX_BYTES)
    )

    suffixes = F.array(
        *[F.substring_index("host", ".", -n) for n in label_counts]
    ).cast("array<string>")
    prefixes = F.array(*[F.substring("path", 1, n) for n in path_lengths]).cast(
        "array<string>"
    )
    candidates = (
        parsed.select("host", "path")
        .distinct()
        .withColumn("host_suffix", F.explode(F.array_distinct(suffixes)))
        .withColumn("path_prefix", F.explode(F.array_distinct(prefixes)))
        .select(
            "host",
            "path",
            F.unhex(F.sha2(F.concat("host_suffix", "path_prefix"), 256)).alias(
                "digest"
            ),
        )
        .withColumn("prefix", F.substring("digest", 1, PREFIX_BYTES))
    )
    if n_rules <= MAX_BROADCAST_RULES:
        prefix_matches = candidates.join(F.broadcast(hashed_rules), "prefix")
    else:
        salted_rules = hashed_rules.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(N_SALTS - 1)))
        )
        salted_candidates = candidates.withColumn(
            "salt", F.pmod(F.hash("host", "path"), F.lit(N_SALTS))
        )
        prefix_matches = salted_candidates.join(salted_rules, ["prefix", "salt"])
    verified_matches = prefix_matches.where(F.col("digest") == F.col("rule_digest"))
    best_matches = verified_matches.groupBy("host", "path").agg(
        F.max("precedence").alias("winner")
    )
    # Materialize first: joining directly to the aggregate stops Spark from splitting a hot URL's skewed partition.
    verdicts = materialize(
        best_matches.select("host", "path", "winner.rule", "winner.verdict")
    )
    pages_with_verdicts = parsed.join(verdicts, ["host", "path"], "left")
    return pages_with_verdicts.withColumn(
        "verdict", F.coalesce("verdict", F.lit(default))
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's best-matching rule and verdict using ``DEFAULT_RULES``."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    rules = spark.createDataFrame(
        DEFAULT_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(pages, rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )
