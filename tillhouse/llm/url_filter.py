"""URL filtering with allow and block rules on hosts and path prefixes.

With its labels reversed, a domain is a prefix of all its subdomains. Matching rules can therefore
be found with two range joins: one on hosts, and one on paths within each matched domain. Rules
are held in a DataFrame and can scale to many millions of rows.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.frames import join_results
from tillhouse.llm.prefix_join import composite_key, prefix_join
from tillhouse.session import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def make_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Build a rules DataFrame from a small list of (verdict, host, path) tuples."""
    rules_array = F.lit([list(rule) for rule in rules]).cast("array<array<string>>")
    rules_df = spark.range(1).select(F.explode(rules_array).alias("rule"))
    return rules_df.selectExpr(
        "rule[0] AS verdict", "rule[1] AS host", "rule[2] AS path"
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, the best matching ``rule`` and its ``verdict``.

    A rule (``verdict``, ``host``, ``path``) matches its host and all subdomains when its path is a
    prefix of the URL's path. The longest rule takes precedence; ties are broken by the longer
    host, then by block over allow. If no rule matches, ``rule`` is null and the verdict is
    ``default``.

    A URL that is null or lacks ``://`` has an empty host and path. A null rule path is treated as
    empty; rules without a host or a valid verdict are ignored. Duplicate pages get the same result.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"The default verdict is {ALLOW} or {BLOCK}, not {default}")
    parsed = pages.withColumns(_parse_host_and_path())
    verdicts = _resolve_rules(parsed.select("host", "path"), rules)
    joined = join_results(parsed, F.struct("host", "path"), verdicts)
    return joined.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def drop_blocked_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Drop pages that ``apply_url_rules`` would block, leaving the rest unchanged."""
    url_columns = [
        column.alias(name) for name, column in _parse_host_and_path().items()
    ]
    blocked = _resolve_rules(pages.select(*url_columns), rules).filter(
        F.col("verdict") == BLOCK
    )
    return join_results(pages, F.struct(*url_columns), blocked.select("key"), "anti")


def _parse_host_and_path() -> dict[str, Column]:
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    return {
        "host": _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)),
        "path": F.regexp_extract(url, _HOST_AND_PATH, 2),
    }


def _resolve_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    rules = (
        rules.filter((F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK))
        .groupBy(
            _ascii_lower(F.col("host")).alias("domain"),
            F.coalesce("path", F.lit("")).alias("stem"),
        )
        .agg(F.max("verdict").alias("verdict"))
    )
    # Include both host and path in the join keys to spread a hot host or path across many ranges.
    domain_matches = prefix_join(
        urls.distinct().withColumn("key", composite_key(_reverse_host("host"), "path")),
        rules.select("domain")
        .distinct()
        .withColumn("key", composite_key(_reverse_host("domain"))),
    )
    rule_matches = prefix_join(
        domain_matches.select(
            "host", "path", composite_key("domain", "path", "host").alias("key")
        ),
        rules.withColumn("key", composite_key("domain", "stem")),
    ).withColumn("rule", F.concat("domain", "stem"))
    precedence = F.struct(F.length("rule"), F.length("domain"))
    return materialize(
        rule_matches.groupBy(F.struct("host", "path").alias("key"))
        .agg(F.max_by(F.struct("rule", "verdict"), precedence).alias("best"))
        .select("key", "best.*")
    )


def _reverse_host(host_column: str) -> Column:
    """Reverse a host's labels and append a dot: ``www.example.com`` -> ``com.example.www.``"""
    return F.concat(
        F.array_join(F.reverse(F.split(host_column, r"\.")), "."), F.lit(".")
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
