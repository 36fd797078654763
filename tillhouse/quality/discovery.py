"""Infer validation rules from historical deliveries and validate new deliveries against them.

There are five rule kinds: ``REQUIRED`` (not null), ``FORMAT`` (allowed patterns), ``VALUES``
(allowed values), ``RANGE`` (bounds) and ``DEPENDENCY`` (functional dependency). Historical data
is dirty too, so a rule only has to fit most records and is stored with its violation rate.
"""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_date
from tillhouse.functions.parsing import parse
from tillhouse.functions.text import normalise_name
from tillhouse.operators.lookup import Lookup
from tillhouse.operators.running import with_running_sums
from tillhouse.schemas import ORDER_FIELDS
from tillhouse.session import checkpoint
from tillhouse.sources.table import Table

# Fraction of historical records that a value list or each range bound must cover.
COVERAGE = 0.99
# Minimum fraction of historical records that must match a rule or type for it to be accepted.
CONFIDENCE = 0.95
# Minimum fraction of historical records whose determinant maps to an accepted dependent value.
MIN_DEPENDENCY_COVERAGE = 0.75
# A field whose ratio of distinct values to records exceeds this is treated as an identifier.
IDENTIFIER_SHARE = 0.5
MIN_OCCURRENCES = 2
MIN_KEY_RECORDS = 10
# Alert when a delivery's violation count has a probability below 1 / ALERT_ODDS by chance.
ALERT_ODDS = 10_000
MAX_EXAMPLES = 5

_RULE_KEYS = ["kind", "column_name", "given_column"]
_RULE_KEY_SCHEMA = dict.fromkeys(_RULE_KEYS, "string")
_LEARNED_RULES_SCHEMA = {
    **_RULE_KEY_SCHEMA,
    "description": "string",
    "low": "double",
    "high": "double",
    "past_records": "bigint",
    "past_violation_rate": "double",
}
_ACCEPTED_VALUES_SCHEMA = {**_RULE_KEY_SCHEMA, "given": "string", "value": "string"}


class CandidateRule(NamedTuple):
    """A rule to evaluate. ``given_column`` is only set for dependencies and date ranges."""

    kind: str
    column_name: str
    given_column: str = ""


class RuleStore:
    """Tables of learned ``rules`` and their ``accepted`` formats, values and value pairs."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.rules = Table(spark, f"{folder}/rules", _LEARNED_RULES_SCHEMA)
        self.accepted = Table(spark, f"{folder}/accepted", _ACCEPTED_VALUES_SCHEMA)

    def learn(self, history: DataFrame) -> None:
        """Infer rules from the records in ``history`` and overwrite the stored rules."""
        numeric_value = F.when(
            F.col("kind") == "RANGE", F.col("value").try_cast("double")
        )
        value_counts = _count_observed_values(
            history, _generate_candidate_rules(history)
        ).withColumn("number", numeric_value)
        running_sums = {"reached": F.col("records"), "place": F.lit(1)}
        order_by = ["number", F.desc("records"), "value"]
        cumulative_counts = with_running_sums(
            value_counts, [*_RULE_KEYS, "given"], order_by, running_sums
        )
        value_stats = checkpoint(
            cumulative_counts.withColumn("is_accepted", _is_accepted())
        )

        self.rules.overwrite(_select_confident_rules(value_stats))
        learned_rules = Lookup(self.rules.read().select(*_RULE_KEYS), *_RULE_KEYS)
        self.accepted.overwrite(
            learned_rules.join(value_stats.filter("is_accepted AND number IS NULL"))
        )

    def apply(self, new_records: DataFrame) -> DataFrame:
        """Return the checked record count, violation count and alert flag per delivery and rule."""
        rules = self.rules.read()
        accepted = self.accepted.read()
        candidates = [
            CandidateRule(*rule) for rule in rules.select(*_RULE_KEYS).collect()
        ]
        value_counts = Lookup(rules, *_RULE_KEYS).join(
            _count_observed_values(new_records, candidates, ["source_file"])
        )

        known_keys = accepted.select(
            *_RULE_KEYS, "given", F.lit(True).alias("is_settled")
        ).distinct()
        allowed_values = accepted.withColumn("is_listed", F.lit(True))
        value_counts = Lookup(known_keys, *_RULE_KEYS, "given").join(
            value_counts, "left"
        )
        value_counts = Lookup(allowed_values, *_ACCEPTED_VALUES_SCHEMA).join(
            value_counts, "left"
        )

        is_range = F.col("kind") == "RANGE"
        is_out_of_range = (
            ~F.col("value").try_cast("double").between(F.col("low"), F.col("high"))
        )
        is_violation = F.when(is_range, is_out_of_range).otherwise(
            F.isnull("is_listed")
        )
        return (
            value_counts.filter(is_range | F.col("is_settled"))
            .groupBy("source_file", *_RULE_KEYS, "description", "past_violation_rate")
            .agg(
                F.sum("records").alias("checked_records"),
                F.sum(F.when(is_violation, F.col("records")).otherwise(0)).alias(
                    "violations"
                ),
            )
            .withColumn("alert", _should_alert())
            .withColumn("given_column", F.nullif("given_column", F.lit("")))
        )


def _parse_number(name: str) -> Column:
    return F.nanvl(parse(F.trim(name), "double"), F.lit(None))


def _parse_date(name: str) -> Column:
    return parse(F.trim(name), "date")


def _generate_candidate_rules(records: DataFrame) -> list[CandidateRule]:
    """Generate candidate rules from column statistics collected in a single aggregation.

    Dates and ids grow over time, so date ranges use days before ingestion and ids get no range.
    """
    statistics = records.agg(
        *(
            F.struct(
                F.count(name).alias("present"),
                F.hll_sketch_estimate(F.hll_sketch_agg(name)).alias("distinct"),
                F.count(_parse_number(name)).alias("numbers"),
                F.count(_parse_date(name)).alias("days"),
            )
            for name in ORDER_FIELDS
        )
    ).first()

    candidates = []
    low_cardinality_fields = []
    categorical_fields = []
    for name, field_stats in zip(ORDER_FIELDS, statistics, strict=True):
        candidates += [CandidateRule("REQUIRED", name), CandidateRule("FORMAT", name)]
        is_low_cardinality = (
            field_stats.distinct <= IDENTIFIER_SHARE * field_stats.present
        )
        if is_low_cardinality:
            low_cardinality_fields.append(name)
        if field_stats.days > field_stats.present / 2:
            candidates.append(CandidateRule("RANGE", name, "ingested_at"))
        elif field_stats.numbers > field_stats.present / 2:
            if not name.endswith("_id"):
                candidates.append(CandidateRule("RANGE", name))
        elif is_low_cardinality:
            categorical_fields.append(name)
            candidates.append(CandidateRule("VALUES", name))
    pairs = itertools.product(categorical_fields, low_cardinality_fields)
    return candidates + [CandidateRule("DEPENDENCY", a, b) for a, b in pairs if a != b]


def _count_observed_values(
    records: DataFrame, rules: Sequence[CandidateRule], group_by: Sequence[str] = ()
) -> DataFrame:
    """Count ``records`` per rule, ``given`` value and observed ``value``.

    Identical strings are pre-aggregated so that regexes and parsers run once per distinct value.
    """
    rules_by_columns = defaultdict(list)
    for rule in rules or [CandidateRule("REQUIRED", ORDER_FIELDS[0])]:
        rules_by_columns[f"{rule.column_name}, {rule.given_column or 'NULL'}"].append(
            list(rule)
        )
    stack_args = ", ".join(
        f"{index}, {columns}" for index, columns in enumerate(rules_by_columns)
    )
    determinant = F.when(
        F.col("kind") == "DEPENDENCY", normalise_name("given_text")
    ).otherwise("")
    return (
        records.withColumn("ingested_at", utc_date("ingested_at").cast("string"))
        .selectExpr(
            *group_by,
            f"stack({len(rules_by_columns)}, {stack_args}) AS (subject, text, given_text)",
        )
        .groupBy(*group_by, "subject", "text", "given_text")
        .count()
        .withColumn(
            "rule", F.explode(F.lit(list(rules_by_columns.values()))[F.col("subject")])
        )
        .withColumns(
            {name: F.col("rule")[index] for index, name in enumerate(_RULE_KEYS)}
        )
        .groupBy(
            *group_by,
            *_RULE_KEYS,
            determinant.alias("given"),
            _observed_value().alias("value"),
        )
        .agg(F.sum("count").alias("records"))
        .dropna(subset=["given", "value"])
    )


def _observed_value() -> Column:
    """Derive the value each rule ``kind`` checks from a field's ``text``; null if there is none."""
    kind = F.col("kind")
    format_pattern = F.regexp_replace(
        F.regexp_replace("text", r"\p{L}+", "A"), "[0-9]+", "9"
    )
    days_before = F.date_diff(_parse_date("given_text"), _parse_date("text"))
    return (
        F.when(
            kind == "REQUIRED", F.when(F.isnull("text"), "missing").otherwise("present")
        )
        .when(kind == "FORMAT", format_pattern)
        .when(kind != "RANGE", normalise_name("text"))
        .when(F.col("given_column") == "", _parse_number("text").cast("string"))
        .otherwise(days_before.cast("string"))
    )


def _is_accepted() -> Column:
    """Return whether a rule accepts a value, based on its frequency and cumulative count."""
    kind = F.col("kind")
    record_count = F.col("records")
    cumulative_count = F.col("reached")
    total = F.col("reached_total")
    within_coverage = cumulative_count - record_count < COVERAGE * total
    return (
        F.when(kind == "REQUIRED", F.col("value") == "present")
        .when(
            kind == "RANGE",
            within_coverage & (cumulative_count > (1 - COVERAGE) * total),
        )
        .when(
            kind == "DEPENDENCY",
            (record_count >= CONFIDENCE * total) & (total >= MIN_KEY_RECORDS),
        )
        .otherwise(within_coverage & (record_count >= MIN_OCCURRENCES))
    )


def _select_confident_rules(value_stats: DataFrame) -> DataFrame:
    def when_accepted(column: Column | str) -> Column:
        return F.when(
            F.col("is_accepted"), F.col(column) if isinstance(column, str) else column
        )

    kind = F.col("kind")
    is_example = (F.col("place") <= MAX_EXAMPLES) & kind.isin("FORMAT", "VALUES")
    examples = F.collect_list(
        when_accepted(F.when(is_example, F.struct("place", "value")))
    )
    rule_stats = value_stats.groupBy(*_RULE_KEYS).agg(
        F.sum("records").alias("seen"),
        F.sum(when_accepted("records")).alias("kept"),
        F.sum(when_accepted("reached_total")).alias("settled"),
        F.count_if("is_accepted").alias("entries"),
        F.min(when_accepted("number")).alias("low"),
        F.max(when_accepted("number")).alias("high"),
        (F.min(when_accepted("value")) != F.max(when_accepted("value"))).alias(
            "varies"
        ),
        F.array_join(F.sort_array(examples)["value"], " | ").alias("examples"),
    )
    is_dependency = kind == "DEPENDENCY"
    checked_count = F.when(is_dependency, F.col("settled")).otherwise(F.col("seen"))
    dependency_holds = F.col("varies") & (
        F.col("settled") >= MIN_DEPENDENCY_COVERAGE * F.col("seen")
    )
    confident_rules = rule_stats.filter(
        (F.col("kept") >= CONFIDENCE * checked_count)
        & (dependency_holds | ~is_dependency)
    )
    # Additive smoothing keeps the rate above zero for rules with no historical violations.
    violation_rate = (checked_count - F.col("kept") + 0.5) / (checked_count + 1)
    return confident_rules.withColumns(
        {
            "description": _rule_description(),
            "past_records": checked_count,
            "past_violation_rate": violation_rate,
        }
    )


def _rule_description() -> Column:
    kind, fmt = F.col("kind"), F.format_string
    description = (
        F.when(kind == "REQUIRED", "is present")
        .when(
            kind == "FORMAT",
            fmt("has one of %d forms, led by: %s", "entries", "examples"),
        )
        .when(
            kind == "VALUES",
            fmt("is one of %d values, led by: %s", "entries", "examples"),
        )
        .when(
            kind == "DEPENDENCY",
            fmt("follows from %s (%d pairs)", "given_column", "entries"),
        )
        .when(F.col("given_column") == "", fmt("is from %s to %s", "low", "high"))
        .otherwise(fmt("is %.0f to %.0f days before %s", "low", "high", "given_column"))
    )
    return F.concat_ws(" ", "column_name", description)


def _should_alert() -> Column:
    """Return whether violations significantly exceed the historical rate (Chernoff bound)."""
    observed = F.col("violations")
    expected = F.col("past_violation_rate") * F.col("checked_records")
    chernoff_exponent = observed * F.ln(observed / expected) - (observed - expected)
    return F.when(
        observed > 2 * expected, chernoff_exponent > math.log(ALERT_ODDS)
    ).otherwise(False)
