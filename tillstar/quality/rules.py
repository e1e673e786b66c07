"""Row-level validation rules, written like SQL check constraints, and helpers to apply them."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASONS_TYPE = "array<struct<field:string,rule:string>>"


@dataclass(frozen=True)
class Rule:
    """A named SQL condition on one field. The rule fails if the condition is false or null."""

    field: str
    name: str
    condition: str


class ValidationResult(NamedTuple):
    """Each input row is in exactly one of `passed` and `failed`. Failed rows include `reasons`."""

    passed: DataFrame
    failed: DataFrame


def required(field: str) -> Rule:
    return Rule(field, "missing", f"{field} IS NOT NULL")


def max_length(field: str, width: int) -> Rule:
    return Rule(field, "too_long", f"{field} IS NULL OR length({field}) <= {width}")


def below(field: str, limit: int) -> Rule:
    return Rule(field, "overflow", f"{field} < {limit}")


def all_rules_pass(rules: Sequence[Rule]) -> Column:
    """Return a boolean column that is true if every rule passes, and is never null."""
    conditions = " AND ".join(f"({rule.condition})" for rule in rules) or "true"
    return F.expr(f"({conditions}) IS TRUE")


def build_single_reason(field: str | None, rule_name: str) -> Column:
    """Build a constant `reasons` column for rows that all fail the same rule."""
    return F.array(F.struct(F.lit(field), F.lit(rule_name))).cast(REASONS_TYPE)


def build_failure_reasons(rules: Sequence[Rule]) -> Column:
    """Build a `reasons` column listing each failing field once, with the first rule it fails."""
    when_clauses = dict.fromkeys((rule.field for rule in rules), "")
    for rule in rules:
        reason = f"array(struct('{rule.field}', '{rule.name}'))"
        when_clauses[
            rule.field
        ] += f" WHEN ({rule.condition}) IS NOT TRUE THEN {reason}"
    reasons = ", ".join(
        f"CASE {clauses} ELSE array() END" for clauses in when_clauses.values()
    )
    return F.expr(f"CAST(concat({reasons or 'array()'}) AS {REASONS_TYPE})")


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> ValidationResult:
    """Split `df` into passed and failed rows. Reasons are computed only for failed rows."""
    is_valid = all_rules_pass(rules)
    failed_df = df.filter(~is_valid).withColumn("reasons", build_failure_reasons(rules))
    return ValidationResult(df.filter(is_valid), failed_df)
