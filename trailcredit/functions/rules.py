"""Ordered channel rules kept in a table.

A rule set is a list of rules in ``rule_order``; the lowest rule whose every
clause holds assigns its channel. A clause holds when any of its tests holds.
A rule without tests always holds, which is how a set ends with a catch-all.
Tests compare case-sensitively against the already lower-cased field, and a
NULL field fails every test except ``is_null``. A row without a clause
number is not a test. A test that cannot be evaluated (no field, an unknown
operation, or no operand where one is needed) never holds, so a clause made
only of such tests fails.

The rule table is configuration, not data: it is small and does not grow
with traffic. It is read once on the driver and compiled into a single
``CASE WHEN`` expression, which Spark evaluates in generated code next to
the scan, with no join and no Python.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ("source", "medium", "campaign")
OPS = ("equals", "contains", "starts_with", "ends_with", "is_null")


@dataclass
class Rule:
    order: int
    channel: str
    clauses: dict[int, list[tuple[str, str, str | None]]] = field(default_factory=dict)


def load_rules(rules: DataFrame, rule_set: str) -> list[Rule]:
    """Read one rule set into ordered ``Rule`` objects."""
    rows = (
        rules.where(F.col("rule_set") == F.lit(rule_set))
        .select("rule_order", "channel", "clause", "field", "op", "value")
        .collect()
    )
    if not rows:
        raise ValueError(f"rule set {rule_set!r} is empty")
    by_order: dict[int, Rule] = {}
    for r in rows:
        rule = by_order.setdefault(r["rule_order"], Rule(r["rule_order"], r["channel"]))
        if rule.channel != r["channel"]:
            raise ValueError(f"rule {r['rule_order']} of {rule_set!r} names two channels")
        if r["clause"] is None:
            continue
        rule.clauses.setdefault(r["clause"], []).append((r["field"], r["op"], r["value"]))
    return [by_order[k] for k in sorted(by_order)]


def _test(value: Column | None, op: str | None, operand: str | None) -> Column:
    if value is None or op not in OPS:
        return F.lit(False)
    if op == "is_null":
        return value.isNull()
    if operand is None:
        return F.lit(False)
    lit = F.lit(operand)
    if op == "equals":
        test = value == lit
    elif op == "contains":
        test = value.contains(lit)
    elif op == "starts_with":
        test = value.startswith(lit)
    else:
        test = value.endswith(lit)
    return F.coalesce(test, F.lit(False))


def rule_condition(rule: Rule, fields: dict[str, Column]) -> Column:
    cond = F.lit(True)
    for clause in sorted(rule.clauses):
        any_test = F.lit(False)
        for fname, op, operand in rule.clauses[clause]:
            any_test = any_test | _test(fields.get(fname), op, operand)
        cond = cond & any_test
    return cond


def channel_expr(
    rules: list[Rule],
    source: Column,
    medium: Column,
    campaign: Column,
    default: str = "(other)",
) -> Column:
    """The channel of ``(source, medium, campaign)`` under ``rules``."""
    fields = {"source": source, "medium": medium, "campaign": campaign}
    expr = None
    for rule in rules:
        cond = rule_condition(rule, fields)
        expr = F.when(cond, F.lit(rule.channel)) if expr is None else expr.when(cond, F.lit(rule.channel))
    return expr.otherwise(F.lit(default))


def classifier(rules_df: DataFrame, rule_set: str = "default") -> Callable[[Column, Column, Column], Column]:
    """A function ``(source, medium, campaign) -> channel Column``."""
    rules = load_rules(rules_df, rule_set)

    def classify(source: Column, medium: Column, campaign: Column) -> Column:
        return channel_expr(rules, source, medium, campaign)

    return classify
