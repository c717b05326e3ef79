"""Which amount columns are sums or differences of others."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

AMOUNT = DecimalType(18, 6)
# Amounts are compared as whole millionths, which stay below 10^18. Two of them added never reach
# the marks that stand for NULL on either side of a comparison, and the marks differ.
NULL_LEFT, NULL_RIGHT = 9 * 10**18, 8 * 10**18
# One part in ten is enough to rule out what fails on more than a twentieth of all lines.
PARTS = 10

Rule = tuple[tuple[int, int], ...]


def candidate_rules(n_columns: int, width: int = 4) -> list[Rule]:
    """Every signed set of one to ``width`` columns, as (column, sign) pairs; the first sign is +."""
    return [
        tuple(zip(columns, (1, *signs)))
        for size in range(1, width + 1)
        for columns in combinations(range(n_columns), size)
        for signs in product((1, -1), repeat=size - 1)
    ]


def rule_text(rule: Rule, columns: list[str]) -> str:
    """``gsi + excise - nr`` for a rule over ``columns``."""
    first, *rest = rule
    return columns[first[0]] + "".join(f" {'+' if sign > 0 else '-'} {columns[i]}" for i, sign in rest)


def _count_rules(lines: DataFrame, rules: list[Rule]) -> DataFrame:
    """(rule, verificables, cumplen): lines with all columns of a rule, and those that add up to 0.

    A rule's first two columns are compared with the negated rest. Sums of one or two columns are
    shared by many rules, so each is computed once per batch.
    """
    shared = lines.sparkSession.sparkContext.broadcast(rules)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        checked, held = np.zeros(len(shared.value), np.int64), np.zeros(len(shared.value), np.int64)
        for batch in batches:
            amounts = batch.to_numpy(np.int64).T.copy()
            missing = amounts == NULL_LEFT
            amounts[missing] = 0
            sums: dict[tuple[Rule, int], tuple[np.ndarray, np.ndarray]] = {}

            def part(terms: Rule, side: int, mark: int) -> tuple[np.ndarray, np.ndarray]:
                if (terms, side) not in sums:
                    total, gap = np.zeros(len(batch), np.int64), np.zeros(len(batch), bool)
                    for i, sign in terms:
                        total += side * sign * amounts[i]
                        gap |= missing[i]
                    total[gap] = mark
                    sums[terms, side] = total, ~gap
                return sums[terms, side]

            for r, rule in enumerate(shared.value):
                left, left_known = part(rule[:2], 1, NULL_LEFT)
                right, right_known = part(rule[2:], -1, NULL_RIGHT)
                checked[r] += np.count_nonzero(left_known & right_known)
                held[r] += np.count_nonzero(left == right)
        yield pd.DataFrame({"rule": np.arange(len(checked)), "verificables": checked, "cumplen": held})

    return (
        lines.mapInPandas(count, "rule int, verificables long, cumplen long")
        .groupBy("rule").agg(F.sum("verificables").alias("verificables"), F.sum("cumplen").alias("cumplen"))
    )


def measure_rules(sales: DataFrame, min_percent: int = 95) -> DataFrame:
    """Smallest sets of amount columns that add up to 0, with + or - each, on almost all lines.

    Looks at every ``decimal(18,6)`` column and at up to four of them together. A rule is valid if
    it holds, without rounding, on at least ``min_percent`` % of the lines where none of its columns
    is NULL; rules that contain a smaller valid one are left out. Counts cover all lines: a tenth of
    them is checked against every rule, the rest only against rules that can still be valid. The
    number of rules depends on the columns alone, so the driver holds their counts. An empty table
    has no rules.
    """
    columns = [f.name for f in sales.schema.fields if f.dataType == AMOUNT]
    rules = candidate_rules(len(columns))
    amounts = sales.select(
        *[F.coalesce((F.col(c) * 1_000_000).cast("long"), F.lit(NULL_LEFT)).alias(c) for c in columns]
    )
    part = F.pmod(F.xxhash64(*columns), F.lit(PARTS))
    rest = amounts.where(part != 0)
    n_rest = rest.count()
    counts = {r.rule: (r.verificables, r.cumplen) for r in _count_rules(amounts.where(part == 0), rules).collect()}

    def can_hold(rule: int) -> bool:
        checked, held = counts.get(rule, (0, 0))
        return 100 * (held + n_rest) >= min_percent * (checked + n_rest)

    open_rules = [r for r in range(len(rules)) if can_hold(r)]
    for row in _count_rules(rest, [rules[r] for r in open_rules]).collect():
        rule = open_rules[row.rule]
        checked, held = counts.get(rule, (0, 0))
        counts[rule] = checked + row.verificables, held + row.cumplen

    valid = {r: counts[r] for r in open_rules if r in counts and 100 * counts[r][1] >= min_percent * counts[r][0] > 0}
    column_sets = {frozenset(i for i, _ in rules[r]) for r in valid}

    def smallest(rule: Rule) -> bool:
        own = [i for i, _ in rule]
        return not any(frozenset(s) in column_sets for size in range(1, len(own)) for s in combinations(own, size))

    found = [(rule_text(rules[r], columns), *n) for r, n in valid.items() if smallest(rules[r])]
    return sales.sparkSession.createDataFrame(found, "regla string, verificables long, cumplen long")
