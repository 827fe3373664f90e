"""Validation rules and the split of a batch into valid and rejected rows.

A rule is a name and a boolean Column.  A row fails a rule when the rule is
false *or NULL*, so an unknown value can never slip through as "neither valid
nor rejected".  Failed rule names are collected, in rule order, into a
``reject_reasons`` array; a row is valid when that array is empty.  Routing is
one projection over the batch, with no join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Email addresses must match this pattern after cleansing.  The domain needs
# no dot, so ``a@localhost`` passes.
EMAIL_PATTERN = r"^[A-Za-z0-9+_.-]+@[A-Za-z0-9.-]+$"

REASONS = "reject_reasons"


@dataclass(frozen=True)
class Rule:
    """A named check; ``name`` is what the quarantine records on failure."""

    name: str
    check: Column


def require_not_null(c: str) -> Rule:
    """The column is not NULL; empty strings pass."""
    return Rule(c, F.col(c).isNotNull())


def require_positive(c: str) -> Rule:
    """Strictly above zero."""
    return Rule(c, F.col(c) > 0)


def require_non_negative(c: str) -> Rule:
    """Zero or more."""
    return Rule(c, F.col(c) >= 0)


def require_email(c: str) -> Rule:
    """Matches :data:`EMAIL_PATTERN`."""
    return Rule(c, F.col(c).rlike(EMAIL_PATTERN))


def require_in(c: str, values: Sequence) -> Rule:
    """The value is one of ``values``."""
    return Rule(c, F.col(c).isin(*values))


def reasons(rules: Sequence[Rule]) -> Column:
    """Names of the failed rules, in rule order; a NULL result fails."""
    if not rules:
        return F.array().cast("array<string>")
    passed = [F.coalesce(r.check, F.lit(False)) for r in rules]
    failed = F.array_compact(F.array(*[F.when(~ok, F.lit(r.name)) for ok, r in zip(passed, rules)]))
    # Most rows pass every rule, and only the others need a list built.
    return F.when(reduce(and_, passed), F.array().cast("array<string>")).otherwise(failed)


def with_reasons(df: DataFrame, rules: Sequence[Rule], extra: Column | None = None) -> DataFrame:
    """Add ``reject_reasons``; ``extra`` may force reasons of its own first
    (an array column), for rows judged before the rules run."""
    col = reasons(rules)
    if extra is not None:
        col = F.array_distinct(F.concat(extra, col))
    return df.withColumn(REASONS, col)


def split_valid(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """Route rows by the conjunction of ``rules``: (valid rows without the
    reasons column, rejected rows with it)."""
    judged = with_reasons(df, rules)
    valid = judged.where(F.size(REASONS) == 0).drop(REASONS)
    rejected = judged.where(F.size(REASONS) > 0)
    return valid, rejected
