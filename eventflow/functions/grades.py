"""Verdict expressions shared by the quality gates."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

SEVERITIES = ["INFO", "WARNING", "ERROR"]
STATUSES = ["OK", "WARNING", "ERROR"]


def grade_ratio(current: Column, baseline: Column, warn_pct: int = 5, fail_pct: int = 20) -> Column:
    """OK / WARNING / ERROR on the relative change, compared exactly in integers.

    ``ERROR`` if 100*|cur - base| > fail*base, ``WARNING`` if > warn*base;
    both bounds are strict (1000 -> 1200 is a WARNING, 1201 an ERROR). Nothing
    is a change against a base of 0.
    """
    change = F.abs(current - baseline) * 100
    return (F.when(baseline == 0, F.lit("OK"))
            .when(change > baseline * fail_pct, F.lit("ERROR"))
            .when(change > baseline * warn_pct, F.lit("WARNING"))
            .otherwise(F.lit("OK")))


def delta_pct(current: Column, baseline: Column) -> Column:
    """|cur - base| / base * 100, or 0.0 when the base is 0."""
    return F.coalesce(F.try_divide(F.abs(current - baseline) * 100.0, baseline), F.lit(0.0)).cast("double")


def severity_rank(severity: Column) -> Column:
    """INFO < WARNING < ERROR as 1, 2, 3 (text order would be wrong); else null."""
    return F.array_position(F.array(*[F.lit(s) for s in SEVERITIES]), severity).cast("int")


def status_rank(status: Column) -> Column:
    return F.array_position(F.array(*[F.lit(s) for s in STATUSES]), status).cast("int")


def worst_status(*statuses: Column) -> Column:
    """Worst of the non-null verdicts: ERROR above WARNING above OK."""
    ranks = F.greatest(*[status_rank(s) for s in statuses])
    return F.get(F.array(*[F.lit(s) for s in STATUSES]), ranks - 1)


def status_to_severity(status: Column) -> Column:
    return F.when(status == "OK", F.lit("INFO")).otherwise(status)
