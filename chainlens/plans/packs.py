"""Analysis packs: several operators over the same inputs, reported by size and headline figures.

A pack is a list of (operator name, result DataFrame, {figure: aggregate}).
Each part becomes rows (operator, rows, figure, value) from one aggregate over
its result; the parts are unioned into one plan, so shared inputs (the clean
feed's shuffle) are computed once and reused by Spark's exchange reuse.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack_part(operator: str, result: DataFrame, figures: dict[str, Column]) -> DataFrame:
    a = result.agg(F.count(F.lit(1)).alias("_rows"), *[v.cast("double").alias(f"_f{i}")
                                                       for i, v in enumerate(figures.values())])
    rows = [F.struct(F.lit(operator).alias("operator"), F.col("_rows").cast("bigint").alias("rows"),
                     F.lit(name).alias("figure"), F.col(f"_f{i}").alias("value"))
            for i, name in enumerate(figures)]
    return a.select(F.explode(F.array(*rows)).alias("p")).select("p.*")


def run_pack(parts: list[tuple[str, DataFrame, dict[str, Column]]]) -> DataFrame:
    return reduce(DataFrame.unionByName, [pack_part(*p) for p in parts])


def count_true(c: str) -> Column:
    return F.count_if(F.col(c))


def total(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0.0))


def mean_or_zero(c: str) -> Column:
    return F.coalesce(F.avg(c), F.lit(0.0))


def distinct_with_null(c: str) -> Column:
    """Distinct values, a null counted once."""
    return F.count_distinct(F.col(c)) + F.max(F.col(c).isNull().cast("int"))


#: Operators by name: a function of its parameters that gives the result, and the figures to report.
Operators = dict[str, tuple[Callable[..., DataFrame], dict[str, Column]]]


def chosen_parameters(operators: Operators, pack: dict[str, dict[str, Any]],
                      choices: dict[str, dict[str, Any]]) -> dict[str, dict[str, Any]]:
    """The parameters of every operator in the pack: the caller's choice of each counts, else the pack's.

    Parameters named by neither keep the operator's default.  Unknown operators and parameters, and choices for
    operators outside the pack, are errors.
    """
    if unknown := sorted({*pack, *choices} - {*operators}):
        raise ValueError(f"unknown operators {unknown}; use some of {sorted(operators)}")
    if outside := sorted({*choices} - {*pack}):
        raise ValueError(f"parameters given for operators outside the pack: {outside}")
    chosen = {name: {**own, **choices.get(name, {})} for name, own in pack.items()}
    for name, values in chosen.items():
        known = inspect.signature(operators[name][0]).parameters
        if unknown := sorted({*values} - {*known}):
            raise ValueError(f"unknown parameters {unknown} of {name}; use some of {sorted(known)}")
    return chosen


def run_custom_pack(operators: Operators, pack: dict[str, dict[str, Any]], choices: dict[str, dict[str, Any]]) -> DataFrame:
    """Run the operators of a pack, given with its parameters, under the caller's choices."""
    chosen = chosen_parameters(operators, pack, choices)
    return run_pack([(name, operators[name][0](**values), operators[name][1]) for name, values in chosen.items()])
