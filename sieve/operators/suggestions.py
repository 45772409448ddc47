"""Suggest quality rules for a table that has none yet, learned from its past batches.

What is usual is measured batch by batch, and the median over the batches decides, so
one bad delivery neither widens a limit nor hides a rule. Every suggestion is then
tried on all rows: it comes with the number of past rows that it would have failed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sieve.functions.rules import Rule, custom_rule
from sieve.operators.conform import SOURCE_FILE
from sieve.operators.flagging import flag_rules
from sieve.operators.scoring import TOTAL, percent, scorecard_by
from sieve.sources.profiles import distinct_values, percentiles

MOST_CODES = 20  # columns with more distinct values in a batch get a range instead
RARE = 0.001  # values below this share of a batch, at either end of a range, are unusual
SCHEMA = "rule string, dimension string, predicate string"
TIMES = (T.TimestampType, T.TimestampNTZType, T.DateType)


def _outward(value: float, up: bool) -> float:
    """The next number with two significant digits, so that limits are easy to read."""
    if value == 0:
        return 0.0
    step = math.floor(math.log10(abs(value))) - 1
    scaled = round(value / 10.0**step, 6)
    return float(f"{math.ceil(scaled) if up else math.floor(scaled)}e{step}")


def _literal(value: str, kind: T.DataType) -> str:
    if isinstance(kind, T.NumericType):
        return value
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _usual_codes(rows: DataFrame, fields: Sequence[T.StructField], batch: str) -> dict[str, list[str]]:
    """Values, as text, that are not rare in at least half of the batches."""
    if not fields:
        return {}

    def code(field: T.StructField) -> Column:
        value = F.col(f"`{field.name}`")
        fraction = isinstance(field.dataType, (T.DoubleType, T.FloatType))
        return (value + 0.0 if fraction else value).cast("string")  # -0.0 is 0.0

    cells = F.array(*[F.struct(F.lit(f.name).alias("name"), code(f).alias("code")) for f in fields])
    counts = rows.select(F.col(batch).alias("batch"), F.inline(cells)).groupBy("batch", "name", "code").count()
    sizes = counts.groupBy("batch", "name").agg(F.sum("count").alias("n"))
    batches = sizes.groupBy("name").agg(F.count(F.lit(1)).alias("batches"))
    usual = (
        counts.join(sizes, ["batch", "name"])
        .filter((F.col("count") >= RARE * F.col("n")) & ~F.col("code").isin("NaN", "Infinity", "-Infinity"))
        .groupBy("name", "code")
        .agg(F.count(F.lit(1)).alias("seen"))
        .join(batches, "name")
        .filter("2 * seen >= batches")
    )
    found: dict[str, list[str]] = {}
    for name, code in usual.select("name", "code").collect():  # at most 2 / RARE a column
        found.setdefault(name, []).append(code)
    return found


def suggest_rules(rows: DataFrame, batch: str = SOURCE_FILE, most_failed_pct: float = 5.0) -> DataFrame:
    """One row per suggested rule, with its SQL predicate and its failures so far.

    Suggested are: values that are always there, ranges of numbers, lists of codes, and
    the order of two times. Text with many values and columns whose names start with an
    underscore get none. A rule that more than ``most_failed_pct`` of all rows fail is
    not suggested. ``worst_batch`` is the batch with the largest share of failures.
    """
    fields = [f for f in rows.schema.fields if f.name != batch and not f.name.startswith("_")]
    numbers = [f for f in fields if isinstance(f.dataType, T.NumericType)]
    codes = [f for f in fields if isinstance(f.dataType, (T.NumericType, T.StringType))]
    orders = list(permutations([f.name for f in fields if isinstance(f.dataType, TIMES)], 2))
    column = {f.name: F.col(f"`{f.name}`") for f in fields}

    measures = {f"missing_{f.name}": 1 - F.count(column[f.name]) / F.count(F.lit(1)) for f in fields}
    measures |= {f"distinct_{f.name}": distinct_values(column[f.name], f.dataType) for f in codes}
    for f in numbers:
        ends = percentiles(column[f.name].cast("double"), [RARE, 1 - RARE])
        measures |= {f"low_{f.name}": F.get(ends, F.lit(0)), f"high_{f.name}": F.get(ends, F.lit(1))}
    measures |= {f"late_{a}_{b}": F.avg((column[a] > column[b]).cast("int")) for a, b in orders}
    by_batch = rows.groupBy(batch).agg(*[m.alias(name) for name, m in measures.items()])
    usual = by_batch.agg(*[F.median(f"`{name}`").alias(name) for name in measures]).first().asDict()

    def rarely(share: float | None) -> bool:
        return share is not None and share * 100 <= most_failed_pct

    coded = [f for f in codes if 0 < (usual[f"distinct_{f.name}"] or 0) <= MOST_CODES]
    values = _usual_codes(rows, coded, batch)
    found = [
        (f"{f.name}_not_null", "completeness", f"`{f.name}` IS NOT NULL")
        for f in fields
        if rarely(usual[f"missing_{f.name}"])
    ]
    for f in codes:
        name = f.name
        if f in coded:
            known = sorted(values.get(name, []), key=lambda v: (float(v), v) if f in numbers else (0, v))
            if known:
                listed = ", ".join(_literal(v, f.dataType) for v in known)
                found.append((f"{name}_known", "validity", f"`{name}` IN ({listed})"))
        elif f in numbers and all(math.isfinite(usual[f"{end}_{name}"] or 0) for end in ("low", "high")):
            if usual[f"low_{name}"] is not None:
                low, high = _outward(usual[f"low_{name}"], up=False), _outward(usual[f"high_{name}"], up=True)
                found.append((f"{name}_in_range", "validity", f"`{name}` BETWEEN {low} AND {high}"))
    found += [
        (f"{b}_not_before_{a}", "consistency", f"`{b}` >= `{a}`")
        for a, b in orders
        if rarely(usual[f"late_{a}_{b}"])
    ]
    suggested = rows.sparkSession.createDataFrame(found, SCHEMA)
    if not found:
        return suggested.selectExpr(
            "*", "0L AS failed_records", f"0L AS {TOTAL}", "0D AS failed_pct", "'' AS worst_batch", "0D AS worst_pct"
        )
    rules = [custom_rule(*rule) for rule in found]
    tried = scorecard_by(flag_rules(rows, rules), rules, [batch]).groupBy("rule").agg(
        F.sum("failed_records").alias("failed_records"),
        F.sum(TOTAL).alias(TOTAL),
        F.max(F.struct("failed_pct", F.col(batch).alias("worst"))).alias("worst"),
    )
    return (
        suggested.join(tried, "rule")
        .withColumns(
            {
                "failed_pct": percent("failed_records", TOTAL, 4),
                "worst_batch": F.when(F.col("worst.failed_pct") > 0, F.col("worst.worst")),
                "worst_pct": F.col("worst.failed_pct"),
            }
        )
        .filter(F.col("failed_pct") <= most_failed_pct)
        .drop("worst")
        .orderBy("rule")
    )


def accept(suggestions: DataFrame) -> list[Rule]:
    """The suggested rules, ready for a quality gate."""
    return [custom_rule(*row) for row in suggestions.select("rule", "dimension", "predicate").collect()]
