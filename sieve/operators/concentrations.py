"""Groups of rows in which the failures of a rule concentrate.

Every row belongs to one group per attribute and to one per pair of attributes. Rows
are first counted by all attributes together, so what is spread over the groups no
longer grows with the table, only with the combinations of attribute values in it.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sieve.functions.rules import Rule, failed

COUNT = "decimal(18,0)"  # exact products of two counts


def _groups_of_row(attributes: Sequence[str]) -> Column:
    """The groups that a row with these attributes belongs to, values as text."""
    places = range(len(attributes))
    sets = [(i, None) for i in places] + list(combinations(places, 2))

    def value(place: int | None) -> Column:
        return F.lit(None).cast("string") if place is None else F.col(attributes[place]).cast("string")

    return F.array(
        *[
            F.struct(
                F.lit(i).alias("place_1"), value(i).alias("value_1"),
                F.lit(j).cast("int").alias("place_2"), value(j).alias("value_2"),
            )
            for i, j in sets
        ]
    )


def failure_concentrations(
    flagged: DataFrame, rules: Sequence[Rule], attributes: Sequence[str], most: int = 5
) -> DataFrame:
    """Per rule the ``most`` groups with the largest excess of failures.

    A group is all rows that share the value of one attribute, or of two; NULL is a
    value. Its excess is the number of failures above what the rule's overall failure
    share would give. A group of two attributes counts only if its share of failures is
    above that of both attributes alone. Rules without failures have no rows. Ties go
    to groups of one attribute, then by the order of ``attributes``, then by value.
    """
    key = ["place_1", "value_1", "place_2", "value_2"]
    names = [f"failed_{place}" for place in range(len(rules))]
    failures = [F.count_if(failed(rule.flag)).alias(name) for rule, name in zip(rules, names)]
    combined = flagged.groupBy(*attributes).agg(F.count(F.lit(1)).alias("n_rows"), *failures)
    groups = (
        combined.select("n_rows", *names, F.inline(_groups_of_row(attributes)))
        .groupBy(*key)
        .agg(*[F.sum(name).alias(name) for name in ["n_rows", *names]])
        .select(*key, "n_rows", F.array(*names).alias("failures"))
    )

    # The one-attribute group of either side comes from a window over its pairs.
    single = F.col("place_2").isNull()
    alone = F.when(single, F.struct("n_rows", "failures"))
    second = [F.when(single, F.col("place_1")).otherwise(F.col("place_2")).alias("place")]
    second.append(F.when(single, F.col("value_1")).otherwise(F.col("value_2")).alias("value"))
    sides = {
        "side_1": F.max(alone).over(Window.partitionBy("place_1", "value_1")),
        "side_2": F.max(alone).over(Window.partitionBy(*second)),
    }
    rule_names = F.array(*[F.lit(rule.name) for rule in rules])
    by_rule = groups.withColumns(sides).select(
        *key, "n_rows", "side_1", "side_2", F.posexplode("failures").alias("rule_place", "n_failed")
    )

    # Shares are compared by cross-multiplying whole numbers, so that ties are exact.
    def product(a: Column, b: Column) -> Column:
        return a.cast(COUNT) * b.cast(COUNT)

    def above(side: str) -> Column:
        in_side = F.get(F.col(f"{side}.failures"), F.col("rule_place"))
        return product(F.col("n_failed"), F.col(f"{side}.n_rows")) > product(in_side, F.col("n_rows"))

    rule = Window.partitionBy("rule_place")
    first = single & (F.col("place_1") == 0)  # the groups of one attribute hold every row once
    all_rows, all_failed = (F.sum(F.when(first, F.col(c))).over(rule) for c in ("n_rows", "n_failed"))
    excess = product(F.col("n_failed"), F.col("all_rows")) - product(F.col("all_failed"), F.col("n_rows"))
    order = rule.orderBy(F.desc("excess"), F.col("place_2").isNotNull(), "place_1", "place_2", "value_1", "value_2")
    labels = F.array(*[F.lit(name) for name in attributes])
    return (
        by_rule.withColumns({"all_rows": all_rows, "all_failed": all_failed})
        .withColumn("excess", excess)
        .filter((F.col("excess") > 0) & (single | (above("side_1") & above("side_2"))))
        .withColumn("position", F.row_number().over(order))
        .filter(F.col("position") <= most)
        .select(
            F.get(rule_names, F.col("rule_place")).alias("rule"),
            "position",
            F.get(labels, F.col("place_1")).alias("attribute_1"),
            "value_1",
            F.get(labels, F.col("place_2")).alias("attribute_2"),
            "value_2",
            "n_rows",
            "n_failed",
        )
    )
