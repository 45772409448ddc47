"""Quality rules: plain limits, and robust multivariate outliers.

Every text gets counts of words, symbols, repeated lines and repeated passages.
Two limits reject what is too short or mostly repeats itself. The rest is
compared with its like: per language and source, the centre and covariance of
the transformed counts are estimated by minimum covariance determinant, that is,
from the half of the documents that lie closest together, so that bad documents
cannot pull the estimate towards themselves. Documents far from their group's
centre, by Mahalanobis distance, are rejected.

Everything is built from DataFrame functions. Groups are only ever summed, so a
source with most of the documents is no burden for any task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.llm.documents import read_documents, store, store_for_join, whole_text

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
# What is measured, and a spread below which differences are not counted as odd.
FEATURES = {"word_length": 0.06, "symbol_share": 0.05, "repeat_share": 0.2, "line_share": 0.08}
# The half of a normal sample nearest to its centre has its covariance
# multiplied by this to estimate that of the whole, for four features.
HALF_TO_WHOLE = 2.11
# The squared distance that one in a million normal vectors of four features exceeds.
FARTHEST = 33.4
CONCENTRATION_STEPS = 3
MOST_BROADCAST_GROUPS = 50_000


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used there."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _windows(words: Column) -> Column:
    """A hash of each run of WINDOW_WORDS words."""
    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS),
        lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW_WORDS))),
    )
    return F.when(F.size(words) > WINDOW_WORDS, hashes).otherwise(F.array().cast("array<bigint>"))


def _covered_words(windows: Column) -> Column:
    """Words inside windows whose hash occurs twice or more."""
    placed = F.array_sort(
        F.transform(windows, lambda hashed, i: F.struct(hashed.alias("hash"), i.alias("at")))
    )

    def repeated_starts(ordered: Column) -> Column:
        # In order of hashes, a repeated one has an equal neighbour.
        return F.array_sort(
            F.array_compact(
                F.transform(
                    ordered,
                    lambda w, i: F.when(
                        F.coalesce(F.get(ordered, i - 1)["hash"] == w["hash"], F.lit(False))
                        | F.coalesce(F.get(ordered, i + 1)["hash"] == w["hash"], F.lit(False)),
                        w["at"],
                    ),
                )
            )
        )

    def covered(starts: Column) -> Column:
        steps = F.transform(
            starts, lambda at, i: F.least(F.get(starts, i + 1) - at, F.lit(WINDOW_WORDS))
        )
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    return F.when(
        F.size(F.array_distinct(windows)) < F.size(windows),
        bound(bound(placed, repeated_starts), covered),
    ).otherwise(0)


def add_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text by its counts, keeping all other columns.

    Adds ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``. Words
    are separated by ASCII white space. A NULL or empty text has none.
    """
    text = whole_text(text_col)
    words = F.array_remove(F.split(F.translate(text, SPACES, " " * len(SPACES)), " "), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(_without(line, SPACES)) > 0)
    by_words = bound(
        words,
        lambda w: F.struct(
            F.size(w).alias("n"), bound(_windows(w), _covered_words).alias("repeated")
        ),
    )
    counts = F.struct(
        by_words.alias("words"),
        F.length(_without(text, SPACES)).alias("chars"),
        (F.length(text) - F.length(_without(text, SYMBOLS))).alias("symbols"),
        bound(lines, lambda each: F.size(each) - F.size(F.array_distinct(each))).alias("lines"),
    )
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    return docs.select(*others, F.explode(F.array(counts)).alias("counts_")).select(
        *others,
        F.col("counts_.words.n").cast("long").alias("n_words"),
        F.col("counts_.chars").cast("long").alias("word_chars"),
        F.col("counts_.symbols").cast("long").alias("n_symbols"),
        F.col("counts_.lines").cast("long").alias("n_dup_lines"),
        F.col("counts_.words.repeated").cast("long").alias("n_repeat_words"),
    )


def _add_features(stats: DataFrame) -> DataFrame:
    """The transformed statistic vector of each document with words."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return (
        stats.withColumn("word_length", F.log(chars / words))
        .withColumn("symbol_share", F.sqrt(F.col("n_symbols") / chars))
        .withColumn("repeat_share", F.sqrt(F.col("n_repeat_words") / words))
        .withColumn("line_share", F.sqrt(F.col("n_dup_lines") / words))
    )


def _spread(rows: DataFrame, factor: float) -> DataFrame:
    """Per group: the mean vector and the triangular root of the covariance matrix."""
    names = list(FEATURES)
    sums = rows.groupBy("group_").agg(
        *(F.avg(n).alias(f"mean_{n}") for n in names),
        *(F.covar_pop(a, b).alias(f"c{i}{j}") for i, a in enumerate(names) for j, b in enumerate(names[: i + 1])),
    )
    for i, name in enumerate(names):
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}") * factor - sum(
                (F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0)
            )
            root = F.sqrt(rest + FEATURES[name] ** 2) if i == j else rest / F.col(f"l{j}{j}")
            sums = sums.withColumn(f"l{i}{j}", root)
    return sums.select(
        "group_",
        *(f"mean_{n}" for n in names),
        *(f"l{i}{j}" for i in range(len(names)) for j in range(i + 1)),
    )


def _add_distance(rows: DataFrame, spread: DataFrame) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance from the group's centre."""
    steps = []
    for i, name in enumerate(FEATURES):
        rest = F.col(name) - F.col(f"mean_{name}") - sum(
            (F.col(f"l{i}{k}") * step for k, step in enumerate(steps)), F.lit(0.0)
        )
        steps.append(rest / F.col(f"l{i}{i}"))
    distance = sum((step * step for step in steps), F.lit(0.0))
    return rows.join(spread, "group_", "left").select(*rows.columns, distance.alias("distance"))


def _nearest_half(rows: DataFrame) -> DataFrame:
    """Of each group, the documents no farther than its median distance."""
    middle = rows.groupBy("group_").agg(F.percentile_approx("distance", 0.5, 1_000).alias("middle"))
    middle = store_for_join(middle, "middles", MOST_BROADCAST_GROUPS)
    return rows.join(middle, "group_").filter("distance <= middle")


def robust_spread(rows: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimates per ``group_``.

    Starts from the distances to the medians and then repeats: estimate centre
    and covariance from the nearest half, measure all documents anew. Each step
    can only shrink the determinant. The estimates, one row per group, are
    stored after each step, so Spark knows their size when joining them.
    """
    names = list(FEATURES)
    medians = rows.groupBy("group_").agg(
        *(F.percentile_approx(n, 0.5, 1_000).alias(f"mean_{n}") for n in names)
    )
    from_median = sum(
        (((F.col(n) - F.col(f"mean_{n}")) / floor) ** 2 for n, floor in FEATURES.items()), F.lit(0.0)
    )
    measured = rows.join(store_for_join(medians, "medians", MOST_BROADCAST_GROUPS), "group_").select(
        *rows.columns, from_median.alias("distance")
    )
    for _ in range(CONCENTRATION_STEPS):
        spread = store_for_join(_spread(_nearest_half(measured), HALF_TO_WHOLE), "spread", MOST_BROADCAST_GROUPS)
        measured = _add_distance(rows, spread)
    return spread


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, the counts, ``base_failed``, ``distance`` and ``kept`` per document.

    Groups are pairs of ``lang`` and ``source``; NULL counts as an empty name. A
    document that fails a plain limit is not used for any estimate. In a group
    of one or of equal documents all distances are 0, so nothing is rejected.
    """
    group = F.concat_ws("\n", F.coalesce("lang", F.lit("")), F.coalesce("source", F.lit("")))
    stats = add_statistics(
        docs.select(F.col(id_col), F.col(text_col), group.alias("group_")), text_col
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    rows = store(_add_features(stats.withColumn("base_failed", failed)), "statistics")
    judged = _add_distance(rows, robust_spread(rows.filter("not base_failed")))
    near = F.coalesce(F.col("distance") <= FARTHEST, F.lit(True))
    return judged.withColumn("kept", ~F.col("base_failed") & near).drop("group_", *FEATURES)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judge_quality(read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )
