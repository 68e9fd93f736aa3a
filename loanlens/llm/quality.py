"""Filter out documents whose statistics are outliers for their language and source.

Fixed thresholds only suit one kind of text. Instead, each cohort's baseline comes from a robust
estimate that tolerates a large minority of low-quality documents. Everything runs as SQL
expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    explode,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    md5,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    unhex,
)

from loanlens.functions.text import quoted
from loanlens.llm.frames import (
    WORD_PATTERN,
    pack_carry_columns,
    index_array,
    unpack_carry_columns,
    words,
)
from loanlens.llm.robust import MinCovarianceEstimator, quartiles
from loanlens.runtime import broadcast_if_small, checkpoint_table

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_short_words",
    "n_letters",
    "n_marks",
    "n_capital_runs",
)

# Log and square root transforms make the distributions roughly symmetric. Most clean documents have
# no symbols, duplicate lines or repeated words, so those counts have no variance to fit. Symbols
# are included in `n_marks` instead, and repetition is handled by the base rules.
STATISTICS = (
    "ln((n_letters + 0.5D) / n_words)",
    "sqrt((n_short_words + 0.5D) / n_words)",
    "sqrt((n_marks + 0.5D) / word_chars)",
    "sqrt((n_capital_runs + 0.5D) / n_words)",
)
RESOLUTION = 1000
SHORT_WORD_CHARS = 3

# The interquartile range of a standard normal, and the fraction of the corpus standard deviation
# used as a floor to keep every cohort's scatter matrix nonsingular.
NORMAL_IQR, FLOOR_SHARE = 1.349, 0.05


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    A document fails the base rules if it has fewer than `min_words` words, or more than
    `max_repeat_percent` of its words are in repeated trigrams. Other documents are rejected if their
    distance exceeds `max_distance`, which is set well above any normal quantile because short texts
    vary more than long ones. `support` is the fraction of a cohort assumed to be inliers.

    Each cohort is fitted and then shrunk towards its family: the cohorts that differ from it only
    in the last column of `cohorts`. The family's scatter has the weight of `prior_documents`
    documents from the cohort.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    cohorts: Sequence[str] = ("lang", "source")
    support: float = 0.6
    prior_documents: int = 30
    max_distance: float = 12.0


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's `carry` columns with `COUNT_COLUMNS`, `base_failed`, `kept` and `distance`.

    `distance` is the Mahalanobis distance from the cohort's minimum covariance determinant
    estimate, or null if the base rules fail. A document exactly at a threshold is kept. Null or
    empty text has no words and fails. A null language or source forms its own cohort. Duplicates
    count once in the fit so they can't dominate the baseline, and all get the same result. Texts
    are measured in full, in O(n log n) time. Empty input returns no rows. Output columns overwrite
    carry columns of the same name.
    """
    keys = [col(quoted(name)).cast("string") for name in rules.cohorts]
    inputs = pack_carry_columns(
        docs, carry, text=col("text"), cohort=array(*keys).cast("array<string>")
    )
    too_repetitive = f"100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    vector_sql = ", ".join(
        f"rint({RESOLUTION} * {statistic})" for statistic in STATISTICS
    )
    doc_stats = checkpoint_table(
        _with_counts(inputs)
        .selectExpr(
            "*",
            f"n_words < {max(rules.min_words, 1)} OR {too_repetitive} AS base_failed",
        )
        .selectExpr("*", f"IF(base_failed, NULL, array({vector_sql})) AS x")
    )
    points = checkpoint_table(
        doc_stats.filter("NOT base_failed").select("cohort", "x").distinct()
    )
    family = F.slice("cohort", 1, max(len(keys) - 1, 0))
    # The null cohort represents the whole corpus.
    rollups = checkpoint_table(
        quartiles(points.withColumn("cohort", explode(array(family, lit(None)))))
    )
    stddevs = _robust_stddevs(rollups.filter("cohort IS NULL").first())
    estimator = MinCovarianceEstimator(
        [FLOOR_SHARE * stddev for stddev in stddevs], rules.support
    )

    family_medians = rollups.selectExpr("cohort AS family", "median AS usual")
    initial_centers = (
        quartiles(points).withColumn("family", family).join(family_medians, "family")
    )
    initial_centers = initial_centers.selectExpr(
        "cohort", "posexplode(array(usual, median)) AS (start, center)"
    )
    fitted = (
        estimator.fit(points, initial_centers)
        .withColumn("family", family)
        .join(family_medians, "family")
    )
    estimates = broadcast_if_small(
        _shrink_estimates(fitted, estimator, stddevs, rules.prior_documents)
    )
    scored = (
        estimator.with_distance(doc_stats.join(estimates, "cohort", "left"))
        .withColumn("distance", sqrt("squared_distance"))
        .withColumn(
            "kept", ~col("base_failed") & (col("distance") <= rules.max_distance)
        )
    )
    return unpack_carry_columns(
        scored, *COUNT_COLUMNS, "base_failed", "kept", "distance"
    )


def drop_rejected(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their columns.

    The join key is a digest of the id and every column the result depends on. This allows null or
    duplicate ids and avoids skew from duplicate texts.
    """
    key_struct = struct(*map(quoted, dict.fromkeys(["doc_id", "text", *rules.cohorts])))
    digest = unhex(md5(to_json(key_struct)))
    inputs = {name: col(quoted(name)) for name in ("text", *rules.cohorts)}
    rows = pack_carry_columns(docs, docs.columns, digest=digest, **inputs)
    rejected = (
        evaluate_quality(rows, rules, ["digest"]).filter("NOT kept").select("digest")
    )
    return unpack_carry_columns(
        rows.join(broadcast_if_small(rejected), "digest", "left_anti")
    )


def _with_counts(inputs: DataFrame) -> DataFrame:
    """Replace `text` with the `COUNT_COLUMNS` computed from it.

    Sorting a text's trigrams makes duplicates adjacent, so they can be found without comparing
    all pairs.
    """
    text = coalesce("text", lit(""))
    n_trigrams = greatest(size("words") - 2, lit(0))
    shifted = [
        F.slice("words", k + 1, n_trigrams).alias(name) for k, name in enumerate("abc")
    ]
    trigrams = sort_array(arrays_zip(*shifted, index_array(n_trigrams).alias("at")))

    def is_same_trigram(left: Column, right: Column) -> Column:
        return (
            (left["c"] == right["c"])
            & (left["b"] == right["b"])
            & (left["a"] == right["a"])
        )

    def word_positions(i: Column) -> Column:
        starts = [get("windows", i + offset)["at"] for offset in (0, 1)]
        return array(*(start + k for start in starts for k in range(3)))

    def count_matching_chars(pattern: str) -> Column:
        return col("n_chars") - length(regexp_replace(text, pattern, ""))

    dup_indices = F.filter(
        index_array(size("windows") - 1),
        lambda i: is_same_trigram(get("windows", i), get("windows", i + 1)),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": count_matching_chars(r"[#*$%&|<>]+"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": size(
            array_distinct(flatten(transform(dup_indices, word_positions)))
        ),
        "n_short_words": size(
            F.filter("words", lambda w: length(w) <= SHORT_WORD_CHARS)
        ),
        "n_letters": count_matching_chars(r"[\p{L}\p{M}]+"),
        "n_marks": count_matching_chars(r"[\p{P}\p{S}]+"),
        "n_capital_runs": regexp_count(text, lit(r"\p{Lu}+")),
    }
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return (
        inputs.withColumns(
            {"words": words(text), "lines": lines, "n_chars": length(text)}
        )
        .withColumn("windows", trigrams)
        .select(
            "carried",
            "cohort",
            *(counts[name].cast("long").alias(name) for name in COUNT_COLUMNS),
        )
    )


def _robust_stddevs(corpus: Row | None) -> list[float]:
    """Estimate each statistic's standard deviation from its IQR, with a minimum of 1."""
    if corpus is None:
        return [1.0] * len(STATISTICS)
    return [
        max((high - low) / NORMAL_IQR, 1.0)
        for low, high in zip(corpus.lower, corpus.upper)
    ]


def _shrink_estimates(
    fitted: DataFrame,
    estimator: MinCovarianceEstimator,
    stddevs: Sequence[float],
    prior: int,
) -> DataFrame:
    """Shrink each cohort's estimate smoothly towards its `family`; larger cohorts shrink less.

    A tiny cohort may contain only outliers, so the family median (`usual`) gets a weight that halves
    with each document. The family scatter is pooled within cohorts, so between-cohort differences
    don't inflate it. When it is based on few documents, it falls back to the corpus `stddevs`.
    """
    dof = f"({estimator.n_trusted('n')} - 1)"
    fallback_weight = f"pow(0.5D, sum({dof}) / {2 * len(stddevs)})"
    pooled = (
        f"(1 - {fallback_weight}) * sum({dof} * scatter[{cell}]) / greatest(sum({dof}), 1)"
        f" + {fallback_weight} * {stddevs[i] ** 2 * (i == j)}D"
        for cell, (i, j) in enumerate(estimator.triangle)
    )
    family_scatter = fitted.groupBy("family").agg(
        expr(f"array({', '.join(pooled)}) AS lent")
    )

    def blend(column: str, target: str, weight: str) -> str:
        return f"zip_with({column}, {target}, (a, b) -> a + {weight} * (b - a)) AS {column}"

    return estimator.with_factor(
        fitted.join(family_scatter, "family").selectExpr(
            "cohort",
            blend("center", "usual", "pow(0.5D, n)"),
            blend("scatter", "lent", f"{prior} / ({prior} + n)"),
        )
    )
