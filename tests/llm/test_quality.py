"""Test document statistics against brute force, and robust covariance estimates against NumPy."""

import random
import re
import unicodedata
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from loanlens.llm import quality, queries
from loanlens.llm.robust import (
    MinCovarianceEstimator,
    chi_square_cdf,
    chi_square_quantile,
    quartiles,
)
from loanlens.runtime import checkpoint_table, create_small_table
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    prose,
    with_clashing_columns,
    words,
)
from tests.support import sample_dir, sample_table, collect_sorted


def reference_quality_counts(text):
    tokens = words(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    covered = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 50 or 100 * len(covered) > 50 * len(tokens)
    repeated_lines = len(lines) - len(set(lines))
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbols,
        repeated_lines,
        len(covered),
        failed,
    )


def test_counts_and_base_rules_on_edge_case_rows(spark):
    distinct_words = [f"w{number}" for number in range(100)]
    rows = edge_case_rows() + [
        (1, " ".join(distinct_words[:49])),
        (2, " ".join(distinct_words[:50])),
        (3, " ".join(distinct_words[:75] + distinct_words[:25])),
        (4, " ".join(distinct_words[:74] + distinct_words[:25])),
        (5, "again " * 100_000),
    ]
    result = quality.evaluate_quality(
        with_clashing_columns(make_documents(spark, rows))
    ).collect()
    actual = [(*row[:6], row.base_failed) for row in result]
    assert Counter(actual) == Counter(
        (row[0], *reference_quality_counts(row[1])) for row in rows
    )
    assert {row.doc_id for row in result if row.base_failed} & {1, 2, 3, 4} == {1, 4}
    assert all(
        row.kept is False and row.distance is None for row in result if row.base_failed
    )
    assert all(row.kept for row in result if row.doc_id in (9100, 9101, 9102, -(2**63)))


def test_outlier_detection_is_per_source_and_robust_to_duplicates(spark):
    def make_table_text(seed):
        return " | ".join(words(prose(seed, 90)))

    rows = [(n, prose(n, 100), "en", "books") for n in range(40)]
    rows += [(n, make_table_text(n), "en", "tables") for n in range(100, 140)]
    rows += [(None, prose(50, 100), "en", "books"), (7, prose(7, 100), "en", "books")]
    outliers = [(n, make_table_text(0), "en", "books") for n in range(200, 300)]
    outliers += [
        (7, make_table_text(1), "en", "books"),
        (None, prose(51, 100), "en", "tables"),
        (8, None),
    ]
    docs = with_clashing_columns(make_documents(spark, rows + outliers))
    filtered = quality.drop_rejected(docs)
    assert filtered.columns == docs.columns
    assert Counter(row[:4] for row in filtered.collect()) == Counter(rows)


def test_filter_is_stable_across_cohort_sizes_and_detects_correlation_outliers(spark):
    def make_text(seed, n_capitals, n_periods):
        rng = random.Random(seed)
        tokens = re.findall("[a-z]+", prose(seed, 400).lower())
        for transform, count in [
            (str.capitalize, n_capitals),
            ("{}.".format, n_periods),
        ]:
            for position in rng.sample(range(400), count):
                tokens[position] = transform(tokens[position])
        return " ".join(tokens)

    rows = [
        (n, make_text(n, 15 + n % 80, 15 + n % 80), "en", "books") for n in range(240)
    ]
    rows.append((-1, make_text(999, 85, 20), "en", "books"))
    for size in (10, 29, 30):
        seeds = range(1000 * size, 1001 * size)
        rows += [
            (n, " | ".join(words(prose(n, 200))), "en", f"tables {size}") for n in seeds
        ]
    result = (
        quality.evaluate_quality(make_documents(spark, rows))
        .toPandas()
        .set_index("doc_id")
    )
    assert result.index[~result["kept"]].tolist() == [-1]
    books = result.loc[range(240)]
    outlier = result.loc[-1]
    assert all(
        books[name].min() < outlier[name] < books[name].max()
        for name in quality.COUNT_COLUMNS[5:]
    )


def test_small_cohorts_match_exhaustive_subset_search(spark):
    def extract_features(text):
        tokens = words(text)
        categories = Counter(unicodedata.category(c)[0] for c in text)
        counts = [
            categories["L"],
            sum(len(w) <= 3 for w in tokens),
            categories["P"] + categories["S"],
        ]
        counts.append(len(re.findall("[A-Z]+", text)))
        ratios = (np.array(counts) + 0.5) / [
            len(tokens),
            len(tokens),
            len("".join(tokens)),
            len(tokens),
        ]
        return np.rint(1000 * np.append(np.log(ratios[0]), np.sqrt(ratios[1:])))

    def make_cohort(seed, n_inliers):
        outliers = [prose(seed, 200).upper(), "$$$ ".join(words(prose(seed + 1, 200)))]
        return outliers + [prose(seed + 2 + n, 200) for n in range(n_inliers)]

    texts = [make_cohort(0, 10), make_cohort(100, 8)]
    cohorts = [
        np.array([extract_features(text) for text in cohort]) for cohort in texts
    ]
    q1, median, q3 = np.quantile(
        np.vstack(cohorts), [0.25, 0.5, 0.75], 0, method="inverted_cdf"
    )
    prior_cov = np.diag(np.maximum((q3 - q1) / 1.349, 1) ** 2)
    consistency = 0.6 / chi_square_cdf(chi_square_quantile(0.6, 4), 6)

    def estimate_cov(subset):
        return consistency * np.cov(np.transpose(subset), ddof=0) + 0.05**2 * prior_cov

    subsets = [
        min(
            combinations(cohort, round(0.6 * len(cohort))),
            key=lambda s: np.linalg.det(estimate_cov(s)),
        )
        for cohort in cohorts
    ]
    degrees_of_freedom = [len(subset) - 1 for subset in subsets]
    pooled_cov = np.average(list(map(estimate_cov, subsets)), 0, degrees_of_freedom)
    pooled_cov += 0.5 ** (sum(degrees_of_freedom) / 8) * (prior_cov - pooled_cov)
    expected = []
    for cohort, subset in zip(cohorts, subsets):
        centered = cohort - np.average(
            [np.mean(subset, 0), median], 0, [2 ** len(cohort) - 1, 1]
        )
        inv_cov = np.linalg.inv(
            np.average([estimate_cov(subset), pooled_cov], 0, [len(cohort), 30])
        )
        expected += np.sqrt(
            np.einsum("ij,jk,ik->i", centered, inv_cov, centered)
        ).tolist()

    rows = [
        (100 * s + n, text, "en", str(s))
        for s in (0, 1)
        for n, text in enumerate(texts[s])
    ]
    result = (
        quality.evaluate_quality(make_documents(spark, rows))
        .orderBy("doc_id")
        .toPandas()
    )
    assert result["kept"].tolist() == [distance <= 12 for distance in expected]
    assert result["doc_id"][~result["kept"]].tolist() == [0, 1, 100, 101]


def test_max_distance_is_inclusive(spark):
    single_doc = make_documents(spark, [(1, prose(1, 80))])
    result = quality.evaluate_quality(
        single_doc, quality.QualityRules(max_distance=0)
    ).first()
    assert result.distance == 0 and result.kept


def test_filter_agrees_with_quality_labels(spark):
    result = queries.quality_verdicts(spark, sample_dir("sf0.01"))
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
    labelled = result.toPandas().merge(sample_table("sf0.01", "labels").to_pandas())
    pass_rate = labelled[~labelled["base_failed"]].groupby("quality")["kept"].mean()
    assert pass_rate[0] <= 0.02 and pass_rate[1] >= 0.995


def test_estimate_is_fixed_point_and_robust_to_one_third_outliers(
    spark, many_partitions
):
    rng = np.random.default_rng(0)
    inliers = rng.multivariate_normal(
        [500, -200], [[90_000, 80_000], [80_000, 160_000]], 2000
    )
    points = np.rint(np.vstack([inliers, rng.normal([3000, -3000], 50, (1000, 2))]))
    df = create_small_table(
        spark, [(0, x) for x in points.tolist()], "cohort int, x array<double>"
    )
    estimator = MinCovarianceEstimator(floors=[1, 1], support=0.6)
    initial_centers = quartiles(df).selectExpr(
        "cohort", "0 AS start", "median AS center"
    )
    fitted = estimator.fit(checkpoint_table(df.repartition(3)), initial_centers)
    estimates = checkpoint_table(estimator.with_factor(fitted.drop("log_det")))
    log_det, center, (a, b, c) = estimates.select("log_det", "center", "factor").first()
    cov = np.array([[a * a, a * b], [a * b, b * b + c * c]])

    distances = np.einsum(
        "ij,jk,ik->i", points - center, np.linalg.inv(cov), points - center
    )
    nearest = np.argsort(distances)[:1800]
    consistency = 0.6 / chi_square_cdf(chi_square_quantile(0.6, 2), 4)
    assert nearest.max() < 2000
    assert log_det == pytest.approx(np.linalg.slogdet(cov)[1])
    np.testing.assert_allclose(center, points[nearest].mean(axis=0), atol=8)
    np.testing.assert_allclose(cov, consistency * np.cov(points[nearest].T), rtol=0.04)
    result = estimator.with_distance(df.join(estimates, "cohort")).select(
        "squared_distance"
    )
    np.testing.assert_allclose(np.ravel(collect_sorted(result)), np.sort(distances))


def test_chi_square_quantiles():
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)
    assert chi_square_quantile(0.5, 1) == pytest.approx(0.4549, abs=1e-4)


def test_handles_empty_input(spark):
    assert quality.drop_rejected(make_documents(spark, [])).collect() == []
