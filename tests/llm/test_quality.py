"""Test text statistics against a Python reference, and robust covariance fits against a known distribution."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from closebell.llm.covariance import fit_mcd, with_mahalanobis_distance
from closebell.llm.quality import BASE_STATISTICS, score_quality, text_statistics
from tests.builders import values
from tests.llm.texts import create_documents_df, generate_text, table


def compute_expected_metrics(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_python_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "é😀",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\v",
        "\xa0",
        "\x1c",
        "\0",
        "#",
        "<|>",
        "eightchr",
        "x" * 17,
    ]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(4, 16)], k=rng.randint(0, 150)))
        for _ in range(300)
    ]
    texts += [None, "", "a a a a", "w" * 1_000_000, generate_text(1, 200_000)]
    expected = [
        (doc_id, *compute_expected_metrics(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        values(
            text_statistics(create_documents_df(spark, enumerate(texts))),
            "doc_id",
            *BASE_STATISTICS,
        )
        == expected
    )


def test_mcd_tolerates_20_percent_outliers_and_recovers_covariance(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[4, 1.8], [1.8, 1]])
    inliers = rng.multivariate_normal([10, -5], covariance, 4_000)
    outliers = rng.normal([13, -7], 0.1, (1_000, 2))
    rows = (
        [(1, *point) for point in [*inliers, *outliers]]
        + [(2, *point) for point in inliers]
        + [(3, 1.0, 1.0)] * 9
    )
    points_df = table(spark, "scope long, x0 double, x1 double", rows)
    fits_df = fit_mcd(points_df, floors=[0.01, 0.01])
    contaminated_fit, clean_fit, constant_fit = fits_df.orderBy("scope").collect()
    cholesky_factor = np.array([[clean_fit.l0_0, 0], [clean_fit.l1_0, clean_fit.l1_1]])
    assert cholesky_factor @ cholesky_factor.T == pytest.approx(covariance, rel=0.1)
    assert (
        contaminated_fit.n,
        contaminated_fit.mean0,
        contaminated_fit.mean1,
    ) == pytest.approx((5_000, 10, -5), abs=0.15)
    assert (constant_fit.l0_0, constant_fit.l1_1) == pytest.approx((0.01, 0.01))
    assert (
        1_000
        <= with_mahalanobis_distance(points_df, fits_df, 2)
        .filter("distance > 4")
        .count()
        < 1_020
    )


@pytest.mark.parametrize("salted", [False, True])
def test_scores_documents_relative_to_peer_group(spark, request, salted):
    if salted:
        request.getfixturevalue("without_broadcasts")

    def generate_tabular_text(seed: int) -> str:
        return generate_text(seed, 80).replace(" ", "| ")

    rows = [(n, generate_text(n, 60 + n), "xx", "stories") for n in range(200)]
    rows += [(200 + n, generate_tabular_text(n), "xx", None) for n in range(40)]
    rows += [
        (300, generate_tabular_text(300), "xx", "stories"),
        (301, generate_text(301, 90).upper(), "xx", "stories"),
    ]
    rows += [
        (302, generate_tabular_text(302), "xx", "rare"),
        (303, generate_text(303, 90), None, None),
        (None, generate_text(304, 50), "xx", "rare"),
    ]
    rows += [
        (400, generate_text(400, 49)),
        (401, "spam and eggs " * 30),
        (402, None),
        *[rows[240]] * 300,
    ]
    scored_rows = values(
        score_quality(create_documents_df(spark, rows), min_peers=20),
        "doc_id",
        "base_failed",
        "kept",
    )
    assert len(scored_rows) == len(rows)
    rejected = {
        (doc_id, base_failed)
        for doc_id, base_failed, is_kept in scored_rows
        if not is_kept
    }
    assert rejected == {
        (300, False),
        (301, False),
        (302, False),
        (400, True),
        (401, True),
        (402, True),
    }


@pytest.mark.parametrize(
    "rows, kept", [([], []), ([(1, generate_text(1, 50)), (2, "")], [False, True])]
)
def test_handles_too_few_documents_to_fit(spark, rows, kept):
    assert values(score_quality(create_documents_df(spark, rows)), "kept") == kept
