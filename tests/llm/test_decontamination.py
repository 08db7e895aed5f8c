"""Test decontamination on synthetic benchmark items, and Smith-Waterman against a reference implementation."""

import random

import numpy as np
import pytest

from closebell.llm import decontamination
from closebell.llm.decontamination import (
    drop_contaminated,
    flag_contaminated,
    smith_waterman,
)
from tests.builders import values
from tests.llm.texts import (
    create_documents_df,
    replace_words,
    sort_rows,
    generate_text,
    table,
)

ITEM = generate_text(1, 40)
OTHER = generate_text(2, 20)
BENCHMARK_ITEMS = [
    (1, ITEM),
    (1, ITEM),
    (2, OTHER),
    (3, OTHER),
    (None, generate_text(3, 20)),
    (4, None),
    (5, ""),
    (6, "ka lo"),
]
ITEM_WORDS = ITEM.split()

# Each case is a text followed by the expected item_id, score, start_word and end_word of its match.
CONTAMINATED_CASES = [
    (f"{generate_text(10, 300)} {ITEM} {generate_text(11, 50)}", 1, 1.0, 300, 340),
    ("“" + ITEM.upper().replace(" ", ",\n— ") + "”", 1, 1.0, 0, 40),
    (replace_words(ITEM, range(4, 36, 5)), 1, (2 * 33 - 7) / 80, 0, 40),
    (
        " ".join(
            [*ITEM_WORDS[:10], "one", "two", *ITEM_WORDS[10:25], *ITEM_WORDS[28:]]
        ),
        1,
        (2 * 37 - 5) / 80,
        0,
        39,
    ),
    (" ".join(ITEM_WORDS[5:18]), 1, 13 / 40, 0, 13),
    (f"{generate_text(12, 150_000)} {OTHER}", 2, 1.0, 150_000, 150_020),
    (generate_text(3, 20), None, 1.0, 0, 20),
]
CLEAN_TEXTS = [
    None,
    "",
    "ka lo",
    " ".join(ITEM_WORDS[5:17]),
    " ".join(reversed(ITEM_WORDS)),
    generate_text(13, 5_000),
]


def create_benchmark_df(spark, rows=BENCHMARK_ITEMS):
    return table(spark, "item_id long, text string", rows)


def test_flags_only_contaminated_documents_and_locates_matches(spark):
    rows = [
        *enumerate(text for text, *_ in CONTAMINATED_CASES),
        *enumerate(CLEAN_TEXTS, 100),
        (None, ITEM),
        (4, CONTAMINATED_CASES[4][0]),
    ]
    expected = [
        (doc_id, True, *match) for doc_id, (_, *match) in enumerate(CONTAMINATED_CASES)
    ]
    expected += [
        (doc_id, False, None, 0, None, None)
        for doc_id in range(100, 100 + len(CLEAN_TEXTS))
    ]
    expected += [(None, True, 1, 1.0, 0, 40), expected[4]]
    flagged_df = flag_contaminated(
        create_documents_df(spark, rows), create_benchmark_df(spark)
    )
    assert values(flagged_df.drop("n_items"), "*") == sort_rows(expected)
    assert values(flagged_df.filter("n_items > 1"), "doc_id", "n_items") == [(5, 2)]


def test_detects_item_present_in_most_documents(spark, without_broadcasts):
    leaked_text = replace_words(ITEM, [9, 19, 29])
    docs_df = create_documents_df(
        spark,
        [
            (n, f"{generate_text(100 + n, 30)} {leaked_text if n % 4 else ''}")
            for n in range(80)
        ],
    )
    clean_df = drop_contaminated(docs_df, create_benchmark_df(spark))
    assert clean_df.columns == docs_df.columns and values(clean_df, "doc_id") == list(
        range(0, 80, 4)
    )


def test_aligns_long_item_in_full_without_widening_other_passages(spark, monkeypatch):
    pair_lengths = []
    original_aligned = decontamination._aligned

    def aligned_spy(pairs_df, rule):
        pair_lengths.extend(
            pairs_df.selectExpr(
                "length(item_words) div 8", "length(words) div 8"
            ).collect()
        )
        return original_aligned(pairs_df, rule)

    monkeypatch.setattr(decontamination, "_aligned", aligned_spy)
    long_item = generate_text(20, 3_000)
    rows = [
        (1, f"{generate_text(21, 9_000)} {replace_words(long_item, [1_500])}"),
        (2, f"{generate_text(22, 9_000)} {ITEM} {generate_text(23, 900)}"),
    ]
    flagged_df = flag_contaminated(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, [(7, long_item), (8, ITEM)]),
    )
    actual = values(flagged_df, "doc_id", "item_id", "score", "start_word", "end_word")
    assert actual == [
        (1, 7, (2 * 2_999 - 1) / 6_000, 9_000, 12_000),
        (2, 8, 1.0, 9_000, 9_040),
    ]
    assert (
        max(
            passage_length
            for item_length, passage_length in pair_lengths
            if item_length == len(ITEM_WORDS)
        )
        < 400
    )


@pytest.mark.parametrize("rows, items", [([], BENCHMARK_ITEMS), ([(1, ITEM)], [])])
def test_handles_empty_documents_or_benchmark(spark, rows, items):
    flagged_df = flag_contaminated(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    )
    assert values(flagged_df, "contaminated") == [False] * len(rows)


def compute_reference_score(item: list[int], passage: list[int]) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_word in enumerate(item):
        for j, passage_word in enumerate(passage):
            diagonal = scores[i, j] + (2 if item_word == passage_word else -1)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
    return scores.max()


def test_smith_waterman_matches_reference_implementation():
    rng = random.Random(0)
    for _ in range(200):
        item, passage = (rng.choices(range(4), k=rng.randint(0, 25)) for _ in range(2))
        score, start, end = smith_waterman(np.array(item), np.array(passage))
        assert (
            score
            == compute_reference_score(item, passage)
            == compute_reference_score(item, passage[start:end])
        )
