"""Test substring deduplication against a brute-force reference, and the suffix run merge against a plain sort."""

import random
from os.path import commonprefix

import numpy as np
import pytest

from closebell.llm import suffix_runs
from closebell.llm.repeats import remove_duplicate_substrings
from tests.builders import values
from tests.llm.texts import create_documents_df, sort_rows, generate_text


def remove_repeats_brute_force(rows: list[tuple], window_size: int) -> list[tuple]:
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, text in sorted(row for row in encoded_docs if row[0] is not None):
        for start in range(len(text) - window_size + 1):
            first_doc_by_window.setdefault(text[start : start + window_size], doc_id)
    results = []
    for doc_id, text in encoded_docs:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            if (
                doc_id is not None
                and first_doc_by_window[text[start : start + window_size]] < doc_id
            ):
                removal_mask[start : start + window_size] = b"\1" * window_size
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (doc_id, len(text), (b"\0" + removal_mask).count(b"\0\1"), remaining_bytes)
        )
    return sort_rows(results)


def run_repeat_removal(spark, rows: list[tuple], *options) -> list[tuple]:
    result_df = remove_duplicate_substrings(create_documents_df(spark, rows), *options)
    return values(
        result_df.selectExpr("*", "size(removed) AS runs"),
        "doc_id",
        "n_bytes",
        "runs",
        "kept",
    )


@pytest.mark.parametrize("options", [(50,), (50, 3_000, 4), (12, 20_000)])
def test_spliced_texts_and_edge_cases_match_brute_force(spark, options):
    rng = random.Random(1)
    source = generate_text(0, 600)
    lengths = [10, 45, 48, 49, 50, 51, 70, 300]
    spliced_texts = [
        "".join(source[rng.randrange(3_000) :][: rng.choice(lengths)] for _ in range(9))
        for _ in range(80)
    ]
    periodic_texts = [
        "a" * 49,
        "a" * 200,
        "a" * 50,
        "ab" * 60,
        "ba" * 40,
        "\0" * 70,
        "\0" * 60 + "x",
        "é😀" * 30,
        "😀é" * 30,
    ]
    two_letter_texts = ["".join(rng.choices("ab", [9, 1], k=300)) for _ in range(20)]
    texts = [
        *spliced_texts,
        *periodic_texts,
        *two_letter_texts,
        None,
        "",
        *[source[:500]] * 30,
    ]
    rows = list(zip(rng.sample(range(-100, 100), len(texts)), texts))
    rows += [
        (None, source),
        (500, generate_text(1, 30)),
        (500, generate_text(1, 30)),
        (500, source),
        (2**62, generate_text(1, 20)),
    ]
    assert run_repeat_removal(spark, rows, *options) == remove_repeats_brute_force(
        rows, options[0]
    )


def test_deduplicates_very_long_text_in_full(spark):
    long_text = generate_text(2, 90_000)
    rows = [
        (1, long_text[131_000:131_200] + long_text[-60:]),
        (2, long_text),
        (3, long_text[:400_000] + "!"),
    ]
    assert run_repeat_removal(spark, rows) == remove_repeats_brute_force(rows, 50)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert run_repeat_removal(spark, rows) == remove_repeats_brute_force(rows, 50)


@pytest.mark.parametrize("run_count", [1, 2, 16, 17, 300])
def test_merging_front_coded_runs_returns_sorted_order_and_lcp_array(run_count):
    rng, blocks, strings = np.random.default_rng(run_count), [], []
    for _ in range(run_count):
        prefixes = rng.choice(
            np.array([0, 97, 255], np.uint8),
            (rng.integers(1, 60), 20),
            p=[0.05, 0.9, 0.05],
        )
        prefixes = prefixes[np.argsort(suffix_runs.as_byte_strings(prefixes))]
        locations = np.zeros(len(prefixes), suffix_runs.LOCATION_DTYPE)
        locations["after"] = 20
        blocks.append(
            suffix_runs.encode_run(
                suffix_runs.Suffixes(
                    prefixes, np.zeros((len(prefixes), 4), np.uint8), locations
                )
            )
        )
        strings += map(bytes, prefixes)
    suffixes, lcp, run_ids = suffix_runs.decode_runs(blocks, 20, 4)
    order, lcp = suffix_runs.merge_runs(suffixes.heads, lcp, run_ids)
    strings.sort()
    assert list(map(bytes, suffixes.heads[order])) == strings
    assert lcp.tolist() == [
        len(commonprefix(pair)) for pair in zip([b"", *strings], strings)
    ]
