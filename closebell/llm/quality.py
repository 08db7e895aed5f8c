"""Filter out documents whose text statistics are outliers for their language and source.

Two fixed rules are applied first. The remaining documents are mapped to feature vectors, and those far
from the minimum covariance determinant (MCD) fit of their peer group are rejected. The fit ignores up to
a quarter of its points, so low-quality documents cannot inflate the bounds used to detect them.
"""

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.llm.arrays import (
    GOLDEN,
    build_byte_mask,
    count_per_segment,
    flatten_to_bytes,
    counts_to_offsets,
    split_words,
    chunk_text_batches,
    word_ngrams,
)
from closebell.llm.corpus import doc_id, map_text_batches, or_empty
from closebell.llm.covariance import fit_mcd, with_mahalanobis_distance
from closebell.operators.lookup import lookup
from closebell.session import materialize

BASE_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
STATISTICS = (*BASE_STATISTICS, "n_lines", "n_capitals", "n_marks")

# Feature expression -> noise floor, a deviation that is never treated as anomalous.
# Square roots stabilize the variance of proportions.
FEATURES = {
    "ln(n_words)": 0.5,
    "ln(word_chars / n_words)": 0.05,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_capitals / word_chars)": 0.04,
    "sqrt(n_marks / word_chars)": 0.04,
    "sqrt(n_dup_lines / n_lines)": 0.15,
    "sqrt(n_repeat_words / n_words)": 0.12,
}

_REPEAT_WINDOW = 3
_LINE_BREAK = build_byte_mask(b"\n")
_COUNTED_BYTES = {
    "n_symbols": build_byte_mask(b"#*$%&|<>"),
    "n_capitals": build_byte_mask(string.ascii_uppercase.encode()),
    "n_marks": build_byte_mask(string.punctuation.encode()),
}

# Peer group keys, from most specific to the whole corpus. JSON encoding keeps null distinct from any string.
_SCOPE_KEYS = [
    f"xxhash64(to_json(array({columns})))" for columns in ("lang, source", "lang", "")
]


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `lang`, `source` and the `STATISTICS` counts over the full `text` of each input row.

    Words are split on ASCII whitespace, and `word_chars` counts their code points. Only lines containing
    a word are counted; `n_dup_lines` counts those that duplicate an earlier line. `n_repeat_words` counts
    words in any trigram that occurs more than once. Symbols are `#*$%&|<>`; marks are all ASCII punctuation.
    """

    def compute_statistics(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            counts = _compute_text_counts(*flatten_to_bytes(chunk["text"]))
            passthrough_cols = {
                name: chunk[name] for name in ("doc_id", "lang", "source")
            }
            yield pa.record_batch(
                passthrough_cols | {name: counts[name] for name in STATISTICS}
            )

    texts = docs.select(
        doc_id(),
        F.col("lang").cast("string"),
        F.col("source").cast("string"),
        or_empty("text"),
    )
    stats_schema = ", ".join(f"{name} long" for name in STATISTICS)
    return map_text_batches(
        texts,
        compute_statistics,
        f"doc_id long, lang string, source string, {stats_schema}",
    )


def score_quality(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_distance: float = 6.0,
    min_peers: int = 100,
) -> DataFrame:
    """Return the output of `text_statistics` with `base_failed`, the Mahalanobis `distance` and `kept` added.

    A text fails the base rules if it has fewer than `min_words` words or more than `max_repeat_percent`
    percent of them are repeated; it then has a null distance and is excluded from fitting. Any other text
    is kept if it is within `max_distance` of the fit for its `lang` and `source`. For normally distributed
    features, about 1 point in 100,000 exceeds a distance of 6. Groups with fewer than `min_peers` texts
    fall back to the fit for the language, then to the fit for the whole corpus.

    A null text has no words. A null language or source forms its own group. Duplicate texts and rows get
    identical results and count once per fit. Other columns are ignored.
    """
    base_failed_expr = f"n_words < {max(1, min_words)} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    feature_cols = [f"x{axis}" for axis in range(len(FEATURES))]
    rows = materialize(text_statistics(docs)).selectExpr(
        "*", f"{base_failed_expr} AS base_failed"
    )
    rows = rows.selectExpr(
        "*",
        *(
            f"if(base_failed, NULL, {expr}) AS {name}"
            for expr, name in zip(FEATURES, feature_cols)
        ),
    )

    scoped_features = rows.filter("NOT base_failed").selectExpr(
        f"explode(array({', '.join(_SCOPE_KEYS)})) AS scope", *feature_cols
    )
    fits = fit_mcd(materialize(scoped_features.distinct()), list(FEATURES.values()))

    rows = rows.selectExpr("*", f"{_SCOPE_KEYS[-1]} AS scope")
    eligible_scopes = fits.filter(F.col("n") >= min_peers).selectExpr(
        "scope AS nearer", "true AS is_large"
    )
    for scope_expr in reversed(_SCOPE_KEYS[:-1]):
        joined = lookup(
            rows.selectExpr("*", f"{scope_expr} AS nearer"),
            eligible_scopes,
            ["nearer"],
            "doc_id",
        )
        rows = joined.withColumn("scope", F.expr("if(is_large, nearer, scope)")).drop(
            "nearer", "is_large"
        )
    return with_mahalanobis_distance(rows, fits, len(FEATURES)).selectExpr(
        "doc_id",
        "lang",
        "source",
        *STATISTICS,
        "base_failed",
        "distance",
        f"coalesce(distance <= {max_distance}, false) AS kept",
    )


def _compute_text_counts(
    data: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    words = split_words(data, offsets)
    n_texts = len(offsets) - 1
    word_bytes = np.diff(counts_to_offsets(words.ends - words.starts)[words.bounds])

    ngrams = word_ngrams(words.hashes, words.bounds, _REPEAT_WINDOW)
    is_repeated = np.zeros(len(words.hashes), bool)
    is_repeated[
        ngrams.firsts[
            np.concatenate(_duplicate_hash_pairs(ngrams.hashes, ngrams.texts)), None
        ]
        + range(_REPEAT_WINDOW)
    ] = True

    lines = split_words(data, offsets, _LINE_BREAK)
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    line_text_ids = np.repeat(np.arange(n_texts), np.diff(lines.bounds))[has_word]
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": word_bytes - count_per_segment(data >> 6 == 0b10, offsets),
        "n_repeat_words": count_per_segment(is_repeated, words.bounds),
        "n_lines": np.bincount(line_text_ids, minlength=n_texts),
        "n_dup_lines": np.bincount(
            line_text_ids[
                _duplicate_hash_pairs(lines.hashes[has_word], line_text_ids)[0]
            ],
            minlength=n_texts,
        ),
        **{
            name: count_per_segment(byte_mask.take(data), offsets)
            for name, byte_mask in _COUNTED_BYTES.items()
        },
    }


def _duplicate_hash_pairs(
    hashes: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs linking duplicate hashes within each text; k equal hashes produce k - 1 pairs."""
    keys = hashes + text_ids.view(np.uint64) * GOLDEN
    order = np.argsort(keys)
    duplicate_positions = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[duplicate_positions], order[duplicate_positions + 1]
