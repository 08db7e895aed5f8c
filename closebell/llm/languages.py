"""Language identification with error-correcting output codes (Dietterich and Bakiri, JAIR 1995).

Each language is assigned a codeword. Each bit has a binary naive Bayes classifier over hashed character
n-grams that separates the languages with a 1 in that bit from the rest. The prediction is the language
with the nearest codeword under loss-weighted decoding (Escalera, Pujol and Radeva, PAMI 2010), which
weights each classifier's loss by its accuracy on that language.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.llm.arrays import counts_to_offsets, chunk_text_batches
from closebell.llm.corpus import map_text_batches, sanitized_text
from closebell.session import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_MAX_NGRAM_ORDER = 4
_SLOT_BITS = 17
_NULL_SLOT = 2**_SLOT_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")
_MAX_BUFFERED_COUNTS = 32

# Relative frequency assigned to unseen n-grams, and the pseudo-count that shrinks short texts' margins toward zero.
_SMOOTHING_FREQUENCY = 1e-6
_PRIOR_NGRAMS = 16
_SHARPNESS = 8.0

_PREDICTION_SCHEMA = "lang_pred string, score double, ambiguous boolean"


class LanguageModel(NamedTuple):
    """Model parameters: `codewords` (-1 or 1) and `reliability` by language and bit, n-gram `weights` by bit and slot."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray


def is_held_out() -> Column:
    """Return a predicate for the 25% holdout split. Rows with a null `doc_id` are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def design_codewords(num_languages: int) -> np.ndarray:
    """Return an exhaustive code for up to six languages, otherwise the best-separated of 100 random codes."""
    if num_languages <= 6:
        splits = np.arange(1, 2 ** max(0, num_languages - 1))
        return np.where(splits >> np.arange(num_languages)[:, None] & 1, 1.0, -1.0)
    rng = np.random.default_rng(0)
    balanced_code = np.tile(
        np.resize([1.0, -1.0], num_languages)[:, None],
        math.ceil(10 * math.log2(num_languages)),
    )
    candidate_codes = (rng.permuted(balanced_code, axis=0) for _ in range(100))
    return min(
        candidate_codes,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def train_language_model(
    labeled_docs: DataFrame, calibration_texts: int = 2000
) -> LanguageModel:
    """Train on the full `text` of every row with a non-null `lang`, without deduplicating rows.

    N-grams are counted in Spark, and only a fixed-size weight table is collected to the driver. Classifier
    reliability is measured on about `calibration_texts` texts per language, sampled by text hash.
    """
    texts = labeled_docs.filter("lang IS NOT NULL AND text IS NOT NULL").select(
        F.col("lang").cast("string"), "text"
    )
    doc_counts = dict(
        texts.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = list(doc_counts)
    codewords = design_codewords(len(doc_counts))
    model = LanguageModel(
        languages,
        codewords,
        np.zeros((0, _NULL_SLOT + 1), np.float32),
        np.abs(codewords),
    )
    if len(languages) < 2:
        return model

    label = (
        (F.array_position(F.lit(languages), F.col("lang")) - 1)
        .cast("int")
        .alias("label")
    )
    texts = texts.select(label, sanitized_text())
    model = model._replace(weights=_fit_classifiers(texts, codewords))
    sample_fraction = F.lit(
        [calibration_texts / doc_count for doc_count in doc_counts.values()]
    )[F.col("label")]
    sample = texts.filter(F.pmod(F.xxhash64("text"), 2**40) < sample_fraction * 2**40)
    return model._replace(reliability=_measure_reliability(sample, model))


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_gap: float = 0.05
) -> DataFrame:
    """Add `lang_pred`, `score` (0 to 1) and `ambiguous` to each row, based only on its full `text`.

    A text is ambiguous if the distances to its two nearest codewords differ by less than `min_gap`, as
    in an even mix of two languages. If the text is null or has no letters, or the model has no languages,
    the prediction is `und` with score 0 and is marked ambiguous. Ties are broken by language name.
    Duplicate rows get the same prediction, and existing columns with the output names are replaced.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(tuple(model))
    input_docs = docs.drop("lang_pred", "score", "ambiguous")

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letter_mask = _build_letter_mask()
        local_model = LanguageModel(*model_broadcast.value)
        for chunk in chunk_text_batches(batches):
            predictions = _decode_predictions(
                *_compute_margins(chunk["text"], letter_mask, local_model.weights),
                local_model,
                min_gap,
            )
            yield pa.record_batch(
                chunk.columns + predictions,
                [*chunk.schema.names, "lang_pred", "score", "ambiguous"],
            )

    sanitized_docs = input_docs.withColumn(
        "text", F.make_valid_utf8(F.col("text").cast("string"))
    )
    return map_text_batches(
        sanitized_docs,
        predict,
        f"{sanitized_docs.schema.toNullable().toDDL()}, {_PREDICTION_SCHEMA}",
    )


def filter_by_language(
    docs: DataFrame, model: LanguageModel, wanted: Sequence[str] | None = None
) -> DataFrame:
    """Return the unambiguous rows with their predictions, restricted to the `wanted` languages if given."""
    unambiguous_docs = identify_languages(docs, model).filter("NOT ambiguous")
    return (
        unambiguous_docs
        if wanted is None
        else unambiguous_docs.filter(F.col("lang_pred").isin(list(wanted)))
    )


def _build_letter_mask() -> np.ndarray:
    return np.char.isalpha(np.arange(0x110000, dtype=np.uint32).view("U1"))


def _hash_char_ngrams(
    texts: pa.Array, letter_mask: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash slot of the n-gram ending at each character, one array per order, and the text offsets.

    Texts are lowercased and runs of non-letters are collapsed to a single space. Each text is left-padded
    with spaces whose own n-grams map to the null slot, so no n-gram overlaps the previous text.
    """
    padding = " " * (_MAX_NGRAM_ORDER - 1)
    padded_texts = [
        f"{padding}{text} "
        for text in pc.utf8_lower(texts.fill_null("")).to_numpy(zero_copy_only=False)
    ]
    code_points = np.frombuffer("".join(padded_texts).encode("utf-32-le"), np.uint32)
    offsets = counts_to_offsets(np.array([len(text) for text in padded_texts]))
    is_letter = letter_mask.take(code_points)
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1, None] + np.arange(len(padding))] = True
    keep_indices = np.flatnonzero(keep_mask)
    code_points = np.where(is_letter, code_points, _SPACE).take(keep_indices)
    offsets = np.searchsorted(keep_indices, offsets)

    slots_by_order = []
    hashes = np.ones_like(code_points)
    for lag in range(_MAX_NGRAM_ORDER):
        hashes = (hashes ^ hashes >> 15 ^ np.roll(code_points, lag)) * _HASH_MULTIPLIER
        slots_by_order.append((hashes >> 32 - _SLOT_BITS).astype(np.int64))
        slots_by_order[-1][offsets[:-1, None] + np.arange(len(padding))] = _NULL_SLOT
    return slots_by_order, offsets


def _compute_margins(
    texts: pa.Array, letter_mask: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each classifier's mean log-odds per n-gram for each text, and whether the text contains a letter."""
    slots_by_order, offsets = _hash_char_ngrams(texts, letter_mask)
    ngram_counts = (np.diff(offsets) - (_MAX_NGRAM_ORDER - 1)) * _MAX_NGRAM_ORDER
    log_odds = np.zeros((len(texts), len(weights)))
    for bit, bit_weights in enumerate(weights):
        log_odds[:, bit] = sum(
            np.add.reduceat(bit_weights.take(slots, mode="clip"), offsets[:-1])
            for slots in slots_by_order
        )
    return log_odds / (ngram_counts + _PRIOR_NGRAMS)[:, None], ngram_counts > 0


def _decode_predictions(
    margins: np.ndarray, has_letter: np.ndarray, model: LanguageModel, min_gap: float
) -> list[pa.Array]:
    # Pad with two sentinel distances so the top two candidates exist even with fewer than two languages.
    distances = np.full((len(margins), len(model.languages) + 2), 1e9)
    distances[:, :-2] = sum(
        np.logaddexp(0, -sign * margins)
        @ (model.reliability * (model.codewords == sign)).T
        for sign in (-1, 1)
    )
    is_classifiable = has_letter & bool(model.languages)
    predicted_languages = np.array([*model.languages, UNDETERMINED], object)[
        np.where(is_classifiable, distances.argmin(axis=1), -1)
    ]
    gaps = np.sort(distances, axis=1) - distances.min(axis=1, keepdims=True)
    scores = is_classifiable / np.exp(-_SHARPNESS * gaps).sum(axis=1)
    return [
        pa.array(predicted_languages, pa.string()),
        pa.array(scores.round(6)),
        pa.array(~is_classifiable | (gaps[:, 1] < min_gap)),
    ]


def _fit_classifiers(texts: DataFrame, codewords: np.ndarray) -> np.ndarray:
    """Return, per bit and slot, the log-ratio of mean n-gram frequency in the positive and negative languages."""

    def counts_to_batch(label: pa.Scalar, counts: np.ndarray) -> pa.RecordBatch:
        slots = np.flatnonzero(counts[:_NULL_SLOT])
        return pa.record_batch(
            {"label": pa.repeat(label, len(slots)), "slot": slots, "n": counts[slots]}
        )

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letter_mask = _build_letter_mask()
        counts_by_label = {}
        for batch in batches:
            for label in pc.unique(batch["label"]):
                counts = counts_by_label.setdefault(
                    label, np.zeros(_NULL_SLOT + 1, np.int64)
                )
                for chunk in chunk_text_batches(
                    [batch.filter(pc.equal(batch["label"], label))]
                ):
                    for slots in _hash_char_ngrams(chunk["text"], letter_mask)[0]:
                        counts += np.bincount(slots, minlength=_NULL_SLOT + 1)
                if len(counts_by_label) > _MAX_BUFFERED_COUNTS:
                    yield counts_to_batch(*counts_by_label.popitem())
        yield from starmap(counts_to_batch, counts_by_label.items())

    partial_counts = map_text_batches(
        texts, count_ngrams, "label int, slot long, n long"
    )
    counts = materialize(
        partial_counts.groupBy("label", "slot").agg(F.sum("n").alias("n"))
    )
    totals = np.ones(len(codewords))
    for label, total in counts.groupBy("label").sum("n").collect():
        totals[label] = total

    def build_mean_frequency_sql(language_mask: np.ndarray) -> str:
        factors = ", ".join(
            f"{factor}D" for factor in language_mask / totals / language_mask.sum()
        )
        return f"(sum(n * array({factors})[label]) + {_SMOOTHING_FREQUENCY})"

    log_ratio_exprs = (
        f"float(ln({build_mean_frequency_sql(bit > 0)} / {build_mean_frequency_sql(bit < 0)}))"
        for bit in codewords.T
    )
    log_ratios = (
        counts.groupBy("slot")
        .agg(F.expr(f"array({', '.join(log_ratio_exprs)}) AS ratios"))
        .toArrow()
    )
    weights = np.zeros((codewords.shape[1], _NULL_SLOT + 1), np.float32)
    weights[:, log_ratios["slot"].to_numpy()] = (
        pc.list_flatten(log_ratios["ratios"]).to_numpy().reshape(-1, len(weights)).T
    )
    return weights


def _measure_reliability(sample: DataFrame, model: LanguageModel) -> np.ndarray:
    """Return each classifier's accuracy on each language, normalized to sum to 1 per language."""
    weights_broadcast = sample.sparkSession.sparkContext.broadcast(model.weights)
    codewords = model.codewords

    def find_correct_bits(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        letter_mask = _build_letter_mask()
        for chunk in chunk_text_batches(batches):
            labels = chunk["label"].to_numpy()
            margins, _ = _compute_margins(
                chunk["text"], letter_mask, weights_broadcast.value
            )
            rows, bits = np.nonzero(margins * codewords[labels] > 0)
            yield pa.record_batch({"label": labels[rows], "bit": bits})

    correct_counts = np.ones_like(codewords)
    for label, bit, count in (
        map_text_batches(sample, find_correct_bits, "label int, bit long")
        .groupBy("label", "bit")
        .count()
        .collect()
    ):
        correct_counts[label, bit] += count
    return correct_counts / correct_counts.sum(axis=1, keepdims=True)
