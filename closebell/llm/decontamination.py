"""Find test items in training documents, also where they were edited, by seed and extend.

The rare word n-grams of each item are its seeds. A passage that holds a seed is joined to the
seed's items, and a Smith-Waterman alignment of their words decides whether it is a copy. Rarity
is judged by how often the n-gram's single words occur in the whole corpus, not the n-gram itself:
an item that has leaked into a million documents must not lose its seeds for that.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.llm.arrays import (
    NGrams,
    TokenizedTexts,
    build_byte_mask,
    flatten_to_bytes,
    run_starts,
    split_words,
    chunk_text_batches,
    word_ngrams,
)
from closebell.llm.corpus import doc_id, map_text_batches, sanitized_text, text_digest
from closebell.operators.lookup import lookup
from closebell.session import materialize

MATCH, MISMATCH, GAP = 2, -1, -1

# Tasks see the benchmark only through hash tables of these fixed sizes, however large it is.
_WORD_HASH_SLOTS = 2**20
_SEED_HASH_SLOTS = 2**26

# Items are classed by the words that a passage needs on either side of a seed: 128, 512, 2048 and so on.
_LEAST_REACH, _REACH_STEP = 128, 4

_PASSAGE_SCHEMA = "digest binary, reach long, stretch long, offset long, words binary, seeds array<long>"
_PASSAGE_KEY = ["digest", "reach", "stretch"]

_ASCII_SEPARATORS = build_byte_mask(
    bytes(code for code in range(128) if not chr(code).isalnum())
)

# The punctuation and spaces of the Latin-1, General Punctuation and CJK Symbols blocks.
_OTHER_SEPARATORS = r"[\x{80}-\x{bf}\x{2000}-\x{206f}\x{3000}-\x{303f}]"


@dataclass(frozen=True)
class ContaminationRule:
    """What counts as a copy of an item. An alignment is worth its score in matched words.

    It must be worth `share` of the item's words, but `enough_words` always suffice, and fewer than
    `least_words` only if they are the whole item. Seeds are the item's `seed_words`-grams that chance
    would produce less than once in 2 ** `rare_bits` words, and in any case the rarer half of them.
    """

    share: float = 0.4
    least_words: int = 8
    enough_words: int = 13
    seed_words: int = 3
    rare_bits: float = 27.0

    def words_needed(self, item_words: int) -> float:
        return min(
            item_words,
            max(self.least_words, min(self.enough_words, self.share * item_words)),
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """One row per text `digest` and `item_id` that it copies, with the best alignment of the two.

    That has a `score` from 0 to 1 for a whole verbatim copy, and runs from `start_word` up to
    `end_word` of the text. Case, punctuation and spacing are ignored. Null and empty texts copy
    nothing, and an item with fewer words than a seed is never found. Items that share an id, null
    too, count as one. Other columns are ignored.
    """
    texts = docs.select(text_digest(), sanitized_text())
    distinct_items = benchmark.select(text_digest(), sanitized_text()).dropDuplicates(
        ["digest"]
    )
    items = materialize(
        distinct_items.mapInArrow(_tokenize_items, "item binary, item_words binary")
    )
    seeds = materialize(
        _select_rare_seeds(items, _broadcast_word_surprisal(texts, items), rule)
    )
    passages = materialize(
        _find_candidate_passages(texts, seeds, rule).dropDuplicates(_PASSAGE_KEY)
    )

    hits = passages.selectExpr(*_PASSAGE_KEY, "explode(seeds) AS seed")
    pairs = (
        lookup(hits, seeds, ["seed", "reach"], "digest", "inner")
        .drop("seed")
        .distinct()
    )
    with_words = pairs.join(passages.drop("seeds"), _PASSAGE_KEY)
    copies = _aligned(lookup(with_words, items, ["item"], "digest", "inner"), rule)
    ids = benchmark.select(
        text_digest().alias("item"), F.col("item_id").cast("long")
    ).distinct()
    named = lookup(materialize(copies), ids, ["item"], "digest", "inner")
    best = named.groupBy("digest", "item_id").agg(
        F.expr("max(struct(score, -start_word AS early, end_word)) AS best")
    )
    return best.selectExpr(
        "digest", "item_id", "best.score", "-best.early AS start_word", "best.end_word"
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Per input row `doc_id`, `contaminated`, `n_items`, and the best alignment as in `find_leaks`.

    Of equal scores the smallest `item_id` wins. A clean row has score 0 and nulls. A verdict depends
    on the text alone, so repeated rows and rows without `doc_id` are judged like any other.
    """
    best = F.expr("min(struct(-score AS loss, item_id, start_word, end_word)) AS best")
    per_text = (
        find_contamination(docs, benchmark, rule)
        .groupBy("digest")
        .agg(F.count("*").alias("n_items"), best)
    )
    verdicts = materialize(per_text.select("digest", "n_items", "best.*"))
    return lookup(
        docs.select(doc_id(), text_digest()), verdicts, ["digest"], "doc_id"
    ).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "item_id",
        "coalesce(-loss, 0) AS score",
        "start_word",
        "end_word",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """The rows that copy no item, with all their columns."""
    leaking = materialize(
        find_contamination(docs, benchmark, rule).select("digest").distinct()
    )
    rows = docs.select(doc_id(), text_digest(), F.struct("*").alias("row"))
    return lookup(rows, leaking, ["digest"], "doc_id", "left_anti").select("row.*")


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """The score of the best local alignment, and where in `passage` it starts and ends.

    A cell holds its score above the start of its alignment, so maxima carry the start along. With
    a linear gap cost, the gaps within a row are a running maximum.
    """
    empty = np.arange(len(passage) + 1)
    gaps = empty * (GAP << 32)
    row, best = empty, empty
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, MATCH << 32, MISMATCH << 32)
        row = np.maximum(empty, row + (GAP << 32))
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row - gaps) + gaps
        best = np.maximum(best, row)
    end = int((best >> 32).argmax())
    return int(best[end] >> 32), int(best[end] & 0xFFFFFFFF), end


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    plain = pc.replace_substring_regex(pc.utf8_lower(texts), _OTHER_SEPARATORS, " ")
    return split_words(*flatten_to_bytes(plain), _ASCII_SEPARATORS)


def _unpack_hashes(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(value, np.uint64) for value in column.to_pylist()]


def _hash_slots(hashes: np.ndarray, count: int) -> np.ndarray:
    return hashes.view(np.int64) & count - 1


def _tokenize_items(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_text_batches(batches):
        words = _tokenize(chunk["text"])
        packed = [
            hashes.tobytes() for hashes in np.split(words.hashes, words.bounds[1:-1])
        ]
        yield pa.record_batch({"item": chunk["digest"], "item_words": packed})


def _broadcast_word_surprisal(texts: DataFrame, items: DataFrame) -> Broadcast:
    """For the hash slots of the benchmark's words, the bits of surprise at meeting one in the corpus."""

    def used_slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "slot": _hash_slots(
                        np.concatenate(_unpack_hashes(batch["item_words"])),
                        _WORD_HASH_SLOTS,
                    )
                }
            )

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_WORD_HASH_SLOTS + 1, np.int64)
        for chunk in chunk_text_batches(batches):
            np.add.at(
                counts,
                _hash_slots(_tokenize(chunk["text"]).hashes, _WORD_HASH_SLOTS),
                1,
            )
        counts[_WORD_HASH_SLOTS] = counts.sum()
        slots = wanted.value[counts[wanted.value] > 0]
        yield pa.record_batch({"slot": slots, "n": counts[slots]})

    context = texts.sparkSession.sparkContext
    used = (
        items.mapInArrow(used_slots, "slot long")
        .distinct()
        .toArrow()["slot"]
        .to_numpy()
    )
    wanted = context.broadcast(np.append(used, _WORD_HASH_SLOTS))
    summed = (
        map_text_batches(texts.select("text"), count, "slot long, n long")
        .groupBy("slot")
        .sum("n")
        .toArrow()
    )
    totals = np.ones(_WORD_HASH_SLOTS + 1)
    totals[summed[0].to_numpy()] += summed[1].to_numpy()
    return context.broadcast(
        np.log2(totals[_WORD_HASH_SLOTS] / totals).astype(np.float32)
    )


def _window_size_for_item(item_words: int) -> int:
    """The least reach that holds a copy of twice the item's length."""
    reach = _LEAST_REACH
    while reach < 2 * item_words:
        reach *= _REACH_STEP
    return reach


def _seed_keys(grams: NGrams, reach: int) -> np.ndarray:
    """The n-grams as seeds of the items of one reach, so that a long item widens no other item's passages."""
    return grams.hashes.view(np.int64) + reach


def _select_rare_seeds(
    items: DataFrame, surprisal: Broadcast, rule: ContaminationRule
) -> DataFrame:
    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, hashes in zip(batch["item"], _unpack_hashes(batch["item_words"])):
                if len(hashes) >= rule.seed_words:
                    grams = word_ngrams(
                        hashes, np.array([0, len(hashes)]), rule.seed_words
                    )
                    bits = np.convolve(
                        surprisal.value[_hash_slots(hashes, _WORD_HASH_SLOTS)],
                        np.ones(rule.seed_words),
                        "valid",
                    )
                    reach = _window_size_for_item(len(hashes))
                    seeds = np.unique(
                        _seed_keys(grams, reach)[
                            bits >= min(rule.rare_bits, np.median(bits))
                        ]
                    )
                    owner = {
                        "item": pa.repeat(item, len(seeds)),
                        "reach": pa.repeat(reach, len(seeds)),
                    }
                    yield pa.record_batch({"seed": seeds} | owner)

    return items.mapInArrow(choose, "seed long, item binary, reach long")


def _find_candidate_passages(
    texts: DataFrame, seeds: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Each stretch of `reach` words that may hold a seed, with as many words on either side of it."""
    slot = f"(seed & {_SEED_HASH_SLOTS - 1})"
    filled = seeds.groupBy(F.expr(f"shiftright({slot}, 6)")).agg(
        F.expr(f"bit_or(shiftleft(1L, int({slot} & 63)))")
    )
    cells, masks = filled.toArrow().columns
    bitmap = np.zeros(_SEED_HASH_SLOTS // 64, np.int64)
    bitmap[cells.to_numpy()] = masks.to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(bitmap)
    reaches = seeds.select(F.collect_set("reach")).first()[0]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            words = _tokenize(chunk["text"])
            grams = word_ngrams(words.hashes, words.bounds, rule.seed_words)
            for reach in reaches:
                slots = _hash_slots(_seed_keys(grams, reach), _SEED_HASH_SLOTS)
                hits = np.flatnonzero(shared.value[slots >> 6] >> (slots & 63) & 1)
                if len(hits):
                    yield _extract_passages(
                        NGrams(*(column[hits] for column in grams)),
                        words,
                        chunk["digest"],
                        reach,
                    )

    return map_text_batches(texts, cut, _PASSAGE_SCHEMA)


def _extract_passages(
    hits: NGrams, words: TokenizedTexts, digests: pa.Array, reach: int
) -> pa.RecordBatch:
    stretches = (hits.firsts - words.bounds[hits.texts]) // reach
    firsts = run_starts(hits.texts << 32 | stretches)
    rows = hits.texts[firsts]
    stretches = stretches[firsts]
    starts = words.bounds[rows] + np.maximum(0, stretches - 1) * reach
    ends = np.minimum(
        words.bounds[rows + 1], words.bounds[rows] + (stretches + 2) * reach
    )
    passages = {
        "digest": digests.take(rows),
        "reach": pa.repeat(reach, len(rows)),
        "stretch": stretches,
        "offset": starts - words.bounds[rows],
        "words": [
            words.hashes[start:end].tobytes() for start, end in zip(starts, ends)
        ],
        "seeds": pa.ListArray.from_arrays(
            np.append(firsts, len(hits.texts)), _seed_keys(hits, reach)
        ),
    }
    return pa.record_batch(passages)


def _aligned(pairs: DataFrame, rule: ContaminationRule) -> DataFrame:
    """The pairs of a passage and an item whose alignment makes the passage a copy."""

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, offsets = (
                _unpack_hashes(batch["item_words"]),
                batch["offset"].to_numpy(),
            )
            scores, starts, ends = np.array(
                list(map(smith_waterman, items, _unpack_hashes(batch["words"])))
            ).T
            worth, sizes = scores / MATCH, [len(item) for item in items]
            found = {
                "score": worth / sizes,
                "start_word": offsets + starts,
                "end_word": offsets + ends,
            }
            aligned = pa.record_batch(
                {"digest": batch["digest"], "item": batch["item"]} | found
            )
            yield aligned.filter(worth >= [rule.words_needed(size) for size in sizes])

    return map_text_batches(
        pairs,
        align,
        "digest binary, item binary, score double, start_word long, end_word long",
    )
