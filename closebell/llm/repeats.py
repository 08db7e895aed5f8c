"""Exact substring deduplication using a suffix array built by a distributed string merge sort.

Sorting every suffix would shuffle about 40 times the corpus size. Instead, each window of
`min_bytes` selects the suffix that starts at its lowest-ranked seed (a minimizer). Equal windows
select the same offset and adjacent windows usually share a suffix, so only about 1 in 18 suffixes
is sorted, each carrying the bytes of all its windows. Tasks sort runs of these suffixes, shuffle them
front-coded and merge them with LCP loser trees (Bingmann, Sanders and Schimek, IPDPS 2020).
Hashes are only used to select and partition suffixes. Windows are compared byte for byte.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.llm import suffix_runs
from closebell.llm.arrays import (
    GOLDEN,
    sliding_int64_view,
    flatten_to_bytes,
    mix64,
    run_starts,
    chunk_text_batches,
)
from closebell.llm.corpus import doc_id, map_text_batches, or_empty
from closebell.llm.suffix_runs import (
    LOCATION_DTYPE,
    Suffixes,
    as_byte_strings,
    prefix_mask,
    adjacent_lcp,
)
from closebell.session import materialize, shuffle_files_released

_ROWS_PER_RUN = 300_000
_WINDOWS_PER_STEP = 2**17

# Seeds that are frequent in a sample rank last, so a common phrase does not send all its suffixes to
# one bucket. Any ranking gives the same result, so these settings only affect data skew.
_SAMPLES_PER_BUCKET = 4096
_COMMON_SEED_MIN_SAMPLES = 4
_SEED_SLOT_BITS = 22

_SPAN_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("variant", "<i8"), ("start", "<i4"), ("end", "<i4")]
)
_SHUFFLE_BLOCK_DDL = "target long, run binary, spans binary"
_SHUFFLE_BLOCK_SCHEMA = pa.schema(
    [("target", pa.int64()), ("run", pa.binary()), ("spans", pa.binary())]
)
_SPAN_LIST_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


class _BucketLayout(NamedTuple):
    """Layout for partitioning `width`-byte windows into `fan_out` ** `levels` buckets in `levels` shuffles."""

    width: int
    fan_out: int
    levels: int

    @property
    def seed_bytes(self) -> int:
        return 16 if self.width >= 32 else 8

    @property
    def reach(self) -> int:
        """Maximum offset in bytes from the start of a window to its selected suffix."""
        return self.width - self.seed_bytes

    @property
    def buckets(self) -> int:
        return self.fan_out**self.levels


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    bucket_bytes: int = 4 * 2**20,
    max_fan_out: int = 8192,
) -> DataFrame:
    """Remove from each `text` every substring of `min_bytes` or more that also occurs under a smaller `doc_id`.

    Returns one row per input row with `doc_id`, `n_bytes`, the maximal `removed` byte ranges (`start`
    inclusive, `end` exclusive) and the `kept` bytes, which may end inside a UTF-8 character. Substrings
    never span documents and are matched against the original input. Each merge handles the suffixes of
    about `bucket_bytes` of text; if that requires more than `max_fan_out` buckets, multiple shuffles are used.

    Null text is treated as empty. Rows sharing a `doc_id` each get their own result and are not
    deduplicated against each other. A row with a null `doc_id` keeps its text and causes no removals.
    Other columns are ignored.
    """
    if not 8 < min_bytes <= 1024:
        raise ValueError("min_bytes must be from 9 to 1024")
    texts = docs.select(doc_id(), or_empty("text").cast("binary").alias("text"))
    total_bytes, has_duplicate_ids = texts.selectExpr(
        "coalesce(sum(length(text)), 0)", "count(doc_id) > count(DISTINCT doc_id)"
    ).first()
    # `variant` distinguishes texts that share an ID. It is shuffled with every suffix, so use zeros
    # when IDs are unique: they add almost no shuffle cost.
    texts = texts.withColumn(
        "variant", F.xxhash64("text") if has_duplicate_ids else F.lit(0).cast("long")
    )
    num_buckets = max(2, math.ceil(total_bytes / bucket_bytes))
    levels = math.ceil(math.log(num_buckets, max_fan_out))
    layout = _BucketLayout(min_bytes, math.ceil(num_buckets ** (1 / levels)), levels)

    texts_with_id = texts.filter("doc_id IS NOT NULL")
    common_slots = _find_common_seeds(
        texts_with_id, layout, max(1, bucket_bytes // _SAMPLES_PER_BUCKET)
    )
    with shuffle_files_released(docs.sparkSession):
        spans = _find_duplicate_spans(texts_with_id, layout, common_slots)
        spans_by_text = materialize(
            spans.groupBy("doc_id", "variant").agg(
                F.collect_list("span").alias("spans")
            )
        )
    joined = texts.join(spans_by_text, ["doc_id", "variant"], "left").select(
        "doc_id", "text", "spans"
    )
    return map_text_batches(
        joined,
        _remove_spans,
        "doc_id long, n_bytes long, removed array<struct<start:int,end:int>>, kept binary",
    )


def _find_common_seeds(
    texts: DataFrame, layout: _BucketLayout, bytes_per_sample: int
) -> np.ndarray:
    """Return the hash slots of the most frequent seeds in a sample, capped at a quarter of all slots."""

    def sample_seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches, 2**22):
            data, _ = flatten_to_bytes(chunk["text"])
            if len(data) >= layout.width:
                seeds = sliding_window_view(data, layout.seed_bytes)
                indices = np.random.default_rng(len(data)).integers(
                    len(seeds), size=len(seeds) // bytes_per_sample
                )
                yield pa.record_batch(
                    {
                        "seed": _hash_leading_seeds(
                            seeds[np.unique(indices)], layout
                        ).view(np.int64)
                    }
                )

    counts = (
        map_text_batches(texts.select("text"), sample_seeds, "seed long")
        .groupBy("seed")
        .count()
    )
    frequent_seeds = counts.filter(F.col("count") >= _COMMON_SEED_MIN_SAMPLES).orderBy(
        F.desc("count"), "seed"
    )
    slots = frequent_seeds.limit(2**_SEED_SLOT_BITS // 4).select(
        F.shiftrightunsigned("seed", 64 - _SEED_SLOT_BITS)
    )
    return slots.toArrow().column(0).to_numpy()


def _find_duplicate_spans(
    texts: DataFrame, layout: _BucketLayout, common_slots: np.ndarray
) -> DataFrame:
    """Return the byte ranges to remove, which may overlap. Each `span` is packed as `start << 32 | end`."""

    def sort_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in _batch_suffixes(
            _extract_minimizer_suffixes(batches, layout, common_slots)
        ):
            yield from _partition_run(
                *_sort_and_deduplicate(suffixes), layout, 1
            ).to_batches()

    def make_merge_stage(level: int):
        def merge_and_repartition(blocks: pa.Table) -> pa.Table:
            suffixes, _, resolved_spans = _merge_shuffle_blocks(
                blocks.sort_by("spans"), layout
            )
            return _partition_run(suffixes, resolved_spans, layout, level)

        return merge_and_repartition

    def find_bucket_spans(blocks: pa.Table) -> pa.Table:
        suffixes, lcp, resolved_spans = _merge_shuffle_blocks(blocks, layout)
        spans = np.concatenate(
            [resolved_spans, _find_duplicate_windows(suffixes, lcp, layout)]
        )
        packed = spans["start"].astype(np.int64) << 32 | spans["end"]
        return pa.table(
            {
                "doc_id": spans["doc_id"].copy(),
                "variant": spans["variant"].copy(),
                "span": packed,
            }
        )

    # Sort so that task retries are deterministic: row order decides which spans a task resolves and where they go.
    blocks = map_text_batches(
        texts.sortWithinPartitions("doc_id", "variant"), sort_runs, _SHUFFLE_BLOCK_DDL
    )
    for level in range(2, layout.levels + 1):
        blocks = blocks.groupBy("target").applyInArrow(
            make_merge_stage(level), _SHUFFLE_BLOCK_DDL
        )
    return blocks.groupBy("target").applyInArrow(
        find_bucket_spans, "doc_id long, variant long, span long"
    )


def _hash_seeds(first_word: np.ndarray, last_word: np.ndarray) -> np.ndarray:
    return mix64(first_word * GOLDEN + (first_word >> 32) + last_word)


def _hash_leading_seeds(rows: np.ndarray, layout: _BucketLayout) -> np.ndarray:
    """Hash the seed at the start of each row of bytes."""
    words = np.ascontiguousarray(rows[:, : layout.seed_bytes]).view("<u8")
    return _hash_seeds(words[:, 0], words[:, -1])


def _extract_minimizer_suffixes(
    batches: Iterable[pa.RecordBatch], layout: _BucketLayout, common_slots: np.ndarray
) -> Iterator[Suffixes]:
    """Yield the suffixes that start at window minimizers, each with only the bytes its windows cover."""
    width, reach = layout.width, layout.reach
    is_common = np.zeros(2**_SEED_SLOT_BITS, bool)
    is_common[common_slots] = True
    for chunk in chunk_text_batches(batches):
        data, offsets = flatten_to_bytes(chunk["text"])
        for base in range(0, len(data) - width + 1, _WINDOWS_PER_STEP):
            segment = data[base : base + _WINDOWS_PER_STEP + width - 1]
            positions = _minimizers(segment, layout, is_common)
            doc_boundaries = (
                offsets[(offsets > base) & (offsets < base + len(segment))] - base
            )
            positions[
                np.clip(
                    doc_boundaries[:, None] - np.arange(1, width), 0, len(positions) - 1
                )
            ] = -1
            first_windows = run_starts(positions)
            last_windows = np.append(first_windows[1:], len(positions)) - 1
            first_windows, last_windows = (
                first_windows[positions[first_windows] >= 0],
                last_windows[positions[first_windows] >= 0],
            )
            starts = positions[first_windows]

            rows = np.searchsorted(offsets, base + starts, "right") - 1
            locations = np.empty(len(starts), LOCATION_DTYPE)
            for name in ("doc_id", "variant"):
                locations[name] = chunk[name].to_numpy()[rows]
            locations["start"] = base + starts - offsets[rows]
            locations["after"], locations["before"] = (
                last_windows + width - starts,
                starts - first_windows,
            )
            surrounding_bytes = sliding_window_view(
                np.pad(segment, reach), reach + width
            )[starts]
            heads = surrounding_bytes[:, reach:] * prefix_mask(
                locations["after"], width
            )
            yield Suffixes(
                heads,
                surrounding_bytes[:, :reach][:, ::-1]
                * prefix_mask(locations["before"], reach),
                locations,
            )


def _minimizers(
    segment: np.ndarray, layout: _BucketLayout, is_common: np.ndarray
) -> np.ndarray:
    """Return the position of the lowest-ranked seed in each window of `segment`. Ties go to the leftmost."""
    words = sliding_int64_view(segment).copy()
    num_seeds = len(segment) - layout.seed_bytes + 1
    hashes = _hash_seeds(words[:num_seeds], words[layout.seed_bytes - 8 :][:num_seeds])
    common_flags = is_common.take(
        (hashes >> 64 - _SEED_SLOT_BITS).view(np.int64)
    ).astype(np.uint64)
    min_keys = (
        common_flags << 63 | hashes >> 33 << 32 | np.arange(num_seeds, dtype=np.uint64)
    )
    covered = 1
    while step := min(covered, layout.reach + 1 - covered):
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        covered = covered + step
    return min_keys.view(np.int64) & 0xFFFFFFFF


def _batch_suffixes(parts: Iterable[Suffixes]) -> Iterator[Suffixes]:
    """Regroup suffixes into batches of at least `_ROWS_PER_RUN` rows. The last batch may be smaller."""
    pending, count = [], 0
    for part in parts:
        pending.append(part)
        count += len(part.places)
        if count >= _ROWS_PER_RUN:
            batch = suffix_runs.concat_suffixes(pending)
            pending = []
            count = 0
            yield batch
    if count:
        yield suffix_runs.concat_suffixes(pending)


def _sort_and_deduplicate(suffixes: Suffixes) -> tuple[Suffixes, np.ndarray]:
    """Sort suffixes into a run, dropping those that have an identical copy in it under a smaller `doc_id`.

    Returns the run and the spans of the dropped suffixes. This map-side deduplication shuffles a
    passage once per run, no matter how many of the run's documents contain it.
    """
    extents = np.stack(
        [suffixes.places["after"], suffixes.places["before"]], axis=1
    ).view(np.uint8)
    keys = as_byte_strings(np.hstack([suffixes.heads, suffixes.contexts, extents]))
    order = np.argsort(keys, kind="stable")
    is_duplicate = _has_smaller_id_in_group(
        suffixes.places["doc_id"][order], run_starts(keys[order])
    )
    duplicates = suffixes.places[order[is_duplicate]]
    return suffixes.take(order[~is_duplicate]), _build_spans(
        duplicates, duplicates["before"], duplicates["after"]
    )


def _has_smaller_id_in_group(ids: np.ndarray, group_starts: np.ndarray) -> np.ndarray:
    return ids > np.repeat(
        np.minimum.reduceat(ids, group_starts), np.diff(group_starts, append=len(ids))
    )


def _build_spans(
    locations: np.ndarray, before: np.ndarray, after: np.ndarray
) -> np.ndarray:
    spans = np.empty(len(locations), _SPAN_DTYPE)
    spans["doc_id"], spans["variant"] = locations["doc_id"], locations["variant"]
    spans["start"], spans["end"] = (
        locations["start"] - before,
        locations["start"] + after,
    )
    return spans


def _partition_run(
    run: Suffixes, resolved_spans: np.ndarray, layout: _BucketLayout, level: int
) -> pa.Table:
    """Partition a sorted run into front-coded shuffle blocks and distribute `resolved_spans` across them.

    A suffix's seed determines its bucket. Each shuffle fixes one more digit of the bucket number. The
    sender fills the remaining digits with a salt, which keeps every intermediate merge bucket-sized.
    """
    seed_hashes = _hash_leading_seeds(run.heads, layout)
    num_salts = layout.fan_out ** (layout.levels - level)
    salt = (int(seed_hashes.sum()) + int(run.places["doc_id"].sum())) % num_salts
    targets = (mix64(seed_hashes) % layout.buckets).view(
        np.int64
    ) // num_salts * num_salts + salt
    order = np.argsort(targets, kind="stable")
    block_starts = run_starts(targets[order])
    encoded_runs = [
        suffix_runs.encode_run(run.take(rows))
        for rows in np.split(order, block_starts[1:])
    ]
    encoded_spans = [
        spans.tobytes() for spans in np.array_split(resolved_spans, len(encoded_runs))
    ]
    return pa.table(
        [targets[order[block_starts]], encoded_runs, encoded_spans],
        schema=_SHUFFLE_BLOCK_SCHEMA,
    )


def _merge_shuffle_blocks(
    blocks: pa.Table, layout: _BucketLayout
) -> tuple[Suffixes, np.ndarray, np.ndarray]:
    """Merge shuffle blocks and return the sorted suffixes, their LCP array and the already resolved spans."""
    suffixes, lcp, run_ids = suffix_runs.decode_runs(
        blocks["run"].to_pylist(), layout.width, layout.reach
    )
    order, lcp = suffix_runs.merge_runs(suffixes.heads, lcp, run_ids)
    return (
        suffixes.take(order),
        lcp,
        np.frombuffer(b"".join(blocks["spans"].to_pylist()), _SPAN_DTYPE),
    )


def _find_duplicate_windows(
    suffixes: Suffixes, lcp: np.ndarray, layout: _BucketLayout
) -> np.ndarray:
    """For each sorted suffix, return the span of any of its windows that also occur under a smaller `doc_id`.

    Two windows that start `offset` bytes before their suffixes are equal if the suffixes share the
    remaining width and their contexts share `offset` bytes. Both conditions are LCP array intervals.
    """
    max_neighbor_lcp = np.maximum(lcp, np.append(lcp[1:], 0))
    rows = np.flatnonzero(max_neighbor_lcp + suffixes.places["before"] >= layout.width)
    if not len(rows):
        return np.empty(0, _SPAN_DTYPE)
    lcp = np.minimum.reduceat(lcp[: rows[-1] + 1], np.append(0, rows[:-1] + 1))
    _, contexts, locations = suffixes.take(rows)
    context_order = np.argsort(as_byte_strings(contexts), kind="stable")
    context_lcp = adjacent_lcp(contexts[context_order])
    context_rank = np.argsort(context_order)
    ids = locations["doc_id"].copy()
    max_offset = locations["before"].copy()
    min_offset = layout.width - np.minimum(max_neighbor_lcp[rows], locations["after"])

    before = np.zeros(len(rows), np.int32)
    after = np.zeros(len(rows), np.int32)
    for offset in range(layout.reach + 1):
        candidates = np.flatnonzero((min_offset <= offset) & (offset <= max_offset))
        interval_ids = np.cumsum(lcp < layout.width - offset)[candidates]
        window_keys = (
            interval_ids << 32
            | np.cumsum(context_lcp < offset)[context_rank[candidates]]
        )
        order = np.argsort(window_keys, kind="stable")
        candidates = candidates[order]
        duplicates = candidates[
            _has_smaller_id_in_group(ids[candidates], run_starts(window_keys[order]))
        ]
        before[duplicates], after[duplicates] = offset, np.maximum(
            after[duplicates], layout.width - offset
        )
    return _build_spans(locations, before, after)[after > 0]


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_text_batches(batches, 2**22):
        sizes, removed, kept = [], [], []
        for text, spans in zip(chunk["text"].to_pylist(), chunk["spans"]):
            starts, ends = (
                _merge_spans(spans.values.to_numpy()) if spans.is_valid else ([], [])
            )
            sizes.append(len(text))
            removed.append(list(zip(starts, ends)))
            kept.append(
                b"".join(
                    text[start:end]
                    for start, end in zip([0, *ends], [*starts, len(text)])
                )
            )
        columns = [
            chunk["doc_id"],
            pa.array(sizes),
            pa.array(removed, _SPAN_LIST_TYPE),
            pa.array(kept, pa.binary()),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_bytes", "removed", "kept"])


def _merge_spans(spans: np.ndarray) -> tuple[list[int], list[int]]:
    """Merge overlapping or adjacent packed spans and return the starts and ends of the merged ranges."""
    spans = np.sort(spans)
    starts = spans >> 32
    ends = np.maximum.accumulate(spans & 0xFFFFFFFF)
    gaps = starts[1:] > ends[:-1]
    return starts[np.append(True, gaps)].tolist(), ends[np.append(gaps, True)].tolist()
