"""Sort, front-code and merge runs of truncated suffixes within a task.

The merge uses the LCP loser tree of Bingmann, Eberle and Sanders (Algorithmica 2017).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import zstandard

from closebell.llm.arrays import sliding_int64_view, counts_to_offsets, run_starts

# A suffix's start position, and the number of bytes its row stores after and before that position.
LOCATION_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("variant", "<i8"),
        ("start", "<i4"),
        ("after", "<i2"),
        ("before", "<i2"),
    ]
)

_LCP_DTYPE = np.dtype("<i2")
_HEADER_BYTES = LOCATION_DTYPE.itemsize + _LCP_DTYPE.itemsize
_LEAVES_PER_TREE = 16
_EXHAUSTED = -1
_BYTE_THRESHOLDS = np.array([256**power for power in range(8)], np.uint64)

# A merge takes one step per row of its largest key range, so oversample to reduce skew between ranges.
_ROWS_PER_SAMPLE, _SAMPLES_PER_RANGE = 16, 12


class Suffixes(NamedTuple):
    """A batch of suffixes, one per row: leading bytes, preceding context (reversed) and location.

    Both matrices are zero-padded.
    """

    heads: np.ndarray
    contexts: np.ndarray
    places: np.ndarray

    def take(self, indices: np.ndarray) -> "Suffixes":
        return Suffixes(*(column.take(indices, axis=0) for column in self))


def concat_suffixes(batches: Sequence[Suffixes]) -> Suffixes:
    return Suffixes(*map(np.concatenate, zip(*batches)))


def as_byte_strings(matrix: np.ndarray) -> np.ndarray:
    """View the rows of a byte matrix as fixed-width strings that compare lexicographically."""
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}").ravel()


def prefix_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    """Return a boolean mask selecting the first `lengths[i]` of `width` columns in each row i."""
    return np.tri(width + 1, width, -1, bool).take(lengths, axis=0)


def adjacent_lcp(matrix: np.ndarray) -> np.ndarray:
    """Return each row's longest common prefix (LCP) length with the previous row, or 0 for the first row."""
    mismatches = np.ones((len(matrix), matrix.shape[1] + 1), bool)
    np.not_equal(matrix[1:], matrix[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1).astype(_LCP_DTYPE)


def encode_run(run: Suffixes) -> bytes:
    """Front-code and compress a sorted run, omitting padding and each prefix shared with the previous suffix."""
    lcp = adjacent_lcp(run.heads)
    headers = np.hstack(
        [column.view(np.uint8).reshape(len(lcp), -1) for column in (run.places, lcp)]
    )
    rows = np.hstack([run.contexts[:, ::-1], run.heads])
    payload = rows[
        _encoded_byte_mask(run.places, lcp, run.heads.shape[1], run.contexts.shape[1])
    ]
    compressed_headers = zstandard.compress(headers.T.tobytes())
    return (
        len(compressed_headers).to_bytes(4, "little")
        + compressed_headers
        + zstandard.compress(payload.tobytes())
    )


def decode_runs(
    blocks: Sequence[bytes], width: int, context_width: int
) -> tuple[Suffixes, np.ndarray, np.ndarray]:
    """Decode and concatenate runs, returning the suffixes, their LCPs within each run and their run IDs."""
    headers, payloads = [], []
    for block in blocks:
        header_end = 4 + int.from_bytes(block[:4], "little")
        headers.append(
            np.frombuffer(zstandard.decompress(block[4:header_end]), np.uint8).reshape(
                _HEADER_BYTES, -1
            )
        )
        payloads.append(zstandard.decompress(block[header_end:]))
    fields = np.hstack(headers).T
    locations = fields[:, : LOCATION_DTYPE.itemsize].copy().view(LOCATION_DTYPE).ravel()
    lcp = fields[:, LOCATION_DTYPE.itemsize :].copy().view(_LCP_DTYPE).ravel()

    rows = np.zeros((len(lcp), context_width + width), np.uint8)
    rows[_encoded_byte_mask(locations, lcp, width, context_width)] = np.frombuffer(
        b"".join(payloads), np.uint8
    )
    heads = rows[:, context_width:].copy()
    rows_to_fill = np.arange(len(lcp))
    for column in range(lcp.max()):
        rows_to_fill = rows_to_fill[lcp[rows_to_fill] > column]
        source_rows = np.maximum.accumulate(
            np.where(lcp[rows_to_fill - 1] > column, 0, rows_to_fill - 1)
        )
        heads[rows_to_fill, column] = heads[source_rows, column]
    run_ids = np.repeat(np.arange(len(blocks)), [header.shape[1] for header in headers])
    return (
        Suffixes(heads, rows[:, :context_width][:, ::-1].copy(), locations),
        lcp,
        run_ids,
    )


def _encoded_byte_mask(
    locations: np.ndarray, lcp: np.ndarray, width: int, context_width: int
) -> np.ndarray:
    context_mask = ~prefix_mask(context_width - locations["before"], context_width)
    return np.hstack(
        [
            context_mask,
            prefix_mask(locations["after"], width) & ~prefix_mask(lcp, width),
        ]
    )


def merge_runs(
    strings: np.ndarray, lcp: np.ndarray, run_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs, returning the sorted row indices and the corresponding LCP array.

    Splitters partition the runs into key ranges, each with its own loser trees. All trees
    advance in lockstep, so one vectorized NumPy step performs a comparison in every tree.
    """
    range_ids = _assign_key_ranges(strings)
    comparator = _RowComparator(strings)
    order = np.argsort(range_ids, kind="stable")
    range_ids, lcp = range_ids[order], lcp[order]
    starts = run_starts(range_ids << 32 | run_ids[order])
    lcp[starts] = 0
    while len(range_starts := run_starts(range_ids[starts])) < len(starts):
        run_index = np.arange(len(starts)) - np.repeat(
            range_starts, np.diff(range_starts, append=len(starts))
        )
        order, lcp = _merge_with_loser_trees(
            comparator, order, lcp, starts, run_index % _LEAVES_PER_TREE
        )
        starts = starts[run_index % _LEAVES_PER_TREE == 0]
    boundaries = starts[1:]
    lcp[boundaries] = comparator.compare(
        order[boundaries - 1], order[boundaries], lcp[boundaries]
    )[0]
    return order, lcp


def _assign_key_ranges(strings: np.ndarray) -> np.ndarray:
    """Return each row's key range ID based on sampled splitters. Row numbers break ties between equal strings."""
    row_numbers = np.arange(len(strings), dtype=">u4").view(np.uint8).reshape(-1, 4)
    keys = as_byte_strings(np.hstack([strings, row_numbers]))
    return np.searchsorted(
        np.sort(keys[::_ROWS_PER_SAMPLE])[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE], keys
    )


class _RowComparator:
    """Vectorized, LCP-aware comparator for the rows of a byte matrix."""

    def __init__(self, strings: np.ndarray):
        self._width = strings.shape[1]
        self._eights = sliding_int64_view(strings, ">u8")

    def compare(
        self, left: np.ndarray, right: np.ndarray, known_lcp: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row pair's LCP and whether `right` sorts first, skipping `known_lcp` shared bytes."""
        lcp = known_lcp.astype(np.int64)
        right_first = np.zeros(len(left), bool)
        pending = np.flatnonzero(lcp < self._width)
        while len(pending):
            depth = lcp[pending]
            left_words = self._eights[left[pending] * self._width + depth].astype(
                np.uint64
            )
            right_words = self._eights[right[pending] * self._width + depth].astype(
                np.uint64
            )
            depth += 8 - np.searchsorted(
                _BYTE_THRESHOLDS, left_words ^ right_words, "right"
            )
            lcp[pending] = depth
            right_first[pending] = (right_words < left_words) & (depth < self._width)
            pending = pending[(left_words == right_words) & (depth < self._width)]
        return np.minimum(lcp, self._width), right_first

    def play(self, rows, left, left_lcp, right, right_lcp):
        """Run loser-tree comparisons of `rows[left]` and `rows[right]`, given their LCPs with the last output row.

        The longer LCP wins, so bytes are read only on a tie. Returns the winners and their LCPs
        with the last output row, then the losers and their LCPs with the winner.
        """
        right_wins = right_lcp > left_lcp
        loser_lcp = np.minimum(left_lcp, right_lcp)
        tied = np.flatnonzero((left_lcp == right_lcp) & (left_lcp != _EXHAUSTED))
        loser_lcp[tied], right_wins[tied] = self.compare(
            rows[left[tied]], rows[right[tied]], left_lcp[tied]
        )
        winner = np.where(right_wins, right, left)
        return winner, np.maximum(left_lcp, right_lcp), left + right - winner, loser_lcp


def _merge_with_loser_trees(
    comparator: _RowComparator,
    rows: np.ndarray,
    lcp: np.ndarray,
    starts: np.ndarray,
    leaves: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the runs beginning at `starts`. Each run maps to one leaf, and leaf 0 starts a new tree."""
    run_sizes = np.diff(starts, append=len(rows))
    tree_starts = starts[leaves == 0]
    tree_sizes = np.diff(tree_starts, append=len(rows))
    trees = np.arange(len(tree_starts))
    height = int(leaves.max()).bit_length()
    leaf_nodes = leaves + 2**height
    row_to_leaf = np.repeat(leaf_nodes, run_sizes)
    successor_lcp = np.roll(lcp, -1)
    successor_lcp[counts_to_offsets(run_sizes)[1:] - 1] = _EXHAUSTED

    shape = (2 * 2**height, len(trees))
    winners = np.zeros(shape, np.int64)
    winner_lcps = np.full(shape, _EXHAUSTED, _LCP_DTYPE)
    losers = winners.copy()
    loser_lcps = winner_lcps.copy()
    run_to_tree = np.cumsum(leaves == 0) - 1
    winners[leaf_nodes, run_to_tree], winner_lcps[leaf_nodes, run_to_tree] = starts, 0
    for node in range(2**height - 1, 0, -1):
        left, right = 2 * node, 2 * node + 1
        result = comparator.play(
            rows, winners[left], winner_lcps[left], winners[right], winner_lcps[right]
        )
        winners[node], winner_lcps[node], losers[node], loser_lcps[node] = result

    merged = np.empty_like(rows)
    merged_lcp = np.empty_like(lcp)
    winner = winners[1]
    winner_lcp = winner_lcps[1]
    losers = losers.ravel()
    loser_lcps = loser_lcps.ravel()
    for step in range(tree_sizes.max()):
        merged[tree_starts[trees] + step], merged_lcp[tree_starts[trees] + step] = (
            rows[winner],
            winner_lcp,
        )
        is_active = tree_sizes[trees] > step + 1
        trees = trees[is_active]
        winner = winner[is_active]
        node, winner, winner_lcp = (
            row_to_leaf[winner],
            winner + 1,
            successor_lcp[winner],
        )
        for _ in range(height):
            node >>= 1
            slot = node * shape[1] + trees
            result = comparator.play(
                rows, winner, winner_lcp, losers[slot], loser_lcps[slot]
            )
            winner, winner_lcp, losers[slot], loser_lcps[slot] = result
    return merged, merged_lcp
