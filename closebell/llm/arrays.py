"""NumPy views of Arrow string columns for vectorized text processing."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2**19

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _MIX_A, _MIX_B = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def build_byte_mask(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the bytes in `byte_values`."""
    return np.isin(np.arange(256), list(byte_values))


WHITE_SPACE = build_byte_mask(b" \t\n\v\f\r")


class TokenizedTexts(NamedTuple):
    """Word hashes and byte offsets for a batch of texts. Text i has the words `bounds[i]:bounds[i + 1]`."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class NGrams(NamedTuple):
    """Word n-grams as parallel arrays of hash, source text index and first word index."""

    hashes: np.ndarray
    texts: np.ndarray
    firsts: np.ndarray


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most `max_bytes` of `text`, not counting each chunk's last row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        chunk_starts = run_starts((np.cumsum(sizes) - sizes) // max_bytes)
        for start, count in zip(chunk_starts, np.diff(chunk_starts, append=len(sizes))):
            yield batch.slice(start, count)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([np.ones(min(1, len(values)), bool), values[1:] != values[:-1]])
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(starts[i], starts[i] + counts[i])` for every i."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def count_per_segment(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the set flags in each segment between consecutive offsets."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _MIX_A
    values = (values ^ (values >> 27)) * _MIX_B
    return values ^ (values >> 31)


def sliding_int64_view(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """View the eight bytes starting at each position of `data` as one integer, zero-padded at the end."""
    padded = np.concatenate([data.ravel(), np.zeros(8, np.uint8)])
    return np.ndarray(data.size + 1, dtype, padded, strides=(1,))


def split_words(
    data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE
) -> TokenizedTexts:
    """Split each text into words on separator bytes and compute a 64-bit hash of each word."""
    in_word = ~separators.take(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    int64_view = sliding_int64_view(data)
    sizes = ends - starts
    hashes = (
        mix64(int64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        + sizes.view(np.uint64) * GOLDEN
    )
    long_words = np.flatnonzero(sizes > 8)
    extra_blocks = (sizes[long_words] - 1) // 8
    word_idx = np.repeat(long_words, extra_blocks)
    block_offsets = 8 * concat_ranges(np.ones_like(long_words), extra_blocks)
    blocks = (
        int64_view[starts[word_idx] + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[word_idx] - block_offsets, 8)]
    )
    np.add.at(hashes, word_idx, mix64(blocks + block_offsets.view(np.uint64) * GOLDEN))
    return TokenizedTexts(mix64(hashes), starts, ends, np.searchsorted(starts, offsets))


def word_ngrams(word_hashes: np.ndarray, bounds: np.ndarray, size: int) -> NGrams:
    """Return all n-grams of `size` words within each text, given hashes and bounds as in `TokenizedTexts`."""
    count = max(0, len(word_hashes) - size + 1)
    hashes = np.zeros(count, np.uint64)
    for shift in range(size):
        hashes = hashes * GOLDEN + word_hashes[shift : shift + count]
    text_idx = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    ngram_starts = np.flatnonzero(text_idx[:count] == text_idx[size - 1 :])
    return NGrams(mix64(hashes[ngram_starts]), text_idx[ngram_starts], ngram_starts)
