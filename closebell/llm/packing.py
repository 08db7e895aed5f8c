"""Pack tokenized documents into sequences with Sum-of-Squares bin packing (Csirik et al., JACM 2006).

The algorithm is online, so each task packs its partition while tokenizing it and tokens are never shuffled.
"""

import os
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import accumulate, batched, chain, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from closebell.llm.arrays import chunk_text_batches
from closebell.llm.corpus import doc_id, map_text_batches, sanitized_text
from closebell.llm.tokens import ID_BYTES, TokenEncoder

SEQUENCE_TOKENS = 2048
DEFAULT_TOKENIZER = "word_bpe_49k.json"

_PIECE_INT_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
)
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _PIECE_INT_COLUMNS), ("ids", pa.binary())]
)


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token offset `start`."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, start: int, length: int) -> "Piece":
        return self._replace(
            start=self.start + start,
            ids=self.ids[start * ID_BYTES : (start + length) * ID_BYTES],
        )


class SumOfSquaresPacker:
    """Online bin packer for token windows. `levels[h]` is the number of open windows holding h tokens."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.levels = np.zeros(capacity + 1, np.int64)
        self._windows: dict[int, list[list[Piece]]] = defaultdict(list)

    def best_level(self, length: int) -> int:
        """Return the fill level at which adding `length` tokens minimizes the sum of squared window counts.

        Level 0 means opening a new window. Empty and full windows are excluded from the sum.
        Ties go to the highest level.
        """
        counts = self.levels[: self.capacity - length + 1]
        removal_cost = np.where(counts > 0, 1 - 2 * counts, 2**40)
        insertion_cost = 2 * self.levels[length:] + 1
        removal_cost[0] = insertion_cost[-1] = 0
        return len(counts) - 1 - int((removal_cost + insertion_cost)[::-1].argmin())

    def place(self, piece: Piece) -> list[Piece] | None:
        """Add a piece to a window at the best fill level. Return the window if it is now full, else None."""
        level, window = self.best_level(piece.length), []
        if level:
            window = self._windows[level].pop()
            self.levels[level] -= 1
        window.append(piece)
        level += piece.length
        if level == self.capacity:
            return window
        self._windows[level].append(window)
        self.levels[level] += 1
        return None

    def close(self, top_up: bool) -> Iterator[list[Piece]]:
        """Flush all open windows. With `top_up`, split the emptiest windows to fill the fullest."""
        windows = deque(
            window
            for level in sorted(self._windows)
            for window in self._windows.pop(level)
        )
        self.levels[:] = 0
        while windows:
            window = windows.pop()
            remaining = self.capacity - sum(piece.length for piece in window)
            while top_up and remaining and windows:
                piece = windows[0].pop()
                if piece.length > remaining:
                    windows[0].append(piece.part(remaining, piece.length - remaining))
                elif not windows[0]:
                    windows.popleft()
                window.append(piece.part(0, remaining))
                remaining -= window[-1].length
            yield window


def fill_windows(
    documents: Iterable[Piece], capacity: int, top_up: bool, max_open: int
) -> Iterator[list[Piece]]:
    packer = SumOfSquaresPacker(capacity)
    for document in documents:
        for start in range(0, document.length, capacity):
            if window := packer.place(document.part(start, capacity)):
                yield window
        if packer.levels.sum() >= max_open:
            yield from packer.close(top_up)
    yield from packer.close(top_up)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 1,
    top_up: bool = True,
    max_open: int = 4096,
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per piece.

    The output columns are `doc_id`, `start`, `length`, `doc_tokens`, `sequence_id`, `offset` and `ids`,
    which holds the piece's token ids as little-endian 32-bit values. Sequence ids are unique but not
    consecutive.

    Each document's full `text` is tokenized, terminated with `eos_id` and split every `capacity` tokens.
    Open windows are flushed when a task ends or their number reaches `max_open`. With `top_up`, the
    emptiest are split to fill the rest, leaving at most one partial window per flush; otherwise they are
    emitted as is. The tokenizer file is read on the driver, by default from the `TOKENIZER_DIR` directory.

    A null or empty text produces only `eos_id`. Every row is packed, including duplicates and rows with a
    null `doc_id`, in an order that is deterministic across task retries. Other columns are ignored.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = TokenEncoder(tokenizer_broadcast.value)
        for chunk in chunk_text_batches(batches, 2**20):
            for document_id, ids in zip(
                chunk["doc_id"].to_pylist(), encoder.encode(chunk["text"])
            ):
                yield Piece(document_id, 0, len(ids) // ID_BYTES + 1, ids + eos_bytes)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in islice(batches, 1):
            windows = fill_windows(
                tokenize(chain([first_batch], batches)), capacity, top_up, max_open
            )
            for window_batch in batched(
                enumerate(windows, first_batch["task"][0].as_py() << 32), 512
            ):
                yield pa.RecordBatch.from_pylist(
                    [
                        row
                        for indexed_window in window_batch
                        for row in _window_to_rows(*indexed_window)
                    ],
                    _PIECE_SCHEMA,
                )

    texts = docs.select(doc_id(), sanitized_text()).sortWithinPartitions(
        "doc_id", "text"
    )
    return map_text_batches(
        texts.withColumn("task", F.spark_partition_id()),
        pack_partition,
        from_arrow_schema(_PIECE_SCHEMA),
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per `sequence_id`, with `n_tokens`, piece start `offsets` and `ids`.

    `ids` is padded to `capacity` tokens unless `n_tokens` is a power of two.
    """
    sorted_parts = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "parts"
    )
    padded_length_expr = f"if(bit_count(n_tokens) = 1, n_tokens, {capacity})"
    pad_literal = f"X'{pad_id.to_bytes(ID_BYTES, 'little').hex()}'"
    concat_expr = "aggregate(parts.ids, X'', (so_far, ids) -> concat(so_far, ids))"
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_parts)
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "parts.offset AS offsets",
            f"rpad({concat_expr}, int({padded_length_expr} * {ID_BYTES}), {pad_literal}) AS ids",
        )
    )


def _window_to_rows(sequence_id: int, window: list[Piece]) -> Iterator[dict]:
    for piece, offset in zip(
        window, accumulate((piece.length for piece in window), initial=0)
    ):
        yield piece._asdict() | {
            "length": piece.length,
            "sequence_id": sequence_id,
            "offset": offset,
        }
