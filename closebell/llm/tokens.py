"""Encode text with a `tokenizers` file, caching token IDs per word when that does not change the output."""

import re
import string
from array import array
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from closebell.llm.arrays import WHITE_SPACE, build_byte_mask, flatten_to_bytes

ID_BYTES = 4

_WORD_CACHE_SIZE = 600_000
_LETTERS = build_byte_mask(string.ascii_letters.encode())
_PUNCTUATION = build_byte_mask(string.punctuation.replace("'", "").encode())

# Letters in the Latin, Greek and Cyrillic Unicode blocks.
_ALPHABET = [
    letter for letter in map(chr, range(0x500)) if letter.isupper() or letter.islower()
]

_PROBE_TEXT = "It's  a Test,\tnaïve café!\n\nx1 (y=2.5) don't... ΟΔΟΣ Straße\r\n終わり。 end-to-end snake_case a.b "


class TokenEncoder:
    """Encode texts as little-endian 32-bit token IDs, without special tokens.

    Words repeat throughout a corpus, and splitting text into words dominates tokenization time. If a
    probe shows that the tokenizer encodes words independently, each word is encoded once and cached, and
    letter-only words go directly to the tokenizer's model. Otherwise, texts are encoded in full.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._spelling = {
            ord(letter): normalized
            for letter in _ALPHABET
            if (normalized := self._spell(letter))
        }
        self._is_plain = re.compile(
            f"[a{''.join(map(chr, self._spelling))}]+"
        ).fullmatch
        self._known: dict[str, bytes] = {}
        probes = [
            _PROBE_TEXT,
            " ".join(f"{letter}a{letter}" for letter in _ALPHABET),
            "a".join(string.punctuation),
        ]
        self.by_word = self._by_word(pa.array(probes)) == self._whole(probes)

    def encode(self, texts: pa.Array) -> list[bytes]:
        if not self.by_word:
            return self._whole(texts.to_pylist())
        encoded = self._by_word(texts)
        if self._added:
            has_added_token = pc.match_substring_regex(
                texts, "|".join(map(re.escape, self._added)), ignore_case=True
            )
            for row in np.flatnonzero(has_added_token):
                (encoded[row],) = self._whole([texts[row].as_py()])
        return encoded

    def _whole(self, texts: Sequence[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]

    def _spell(self, letter: str) -> str | None:
        """Normalize and pre-tokenize a mid-word letter. Return None if it splits the word or merges with a neighbour."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        word = normalizer.normalize_str(f"a{letter}a") if normalizer else f"a{letter}a"
        pieces = (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(word)]
            if pre_tokenizer
            else [word]
        )
        return (
            pieces[0][1:-1]
            if len(pieces) == 1 and pieces[0][0] == pieces[0][-1] == "a"
            else None
        )

    def _by_word(self, texts: pa.Array) -> list[bytes]:
        data, offsets = flatten_to_bytes(texts)
        is_space = WHITE_SPACE.take(data)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[:-1] & ~is_space[1:] | _LETTERS.take(
            data[:-1]
        ) & _PUNCTUATION.take(data[1:])
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        words = pc.ascii_trim_whitespace(pieces).dictionary_encode()
        ids = pa.array(
            self._look_up(words.dictionary.to_numpy(zero_copy_only=False)),
            pa.large_binary(),
        )
        encoded, word_offsets = flatten_to_bytes(ids.take(words.indices))
        return [
            part.tobytes()
            for part in np.split(
                encoded, word_offsets[np.searchsorted(boundaries, offsets[1:-1])]
            )
        ]

    def _look_up(self, words: Sequence[str]) -> list[bytes]:
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        encoded = list(map(self._known.get, words))
        fallback_indices = []
        for index in [index for index, ids in enumerate(encoded) if ids is None]:
            word = words[index]
            if self._is_plain(word):
                tokens = self._model.tokenize(word.translate(self._spelling))
                encoded[index] = self._known[word] = array(
                    "I", [token.id for token in tokens]
                ).tobytes()
            else:
                fallback_indices.append(index)
        for index, ids in zip(
            fallback_indices, self._whole([words[index] for index in fallback_indices])
        ):
            encoded[index] = self._known[words[index]] = ids
        return encoded
