"""Load tokenizer files and split texts into *pieces* that can be tokenized independently.

A piece ends where whitespace begins, or where a punctuation mark follows an ASCII letter. Most pieces repeat within
a corpus, so results are cached per piece.
"""

import json
import os
import re
from collections.abc import Callable
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ratelake.llm import ragged

# Non-ASCII code points classified as whitespace in current or earlier Unicode versions.
_UNICODE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    0x180E,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)

_PUNCTUATION = ".,;:!?"
_PIECE_BOUNDARY_PATTERN = re.compile(rf"\s|[A-Za-z][{_PUNCTUATION}]")

# The boundaries between these pieces cover each character class before each kind of whitespace, and a letter before
# each punctuation mark.
_PROBE_PIECES = (
    "Word",
    " 12",
    " it's",
    "\tend.",
    "\n\nNext",
    "  3",
    "\n?!",
    " x",
    *(f"{mark}y" for mark in _PUNCTUATION),
    "\r\n",
)

CACHE_BYTES = 32 << 20


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """Read a `tokenizers` file and return its JSON with truncation and padding disabled.

    Raises `ValueError` if the tokenizer can't process pieces independently.
    """
    spec = json.loads(Path(path).read_text(encoding="utf-8")) | {
        "truncation": None,
        "padding": None,
    }
    for token in spec["added_tokens"]:
        depends_on_context = any(
            token[option]
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
        if depends_on_context or _PIECE_BOUNDARY_PATTERN.search(token["content"]):
            raise ValueError(
                f"{path}: the added token {token['content']!r} depends on the text around it"
            )
    splitter = WordSplitter(spec)
    if splitter.words("".join(_PROBE_PIECES)) != [
        word for piece in _PROBE_PIECES for word in splitter.words(piece)
    ]:
        raise ValueError(
            f"{path}: its words don't end where white space or punctuation begins"
        )
    return json.dumps(spec)


class WordSplitter:
    """Applies a tokenizer's normalizer and pre-tokenizer without its model.

    Both are delegated to the `tokenizers` library, because their results depend on its Unicode tables.
    """

    def __init__(self, spec: dict):
        empty_model_spec = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps(spec | empty_model_spec))
        if tokenizer.pre_tokenizer is None:
            raise ValueError("the tokenizer doesn't split its text into words")
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str

    def words(self, text: str) -> list[str]:
        return [word for word, _ in self._split(self._normalize(text))]


class PieceCache:
    """Maps each text to the concatenated results of its pieces, calling `compute` only on cache misses.

    When the cache exceeds `capacity` bytes, the least recently used half is evicted. Eviction affects performance
    but not results.
    """

    def __init__(
        self, compute: Callable[[list[str]], pa.ListArray], capacity: int = CACHE_BYTES
    ):
        self._compute = compute
        self._capacity = capacity
        self._pieces = pa.array([], pa.binary())
        self._lists = compute([])
        self._idle_calls = np.zeros(0, np.int32)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        pieces, offsets = split_into_pieces(texts)
        encoded = pieces.dictionary_encode()
        slots = self._slots(encoded.dictionary)
        piece_results = self._lists.take(slots).take(encoded.indices)
        while (
            len(self._pieces)
            and self._pieces.nbytes + self._lists.nbytes > self._capacity
        ):
            self._keep(
                np.argsort(self._idle_calls, kind="stable")[: len(self._pieces) // 2]
            )
        return ragged.to_lists(
            piece_results.values, piece_results.offsets.to_numpy()[offsets]
        )

    def _slots(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache slot of each distinct piece, computing and inserting any missing entries."""
        # Reversing the lookup would build a hash table of the whole cache on every call.
        piece_indices = (
            pc.index_in(self._pieces, value_set=pieces).fill_null(-1).to_numpy()
        )
        hit_slots = np.flatnonzero(piece_indices >= 0)
        slots = np.full(len(pieces), -1)
        slots[piece_indices[hit_slots]] = hit_slots

        misses = pieces.filter(slots < 0)
        slots[slots < 0] = len(self._pieces) + np.arange(len(misses))
        self._lists = pa.concat_arrays(
            [self._lists, self._compute(misses.cast(pa.string()).to_pylist())]
        )
        self._pieces = pa.concat_arrays([self._pieces, misses])
        self._idle_calls = np.pad(self._idle_calls + 1, (0, len(misses)))
        self._idle_calls[hit_slots] = 0
        return slots

    def _keep(self, slots: np.ndarray) -> None:
        self._pieces, self._lists = self._pieces.take(slots), self._lists.take(slots)
        self._idle_calls = self._idle_calls[slots]


def split_into_pieces(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return a flat array of pieces and each text's offsets into it. Splits occur only before ASCII characters."""
    content, text_offsets = ragged.from_strings(texts)
    is_blank = content <= ord(" ")
    candidates = np.flatnonzero(is_blank[1:] & ~is_blank[:-1]) + 1
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[candidates] = np.isin(content[candidates], list(b" \t\n\r"))

    after_multibyte = candidates[content[candidates - 1] >= 0x80]
    preceding_bytes = sum(
        content.take(after_multibyte - 1 - i, mode="clip").astype(np.int32) << 8 * i
        for i in range(3)
    )
    encoded_spaces = [
        int.from_bytes(chr(code_point).encode()) for code_point in _UNICODE_SPACES
    ]
    is_boundary[
        after_multibyte[
            np.isin(preceding_bytes, encoded_spaces)
            | np.isin(preceding_bytes & 0xFFFF, encoded_spaces)
        ]
    ] = False

    punctuation_positions = (
        np.flatnonzero(np.isin(content[1:], list(_PUNCTUATION.encode()), kind="sort"))
        + 1
    )
    is_boundary[punctuation_positions] = np.isin(
        content[punctuation_positions - 1], list(ascii_letters.encode())
    )

    is_boundary[text_offsets] = True
    piece_offsets = np.flatnonzero(is_boundary)
    return ragged.to_binaries(content, piece_offsets), np.searchsorted(
        piece_offsets, text_offsets
    )
