"""BPE encoding and decoding that matches the output of the `tokenizers` library.

Each task processes its own rows, so no shuffle is needed. Only the tokenizer file is broadcast.
"""

import json
import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from ratelake.llm import ragged
from ratelake.llm.columns import with_struct_fields
from ratelake.llm.merges import MergeTable
from ratelake.llm.pieces import PieceCache, WordSplitter, read_tokenizer
from ratelake.llm.workers import LazyBroadcast, map_chunks, map_texts


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add `ids`, the token ids of the full text; empty for null or empty text.

    No special tokens are added, but any that appear in the text are mapped to their ids. Runtime is linear in text
    length, even for a single long word. Duplicate rows are each encoded.
    """
    codec = _broadcast_codec(docs, tokenizer_file)
    return docs.withColumn(
        "ids", map_texts(lambda texts: codec.value.encode(texts), "array<int>")
    )


def decode(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode `ids` into `decoded`, keeping special tokens. Null lists and null or unknown ids produce no text."""
    codec = _broadcast_codec(df, tokenizer_file)
    return df.withColumn(
        "decoded",
        map_chunks(lambda ids: codec.value.decode(ids), "string", F.col("ids")),
    )


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add both `ids` and `decoded`, as `decode(encode(docs))` does, in a single pass through Python."""
    codec = _broadcast_codec(docs, tokenizer_file)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = codec.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, codec.value.decode(ids)], ["ids", "decoded"]
        )

    return with_struct_fields(
        docs, map_texts(encode_and_decode, "ids array<int>, decoded string")
    )


class PreTokenizer:
    """Splits text into special tokens and words."""

    def __init__(self, spec: dict):
        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._splitter = WordSplitter(spec)

    def read(self, text: str) -> Iterator[tuple[str, bool]]:
        """Yield (pre-token, is_special) pairs, with words represented as byte-level symbols."""
        for index, part in enumerate(self._specials.split(text)):
            if index % 2:
                yield part, True
            else:
                for word in self._splitter.words(part):
                    yield word, False


class Codec:
    """Encodes and decodes Arrow chunks within one Python worker."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        self._reader = PreTokenizer(spec)
        self._merges = MergeTable(spec["model"])
        self.encode = PieceCache(self._encode_pieces)

        decoder = spec["decoder"] and spec["decoder"]["type"]
        if decoder not in (None, "ByteLevel"):
            raise ValueError(f"the decoder {decoder} is not supported")
        # Without a decoder, token strings are joined with spaces.
        self._separator = b"" if decoder else b" "
        to_bytes = (
            partial(_token_to_bytes, _build_byte_decoder()) if decoder else str.encode
        )
        id_to_bytes = {
            token_id: to_bytes(token)
            for token, token_id in (
                spec["model"]["vocab"] | self._reader.special_ids
            ).items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)],
            pa.binary(),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._spellings))
        )
        token_bytes = self._spellings.take(pc.if_else(in_range, flat_ids, None))
        offsets = ragged.lengths_to_offsets(
            token_bytes.is_valid().to_numpy(zero_copy_only=False)
        )[ragged.list_offsets(ids)]
        joined = pc.binary_join(
            ragged.to_lists(token_bytes.drop_null(), offsets),
            pa.scalar(self._separator),
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_pieces(self, pieces: list[str]) -> pa.ListArray:
        return pa.array(map(self._encode_piece, pieces), pa.list_(pa.int32()))

    def _encode_piece(self, piece: str) -> list[int]:
        ids = []
        for word, is_special in self._reader.read(piece):
            ids += (
                [self._reader.special_ids[word]]
                if is_special
                else self._merges.encode(word)
            )
        return ids


def _broadcast_codec(df: DataFrame, tokenizer_file: str) -> LazyBroadcast[Codec]:
    return LazyBroadcast(
        df.sparkSession, partial(Codec, read_tokenizer(tokenizer_file))
    )


def _build_byte_decoder() -> dict[str, int]:
    """Map symbols to bytes. Printable bytes map to themselves; the rest use consecutive code points from 256."""
    alphabet = set(ByteLevel.alphabet())
    unprintable = [byte for byte in range(256) if chr(byte) not in alphabet]
    return {
        symbol: ord(symbol) if ord(symbol) < 256 else unprintable[ord(symbol) - 256]
        for symbol in alphabet
    }


def _token_to_bytes(symbol_bytes: dict[str, int], name: str) -> bytes:
    return (
        bytes(map(symbol_bytes.get, name))
        if symbol_bytes.keys() >= set(name)
        else name.encode()
    )
