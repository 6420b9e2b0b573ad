"""Byte-level BPE backed by a SentencePiece model that is built directly from a rank file.

SentencePiece merges characters, so each byte is mapped to a unique character. It merges the
highest-scoring pair first, so a piece's score is its negated rank. Normalisation is disabled.
The resulting ids equal the ranks that byte-level BPE produces.

Pre-tokenization uses the Unicode 16 definitions of letters and digits, as tiktoken does.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Sequence
from contextlib import suppress
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reeltag.llm.arrays import (
    lengths_to_offsets,
    get_list_offsets,
    pack_bytes,
    pack_lists,
    unpack_bytes,
)
from reeltag.llm.batches import map_column_in_arrow
from reeltag.llm.documents import text_bytes, select_texts

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern for the common 50,000-token vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16. The ``regex`` package may recognise them, so they are
# masked with a permanently unassigned code point before the split pattern is applied.
NEWER_UNICODE_CHARS = regex.compile(
    "[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2"
    "\ua7f1\uab6c\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1"
    "\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8"
    "\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2"
    "\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81"
    "\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2"
    "\U0001e6e4\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe\U0001e6ff"
    "\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f]"
)
UNASSIGNED_CHAR = "\uffff"

# Byte b maps to the character U+0100 + b. None of these has a special meaning in SentencePiece.
BYTE_CODEPOINT_OFFSET = 0x100
PRETOKENS_PER_STRING = 16

# Limits for the per-task cache of pre-token ids: number of entries and pre-token length in bytes.
MAX_CACHE_ENTRIES = 2**18
MAX_CACHE_KEY_BYTES = 64

# Each distinct pre-token is looked up once per slice, so larger slices deduplicate more lookups.
SLICE_BYTES = 2**21

# Enum values from the SentencePiece model format.
NORMAL_PIECE, UNKNOWN_PIECE, BPE_MODEL = 1, 2, 2


def read_ranks(path: str) -> list[bytes]:
    """Read a file of ``<token in base64> <rank>`` lines and return the tokens in rank order."""
    lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
    tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
    if sorted(tokens_by_rank) != list(range(len(tokens_by_rank))):
        raise ValueError(f"the ranks in {path} must count from 0 without gaps")
    return [tokens_by_rank[rank] for rank in range(len(tokens_by_rank))]


def serialise_model(tokens: Sequence[bytes]) -> bytes:
    """Serialise a SentencePiece model: piece ``i`` is ``tokens[i]``, then an unused ``<unk>``."""
    if not {bytes([byte]) for byte in range(256)} <= set(tokens):
        raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
    pieces = [
        (_bytes_to_unicode(token), -rank, NORMAL_PIECE)
        for rank, token in enumerate(tokens)
    ]
    pieces.append(("<unk>", 0, UNKNOWN_PIECE))
    encoded_pieces = (
        _encode_protobuf_field(
            1,
            _encode_protobuf_field(1, piece.encode())
            + _encode_protobuf_field(2, float(score))
            + _encode_protobuf_field(3, piece_type),
        )
        for piece, score, piece_type in pieces
    )
    trainer_spec = _encode_protobuf_field(3, BPE_MODEL) + _encode_protobuf_field(
        4, len(pieces)
    )
    # Disable the dummy prefix, extra whitespace removal and whitespace escaping.
    normalizer_spec = (
        _encode_protobuf_field(1, b"identity")
        + _encode_protobuf_field(3, 0)
        + _encode_protobuf_field(4, 0)
        + _encode_protobuf_field(5, 0)
    )
    return b"".join(
        [
            *encoded_pieces,
            _encode_protobuf_field(2, trainer_spec),
            _encode_protobuf_field(3, normalizer_spec),
        ]
    )


class ByteBpe:
    """A byte-level BPE tokenizer for use in Spark tasks. Its model (about 1 MB) is broadcast."""

    def __init__(
        self, spark: SparkSession, tokens: Sequence[bytes], pattern: str = SPLIT_PATTERN
    ) -> None:
        self.size = len(tokens)
        self._pattern = regex.compile(pattern)
        self._model = spark.sparkContext.broadcast(serialise_model(tokens))

    def encode(self, utf8_texts: pa.BinaryArray) -> pa.ListArray:
        """Encode each text as token ids. Invalid UTF-8 bytes are split like punctuation."""
        as_strings = utf8_texts.cast(pa.binary()).view(pa.string())
        has_newer_chars = pc.match_substring_regex(
            as_strings, NEWER_UNICODE_CHARS.pattern
        )
        matches = list(
            map(self._pretokens, utf8_texts.to_pylist(), has_newer_chars.to_pylist())
        )
        pretokens = pa.array(
            list(chain.from_iterable(matches)), pa.binary()
        ).dictionary_encode()
        ids, offsets = self.encode_pretokens(pretokens)
        return pack_lists(ids, offsets[lengths_to_offsets(list(map(len, matches)))])

    def encode_pretokens(
        self, pretokens: pa.DictionaryArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets of each pre-token within it."""
        cache_indices = pc.index_in(pretokens.dictionary, self._memo["pretoken"])
        is_cache_miss = cache_indices.is_null()
        new_entries = self._merge(pretokens.dictionary.filter(is_cache_miss))
        new_indices = len(self._memo) + np.arange(len(new_entries), dtype=np.int32)
        cache_indices = pc.replace_with_mask(
            cache_indices, is_cache_miss, new_indices
        ).take(pretokens.indices)
        packed_ids = pa.concat_arrays([self._memo["ids"], new_entries["ids"]]).take(
            cache_indices
        )
        if (free_slots := MAX_CACHE_ENTRIES + self.size - len(self._memo)) > 0:
            is_cacheable = pc.less_equal(
                pc.binary_length(new_entries["pretoken"]), MAX_CACHE_KEY_BYTES
            )
            self._memo = pa.concat_batches(
                [self._memo, new_entries.filter(is_cacheable)[:free_slots]]
            )
        data, offsets = unpack_bytes(packed_ids)
        return data.view(np.int32), offsets // 4

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes. An out-of-vocabulary id raises an error."""
        data, offsets = unpack_bytes(self._token_bytes.take(id_lists.flatten()))
        return pack_bytes(data, offsets[get_list_offsets(id_lists)])

    def _pretokens(self, text: bytes, has_newer_chars: bool) -> list[str] | list[bytes]:
        if not has_newer_chars:
            with suppress(UnicodeDecodeError):
                return self._pattern.findall(text.decode())
        decoded = text.decode(errors="surrogateescape")
        matches = self._pattern.finditer(
            NEWER_UNICODE_CHARS.sub(UNASSIGNED_CHAR, decoded)
        )
        return [
            decoded[slice(*match.span())].encode(errors="surrogateescape")
            for match in matches
        ]

    def _merge(self, pretokens: pa.BinaryArray) -> pa.RecordBatch:
        """Apply BPE merges and return each ``pretoken`` with its ``ids`` as packed 32-bit integers.

        Pre-tokens must be non-empty. They are batched into strings, each followed by a space. No
        byte maps to a space, so it blocks merges across pre-tokens and is encoded as ``<unk>``.
        """
        data, offsets = unpack_bytes(pretokens)
        codepoints = np.insert(
            data.astype("<u2") + BYTE_CODEPOINT_OFFSET, offsets[1:], ord(" ")
        )
        mapped_text = codepoints.tobytes().decode("utf-16-le")
        chunk_starts = (offsets + np.arange(len(offsets)))[
            :-1:PRETOKENS_PER_STRING
        ].tolist()
        chunks = [
            mapped_text[start:stop]
            for start, stop in pairwise([*chunk_starts, len(mapped_text)])
        ]
        id_lists = self._processor.encode(chunks, num_threads=1)
        ids = np.fromiter(chain.from_iterable(id_lists), np.int32)
        lengths = np.diff(np.flatnonzero(ids == self.size), prepend=-1) - 1
        return _build_cache_batch(
            pretokens, pack_bytes(ids[ids != self.size], lengths_to_offsets(lengths))
        )

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model.value)

    @cached_property
    def _token_bytes(self) -> pa.BinaryArray:
        """The model's pieces, with their characters mapped back to bytes."""
        pieces = self._processor.id_to_piece(list(range(self.size)))
        data = (
            np.frombuffer("".join(pieces).encode("utf-16-le"), "<u2")
            - BYTE_CODEPOINT_OFFSET
        )
        return pack_bytes(
            data.astype(np.uint8), lengths_to_offsets(list(map(len, pieces)))
        )

    @cached_property
    def _memo(self) -> pa.RecordBatch:
        """The pre-token cache, seeded so that a vocabulary entry skips merging and gets one id."""
        ids = pack_bytes(np.arange(self.size, dtype=np.int32), np.arange(self.size + 1))
        return _build_cache_batch(self._token_bytes, ids)


def load_tokenizer(spark: SparkSession, path: str | None = None) -> ByteBpe:
    """Load a tokenizer from a rank file, by default `DEFAULT_RANKS` in ``$TOKENIZER_DIR``.

    Only the driver reads the file.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
    return ByteBpe(spark, read_ranks(path))


def encode_documents(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Encode each document, without special tokens and without a shuffle.

    Returns ``doc_id``, ``token_ids`` and ``round_trips`` (whether the ids decode back to the text).

    Null or empty text yields no ids. Long texts and pre-tokens are encoded whole. Ties between
    equal pairs merge leftmost first. Null document ids and duplicate rows pass through, other
    columns are ignored, and empty input gives an empty result.
    """

    def encode_batch(texts: pa.BinaryArray) -> list[pa.Array]:
        ids = tokenizer.encode(texts)
        return [ids, pc.equal(tokenizer.decode(ids), texts)]

    df = select_texts(docs, "doc_id").select("doc_id", text_bytes())
    return map_column_in_arrow(
        df,
        "text",
        encode_batch,
        "token_ids array<int>, round_trips boolean",
        SLICE_BYTES,
    )


def decode_documents(encoded_docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode ``token_ids`` and add the resulting bytes as a ``decoded`` column.

    A null list or null id decodes to no bytes. An existing ``decoded`` column is replaced.
    """
    df = encoded_docs.withColumn("decoded", F.col("token_ids"))
    return map_column_in_arrow(
        df, "decoded", lambda id_lists: [tokenizer.decode(id_lists)], "decoded binary"
    )


def _build_cache_batch(
    pretokens: pa.BinaryArray, ids: pa.BinaryArray
) -> pa.RecordBatch:
    return pa.record_batch({"pretoken": pretokens, "ids": ids.cast(pa.large_binary())})


def _bytes_to_unicode(token: bytes) -> str:
    return "".join([chr(BYTE_CODEPOINT_OFFSET + byte) for byte in token])


def _encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a single field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
