"""Byte-level BPE encoding and decoding with a sentencepiece model made from ranks.

A rank file lists the byte strings of a vocabulary by merge priority.
``piece_model`` writes it down as a sentencepiece BPE model: each byte becomes
one printable character, each piece scores its negative rank, and nothing is
normalised.  The model then merges the pairs a rank-based encoder would merge.
Texts are cut by a split pattern first and each match is encoded on its own;
decoding maps the characters of the pieces back to their bytes.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import itertools
import struct
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StructType

from shelfwise.llm.text import slices

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# Each byte is written as the letter that many places after this one.
FIRST_LETTER = 0x4E00

# A task remembers the ids of this many different matches before it starts afresh.
REMEMBERED = 250_000

_LETTERS = "".join(chr(FIRST_LETTER + b) for b in range(256))
_TO_LETTERS = dict(enumerate(_LETTERS))


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file (base64, space, rank on each line), by rank."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(piece)) for piece, rank in map(bytes.split, lines))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"the ranks in {path} are not 0 to {len(ranked) - 1}")
    return [piece for _, piece in ranked]


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol buffer field: a message or string, an integer or a 32-bit float."""
    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def piece_model(ranks: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose ids are the ranks.

    The unknown piece that every model needs comes last; no text yields it, as
    all 256 bytes are pieces.
    """
    pieces = [_field(1, piece.decode("latin-1").translate(_TO_LETTERS).encode())
              + _field(2, float(-rank)) for rank, piece in enumerate(ranks)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(3, 2) + _field(40, len(ranks))  # BPE; id of the unknown piece
    # No begin, end or padding pieces: their ids are -1 (as 64-bit integers).
    trainer += b"".join(_field(number, (1 << 64) - 1) for number in (41, 42, 43))
    # Identity: no dummy prefix, no white space removed or escaped.
    normalizer = _field(1, b"identity") + b"".join(_field(number, 0) for number in (3, 4, 5))
    return b"".join(_field(1, piece) for piece in pieces) + _field(2, trainer) + _field(3, normalizer)


class Codec:
    """Encodes texts to packed little-endian 32-bit ids, and decodes them."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        import regex
        import sentencepiece

        ranks = read_ranks(path)
        self._split = regex.compile(pattern).findall
        self._model = sentencepiece.SentencePieceProcessor(model_proto=piece_model(ranks))
        self._seen: dict[str, bytes] = {}
        back = {letter: byte for byte, letter in enumerate(_LETTERS)}
        self._bytes = [bytes(back[letter] for letter in self._model.id_to_piece(i))
                       for i in range(len(ranks))]

    def _learn(self, matches: set[str]) -> None:
        """Encode matches not met before, all in one call of the model."""
        if len(self._seen) >= REMEMBERED:
            self._seen.clear()
        new = [match for match in matches if match not in self._seen]
        letters = [match.encode().decode("latin-1").translate(_TO_LETTERS) for match in new]
        ids = self._model.encode(letters, num_threads=1) if new else []
        self._seen.update(zip(new, (array("I", i).tobytes() for i in ids), strict=True))

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The packed ids of each text, working on a few texts at a time."""
        texts = iter(texts)
        while some := [self._split(text) for text in itertools.islice(texts, 32)]:
            self._learn(set().union(*some))
            for matches in some:
                yield b"".join(map(self._seen.__getitem__, matches))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self._bytes.__getitem__, array("I", ids)))


@functools.lru_cache(maxsize=2)
def codec(path: str, pattern: str) -> Codec:
    """The codec of a rank file and pattern, made once in each Python worker."""
    return Codec(path, pattern)


def encode_texts(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN,
                 text: str = "text") -> DataFrame:
    """Add ``token_ids``: the ids of each whole text as an array; null texts count as empty.

    A column of ``docs`` named ``token_ids`` is replaced.  ``ranks_path`` must
    exist on every executor.
    """
    docs = docs.drop("token_ids")

    def encode(batches):
        coder = codec(ranks_path, pattern)
        for rows, *_ in slices(batches, text):
            ids = list(coder.encode(t or "" for t in rows.column(text).to_pylist()))
            ends = np.concatenate([[0], np.cumsum([len(i) // 4 for i in ids])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))
            yield pa.RecordBatch.from_arrays([*rows.columns, lists], [*rows.schema.names, "token_ids"])

    return docs.mapInArrow(encode, StructType([*docs.schema.fields]).add("token_ids", ArrayType(IntegerType())))


def round_trip_digests(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode and decode each whole text; return sizes and digests of both results.

    ``doc_id, n_tokens, ids_sha256, decoded_sha256``: the ids are hashed as
    little-endian unsigned 32-bit integers.  Each row gives one row; a null
    text counts as empty.
    """
    def digest(batches):
        coder = codec(ranks_path, pattern)
        for rows, *_ in slices(batches):
            found = [(len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(coder.decode(ids)).hexdigest())
                     for ids in coder.encode(t or "" for t in rows.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), *map(pa.array, zip(*found, strict=True))],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        digest, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
