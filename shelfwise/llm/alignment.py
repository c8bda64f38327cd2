"""Align the tokens of two tokenizers and count which tokens stand for the same bytes.

Both tokenizers cut the same bytes, so where tokens of both end, a group ends:
the smallest stretch that whole tokens of either make up.  Tokens whose bytes
overlap are linked.  How many documents of the corpus hold a link tells which
piece of the one vocabulary best matches a token of the other.

The tokens of many documents are worked on at once as flat Arrow arrays.  The
corpus is cut in chunks of bounded text.  A chunk lists its different links once,
so what is counted, joined and sent back grows with its vocabulary, not with its
tokens, and a link that every document holds is one row for each chunk.
"""

from __future__ import annotations

import functools
import hashlib
import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.text import slices
from shelfwise.session import ensure_checkpoint_dir, new_run_dir

# A chunk holds about this many bytes of text, one document at least.
CHUNK_BYTES = 8 << 20

# In a document-end key the document takes the bits above these.
END_BITS = 40

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: printable ones themselves, others from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in own]
    return {chr(byte): byte for byte in own} | {chr(256 + i): byte for i, byte in enumerate(others)}


class ByteLevelTokenizer:
    """The byte-level BPE vocabulary of a tokenizer file, with the bytes of each id in ``pieces``.

    The ids after the single bytes follow the order of the merges, so they serve
    as ranks for a faster encoder.  What that one can't split, the tokenizer
    itself encodes.
    """

    def __init__(self, path: str):
        import tiktoken

        self._path = path
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        letters, ids = byte_letters(), model["vocab"]
        merges = [merge if isinstance(merge, str) else " ".join(merge) for merge in model["merges"]]
        if [ids[merge.replace(" ", "")] for merge in merges] != list(range(256, 256 + len(merges))):
            raise ValueError(f"the ids in {path} do not follow the order of its merges")
        ranks = {bytes(letters[c] for c in piece): i for piece, i in ids.items()}
        self._fast = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = [b""] * (max(ranks.values()) + 1)
        for piece, i in ranks.items():
            self.pieces[i] = piece

    @functools.cached_property
    def _whole(self):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(self._path)
        tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        return tokenizer

    def encode(self, text: str) -> np.ndarray:
        try:
            return self._fast.encode_to_numpy(text, disallowed_special=()).astype(np.int32)
        except ValueError:  # white space too long for the faster pattern
            return np.array(self._whole.encode(text, add_special_tokens=False).ids, np.int32)


class PieceTokenizer:
    """A sentencepiece model, with the bytes of each id in ``pieces``."""

    def __init__(self, path: str):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.pieces = [bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()
                       for i, piece in enumerate(map(self._model.id_to_piece, range(self._model.get_piece_size())))]

    def encode(self, text: str) -> np.ndarray:
        return np.array(self._model.encode(text, num_threads=1), np.int32)


def _table(strings: list[bytes]) -> pa.Array:
    return pa.array(strings, pa.large_binary())


def joined(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an array of large binary values side by side, and the n + 1 offsets of the values."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    ends = np.frombuffer(offsets, np.int64)[strings.offset:strings.offset + len(strings) + 1]
    return np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]], ends - ends[0]


@dataclass
class Vocabulary:
    """A tokenizer, the bytes of its pieces, and its ids as text before each of two separators."""

    tokenizer: ByteLevelTokenizer | PieceTokenizer
    separator: str

    def __post_init__(self):
        self.bytes = _table(self.tokenizer.pieces)
        self.sizes = pc.binary_length(self.bytes)
        self.written = _table([f"{i}{s}".encode() for i in range(len(self.bytes)) for s in (",", self.separator)])


@functools.lru_cache(maxsize=2)
def vocabularies(byte_path: str, piece_path: str) -> tuple[Vocabulary, Vocabulary]:
    """Both vocabularies, read once in each Python worker."""
    return Vocabulary(ByteLevelTokenizer(byte_path), "|"), Vocabulary(PieceTokenizer(piece_path), ";")


def _lists(ids: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(i) for i in ids])])
    return pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pa.array(np.concatenate([*ids, np.zeros(0, np.int32)])))


def _says(vocabulary: Vocabulary, ids: np.ndarray, text: bytes) -> bool:
    return joined(vocabulary.bytes.take(pa.array(ids)))[0].tobytes() == text


def _ends(vocabulary: Vocabulary, lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, document-end keys (the document, then the byte at which the token ends in it) and documents of all tokens."""
    ids, document = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
    ends = np.concatenate([[0], pc.cumulative_sum(vocabulary.sizes.take(ids).cast(pa.int64())).to_numpy()])
    own = ends[1:] - ends[lists.offsets.to_numpy()[document]]
    return ids.to_numpy(), document << END_BITS | own, document


def align(texts: list[str | None], a: Vocabulary, b: Vocabulary) -> tuple[dict[str, np.ndarray | list[str]], pa.Table]:
    """Align the tokens of some texts: figures for each text, and its links as ``document, link, times``.

    A link is the id of ``a`` times the size of ``b``, plus the id of ``b``.
    """
    tokens = []
    for text in texts:
        pair = [a.tokenizer.encode(f" {text}"), b.tokenizer.encode(text)] if text else [np.zeros(0, np.int32)] * 2
        if text and not all(_says(v, ids, f" {text}".encode()) for v, ids in zip((a, b), pair, strict=True)):
            pair = [np.zeros(0, np.int32)] * 2
        tokens.append(pair)
    lists = [_lists([pair[side] for pair in tokens]) for side in (0, 1)]
    (a_ids, a_keys, a_of), (b_ids, b_keys, b_of) = (_ends(v, x) for v, x in zip((a, b), lists, strict=True))

    shared = pa.table({"key": a_keys, "a": np.arange(len(a_keys))}).join(
        pa.table({"key": b_keys, "b": np.arange(len(b_keys))}), "key", join_type="inner", use_threads=False)
    a_last, b_last = np.zeros(len(a_keys), np.int64), np.zeros(len(b_keys), np.int64)
    a_last[shared["a"].to_numpy()] = b_last[shared["b"].to_numpy()] = 1

    # Write down the groups: before a token stand the earlier ones of its own side, and
    # those that the other side has in earlier groups (for b, in its own group too).
    a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
    a_ends, b_ends = np.append(0, np.flatnonzero(a_last) + 1), np.append(0, np.flatnonzero(b_last) + 1)
    codes = np.zeros(len(a_ids) + len(b_ids), np.int64)
    codes[np.arange(len(a_ids)) + b_ends[a_group]] = 2 * a_ids + a_last
    codes[np.arange(len(b_ids)) + a_ends[b_group + 1]] = 2 * b_ids + b_last + len(a.written)
    written, ends = joined(pa.chunked_array([a.written, b.written]).take(pa.array(codes)).combine_chunks())
    edges = ends[lists[0].offsets.to_numpy() + lists[1].offsets.to_numpy()]
    hashes = [hashlib.sha256(written[start:end - 1]).hexdigest() if end > start else ""
              for start, end in zip(edges[:-1], edges[1:], strict=True)]

    # Each stretch between neighbouring ends of either side is one overlap.
    stretches = np.sort(np.concatenate([a_keys, b_keys[b_last == 0]]), kind="stable")
    link = (a_ids[np.searchsorted(a_keys, stretches)].astype(np.int64) * len(b.bytes)
            + b_ids[np.searchsorted(b_keys, stretches)])
    links = (pa.table({"document": stretches >> END_BITS, "link": link, "one": np.ones(len(link), np.int32)})
             .group_by(["document", "link"], use_threads=False).aggregate([("one", "sum")])
             .rename_columns(["document", "link", "times"]).sort_by("document"))
    n = len(texts)
    return {"n_a": np.bincount(a_of, minlength=n), "n_b": np.bincount(b_of, minlength=n),
            "n_groups": np.bincount(a_of[a_last > 0], minlength=n),
            "n_links": np.bincount(stretches >> END_BITS, minlength=n), "groups_sha256": hashes}, links


def _chunk(number: int, size_b: int, parts: list) -> list[pa.RecordBatch]:
    """The rows of a chunk: its documents, whose links are places in a list, and that list with document counts."""
    known = (pa.concat_tables(links for *_, links in parts).group_by("link", use_threads=False)
             .aggregate([("document", "count")]))
    values, count = known["link"].combine_chunks(), known["document_count"].to_numpy()
    chunk = (TaskContext.get().partitionId() << 32) + number
    none = {"links": pa.int32(), "times": pa.int32(), "a": pa.int32(), "b": pa.int32(), "documents": pa.int64()}
    out = []
    for doc_ids, figures, links in parts:
        ends = pa.array(np.searchsorted(links["document"].to_numpy(), np.arange(len(doc_ids) + 1)).astype(np.int32))
        places = pc.index_in(links["link"].combine_chunks(), value_set=values)
        times = links["times"].combine_chunks().cast(pa.int32())
        columns = {"chunk": pa.array(np.full(len(doc_ids), chunk)), "doc_id": doc_ids,
                   **{name: pa.array(value) for name, value in figures.items()},
                   "links": pa.ListArray.from_arrays(ends, places), "times": pa.ListArray.from_arrays(ends, times)}
        out.append(columns | {name: pa.nulls(len(doc_ids), pa.list_(none[name])) for name in ("a", "b", "documents")})
    lists = {"a": values.to_numpy() // size_b, "b": values.to_numpy() % size_b, "documents": count}
    last = {name: pa.nulls(1, column.type) for name, column in out[0].items()}
    out.append(last | {"chunk": pa.array([chunk])}
               | {name: pa.array([value], pa.list_(none[name])) for name, value in lists.items()})
    return [pa.RecordBatch.from_arrays(list(columns.values()), list(columns)) for columns in out]


def _look_up(documents: pa.Table, answers: pa.Table) -> pa.Table:
    """Add up what the corpus says of the links of each document of a chunk."""
    documents = documents.combine_chunks()
    place = answers["place"].to_numpy()
    count, best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
    count[place], best[place] = answers["n"].to_numpy(), answers["best"].to_numpy()
    lists = documents["links"].combine_chunks()
    links = pc.list_flatten(lists).to_numpy()
    times = pc.list_flatten(documents["times"].combine_chunks()).to_numpy().astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
    sums = {name: np.diff(np.concatenate([[0], np.cumsum(value[links] * times)])[ends])
            for name, value in (("n_best", best), ("count_sum", count))}
    kept = ("doc_id", "n_a", "n_b", "n_groups", "n_links")
    return pa.table({**{name: documents[name] for name in kept}, **sums, "groups_sha256": documents["groups_sha256"]})


def align_tokenizers(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Align a byte-level vocabulary (a) with a sentencepiece model (b) over ``doc_id, text``.

    Each row of ``docs`` gives one: ``doc_id``; ``n_a, n_b``, its tokens;
    ``n_groups``; ``n_links``, pairs of tokens with common bytes; ``n_best``,
    links that no other link of the same token of a exceeds in documents;
    ``count_sum``, the documents of all its links added up; and
    ``groups_sha256``, a digest of the groups' ids.  A text is encoded with a
    space before it.  Null and empty texts have no tokens, nor have texts that a
    tokenizer does not give back byte by byte; their figures are 0 and their
    digest is empty.  Both files must exist on every executor.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)

    def encode(batches):
        a, b = vocabularies(byte_path, piece_path)
        parts, held, number = [], 0, 0
        for rows, data, _ in slices(batches):
            parts.append((rows.column("doc_id"), *align(rows.column("text").to_pylist(), a, b)))
            held += len(data)
            if held >= CHUNK_BYTES:
                yield from _chunk(number, len(b.bytes), parts)
                parts, held, number = [], 0, number + 1
        if parts:
            yield from _chunk(number, len(b.bytes), parts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"chunk long, doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
              "links array<int>, times array<int>, a array<int>, b array<int>, documents array<long>")
    folder = new_run_dir(spark, "alignment")
    docs.select("doc_id", "text").mapInArrow(encode, schema).write.parquet(folder)
    parts = spark.read.schema(schema).parquet(folder)

    asked = (parts.filter("a is not null").select("chunk", F.posexplode(F.arrays_zip("a", "b", "documents")).alias("place", "link"))
             .select("chunk", "place", "link.*"))
    counts = asked.groupBy("a", "b").agg(F.sum("documents").alias("n"))
    known = (counts.join(counts.groupBy("a").agg(F.max("n").alias("most")), "a")
             .select("a", "b", "n", (F.col("n") == F.col("most")).cast("int").alias("best")).checkpoint())
    answers = asked.join(known, ["a", "b"]).select(F.col("chunk").alias("asking"), "place", "n", "best")
    return (parts.filter("a is null").drop("a", "b", "documents").groupBy("chunk").cogroup(answers.groupBy("asking"))
            .applyInArrow(_look_up, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                                    "count_sum long, groups_sha256 string"))
