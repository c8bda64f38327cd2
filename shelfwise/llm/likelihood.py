"""How likely documents are under a language model learnt from the corpus.

A token is a word or the end of a document.  Its chance is that of its class,
which a gated recurrent network predicts from all the text before it, times its
share of the class, which follows from the counts of all tokens.  The most
frequent tokens are classes of their own; the others are classed by how they end.

The corpus is cut in chunks of bounded text, each with a list of its different
words.  Words are counted and classed through these lists, and every document
comes back as a short sequence of classes, which the network reads.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm import recurrent
from shelfwise.llm.text import slices, summed, word_hashes, word_spans
from shelfwise.session import ensure_checkpoint_dir, new_run_dir

# A chunk holds about this many bytes of text, one document at least.
CHUNK_BYTES = 32 << 20

# Classes of one token each, the end of a document first, and classes of other words.
SINGLE = 48
ENDINGS = 48
CLASSES = SINGLE + ENDINGS

# Passes over the network's weights: each takes its own part of the documents, and then the tasks' weights are averaged.
ROUNDS = 3

# Tokens of documents that a task reads side by side: many, as the longest document is read to its end alone.
READ_TOKENS = 8_000_000

END = 0  # the hash of no word


def tokens_and_endings(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the tokens of all texts, the class of each one's last two letters, and the n + 1 token offsets."""
    starts, ends, bounds = word_spans(text, offsets)
    bounds = bounds + np.arange(len(bounds))
    last = np.zeros(bounds[-1], bool)
    last[bounds[1:] - 1] = True
    tokens, endings = np.full(len(last), END, np.uint64), np.zeros(len(last), np.uint8)
    tokens[~last] = word_hashes(text, starts, ends)
    letters = np.where((text >= 65) & (text <= 90), text + 32, text).astype(np.uint32)
    before = np.where(ends - starts > 1, letters[np.maximum(ends - 2, 0)], 0) if len(ends) else np.zeros(0, np.uint32)
    endings[~last] = ((letters[ends - 1] << 8 | before).astype(np.uint32) * np.uint32(2654435761) >> np.uint32(16)) % ENDINGS
    return tokens, endings, bounds


def _chunk(number: int, parts: list) -> list[pa.RecordBatch]:
    """The rows of a chunk: its documents as places in a list of words, and that list, frequent words first."""
    tokens, endings = (np.concatenate([part[i] for part in parts]) for i in (2, 3))
    learn = np.concatenate([np.repeat(part[1].to_numpy(zero_copy_only=False), np.diff(part[4])) for part in parts])
    coded = pa.array(tokens).dictionary_encode()
    words, place = coded.dictionary.to_numpy(), coded.indices.to_numpy()
    ending = np.zeros(len(words), np.uint8)
    ending[place] = endings
    count = np.bincount(place[learn], minlength=len(words))
    order = np.argsort(-count, kind="stable")
    rank = np.empty(len(words), np.int32)
    rank[order] = np.arange(len(words))
    place = rank[place]
    chunk = (TaskContext.get().partitionId() << 32) + number
    out, at = [], 0
    for doc_ids, learns, own, _, bounds in parts:
        n = len(doc_ids)
        lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(place[at:at + len(own)]))
        out.append([pa.array(np.full(n, chunk)), doc_ids, learns, lists, pa.nulls(n, pa.list_(pa.int64())),
                    pa.nulls(n, pa.list_(pa.int32())), pa.nulls(n, pa.list_(pa.int64()))])
        at += len(own)
    out.append([pa.array([chunk]), *(pa.nulls(1, column.type) for column in out[0][1:4]),
                pa.array([words[order].view(np.int64)], pa.list_(pa.int64())),
                pa.array([ending[order].astype(np.int32)], pa.list_(pa.int32())),
                pa.array([count[order]], pa.list_(pa.int64()))])
    names = ["chunk", "doc_id", "learn", "tokens", "words", "endings", "counts"]
    return [pa.RecordBatch.from_arrays(columns, names) for columns in out]


def _classed(sizes: pd.DataFrame):
    """Turn the tokens of a chunk's documents into classes, and add up what their counts alone say."""
    tokens, different = np.zeros((2, CLASSES))
    tokens[sizes["kind"]], different[sizes["kind"]] = sizes["tokens"], sizes["words"]

    def look_up(documents: pa.Table, answers: pa.Table) -> pa.Table:
        documents, at = documents.combine_chunks(), answers["place"].to_numpy()
        count, kind = np.zeros(len(at), np.int64), np.zeros(len(at), np.uint8)
        count[at], kind[at] = answers["n"].to_numpy(), answers["kind"].to_numpy()
        base = np.log10((count + 0.1) / (tokens.sum() + 0.1 * (different.sum() + 1)))
        share = np.where(kind < SINGLE, 0, np.log10((count + 0.1) / (tokens[kind] + 0.1 * (different[kind] + 1))))
        lists = documents["tokens"].combine_chunks()
        length = pc.list_value_length(lists).to_numpy()
        place, ends = pc.list_flatten(lists).to_numpy(), np.concatenate([[0], np.cumsum(length)])

        def added(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values[place], ends[:-1]) if len(length) else np.zeros(0, values.dtype)

        kinds = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(length), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(kind[place])])
        return pa.table({"doc_id": documents["doc_id"], "learn": documents["learn"], "n_tokens": length.astype(np.int64),
                         "n_known": added((count > 0).astype(np.int64)), "base_score": added(base), "share_score": added(share),
                         "kinds": kinds.cast(pa.binary())})

    return look_up


def _read(batches):
    """Batches cut in parts of a few million tokens: (rows, a sequence of classes for each)."""
    for batch in batches:
        sequences = [np.frombuffer(kinds.as_buffer(), np.uint8) for kinds in batch.column("kinds")]
        part = np.cumsum([len(s) for s in sequences]) // READ_TOKENS
        edges = np.flatnonzero(np.diff(part, prepend=-1, append=-2))
        for first, last in zip(edges[:-1], edges[1:], strict=True):
            yield batch.slice(first, last - first), sequences[first:last]


def _followers(sequences: DataFrame) -> np.ndarray:
    """Log chance of each class after another, from the documents to learn from."""
    def count(batches):
        counts = np.zeros(CLASSES ** 2, np.int64)
        for _, part in _read(batches):
            flat = np.concatenate([np.zeros(1, np.uint8), *part]).astype(np.int64)  # an end stands before each document
            counts += np.bincount(flat[:-1] * CLASSES + flat[1:], minlength=CLASSES ** 2)
        return counts

    counts = summed(sequences, count, CLASSES ** 2).reshape(CLASSES, CLASSES)
    usual = (counts.sum(0) + 0.1) / (counts.sum() + 0.1 * CLASSES)
    return np.log((counts + 5 * usual) / (counts.sum(1, keepdims=True) + 5))


def _learnt(sequences: DataFrame, followers: np.ndarray) -> np.ndarray:
    """Weights of the network: in each round all tasks go on from the same ones, and those they reach are averaged by tokens."""
    weights = recurrent.start_weights(CLASSES)
    for turn in range(ROUNDS):
        def learn(batches, before=weights, rate=0.01 / (turn + 1)):
            now, tokens = before, 0
            for _, part in _read(batches):
                now = recurrent.train(now, followers, part, END, rate)
                tokens += sum(map(len, part))
            return np.append(now * tokens, tokens)

        own = sequences.filter(F.pmod(F.xxhash64("doc_id", "kinds"), F.lit(ROUNDS)) == turn)
        *total, tokens = summed(own, learn, len(weights) + 1, np.float64)
        weights = np.array(total) / tokens if tokens else weights
    return weights


def score_documents(docs: DataFrame, learn: str = "learn") -> DataFrame:
    """Score whole texts by a model learnt from the rows whose column ``learn`` is true.

    Returns for each row of ``docs`` (doc_id, text and ``learn``): ``doc_id,
    learn, n_tokens, n_known, train_tokens, base_score, score``.  ``n_known``
    counts the tokens that were learnt from, ``base_score`` is the log10 chance
    of the text if each token came by its count alone, and ``score`` that under
    the model.  Words are compared with A-Z in small letters.  Null and empty texts are one token, their end.
    Every word has a chance; one that was not learnt from counts as a tenth.
    Without rows to learn from, every token is as likely as a new one.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)

    def read(batches):
        parts, held, number = [], 0, 0
        for rows, data, offsets in slices(batches):
            parts.append((rows.column("doc_id"), rows.column("learn"), *tokens_and_endings(data, offsets)))
            held += len(data)
            if held >= CHUNK_BYTES:
                yield from _chunk(number, parts)
                parts, held, number = [], 0, number + 1
        if parts:
            yield from _chunk(number, parts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"chunk long, doc_id {kind}, learn boolean, tokens array<int>, words array<long>, endings array<int>, "
              "counts array<long>")
    folder = new_run_dir(spark, "likelihood")
    (docs.select("doc_id", F.coalesce(learn, F.lit(False)).alias("learn"), "text").mapInArrow(read, schema)
     .write.parquet(f"{folder}/tokens"))
    parts = spark.read.schema(schema).parquet(f"{folder}/tokens")

    listed = (parts.filter("words is not null")
              .select("chunk", F.posexplode(F.arrays_zip("words", "endings", "counts")).alias("place", "word"))
              .select("chunk", "place", F.col("word.words").alias("word"), F.col("word.endings").alias("ending"),
                      F.col("word.counts").alias("n")))
    # Each list begins with its most frequent words, among which those of the corpus are.
    frequent = (listed.filter((F.col("place") < 1000) & (F.col("word") != END)).groupBy("word").agg(F.sum("n").alias("n"))
                .filter("n > 0").orderBy(F.desc("n"), "word").limit(SINGLE - 1).collect())
    single = F.array_position(F.array(*(F.lit(word).cast("long") for word in [END, *(r.word for r in frequent)])), F.col("word"))
    same = Window.partitionBy("word")
    (listed.select(F.col("chunk").alias("asking"), "place", F.sum("n").over(same).alias("n"),
                   F.when(single > 0, single - 1).otherwise(F.col("ending") + SINGLE).cast("int").alias("kind"),
                   (F.row_number().over(same.orderBy("chunk")) == 1).alias("first"))
     .write.parquet(f"{folder}/words"))
    words = spark.read.parquet(f"{folder}/words")
    sizes = (words.filter("first and n > 0").groupBy("kind").agg(F.sum("n").alias("tokens"), F.count(F.lit(1)).alias("words"))
             .toPandas())

    classed = (f"doc_id {kind}, learn boolean, n_tokens long, n_known long, base_score double, share_score double, kinds binary")
    (parts.filter("words is null").select("chunk", "doc_id", "learn", "tokens").groupBy("chunk")
     .cogroup(words.select("asking", "place", "n", "kind").groupBy("asking")).applyInArrow(_classed(sizes), classed)
     .write.parquet(f"{folder}/classes"))
    sequences = spark.read.schema(classed).parquet(f"{folder}/classes")
    tasks = int(sizes["tokens"].sum()) // (2 * READ_TOKENS)
    if sequences.rdd.getNumPartitions() < tasks:
        sequences = sequences.repartition(tasks)

    own = sequences.filter("learn").select("doc_id", "kinds")
    followers = _followers(own)
    weights = _learnt(own, followers)

    def score(batches):
        for rows, part in _read(batches):
            found = recurrent.log_likelihoods(weights, followers, part, END) / np.log(10)
            columns = {name: rows.column(name) for name in ("doc_id", "learn", "n_tokens", "n_known", "base_score")}
            columns["score"] = pa.array(found + rows.column("share_score").to_numpy())
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return (sequences.mapInArrow(score, f"doc_id {kind}, learn boolean, n_tokens long, n_known long, base_score double, "
                                        "score double")
            .select("doc_id", "learn", "n_tokens", "n_known", F.lit(int(sizes["tokens"].sum())).cast("long").alias("train_tokens"),
                    "base_score", "score"))
