"""Formatting, tokens, mixing and the text classifiers on small made-up rows."""

import hashlib
import os
import random

import numpy as np
import pytest

from shelfwise.llm import bpe, chat, language, mixing, quality, toxicity

ODD_TEXTS = ["", "plain words", "é ü 漢字   x", "a" * 3000, " " * 300 + "b", "I'll 12,345\r\n\t!?", "</s><|endoftext|>", "\x00\x01"]


def test_examples_read_back_as_the_turns_they_were_made_from(spark):
    # Made-up turns, some of which look like template marks.
    turns = [(1, 0, "system", "be <|end|> kind"), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "<\\/s> yes"),
             (1, 3, "user", None), (1, 4, "assistant", "<|text|>\\"), (2, 0, "user", "alone"), (3, None, None, ""),
             (3, 1, "assistant", "é漢"), (3, 1, "assistant", "é漢")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    examples = chat.expand_replies(frame)
    assert {(r.conv_id, r["count"]) for r in examples.groupBy("conv_id").count().collect()} == {(1, 2), (2, 1), (3, 2)}
    for row in chat.read_back(examples).collect():
        own = [(role or "", text or "") for c, _, role, text in turns if c == row.conv_id]
        learnt = "".join(text for role, text in own if role == "assistant")
        assert row.n_turns == len(own)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())


def test_ids_are_those_of_a_rank_based_encoder(spark):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    reference = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, special_tokens={},
                                  mergeable_ranks={piece: i for i, piece in enumerate(bpe.read_ranks(path))})
    frame = spark.createDataFrame([*enumerate(ODD_TEXTS), (99, None)], "doc_id long, text string")
    for row in bpe.encode_texts(frame, path).collect():
        assert row.token_ids == reference.encode_ordinary(row.text or "")
    for row in bpe.round_trip_digests(frame, path).collect():
        text = ODD_TEXTS[row.doc_id] if row.doc_id < 99 else ""
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_the_mix_meets_its_targets(spark):
    rng = random.Random(1)
    docs = [(i, rng.choice(["a", "b", "c", None]), "w " * int(rng.paretovariate(1.2) * 5)) for i in range(2000)]
    docs += [(5000, "tiny", "one two three"), (5001, "tiny", None), (5002, "empty", "")]
    frame = spark.createDataFrame(docs, "doc_id long, source string, text string")
    mixed = mixing.mix(frame)
    rows = mixed.collect()
    assert len(rows) == len(docs) and all(0 <= r.copies <= 3 and r.taken == r.copies * r.size for r in rows)
    by = {}
    for r in rows:
        by.setdefault(r.source, []).append(r)
    target = {s: found[0].target for s, found in by.items()}
    assert sum(target.values()) == pytest.approx(sum(r.size for r in rows))
    assert target["tiny"] == 9 and target["empty"] == 0  # their caps
    for s, found in by.items():
        assert sum(r.taken for r in found) == pytest.approx(target[s], rel=0.01, abs=1)
    assert sorted(mixing.mix(frame).select("doc_id", "copies").collect()) == sorted((r.doc_id, r.copies) for r in rows)
    assert mixing.take(frame, mixed).count() == sum(r.copies for r in rows)


def words(rng, stems, n):
    return " ".join(rng.choice(stems) + rng.choice(stems) for _ in range(n))


def test_languages_are_told_apart_and_letterless_texts_are_not_guessed(spark):
    rng = random.Random(3)
    stems = {f"l{k}": [rng.choice("bcdfgklmnprst") + rng.choice("aeiou") + rng.choice("lnrs") for _ in range(12)] for k in range(8)}
    rows = [(i, words(rng, stems[lang], 12), lang) for i, lang in enumerate(list(stems) * 30)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(frame.filter("doc_id % 3 > 0"))
    held = language.identify(frame.filter("doc_id % 3 = 0"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in held]) > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "a")], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language.identify(odd, model).collect()}
    assert [found[i] for i in (1, 2, 3)] == ["und"] * 3 and found[4] in stems
    assert {r.lang_pred for r in language.identify(odd, language.fit(frame.limit(0))).collect()} == {"und"}


def test_poor_documents_score_below_good_ones(spark):
    rng = random.Random(5)
    plain = [words(rng, ["ka", "lo", "mir", "ten"], rng.randint(5, 80)) + "." for _ in range(200)]
    rows = [(i, t if i % 4 else t.upper().replace(" ", "!! "), int(i % 4 > 0)) for i, t in enumerate(plain)]
    rows.append((999, None, None))
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    measured = quality.measures(frame)
    model = quality.fit(measured, frame.select("doc_id", "quality").filter("doc_id % 3 > 0"))
    got = {r.doc_id: r for r in quality.score(measured, model).collect()}
    held = [(got[i].predicted, label) for i, _, label in rows if i % 3 == 0 and label is not None]
    assert np.mean([a == b for a, b in held]) > 0.95 and 0 <= got[999].score <= 1
    unlabelled = quality.fit(measured, frame.select("doc_id", "quality").limit(0))
    assert {r.score for r in quality.score(measured, unlabelled).collect()} == {0.5}


def test_quality_weights_fit_every_pair_of_labelled_documents(spark):
    rng = np.random.default_rng(8)
    width = quality.measure(np.zeros(0, np.uint8), np.zeros(1, np.int64)).shape[1]
    values = rng.normal(3, 2, (400, width))
    good = values[:, 0] - values[:, 1] + rng.normal(0, 3, 400) > -1
    measured = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(values)], "doc_id long, measures array<double>")
    labels = spark.createDataFrame([(i, int(mark)) for i, mark in enumerate(good)], "doc_id long, quality int")
    model = quality.fit(measured, labels)
    scale = values.std(0)
    gaps = ((values[good][:, None] - values[~good]) / scale).reshape(-1, width)
    weights = model.weights * scale
    slope = 1e-3 * weights - gaps.T @ (1 / (1 + np.exp(gaps @ weights))) / len(gaps)
    assert np.abs(slope).max() < 3e-4
    assert ((values @ model.weights) < model.cut).sum() == (~good).sum()


def test_disguised_words_are_restored_and_scored(spark):
    # Made up: "florpo", "grumble" and "zibs" stand for abusive words.
    rng = random.Random(6)
    rows = []
    for i in range(600):
        text = words(rng, ["ka", "lo", "mir", "ten", "su"], 30)
        rows.append((i, f"{text} {rng.choice(['florpo', 'grumble', 'zibs'])} {text[:20]}" if i % 3 == 0 else text, int(i % 3 == 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(frame, frame.select("doc_id", "toxic"))
    clean = words(rng, ["ka", "lo", "mir", "ten", "su"], 30)
    hidden = ["florpo", "fl0rp0", "f l o r p o", "flooorpo", "grumb1e", "9rum813", "- zib5 -",
              f"- z{'i' * 60}bs -", " ".join("katensulomir" * 3 + "grumble" + "sumirkaten"), ""]
    tests = spark.createDataFrame([(i, f"{clean} {word} {clean}") for i, word in enumerate(hidden)] + [(50, None), (51, "")],
                                  "doc_id long, text string")
    got = {r.doc_id: r.score for r in toxicity.score(tests, model).collect()}
    last = len(hidden) - 1
    assert all(got[i] >= 0.3 for i in range(last)), got
    assert all(got[i] < 0.3 for i in (last, 50, 51)), got
