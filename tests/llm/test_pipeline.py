"""The stages of the pipeline on small made-up documents."""

import random

import pytest

import corpus_pipeline

CLASHING = ["_id", "_hash", "_may_change", "_has_letter", "_copy", "lang_pred", "ambiguous", "removed_lines", "token_ids"]


def made_up_documents():
    rng = random.Random(5)
    stems = {"a": ["ka", "lo", "mir"], "b": ["sch", "ung", "tz"]}
    rows = [(i, "\n".join(" ".join("".join(rng.choices(stems[lang], k=3)) for _ in range(12)) for _ in range(3)),
             lang, f"s{i % 3}", 0) for i, lang in enumerate("ab" * 40)]
    return [*rows, (500, rows[0][1], "a", "s0", 0), (501, None, None, None, None), (502, "", "a", "s1", 0)]


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_columns_of_any_name_pass_unchanged(spark, name, stage):
    plain = spark.createDataFrame(made_up_documents(), "doc_id long, text string, lang string, source string, n_chars long")
    wide = plain.selectExpr("*", *(f"concat('{c} ', doc_id) AS {c}" for c in CLASHING))
    want, got = stage(spark, plain, ""), stage(spark, wide, "")
    own = [c for c in CLASHING if c not in want.columns]
    assert set(got.columns) == {*want.columns, *own}
    assert sorted(map(str, got.select(want.columns).collect())) == sorted(map(str, want.collect()))
    rows = got.select("doc_id", *own).collect()
    assert rows and all(row[c] == f"{c} {row.doc_id}" for row in rows for c in own)


def test_a_known_language_keeps_an_unclear_document(spark):
    rows = [(i, text, lang) for i, (text, lang) in enumerate([("same words", "a"), ("same words", "b"), ("same words", None), ("12 !", "a")])]
    kept = corpus_pipeline.identify_language(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert {tuple(r) for r in kept.collect()} == set(rows[:2])
