"""Similarity joins, neighbours and components against brute force on small made-up rows."""

import functools
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from shelfwise.llm import line_dedup, near_vectors, neighbours, ngram_join, set_links
from shelfwise.llm.components import connected_components
from shelfwise.llm.set_links import frequency_levels

VOCABULARY = [f"w{i}" for i in range(300)]


def made_up_documents():
    """Copies with a few changed words, passages in many documents, and odd texts."""
    rng = random.Random(4)
    text = lambda n: [rng.choice(VOCABULARY) for _ in range(n)]
    docs, passage = [], text(40)
    for _ in range(30):
        base = text(rng.randint(20, 120))
        for edits in range(rng.randint(1, 8)):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(VOCABULARY)
            docs.append(" ".join(copy))
    docs += [" ".join(text(60) + passage) for _ in range(40)]
    docs += [" ".join(passage)] * 3 + [None, "", " \n ", "one", "ONE", "one two", "a b c d e", "x" * 5000]
    docs += ["\n".join((docs[0], docs[5] if docs[5] else "", "short"))]
    return list(enumerate(docs))


def shingles(text, width=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def similar(a, b):
    return bool(a and b) and 100 * len(a & b) >= 75 * len(a | b)


def smallest_reached(nodes, links):
    low = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low


@pytest.mark.parametrize("frequent", [32, 2])
def test_documents_are_grouped_as_by_comparing_all_pairs(spark, monkeypatch, frequent):
    monkeypatch.setattr(ngram_join, "frequency_levels", functools.partial(frequency_levels, floor=frequent))
    docs = made_up_documents()
    sets = {i: shingles(text) for i, text in docs}
    links = [(i, j) for i in sets for j in sets if i < j and similar(sets[i], sets[j])]
    low = smallest_reached(sets, links)
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.join_documents(frame).collect()}
    assert len(links) > 20 and got == {i: (len(s), low[i]) for i, s in sets.items()}


def test_a_large_group_of_copies_is_compared_in_small_calls(spark, monkeypatch):
    link_leaders = ngram_join._link_leaders

    def bounded(percent):
        link = link_leaders(percent)

        def checked(rows):
            assert len(rows) < 100
            return link(rows)

        return checked

    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", 8)
    monkeypatch.setattr(ngram_join, "_link_leaders", bounded)
    copies = [(i, " ".join([*VOCABULARY[:100], f"copy{i}"])) for i in range(160)]
    found = ngram_join.join_documents(spark.createDataFrame(copies, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0}


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    rng = random.Random(8)
    copied, *others = (" ".join(rng.choice(VOCABULARY) for _ in range(60)) for _ in range(5))
    kept = [(1, copied), (1, others[0]), (5, others[1]), (None, others[2]), (None, others[3]), (7, ""), (7, ""), (None, None)]
    gone = [(1, copied), (5, copied), (None, f"{copied} more"), (None, copied), (None, others[2])]
    frame = spark.createDataFrame(gone + kept, "doc_id long, text string")
    got = corpus_pipeline.keep_one_of_each_group(spark, frame, "").collect()
    assert Counter(map(tuple, got)) == Counter(kept)


@pytest.mark.parametrize("size", [33, 50, 64, 100, 250])
def test_combined_signatures_meet_for_every_similar_pair(size):
    rng = np.random.default_rng(size)
    for _ in range(60):
        tokens = np.sort(rng.integers(0, 1 << 63, 2 * size, dtype=np.uint64))
        keep = int(np.ceil(0.86 * size))
        common, rest = tokens[:keep], tokens[keep:]
        a, b = np.sort(np.append(common, rest[:size - keep])), np.sort(np.append(common, rest[size - keep:2 * (size - keep)]))
        if not similar(set(a.tolist()), set(b.tolist())):
            continue
        with np.errstate(over="ignore"):
            one, two = (ngram_join.combined_signatures(x, ngram_join.missable(len(x), 75), len(x), 75) for x in (a, b))
        assert set(one.tolist()) & set(two.tolist())


def test_later_lines_go_as_by_comparing_all_pairs(spark):
    docs = made_up_documents()
    lines = [(i, n, shingles(line)) for i, text in docs for n, line in enumerate((text or "").split("\n"))
             if line.split()]
    want = {}
    for k, (i, n, tokens) in enumerate(lines):
        if any(similar(tokens, other) for *_, other in lines[:k]):
            want.setdefault(i, []).append(n)
    frame = spark.createDataFrame([(i, t, "old") for i, t in docs], "doc_id long, text string, removed_lines string")
    out = line_dedup.remove_repeated_lines(frame.repartition(3))
    got = {r.doc_id: r for r in out.collect()}
    assert out.columns == ["doc_id", "text", "removed_lines"] and len(got) == len(docs)
    for i, text in docs:
        gone = want.get(i, [])
        assert got[i].removed_lines == gone
        assert got[i].text == (text and "\n".join(x for n, x in enumerate(text.split("\n")) if n not in gone))


def test_lines_are_numbered_within_their_own_text(spark):
    line = "one two three four five six"
    texts = [line, "", f"{line}\nseven eight nine ten eleven", None, f"{line}\nkept one two three four\n",
             f"{line}\nkept five six seven eight", "\n\n", f"kept nine ten eleven twelve\n{line}"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r.removed_lines for r in line_dedup.remove_repeated_lines(frame).collect()}
    assert got == {0: [], 1: [], 2: [0], 3: [], 4: [0], 5: [0], 6: [], 7: [1]}


def test_only_lines_with_like_sketches_are_compared(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 63, 40).astype(np.uint64)
    # One token is shared by all; of the others, ever more are replaced.
    sets = [np.concatenate([base[:40 - n], rng.integers(0, 1 << 63, n).astype(np.uint64)]) for n in range(40)]
    sketches = line_dedup.line_sketches(np.concatenate(sets), np.arange(0, 1601, 40))
    line = "struct<size int, place int, sketch long>"
    frame = spark.createDataFrame(
        [(n, (40, 0, int(sketches[0])), (40, 0, int(sketch))) for n, sketch in enumerate(sketches)],
        f"n int, a {line}, b {line}")
    found = {r.n for r in frame.filter(line_dedup.could_match("a", "b", 75)).collect()}
    alike = {n for n in range(40) if 100 * (40 - n) >= 75 * (40 + n)}
    assert alike <= found and not found & set(range(25, 40))


def test_tokens_are_ordered_by_owner_then_value():
    rng = np.random.default_rng(7)
    for owners in (1, 300, 200_000):
        tokens, owner = rng.integers(0, 50, 5000).astype(np.uint64), rng.integers(0, owners, 5000)
        order, right = set_links.token_order(tokens, owner), np.lexsort((tokens, owner))
        assert (tokens[order] == tokens[right]).all() and (owner[order] == owner[right]).all()
    assert len(set_links.token_order(np.zeros(0, np.uint64), np.zeros(0, np.int64))) == 0


def test_repeats_of_short_lines_go(spark):
    texts = ["one\n\ntwo words\none two three four", "ONE\n\nwords two\none two three", "two  words\none two three four five\none"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.removed_lines for r in line_dedup.remove_repeated_lines(frame).collect()}
    assert got == {0: [], 1: [0], 2: [0, 2]}


def test_joins_of_empty_tables_are_empty(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_join.join_documents(empty).count() == 0
    assert line_dedup.remove_repeated_lines(empty).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (3, 2)]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 130)}


def made_up_vectors():
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((40, 16))
    rows = [c + 0.05 * rng.standard_normal(16) for c in centres for _ in range(5)] + [centres[0]] * 4
    rows = [(i, [float(x) for x in row.astype(np.float32)]) for i, row in enumerate(rows)]
    return rows + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0])]


def cosines(rows):
    ids = [i for i, v in rows if i < 900]
    matrix = np.array([v for i, v in rows if i < 900])
    matrix /= np.sqrt((matrix ** 2).sum(1, keepdims=True))
    return ids, matrix @ matrix.T


def test_exact_search_finds_the_nearest_vectors(spark):
    rows = made_up_vectors()
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in neighbours.nearest(frame, frame.filter("vec_id % 10 = 0"), k=5).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    ids, cosine = cosines(rows)
    assert sorted(got) == [i for i in ids if i % 10 == 0]
    for i, found in got.items():
        want = sorted((-round(c, 9), j) for j, c in zip(ids, cosine[i], strict=True) if j != i)[:5]
        assert [found[k][0] for k in range(1, 6)] == [j for _, j in want]


def test_near_vectors_are_linked_and_grouped(spark):
    rows = made_up_vectors()
    got = {r.vec_id: r for r in near_vectors.link_near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    ids, cosine = cosines(rows)
    links = [(i, j) for i in ids for j in ids if i < j and cosine[i, j] >= 0.95]
    low = smallest_reached(ids, links)
    assert len(got) == len(rows)
    for i in ids:
        assert (got[i].n_links, got[i].component_id) == (sum(i in pair for pair in links), low[i])
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 905))


def test_collisions_are_counted_for_a_few_vectors_at_a_time():
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((3000, 16))
    points = centres[rng.integers(0, 3000, 6000)] + 0.15 * rng.standard_normal((6000, 16))
    points /= np.sqrt((points ** 2).sum(1, keepdims=True))
    one, two = points[:3000], points[3000:]
    tracemalloc.start()
    pairs = near_vectors.near_pairs(one, two, 0.95)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    found = set(zip(*(side.tolist() for side in pairs), strict=True))
    near = set(zip(*(side.tolist() for side in np.nonzero(one @ two.T >= 0.95)), strict=True))
    assert found <= near and len(found) >= 0.999 * len(near)
    # Less than a byte for every pair of vectors.
    assert peak < len(one) * len(two)


def test_vectors_of_another_length_meet_their_own_kind(spark):
    rows = [*made_up_vectors(), (910, [1.0, 0.0]), (911, [1.0, 0.1]), (912, [0.0, 1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    near = neighbours.nearest(frame, frame.filter("vec_id = 910"), k=5).orderBy("rank").collect()
    assert [r.vec_id for r in near] == [911, 912]
    linked = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.link_near_vectors(frame).collect()}
    assert [linked[i] for i in (904, 910, 911, 912)] == [(0, 904), (1, 910), (1, 910), (0, 912)]


@pytest.mark.parametrize("reach,least", [(1.0, 1.0), (0.5, 0.9)])
def test_a_split_tree_finds_neighbours_by_its_bounds(reach, least):
    rng = np.random.default_rng(3)
    points = rng.standard_normal((300, 12)).repeat(40, 0) + 0.3 * rng.standard_normal((12_000, 12))
    points /= np.sqrt((points ** 2).sum(1, keepdims=True))
    ids = np.arange(len(points))
    tree = neighbours.build_tree(points, ids, rng)
    assert tree.inside.inside.point is not None
    search = neighbours.Search(points, ids, points[::100], ids[::100], 5, reach)
    search.visit(tree, np.arange(len(search.queries)))
    cosine = points[::100] @ points.T
    cosine[np.arange(len(cosine)), ids[::100]] = -1
    want = np.argsort(-cosine, axis=1)[:, :5]
    assert np.mean([len(set(a) & set(b)) / 5 for a, b in zip(search.found, want, strict=True)]) >= least
