"""The manifest against hashes made one by one."""

import hashlib
import random

import pytest

from shelfwise.llm import manifest

SCHEMA = "text string, doc_id long, source string, lang string, n_chars long, received string, digest int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def climb(nodes):
    """The root of some digests, and the path of each: (left, right) siblings from the bottom up."""
    paths = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = place - place % 16
            paths[i].append(("".join(nodes[run:place]), "".join(nodes[place + 1:run + 16])))
            at[i] = place // 16
        nodes = [sha(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def expected(rows):
    by = {}
    for text, doc_id, source, lang, n_chars, received, _ in rows:
        other = leaf(doc_id, source, lang, n_chars, received)
        by.setdefault(source, []).append((doc_id is not None, doc_id or 0, leaf(doc_id, source, lang, n_chars, text), other, doc_id))
    sources = sorted(by, key=lambda s: (s is not None, (s or "").encode()))
    trees = [climb([x[2] for x in sorted(by[s], key=lambda x: x[:3])]) for s in sources]
    root, above = climb([subroot for subroot, _ in trees])
    out = []
    for s, (subroot, paths), rest in zip(sources, trees, above, strict=True):
        for (*_, own, other, doc_id), path in zip(sorted(by[s], key=lambda x: x[:3]), paths, strict=True):
            node = other
            for left, right in path + rest:
                node = sha(left, node, right)
            out.append((doc_id, own, subroot, root, sha(*(x + y for x, y in path + rest)), node, node == root))
    return out


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 17, "b": 16, "é": 257, "z": 1, "": 3}, {f"s{i}": 1 for i in range(20)},
                                   {"big": 4200, "small": 2}])
def test_digests_and_proofs_are_those_of_plain_hashing(spark, sizes):
    rng = random.Random(2)
    rows = []
    for source, n in sizes.items():
        for _ in range(n):
            text = rng.choice([None, "", "É a", "Some Text", "x" * 40]) if n < 100 else f"Text {rng.random()}"
            rows.append((text, len(rows), source, rng.choice([None, "en"]), rng.choice([None, 5]),
                         text.lower() if text and rng.random() < 0.3 else text, 1))
    rows += [(None, None, "a", None, None, None, 1), rows[0], rows[0]]  # repeated rows and one without an id
    rng.shuffle(rows)
    got = manifest.prove_documents(spark.createDataFrame(rows, SCHEMA).repartition(5), "received").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(expected(rows), key=repr)


def test_a_manifest_of_nothing_is_empty(spark):
    assert manifest.prove_documents(spark.createDataFrame([], SCHEMA)).count() == 0
