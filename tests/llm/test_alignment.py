"""Token alignment against a plain comparison of all token pairs."""

import hashlib
import os
import random
from collections import Counter

import numpy as np

from shelfwise.llm import alignment


def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def odd_texts():
    rng = random.Random(9)
    letters = "etaoin  \n.'1é漢🙂 \t-İß"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(1, 60))) for _ in range(60)]
    return [*texts, texts[0], None, "", " ", "  two  spaces ", "<|endoftext|> </s><s><unk><0x41>", "a▁b", "\x00\x01",
            "I'll don't 12,345", "x" * 3000, " " * 300, "the of and " * 200]


def spans(ids, pieces):
    ends = np.cumsum([len(pieces[i]) for i in ids]).tolist()
    return list(zip(ids, [0, *ends[:-1]], ends, strict=True)) if len(ids) else []


def test_figures_are_those_of_comparing_all_tokens(spark):
    from tokenizers import Tokenizer

    a, b = alignment.vocabularies(*files())
    plain = Tokenizer.from_file(files()[0])
    plain.encode_special_tokens = True
    texts = odd_texts()
    want, links = [], []
    for text in texts:
        one = plain.encode(f" {text}", add_special_tokens=False).ids if text else []
        two = b.tokenizer.encode(text).tolist() if text else []
        says = [b"".join(v.tokenizer.pieces[i] for i in ids) for v, ids in ((a, one), (b, two))]
        if text and says != [f" {text}".encode()] * 2:
            one = two = []
        left, right = spans(one, a.tokenizer.pieces), spans(two, b.tokenizer.pieces)
        links.append(Counter((i, j) for i, s, e in left for j, t, f in right if s < f and t < e))
        cuts = sorted({e for *_, e in left} & {e for *_, e in right})
        groups = [[",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (left, right)]
                  for start, end in zip([0, *cuts], cuts, strict=False)]
        digest = hashlib.sha256(";".join("|".join(g) for g in groups).encode()).hexdigest() if groups else ""
        want.append([len(one), len(two), len(groups), sum(links[-1].values()), digest])
    count = Counter(pair for own in links for pair in own)
    best = {}
    for (i, _), n in count.items():
        best[i] = max(best.get(i, 0), n)
    for row, own in zip(want, links, strict=True):
        row[4:4] = [sum(n for pair, n in own.items() if count[pair] == best[pair[0]]),
                    sum(n * count[pair] for pair, n in own.items())]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {row.doc_id: list(row)[1:] for row in alignment.align_tokenizers(frame, *files()).collect()}
    assert got == dict(enumerate(want)) and sum(row[0] == 0 for row in want) >= 3


def test_texts_too_odd_for_the_faster_encoder_are_encoded_all_the_same():
    a, _ = alignment.vocabularies(*files())
    ids = a.tokenizer.encode(" " * 2_000_000 + "a")
    assert b"".join(a.tokenizer.pieces[i] for i in ids) == b" " * 2_000_000 + b"a"


def test_nothing_to_align(spark):
    assert alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *files()).count() == 0
