import random
import re

import numpy as np

from cairn.llm import overlap

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_overlap(text, items):
    """Hit words and items by comparing every window of every item with every place."""
    doc, hit, found = words(text), set(), set()
    for item, content in items:
        own = words(content)
        size = min(10, len(own))
        for start in range(len(own) - size + 1 if own else 0):
            for at in range(len(doc) - size + 1):
                if doc[at:at + size] == own[start:start + size]:
                    hit |= set(range(at, at + size))
                    found.add("" if item is None else str(item))
    return len(doc), len(hit), sorted(found)


def test_matches_a_search_of_every_window(spark):
    random.seed(3)
    some = lambda n, k: " ".join(random.choice("ab Ä 中文 d9 E".split()[:k]) for _ in range(n))
    items = [(i, some(random.randrange(9, 30), 5)) for i in range(12)]
    items += [(100, "One more!"), (100, "another row of item one hundred, which has more than ten words"), (9, None), (10, "..."),
              (None, "items without an id may hold as many words as any other"), (11, "Ünï-code 日本 42 and so on up to ten words or more"), (12, "x " * 40)]
    texts = [some(random.randrange(60), 5) for _ in range(40)] + [None, "", "?!", "one, MORE", "x " * 300]
    texts += [f"{some(5, 3)} {c.upper() if c else ''}; {some(4, 3)} {c}" for _, c in items]
    docs = spark.createDataFrame([(i or None, t, "n") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id or 0: (r.n_words, r.n_hit, r["items"]) for r in overlap.benchmark_overlap(docs, benchmark).collect()}
    assert got == {i: plain_overlap(t, items) for i, t in enumerate(texts)}
    assert overlap.benchmark_overlap(docs.limit(0), benchmark).count() == 0
    assert {r.n_hit for r in overlap.benchmark_overlap(docs, benchmark.limit(0)).collect()} == {0}


def test_shared_windows_share_a_fingerprint():
    hashes = np.random.default_rng(1).integers(0, 2**63, 200).astype("uint64")
    for length in range(1, 11):
        whole = overlap.fingerprints(hashes, length)
        assert len(whole) == 201 - length
        assert all(overlap.fingerprints(hashes[i:i + length], length)[0] == whole[i] for i in range(len(whole)))
