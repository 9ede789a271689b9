import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cairn.llm import align

A_FILE, B_FILE = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
A, B = Tokenizer.from_file(A_FILE), sentencepiece.SentencePieceProcessor(model_file=B_FILE)
A.encode_special_tokens = True
RAW = align._raw_bytes()
with open(A_FILE, "rb") as a, open(B_FILE, "rb") as b:
    ALIGNER = align.Aligner(a.read(), b.read())
SNIPPETS = ["'re", "'", " ", "  ", "\n", "\r\n\t", "word", "Words,", "Ünï", "中文", "12", "!?", "🙂", "<|endoftext|>", "\x00", "▁", "　", "\x1c", "<s>", "<0x41>", "\xa0", "é"]


def plain_groups(text):
    """Groups of whole texts encoded by the two libraries, cut wherever both have a token's end."""
    if not text:
        return []
    a, b = A.encode(" " + text, add_special_tokens=False).ids, B.encode(text)
    a_parts = [bytes(RAW[c] for c in A.id_to_token(i)) for i in a]
    b_parts = [bytes([int(B.id_to_piece(i)[3:5], 16)]) if B.is_byte(i) else B.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not b"".join(a_parts) == b"".join(b_parts) == (" " + text).encode():
        return []
    a_ends, b_ends = (np.cumsum(list(map(len, parts))).tolist() for parts in (a_parts, b_parts))
    groups = defaultdict(lambda: ([], []))
    shared = sorted(set(a_ends) & set(b_ends))
    for side, ids, ends in ((0, a, a_ends), (1, b, b_ends)):
        for i, end in zip(ids, ends):
            groups[min(e for e in shared if e >= end)][side].append(i)
    return [groups[e] for e in shared]


def written(groups):
    return ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(SNIPPETS), max_size=30))
def test_groups_are_those_of_the_whole_text(parts):
    text = "".join(parts)
    groups = plain_groups(text)
    n_a, n_b, got, pairs = ALIGNER.align([text])[0]
    assert got == written(groups) and len(pairs) == 8 * len(groups)
    assert (n_a, n_b) == tuple(sum(len(g[side]) for g in groups) for side in (0, 1))


@settings(max_examples=300, deadline=None)
@given(st.sets(st.integers(1, 60), min_size=1), st.sets(st.integers(1, 60), min_size=1))
def test_every_shared_end_is_a_cut(a, b):
    a_ends, b_ends = (np.array(sorted(ends | {61})) for ends in (a, b))
    cuts = align.shared_cuts(a_ends, b_ends)
    assert a_ends[cuts].tolist() == sorted((a & b) | {61})


def test_counts_over_all_texts(spark):
    texts = [None, "", "one word", "one word and another, one word", "▁ not spelled", "one word", "x" * 500, "Über   den\n\nWolken "]
    docs = spark.createDataFrame([(i or None, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_a int")
    found = align.align_tokenizers(docs, A_FILE, B_FILE).orderBy("doc_id").collect()
    groups = [plain_groups(t) for t in texts]
    links = [[(g[0][-1], g[1][-1]) for g in one] for one in groups]
    counts = Counter(link for one in links for link in one)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for row, one, its in zip(found, groups, links):
        assert row.groups_sha256 == (hashlib.sha256(written(one).encode()).hexdigest() if one else "")
        assert (row.n_groups, row.count_sum) == (len(its), sum(counts[link] for link in its))
        assert row.n_best == sum(counts[link] == best[link[1]] for link in its)
    assert align.align_tokenizers(docs.limit(0), A_FILE, B_FILE).count() == 0
