"""Repeated passages against a plain search in all documents. All texts are made up."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from distriflow.llm import repeated_passages
from distriflow.llm.common import word_hashes


def plain_passages(texts, min_words):
    """Every run of ``min_words`` + 1 words belongs to the first document that holds it; neighbouring runs are joined."""
    holders, runs = {}, {}
    for doc, text in texts.items():
        spans = [m.span() for m in re.finditer(r"[^\x20\x09-\x0D]+", text)]
        runs[doc] = [(spans[k][0], spans[k + min_words][1]) for k in range(len(spans) - min_words)]
        for start, end in runs[doc]:
            holders.setdefault(text[start:end], set()).add(doc)
    found = set()
    for doc, text in texts.items():
        current = {}
        for start, end in [*runs[doc], (None, None)]:
            owners = holders[text[start:end]] if start is not None else set()
            first = min(owners) if len(owners) > 1 else None
            for owner in [o for o in current if o != first]:
                found.add((doc, *current.pop(owner), owner))
            if first is not None:
                current[first] = (current.get(first, (start,))[0], end)
    return found


@pytest.mark.parametrize("min_words", [50, 12])
def test_passages_equal_plain_search(spark, min_words):
    rng = random.Random(min_words)
    words = ["".join(rng.choices("abcdefghé", k=rng.randint(1, 7))) for _ in range(300)]
    pieces = [" ".join(rng.choices(words, k=rng.randint(5, 90))) for _ in range(40)] + ["a " * 60, "b  b\n" * 30]
    texts = {k: rng.choice([" ", "\n"]).join(rng.choices(pieces, k=rng.randint(0, 5)) + rng.choices(words, k=3)) for k in range(120)}
    found = repeated_passages.repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id LONG, text STRING"), min_words).collect()
    assert {(row.doc_id, row.start, row.end, row.first_doc_id) for row in found} == plain_passages(texts, min_words)


def test_insertions_move_no_later_cut():
    rng = random.Random(2)
    words = [f"w{rng.random()}".encode() for _ in range(3000)]
    text, longer = b" ".join(words), b" ".join([b"new", b"words", *words])
    before, after = (set(repeated_passages.Words(t, word_hashes(t.split())).chunks().tolist()) for t in (text, longer))
    assert len(before) > 300 and len(before - after) <= 1
    assert np.diff(repeated_passages.Words(text, word_hashes(words)).cuts).min() > repeated_passages.REACH
