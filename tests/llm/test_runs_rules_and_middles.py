"""Periodic runs, quality rules and fill-in-the-middle texts against plain versions. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pytest

from distriflow.llm import fill_in_middle, quality_rules, word_runs

#: ``text`` stands among columns with names that the operators use themselves.
SCHEMA = "doc_id LONG, runs STRING, text STRING, stratum STRING, n STRING, lang STRING, kept STRING"
rng = random.Random(11)
ODD = [None, "", " \n\t ", "one", "é ñ 中文 😀 ß " * 9, "a " * 3000, "x\x85y z\n" * 7 + "x\x85y", "AbC" * 30_000, "中" * 70_000, "a1" * 40_000]


def table(spark, texts, lang="en"):
    return spark.createDataFrame([(k, "x", text, "y", "z", lang, None) for k, text in enumerate(texts)], SCHEMA)


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def plain_runs(words, min_words=6, min_periods=4):
    found, seen = [], set()
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(min_words, min_periods * period) and (start, length) not in seen:
                seen.add((start, length))
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive():
    letters = rng.choice(["ab", "abc", "abcdefgh"])
    words, unit = rng.choices(letters, k=rng.randint(0, 50)), rng.choices(letters, k=rng.randint(1, 9))
    at = rng.randint(0, len(words))
    return " ".join(words[:at] + unit * rng.randint(1, 9) + unit[: rng.randint(0, len(unit))] + words[at:])


@pytest.mark.parametrize("limits", [(6, 4), (1, 2), (30, 3)])
def test_runs_equal_plain_search(spark, limits):
    texts = [repetitive() for _ in range(300)] + ODD[:7]
    found = by_id(word_runs.find_word_runs(table(spark, texts).repartition(3), *limits))
    for k, text in enumerate(texts):
        words = [word for word in re.split(r"[\x20\x09-\x0D]+", text or "") if word]
        runs = plain_runs(words, *limits)
        assert [tuple(run) for run in found[k].runs] == runs and found[k].n_words == len(words)
        dropped = {place for start, length, period in runs for place in range(start + period, start + length)}
        assert found[k].collapsed == " ".join(word for place, word in enumerate(words) if place not in dropped)


def test_summary_of_runs(spark):
    texts = ["q " + "a b " * 3 + "c d " * 3 + "e", "a b c"]
    found = by_id(word_runs.summarize_word_runs(word_runs.find_word_runs(table(spark, texts), 6, 3)))
    assert tuple(found[0])[1:6] == (2, 1, 6, 2, 3000)
    assert found[0].runs_sha256 == hashlib.sha256(b"1,6,2\n7,6,2\n").hexdigest()
    assert found[0].collapsed_sha256 == hashlib.sha256(b"q a b c d e").hexdigest()
    assert tuple(found[1])[1:6] == (0, None, None, None, None) and found[1].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert word_runs.find_word_runs(table(spark, texts).limit(0)).count() == 0


def plain_counts(text):
    words = [word for word in re.split(r"[\x20\x09-\x0D]+", text or "") if word]
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    repeated = {k + i for k, window in enumerate(windows) if windows.count(window) > 1 for i in range(8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_plain_counts(spark):
    texts = [repetitive().replace(" ", rng.choice([" ", "\n", " | "])) for _ in range(200)] + ODD[:5]
    found = by_id(quality_rules.measure_documents(table(spark, texts)))
    for k, text in enumerate(texts):
        assert tuple(found[k])[2:7] == plain_counts(text), text


def test_chance_is_the_exact_binomial_sum():
    for rejected, documents, risk in ((0, 50, 0.02), (3, 400, 0.02), (19, 1000, 0.02), (7, 90, 0.3)):
        exact = sum(math.comb(documents, k) * risk**k * (1 - risk) ** (documents - k) for k in range(rejected + 1))
        assert math.isclose(quality_rules.chance_of_so_few(rejected, documents, risk), exact, rel_tol=1e-9)
    assert quality_rules.chance_of_so_few(9, 100, 0.05) == 1


def test_rules_spare_good_documents_that_set_no_cutoff(spark):
    def document(good):
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(40)]
        share = 0.02 if good else 0.5
        return " ".join(word + "$$" if rng.random() < share else word for word in words)

    rows = [(k, document(k % 3 > 0), "en" if k < 8000 else None if k < 8300 else "de") for k in range(8400)]
    docs = spark.createDataFrame([*rows, (9000, None, "en"), (9001, "too short", "fr")], "doc_id LONG, text STRING, lang STRING")
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(8400) if k % 2 or k > 8000], "doc_id LONG, quality INT")
    found = by_id(quality_rules.apply_quality_rules(docs, labels))
    fresh = [k for k in range(0, 8000, 2)]
    good, bad = [found[k].kept for k in fresh if k % 3], [found[k].kept for k in fresh if k % 3 == 0]
    assert np.mean(good) >= 1 - quality_rules.RISK and np.mean(bad) < 0.05
    assert all(found[k].kept for k in range(8000, 8400))  # too few labels for a proof: only the base rules hold
    assert found[9000].base_failed and not found[9001].kept
    assert quality_rules.apply_quality_rules(docs.limit(0), labels).count() == 0
    assert quality_rules.apply_quality_rules(docs, labels.limit(0)).where("kept").count() == 8400


def plain_units(text):
    return re.findall(r"[A-Za-z]+|[^A-Za-z]", text or "")


def test_boundaries_in_every_form_of_container():
    gen = np.random.default_rng(2)
    parts = [gen.random(1 << 16) < share for share in (0.001, 0.3, 1.0)] + [np.zeros(1 << 16, bool), gen.random(999) < 0.1]
    marks = np.concatenate(parts)
    places = fill_in_middle.Boundaries(marks)
    assert [form for form, _, _ in places.containers] == ["list", "bits", "runs", "runs", "list"]
    expected = np.flatnonzero(marks)
    assert len(places) == len(expected)
    for n in [0, len(expected) - 1, *gen.integers(0, len(expected), 3000).tolist()]:
        assert places.select(n) == expected[n]


def test_middles_are_cut_at_units_and_texts_come_back(spark):
    texts = [repetitive() + rng.choice(["", "é", " <P> ", "<S", "M>"]) for _ in range(300)] + ODD
    moved = fill_in_middle.fill_in_middle(table(spark, texts).repartition(3))
    found = by_id(moved.withColumn("original", fill_in_middle.original_text()))
    assert {row.form for row in found.values()} == {"plain", "psm", "spm"}
    for k, text in enumerate(texts):
        text, row, units = text or "", found[k], plain_units(text)
        digest = hashlib.sha256(f"1:{k}".encode()).hexdigest()
        h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
        assert (row.n, row.original) == (len(units), text)
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            assert (row.form, row.prefix_chars, row.middle_chars, row.output) == ("plain", None, None, text)
            continue
        first, second = sorted(h[i] % (len(units) + 1) for i in range(2))
        prefix, middle, suffix = ("".join(part) for part in (units[:first], units[first:second], units[second:]))
        expected = f"<S>{suffix}<P>{prefix}<M>{middle}" if h[3] % 100 < 20 else f"<P>{prefix}<S>{suffix}<M>{middle}"
        assert (row.output, row.prefix_chars, row.middle_chars) == (expected, len(prefix), len(middle))
    no_id = spark.createDataFrame([(None, "some words"), (None, "some words")], "doc_id LONG, text STRING")
    assert len(set(fill_in_middle.fill_in_middle(no_id).collect())) == 1
    assert fill_in_middle.fill_in_middle(no_id.limit(0)).count() == 0
