"""Fixed patterns of personal data against their plain form, and on texts that are slow or fatal for it. All texts are made up."""

from __future__ import annotations

import random
import re
import time

from distriflow.llm import personal_data

PLAIN = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def luhn(digits):
    total = 0
    for place, digit in enumerate(digits[::-1]):
        value = int(digit) * (1 + place % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def holds(kind, found):
    digits = re.sub("[^0-9]", "", found)
    return (
        True, kind == 1 and all(int(part) <= 255 for part in found.split(".")), 16 <= len(digits) <= 19 and luhn(digits), 8 <= len(digits) <= 15
    )[kind]


def test_spans_equal_the_plain_patterns():
    rng = random.Random(8)
    parts = ["a", "Z", "é", "@", "@", ".", ".", "-", "+", " ", "(", "0", "1", "25", "007", "4539 1488 0343 6467", "+1 136 5557479", "10.0.0.7", "\n", "_", "%"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        plain = [(kind, m.start(), m.end()) for kind, pattern in enumerate(PLAIN) for m in re.finditer(pattern, text) if holds(kind, m.group())]
        assert personal_data.base_spans(text) == plain, text


def test_very_long_runs(spark):
    million = 1_000_000
    texts = [
        "7" * million, "a" * million + " @ " + "b" * million, "@" * million, "a" * million + "@b", "1.2.3." + "5" * 5000,
        "000000001.2.3.4 " + "+1 " * million, "1." * million, ("+" + "(" * 99) * 9999,
    ]
    start = time.time()
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING")).collect()
    assert time.time() - start < 90
    assert {row.doc_id: row.n_ip for row in found if row.n_ip} == {5: 1, 6: million // 4}
