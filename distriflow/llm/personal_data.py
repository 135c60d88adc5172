"""Personal data in texts: fixed patterns, and a linear-chain model over word shapes for what they miss."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from distriflow.llm.common import read_table, slices, strings
from distriflow.llm.crf import Chain, fit, viterbi

KINDS = ("email", "ip", "card", "phone")
#: An e-mail address is found by its @ and its host; the name before it is read backwards from there.
_HOST = re.compile(r"@[A-Za-z0-9-]++(\.[A-Za-z0-9-]+)+")
_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
#: The other kinds. A match begins where its run of digits does, so no digit in a run is tried twice.
PATTERNS = {
    1: re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+"),
    2: re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    3: re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}

#: Labelled lines, made up for training. Brackets hold personal data: e email, i address of a machine, c card, p phone.
EXAMPLES = """
write to [e anna.berg@mail.example.com] before noon
send it to [e j_smith (at) post.example.org] or call
mail [e info@example.net], then wait for an answer
reach me under [e lee (at) web (dot) example.com] today
the log names [i 10.20.30.40] as the sender
server [i 192.168.0.17] was down for 3 hours
requests from [i 203.0.113.9:8080] were blocked
hosts [i 172.16.4.1] and [i 172.16.4.2] answered
paid with card [c 4929 1234 5678 9012] on Monday
card number [c 5500-0000-0000-0004] has expired
the number [c 4929123456789012] was charged twice
call [p +1 (136) 555-7479] after six
phone [p (415) 555-0132] for details
her number is [p 020 7946 0018] in London
ring [p 555-0171] or leave a note
fax [p +49 30 1234567] is still in use
tel. [p 415-555-0199] works all day
in 2024 the town had 12,500 people
on 12.03.2024 the price was 1,250.50 in all
version 3.11.2 fixes 48 faults
licensed under version 2.0 of 2004
pages 110-125 of volume 7 tell more
it was 20 percent in 1999 and 35 in 2010
order 4500012345 has 12 lines
chapter 3 lists 144 rules and 12 notes
the ratio is 3.5 to 1 at 20 degrees
ISBN 978-3-16-148410-0 is out of print
meet at 10:30 in room 204
licensed under CC BY-NC 4.0.
they won 3-2 after 90 minutes
item 17: 250 g of flour, 3 eggs
@home and @work are tags
""".strip().split("\n")

_TAGS = {"e": 0, "i": 1, "c": 2, "p": 3}
#: State 0 is other text; each kind has a state for its first word and one for the words after it.
STATES = 1 + 2 * len(KINDS)
#: Weights are stored under this many hashed feature indices.
BUCKETS = 4096
_WORD = re.compile(r"\S+")
_LINE = re.compile(r"[^\n]+")
#: Signs of an address in words, as in "name (at) example (dot) com".
_WRITTEN = r"[(\[{<](?:at|dot)[)\]}>]"
_MARK = re.compile(rf"[0-9@]|{_WRITTEN}", re.IGNORECASE).search
_AT = re.compile(r"@|[(\[{<]at[)\]}>]", re.IGNORECASE).search
#: The model reads words with a digit, an @ or a written-out sign, and so many words on either side in the same line.
CONTEXT_WORDS = 2
_CUE = re.compile(r"(call|phone|fax|tel|ring|number|mobile)\W*$", re.IGNORECASE)


@lru_cache(maxsize=100_000)
def word_shape(word: str) -> str:
    """Letters as a, digits as 0, with longer runs shortened; written-out signs are shapes of their own."""
    if re.fullmatch(_WRITTEN, word, re.IGNORECASE):
        return f"({word[1:-1].lower()})"
    shape = re.sub(r"[^\W\d_]+", "a", word)
    return re.sub(r"\d+", lambda run: "0" * min(len(run.group()), 5) if len(run.group()) < 12 else "N", shape)


def _features(words: list[str]) -> list[list[int]]:
    """Hashed features of each word: its shape, its neighbours' shapes, and whether a word before announces a number."""
    shapes = ["^", *map(word_shape, words), "$"]
    cues = ["cue" if _CUE.search(word) else "" for word in ["", *words]]
    rows = []
    for k in range(1, len(shapes) - 1):
        digits = sum(map(str.isdigit, words[k - 1]))
        parts = (f"w{shapes[k]}", f"b{shapes[k - 1]}", f"a{shapes[k + 1]}", f"wb{shapes[k - 1]} {shapes[k]}", f"c{cues[k - 1]}{digits > 0}", f"n{min(digits, 17)}")
        rows.append([xxhash.xxh32_intdigest(part) % BUCKETS for part in parts])
    return rows


def labelled_table(lines: list[str]) -> list[tuple[list[str], list[int]]]:
    """Words and states of bracketed example lines."""
    table = []
    for line in lines:
        words, states = [], []
        for piece in re.split(r"(\[[eicp] [^\]]*\]\S*)", line):
            tag = re.match(r"\[([eicp]) ([^\]]*)\](\S*)", piece)
            own = (tag[2] + tag[3] if tag else piece).split()
            words += own
            states += [1 + 2 * _TAGS[tag[1]] + (k > 0) if tag else 0 for k in range(len(own))]
        table.append((words, states))
    return table


@lru_cache(maxsize=2)
def train_personal_data(lines: tuple[str, ...] = tuple(EXAMPLES)) -> Chain:
    table = labelled_table(list(lines))
    sizes = np.array([len(words) for words, _ in table])
    indices = np.array([row for words, _ in table for row in _features(words)])
    return fit(indices, np.array([s for _, states in table for s in states]), sizes, BUCKETS, STATES, penalty=1e-3)


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _holds(kind: int, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    if kind == 1:
        parts = [part.lstrip("0") for part in found.split(".")]
        return all(len(part) < 4 and int(part or 0) <= 255 for part in parts)
    if kind == 2:
        return 16 <= len(digits) <= 19 and _luhn(digits)
    return 8 <= len(digits) <= 15


def email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of the e-mail addresses, in time linear in the text whatever it consists of."""
    upto = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > upto and text[start - 1] in _NAME:
            start -= 1
        host = _HOST.match(text, at) if start < at else None
        upto = host.end() if host else at + 1
        if host:
            yield start, upto
        at = text.find("@", upto)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of the matches of the fixed patterns that pass their rule."""
    return [(0, start, end) for start, end in email_spans(text)] + [
        (kind, m.start(), m.end()) for kind, pattern in PATTERNS.items() for m in pattern.finditer(text) if _holds(kind, m.group())
    ]


def stretches(text: str) -> Iterator[list[tuple[int, int, str]]]:
    """Start, end and characters of the words that the model reads, by stretch."""
    if not _MARK(text):
        return
    for line in _LINE.finditer(text):
        if not _MARK(line.group()):
            continue
        words = [(m.start(), m.end(), m.group()) for m in _WORD.finditer(text, line.start(), line.end())]
        upto, begin = 0, 0
        for k, (_, _, word) in enumerate(words):
            if _MARK(word):
                if k - CONTEXT_WORDS > upto and upto:
                    yield words[begin:upto]
                if k - CONTEXT_WORDS > upto or not upto:
                    begin = max(0, k - CONTEXT_WORDS)
                upto = min(len(words), k + CONTEXT_WORDS + 1)
        yield words[begin:upto]


def _model_spans(texts: list[str], model: Chain) -> list[list[tuple[int, int, int]]]:
    """Spans that the model finds in each text; all stretches of a batch are decoded together."""
    places, sizes, indices = [], [], []
    for number, text in enumerate(texts):
        for words in stretches(text):
            places += [(number, len(sizes), start, end) for start, end, _ in words]
            indices += _features([word for _, _, word in words])
            sizes.append(len(words))
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if not sizes:
        return found
    states = viterbi(model, model.scores(np.array(indices)), np.array(sizes))
    before = None
    for (number, stretch, start, end), state in zip(places, states.tolist()):
        kind = (state - 1) // 2
        if state and state % 2 == 0 and before == (stretch, kind):
            found[number][-1] = (kind, found[number][-1][1], end)
        elif state:
            found[number].append((kind, start, end))
        before = (stretch, kind) if state else None
    return found


def _trimmed(text: str, kind: int, start: int, end: int) -> tuple[int, int, int] | None:
    """A span of the model without punctuation around it, if it can be such data at all."""
    while start < end and not (text[start].isalnum() or text[start] in "(+"):
        start += 1
    while start < end and not text[end - 1].isalnum():
        end -= 1
    found = text[start:end]
    digits = re.sub("[^0-9]", "", found)
    right = (bool(_AT(found)), 4 <= len(digits) <= 17, 16 <= len(digits) <= 19 and _luhn(digits), 7 <= len(digits) <= 15)
    return (kind, start, end) if start < end and right[kind] else None


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame, lines: list[str] | None = None) -> DataFrame:
    """Personal data of every document: a count for each kind, a digest of the base spans, and all spans.

    Fixed patterns give the base spans. A model trained on ``lines`` (EXAMPLES, a small labelled table) reads the
    words around digits, @ signs and written-out signs such as (at), and adds what the patterns miss; added spans never overlap base spans. Spans are in
    characters, end exclusive, in the order of kind and start. Null and empty texts have none. Repeated rows return
    repeated rows, rows without ``doc_id`` are searched like others, an empty table gives an empty result. Other
    columns are ignored.
    """
    model = train_personal_data(tuple(lines or EXAMPLES))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = strings(part.column(1))
            rows = []
            for text, added in zip(texts, _model_spans(texts, model)):
                base = base_spans(text)
                free = [span for one in added if (span := _trimmed(text, *one)) and not any(b[1] < span[2] and span[1] < b[2] for b in base)]
                counts = [sum(kind == k for kind, _, _ in base) for k in range(len(KINDS))]
                rows.append((*counts, hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(sorted(base + free))))
            kinds = (*[pa.int64()] * 4, pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *[pa.array(c, t) for c, t in zip(zip(*rows), kinds)]],
                ["doc_id", *[f"n_{kind}" for kind in KINDS], "base_sha256", "spans"],
            )

    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(find, schema)


def mask_personal_data(docs: DataFrame, lines: list[str] | None = None) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind in angle brackets.

    All rows and columns stay; null texts stay null.
    """
    model = train_personal_data(tuple(lines or EXAMPLES))

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            column = part.schema.get_field_index("text")
            texts = part.column(column).to_pylist()
            known = [text or "" for text in texts]
            for k, added in enumerate(_model_spans(known, model)):
                spans = [(start, end, kind) for kind, start, end in base_spans(known[k])]
                for one in added:
                    if (span := _trimmed(known[k], *one)) and not any(s < span[2] and span[1] < e for s, e, _ in spans):
                        spans.append((span[1], span[2], span[0]))
                texts[k] = None if texts[k] is None else masked(known[k], spans)
            yield part.set_column(column, part.schema.field(column), pa.array(texts, part.schema.field(column).type))

    return docs.mapInArrow(mask, docs.schema)


def masked(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with ``spans`` (start, end, kind) replaced; overlapping ones become one."""
    parts, at = [], 0
    for start, end, kind in sorted(spans):
        if start >= at:
            parts += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def find_personal_data_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(read_table(spark, base_dir, "documents"))
