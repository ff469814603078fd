"""Find personal data in texts: fixed patterns, and a conditional random field for the rest.

``email``, ``ip``, ``card`` and ``phone`` have patterns and checks of their own. Numbers
that people write in freer forms (a phone number without a country code, an identity
or account number) are told from dates, prices and versions by a linear-chain
conditional random field over word shapes, such as ``(ddd) ddd-dddd`` after a word like
"call". It is trained here from a small labelled table and decoded by Viterbi for a
whole batch of texts at a time.

The field labels only words with a digit, so it reads those and their neighbours; the
rest of a text is outside by definition.

Defined cases: a null text is empty; positions count code points, ends are exclusive;
matches of a kind don't overlap, and one that fails its check is dropped with its text
used up; what the field finds must not touch a pattern's match; repeated rows are scanned
one by one; an empty labelled table finds nothing beyond the patterns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.llm import blocks as B

KINDS = ("email", "ip", "card", "phone", "local_phone", "personal_id")
BASE = 4
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# a match can't begin inside a run of digits whose start has none
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]")

#: Invented lines; what stands in brackets is a label and the words that it covers.
LABELLED = """
call me on [local_phone 555-010-4477] after six
phone: [local_phone (555) 010-2233]
tel. [local_phone 020 7946 0018] or write to us
you can reach him at [local_phone 555.010.8891] today
her mobile is [local_phone 0170 0100200]
fax [local_phone 555-010-9001] , second floor
my number is [local_phone 5550104321]
contact [local_phone (030) 0100-55] for details
text [local_phone 555 010 7788] to join
social security number [personal_id 900-12-3456]
ssn: [personal_id 987-65-4320]
his ssn is [personal_id 912-34-5678] and he was born in 1970
passport no. [personal_id X01234567]
passport number [personal_id C00000123] was issued in 2014
iban [personal_id DE00 1234 0000 5678 0000 90]
account number [personal_id 00012345678]
driver licence [personal_id D000-1234-5678]
id card [personal_id L01X00T47]
the meeting is on 2021-04-17 at 10:30
on 12/05/2019 the price rose to 1,250.00 dollars
version 2.0.17 was released in 2018
see pages 117-134 and table 4
about 35,000 people live within 12 km
order 66 of 1200 units at 19.99 each
in 1984 and 1985 it was 40% higher
chapter 3 , section 12 , line 408
it took 3 minutes and 42 seconds
the score was 3-2 after 90 minutes
key 24be64439e3e49cf46b2d7c90f3602a3d0b907ff expired
error 0x80070057 in build 19041.1023
between 1914-1918 and 1939-1945
room 101 , 5th floor , 10115 berlin
isbn 978-0-00-000000-2 , 2nd edition
the 4785380592391139 records of 2020
sum of 1 2 3 4 5 6 7 8 9 10 is 55
ratio 16:9 , size 1920x1080
""".strip().splitlines()
CUES = ("call", "phone", "tel", "reach", "mobile", "fax", "number", "contact", "text", "ssn", "security", "passport", "iban", "account", "licence", "license", "card", "no", "id", "is", "at", "on", "in", "of")
LABELS = ("", "local_phone", "personal_id")
NEAR = 4
WORD = re.compile(r"\S+")
DIGIT = re.compile("[0-9]")


def shape(word: str) -> str:
    """Digits as d with their number, letters as a or A, the rest as it is: ``(555)`` gives ``(d3)``."""
    out = re.sub(r"[0-9]+", lambda m: f"\0{min(len(m[0]), 9)}", word[:40])
    return re.sub(r"[A-Z]+", "A", re.sub(r"[^\W\d_A-Z\0]+", "a", out)).replace("\0", "d")


def _features(words: list[str]) -> list[list[str]]:
    bare = [w.lower().strip(".,:;()#") for w in words]
    shapes = [shape(w.strip(".,:;")) if re.search("[0-9]", w) else bare[k] if bare[k] in CUES else "-" for k, w in enumerate(words)]
    padded = ["<", "<", *shapes, ">", ">"]
    cue = lambda k: next((b for b in reversed(bare[max(0, k - NEAR): k]) if b in CUES[:19]), "-")
    digits = [sum(c.isdigit() for c in w) for w in words]
    return [["bias", f"0{padded[k + 2]}", f"-1{padded[k + 1]}", f"+1{padded[k + 3]}", f"-2{padded[k]}", f"cue{cue(k)}", f"n{min(digits[k], 12)}", f"any{digits[k] > 0}"] for k in range(len(words))]


class Field:
    """Linear-chain conditional random field; ``known`` numbers the features seen in training."""

    def __init__(self, lines: list[str], steps: int = 300, decay: float = 0.02):
        parsed = [self._labelled(line) for line in lines]
        self.known: dict[str, int] = {}
        for words, _ in parsed:
            for row in _features(words):
                for f in row:
                    self.known.setdefault(f, len(self.known))
        n = len(LABELS)
        self.weights, self.moves = np.zeros((len(self.known) + 1, n)), np.zeros((n, n))
        if parsed:
            self._train(parsed, steps, decay)

    @staticmethod
    def _labelled(line: str) -> tuple[list[str], list[int]]:
        words, labels = [], []
        for label, inside, outside in re.findall(r"\[(\w+) ([^\]]+)\]|(\S+)", line):
            part = (inside or outside).split()
            words += part
            labels += [LABELS.index(label)] * len(part)
        return words, labels

    def scores(self, lines: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Feature numbers, padded to one length; each word's score for each label; the lengths."""
        sizes = np.array([len(x) for x in lines])
        ids = np.full((len(lines), sizes.max(), 8), len(self.known))
        for k, words in enumerate(lines):
            ids[k, : len(words)] = [[self.known.get(f, len(self.known)) for f in row] for row in _features(words)]
        return ids, self.weights[ids].sum(axis=2), sizes

    def _train(self, parsed: list, steps: int, decay: float) -> None:
        """Gradient ascent on the likelihood, with the expected counts from forward and backward sums."""
        lines, n = [w for w, _ in parsed], len(LABELS)
        ids, _, sizes = self.scores(lines)
        inside = np.arange(ids.shape[1]) < sizes[:, None]
        gold = np.zeros((*inside.shape, n))
        for k, (_, labels) in enumerate(parsed):
            gold[k, np.arange(len(labels)), labels] = 1
        pairs = inside[:, 1:, None, None]
        gold_moves = (gold[:, :-1, :, None] * gold[:, 1:, None, :] * pairs).sum(axis=(0, 1))
        speed = [np.zeros_like(self.weights), np.zeros_like(self.moves)]
        for _ in range(steps):
            own = self.weights[ids].sum(axis=2)
            ahead, back = np.zeros_like(own), np.zeros_like(own)
            ahead[:, 0] = own[:, 0]
            for t in range(1, own.shape[1]):
                step = np.logaddexp.reduce(ahead[:, t - 1, :, None] + self.moves, axis=1) + own[:, t]
                ahead[:, t] = np.where(inside[:, t, None], step, ahead[:, t - 1])
            for t in range(own.shape[1] - 2, -1, -1):
                step = np.logaddexp.reduce(self.moves + (own[:, t + 1] + back[:, t + 1])[:, None, :], axis=2)
                back[:, t] = np.where(inside[:, t + 1, None], step, 0)
            total = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None, None]
            one = np.exp(ahead + back - total) * inside[:, :, None]
            two = np.exp(ahead[:, :-1, :, None] + self.moves + (own + back)[:, 1:, None, :] - total[..., None]) * pairs
            slope = np.zeros_like(self.weights)
            np.add.at(slope, ids, (gold - one)[:, :, None, :])
            for value, seen, change in ((self.weights, speed[0], slope - decay * self.weights), (self.moves, speed[1], gold_moves - two.sum(axis=(0, 1)) - decay * self.moves)):
                seen += change**2
                value += 0.3 * change / np.sqrt(seen + 1e-8)
        self.weights[-1] = 0

    def decode(self, lines: list[list[str]]) -> list[np.ndarray]:
        """The most likely labels of each line."""
        out: list = [None] * len(lines)
        order = sorted(range(len(lines)), key=lambda k: len(lines[k]))
        while order:
            size = max(1, min(len(order), 200_000 // len(lines[order[-1]])))
            part, order = order[-size:], order[:-size]
            _, own, sizes = self.scores([lines[k] for k in part])
            best, came = own[:, 0], np.zeros(own.shape, np.int8)
            last = best.copy()
            for t in range(1, own.shape[1]):
                step = best[:, :, None] + self.moves
                came[:, t], best = step.argmax(axis=1), step.max(axis=1) + own[:, t]
                last = np.where((sizes > t)[:, None], best, last)
            label = last.argmax(axis=1)
            labels = np.zeros(own.shape[:2], np.int8)
            for t in range(own.shape[1] - 1, -1, -1):
                labels[:, t] = label
                label = np.where(t < sizes, came[np.arange(len(part)), t, label], label)
            for k, row, n in zip(part, labels, sizes):
                out[k] = row[:n]
        return out


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def patterned(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of all matches of the fixed patterns, sorted."""
    found, used, at = [], 0, text.find("@")
    while at >= 0:
        # the part before the sign has no such sign, so it is the whole run of its letters
        before = text[used:at]
        if (n := len(before) - len(before.rstrip(LOCAL))) and (m := DOMAIN.match(text, at + 1)):
            found.append((at - n, 0, m.end()))
            used = m.end()
        else:
            used = at + 1
        at = text.find("@", used)
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(int(x[-4:]) <= 255 and len(x.lstrip("0")) <= 3 for x in m[0].split("."))]
    for kind, pattern, low, high in ((2, CARD, 14, 19), (3, PHONE, 10, 15)):
        for m in pattern.finditer(text):
            if high >= len(digits := NOT_DIGIT.sub("", m[0])) >= low and (kind == 3 or _luhn(digits)):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def _near_digits(text: str) -> list[list[re.Match]]:
    """Runs of words that stand within ``NEAR`` words of one with a digit."""
    words, runs, end = list(WORD.finditer(text)), [], 0
    for k, word in enumerate(words):
        if DIGIT.search(word[0]):
            if not runs or k - NEAR > end:
                runs.append([])
            runs[-1] += words[max(end, k - NEAR): k + NEAR + 1]
            end = min(k + NEAR + 1, len(words))
    return runs


def _free(texts: list[str], field: Field) -> list[list[tuple[int, int, int]]]:
    """Start, kind and end of what the field finds in each text."""
    runs = [(k, run) for k, text in enumerate(texts) for run in _near_digits(text)]
    out: list[list] = [[] for _ in texts]
    for (k, run), labels in zip(runs, field.decode([[m[0] for m in run] for _, run in runs]) if runs else []):
        edges = np.flatnonzero(np.diff(labels, prepend=-1, append=-1))
        for a, b in zip(edges[:-1], edges[1:]):
            part = texts[k][run[a].start(): run[b - 1].end()]
            if labels[a] and sum(c.isdigit() for c in part) >= 6:
                start = run[a].start() + len(part) - len(part.lstrip("\"'.,:;#$%&*<>|"))
                out[k].append((start, KINDS.index(LABELS[labels[a]]), start + len(part.strip("\"'.,:;#$%&*<>|"))))
    return out


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", labelled: list[str] = LABELLED) -> DataFrame:
    """One row for each text: ``doc_id`` and ``found``, an array of (start, kind, end), sorted;
    ``kind`` is a number in ``KINDS``."""
    field = Field(labelled)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = B.text_bytes(pa.chunked_array([batch.column(1)]))
            signs = np.flatnonzero(((data >= 48) & (data <= 57)) | (data == 64))
            some = np.unique(np.searchsorted(at, signs, "right") - 1)
            texts = batch.column(1).take(pa.array(some)).to_pylist()
            rows: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for k, text, more in zip(some, texts, _free(texts, field)):
                sure = patterned(text)
                rows[k] = [dict(zip(("start", "kind", "end"), x)) for x in sorted(sure + _apart(more, sure))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])))], [doc_id, "found"])

    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias(doc_id), F.col(f"`{text}`"))
    return rows.mapInArrow(scan, f"`{doc_id}` long, found array<struct<start: long, kind: int, end: long>>")


def _apart(spans: list[tuple[int, int, int]], others: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Those of ``spans`` that touch none of ``others``, which are sorted."""
    if not spans or not others:
        return spans
    starts, reach = np.array([x[0] for x in others]), np.maximum.accumulate([x[2] for x in others])
    at = np.searchsorted(starts, [x[2] for x in spans]) - 1
    return [x for x, k in zip(spans, at) if k < 0 or reach[k] <= x[0]]
