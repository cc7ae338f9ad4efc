"""Personal data in texts: exact patterns, and a conditional random field.

Patterns find well-formed email addresses, IPv4 addresses, payment card
numbers and international phone numbers.  A linear-chain CRF over word shapes
adds what is written more loosely, such as national phone numbers.  It is
trained on a small labelled table and decoded with Viterbi's algorithm, many
texts at a time.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import tables

KINDS = ("email", "ip", "card", "phone")
#: Labels of the field; 0 is no personal data, the others follow KINDS.
LABELS = 1 + len(KINDS)

#: Invented sentences with personal data marked as ``[kind:text]``.
EXAMPLES = """\
call me at [phone:212-555-0142] before noon
my number is [phone:(415) 555-0199] if you need it
reach the office on [phone:555-010-4477] or by mail
phone [phone:(020) 7946 0018] for the keys
fax [phone:303.555.0175] is still in use
dial [phone:+44 20 7946 0321] from abroad
the line [phone:+1 (503) 555-0111] was busy
ask for Ann at [phone:1-800-555-0100] today
tel. [phone:(617) 555-0123], second floor
send a text to [phone:408 555 0126] or ring twice
mobile [phone:312 555 0190]
reach Kim on [phone:619 555 0143] most days
le bureau est au [phone:02 55 50 01 77] le matin
numéro [phone:04 55 50 01 36], demandez Luc
write to [email:jo.doe@mail.example.com] with questions
mail [email:sales@example.org] or visit us
contact [email:a_b-c+x@news.example.net], please
her address was [email:kim99@example.com] back then
the server [ip:192.0.2.17] did not answer
blocked [ip:198.51.100.3] after many tries
log from [ip:203.0.113.250] at midnight
ping [ip:10.0.0.1] first
paid with [card:4111 1111 1111 1111] last week
card [card:5500-0000-0000-0004] was declined
charge [card:4012888888881881] once more
on the form was [card:3400 000000 00009] in full
the order 23904 came late
invoice 20240117 was paid in 30 days
part 47369625730995 is out of stock
the id 9807915762804490 is not in use
in 1998 there were 1,250 people and 3.5 cars
version 2.10.4 fixes 12 faults
section 4.2 on page 117-119 tells more
from 10:30 to 12:45 on 2024-03-17
the score was 3-1 after 90 minutes
it cost $1,299.99 or 15% less
see table 7 | 12 | 99 | 1044
token = "04dbebab91ab85687d33eeaaf9ac699e" was revoked
the quick brown fox jumps over the lazy dog
nothing of note was said on that day
room 101, floor 3, door 12-b
coordinates 48.8566 2.3522 in the north
chapter 1 2 3 4 5 and so on
a @ sign or an @name is no address
isbn 978-3-16-148410-0 is a book
serial 555-0142-7781-22 on the back
locker 7731-2204-56 is empty
file 5519-20-3348 was moved
pages 12 14 18 22 and 31 are missing
bins 02 17 33 48 05 are empty
sizes 120 200 3500 and 410 420 1900 were tried
"""

MARKED = re.compile(r"\[(%s):([^\]]*)\]" % "|".join(KINDS))
EMAIL_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
EMAIL_NAME = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# A run of digits can only match from its start, which the look-behind states to save time.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NO_DIGITS = re.compile(r"[^0-9]")

Span = tuple[int, int, str]


def is_ip(text: str) -> bool:
    parts = [part.lstrip("0") for part in text.split(".")]
    return len(parts) == 4 and all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)


def is_card(text: str) -> bool:
    """12 to 19 digits with a valid Luhn check digit."""
    digits = NO_DIGITS.sub("", text)
    if not 12 <= len(digits) <= 19:
        return False
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    after, at = 0, text.find("@")
    while at >= 0:
        name = text[after:at]
        start = after + len(name.rstrip(EMAIL_NAME))
        after = at + 1
        if start < at and (domain := EMAIL_DOMAIN.match(text, at + 1)):
            yield start, domain.end(), "email"
            after = domain.end()
        at = text.find("@", after)


def pattern_spans(text: str) -> list[Span]:
    """Well-formed personal data: start, end (code points) and kind, in order."""
    found = list(emails(text))
    found += [(*m.span(), "ip") for m in IP.finditer(text) if is_ip(m.group())]
    found += [(*m.span(), "card") for m in CARD.finditer(text) if m.end() - m.start() >= 12 and is_card(m.group())]
    found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 9 <= len(NO_DIGITS.sub("", m.group())) <= 15]
    return in_order(found)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def word_shape(word: str) -> tuple[str, ...]:
    """Features of a word: its pattern of character kinds, and its digits."""
    if word.isalpha():
        return ("letters",)
    pattern = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", "9", word))
    groups = [len(g) for g in re.findall(r"[0-9]+", word)]
    return ("pattern " + pattern.rstrip(",;:!?"), "bare " + re.sub(r"[^a9@+]", "", pattern),
            "digits " + str(min(sum(groups), 20)), "groups " + "-".join(map(str, groups)))


@dataclass(frozen=True)
class ShapeModel:
    """Weights of a linear-chain CRF: for each feature of the word before, the
    word itself and the next word, and for each pair of adjacent labels."""

    features: dict[str, int]
    weights: np.ndarray  # 3 x features x labels
    moves: np.ndarray  # labels x labels

    def rows(self, word: str) -> list[int]:
        return [self.features[f] for f in word_shape(word) if f in self.features]


def labelled_words(line: str) -> tuple[list[str], list[int]]:
    """The words of a marked sentence and their labels."""
    words, labels, after = [], [], 0
    for mark in [*MARKED.finditer(line), None]:
        plain = line[after:mark.start() if mark else None].split()
        if after and plain and not line[after].isspace():  # punctuation right after marked text
            words[-1] += plain.pop(0)
        words, labels = words + plain, labels + [0] * len(plain)
        if mark:
            marked = mark[2].split()
            words, labels = words + marked, labels + [1 + KINDS.index(mark[1])] * len(marked)
            after = mark.end()
    return words, labels


def log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    most = values.max(axis=axis, keepdims=True)
    return (most + np.log(np.exp(values - most).sum(axis=axis, keepdims=True))).squeeze(axis)


def train(examples: str = EXAMPLES, steps: int = 200, rate: float = 0.1, decay: float = 0.01) -> ShapeModel:
    """Fit the field by gradient ascent on the likelihood of the labels."""
    lines = [labelled_words(line) for line in examples.splitlines() if line.strip()]
    names = sorted({f for words, _ in lines for w in words for f in word_shape(w)})
    model = ShapeModel({f: i for i, f in enumerate(names)}, np.zeros((3, len(names), LABELS)), np.zeros((LABELS, LABELS)))
    texts = []
    for words, labels in lines:
        own = np.zeros((len(words), len(names)))
        for i, word in enumerate(words):
            own[i, model.rows(word)] = 1
        before, following = np.zeros_like(own), np.zeros_like(own)
        before[1:], following[:-1] = own[:-1], own[1:]
        texts.append((np.stack([before, own, following]), np.array(labels)))
    parameters = [model.weights, model.moves]
    means, squares = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    for step in range(1, steps + 1):
        gradients = [-decay * p for p in parameters]
        for active, labels in texts:
            scores, n = np.einsum("ptf,pfl->tl", active, model.weights), len(labels)
            forward, backward = scores.copy(), np.zeros_like(scores)
            for t in range(1, n):
                forward[t] += log_sum(forward[t - 1][:, None] + model.moves, 0)
            for t in range(n - 2, -1, -1):
                backward[t] = log_sum(model.moves + (scores[t + 1] + backward[t + 1])[None, :], 1)
            total = log_sum(forward[-1], 0)
            gradients[0] += np.einsum("ptf,tl->pfl", active, np.eye(LABELS)[labels] - np.exp(forward + backward - total))
            for t in range(1, n):
                gradients[1] -= np.exp(forward[t - 1][:, None] + model.moves + (scores[t] + backward[t])[None, :] - total)
                gradients[1][labels[t - 1], labels[t]] += 1
        for p, g, mean, square in zip(parameters, gradients, means, squares):
            mean += 0.1 * (g - mean)
            square += 0.001 * (g * g - square)
            p += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return model


class ShapeScores(dict):
    """Row of each word in ``table``, which has a shape's scores for the labels
    of the next word, of the word itself, and of the word before."""

    REMEMBERED_WORDS = 300_000

    def __init__(self, model: ShapeModel) -> None:
        super().__init__()
        self.model, self.by_shape = model, {(): 0}
        self.table = np.zeros((1, 3, LABELS), np.float32)

    def __missing__(self, word: str) -> int:
        if len(self) >= self.REMEMBERED_WORDS:
            self.clear()
        features = tuple(self.model.rows(word))
        if features not in self.by_shape:
            self.by_shape[features] = len(self.table)
            own = self.model.weights[:, list(features)].sum(axis=1).astype(np.float32)
            self.table = np.concatenate([self.table, own[None]])
        self[word] = row = self.by_shape[features]
        return row


def viterbi(shapes: list[np.ndarray], scores: ShapeScores) -> list[np.ndarray]:
    """The likeliest labels of each text, given the rows of its words."""
    lengths = np.array([len(s) for s in shapes])
    n, longest = len(shapes), int(lengths.max(initial=0))
    rows = np.zeros((longest + 2, n), np.int32)  # row 0 scores nothing
    for k, own in enumerate(shapes):
        rows[1:len(own) + 1, k] = own
    before, itself, following = scores.table[:, 0], scores.table[:, 1], scores.table[:, 2]
    moves = scores.model.moves.astype(np.float32)
    best, came_from = np.zeros((n, LABELS), np.float32), np.empty((longest, n, LABELS), np.int8)
    for t in range(longest):
        if t:
            through = best[:, :, None] + moves
            came_from[t] = through.argmax(axis=1)
            moved = through.max(axis=1)
        else:
            moved = best
        moved = moved + before[rows[t]] + itself[rows[t + 1]] + following[rows[t + 2]]
        best = np.where((t < lengths)[:, None], moved, best)
    labels, label = np.zeros((longest, n), np.int8), best.argmax(axis=1)
    for t in range(longest - 1, -1, -1):
        labels[t] = np.where(t < lengths, label, 0)
        if t:
            label = np.where(t < lengths, came_from[t, np.arange(n), label], label)
    return [labels[:m, k] for k, m in enumerate(lengths)]


#: What a loosely written item must still look like.
PLAUSIBLE = {"email": lambda t: "@" in t and "." in t, "ip": is_ip, "card": is_card,
             "phone": lambda t: 10 <= len(NO_DIGITS.sub("", t)) <= 15}


#: Digits that an item of several words has at most (a card's).
ITEM_DIGITS = 19
#: Words that an item spans at most: single digits with a mark between them.
ITEM_WORDS = 2 * ITEM_DIGITS - 1


def trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """A span without the punctuation around it."""
    own = text[start:end]
    return start + len(own) - len(own.lstrip("\"'<[{,;:|")), end - len(own) + len(own.rstrip("\"'>]}.,;:|!?"))


def list_items(text: str, words: list[tuple[int, int]], accepted: Callable[[int, int], bool]) -> list[tuple[int, int]]:
    """The accepted spans that cover most of the words of a list.

    Among equal covers, the one whose items run over the fewest commas,
    semicolons, bars and line ends is taken, and then the one with fewest items.
    """
    breaks = [0]  # before each word, the number of separators so far
    for (_, end), (start, _) in zip(words, words[1:]):
        breaks.append(breaks[-1] + (text[end - 1] in ",;|" or "\n" in text[end:start]))
    digits, lowest = [0], 0  # digits before each word, and the first word that an item can start from
    for start, end in words:
        digits.append(digits[-1] + len(NO_DIGITS.sub("", text[start:end])))
    best: list[tuple[tuple[int, int, int], int, tuple[int, int] | None]] = [((0, 0, 0), 0, None)]
    for stop in range(1, len(words) + 1):
        choices = [(best[stop - 1][0], stop - 1, None)]
        while lowest < stop - 1 and (digits[stop] - digits[lowest] > ITEM_DIGITS or stop - lowest > ITEM_WORDS):
            lowest += 1
        for first in range(lowest, stop):
            span = trimmed(text, words[first][0], words[stop - 1][1])
            if accepted(*span):
                covered, crossed, items = best[first][0]
                choices.append(((covered + stop - first, crossed - breaks[stop - 1] + breaks[first], items - 1), first, span))
        best.append(max(choices, key=lambda choice: choice[0]))
    found, at = [], len(words)
    while at:
        _, at, span = best[at]
        found += [span] if span else []
    return found[::-1]


def field_spans(text: str, labels: np.ndarray, known: list[Span]) -> list[Span]:
    """Spans of equally labelled words that are plausible and new; words that
    are not so as a whole are taken for a list of items."""
    places, found, at = np.flatnonzero(labels), [], 0
    words = [m.span() for m in re.finditer(r"\S+", text)]
    # A span is new if all known ones that start before its end have ended by its start.
    starts, ends = sorted(a for a, _, _ in known), sorted(b for _, b, _ in known)
    while at < len(places):
        last = at
        while last + 1 < len(places) and places[last + 1] == places[last] + 1 and labels[places[last + 1]] == labels[places[at]]:
            last += 1
        own, kind = words[places[at]:places[last] + 1], KINDS[labels[places[at]] - 1]
        at = last + 1

        def accepted(start: int, end: int) -> bool:
            return start < end and bisect_left(starts, end) == bisect_right(ends, start) and PLAUSIBLE[kind](text[start:end])

        whole = trimmed(text, own[0][0], own[-1][1])
        found += [(*span, kind) for span in ([whole] if accepted(*whole) else list_items(text, own, accepted))]
    return found


#: Words decoded together; a longer text is decoded alone.
WORDS_TOGETHER = 200_000


def find_personal_data(documents: DataFrame, model: ShapeModel, text_column: str = "text") -> DataFrame:
    """Add ``personal``: ``exact`` and ``added`` spans (start, end, kind) of the
    whole text, by code points.  Null and empty texts have none.  A column named
    ``personal`` is replaced."""
    spans = "array<struct<start:int,end:int,kind:string>>"

    def as_rows(found: list[Span]) -> list[dict]:
        return [{"start": a, "end": b, "kind": kind} for a, b, kind in found]

    @F.pandas_udf(f"exact {spans}, added {spans}")
    def personal(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = ShapeScores(model)
        for texts in batches:
            exact, added = [pattern_spans(text) for text in texts], [[]] * len(texts)
            shapes = [np.fromiter(map(scores.__getitem__, text.split()), np.int32) for text in texts]
            by_length, low = np.argsort([len(s) for s in shapes], kind="stable"), 0
            while low < len(by_length):
                high = low + 1
                while high < len(by_length) and len(shapes[by_length[high]]) * (high + 1 - low) <= WORDS_TOGETHER:
                    high += 1
                group, low = by_length[low:high], high
                for k, labels in zip(group, viterbi([shapes[k] for k in group], scores)):
                    if labels.any():
                        added[k] = field_spans(texts.iat[k], labels, exact[k])
            yield pd.DataFrame({"exact": list(map(as_rows, exact)), "added": list(map(as_rows, added))})

    return documents.withColumn("personal", personal(tables.text_or_empty(text_column)))


def joined(spans: F.Column) -> F.Column:
    """Spans as ``kind:start:end``, by start and then kind, with commas."""
    kinds = F.array(*map(F.lit, KINDS))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], F.array_position(kinds, s["kind"]), s["end"], s["kind"])))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document.

    The counts and ``base_sha256`` cover the exact patterns; ``spans`` also has
    what the field adds.
    """
    found = find_personal_data(tables.read(spark, folder, "documents").select("doc_id", "text"), train())
    exact, added = F.col("personal.exact"), F.col("personal.added")
    kinds = exact["kind"]
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(exact), 256).alias("base_sha256"),
                        joined(F.concat(exact, added)).alias("spans"))
