"""Chat formatting with a template used as a black box.

A template is any function from turns to text.  Where a turn ended up is found
by rendering: the conversation is rendered turn by turn, and each output is
compared with the one before.  If an output does not begin with the one before
it, the template has rewritten history, and the conversation is flagged.  Two
more renderings of the last turn, with different one-letter texts, show how
much of its span is markup around the text.

Long conversations are rendered that way in overlapping windows of turns, so the
time grows in proportion to the turns.  The windows must add up to the output of
the whole conversation; if they don't, every beginning of it is rendered.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm import tables

#: (role, text) of each turn.
Turns = list[tuple[str, str]]

#: Turns rendered together, and how many of them the window before had as well.
WINDOW, OVERLAP = 16, 2

TURN, ROLE_END, TURN_END = "<|turn|>", "\n", "<|end|>\n"

#: Where the control strings of common chat templates would start.
CONTROL = re.compile(r"<(?=\||/?s>|</?SYS>>|/?SYS>>|start_of_turn>|end_of_turn>|bos>|eos>|pad>|unk>)|\[(?=/?INST\])")

FORMATTED = ("conv_id long, formatted string, history_rewritten boolean, "
             "turns array<struct<start:int,end:int,text_start:int,text_end:int,trained:boolean>>")


def escape(text: str) -> str:
    """Break up control strings with a backslash; backslashes are doubled."""
    return CONTROL.sub(r"\g<0>\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def plain_template(turns: Turns) -> str:
    """Marks each turn with its role and its end."""
    return "".join(f"{TURN}{escape(role)}{ROLE_END}{escape(text)}{TURN_END}" for role, text in turns)


def shared_length(a: str, b: str) -> int:
    """Length of the common beginning of two texts, found by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


Located = tuple[str, bool, list[tuple[int, int, int, int]]]


def render_beginnings(turns: Turns, template: Callable[[Turns], str]) -> Located:
    """Locate turns by rendering every beginning of the conversation."""
    output, rewritten, spans = "", False, []
    for n, (role, _) in enumerate(turns, 1):
        before, output = output, template(turns[:n])
        start = shared_length(before, output)
        rewritten |= start < len(before)
        one, other = (template([*turns[:n - 1], (role, letter)]) for letter in "ab")
        text_start = shared_length(one, other)
        text_end = len(output) - (len(one) - text_start - 1)
        spans.append((start, len(output), text_start, max(text_start, text_end)))
    return output, rewritten, spans


def render_windows(turns: Turns, template: Callable[[Turns], str]) -> Located | None:
    """Locate turns window by window; None if the windows do not make up the whole output.

    A window's first turn may carry what opens a conversation, so its place
    comes from the window before.  Beginnings of 16, 32, 64, ... turns are
    rendered too, to find history that is rewritten only on the way.
    """
    output, spans = template(turns), []
    while len(spans) < len(turns):
        first = max(len(spans) - OVERLAP, 0)
        try:
            text, rewritten, local = render_beginnings(turns[first:first + WINDOW], template)
        except Exception:  # some templates refuse turns that do not open a conversation
            return None
        for n, (start, end, *inner) in enumerate(local[first > 0:], first + (first > 0)):
            at = spans[n - 1][1] if n else 0
            if rewritten or output[at:at + end - start] != text[start:end]:
                return None
            if n == len(spans):
                spans.append((at, at + end - start, *(place + at - start for place in inner)))
    size = WINDOW
    while size < len(turns):
        if template(turns[:size]) != output[:spans[size - 1][1]]:
            return None
        size *= 2
    return (output, False, spans) if spans[-1][1] == len(output) else None


def locate_turns(turns: Turns, template: Callable[[Turns], str]) -> Located:
    """Render step by step: the whole output, whether history was rewritten,
    and for each turn the spans of the turn and of its text."""
    found = render_windows(turns, template) if len(turns) > WINDOW else None
    return found or render_beginnings(turns, template)


def format_conversations(rows: DataFrame, template: Callable[[Turns], str] = plain_template,
                         trained_role: str = "assistant") -> DataFrame:
    """One formatted text for each conversation, with the spans of its turns.

    ``rows`` has ``conv_id, turn, role, text``.  ``trained`` marks the turns
    whose text belongs to the loss mask.  Null text and roles count as empty,
    null turns come first, and rows that share a turn are ordered by role and
    text.  A conversation is read whole, one at a time, in a sorted stream.
    It must fit a task; its time grows with the square of its turns only if the
    template rewrites history or needs more than a window of it.
    If ``history_rewritten`` is set, the spans of earlier turns may not hold.
    """
    ordered = (rows.select(F.col("conv_id").cast("long").alias("conv_id"), "turn",
                           tables.text_or_empty("role").alias("role"), tables.text_or_empty("text").alias("text"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text"))

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = []
        stream = (row for batch in batches for row in zip(batch.conv_id.astype("Int64"), batch.role, batch.text))
        for conv_id, turns in groupby(stream, key=lambda row: None if pd.isna(row[0]) else int(row[0])):
            turns = [(role, text) for _, role, text in turns]
            output, rewritten, spans = locate_turns(turns, template)
            names = ("start", "end", "text_start", "text_end")
            found.append((conv_id, output, rewritten, [dict(zip(names, span), trained=role == trained_role)
                                                       for span, (role, _) in zip(spans, turns)]))
            if len(found) == 500:
                yield as_frame(found)
                found = []
        yield as_frame(found)

    return ordered.mapInPandas(render, FORMATTED)


def as_frame(found: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(found, columns=["conv_id", "formatted", "history_rewritten", "turns"]).astype({"conv_id": "Int64"})


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and sum them up.

    ``turns_sha256`` covers the role and text of every turn, ``loss_*`` the
    text under the loss mask, all unescaped.
    """

    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def digest(texts: pd.Series, turns: pd.Series) -> pd.DataFrame:
        found = []
        for text, spans in zip(texts, turns):
            roles = [unescape(text[s["start"] + len(TURN):s["text_start"] - len(ROLE_END)]) for s in spans]
            said = [unescape(text[s["text_start"]:s["text_end"]]) for s in spans]
            loss = "".join(own for own, s in zip(said, spans) if s["trained"])
            read = "".join(f"{role}\n{own}\n" for role, own in zip(roles, said))
            found.append((len(spans), sha256(read), len(loss), sha256(loss), len(text)))
        return pd.DataFrame(found, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.withColumn("digest", digest("formatted", "turns")).select("conv_id", "digest.*")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and sum up what can be read back from the output."""
    return digest_conversations(format_conversations(conversations))
