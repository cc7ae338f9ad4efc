"""Packing tokenized documents into sequences by vector best-fit.

A sequence has several capacities at once: tokens, documents, and attention
cost (the sum of squared lengths, as documents attend only to themselves).
Pieces are placed by falling length.  Of the open sequences that can take a
piece under every capacity, the one that fits best gets it: by default the one
with the least weighted norm of what stays free, or else the one whose free
capacities have the largest weighted dot product with the piece's needs.

Pieces are dealt at random into blocks of bounded size that are packed side by
side; a block leaves one badly filled sequence at most, out of thousands.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import tables
from meterline.llm.tokens import encoder

END_OF_TEXT = 2
#: Pieces packed together.
BLOCK_PIECES = 8192
#: Ids that a task holds before it hands them on; those of one text stay together.
IDS_TOGETHER = 1 << 18


@dataclass(frozen=True)
class Capacity:
    """What a sequence holds, and how much each capacity weighs in the choice.

    By default the number of documents and the attention cost are limited only
    as far as the tokens limit them.
    """

    tokens: int = 1024
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    by: str = "norm"  # or "dot"

    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens ** 2], float)


def needs(lengths: np.ndarray) -> np.ndarray:
    return np.column_stack([lengths, np.ones_like(lengths), lengths ** 2]).astype(float)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> np.ndarray:
    """The sequence number of each piece; lengths must not rise."""
    limits = capacity.limits()
    wanted, weights = needs(lengths) / limits, np.array(capacity.weights)
    if (wanted > 1).any():
        raise ValueError("a piece exceeds a capacity of an empty sequence")
    free, numbers, used = np.empty((len(lengths), 3)), np.empty(len(lengths), np.int64), 0
    result, opened, slack = np.empty(len(lengths), np.int64), 0, 1e-12
    smallest = wanted.min(axis=0) if len(wanted) else None
    for i, need in enumerate(wanted):
        if i % 256 == 0:  # sequences that not even the smallest piece fits are full
            usable = (free[:used] + slack >= smallest).all(axis=1)
            kept = int(usable.sum())
            free[:kept], numbers[:kept], used = free[:used][usable], numbers[:used][usable], kept
        left = free[:used] - need
        fits = np.flatnonzero(left.min(axis=1) >= -slack) if used else []
        if len(fits):
            score = (left[fits] ** 2 @ weights if capacity.by == "norm" else -(free[fits] @ (weights * need)))
            at = fits[np.argmin(score)]
        else:
            at, free[used], numbers[used] = used, 1.0, opened
            used, opened = used + 1, opened + 1
        free[at] -= need
        result[i] = numbers[at]
    return result


def token_pieces(documents: DataFrame, tokenizer_json: str, most_tokens: int) -> DataFrame:
    """Tokenize whole texts, end each with the end-of-text id, and cut those
    longer than ``most_tokens``; only a text's first piece is then shorter.

    Returns ``doc_id, piece, start, length, ids``, the ids as unsigned 32-bit
    numbers, lowest byte first.  Null text counts as empty and gives the
    end-of-text id alone.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(shared.value).encode, np.array([END_OF_TEXT], "<u4").tobytes()
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                ids = encode(text.as_py()) + end
                n = len(ids) // 4
                cuts = [0, *range(n % most_tokens or most_tokens, n + 1, most_tokens)]
                rows += [(doc_id.as_py(), piece, start, stop - start, ids[4 * start:4 * stop])
                         for piece, (start, stop) in enumerate(zip(cuts, cuts[1:]))]
                held += n
                if held >= IDS_TOGETHER:
                    yield table(rows)
                    rows, held = [], 0
            yield table(rows)

    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), tables.text_or_empty("text").alias("text"))
    return texts.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def pack(pieces: DataFrame, capacity: Capacity = Capacity()) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (gapless from 0) to pieces with a
    ``length``.  Pieces that fill a sequence get one of their own; repeated
    rows are packed as often as they occur.

    Only numbers and lengths are packed; the pieces join their places after.
    """
    pieces = tables.stage(pieces.withColumn("piece_no", F.monotonically_increasing_id()), "pieces")
    full = F.col("length") == capacity.tokens
    blocks = max(1, -(-pieces.filter(~full).count() // BLOCK_PIECES))

    def fill(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "piece_no"], ascending=[False, True], ignore_index=True)
        sequence = best_fit(rows.length.to_numpy(), capacity)
        return pd.DataFrame({"placed_no": rows.piece_no, "sequence_id": key[0] * BLOCK_PIECES * 4 + sequence,
                             "offset": rows.length.groupby(sequence).cumsum() - rows.length})

    places = (pieces.filter(~full).select("piece_no", "length")
              .groupBy(F.pmod(F.xxhash64("piece_no"), F.lit(blocks)).alias("block"))
              .applyInPandas(fill, "placed_no long, sequence_id long, offset long"))
    packed = pieces.filter(~full).join(places, F.col("piece_no") == F.col("placed_no")).drop("placed_no")
    # Full pieces get negative numbers, so that the two kinds never meet.
    alone = pieces.filter(full).withColumn("sequence_id", -1 - F.col("piece_no")).withColumn("offset", F.lit(0).cast("long"))
    return alone.union(packed).drop("piece_no")


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: Capacity = Capacity()) -> DataFrame:
    """Tokenize and pack documents; one row for each piece, with its ids and
    their checksum (CRC-32)."""
    with open(tokenizer_file, encoding="utf-8") as source:
        tokenizer_json = source.read()
    packed = pack(token_pieces(documents, tokenizer_json, capacity.tokens), capacity)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "ids", "sequence_id", "offset")


def packed_sequences(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens.

    The tokenizer is ``byte_bpe_50k.json`` of the folder ``TOKENIZER_DIR``
    unless another file is given.
    """
    return pack_documents(tables.read(spark, folder, "documents"), tokenizer_file or default_tokenizer())


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
