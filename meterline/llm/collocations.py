"""Collocations: phrases whose words stand together more often than chance.

Phrases are counted by Rabin-Karp fingerprints.  Prefix polynomials over a
chunk of text give the fingerprint of any run of words by one subtraction, so
no phrase is built as text to be counted.  What is shuffled are fingerprints
with their counts and a pointer to a document that has the phrase.

A phrase cannot be frequent unless its parts are, so lengths are counted one
after another, and a phrase is passed over if the one without its first or its
last word is not in the bitmap of frequent fingerprints.  The bitmap has a
fixed size; a full one lets more phrases through but never loses any.

Only frequent phrases are materialised, by reading the documents pointed to
again.  Every occurrence met there must have the same text, which would bring
two phrases with one fingerprint to light.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.llm import tables
from meterline.llm.shingles import BASE, BASE_INVERSE, mix, powers

LONGEST = 5
LEAST_COUNT = 100
BEST = 2000
#: A phrase goes if a longer one around it has at least this share of its occurrences.
COVERED_PERCENT = 100

#: Bytes of text hashed together.
CHUNK_BYTES = 1 << 18
#: Fingerprints a task counts before it hands them on.
COUNTED_TOGETHER = 600_000
#: Bits of a bitmap at most, and for each frequent fingerprint.
MOST_BITS, BITS_EACH = 1 << 28, 32
#: Parts that a frequent single word's phrases are spread over in a join.
SALTS = 16
#: Parts that a language's phrases are ranked in before the final ranking.
RANKED_APART = 256

WORD, SPACE, BREAK = range(3)
KINDS = np.array([BREAK if chr(b) in ".,;:!?\n\v\f\r" else SPACE if chr(b) in " \t" else WORD for b in range(256)])

#: The second fingerprint is taken modulo this prime, where no pattern of bytes cancels out.
PRIME = 2 ** 31 - 1
PRIME_BASE = 1_000_003

COUNTS = "print long, proof int, row_no long, times long"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def prime_powers(base: int, n: int) -> np.ndarray:
    """The first n powers of ``base`` modulo ``PRIME``, doubling what is there."""
    result = np.ones(1, np.uint64)
    while len(result) < n:
        result = np.concatenate([result, result * np.uint64(pow(base, len(result), PRIME)) % np.uint64(PRIME)])
    return result[:n]


@lru_cache(maxsize=1)
def power_tables(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Powers of both bases and of their inverses."""
    return (powers(BASE, n), powers(BASE_INVERSE, n),
            prime_powers(PRIME_BASE, n), prime_powers(pow(PRIME_BASE, -1, PRIME), n))


@dataclass(frozen=True)
class Words:
    """The words of a chunk of texts, written one space apart."""

    text: np.ndarray    # the text that a word stands in
    piece: np.ndarray   # the piece between breaks that it stands in
    begin: np.ndarray
    end: np.ndarray     # in ``data``
    data: np.ndarray
    sums: np.ndarray    # prefix polynomials
    prime_sums: np.ndarray

    def prints(self, first: np.ndarray, n: int, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Both fingerprints of the n words from each of the ``first`` ones on;
        ``seeds`` keep languages apart."""
        _, back, _, prime_back = power_tables(1 << (len(self.data) - 1).bit_length())
        begin, end = self.begin[first], self.end[first + n - 1]
        value = (self.sums[end] - self.sums[begin]) * back[begin]
        proof = (self.prime_sums[end] - self.prime_sums[begin]) % np.uint64(PRIME) * prime_back[begin] % np.uint64(PRIME)
        return mix(value + seeds[self.text[first]]), proof.astype(np.int32)

    def phrases(self, n: int) -> np.ndarray:
        """The words that n words in one piece start at."""
        return np.flatnonzero(self.piece[n - 1:] == self.piece[:max(0, len(self.piece) - n + 1)])


def split_words(data: np.ndarray, starts: np.ndarray) -> Words:
    """Find the words of texts that begin at ``starts`` and each end in a break."""
    kind = KINDS[data]
    inside = kind == WORD
    after = np.zeros(len(data), bool)
    after[1:] = inside[:-1]
    begins, ends = np.flatnonzero(inside & ~after), np.flatnonzero(after & ~inside)
    kept = inside | after
    at = np.cumsum(kept) - 1
    close = np.where(inside, data, ord(" "))[kept]
    forward, _, prime_forward, _ = power_tables(1 << max(0, len(close) - 1).bit_length())
    value = close.astype(np.uint64) + np.uint64(1)
    sums, prime_sums = (np.concatenate([np.zeros(1, np.uint64), np.cumsum(value * table[:len(close)])])
                        for table in (forward, prime_forward))
    return Words(np.searchsorted(starts, begins, "right") - 1, np.cumsum(kind == BREAK)[begins],
                 at[begins], at[ends], close, sums, prime_sums)


def chunks(batch: pa.RecordBatch) -> Iterator[tuple[Words, np.ndarray, slice]]:
    """The words of chunk after chunk of a batch's texts, with the seeds of
    their languages and the rows they come from."""
    texts = batch.column("text").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data, row = np.frombuffer(texts.buffers()[2] or b"", np.uint8), 0
    seeds = batch.column("seed").to_numpy().view(np.uint64)
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        rows = slice(row, min(last, len(texts)))
        words = split_words(data[offsets[row]:offsets[rows.stop]], offsets[rows] - offsets[row])
        if len(words.text):
            yield words, seeds[rows], rows
        row = rows.stop


def listed(bitmap: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Which fingerprints may be among those that the bitmap was made from."""
    bit = prints & np.uint64(8 * len(bitmap) - 1)
    return (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def possible(words: Words, n: int, seeds: np.ndarray, shorter: np.ndarray | None) -> np.ndarray:
    """Where phrases of n words start whose shorter parts may both be frequent."""
    first = words.phrases(n)
    if shorter is None:
        return first
    parts = words.phrases(n - 1)
    frequent = np.zeros(len(words.piece) + 1, bool)
    frequent[parts] = listed(shorter, words.prints(parts, n - 1, seeds)[0])
    return first[frequent[first] & frequent[first + 1]]


def added_up(tables_: list[pa.Table]) -> pa.Table:
    summed = pa.concat_tables(tables_).group_by(["print", "proof"], use_threads=False).aggregate([("row_no", "min"), ("times", "sum")])
    return pa.table([summed[c] for c in ("print", "proof", "row_no_min", "times_sum")], names=["print", "proof", "row_no", "times"])


def count_phrases(texts: DataFrame, n: int, shorter: np.ndarray | None) -> DataFrame:
    """Fingerprints of phrases of n words with ``times`` and a ``row_no`` that has them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            row_no = batch.column("row_no").to_numpy()
            for words, seeds, at in chunks(batch):
                first = possible(words, n, seeds, shorter)
                prints, proof = words.prints(first, n, seeds)
                held.append(added_up([pa.table([prints.view(np.int64), proof, row_no[at][words.text[first]], np.ones(len(first), np.int64)],
                                               names=["print", "proof", "row_no", "times"])]))
                rows += len(held[-1])
                if rows > COUNTED_TOGETHER:
                    held = [added_up(held)]
                    rows = len(held[0])
                    if rows > COUNTED_TOGETHER // 2:
                        yield from held[0].to_batches(max_chunksize=1 << 18)
                        held, rows = [], 0
        if held:
            yield from added_up(held).to_batches(max_chunksize=1 << 18)

    return (texts.select("row_no", "seed", "text").mapInArrow(count, COUNTS).groupBy("print", "proof")
            .agg(F.min("row_no").alias("row_no"), F.sum("times").alias("times")))


def bitmap_of(prints: DataFrame) -> np.ndarray:
    """A bitmap of fingerprints, built on the executors in pieces of 4 KB."""
    bits = 1 << 15
    wanted = prints.count() * BITS_EACH
    while bits < min(wanted, MOST_BITS):
        bits *= 2
    bit = F.col("print").bitwiseAND(F.lit(bits - 1)) + 1
    pieces = (prints.groupBy(F.bitmap_bucket_number(bit).alias("piece"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect())
    result = np.zeros((bits >> 15, 1 << 12), np.uint8)
    for row in pieces:
        result[row.piece - 1] = np.frombuffer(row.bits, np.uint8)
    return result.ravel()


def read_phrases(texts: DataFrame, frequent: DataFrame, bitmaps: list[np.ndarray]) -> DataFrame:
    """``lang, phrase, words, times`` of frequent fingerprints, from the
    documents that they point to."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang")
            for words, seeds, at in chunks(batch):
                for n, own in enumerate(bitmaps, 1):
                    first = words.phrases(n)
                    prints, proof = words.prints(first, n, seeds)
                    kept = np.flatnonzero(listed(own, prints))
                    begin, end = words.begin[first[kept]], words.end[first[kept] + n - 1]
                    data = words.data.tobytes()
                    found = pa.table([prints[kept].view(np.int64), proof[kept], langs.take(pa.array(at.start + words.text[first[kept]])),
                                      pa.array([data[a:b].decode() for a, b in zip(begin, end)], pa.string())],
                                     names=["print", "proof", "lang", "phrase"])
                    found = found.group_by(found.column_names, use_threads=False).aggregate([])
                    yield from found.select(["print", "proof", "lang", "phrase"]).to_batches(max_chunksize=1 << 16)

    pointed = texts.join(frequent.select("row_no").distinct(), "row_no", "left_semi").repartition("row_no")
    texts_of = (pointed.select("row_no", "seed", "lang", "text").mapInArrow(read, "print long, proof int, lang string, phrase string")
                .groupBy("print", "proof").agg(F.min("lang").alias("lang"), F.min("phrase").alias("phrase"), F.max("phrase").alias("last")))
    same = F.when(F.col("phrase") == F.col("last"), F.col("phrase")).otherwise(F.raise_error(F.lit("two phrases share a fingerprint")))
    return frequent.join(texts_of, ["print", "proof"]).select("lang", same.alias("phrase"), "words", "times")


def with_times(cuts: DataFrame, phrases: DataFrame, part: str, name: str) -> DataFrame:
    """Look up how often a part of each phrase occurs.

    A common word is part of very many phrases, so these are spread, and single
    words are there to be met in every place.
    """
    places = F.when(F.col("words") == 1, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    known = phrases.select("lang", F.col("phrase").alias(part), F.col("times").alias(name), F.explode(places).alias("salt"))
    salt = F.when(F.instr(part, " ") == 0, F.pmod(F.xxhash64("phrase"), F.lit(SALTS))).otherwise(0).cast("int")
    return cuts.withColumn("salt", salt).join(known, ["lang", part, "salt"]).drop("salt")


def whole(column: str, digits: int) -> Column:
    return F.col(column).cast(f"decimal({digits},0)")


def score_phrases(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the lowest score of all cuts of a phrase in two, with the counts of
    the parts (``l``, ``r``) and of all words (``n``)."""
    cuts = (phrases.filter("words > 1").withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .withColumn("first", F.expr("substring_index(phrase, ' ', cut)"))
            .withColumn("rest", F.expr("substring_index(phrase, ' ', cut - words)")))
    cuts = with_times(with_times(cuts, phrases, "first", "l"), phrases, "rest", "r").join(F.broadcast(totals), "lang")
    # Products have up to 37 digits, which decimals hold exactly.
    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * (whole("times", 14) * whole("n", 17)), whole("l", 18) * whole("r", 18))
    return (cuts.groupBy("lang", "phrase", "words", "times", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest"))
            .select("lang", "phrase", "words", F.col("times").alias("a"), "lowest.l", "lowest.r", "n", "lowest.score"))


def drop_covered(scored: DataFrame, covered_percent: int) -> DataFrame:
    """Drop phrases that nearly always occur inside one longer phrase."""
    inner = F.expr("""flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1),
                      start -> array_join(slice(split(phrase, ' '), start, size), ' '))))""")
    longer = (scored.filter("words > 2").select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    return (scored.join(longer, ["lang", "phrase"], "left")
            .filter(F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a"))).drop("longer"))


def find_collocations(documents: DataFrame, text_column: str = "text", lang_column: str = "lang", longest: int = LONGEST,
                      least_count: int = LEAST_COUNT, best: int = BEST, covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """The best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are lower-cased in A-Z and cut into pieces at punctuation and line
    ends, and pieces into words at spaces and tabs.  ``a`` counts a phrase,
    ``l`` and ``r`` the two parts of its weakest cut, ``n`` all words; the score
    is 1000 times a * n / (l * r), rounded down.  Null texts count as empty,
    null languages as ``und``, repeated rows each time; other columns are
    ignored.  Languages without frequent phrases, and empty tables, give no rows.
    """
    lang = F.coalesce(F.col(lang_column).cast("string"), F.lit("und"))
    texts = tables.stage(documents.select(
        lang.alias("lang"), F.xxhash64(lang).alias("seed"), F.monotonically_increasing_id().alias("row_no"),
        F.concat(F.translate(tables.text_or_empty(text_column), UPPER, LOWER), F.lit("\n")).alias("text")), "texts")
    totals = texts.groupBy("lang").agg(F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09.,;:!?\x0A-\x0D]+"))).cast("long").alias("n"))
    frequent, bitmaps = [], []
    for n in range(1, longest + 1):
        counted = count_phrases(texts, n, bitmaps[-1] if bitmaps else None).filter(F.col("times") >= least_count)
        frequent.append(tables.stage(counted.withColumn("words", F.lit(n)), f"phrases-of-{n}"))
        bitmaps.append(bitmap_of(frequent[-1]))
    together = frequent[0]
    for table in frequent[1:]:
        together = together.union(table)
    phrases = tables.stage(read_phrases(texts, together, bitmaps), "phrases")
    found = drop_covered(score_phrases(phrases, tables.stage(totals, "totals")), covered_percent)
    # A language is ranked in parts first, so that no task sorts all of its phrases.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    apart = Window.partitionBy("lang", "part").orderBy(*order)
    found = (found.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_APART)))
             .withColumn("rank", F.row_number().over(apart)).filter(F.col("rank") <= best))
    return (found.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= best)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The collocations of all documents, language by language."""
    return find_collocations(tables.read(spark, folder, "documents"))
