"""Similarity join of texts on the Jaccard similarity of their word n-grams.

1. Texts with the same n-gram set form a class, which is joined once.
2. MinHash banding: a class gets one hash for each band of MinHash values, and
   only classes that share a band hash are candidates.  The numbers of bands
   and of rows in a band follow from the wanted recall at the threshold.
3. Candidates are verified on the full n-gram sets.  Those that hang together
   are gathered: a gathering that fits a block is compared as a whole, as is a
   large one of close copies.  Where many texts hang together by weak links
   only, as boilerplate makes them, just texts that share a band hash are
   compared, each pair in the first band that it shares.  Larger groups are cut
   into blocks and spread as pairs of blocks, so a task holds two blocks at
   most.  Pairs are counted where they are found and never become rows.
4. Verified links join the classes to groups.

All joins are merged.  Spark takes compressed files and exploded arrays for much
smaller than they are and would gather such tables in the driver's memory.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import tables
from meterline.llm.components import star_components
from meterline.llm.shingles import gram_hashes, minhashes

NGRAM_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
#: MinHash values computed for a text at most; more give fewer false candidates.
MOST_HASHES = 256
#: Classes in a block; a task verifies two blocks against each other.
BLOCK = 256
#: Columns of the incidence matrix that are multiplied at a time.
MATRIX_COLUMNS = 8192


def choose_bands(similarity: float, recall: float, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """Bands and rows in a band: the longest bands whose number, as the recall
    demands for pairs just at the threshold, stays within the hashes allowed."""
    best = None
    for rows in range(1, most_hashes + 1):
        hit = similarity ** rows
        bands = 1 if hit >= recall else math.ceil(math.log(1 - recall) / math.log1p(-hit))
        if bands * rows <= most_hashes:
            best = bands, rows
    if best is None:
        raise ValueError("the recall needs more hashes than allowed")
    return best


def signatures(documents: DataFrame, id_column: str, text_column: str, words: int,
               bands: int, rows: int) -> DataFrame:
    """``doc_id, digest, grams, bands, row_no`` for every row: the digest
    stands for the n-gram set, ``bands`` holds a hash for each band."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, digests, bucket = [], [], []
            for hashes, counts in gram_hashes(batch.column("text"), words):
                values = minhashes(hashes, counts, bands * rows).reshape(len(counts), bands, rows)
                folded = np.full((len(counts), bands), 0, np.uint64) + np.arange(bands, dtype=np.uint64)
                for k in range(rows):
                    folded = (folded ^ values[:, :, k]) * np.uint64(0x9E3779B97F4A7C15)
                    folded ^= folded >> np.uint64(29)
                bucket.append(folded.view(np.int64))
                for own in np.split(hashes, np.cumsum(counts)[:-1]):
                    distinct = np.unique(own)
                    grams.append(len(distinct))
                    digests.append(hashlib.blake2b(distinct.tobytes(), digest_size=16).digest())
            bucket = np.concatenate(bucket) if bucket else np.empty((0, bands), np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_digest"), pa.array(digests, pa.binary()),
                 pa.array(grams, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(bucket) + 1) * bands, pa.int32()),
                                          pa.array(bucket.ravel()))],
                names=["doc_id", "text_digest", "digest", "grams", "bands"])

    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"),
                             tables.text_digest(text_column).alias("text_digest"),
                             tables.text_or_empty(text_column).alias("text"))
    signed = texts.mapInArrow(sign, "doc_id long, text_digest binary, digest binary, grams long, bands array<long>")
    return tables.stage(signed.withColumn("row_no", F.monotonically_increasing_id()), "signatures")


def similar_pairs(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Matrix that is true where two distinct sets are similar enough."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, shared = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    kept = shared > 1  # an n-gram of one set adds to no intersection
    renumbered = np.cumsum(kept) - 1
    use = kept[column]
    owner, column = owner[use], renumbered[column[use]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(kept.sum()), MATRIX_COLUMNS):
        a, b = np.searchsorted(column, [low, low + MATRIX_COLUMNS])
        part = np.zeros((len(sets), MATRIX_COLUMNS), np.float32)
        part[owner[a:b], column[a:b] - low] = 1
        common += part @ part.T
    union = sizes[:, None] + sizes[None, :] - common
    # The small allowance keeps pairs that are exactly at the threshold.
    similar = common >= similarity * union - 1e-6 * union
    np.fill_diagonal(similar, False)
    return similar


def least_linked(similar: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """The least node that each node is connected to."""
    label = nodes.copy()
    while True:
        lower = np.minimum(label, np.where(similar, label[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (lower == label).all():
            return label
        label = lower


def groups_to_compare(buckets: DataFrame, gathered: DataFrame) -> DataFrame:
    """Groups whose members are compared with each other: ``node, group, band, n``.

    A group is a gathering (``band`` -1) or, for a large gathering that has less
    to compare that way, each of its buckets of one band hash.
    """
    sizes = gathered.groupBy("root").agg(F.count("*").alias("total"))
    in_large = tables.stage(buckets.join(
        gathered.join(sizes.filter(F.col("total") > BLOCK).hint("merge"), "root").hint("merge"), "node"), "large-gatherings")
    # A text is sent once for each block that its group has.
    apart = (in_large.groupBy("root", "total").agg(F.sum(F.ceil(F.col("n") / BLOCK)).alias("sent"))
             .filter(F.col("sent") < F.col("total") * F.ceil(F.col("total") / BLOCK)).select("root")
             .hint("merge"))
    whole = gathered.join(apart, "root", "left_anti").join(sizes.hint("merge"), "root")
    return tables.stage(whole.select("node", F.col("root").alias("group"), F.lit(-1).alias("band"), F.col("total").alias("n"))
                        .union(in_large.join(apart, "root", "left_semi").select("node", "bucket", "band", "n")), "groups")


def first_shared(bands: np.ndarray, band: np.ndarray) -> np.ndarray:
    """Which pairs share no band hash before the band that they are compared in."""
    first = np.ones((len(bands), len(bands)), bool)
    for number in range(band.max(initial=-1)):
        own = bands[:, number]
        first &= (own[:, None] != own[None, :]) | (band[:, None] <= number)
    return first


def verify_links(documents: DataFrame, classes: DataFrame, groups: DataFrame, id_column: str,
                 text_column: str, words: int, similarity: float) -> DataFrame:
    """Verify all candidate pairs: ``node, root, links, text_links`` for every
    class and block pair with links; ``root`` is a class it is connected to."""
    few = max(1, math.ceil(groups.count() / BLOCK))
    placed = (groups.withColumn("blocks", F.ceil(F.col("n") / BLOCK)).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              # Groups of one block share tasks; the others get a task for each pair of blocks.
              .withColumn("task", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("group"), F.lit(few)))
                          .otherwise(F.col("group")))
              .select("node", "group", "band", "block", (F.col("blocks") == 1).alias("small"), "task",
                      F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))

    def verify(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["node", "group", "band"]).sort_values(["node", "group", "band"], ignore_index=True)
        sets = []
        for hashes, counts in gram_hashes(pa.array(rows.text, pa.string()), words):
            sets += [np.unique(x) for x in np.split(hashes, np.cumsum(counts)[:-1])]
        similar = similar_pairs(sets, similarity)
        group, band, block, size = (rows[c].to_numpy() for c in ("group", "band", "block", "size"))
        similar &= (group[:, None] == group[None, :]) & (band[:, None] == band[None, :])
        similar &= first_shared(np.stack(rows.bands), band)
        if key[2] != key[3]:  # pairs within a block are counted where it meets itself
            similar &= block[:, None] != block[None, :]
        linked = similar.any(axis=1)
        return pd.DataFrame({"node": rows.node, "root": least_linked(similar, rows.node.to_numpy()),
                             "links": similar @ size, "text_links": similar.sum(axis=1)})[linked]

    texts = documents.select(F.col(id_column).cast("long").alias("of_id"),
                             tables.text_digest(text_column).alias("of_digest"),
                             tables.text_or_empty(text_column).alias("text"))
    wanted = groups.select("node").distinct().join(classes.select("node", "size", "doc_id", "text_digest", "bands").hint("merge"), "node")
    found = (texts.join(wanted.hint("merge"), F.col("of_id").eqNullSafe(F.col("doc_id")) & (F.col("of_digest") == F.col("text_digest")))
             .select("node", "size", "bands", "text"))
    return (placed.join(found.hint("merge"), "node").groupBy("small", "task", "low", "high")
            .applyInPandas(verify, "node long, root long, links long, text_links long"))


def join_similar(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 words: int = NGRAM_WORDS, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Group the documents whose n-gram sets are similar.

    Returns one row for each input row: ``doc_id``; ``class_id``, the least id
    in its group; ``links``, the other rows similar to it; ``text_links``, the
    different n-gram sets among them; ``kept``, true for one row of each group,
    the one with the least id; and ``text_digest``.  Null and empty texts and
    texts without words link to nothing.  Null ids come last.
    """
    bands, rows = choose_bands(similarity, recall)
    signed = signatures(documents, id_column, text_column, words, bands, rows)
    classes = tables.stage(
        signed.filter("grams > 0").groupBy("digest")
        .agg(F.min("row_no").alias("node"), F.count("*").alias("size"),
             F.min_by(F.struct("doc_id", "text_digest", "bands"), "row_no").alias("first"))
        .select("digest", "node", "size", "first.*"), "classes")
    banded = classes.select("node", F.posexplode("bands").alias("band", "hash"))
    shared = banded.groupBy("band", "hash").agg(F.min("node").alias("least"), F.count("*").alias("n")).filter("n > 1")
    buckets = tables.stage(banded.join(shared.hint("merge"), ["band", "hash"])
                           .select("node", "band", F.xxhash64("band", "hash").alias("bucket"), "least", "n"), "buckets")
    stars = star_components(buckets.select(F.col("node").alias("a"), F.col("least").alias("b")))
    gathered = tables.stage(stars.union(stars.select("root", "root").distinct()), "gathered")
    groups = groups_to_compare(buckets, gathered)
    links = tables.stage(verify_links(documents, classes, groups, id_column, text_column, words, similarity), "links")
    linked = star_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counted = links.groupBy("node").agg(F.sum("links").alias("links"), F.sum("text_links").alias("text_links"))
    grouped = (classes.select("digest", "node", "size").join(linked.hint("merge"), "node", "left")
               .join(counted.hint("merge"), "node", "left")
               .select("digest", "size", F.coalesce("root", "node").alias("root"),
                       F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("text_links", F.lit(0)).alias("text_links")))
    members = signed.select("doc_id", "text_digest", "digest", "row_no").join(grouped.hint("merge"), "digest", "left")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_no")
    first = (members.filter("size > 1 or links > 0").groupBy("root").agg(F.min(order).alias("first")))
    return (members.join(first.hint("merge"), "root", "left")
            .select("doc_id", F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("class_id"),
                    (F.coalesce("links", F.lit(0)) + F.coalesce("size", F.lit(1)) - 1).alias("links"),
                    F.coalesce("text_links", F.lit(0)).alias("text_links"),
                    F.coalesce(F.col("first.row_no") == F.col("row_no"), F.lit(True)).alias("kept"), "text_digest"))


def keep_one_of_each(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of each group of similar ones, with its columns as they were."""
    stay = join_similar(documents, id_column, text_column).filter("kept")
    return tables.keep_listed(documents, stay.select("doc_id", F.col("text_digest").alias("digest")), id_column, text_column)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other, and how many each has."""
    return join_similar(tables.read(spark, folder, "documents")).drop("text_digest")
