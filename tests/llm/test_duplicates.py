"""Exact and near copies against brute force, on small invented texts."""

import re
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from meterline.llm import exact_duplicates, near_duplicates, tables
from meterline.llm.components import star_components

SCHEMA = "doc_id long, text string, run string, digest string"
WORDS = [f"w{i}" for i in range(60)]
LONG = " ".join(WORDS)
EDITED = " ".join(WORDS[:30] + ["other"] + WORDS[31:])
ROWS = [(1, LONG, "a", None), (2, LONG, "b", None), (3, EDITED, None, "x"), (4, None, None, None), (5, "", "c", "y"),
        (6, "one two", None, None), (7, "One, two!", None, None), (7, "One, two!", None, None), (None, LONG, None, None),
        (9, "word " * 20_000, None, None), (10, " ".join(WORDS[::-1]), None, None)]


def grams(text):
    words = re.findall(r"(?:[a-z0-9]|[^\x00-\x7f])+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_exact_copies_keep_the_largest_id(spark):
    documents = spark.createDataFrame(ROWS, SCHEMA)
    found = exact_duplicates.mark_copies(documents).collect()
    assert len(found) == len(ROWS)
    kept = sorted((r.doc_id for r in found if r.kept), key=str)
    assert kept == sorted([2, 3, 5, 6, 7, 9, 10], key=str)
    assert {r.doc_id: (r.keep_id, r.group_size) for r in found}[None] == (2, 3)
    left = exact_duplicates.drop_copies(documents)
    assert left.columns == documents.columns
    assert sorted(r.doc_id for r in left.collect()) == [2, 3, 5, 6, 7, 9, 10]


def test_runs_of_many_partitions_merge_to_one(spark):
    rows = spark.range(400).select(F.col("id").alias("doc_id"), (F.col("id") % 7).cast("string").alias("text")).repartition(70)
    kept = exact_duplicates.mark_copies(rows).filter("kept").collect()
    assert sorted(r.doc_id for r in kept) == list(range(393, 400))
    assert sum(r.group_size for r in kept) == 400


def test_similar_texts_share_a_class(spark):
    documents = spark.createDataFrame(ROWS, SCHEMA)
    found = near_duplicates.join_similar(documents).collect()
    sets = [grams(row[1]) for row in ROWS]

    def similar(a, b):
        return bool(a and b) and len(a & b) / len(a | b) >= 0.8

    expected = sorted((str(row[0]), sum(similar(own, s) for k, s in enumerate(sets) if k != n))
                      for n, (row, own) in enumerate(zip(ROWS, sets)))
    assert sorted((str(r.doc_id), r.links) for r in found) == expected
    assert {r.class_id for r in found if r.doc_id in (1, 2, 3, None)} == {1}
    left = near_duplicates.keep_one_of_each(documents)
    assert left.columns == documents.columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 4, 5, 6, 9, 10]


def test_a_large_group_is_verified_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    rows = [(k, " ".join(WORDS[:k % 60] + [f"x{k}"] + WORDS[k % 60 + 1:])) for k in range(40)]
    found = near_duplicates.join_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    sets = dict((k, grams(text)) for k, text in rows)
    for r in found:
        assert r.links == sum(len(sets[r.doc_id] & s) / len(sets[r.doc_id] | s) >= 0.8 for k, s in sets.items() if k != r.doc_id)


def test_weak_links_do_not_multiply_the_work(spark, monkeypatch):
    """Each text shares most of its n-grams with the next few, but hardly any with the rest."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    words = [f"v{i}" for i in range(2000)]
    rows = [(k, " ".join(words[4 * k:4 * k + 60])) for k in range(400)]
    sent, real = [], near_duplicates.verify_links

    def count_sent(documents, classes, groups, *settings):
        sent.append(groups.agg(F.sum(F.ceil(F.col("n") / 8))).first()[0])
        assert groups.filter("band >= 0").count() > 0
        return real(documents, classes, groups, *settings)

    monkeypatch.setattr(near_duplicates, "verify_links", count_sent)
    found = near_duplicates.join_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sent[0] < 400 * 20  # all pairs of blocks would take 400 * 50
    sets = [grams(text) for _, text in rows]
    for r in found:
        near = range(max(0, r.doc_id - 9), min(400, r.doc_id + 10))
        assert r.links == sum(len(sets[r.doc_id] & sets[k]) / len(sets[r.doc_id] | sets[k]) >= 0.8 for k in near if k != r.doc_id)


def test_no_joined_table_is_gathered_in_the_driver(spark, monkeypatch):
    """Files this small would be broadcast, like larger ones whose size Spark takes for small."""
    plans, real = {}, tables.stage

    def keep_plan(table, name):
        plans[name] = table._jdf.queryExecution().executedPlan().toString()
        return real(table, name)

    monkeypatch.setattr(tables, "stage", keep_plan)
    found = near_duplicates.join_similar(spark.createDataFrame(ROWS, SCHEMA))
    plans["result"] = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plans["buckets"]
    assert [name for name, plan in plans.items() if "Broadcast" in plan] == []


def test_recall_of_similar_pairs_in_documents(spark, sf01):
    """Links found, against a count of the n-grams that every two documents share."""
    documents = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text")
    sets = {r.doc_id: grams(r.text) for r in documents.collect()}
    holders, shared = defaultdict(list), Counter()
    for doc_id, own in sets.items():
        for gram in own:
            holders[gram].append(doc_id)
    for ids in holders.values():
        shared.update(combinations(sorted(ids), 2))
    links = Counter()
    for (a, b), n in shared.items():
        if n / (len(sets[a]) + len(sets[b]) - n) >= 0.8:
            links.update((a, b))
    found = {r.doc_id: r.links for r in near_duplicates.join_similar(documents).collect()}
    assert sum(links.values()) > 100 and all(found[k] <= links[k] for k in found)
    assert sum(found.values()) >= 0.99 * sum(links.values())


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates.mark_copies(none).count() == 0
    assert near_duplicates.join_similar(none).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 40).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {(r.node, r.root) for r in star_components(chain).collect()} == {(k, 0) for k in range(1, 40)}


def test_bands_reach_the_recall():
    bands, rows = near_duplicates.choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.999 and bands * rows <= near_duplicates.MOST_HASHES
