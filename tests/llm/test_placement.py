"""Sharding, mixing and packing: laws that hold for every row."""

import os
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from meterline.llm import mixture, packing, sharding
from meterline.llm.tokens import TextEncoder


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_shards_are_even_gapless_and_repeatable(spark):
    for n in (0, 1, 17, 1000):
        rows = spark.range(n).select("id", F.lit("x").alias("shuffled"))
        found = sharding.assign_shards(rows, ["id"], 16, seed=3).collect()
        slots = sorted((r.shard, r.slot) for r in found)
        assert slots == sorted((k % 16, k // 16) for k in range(n))
        again = sharding.assign_shards(rows.repartition(5), ["id"], 16, seed=3).collect()
        assert sorted(map(tuple, found)) == sorted(map(tuple, again))


def test_null_and_repeated_keys_get_places_too(spark):
    rows = spark.createDataFrame([(None,), (None,), (4,), (4,), (1,)], "id long")
    assert sorted((r.shard, r.slot) for r in sharding.assign_shards(rows, ["id"], 2).collect()) == [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1)]


def test_columns_of_any_name_survive_sharding(spark):
    names = ["start", "position", "row_no", "range_no", "whole_row", "feistel_left", "shard"]
    rows = spark.range(20).select("id", *[F.lit(k).alias(name) for k, name in enumerate(names)])
    found = sharding.assign_shards(rows, ["id"], 4)
    assert found.columns == ["id", *names[:-1], "shard", "slot"]
    assert {tuple(r)[1:7] for r in found.collect()} == {(0, 1, 2, 3, 4, 5)}
    assert sorted((r.shard, r.slot) for r in found.collect()) == sorted((k % 4, k // 4) for k in range(20))


def test_mix_meets_its_targets(spark):
    rows = [(k, "word " * (1 + k % 50), ["a", "b", None][k % 3]) for k in range(600)] + [(None, None, "a"), (7, "", "c")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixture.mix_sources(documents).collect()
    assert len(found) == len(rows) and all(0 <= r.copies <= 2 for r in found)
    source_of = {k: source for k, text, source in rows if text}
    taken, target_of = {}, {}
    for r in found:
        if r.size:
            source = source_of[r.doc_id]
            taken[source] = taken.get(source, 0) + r.copies * r.size
            target_of[source] = r.target
            assert r.target <= 2 * r.source_size
    assert all(abs(taken[source] - target) <= 0.01 * target + 1 for source, target in target_of.items())
    targets = sum(target_of.values())
    assert abs(targets - 1.5 * sum(r.size for r in found)) < 1e-6 * targets
    assert sorted(map(str, found)) == sorted(map(str, mixture.mix_sources(documents.repartition(7)).collect()))
    assert mixture.take_mix(documents).columns == documents.columns
    assert mixture.mix_sources(documents.limit(0)).count() == 0


def test_two_families_are_balanced_together(spark):
    cells = spark.createDataFrame([("a", "x", 100, 90.0, 120.0), ("a", "y", 50, 90.0, 80.0), ("b", "x", 30, 110.0, 120.0),
                                   ("b", "y", 70, 110.0, 80.0)], "source string, lang string, size long, target_source double, target_lang double")
    found = mixture.balance(cells, ["source", "lang"]).collect()
    for family in ("source", "lang"):
        for group in {r[family] for r in found}:
            own = [r for r in found if r[family] == group]
            assert abs(sum(r.size * r.rate for r in own) - own[0][f"target_{family}"]) < 1e-4


def test_words_encode_like_whole_texts():
    with open(tokenizer_file(), encoding="utf-8") as source:
        content = source.read()
    encoder, whole = TextEncoder(content), Tokenizer.from_str(content)
    for text in ("", " ", "  ", "a b", "a  b", "a   b ", "it's\n \nfine \t x", "é  ü 12 3!", " \n a", "a  b"):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_packing_keeps_every_token_once(spark):
    texts = [(1, "one two three " * 900), (2, None), (3, ""), (4, "short"), (4, "short"), (None, "no id")]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    found = packing.pack_documents(documents, tokenizer_file(), packing.Capacity(tokens=64)).toPandas()
    for _, own in found.sort_values(["sequence_id", "offset"]).groupby("sequence_id"):
        assert own.offset.tolist() == (own.length.cumsum() - own.length).tolist() and own.length.sum() <= 64
    tokenizer = Tokenizer.from_file(tokenizer_file())
    pieces = found[found.doc_id == 1].sort_values("piece")
    assert np.frombuffer(b"".join(pieces.ids), "<u4").tolist() == tokenizer.encode(texts[0][1]).ids + [2]
    assert all(zlib.crc32(ids) == crc for ids, crc in zip(found.ids, found.ids_crc32))
    assert (found.doc_id == 4).sum() == 2 and found.doc_id.isna().sum() == 1
    assert packing.pack_documents(documents.limit(0), tokenizer_file()).count() == 0


def test_finished_corpus_holds_its_tokens(spark):
    documents = spark.createDataFrame([(1, "one two three"), (2, "four")], "doc_id long, text string")
    found = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in corpus_pipeline.pack_sequences(spark, documents, "").collect()}
    tokenizer = Tokenizer.from_file(tokenizer_file())
    assert found == {1: tokenizer.encode("one two three").ids + [2], 2: tokenizer.encode("four").ids + [2]}


def test_best_fit_respects_every_capacity():
    lengths = np.sort(np.random.default_rng(1).integers(1, 60, 500))[::-1]
    for by in ("norm", "dot"):
        capacity = packing.Capacity(tokens=100, documents=3, attention=5000, by=by)
        sequence = packing.best_fit(lengths, capacity)
        for number in set(sequence):
            assert (packing.needs(lengths[sequence == number]).sum(axis=0) <= capacity.limits()).all()
