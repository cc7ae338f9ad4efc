"""Whole jobs on small tables, compared with plain Python.

All texts, addresses, numbers and chat turns are made up for the tests.
"""

import hashlib
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from meterline.llm import (chat_format, exact_duplicates, mixture, packing, personal_data, sharding, toxicity,
                           url_filter)

ODD_TEXTS = [None, "", " ", "same words here", "same words here", "Same words here", "é ü – “quoted” 中文", "a<|endoftext|>b",
             "mail jo@mail.example.org or +1 (555) 555-0100, card 4111 1111 1111 1111 from 10.0.0.25",
             "tab\tand\x0bline\nbreaks\r\n", "long " * 4000, "x" * 3000, "no break space"]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture()
def documents(spark, scratch):
    """A folder of documents with odd rows, and those rows."""
    sources = ["web", "books", None, "a"]
    rows = [(k, text, sources[k % 4]) for k, text in enumerate(ODD_TEXTS * 3)]
    rows += [(100 + k, "filler word " * (k % 23), sources[k % 3]) for k in range(200)]
    rows += [(7, "a repeated id", "web"), rows[3]]
    spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5).write.parquet(f"{scratch}/documents.parquet")
    return scratch, rows


def test_shards_hold_every_document_once(spark, documents):
    folder, rows = documents
    found = sharding.shuffled_shards(spark, folder).collect()
    encoded = [(k, (text or "").encode()) for k, text, _ in rows]
    assert sorted((r.doc_id, r["size"], r.text_crc32) for r in found) == sorted((k, len(t) + 1, zlib.crc32(t)) for k, t in encoded)
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(16)) and all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert {(r.law, r.grown_shard) for r in found} == {("rows", None)}


def plain_targets(sizes):
    """Shares by weight, limited to twice a source, the excess shared again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    left, targets, free = 1.5 * sum(sizes.values()), {}, set(names)
    while free:
        level = left / sum(weights[s] for s in free)
        above = {s for s in free if level * weights[s] > 2 * sizes[s]}
        for s in above or free:
            targets[s] = 2.0 * sizes[s] if above else level * weights[s]
            left -= targets[s] if above else 0
        free = free - above if above else set()
    return targets


def test_mix_counts_words_and_meets_targets(spark, documents):
    folder, rows = documents
    found = mixture.source_mix(spark, folder).collect()
    sizes, size_of = defaultdict(int), []
    for k, text, source in rows:
        size = len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        sizes[source] += size
        size_of.append((k, size))
    assert sorted((r.doc_id, r["size"]) for r in found) == sorted(size_of)
    targets = plain_targets(sizes)
    known = {(sizes[s], round(target, 6)): s for s, target in targets.items()}
    taken = defaultdict(int)
    for r in found:
        taken[known[r.source_size, round(r.target, 6)]] += r.taken
        assert r.taken in (0, r["size"], 2 * r["size"])
    longest = max(size for _, size in size_of)
    assert all(abs(taken[s] - targets[s]) <= longest / 2 + 1 for s in sizes)


def test_exact_copies_of_odd_texts(spark, documents):
    folder, rows = documents
    groups = defaultdict(list)
    for k, text, _ in rows:
        groups[text or ""].append(k)
    found = exact_duplicates.exact_duplicates(spark, folder).collect()
    expected = sorted((k, max(own), len(own), sha256(text)) for text, own in groups.items() for k in own)
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
    assert sorted((r.doc_id, r.text_sha256) for r in found if r.kept) == sorted((max(own), sha256(t)) for t, own in groups.items())


def test_packed_ids_are_those_of_the_tokenizer(spark, documents):
    folder, rows = documents
    found = packing.packed_sequences(spark, folder).toPandas()
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    expected = []
    for k, text, _ in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        first = len(ids) % 1024 or 1024
        bounds = {tuple(range(0, len(ids), 1024)), (0, *range(first, len(ids), 1024))}
        expected.append((k, ids, bounds))
    by_doc = defaultdict(list)
    for r in found.itertuples():
        by_doc[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
    wanted = defaultdict(list)
    for k, ids, bounds in expected:
        starts = next(b for b in sorted(bounds) if all(s in {p[1] for p in by_doc[k]} for s in b))
        for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
            wanted[k].append((piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
    assert {k: sorted(v) for k, v in by_doc.items()} == {k: sorted(v) for k, v in wanted.items()}
    for _, own in found.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == (own.length.cumsum() - own.length).tolist() and own.length.sum() <= 1024
    assert found.sequence_id.nunique() <= 1.02 * found.length.sum() / 1024 + 1


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: passes_luhn(re.sub("[^0-9]", "", t))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(re.sub("[^0-9]", "", t)) <= 15),
}


def passes_luhn(digits):
    total = sum(int(d) if k % 2 == 0 else (2 * int(d) - 9 if int(d) > 4 else 2 * int(d)) for k, d in enumerate(reversed(digits)))
    return 12 <= len(digits) <= 19 and total % 10 == 0


def plain_spans(text):
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, (pattern, accepted)) in enumerate(PATTERNS.items())
             for m in re.finditer(pattern, text) if accepted(m.group())]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def test_patterns_equal_plain_expressions():
    random.seed(5)
    for alphabet, longest in (("a.@-%", 14), ("019.", 16), ("0459 -", 24), ("+1 ().-5", 20), ("a1.@+ -(\n5é", 40)):
        for _ in range(4000):
            text = "".join(random.choices(alphabet, k=random.randint(0, longest)))
            assert personal_data.pattern_spans(text) == plain_spans(text), repr(text)


def test_personal_data_of_odd_texts(spark, documents):
    folder, rows = documents
    expected = []
    for k, text, _ in rows:
        spans = plain_spans(text or "")
        joined = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        expected.append((k, *[sum(s[2] == kind for s in spans) for kind in PATTERNS], sha256(joined)))
    found = personal_data.personal_data(spark, folder).collect()
    assert sorted((r.doc_id, r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256) for r in found) == sorted(expected)
    for r in found:
        spans = [s for s in r.spans.split(",") if s]
        order = [(int(s.split(":")[1]), list(PATTERNS).index(s.split(":")[0])) for s in spans]
        assert order == sorted(order) and len(spans) >= r.n_email + r.n_ip + r.n_card + r.n_phone


def test_hosts_and_rules_equal_plain_matching(spark, scratch):
    random.seed(6)
    hosts = ["net", "example.net", "a.Example.NET", "example.com", "www.example.com", "anexample.com", "org", "b.org", "borg", ""]
    paths = ["", "/", "/en/", "/en", "/de/x", "/fr/y", "/fr", "/EN/"]
    urls = ["".join((random.choice(["http://", "https://", "://", "", "http:/"]), host, path, random.choice(["", "?q=/en/", "#/de/", "://z.net/"])))
            for host in hosts for path in paths for _ in range(3)] + [None, ""]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{scratch}/pages.parquet")
    rules = {("net", "/"): "block", ("example.net", "/en/"): "allow", ("example.com", "/de/"): "block", ("org", "/fr/"): "allow"}
    found = {r.page_id: r for r in url_filter.url_verdicts(spark, scratch).collect()}
    assert len(found) == len(urls)
    for k, url in enumerate(urls):
        rest = (url or "").partition("://")[2]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = host.lower()
        fitting = [(len(h + p), h + p, v) for (h, p), v in rules.items() if ("." + host).endswith("." + h) and path.startswith(p)]
        rule, verdict = max(fitting)[1:] if fitting else (None, "allow")
        assert (found[k].host, found[k].path, found[k].rule, found[k].verdict) == (host, path, rule, verdict), url


def test_conversations_read_back(spark):
    random.seed(7)
    parts = ["</s>", "[INST]", "<|", "|>", "\n", "ok", "\\", "&", "<", "é", "", "user", "assistant"]
    rows = [(c, t, random.choice(["user", "assistant", "system"]), random.choice([None, "".join(random.choices(parts, k=5))]))
            for c in range(150) for t in range(random.randint(1, 6))]
    shuffled = random.sample(rows, len(rows))
    found = {r.conv_id: r for r in chat_format.formatted_digests(
        spark.createDataFrame(shuffled, "conv_id long, turn int, role string, text string").repartition(6)).collect()}
    assert len(found) == 150
    for c, r in found.items():
        turns = [(role, text or "") for k, _, role, text in rows if k == c]
        loss = "".join(text for role, text in turns if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(turns), sha256("".join(f"{role}\n{text}\n" for role, text in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), sha256(loss))
        assert r.formatted_chars > sum(len(text) for _, text in turns)


def test_toxicity_of_held_out_documents(spark, scratch):
    rows = [(k, f"plain words number {k} here " * 5 + ("vile insult " * 2 if k % 4 == 0 else "")) for k in range(600)]
    rows += [(1000, None), (1001, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    # Held-out labels are wrong on purpose: a model that read them would be misled.
    held_out = {k: zlib.crc32(str(k).encode()) % 5 == 0 for k, _ in rows}
    labels = [(k, int((k % 4 == 0) != held_out[k])) for k in range(600)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    found = {r.doc_id: r for r in toxicity.toxicity_scores(spark, scratch).collect()}
    assert {k: r.held_out for k, r in found.items()} == held_out
    assert all(r.predicted == int(r.score >= 0.5) and 0 <= r.score <= 1 for r in found.values())
    assert all(found[k].predicted == int(k % 4 == 0) for k in range(600)) and found[1000].score == found[1001].score < 0.5


def test_pipeline_from_documents_to_sequences(spark, scratch):
    random.seed(8)
    words = [f"word{k}" for k in range(500)]
    clean = {k: " ".join(random.choices(words, k=80)) for k in range(300)}
    toxic = {1000 + k: " ".join(random.choices(words, k=60) + ["vile insult"] * 3) for k in range(100)}
    copies = {2000 + k: clean[k] for k in range(20)}
    near = {3000 + k: clean[k] + " end" for k in range(20, 40)}
    texts = clean | toxic | copies | near
    rows = [(k, text, "en", "ab"[k % 2], len(text)) for k, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    labels = [(k, int(k in toxic)) for k in texts if k < 2000]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    packed = corpus_pipeline.run(spark, scratch).toPandas()
    kept = set(packed.doc_id)
    assert not kept & set(toxic)
    assert all(len(kept & {k, 2000 + k}) <= 1 for k in range(20)) and all(len(kept & {k, 3000 + k}) <= 1 for k in range(20, 40))
    taken = sum(len(texts[k].split()) for k in packed.doc_id)
    assert abs(taken - 1.5 * sum(len(text.split()) for text in clean.values())) < 200
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    for r in packed.itertuples():
        assert np.frombuffer(r.ids, "<u4").tolist() == tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids + [2]
