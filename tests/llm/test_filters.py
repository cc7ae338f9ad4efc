"""Toxicity, URLs and personal data.  All texts, addresses and numbers are made up."""

import random

import numpy as np
from pyspark.sql import functions as F

from meterline.llm import personal_data, toxicity, url_filter


def brute_force_segments(scores, low, high):
    best = max(((sum(scores[a:b]), a - b, a, b) for a in range(low, high) for b in range(a + 1, high + 1)), default=(0,))
    if best[0] <= 0:
        return []
    return brute_force_segments(scores, low, best[2]) + [best[0]] + brute_force_segments(scores, best[3], high)


def test_segments_are_maximal():
    random.seed(1)
    for _ in range(300):
        scores = [random.choice([-3.5, -1.25, 2.125, 1.0625, 4.5, -2.75]) for _ in range(random.randint(0, 9))]
        found = toxicity.maximal_segments(list(enumerate(scores)))
        assert sorted(s for _, _, s in found) == sorted(brute_force_segments(scores, 0, len(scores)))


def test_toxic_texts_score_higher(spark):
    rows = [(k, f"plain words number {k} here " * 5 + ("vile insult " * 2 if k % 4 == 0 else "")) for k in range(400)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = documents.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")).filter("doc_id < 300")
    model = toxicity.train(documents, labels)
    odd = spark.createDataFrame([(1000, None, 1), (1001, "", 2), (None, "insult " * 50_000, 3)], "doc_id long, text string, score int")
    unseen = documents.filter("doc_id >= 300").withColumn("score", F.lit(0)).union(odd)
    found = {r.doc_id: r.toxicity for r in toxicity.score_texts(unseen, model).collect()}
    assert all((found[k].score >= 0.5) == (k % 4 == 0) for k in range(300, 400))
    assert found[1000].score == found[1001].score < 0.5 <= found[None].score
    start, end, _ = found[300].passages[0]
    assert rows[300][1][start:end].startswith("vile insult")
    blank = toxicity.train(documents, labels.limit(0))
    assert len({r.toxicity.score for r in toxicity.score_texts(documents.limit(5), blank).collect()}) == 1


def test_passages_keep_their_place_after_letters_that_grow(spark):
    model = toxicity.ToxicityModel({"vile": 9.0}, 1.0, 0.0, 1.0, -1.0)
    text = "İİİ so VILE indeed"
    [(start, end, _)] = toxicity.toxic_passages(text, model, toxicity.WordScores(model.words))
    assert text[start:end] == "VILE"


def test_urls(spark):
    cases = [("http://a.example.net/en/1", "example.net/en/", "allow"), ("https://X.NET/q", "net/", "block"),
             ("http://example.com/de/x", "example.com/de/", "block"), ("http://anet.org/en/", None, "allow"),
             ("http://casino.org/", None, "block"), ("http://casinos.org/", None, "block"), ("http://casinoss.org/", None, "allow"), ("http://free.org/win", None, "block"),
             ("http://free.org/free", None, "allow"), ("http://free-bets.org/", None, "block"), ("http://freest-bets.org/", None, "allow"), ("no address", None, "allow"), ("", None, "allow"), (None, None, "allow")]
    pages = spark.createDataFrame([(k, url, "h") for k, (url, _, _) in enumerate(cases)], "page_id long, url string, judged_terms string")
    found = {r.page_id: r.judged for r in url_filter.judge_urls(pages).collect()}
    assert [(found[k].rule, found[k].verdict) for k in range(len(cases))] == [(rule, verdict) for _, rule, verdict in cases]
    assert (found[1].host, found[1].path) == ("x.net", "/q")
    assert url_filter.judge_urls(pages).columns == [*pages.columns, "judged"]


def test_exact_patterns():
    text = "Mail a.b@c.example.org or @x@y.z, 10.0.0.256 10.0.0.25, 4111 1111 1111 1111, 4111 1111 1111 1112, +1 (555) 555-0100."
    assert [text[a:b] for a, b, _ in personal_data.pattern_spans(text)] == [
        "a.b@c.example.org", "x@y.z", "10.0.0.25", "4111 1111 1111 1111", "+1 (555) 555-0100"]


def test_field_adds_loosely_written_numbers(spark):
    rows = [(1, "please call (212) 555-0187 after lunch"), (2, "order 23904 of 47369625730995 parts"), (3, None), (4, ""),
            (5, "word " * 30_000 + "reach me at 646-555-0133 today")]
    found = {r.doc_id: r.personal for r in personal_data.find_personal_data(
        spark.createDataFrame(rows, "doc_id long, text string"), personal_data.train()).collect()}
    assert [(s.kind, rows[0][1][s.start:s.end]) for s in found[1].added] == [("phone", "(212) 555-0187")]
    assert [rows[4][1][s.start:s.end] for s in found[5].added] == ["646-555-0133"]
    assert not any(found[k].added or found[k].exact for k in (2, 3, 4))


def test_every_number_of_a_list_is_found(spark):
    # The numbers are made up for the test.
    numbers = ["212-555-0142", "(415) 555-0199", "303.555.0175"]
    texts = [between.join(numbers) for between in (", ", "\n", "; ", " ")] + ["+44 20 7946 0321, " + ", ".join(numbers)]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), personal_data.train())
    for r in found.collect():
        assert [r.text[s.start:s.end] for s in r.personal.added] == numbers


def test_a_card_read_out_digit_by_digit_is_found_in_a_list():
    digits = "6 3 0 4 0 0 0 0 0 0 0 0 0 0 0 0 0 0 0"
    digits = next(d for d in (digits[:-1] + str(k) for k in range(10)) if personal_data.is_card(d))
    text = f"{digits}, {digits}"
    words = [(k, k + 1 + (text[k + 1:k + 2] == ",")) for k in range(0, len(text) + 1) if text[k:k + 1].isdigit()]
    found = personal_data.list_items(text, words, lambda a, b: personal_data.is_card(text[a:b]) and b - a == len(digits))
    assert [text[a:b] for a, b in found] == [digits, digits]


#: Made-up sentences that the field does not learn from, personal data marked.
UNSEEN = """\
you can ring [phone:646-555-0162] any day
the desk answers at [phone:(312) 555-0147] until six
Telefon [phone:(030) 5550 0123] oder per Post
cell: [phone:718.555.0110].
new number [phone:1-888-555-0134], old one is gone
text [phone:917 555 0188] when you arrive
my cell is [phone:(206)555-0119] these days
appelez le [phone:01 55 50 01 23] avant midi
llame al [phone:915-550-0142] por la tarde
call [phone:+49 30 5550 0123] for help
numbers: [phone:503-555-0170], [phone:503-555-0171] and [phone:(503) 555-0172]
send it to [email:r.roe@post.example.org] today
host [ip:198.51.100.77] is down
pay by card [card:4242 4242 4242 4242] online
digits [card:4 2 4 2 4 2 4 2 4 2 4 2 4 2 4 2] read aloud
order 555-01 was sent on 2023-11-05
the meeting is at 14:30 in room 2201
batch 20230911-0042 failed twice
we sold 12,500 units for $3,400.50
isbn 978-0-306-40615-7 is out of print
lines 100-250 and 300-410 were cut
population 1 245 300 in 2011
account 0012345678 was closed
tracking 9400110200881234567890 shows no change
between 1914-1918 and 1939-1945
ratio 16:9 at 1920x1080 pixels
version 3.11.4-rc1 of the tool
the code 8842-1193-77 opens the gate
temperatures of 12.5 13.1 14.8 and 15.0
timestamps 1700000000 and 1700003600 differ by an hour
row 1 2 3 4 5 6 7 8 9 10 11 12
law 2016/679 of 27 April 2016
leave word on [phone:213 555 0154] after nine
son portable est le [phone:06 55 50 01 48] je crois
dial [phone:(702) 555-0105] and ask for the manager
contact: [phone:404-555-0139]; office closed on Friday
permit 4410-8837-29 ends in May
codes 200 404 5000 and 301 302 3080 came back
shelf 03 14 22 41 07 holds maps
parcel 3302-118-4470 is on its way
won by 21 19 and 21 15 on court 4
model 650-220-9000X has two doors
"""


def test_precision_and_recall_on_unseen_sentences():
    scores = personal_data.ShapeScores(personal_data.train())
    right = found = wanted = 0
    for line in UNSEEN.splitlines():
        text, expected, after = "", set(), 0
        for mark in personal_data.MARKED.finditer(line):
            text += line[after:mark.start()]
            expected.add((len(text), len(text) + len(mark[2]), mark[1]))
            text, after = text + mark[2], mark.end()
        text += line[after:]
        exact = personal_data.pattern_spans(text)
        labels = personal_data.viterbi([np.array([scores[w] for w in text.split()], np.int32)], scores)[0]
        spans = set(exact + personal_data.field_spans(text, labels, exact))
        right, found, wanted = right + len(spans & expected), found + len(spans), wanted + len(expected)
    assert right >= 0.9 * found and right >= 0.9 * wanted
