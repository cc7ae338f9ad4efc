import random
import re
from collections import Counter

import pyarrow as pa

from meterline.llm import collocations


def plain_collocations(rows, least, best, longest=5):
    """The same phrases from a count of all of them as text."""
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i:i + n])) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    frequent = {key: a for key, a in counts.items() if a >= least and len(key[1]) > 1}
    covered = {(lang, phrase[i:j]) for (lang, phrase), a in frequent.items() for i in range(len(phrase)) for j in range(i + 2, len(phrase) + 1)
               if j - i < len(phrase) and a >= counts[lang, phrase[i:j]]}
    found = []
    for (lang, phrase), a in frequent.items():
        if (lang, phrase) not in covered:
            score, _, l, r = min((1000 * a * totals[lang] // (counts[lang, phrase[:k]] * counts[lang, phrase[k:]]), k,
                                  counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase)))
            found.append((lang, -score, -a, " ".join(phrase).encode(), l, r))
    ranks, result = Counter(), []
    for lang, score, a, phrase, l, r in sorted(found):
        ranks[lang] += 1
        if ranks[lang] <= best:
            result.append((lang, ranks[lang], phrase.decode(), -a, l, r, totals[lang], -score))
    return result


def found(spark, rows, **settings):
    table = spark.createDataFrame(rows, "text string, lang string").selectExpr("text", "lang", "1 as print", "2 as words").repartition(3)
    return sorted(map(tuple, collocations.find_collocations(table, **settings).collect()))


def test_equals_plain_count(spark):
    picked = random.Random(4)
    words = ["New", "york", "City", "of", "the", "é", "THÉ", "a", "x\0y", "日本"]
    rows = [("".join(picked.choice(words) + picked.choice([" ", " ", " ", "\t ", ". ", ",", "\n", "\v", " "]) for _ in range(picked.randrange(60))),
             picked.choice(["en", "en", "fr", None])) for _ in range(150)]
    rows += [("in the middle of nowhere", "en")] * 30 + [("go go go go go go", "fr")] * 9 + [(None, "en"), ("", None), (" . ", "de"), ("word " * 3000, "en")]
    assert found(spark, rows, least_count=8, best=25) == plain_collocations(rows, 8, 25)


def test_nothing_frequent(spark):
    assert found(spark, []) == []
    assert found(spark, [("a b c", "en"), (None, None)]) == []


def test_fingerprints_do_not_depend_on_chunks(monkeypatch):
    texts = ["one two  three\n", "\n", "three, one two\n", "two\tthree " * 50 + "\n"]
    batch = pa.record_batch([pa.array(texts), pa.array([5, 5, 5, 5])], names=["text", "seed"])

    def counted():
        return Counter(pair for words, seeds, _ in collocations.chunks(batch) for pair in zip(*words.prints(words.phrases(2), 2, seeds)))

    whole = counted()
    monkeypatch.setattr(collocations, "CHUNK_BYTES", 20)
    assert counted() == whole and sorted(whole.values()) == [2, 49, 51]
