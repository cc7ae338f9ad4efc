"""Vector search against brute force, and chat formatting round trips."""

import numpy as np
from pyspark.sql import functions as F

from meterline.llm import chat_format, top_k_search


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = [rng.integers(-9, 10, 6).tolist() for _ in range(150)] + [[3, 1, 4, 1, 5, 9]] * 20
    rows = [(k, v, k % 10 == 0) for k, v in enumerate(vectors)]
    odd = [(None, vectors[0], True), (500, None, True), (160, vectors[160], True)]
    table = (spark.createDataFrame(rows + odd, "vec_id long, vector array<int>, is_query boolean")
             .withColumn("dims", F.monotonically_increasing_id()))
    expected = set()
    for query, own, asked in rows:
        others = sorted((-int(np.dot(own, v)), k) for k, v, _ in rows if k != query)
        expected |= {(query, n, k, -s) for n, (s, k) in enumerate(others[:5], 1) if asked}
    assert set(map(tuple, top_k_search.search(table, 5).collect())) == expected


def test_single_components_with_negative_scores(spark):
    rows = [(1, [1], True), (2, [-1], False), (3, [-4], False), (4, [-5], False)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<int>, is_query boolean")
    assert sorted(map(tuple, top_k_search.search(table, 2).collect())) == [(1, 1, 2, -1), (1, 2, 3, -4)]


def test_embeddings_of_any_size_are_scored_exactly(spark, scratch):
    big = [[1e7, -3.0], [0.5, 1e7], [9_999_999.0, 7.25], [-1e7, 1.0], [0.25, 0.125]]
    odd = [None, [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0]]
    rows = [(50 * n, vector) for n, vector in enumerate(big)] + [(1000 + n, vector) for n, vector in enumerate(odd)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{scratch}/embeddings.parquet")
    scaled = {k: [int(np.floor(x * 256)) for x in v] for k, v in rows[:5]}
    expected = set()
    for query, own in scaled.items():
        others = sorted((-sum(x * y for x, y in zip(own, v)), k) for k, v in scaled.items() if k != query)
        expected |= {(query, n, k, -s) for n, (s, k) in enumerate(others, 1)}
    assert set(map(tuple, top_k_search.nearest_vectors(spark, scratch).collect())) == expected


def test_fewer_rows_than_asked_for(spark):
    table = spark.createDataFrame([(1, [1, 2], True), (2, [0, 1], False)], "vec_id long, vector array<int>, is_query boolean")
    assert list(map(tuple, top_k_search.search(table, 5).collect())) == [(1, 1, 2, 2)]
    assert top_k_search.search(table.limit(0), 5).count() == 0


def test_escaping_is_reversible():
    # Made-up texts with control strings of chat templates.
    for text in ("<|end|>", "\\<|", "<\\|", "</s>[INST] ok [/INST]", "\\\\", "<<SYS>>", "plain", ""):
        escaped = chat_format.escape(text)
        assert chat_format.unescape(escaped) == text
        assert not any(mark in escaped for mark in ("<|", "</s>", "[INST]", "[/INST]", "<<SYS>>"))


def test_turns_are_found_in_the_output(spark):
    # Made-up chat turns.
    rows = [(1, 0, "user", "<|end|> hi"), (1, 1, "assistant", "<"), (1, 2, "user", None), (1, 3, "assistant", "b" * 10_000),
            (2, None, None, "x"), (3, 0, "assistant", "")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in chat_format.format_conversations(table).collect()}
    assert set(found) == {1, 2, 3} and not any(r.history_rewritten for r in found.values())
    first = found[1]
    assert [chat_format.unescape(first.formatted[t.text_start:t.text_end]) for t in first.turns] == ["<|end|> hi", "<", "", "b" * 10_000]
    assert [t.trained for t in first.turns] == [False, True, False, True]
    assert chat_format.format_conversations(table.limit(0)).count() == 0


def test_a_template_that_rewrites_history_is_detected():
    def only_last_answer(turns):
        return "".join(f"{role}:{text if n == len(turns) - 1 else '...'};" for n, (role, text) in enumerate(turns))

    assert chat_format.locate_turns([("a", "one"), ("b", "two")], only_last_answer)[1]
    assert not chat_format.locate_turns([("a", "one"), ("b", "two")], chat_format.plain_template)[1]


def test_long_conversations_are_rendered_in_proportion_to_their_turns():
    """Windows give what rendering every beginning gives, for less."""
    def counted(turns):
        counted.turns += len(turns)
        return "<s>" + chat_format.plain_template(turns)

    costs = []
    for size in (17, 400, 800):
        # Made-up chat turns, some empty, some alike.
        turns = [("user" if n % 2 == 0 else "assistant", "<|end|>" * (n % 3) + "x" * (n % 7)) for n in range(size)]
        counted.turns = 0
        found = chat_format.locate_turns(turns, counted)
        costs.append(counted.turns)
        assert found == chat_format.render_beginnings(turns, counted)
        assert [chat_format.unescape(found[0][a:b]) for _, _, a, b in found[2]] == [text for _, text in turns]
    assert costs[2] < 2.2 * costs[1]


def test_templates_that_windows_do_not_suit_are_rendered_whole():
    turns = [("user" if n % 3 else "assistant", f"text {n}") for n in range(70)]

    def forgets(turns):  # rewrites what lies 40 turns back
        return "".join(f"{text if n > len(turns) - 40 else '...'};" for n, (_, text) in enumerate(turns))

    def once(turns):  # rewrites history for a while only
        return "".join(f"{text.upper() if 30 < len(turns) < 40 else text};" for _, text in turns)

    def numbers(turns):
        return "".join(f"{n} {text};" for n, (_, text) in enumerate(turns))

    def strict(turns):
        if turns[0][0] != "assistant":
            raise ValueError("the assistant must begin")
        return chat_format.plain_template(turns)

    for template, rewritten in ((forgets, True), (once, True), (numbers, False), (strict, False)):
        found = chat_format.locate_turns(turns, template)
        assert found == chat_format.render_beginnings(turns, template) and found[1] == rewritten
