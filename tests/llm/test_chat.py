"""Snapshots of one conversation collapse into the longest. The turns are made up for the test."""

from random import Random

from wayfarer.llm.chat import render_conversations

SCHEMA = "conv_id long, turn long, role string, text string, place int"


def rendered(spark, talks):
    rows = [(c, n, role, text, 0) for c, turns in talks for n, (role, text) in enumerate(turns)]
    return {r.conv_id: r for r in render_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_only_maximal_conversations_stay(spark):
    talk = [("user", "made-up hello"), ("assistant", "hi"), ("user", "bye"), ("assistant", "see you")]
    other = [("user", "made-up hello"), ("assistant", "other")]
    found = rendered(spark, [(1, talk[:1]), (2, talk[:2]), (3, talk), (4, talk), (5, other), (6, talk[1:]), (7, talk[:3])])
    assert set(found) == {3, 5, 6}
    assert (found[3].n_turns, found[3].n_logged) == (4, 2)
    assert found[5].text == "<|turn|>user\nmade-up hello<|end|>\n<|turn|>assistant\nother<|end|>\n"


def test_maximal_conversations_equal_all_comparisons(spark):
    draw = Random(8)
    talks = [(n, [(draw.choice(["user", "assistant"]), draw.choice("ab")) for _ in range(draw.randint(1, 5))]) for n in range(150)]
    alike = lambda a: [n for n, b in talks if b == a]
    maximal = {n: len(alike(a)) for n, a in talks if n == min(alike(a)) and not any(len(b) > len(a) and b[: len(a)] == a for _, b in talks)}
    found = rendered(spark, talks)
    assert {n: r.n_logged for n, r in found.items()} == maximal
    assert all(r.text == "".join(f"<|turn|>{role}\n{text}<|end|>\n" for role, text in talks[n][1]) for n, r in found.items())


def test_odd_rows(spark):
    rows = [(1, 0, "user", "a", 0), (1, 0, "user", "a", 0), (1, 1, None, None, 0), (None, 0, "user", "alone", 0), (None, 0, "user", "too", 0), (2, None, "user", "a", 0)]
    found = render_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.conv_id or 0, r.n_turns) for r in found) == [(0, 1), (0, 1), (1, 2)]
    assert render_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
