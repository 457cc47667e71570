"""Periodic runs, the conversation trie and the line rules against plain versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from orderwell.llm import line_rules, periodic_runs, prefix_trie

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period), by trying every period at every place."""
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            if words[i] != words[i + q]:
                i += 1
                continue
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(24, 3 * q):
                found.setdefault((start, i + q), q)
    return sorted((s, e - s, q) for (s, e), q in found.items())


def without_rounds(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


@pytest.fixture(scope="module")
def circling() -> list[list[str]]:
    """Made-up texts of few letters that often fall into circles, within each other too."""
    r = random.Random(9)
    texts = []
    for _ in range(80):
        words: list[str] = []
        for _ in range(r.randint(0, 5)):
            words += [r.choice("abcdefgh"[:r.choice([1, 2, 8])]) for _ in range(r.randint(0, 60))]
            unit = [r.choice("abcdefghijk"[:r.choice([1, 2, 3, 11])]) for _ in range(r.randint(1, 40))]
            words += [unit[i % len(unit)] for i in range(r.randint(1, 150))]
        texts.append(words)
    return [*texts, ["a"] * 3000, [str(k % 301) for k in range(2500)], [*"abc" * 400, "d", *"abc" * 33]]


@pytest.mark.parametrize("tile_words, whole_bytes", [(64, 200), (1 << 13, 1 << 16)])
def test_runs_equal_trying_every_period(spark, circling, tile_words, whole_bytes):
    rows = [(k, ("  " if k % 2 else " ").join(words), "x") for k, words in enumerate(circling)]
    docs = spark.createDataFrame([*rows, rows[80], (None, None, None), (-1, " \n", None)], "doc_id long, text string, runs string")
    found = periodic_runs.collapse_runs(docs, tile_words, whole_bytes).collect()
    assert len(found) == len(rows) + 3
    for row in found:
        words = circling[row.doc_id] if (row.doc_id or -1) >= 0 or row.doc_id == 0 else []
        runs = all_runs(words)
        assert (row.n_words, [tuple(r) for r in row.runs]) == (len(words), runs)
        assert row.text == without_rounds(words, runs)


def test_runs_of_no_documents(spark):
    assert periodic_runs.collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def plain_trie(conversations: dict[int, tuple]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        for k in range(len(turns) + 1):
            members[turns[:k]].append(c)
            if k:
                children[turns[:k - 1]].add(turns[:k])
    leaves, saved = Counter(), Counter()
    for node, held in members.items():
        words = len(WORD.findall(node[-1][1])) if node else 0
        for k in range(len(node) + 1):
            saved[node[:k]] += (len(held) - 1) * words
            leaves[node[:k]] += not children[node]

    def ends(node, held):
        return hashlib.sha256(",".join(str(c) for c in sorted(held) if len(conversations[c]) == len(node)).encode()).hexdigest()

    return sorted((min(held), len(node), min(members[node[:-1]]) if node else None, len(held), len(children[node]),
                   leaves[node], saved[node], ends(node, held)) for node, held in members.items())


@pytest.mark.parametrize("deepest", [0, 1, 4, 13])
def test_the_trie_equals_one_built_turn_by_turn(spark, monkeypatch, deepest):
    monkeypatch.setattr(prefix_trie, "LISTED", 4)
    # Made-up turns of a few words, so that many conversations share beginnings or are equal.
    r = random.Random(deepest)
    made = {c: tuple((r.choice(["user", "assistant", ""]), r.choice(["", "yes", "tell me\tmore", "é 日"]))
                     if r.random() < 0.3 else ("user", "go on please") for _ in range(r.randint(0, deepest))) for c in range(3, 90)}
    rows = [(c, [*turns] or None, "x") for c, turns in made.items()]
    conversations = spark.createDataFrame(rows, "conv_id long, turns array<struct<role:string,text:string>>, depth string")
    assert sorted(map(tuple, prefix_trie.build_trie(conversations).collect())) == plain_trie(made)


def test_turns_are_gathered_in_order_and_an_empty_table_has_no_nodes(spark):
    turns = "conv_id long, turn long, role string, text string"
    made = spark.createDataFrame([(1, 2, "user", "c"), (1, None, None, "a"), (1, 0, "user", None), (1, 2, "user", "b")], turns)
    gathered = prefix_trie.gather_turns(made).first().turns
    assert [tuple(t) for t in gathered] == [("", "a"), ("user", ""), ("user", "b"), ("user", "c")]
    assert prefix_trie.build_trie(prefix_trie.gather_turns(spark.createDataFrame([], turns))).count() == 0


def test_line_rules_count_like_plain_python_and_remove_bad_lines(spark):
    prose = "This line is made up and ends as it should."
    texts = [None, "", " \n\n", "one two", f"{prose}\nHome | About | News | Contact\n{prose[:-1]} twice.\nAll rights reserved.",
             "\n".join([prose] * 3), "# a & b\n" * 9, f"é日本 {prose}\n\n  \n{prose} Then\nno end here at all", " ".join(f"w{k}" for k in range(40_000)) + ".",
             " ".join(f"w{k}" for k in range(20)) + ".\n" + " ".join(f"v{k}" for k in range(30))]
    found = {r.doc_id: r for r in line_rules.clean_documents(spark.createDataFrame(
        [(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, kept int")).collect()}
    for k, text in enumerate(texts):
        words = WORD.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
        row = found[k]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    assert found[4].text == f"{prose}\n{prose[:-1]} twice.\n"
    assert found[7].text == f"é日本 {prose}\n\n  \n{prose} Then\n"
    # The last text passes the counts but loses most of its words.
    assert not found[9].base_failed and [k for k in found if found[k].kept] == [8]
