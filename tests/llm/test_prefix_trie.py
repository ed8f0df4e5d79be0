"""Prefix trie: equals counting every prefix one by one, however the conversations are cut into shards."""

import hashlib
import random
import re

import numpy as np
import pytest

from demandcast.llm import prefix_trie


def counted_one_by_one(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Every prefix with its counts, by looking at all conversations for each."""
    members, ends = {}, {}
    for conv_id, turns in conversations.items():
        ends.setdefault(tuple(turns), []).append(conv_id)
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    out = set()
    for prefix, inside in members.items():
        below = [other for other in members if other[: len(prefix)] == prefix]
        saved = sum((len(members[o]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", o[-1][1])) for o in below if o)
        leaves = sum(not any(len(n) == len(o) + 1 and n[: len(o)] == o for n in below) for o in below)
        children = sum(len(o) == len(prefix) + 1 for o in below)
        parent = min(members[prefix[:-1]]) if prefix else None
        ended = ",".join(map(str, sorted(ends.get(prefix, []))))
        digest = hashlib.sha256(ended.encode()).hexdigest()
        out.add((min(inside), len(prefix), parent, len(inside), children, leaves, saved, digest))
    return out


def made_up(n: int, seed: int) -> dict[int, list[tuple[str, str]]]:
    """Made-up conversations: few different turns, so that many start alike, and one group of equal ones."""
    rng = random.Random(seed)
    turns = [("user", "a few words"), ("user", ""), ("assistant", "two\twords"), ("", "one")]
    found = {k: rng.choices(turns, [5, 2, 2, 1], k=rng.randint(0, 6)) for k in rng.sample(range(1000), n)}
    return found | {2000 + k: turns[:3] for k in range(n // 3)} | {5000: turns * 30}


@pytest.mark.parametrize("shard_turns, partitions", [(500_000, 1), (3, 1), (10, 5), (500_000, 12)])
def test_equals_counting_one_by_one(spark, monkeypatch, shard_turns, partitions):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(prefix_trie, "MERGE_BITS", 1 if partitions > 1 else 6)
    monkeypatch.setattr(prefix_trie, "ENDS_AT_ONCE", 4)
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        conversations = made_up(60, shard_turns + partitions)
        rows = [(c, n, role or None, text or None, "x") for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
        turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, words string")
        ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
        found = [tuple(row) for row in prefix_trie.prefix_nodes(turns, ids).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(found) == len(set(found))
    assert set(found) == counted_one_by_one(conversations)


def test_null_turns_come_first_and_rows_without_key_are_left_out(spark):
    rows = [(1, None, "user", "b"), (1, 0, "user", "a"), (2, 5, "user", "b"), (None, 1, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {tuple(row)[:7] for row in prefix_trie.prefix_nodes(turns).collect()}
    assert found == {(1, 0, None, 2, 1, 1, 1), (1, 1, 1, 2, 1, 1, 1), (1, 2, 1, 1, 0, 1, 0)}
    assert prefix_trie.prefix_nodes(turns.where("false")).count() == 0


def test_find_close_matches_a_stack():
    rng = random.Random(2)
    for size in (1, 2, 5, 300):
        sequence, level, stack, closes = [], 0, [], {}
        while len(sequence) < 2 * size:
            opens = sum(step > 0 for step in sequence)
            step = 1 if level == 0 or (opens < size and rng.random() < 0.6) else -1
            if step > 0:
                stack.append(len(sequence))
            else:
                closes[stack.pop()] = len(sequence)
            sequence.append(step)
            level += step
        opens = np.array(sorted(closes))
        found = prefix_trie.find_close(np.cumsum(sequence), opens)
        assert found.tolist() == [closes[place] for place in opens.tolist()]
