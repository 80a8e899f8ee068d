"""The trie of conversation prefixes against one built in memory. All turns are made up."""

import random
from collections import defaultdict

from quantlake.llm import prefix_trie as trie_module
from quantlake.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> tuple[set, set]:
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(convs) - 1) * len(path[-1][1]) if path else 0
    nodes = {(min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), children[path], leaves[path], saved[path])
             for path, convs in members.items()}
    ends = {(conv, min(members[tuple(turns)]), len(turns), len(members[tuple(turns)])) for conv, turns in conversations.items()}
    return nodes, ends


def check(spark, conversations, extra=()):
    draw = random.Random(5)
    rows = [(conv, at if at else None, role or None, text or None, "x")
            for conv, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    listed = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    nodes, ends = prefix_trie(spark.createDataFrame([*rows, *extra], TURNS), listed)
    want_nodes, want_ends = brute_force(conversations)
    got = [tuple(r) for r in nodes.collect()]
    assert len(got) == len(want_nodes) and set(got) == want_nodes
    got = [tuple(r) for r in ends.collect()]
    assert len(got) == len(want_ends) and set(got) == want_ends


def made_conversations(count: int, seed: int) -> dict[int, list[tuple[str, str]]]:
    draw = random.Random(seed)
    made = {c: [(draw.choice(["user", "", "assistant"]), draw.choice(["", "é", "yes", "no and no"])) for _ in range(draw.randrange(7))]
            for c in range(count)}
    # A third of the conversations are copies of one.
    return made | {c: made[3] for c in range(0, count, 3)}


def test_equals_the_trie_built_in_memory(spark):
    check(spark, made_conversations(150, 1), extra=[(None, 1, "user", "no conversation", "x")])


def test_long_conversations_spread_over_blocks_and_a_tiny_sketch_proves_little(spark, monkeypatch):
    monkeypatch.setattr(trie_module, "BLOCK", 4)
    monkeypatch.setattr(trie_module, "MOST_CELLS", 1 << 6)
    long = [("user", f"turn {i}") for i in range(30)]
    check(spark, {**made_conversations(40, 2), 100: long, 101: long[:20], 102: [*long[:25], ("user", "other")], 103: long})


def test_no_conversation_and_turnless_ones(spark):
    check(spark, {7: [], 9: []})
    check(spark, {7: []})
    nodes, ends = prefix_trie(spark.createDataFrame([], TURNS))
    assert nodes.count() == ends.count() == 0
