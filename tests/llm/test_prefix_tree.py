import hashlib
import random
from collections import Counter, defaultdict

import pytest

from tidemark.llm.prefix_tree import SHARD_PATHS, prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, size long, ids string, n long"


def brute_force(conversations):
    """Result rows from ``{conv_id: [(role, text), ...]}`` by listing the members of every prefix."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        size = len(node[-1][1].encode()) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * size
    out = Counter()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        above = min(members[node[:-1]]) if node else None
        out[min(convs), len(node), above, len(convs), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()] += 1
    return out


def table(spark, conversations):
    rows = [(c, t, *turn, 1, "x", 2) for c, turns in conversations.items() for t, turn in enumerate(turns)]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def made_up(n):
    """Conversations that share first turns; many copies of one, and very long ones that part late."""
    rng = random.Random(n)
    said = [("user", "hello"), ("assistant", "hé there"), ("user", ""), ("", ""), ("system", "x" * 50)]
    out = {rng.randrange(-(10**6), 10**12): [rng.choice(said) for _ in range(rng.randrange(9))] for _ in range(n)}
    out |= {10**13 + i: said[:3] for i in range(3000)}
    return out | {10**14 + i: [said[i % 2] for i in range(700)] + [said[i % 5]] * (i % 7) for i in range(90)}


@pytest.mark.parametrize("shard_turns", [50, 10**9])
def test_nodes_equal_a_list_of_all_prefixes(spark, shard_turns):
    conversations = made_up(1500)
    turnless = [(c,) for c, turns in conversations.items() if not turns] + [(5,), (None,)]
    ids = spark.createDataFrame(turnless, "conv_id long")
    found = prefix_tree(table(spark, conversations), ids, shard_turns).collect()
    assert Counter(map(tuple, found)) == brute_force(conversations | {5: []})
    assert len(conversations) > 8 * SHARD_PATHS


def test_null_and_repeated_rows(spark):
    rows = [(1, None, None, None), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, 3, "", ""), (2, 4, "user", "a"), (None, 0, "user", "a")]
    found = prefix_tree(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert Counter(map(tuple, found)) == brute_force({1: [("", ""), ("user", "a"), ("user", "a")], 2: [("", ""), ("user", "a")]})


def test_no_conversation_has_no_node(spark):
    assert prefix_tree(table(spark, made_up(3)).limit(0)).count() == 0
