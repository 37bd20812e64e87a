"""The conversation trie against a plain version, over made-up turns with odd rows."""

import hashlib
import random
from collections import defaultdict

import pytest

from agora.llm import trie
from tests.llm.brute import VISIBLE

COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def plain_trie(turns, alone=()):
    """Every distinct start of a conversation, with its members listed."""
    convs = defaultdict(list)
    for conv, turn, role, text in turns:
        convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    whole = {c: tuple(t[2:] for t in sorted(v)) for c, v in convs.items()} | {c: () for c in alone if c not in convs}
    members, children = defaultdict(list), defaultdict(set)
    for conv, path in whole.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
            if d:
                children[path[: d - 1]].add(path[:d])

    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        below = children[path]
        leaves[path] = sum(leaves[c] for c in below) if below else 1
        words = len(VISIBLE.findall(path[-1][1])) if path else 0
        saved[path] = sum(saved[c] for c in below) + (len(members[path]) - 1) * words
    out = []
    for path, ids in members.items():
        ends = ",".join(map(str, sorted(i for i in ids if len(whole[i]) == len(path))))
        parent = min(members[path[:-1]]) if path else None
        out.append((min(ids), len(path), parent, len(ids), len(children[path]), leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up_turns():
    """Chat turns invented for the test: shared starts, copies, starts that are whole conversations, nulls."""
    draw = random.Random(3)
    rows = []
    for conv in range(-5, 300):
        kind = conv % 7
        if kind < 2:  # copies
            rows += [(conv, t, "user" if t % 2 else "assistant", f"same  words {t}") for t in range(1 + kind * 2)]
        else:
            rows += [(conv, t, draw.choice(["user", None]), draw.choice(["a", "b c", None, "", "d\te f"])) for t in range(draw.randrange(1, 7))]
    rows += [(300, None, "system", "first"), (300, 2, "user", "again"), (300, 2, "user", "again"), (5000, 1, "user", "far off"), (9000, 0, "assistant", "same  words 0")]
    rows += [(400 + i, t, "user", f"long {t}") for i in range(3) for t in range(150 + i)]
    return rows


@pytest.mark.parametrize("partitions", [1, 3, 40])
def test_every_shared_start_is_a_node(spark, partitions):
    turns, alone = made_up_turns(), [(300,), (7001,), (7002,)]
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").selectExpr("*", "1 path", "2 n")
    found = trie.prefix_trie(table, spark.createDataFrame(alone, "conv_id long")).select(*COLUMNS).collect()
    for key, value in before.items():
        spark.conf.set(key, value)
    assert sorted(map(tuple, found), key=str) == plain_trie(turns, [i for (i,) in alone])


def test_no_conversation_gives_no_node(spark):
    turns = spark.createDataFrame([(None, 1, "user", "belongs to no conversation")], "conv_id long, turn long, role string, text string")
    assert trie.prefix_trie(turns).count() == 0
    assert trie.prefix_trie(turns.limit(0)).count() == 0
