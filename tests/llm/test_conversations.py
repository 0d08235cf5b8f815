"""The prefix tree of conversations against one built in plain Python."""

import hashlib
import random
import re
from collections import defaultdict


from ecotable.llm.conversations import prefix_tree


def plain(convs: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves, tokens = int(not children[node]), (len(members[node]) - 1) * words
        for child in children[node]:
            more = below(child)
            leaves, tokens = leaves + more[0], tokens + more[1]
        return leaves, tokens

    out = []
    for node, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(convs[c]) == len(node))
        out.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]), *below(node), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up(n: int) -> dict[int, list[tuple[str, str]]]:
    """Invented turns: few different ones, so many openings are shared."""
    draw = random.Random(4)
    convs = {c: [(draw.choice(["user", ""]), draw.choice(["hi there", "a\x0bb c", "", "é è"])) for _ in range(draw.randrange(6))] for c in range(n)}
    convs |= {c: [("user", "same opening")] * 3 for c in range(n, 2 * n)}  # one conversation many times
    convs[2 * n] = [("user", f"turn {i}") for i in range(150)]
    return convs | {2 * n + 1: convs[2 * n][:149]}


def rows(convs):
    return [(c, i if i else None, role or None, text or None, 7) for c, turns in convs.items() for i, (role, text) in enumerate(turns)]


def test_equals_plain_tree(spark):
    convs = made_up(300)
    df = spark.createDataFrame(rows(convs) + [(None, 1, "user", "no conversation", 7)], "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    want = plain(convs)
    assert sorted([tuple(r) for r in prefix_tree(df, ids).collect()], key=str) == want
    sizes = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in sizes}
    try:  # small blocks in many ranges
        for k, v in sizes.items():
            spark.conf.set(k, v)
        assert sorted([tuple(r) for r in prefix_tree(df, ids).collect()], key=str) == want
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_few_conversations(spark):
    schema = "conv_id long, turn long, role string, text string"
    empty = spark.createDataFrame([], schema)
    assert prefix_tree(empty).count() == 0
    alone = prefix_tree(empty, spark.createDataFrame([(5,), (3,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in alone] == [(3, 0, None, 2, 0, 1, 0)]
