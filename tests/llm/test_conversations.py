import hashlib
import itertools
import random
import re

import pytest

from geomarts.llm import conversation_trie
from geomarts.llm.conversation_repair import Repair, repair_reports, repaired_turns
from geomarts.llm.conversation_trie import RadixNode, id_digests, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, n long"
GOOD = re.compile(r"(s?(ua)+)?")


def turns(spark, rows):
    """Made-up conversations, with extra columns whose names clash with those the operators make."""
    return spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)


def cheapest(rows):
    """All sequences of edits with up to two insertions, the cheapest and alphabetically first one."""
    best = None
    choices = [["D"] if fault in ("blank", "duplicate") else ["D", "K", "Ru", "Ra"] for _, fault in rows]
    for picked in itertools.product(*choices):
        for count in range(3):
            for places in itertools.combinations_with_replacement(range(len(rows) + 1), count):
                for new in itertools.product(("Iu", "Ia"), repeat=count):
                    edits, roles, cost = "", "", 0
                    for at in range(len(rows) + 1):
                        steps = [n for p, n in zip(places, new) if p == at] + ([picked[at]] if at < len(rows) else [])
                        for step in steps:
                            edits += step[0]
                            roles += rows[at][0] if step == "K" else step[1:]
                            cost += {"K": 0, "R": 1, "D": 2, "I": 5}[step[0]]
                            cost += 5 * (step[0] in "KR" and rows[at][1] == "truncated")
                    if GOOD.fullmatch(roles) and (best is None or (cost, edits) < best):
                        best = cost, edits
    return best


def test_repair_is_the_cheapest_of_all():
    rng = random.Random(4)
    for _ in range(150):
        rows = [(rng.choice("suaat"), rng.choice([None, None, None, "blank", "truncated"])) for _ in range(rng.randrange(5))]
        search, edits = Repair(), []
        for role, fault in rows:
            edits += search.add({"role": role, "fault": fault})
        edits += search.finish()
        assert (sum(e.cost for e in edits), "".join(e.kind for e in edits)) == cheapest(rows), rows


def test_edits_leave_as_soon_as_they_are_certain():
    search, waiting, most = Repair(), 0, 0
    for k in range(20_000):
        waiting += 1 - len(list(search.add({"role": "ua"[k % 2], "fault": "truncated" if k % 7 == 0 else None})))
        most = max(most, waiting)
    assert most < 10


def test_unresolved_ties_compare_the_whole_sequence():
    """Roles that nobody may have leave an odd turn too many until the very end; the first one goes."""
    search = Repair()
    edits = [e for _ in range(5001) for e in search.add({"role": "x", "fault": None})] + list(search.finish())
    assert "".join(e.kind for e in edits) == "D" + "R" * 5000


def test_repaired_conversations(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "user", "Hello."), (1, 5, "assistant", "Hi."),
            (2, None, "user", None), (2, 3, None, "Who? "), (3, 0, "user", "An end"), (3, 1, "assistant", "Yes!\n"),
            (None, 0, "user", "lost."), (4, 1, "assistant", "Right."), (4, 1, "assistant", "Right.")]
    edits = repaired_turns(turns(spark, rows))
    got = {r.conv_id: r for r in repair_reports(edits).collect()}
    kept = hashlib.sha256(b"system:Be kind.\nuser:Hello.\nassistant:Hi.").hexdigest()
    assert tuple(got[1])[1:] == (2, 0, 1, 0, 1, 0 + 2, "KKDK", kept)
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(got[2])[1:] == (0, 1, 0, 0, 1, 4, "DD", nothing)
    assert tuple(got[3])[1:] == (0, 0, 0, 1, 0, 4, "DD", nothing)
    assert tuple(got[4])[1:] == (0, 0, 1, 0, 1, 4, "DD", nothing)
    assert got.keys() == {1, 2, 3, 4}
    assert repair_reports(repaired_turns(turns(spark, rows).where("false"))).count() == 0


def plain_trie(conversations):
    """Every beginning in a dictionary: the members of each, its children and what its subtree saves."""
    members = {}
    for conv, sequence in conversations.items():
        for depth in range(len(sequence) + 1):
            members.setdefault(sequence[:depth], []).append(conv)
    out = {}
    for path, of in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in members if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = sorted(c for c in of if conversations[c] == path)
        out[min(of), len(path)] = (min(members[path[:-1]]) if path else None, len(of), len(children), len(leaves), saved,
                                   hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest())
    return out


@pytest.mark.parametrize("ids_per_line", [4096, 4])
def test_trie_equals_all_beginnings(spark, monkeypatch, ids_per_line):
    rng = random.Random(9)
    rows, conversations = [], {}
    for conv in range(-3, 90):
        sequence = tuple((rng.choice(["user", "assistant"]), rng.choice(["é", "b", "cc" * 9, ""])) for _ in range(rng.randrange(6)))
        if conv % 3 == 0:
            sequence = (("user", "b"),) * 4
        conversations[conv] = sequence
        rows += [(conv, t, role, text or None) for t, (role, text) in enumerate(sequence)]
    rows += [(None, 0, "user", "b")]
    ids = spark.createDataFrame([(c,) for c in [*conversations, None, 5]], "conv_id long")
    monkeypatch.setattr(conversation_trie, "IDS_PER_LINE", ids_per_line)
    trie = prefix_trie(turns(spark, rows), ids)
    nodes = trie.nodes.join(id_digests(trie.ends), "node", "left").collect()
    empty = hashlib.sha256(b"").hexdigest()
    got = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256 or empty)
           for r in nodes}
    assert len(got) == len(nodes) and got == plain_trie(conversations)


def test_no_conversations_no_nodes(spark):
    trie = prefix_trie(turns(spark, [(1, 0, "user", "a")]).where("false"))
    assert trie.nodes.count() == trie.ends.count() == 0


def test_radix_nodes_grow_with_their_children():
    """All layouts of a node find the same children."""
    tree, keys = RadixNode(b"", 0, 0), [bytes([a, b]) for a in range(256) for b in (0, a)]
    random.Random(1).shuffle(keys)
    for n, key in enumerate(keys):
        tree.add(key, n)
    assert tree.members == 512 and tree.first == 0
    for a in range(256):
        assert tree.child(a).members == 2
