"""The trie equals one built from all prefixes at once, whatever the shards."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from salelift.llm.conversation_trie import NODE, shared_openings, trie_nodes

TURN = "conv_id bigint, turn bigint, role string, text string, path string"


def made_up_turns() -> list[tuple]:
    """Made-up chats: shared first turns, many copies of one chat, a long one, odd ids missing, nulls and repeated rows."""
    rows = []
    for conv in range(140):
        if conv % 7 != 3:
            kind = 0 if conv % 3 == 0 else conv
            for turn in range(4 if kind == 0 else 1 + conv * 5 % 12):
                text = "hello" if turn == 0 else f"{'é' * (turn % 4)} reply {kind % 11} {turn}"
                rows.append((conv, turn, "user" if turn % 2 == 0 else "assistant", text, "x"))
    rows += [(200, None, None, None, None), (200, None, "", "", None), (200, 1, "user", None, None), (200, 1, "user", "b", None),
             (200, 1, "user", "b", None), (201, 0, "u", "ser hello", None), (202, 0, "user", " hello", None), (None, 0, "user", "no chat", None)]
    return rows + [(300, turn, "user", f"long {turn}", None) for turn in range(300)]


def brute_force(rows: list[tuple]) -> set[tuple]:
    own: dict[int, list] = {}
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            own.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {conv: [turn[2:] for turn in sorted(turns)] for conv, turns in own.items()}
    members: dict[tuple, list[int]] = {}
    whole = {}
    for conv, turns in own.items():
        h = zlib.crc32(str(conv).encode()) % 9
        whole[conv] = tuple(own.get(conv - conv % 5, [])[:h] + turns[h:])
        for depth in range(len(whole[conv]) + 1):
            members.setdefault(whole[conv][:depth], []).append(conv)
    children: dict[tuple, list[tuple]] = {}
    for path in members:
        if path:
            children.setdefault(path[:-1], []).append(path)
    leaves, saved, out = {}, {}, set()
    for path in sorted(members, key=len, reverse=True):
        below = children.get(path, [])
        leaves[path] = sum(leaves[c] for c in below) or 1
        saved[path] = sum(saved[c] for c in below) + ((len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0)
        ends = ",".join(str(c) for c in sorted(members[path]) if whole[c] == path)
        out.add((min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]), len(below),
                 leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("shard_turns", [10, 60, 1_000_000])
def test_equals_all_prefixes(spark, monkeypatch, shard_turns):
    monkeypatch.setattr("salelift.llm.conversation_trie.IDS_AT_ONCE", 3)
    rows = made_up_turns()
    paths = shared_openings(spark.createDataFrame(rows, TURN)).cache()
    got = trie_nodes(paths, shard_turns).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == brute_force(rows)


def test_empty_table(spark):
    nodes = trie_nodes(shared_openings(spark.createDataFrame([], TURN)))
    assert nodes.count() == 0 and ", ".join(f"{n} {t}" for n, t in nodes.dtypes) == NODE
