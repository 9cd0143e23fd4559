"""Fingerprints equal a plain computation, and groups equal those of comparing all pairs."""

from __future__ import annotations

import random
import re

import xxhash

from llm_data import DOC, doc_rows
from salelift.llm.simhash_groups import connected, duplicate_groups, fingerprint_links


def brute_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, linked):
    root = {v: v for v in values}
    for _ in values:
        for a in values:
            for b in values:
                if linked(a, b):
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_fingerprints_and_groups(spark, docs, no_docs):
    rows = doc_rows()
    prints = [brute_print(r[1]) for r in rows]
    root = components(set(prints), lambda a, b: (a ^ b).bit_count() <= 2)
    first = {c: min(r[0] for r, p in zip(rows, prints) if root[p] == c and r[0] is not None) for c in set(root.values())
             if any(root[p] == c and r[0] is not None for r, p in zip(rows, prints))}
    got = duplicate_groups(docs.selectExpr("*", "1 as simhash")).collect()
    assert sorted(((r.doc_id, r.simhash % 2**64, r.component_id) for r in got), key=str) == sorted(
        ((r[0], p, first.get(root[p])) for r, p in zip(rows, prints)), key=str)
    assert duplicate_groups(no_docs).count() == 0


def test_links_connect_all_pairs_within_two_bits(spark):
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(12)] + [0, 2**64 - 1]
    for v in list(values):
        for flips in range(1, 5):  # also chains that reach over several steps
            for bit in rng.sample(range(64), flips):
                v ^= 1 << bit
            values.append(v)
    values = sorted({v - 2**64 if v >> 63 else v for v in values})
    frame = spark.createDataFrame([(v,) for v in values], "simhash bigint")
    got = {r.a: r.b for r in connected(fingerprint_links(frame)).collect()}
    root = components(values, lambda a, b: ((a ^ b) % 2**64).bit_count() <= 2)
    assert got == {v: r for v, r in root.items() if v != r}


def test_long_chains_are_connected(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(300)], "a bigint, b bigint")
    assert {(r.a, r.b) for r in connected(links).collect()} == {(i, 0) for i in range(1, 301)}
