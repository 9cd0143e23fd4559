"""Planted passages are found where they stand, changed ones too, and other texts are left alone."""

from __future__ import annotations

import random

from llm_data import DOC, doc_rows, prose
from salelift.llm.passage_chains import FenwickMaximum, chains, repeated_passages, without_passages

PASSAGE = prose(77, 80).split()


def planted():
    changed = PASSAGE[:30] + ["other"] + PASSAGE[31:]
    texts = {1: PASSAGE, 2: PASSAGE, 3: changed, 4: PASSAGE[:30], 5: prose(501, 40).split()}
    return [(i, " ".join([*prose(100 + i, 60 + i).split(), *p]) + "\n" + prose(200 + i, 50), "en", "s", 1) for i, p in texts.items()]


def test_planted_passages(spark):
    docs = spark.createDataFrame(planted(), DOC).selectExpr("*", "'x' as seed")
    found = repeated_passages(docs)
    got = {r.doc_id: (r.first, r.last, r.other_id, r.other_first, r.other_last) for r in found.collect()}
    assert got == {2: (62, 142, 1, 61, 141), 3: (63, 143, 1, 61, 141)}
    rest = {r.doc_id: r for r in without_passages(docs, found).collect()}
    assert rest[1].text == planted()[0][1] and rest[2].text.split() == prose(102, 62).split() + prose(202, 50).split()
    assert rest[2].n_chars == len(rest[2].text) and rest[1].seed == "x"
    assert {r.doc_id for r in without_passages(docs, found, 113).collect()} == {1, 3, 4, 5}


def test_passages_of_lines_that_also_stand_elsewhere(spark):
    lines = [[prose(1000 + 8 * p + i, 8) for i in range(8)] for p in range(60)]
    rows = [(i, "\n".join(f"{passage[i]}\n{prose(5000 + 8 * p + i, 30)}" for p, passage in enumerate(lines)), "en", "s", 1) for i in range(8)]
    rows += [(first + p, "\n".join([prose(9000 + first + p, 60), *passage, prose(11000 + first + p, 60)]), "en", "s", 1)
             for p, passage in enumerate(lines) for first in (100, 200)]
    found = {(r.doc_id, r.other_id) for r in repeated_passages(spark.createDataFrame(rows, DOC)).collect()}
    assert found == {(200 + p, 100 + p) for p in range(60)}


def test_passages_whose_pieces_stand_in_earlier_documents(spark):
    rows = []
    for p in range(20):
        passage = prose(20_000 + p, 80).split()
        texts = [passage[start:start + 40] for start in range(0, 41, 10)] + [passage, passage]
        rows += [(100 * p + i, " ".join([*prose(30_000 + 100 * p + i, 60).split(), *text, *prose(40_000 + 100 * p + i, 60).split()]), "en", "s", 1)
                 for i, text in enumerate(texts)]
    found = repeated_passages(spark.createDataFrame(rows, DOC)).collect()
    assert {(r.doc_id, r.other_id) for r in found if (r.first, r.last) == (60, 140)} == {(100 * p + 6, 100 * p + 5) for p in range(20)}


def test_every_copy_within_a_document(spark):
    notice, few = prose(78, 55), "one two three " * 60
    texts = {1: [prose(301, 70), notice, prose(302, 70)], 2: [prose(303, 52), notice, notice, prose(304, 90), notice],
             3: [prose(305, 60), few], 4: [prose(306, 70), few]}
    docs = spark.createDataFrame([(i, "\n".join(t), "en", "s", 1) for i, t in texts.items()], DOC)
    found = repeated_passages(docs)
    got = {(r.first, r.last, r.other_first, r.other_last) for r in found.where("doc_id = 2").collect()}
    assert got == {(first, first + 55, 70, 125) for first in (52, 107, 252)}
    rest = {r.doc_id: r.text.split() for r in without_passages(docs, found).collect()}
    assert rest[2] == prose(303, 52).split() + prose(304, 90).split() and rest[4] == prose(306, 70).split()


def test_odd_rows_and_empty_table(docs, no_docs):
    found = repeated_passages(docs)
    assert {(r.doc_id, r.other_id) for r in found.collect()} == {(4, 0)}
    assert without_passages(docs, found).count() == docs.count()
    assert repeated_passages(no_docs).count() == 0


def test_chains_ascend_on_both_sides():
    rng = random.Random(2)
    links = [(i, i + 100) for i in range(0, 90, 7)] + [(rng.randrange(90), rng.randrange(300)) for _ in range(15)]
    found = chains(links)
    assert all(a[0] < b[0] and a[1] < b[1] for c in found for a, b in zip(c, c[1:]))
    assert len(set(x for c in found for x in c)) == len(set(links)) and len(found[0]) >= 13


def test_fenwick_tree_against_a_plain_maximum():
    rng, tree, plain = random.Random(4), FenwickMaximum(40), {}
    for i in range(200):
        place, value = rng.randrange(1, 41), rng.random()
        tree.update(place, (value, i))
        plain[place] = max(plain.get(place, (0, 0)), (value, i))
        upto = rng.randrange(41)
        assert tree.up_to(upto) == max((v for p, v in plain.items() if p <= upto), default=(float("-inf"), -1))
