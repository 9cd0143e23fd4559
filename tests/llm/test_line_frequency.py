"""Text measures equal plain counting; recurring lines are removed and emptied documents rejected."""

from __future__ import annotations

import re
from collections import Counter

from llm_data import DOC, doc_rows, prose
from salelift.llm.line_frequency import LINE_DOCUMENTS, cleaned, judge

WORD = r"[^\x20\x09-\x0D]+"


def brute(text):
    words = re.findall(WORD, text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed)


def test_measures_equal_plain_counts(spark):
    rows = doc_rows() + [(200, "a b c a b c a b c " * 9, "en", "s1", 1), (201, "a b c a b c", "en", "s1", 1), (202, "c c c c c d", None, None, None)]
    result = judge(spark.createDataFrame(rows, DOC).selectExpr("*", "1 as kept", "2 as key")).collect()
    got = [(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in result]
    assert sorted(got, key=str) == sorted(((r[0], *brute(r[1])) for r in rows), key=str)
    assert all(r.kept != r.base_failed for r in result)


def test_documents_emptied_of_recurring_lines_are_rejected(spark):
    menu = [prose(700 + i, 10) for i in range(8)]
    n = LINE_DOCUMENTS + 5
    rows = [(i, "\n".join([*menu, prose(i, 20)]), "en", "host", 1) for i in range(n)]  # mostly menu
    rows += [(100 + i, "\n".join([menu[0], prose(500 + i, 90)]), "en", "host", 1) for i in range(n)]  # one menu line
    rows += [(300 + i, prose(9, 70), "en", "host", 1) for i in range(3 * n)]  # copies are one document
    rows += [(900, "\n".join([*menu, prose(900, 20)]), "en", "elsewhere", 1), rows[0]]
    kept = {r.doc_id for r in judge(spark.createDataFrame(rows, DOC)).where("kept").collect()}
    assert kept == {r[0] for r in rows if r[0] >= 100}


def test_copies_do_not_hide_the_lines_of_other_documents(spark):
    menu = "\n".join(prose(700 + i, 10) for i in range(8))
    n = LINE_DOCUMENTS + 5
    rows = [(i, f"{menu}\n{prose(i, 20)}", "en", "host", 1) for i in range(n)]
    rows += [(100 + i, prose(9, 70), "en", "host", 1) for i in range(25 * n)]
    kept = {r.doc_id for r in judge(spark.createDataFrame(rows, DOC)).where("kept").collect()}
    assert kept == {r[0] for r in rows if r[0] >= 100}


def test_long_recurring_lines_count(spark):
    footer = prose(800, 60)
    n = LINE_DOCUMENTS + 5
    rows = [(i, f"{prose(i, 30 if i % 2 else 90)}\n{footer}", "en", "host", 1) for i in range(n)]
    texts = {r.doc_id: r.text for r in cleaned(spark.createDataFrame(rows, DOC)).collect()}
    assert texts == {i: prose(i, 90) for i in range(0, n, 2)}


def test_empty_table(no_docs):
    assert judge(no_docs).count() == 0
