"""Finds passages that repeat across documents, also with small changes, by collinear chaining.

Seeds are five-word shingles, of which each stretch of text keeps the one with the
smallest hash.  A seed that several documents share links each of them to the first, so
links grow with the copies and not with their pairs.  So do seeds that follow each other
at the same distance, two, four and six in a row, as single seeds may all lead to documents
that hold another piece of a passage and nothing else.  The links of two
documents that lie in the same order and close together form a chain; a Fenwick tree finds
the best one before each link.  Chains are then aligned word by word on the texts themselves.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salelift.llm.common import map_rows, map_slices, read, whole_text, written

#: Words in a seed, and shingles of which one seed is kept.
SEED_WORDS, STRETCH = 5, 16
#: Seeds in a row that link documents as single ones do; six span about as many words as the shortest passage.
RUNS = (2, 4, 6)
#: Shortest passage in words, and the share of its shingles that must agree.
PASSAGE_WORDS, SIMILARITY = 50, 0.8
#: Worth of a seed in a chain, where each word between two seeds costs 1; a gap of over 40 words on both sides ends a chain.
SEED_WORTH = 80
#: Words to skip on both sides where an alignment goes on after a change.
HOPS = ((1, 1), (1, 0), (0, 1), (2, 2), (2, 0), (0, 2), (2, 1), (1, 2), (3, 3))
#: Words beside a chain into which its alignment may reach.
MARGIN = 4 * STRETCH
#: Word hashes that a task remembers before it starts afresh.
REMEMBERED_WORDS = 500_000

PAIR = "doc_id bigint, other_id bigint"
SPAN = "first int, last int, other_first int, other_last int"


def shingles(hashes: np.ndarray) -> np.ndarray:
    """Hash of the five words from each word on."""
    n = len(hashes) - SEED_WORDS + 1
    mixed = np.zeros(max(n, 0), dtype=np.uint64)
    for i in range(SEED_WORDS if n > 0 else 0):
        mixed = (mixed ^ hashes[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def seeds(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest shingle of every stretch and its place, in the order of the text.

    Where few words repeat over and over, one of their equal shingles is enough for a stretch.
    """
    mixed = shingles(hashes)
    if len(mixed) > STRETCH:
        windows = np.lib.stride_tricks.sliding_window_view(mixed, STRETCH)
        places = np.unique(np.arange(len(windows)) + windows.argmin(axis=1))
    else:
        places = np.array([mixed.argmin()] if len(mixed) else [], dtype=np.int64)
    values = mixed[places]
    if (values[1:] == values[:-1]).any():
        kept = []
        for i in range(len(places)):
            between = 0 < i < len(places) - 1 and values[i - 1] == values[i] == values[i + 1]
            if not between or places[i + 1] - places[kept[-1]] > STRETCH:
                kept.append(i)
        places, values = places[kept], values[kept]
    return values.view(np.int64), places.astype(np.int32)


def document_seeds(docs: DataFrame) -> DataFrame:
    """(doc_id, seed, place, runs) for the seeds of every text, each run as (key, end); rows without an id have none."""

    def prepare():
        known = {}

        def find(doc_ids, texts):
            for doc_id, data in zip(doc_ids, texts):
                words = data.lower().split()
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
                for word in set(words).difference(known):
                    known[word] = xxhash.xxh64_intdigest(word)
                hashes, places = seeds(np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words)))
                if len(hashes):
                    yield doc_id, hashes, places
        return find

    found = written(map_slices(docs.where("doc_id is not null").select("doc_id", whole_text()), prepare,
                               "doc_id bigint, seed array<bigint>, place array<int>"), "seeds")
    later = {f"{name}_{run}": F.slice(name, F.lit(run), F.size(name)) for run in RUNS for name in ("seed", "place")}
    runs = [F.struct(F.xxhash64(F.lit(run), "seed", f"seed_{run}", F.col(f"place_{run}") - F.col("place")).alias("key"), F.col(f"place_{run}").alias("end"))
            for run in RUNS]
    return (found.withColumns(later).select("doc_id", F.inline(F.arrays_zip("seed", "place", *later)))
            .select("doc_id", "seed", "place", F.array(*runs).alias("runs")))


class FenwickMaximum:
    """Largest (value, item) among the first places, with single places updated."""

    def __init__(self, size: int):
        self.best = [(float("-inf"), -1)] * (size + 1)

    def update(self, place: int, entry: tuple[float, int]) -> None:
        while place < len(self.best):
            self.best[place] = max(self.best[place], entry)
            place += place & -place

    def up_to(self, place: int) -> tuple[float, int]:
        entry = (float("-inf"), -1)
        while place:
            entry = max(entry, self.best[place])
            place -= place & -place
        return entry


def chains(links: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Splits links (place here, place there) into chains that ascend on both sides; a link is in one chain at most."""
    links = sorted(links)
    rank = {there: i + 1 for i, there in enumerate(sorted({there for _, there in links}))}
    tree, score, before, waiting = FenwickMaximum(len(rank)), [], [], []
    for i, (here, there) in enumerate(links):
        while waiting and links[waiting[0]][0] < here:  # links at the same place cannot follow each other
            j = waiting.pop(0)
            tree.update(rank[links[j][1]], (score[j] + sum(links[j]), j))
        best, j = tree.up_to(rank[there] - 1)
        gain = best - here - there
        score.append(SEED_WORTH + max(gain, 0))
        before.append(j if gain > 0 else -1)
        waiting.append(i)
    found, used = [], set()
    for i in sorted(range(len(links)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(links[i])
            i = before[i]
        if chain:
            found.append(chain[::-1])
    return found


def _hop(a: list[bytes], b: list[bytes], i: int, j: int) -> tuple[int, int] | None:
    """Where both word lists agree again over five words, past a few changed, added or missing ones."""
    for x, y in HOPS:
        following = a[i + x:i + x + SEED_WORDS]
        if len(following) == SEED_WORDS and following == b[j + y:j + y + SEED_WORDS]:
            return i + x, j + y
    return None


def equal_runs(a: list[bytes], b: list[bytes], chain: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """(place in a, place in b, length) of the stretches in which both word lists agree along a chain of seeds."""
    runs, i, j = [], *chain[0]
    back_a, back_b = a[:i][::-1], b[:j][::-1]
    x = y = 0
    while True:  # back to where the passage begins
        while x < len(back_a) and y < len(back_b) and back_a[x] == back_b[y]:
            x, y = x + 1, y + 1
        if (hop := _hop(back_a, back_b, x, y)) is None:
            break
        x, y = hop
    for here, there in [(i - x, j - y), *chain]:
        end_a, end_b = (runs[-1][0] + runs[-1][2], runs[-1][1] + runs[-1][2]) if runs else (0, 0)
        if here < end_a or there < end_b:
            continue  # within the last run
        while here > end_a and there > end_b and a[here - 1] == b[there - 1]:
            here, there = here - 1, there - 1
        at = (here, there)
        while at is not None:
            i, j = at
            while i < len(a) and j < len(b) and a[i] == b[j]:
                i, j = i + 1, j + 1
            runs.append((*at, i - at[0]))
            at = _hop(a, b, i, j)
    return runs


def align(a: list[bytes], b: list[bytes], chain: list[tuple[int, int]]):
    """(first, last, other_first, other_last, similarity) of each passage along a chain that is long and similar enough.

    Runs join into one passage as long as the share of common shingles allows it.
    """
    passage, common = None, 0
    for i, j, length in [*equal_runs(a, b, chain), (None, None, 0)]:
        shingled = max(0, length - SEED_WORDS + 1)
        if passage:
            if i is not None:
                grown = (passage[0], i + length, passage[2], j + length)
                together = grown[1] - grown[0] + grown[3] - grown[2] - 2 * (SEED_WORDS - 1) - common - shingled
                if common + shingled >= SIMILARITY * together:
                    passage, common = grown, common + shingled
                    continue
            first, last, other_first, other_last = passage
            if min(last - first, other_last - other_first) >= PASSAGE_WORDS:
                yield *passage, common / (last - first + other_last - other_first - 2 * (SEED_WORDS - 1) - common)
        passage, common = (i, i + length, j, j + length) if i is not None else None, shingled


def first_holders(places: DataFrame, key: str, ends: list[str]) -> DataFrame:
    """Each key that several documents hold, with the document of smallest id and where the key first stands in it."""
    return (places.groupBy(key).agg(F.min(F.struct("doc_id", *ends)).alias("other"), F.max("doc_id").alias("most"))
            .where("other.doc_id < most").drop("most"))


def links_to_first(held: DataFrame, ends: list[str]) -> DataFrame:
    """(doc_id, other_id, link) from rows beside their key's first holder, a link for each end."""
    links = F.array(*(F.struct(F.col(end).alias("place"), F.col(f"other.{end}").alias("other_place")) for end in ends))
    return held.where("doc_id != other.doc_id").select("doc_id", F.col("other.doc_id").alias("other_id"), F.explode(links).alias("link"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of at least fifty words that a row of (doc_id, text) shares with a document of smaller id.

    Gives doc_id, first and last (words from 0, last excluded), other_id with its span, and
    ``similarity``, the share of five-word shingles in common (0.8 or more).  Documents
    link to the first that holds a seed or a run of seeds, so a passage in many documents
    is reported for each of them and not for each pair.  A passage that a document holds
    several times is reported at each place, always with its first place in the other one.
    Letters A-Z compare as lower case.  Null and empty texts and rows
    without an id have no passages; rows that share an id count as one document, whose
    passages are those found in any of them.
    """
    found = document_seeds(docs)
    places = written(found.join(first_holders(found, "seed", ["place"]), "seed"), "shared-seeds")
    runs = places.select("doc_id", "place", F.inline("runs")).where("end is not null")
    held = runs.join(written(first_holders(runs, "key", ["place", "end"]), "first-runs"), "key")
    links = (links_to_first(places, ["place"]).union(links_to_first(held, ["place", "end"]))
             .groupBy("doc_id", "other_id").agg(F.collect_set("link").alias("links")).where(F.size("links") > 1))

    def chain(doc_id, other_id, links):
        for found in chains([(x["place"], x["other_place"]) for x in links]):
            if len(found) > 1:
                yield doc_id, other_id, [x for x, _ in found], [y for _, y in found]

    chained = written(map_rows(links, lambda: chain, f"{PAIR}, here array<int>, there array<int>")
                      .withColumn("chain", F.xxhash64("doc_id", "other_id", "here", "there")), "chains")
    asked = (chained.select("chain", F.lit(0).alias("side"), "doc_id", F.col("here").alias("places"))
             .union(chained.select("chain", F.lit(1), "other_id", "there")))

    def prepare():
        last = [None, []]  # the join brings the questions about a text one after the other

        def cut(chain, side, places, data):
            if data != last[0]:
                last[:] = data, data.lower().split()
            start = max(0, places[0] - MARGIN)
            yield chain, side, start, [p - start for p in places], b" ".join(last[1][start:places[-1] + SEED_WORDS + MARGIN])
        return cut

    cuts = map_rows(asked.join(docs.select("doc_id", whole_text().alias("data")), "doc_id").select("chain", "side", "places", "data"),
                    prepare, "chain bigint, side int, start int, places array<int>, words binary")
    sides = cuts.groupBy("chain").agg(*(F.first(F.when(F.col("side") == s, F.struct("start", "places", "words")), True).alias(name)
                                        for s, name in ((0, "ours"), (1, "theirs"))))

    def compare(chain, ours, theirs):
        for first, last, other_first, other_last, similarity in align(ours["words"].split(), theirs["words"].split(), list(zip(ours["places"], theirs["places"]))):
            yield chain, first + ours["start"], last + ours["start"], other_first + theirs["start"], other_last + theirs["start"], similarity

    spans = map_rows(sides.where("ours is not null and theirs is not null"), lambda: compare, f"chain bigint, {SPAN}, similarity double")
    return (spans.join(chained.select("chain", "doc_id", "other_id"), "chain")
            .select("doc_id", "first", "last", "other_id", "other_first", "other_last", "similarity").distinct())


def cut_spans(text: str | None, spans: list | None) -> str | None:
    """A text without the given spans of words; what stands between other words stays as it is."""
    if spans is None or text is None:
        return text
    data, out, end = text.encode(), [], 0
    words = [m.span() for m in re.finditer(rb"[^\x20\x09-\x0D]+", data)]
    for first, last in sorted((s["first"], s["last"]) for s in spans):
        if last <= len(words):
            out.append(data[end:max(end, words[first][0])])
            end = max(end, words[last - 1][1])
    return b"".join([*out, data[end:]]).decode()


def without_passages(docs: DataFrame, passages: DataFrame, least_words: int = 0) -> DataFrame:
    """The rows of ``docs`` with repeated passages cut out of their texts and n_chars brought up to date.

    The first document to hold a passage keeps it.  All other columns stay, and all rows but
    those that a cut leaves with fewer than ``least_words`` words; with 0, a text that is
    nothing but repeats becomes empty.
    """
    spans = passages.groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("_spans"))
    cut_texts = F.pandas_udf(lambda texts, spans: pd.Series(map(cut_spans, texts, spans), index=texts.index, dtype=object), "string")
    cut = docs.join(spans, "doc_id", "left").withColumn("text", cut_texts("text", "_spans"))
    if least_words:
        cut = cut.where(F.col("_spans").isNull() | (F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")) >= least_words))
    return cut.withColumn("n_chars", F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(F.length("text"))).select(docs.columns)


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages of all documents."""
    return repeated_passages(read(spark, data_dir, "documents"))
