"""Toxicity scores from a string-kernel support vector machine with Nyström landmarks.

Insults are disguised by putting characters between or into their letters, so words are
compared by the gap-weighted subsequences of letters they share.  Landmarks are word
beginnings that set toxic sentences apart in the labelled texts.  A text is described by
the largest similarity of any of its words to each landmark, turned into coordinates by
the Nyström method; a linear support vector machine on them gives the score.  A long word,
such as a run of words without spaces, is compared stretch by stretch up to its end.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salelift.llm.common import map_rows, map_slices, read

#: Labelled texts to learn from, at most.
TRAINING_TEXTS = 10_000
#: Landmarks, the lengths of the word beginnings they are chosen from, and the fewest toxic texts that must hold one.
LANDMARKS, BEGINNINGS, LEAST_TEXTS = 48, (4, 5, 6), 3
#: Letters in a common subsequence, the weight of each letter or gap it stretches over, and the power that sharpens the kernel.
ORDER, DECAY, POWER = 3, 0.7, 3
#: Letters of a stretch of a word, and the share of a landmark's letters that a stretch must hold at all.
STRETCH, LETTERS_HELD = 16, 0.85
#: Words whose similarities a task remembers before it starts afresh.
REMEMBERED_WORDS = 200_000
#: Words, and stretches of them, that are looked through at once.
WORDS_AT_ONCE = 4_096
#: Pairs of words compared at once, few enough for the processor's cache.
PAIRS = 1_024

NO_LETTERS = bytes(b for b in range(33, 128) if not chr(b).isalpha())
SPACED_OUT = re.compile(r"(?<!\S)\S(?: \S){2,}(?!\S)")


def words_of(text: str) -> set[str]:
    """Distinct words in lower case, without signs and digits; letters set apart by single spaces form a word too."""
    text = text.lower().encode().translate(None, NO_LETTERS).decode()
    return set(text.split()).union(run.replace(" ", "") for run in SPACED_OUT.findall(text))


def codes(words: list[str], width: int) -> np.ndarray:
    """Code points of words shorter than ``width`` behind a mark for the start, padded with 0."""
    return np.array(["^" + w for w in words], dtype=f"U{width}").view(np.uint32).reshape(-1, width)


def stretches(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every stretch of STRETCH letters of the words, coded like words, and the number of the word that holds it.

    The mark for the start counts as a letter; a shorter word is one stretch.
    """
    letters = np.frombuffer("".join(("^" + w).ljust(STRETCH, "\0") for w in words).encode("utf-32-le"), dtype=np.uint32)
    every = np.lib.stride_tricks.sliding_window_view(letters, STRETCH)
    number = np.repeat(np.arange(len(words)), [max(len(w) + 1, STRETCH) for w in words])
    inside = np.flatnonzero(number[:len(every)] == number[STRETCH - 1:])
    for start in range(0, len(inside), WORDS_AT_ONCE):
        part = inside[start:start + WORDS_AT_ONCE]
        yield every[part], number[part]


def subsequence_kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Gap-weighted count of common subsequences of ORDER letters in each pair of coded words."""
    if len(a) > PAIRS:
        return np.concatenate([subsequence_kernel(a[i:i + PAIRS], b[i:i + PAIRS]) for i in range(0, len(a), PAIRS)])
    same = DECAY ** 2 * ((a.T[:, None] == b.T[None]) & (a.T[:, None] > 0))
    ending = same  # weight of subsequences so far that end at letter i of one word and letter j of the other
    for _ in range(ORDER - 1):
        reach = np.zeros_like(ending)  # the same, of all that end before i and j, with the gap up to there
        for i in range(1, len(ending)):
            row = np.zeros(len(a))
            for j in range(1, ending.shape[1]):
                row = DECAY * row + ending[i - 1, j - 1]
                reach[i, j] = DECAY * reach[i - 1, j] + row
        ending = same * reach
    return ending.sum(axis=(0, 1))


def letter_sets(coded: np.ndarray) -> np.ndarray:
    """The letters of coded words as bits."""
    bits = np.where(coded > 0, np.left_shift(np.uint64(1), (coded % 64).astype(np.uint64)), np.uint64(0))
    return np.bitwise_or.reduce(bits, axis=1)


#: The mark for the start of a word as a bit.
START = letter_sets(codes([""], 1))[0]


def letters_in_order(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many letters of each coded word b, from its first on, stand in stretch a in that order; the mark stands before any stretch."""
    found, last = np.ones(len(a), dtype=np.int64), b.shape[1] - 1
    rows = np.arange(len(a))
    for letter in a.T:
        wanted = b[rows, np.minimum(found, last)]
        found += (letter == wanted) & (wanted > 0) & (found <= last)
    return found


class Landmarks:
    """Similarity of words and texts to the landmarks."""

    def __init__(self, stems: list[str]):
        self.coded = codes(stems, max(map(len, stems), default=0) + 1)
        self.letters = letter_sets(self.coded)
        self.own = subsequence_kernel(self.coded, self.coded) if stems else np.zeros(0)
        self.least = np.ceil(LETTERS_HELD * np.bitwise_count(self.letters))
        self.in_order = np.ceil(LETTERS_HELD * (self.coded > 0).sum(axis=1))
        self.known: dict[str, tuple] = {}

    def coordinates(self) -> np.ndarray:
        """The Nyström map: the inverse square root of the landmarks' similarities to each other."""
        n = len(self.coded)
        left, right = np.repeat(np.arange(n), n), np.tile(np.arange(n), n)
        kernel = (subsequence_kernel(self.coded[left], self.coded[right]) / np.sqrt(self.own[left] * self.own[right])).reshape(n, n) ** POWER
        values, vectors = np.linalg.eigh(kernel)
        return vectors @ np.diag(1 / np.sqrt(np.maximum(values, 1e-3))) @ vectors.T

    def _learn(self, words: list[str]) -> None:
        for start in range(0, len(words), WORDS_AT_ONCE):
            part = words[start:start + WORDS_AT_ONCE]
            largest = np.zeros((len(part), len(self.coded)))
            for coded, number in stretches(part):
                held = np.bitwise_count((letter_sets(coded) | START)[:, None] & self.letters[None])
                stretch, mark = np.nonzero(held >= self.least)
                inside = letters_in_order(coded[stretch], self.coded[mark]) >= self.in_order[mark]
                stretch, mark = stretch[inside], mark[inside]
                near = np.minimum(1, subsequence_kernel(coded[stretch], self.coded[mark]) / self.own[mark]) ** POWER
                np.maximum.at(largest, (number[stretch], mark), near)
            self.known.update(dict.fromkeys(part, ()))
            for w, m in np.argwhere(largest).tolist():
                self.known[part[w]] += ((m, float(largest[w, m])),)

    def describe(self, texts: list[str]) -> np.ndarray:
        """For each text the largest similarity of any of its words to each landmark."""
        held = [words_of(text) for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        self._learn(list(set().union(*held).difference(self.known)))
        largest = np.zeros((len(texts), len(self.coded)))
        for near, words in zip(largest, held):
            for mark, value in chain.from_iterable(map(self.known.__getitem__, words)):
                near[mark] = max(near[mark], value)
        return largest


def choose_landmarks(labelled: DataFrame) -> list[str]:
    """Word beginnings that most set toxic texts apart, none the beginning of another; from rows of (text, toxic)."""

    def beginnings(text, toxic):
        return [(stem, toxic) for stem in {w[:n] for w in words_of(text) for n in BEGINNINGS}]

    held = map_rows(labelled.select("text", "toxic"), lambda: beginnings, "stem string, toxic int").groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    ranked = (held.where(F.col("toxic") >= F.greatest(F.lit(LEAST_TEXTS), 9 * F.col("clean")))
              .orderBy(F.desc(F.col("toxic") - 9 * F.col("clean")), F.desc(F.length("stem")), "stem").limit(40 * LANDMARKS).collect())
    chosen: list[str] = []
    for stem in (r["stem"] for r in ranked):
        if len(chosen) < LANDMARKS and not any(stem.startswith(c) or c.startswith(stem) for c in chosen):
            chosen.append(stem)
    return chosen


def fit_margin(features: np.ndarray, toxic: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Weights and intercept of a linear support vector machine with squared hinge loss."""
    rows, signs = np.column_stack([features, np.ones(len(features))]), np.where(toxic == 1, 1.0, -1.0)
    penalty = np.full(rows.shape[1], 0.1)
    found = np.zeros(rows.shape[1])
    for _ in range(rounds):  # Newton steps on the rows inside the margin
        inside = signs * (rows @ found) < 1
        near = rows[inside]
        step = np.linalg.solve(near.T @ near + np.diag(penalty), near.T @ signs[inside])
        if np.allclose(step, found, atol=1e-9):
            break
        found = 0.5 * (found + step)
    return found


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column) -> DataFrame:
    """doc_id and ``score`` (0 to 1, higher: likelier toxic) of every row's whole text.

    Learns from a bounded sample of the labelled rows (labels: doc_id, toxic) for which
    ``learn_from`` holds.  A null text is scored as an empty one.  Without labels of both
    kinds every score is the share of toxic labels, or 0 without labels.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = labels.where(F.col("toxic").isin(0, 1) & learn_from).select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    share = int(1_000_000 * TRAINING_TEXTS / max(known.count(), TRAINING_TEXTS))
    known = known.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000)) < share).limit(2 * TRAINING_TEXTS)
    labelled = texts.join(F.broadcast(known), "doc_id").select("text", "toxic")  # at most twice TRAINING_TEXTS rows
    stems = choose_landmarks(labelled)

    def describe():
        marks = Landmarks(stems)
        return lambda texts, toxic: zip(marks.describe(texts).tolist(), toxic)

    rows = map_slices(labelled, describe, "near array<double>, toxic int").toPandas()
    toxic = rows["toxic"].to_numpy()
    if not stems or len(set(toxic)) < 2:
        return texts.select("doc_id", F.lit(float(toxic.mean()) if len(toxic) else 0.0).alias("score"))
    nystroem = Landmarks(stems).coordinates()
    *weights, intercept = fit_margin(np.array(rows["near"].tolist()) @ nystroem, toxic)
    weights = nystroem @ np.array(weights)

    def score():
        marks = Landmarks(stems)
        return lambda doc_ids, texts: zip(doc_ids, (1 / (1 + np.exp(-4 * (marks.describe(texts) @ weights + intercept)))).tolist())

    return map_slices(texts, score, "doc_id bigint, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; the others are held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    scores = score_toxicity(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
