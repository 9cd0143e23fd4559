"""Mixes documents so that their domains reach target weights, counted in words.

A document can belong to several domains, such as a page in two languages.  A classifier
learned from labelled documents gives each text its share in every domain.  Then a rate is
found for each document, by how often to use it, so that the domains' expected words
match the targets: a least-squares problem with as many unknowns as documents, solved by
projected gradients.  Each round sums a few numbers over all documents; the rates follow
from those sums, so no table of rates is kept or moved.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salelift.llm.common import ROWS_PER_SLICE, read, written

#: Target weights of the languages.
TARGETS = {"en": 0.55, "fr": 0.17, "de": 0.17, "es": 0.11}
#: Labelled texts to learn from, at most, and the hashed word features of the classifier.
TRAINING_TEXTS, FEATURES = 8_000, 1_024
#: Rounds of fitting rates at most; they end when no domain's share misses its target, or still moves, by more than this.
ROUNDS, CLOSE_ENOUGH = 20, 1e-4


def word_features(words: pa.Array) -> np.ndarray:
    """A number below FEATURES for each word, hashed from all its bytes, eight at a time; -1 for empty words."""
    starts = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
    letters = np.zeros(starts[-1] + 8, np.uint8)
    letters[:starts[-1]] = np.frombuffer(words.buffers()[2] or b"", np.uint8)[:starts[-1]]
    eight_from = np.ndarray(len(letters) - 7, "<u8", letters, strides=(1,))
    masks = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
    mixed, open_words, at, left = np.zeros(len(words), np.uint64), np.arange(len(words)), starts[:-1], np.diff(starts)
    empty = left == 0
    while len(open_words):
        step = mixed[open_words] ^ (eight_from[at] & masks[np.minimum(left, 8)])
        mixed[open_words] = (step ^ (step >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
        longer = left > 8
        open_words, at, left = open_words[longer], at[longer] + 8, left[longer] - 8
    return np.where(empty, -1, (mixed >> np.uint64(40)).astype(np.int64) % FEATURES)


def describe(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word count of each text and the square roots of its hashed word frequencies."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(words))
    feature = word_features(words.flatten())
    held = feature >= 0  # space at the ends of a text leaves empty words
    counts = np.bincount(text[held] * FEATURES + feature[held], minlength=len(texts) * FEATURES).reshape(-1, FEATURES)
    totals = counts.sum(axis=1)
    return totals, np.sqrt(counts / np.maximum(1, totals)[:, None])


def fit_classifier(features: np.ndarray, domains: np.ndarray, n_domains: int, rounds: int = 40) -> np.ndarray:
    """Weights (features and intercept by domain) of a softmax regression.

    Each accelerated step is scaled by the inverse of a fixed bound on the curvature, so it never overshoots.
    """
    rows = np.column_stack([features, np.ones(len(features))])
    wanted = np.eye(n_domains)[domains]
    scale = np.linalg.inv(0.5 * rows.T @ rows / len(rows) + 1e-4 * np.eye(rows.shape[1]))
    weights = ahead = np.zeros((rows.shape[1], n_domains))
    for i in range(rounds):
        step = ahead - scale @ (rows.T @ (softmax(rows @ ahead) - wanted) / len(rows) + 1e-4 * ahead)
        weights, ahead = step, step + i / (i + 3) * (step - weights)
    return weights


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def membership(labelled: DataFrame, domains: list[str]) -> Column:
    """A column with a text's number of ``words`` and its ``shares`` in the domains, learned from rows of (text, domain).

    Without labelled rows all domains have the same share.
    """
    number = {d: i for i, d in enumerate(domains)}
    rows = [(describe(pa.array([r["text"]], pa.string()))[1][0], number[r["domain"]])
            for r in labelled.limit(2 * TRAINING_TEXTS).toLocalIterator()]
    weights = fit_classifier(np.array([x for x, _ in rows]), np.array([d for _, d in rows]), len(domains)) if rows else np.zeros((FEATURES + 1, len(domains)))

    @F.pandas_udf("words bigint, shares array<double>")
    def shares(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            for start in range(0, max(1, len(batch)), ROWS_PER_SLICE):
                words, features = describe(pa.array(batch.iloc[start:start + ROWS_PER_SLICE], pa.string()))
                yield pd.DataFrame({"words": words, "shares": softmax(features @ weights[:-1] + weights[-1]).tolist()})

    return shares("text")


def rates(member: Column, steps: list[np.ndarray], least: float) -> Column:
    """The rate of a document: 1, moved by every step in proportion to its shares, and never under ``least``."""
    moves = F.array(*(F.array(*(F.lit(float(s)) for s in step)) for step in steps)).cast("array<array<double>>")
    shares = range(len(steps[0]) if steps else 0)
    return F.aggregate(moves, F.lit(1.0), lambda rate, step: F.greatest(
        F.lit(float(least)), rate - sum((F.get(step, i) * F.get(member["shares"], i) for i in shares), F.lit(0.0))))


def fit_steps(members: DataFrame, targets: np.ndarray, least: float = 0.0) -> list[np.ndarray]:
    """Gradient steps that bring the domains' expected words to their targets; from rows of ``member``.

    The total is the smallest for which no domain loses words.  A domain's miss is weighed
    by how far documents share it with others, so that a full step is never too long.
    """
    n, member = len(targets), F.col("member")
    share = [F.get(member["shares"], i) for i in range(n)]
    sums = members.agg(*(F.sum(member["words"] * share[i] * share[j]) for i in range(n) for j in range(n)),
                       *(F.sum(member["words"] * share[i]) for i in range(n))).first()
    if not sum(sums[n * n:] if sums[0] is not None else [0]):
        return []
    together, held = np.array(sums[:n * n]).reshape(n, n), np.array(sums[n * n:])
    wanted = targets * (held / targets).max()
    spread, steps, before = np.linalg.pinv(together), [], np.zeros(n)
    while len(steps) < ROUNDS and min(np.abs(held - x).max() for x in (wanted, before)) > CLOSE_ENOUGH * wanted.sum():
        steps.append(spread @ (held - wanted))
        before, held = held, np.array(members.agg(*(F.sum(member["words"] * share[i] * rates(member, steps, least)) for i in range(n))).first())
    return steps


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float] | None = None, least: float = 1.0) -> DataFrame:
    """Add ``member`` (words and domain shares), ``rate`` and ``copies`` to every row of ``docs`` (doc_id, text).

    ``labelled`` holds (text, domain); domains without a target are left out.  ``copies``
    is the rate rounded up or down at random by a hash of the row, so that its mean is the
    rate.  With ``least`` 1 every document is used at least once; without labelled rows just once.  Null and empty texts
    have no words and the rate of their shares.
    """
    targets = targets or TARGETS
    domains = sorted(targets)
    member = membership(labelled.where(F.col("domain").isin(domains)), domains)
    weights = np.array([targets[d] for d in domains]) / sum(targets.values())
    members = written(docs.select(member.alias("member")), "domain-shares")
    steps = [] if labelled.isEmpty() else fit_steps(members, weights, least)
    chance = F.pmod(F.xxhash64(F.lit("copies"), "doc_id", "text"), F.lit(1_000_000)) / 1_000_000
    return (docs.withColumn("member", member).withColumn("rate", rates(F.col("member"), steps, least))
            .withColumn("copies", (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")).cast("int")))


def vouched_languages(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, domain): texts that the labels call good, with their language tag, a bounded sample of them."""
    good = labels.where("quality = 1").select("doc_id").distinct()
    share = int(1_000_000 * TRAINING_TEXTS / max(good.count(), TRAINING_TEXTS))
    good = good.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000)) < share).limit(2 * TRAINING_TEXTS)
    return docs.join(F.broadcast(good), "doc_id").select("text", F.col("lang").alias("domain"))  # at most twice TRAINING_TEXTS rows


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, language shares, rate and copies of every document for the target weights."""
    docs = read(spark, data_dir, "documents")
    mixed = mix(docs.select("doc_id", "text"), vouched_languages(docs, read(spark, data_dir, "labels")))
    return mixed.select("doc_id", F.col("member.words").alias("n_words"),
                        F.map_from_arrays(F.array(*map(F.lit, sorted(TARGETS))), "member.shares").alias("shares"), "rate", "copies")
