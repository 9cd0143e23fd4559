"""Scores texts with an n-gram model by deleted interpolation.

The probability of a word after another mixes three estimates: how often the pair was
seen after its first word, how often the word was seen at all, and an even share.  The
mixture weights depend on how frequent the first word is; expectation-maximisation finds
them on pair counts of a part of the training texts that the estimates leave out.

Counting a corpus pair by pair would shuffle a row for every word.  Here tasks turn texts
into blocks of word numbers and ask for each different word and pair of a block once.
The questions go out packed, by ranges of their hash, so that a frequent pair weighs no
more than one entry for each block; the counts come back in the order of the questions.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salelift.llm.common import read, whole_text, written

#: Words in a block, and words whose questions share one range of hashes.
BLOCK_WORDS, RANGE_WORDS = 1_000_000, 2_000_000
#: Parts a text can be in: counted, left out for the mixture weights, or only scored.
COUNTED, LEFT_OUT, SCORED = 0, 1, 2
#: Steps per doubling at which probabilities are grouped while the weights are fitted, and rounds of fitting.
STEPS, ROUNDS = 4, 60

#: Bytes of a count over the whole corpus, enough for 280,000 billion.
COUNT_BYTES = 6
#: The bit of a key that tells pairs from words.
PAIR_BIT = np.uint64(1 << 39)

BLOCK = "block bigint, part int, doc_ids array<bigint>, lengths array<int>, words binary, hashes binary"
COUNTS = "block bigint, hash_range int, counts binary, counted binary, distinct_words bigint"


def to_planes(values: np.ndarray) -> bytes:
    """Numbers as all their first bytes, all their second bytes and so on, which compresses well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def from_planes(data: bytes, kind: type, width: int | None = None) -> np.ndarray:
    """Numbers from planes of ``width`` bytes each, upper bytes left out being 0."""
    size = np.dtype(kind).itemsize
    width = width or size
    values = np.zeros((len(data) // width, size), dtype=np.uint8)
    values[:, :width] = np.frombuffer(data, dtype=np.uint8).reshape(width, -1).T
    return values.view(kind).ravel()


def text_blocks(texts: DataFrame) -> DataFrame:
    """Blocks of texts of one part, from rows of (doc_id, part, data): numbered words and the hash of each number."""

    def run(batches):
        task, made = TaskContext.get().partitionId(), 0
        open_blocks, held = {}, {}

        def close(part):
            doc_ids, lengths, numbers, index = open_blocks.pop(part)
            hashes = np.array([xxhash.xxh64_intdigest(w) for w in index], dtype=np.uint64)
            return pa.RecordBatch.from_arrays([
                pa.array([(task << 32) + made], pa.int64()), pa.array([part], pa.int32()), pa.array([doc_ids], pa.list_(pa.int64())),
                pa.array([lengths], pa.list_(pa.int32())), pa.array([to_planes(np.concatenate(numbers))], pa.binary()),
                pa.array([hashes.tobytes()], pa.binary())], names=["block", "part", "doc_ids", "lengths", "words", "hashes"])

        for batch in batches:
            for doc_id, part, data in zip(*batch.columns):
                part = part.as_py()
                if part not in open_blocks:
                    index = defaultdict()
                    index.default_factory = index.__len__
                    open_blocks[part], held[part] = ([], [], [], index), 0
                    index[b""]  # the end of a text is number 0
                doc_ids, lengths, numbers, index = open_blocks[part]
                words = data.as_py().lower().split()
                doc_ids.append(doc_id.as_py())
                lengths.append(len(words) + 1)
                numbers.append(np.fromiter(map(index.__getitem__, [*words, b""]), dtype=np.int32, count=len(words) + 1))
                held[part] += len(words) + 1
                if held[part] >= BLOCK_WORDS:
                    yield close(part)
                    made += 1
        for part in list(open_blocks):
            yield close(part)
            made += 1

    return texts.mapInArrow(run, BLOCK)


def block_keys(words: bytes, hashes: bytes) -> tuple[np.ndarray, np.ndarray]:
    """For each word of a block the key of the word and of its pair with the word before."""
    hashed, numbers = np.frombuffer(hashes, dtype=np.uint64), from_planes(words, np.int32)
    word = hashed[numbers]
    before = np.concatenate([hashed[:1], word[:-1]])  # each text follows an end, which is number 0
    pair = (before * np.uint64(0x9E3779B97F4A7C15) + word) * np.uint64(0xBF58476D1CE4E5B9)
    pair ^= pair >> np.uint64(32)
    return word & ~PAIR_BIT, pair | PAIR_BIT


def shortened(keys: np.ndarray, ranges: int) -> bytes:
    """The 48 bits of ascending keys that follow those told by their range."""
    bits = ranges.bit_length() - 1
    return to_planes(((keys << np.uint64(bits)) >> np.uint64(16)))[:6 * len(keys)]


def ask(blocks: DataFrame, ranges: int) -> DataFrame:
    """One row for each block and range of hashes: the block's different keys there and how often it holds them."""

    def run(frames):
        for frame in frames:
            for block, part, words, hashes in frame.itertuples(index=False):
                keys, counts = np.unique(np.concatenate(block_keys(words, hashes)), return_counts=True)
                ends = np.searchsorted(keys >> np.uint64(40), np.arange(ranges + 1) * ((1 << 24) // ranges))
                yield pd.DataFrame([(r, block, part, shortened(keys[a:b], ranges), to_planes(counts[a:b].astype(np.uint32)))
                                    for r, (a, b) in enumerate(zip(ends, ends[1:])) if b > a],
                                   columns=["hash_range", "block", "part", "keys", "counts"])

    return blocks.select("block", "part", "words", "hashes").mapInPandas(
        run, "hash_range int, block bigint, part int, keys binary, counts binary")


def answer(questions: pd.DataFrame, ranges: int) -> pd.DataFrame:
    """Counts over all blocks for the questions of one range, in the order of each block's keys.

    ``counts`` covers all training texts; ``counted``, without the texts left out, is given to those texts' blocks.
    """
    keys, place = np.unique(np.concatenate([from_planes(k, np.uint64, 6) for k in questions["keys"]]), return_inverse=True)
    sizes = [len(k) // 6 for k in questions["keys"]]
    parts = np.repeat(questions["part"].to_numpy(), sizes)
    times = np.concatenate([from_planes(c, np.uint32) for c in questions["counts"]])
    counted, left_out = (np.bincount(place, np.where(parts == part, times, 0), len(keys)).astype(np.uint64) for part in (COUNTED, LEFT_OUT))
    total, pair_bit = counted + left_out, PAIR_BIT << np.uint64(ranges.bit_length() - 1) >> np.uint64(16)
    seen = int(((total > 0) & (keys & pair_bit == 0)).sum())
    places = np.split(place, np.cumsum(sizes)[:-1])
    return pd.DataFrame({
        "block": questions["block"], "hash_range": questions["hash_range"], "counts": [to_planes(total[p])[:COUNT_BYTES * len(p)] for p in places],
        "counted": [to_planes(counted[p])[:COUNT_BYTES * len(p)] if part == LEFT_OUT else None for p, part in zip(places, questions["part"])],
        "distinct_words": [seen] + [0] * (len(questions) - 1)})


def frequency_class(count: np.ndarray) -> np.ndarray:
    """Class of a context by how often it was seen: 0, 1, 2 to 3, 4 to 7 and so on."""
    return np.frexp(count.astype(np.float64))[1]


def block_counts(block: pd.DataFrame, answers: pd.DataFrame, column: str) -> tuple[np.ndarray, ...]:
    """Training counts of each word of a block, of the word before it, and of the two as a pair."""
    words, hashes = block["words"].iloc[0], block["hashes"].iloc[0]
    total = np.concatenate([from_planes(c, np.uint64, COUNT_BYTES) for c in answers.sort_values("hash_range")[column]])
    word, pair = np.split(total[np.unique(np.concatenate(block_keys(words, hashes)), return_inverse=True)[1]], 2)
    end = word[from_planes(words, np.int32) == 0][:1]
    return word, np.concatenate([end, word[:-1]]), pair


def estimates(word: np.ndarray, before: np.ndarray, pair: np.ndarray, total: int, distinct: int) -> np.ndarray:
    """The three estimates of each word's probability: after the word before, on its own, and an even share."""
    return np.stack([pair / np.maximum(before, 1), word / max(total, 1), np.full(len(word), 1 / (distinct + 1))])


def fit_weights(classes: np.ndarray, shares: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Mixture weights for each frequency class by expectation-maximisation; a class without data weighs all estimates alike."""
    weights = np.full((65, 3), 1 / 3)
    for _ in range(ROUNDS):
        blame = weights[classes] * shares
        blame *= (times / blame.sum(axis=1))[:, None]
        gathered = np.stack([np.bincount(classes, b, 65) for b in blame.T], axis=1) + 0.01
        weights = gathered / gathered.sum(axis=1, keepdims=True)
    return weights


def score_texts(docs: DataFrame, part: Column) -> DataFrame:
    """Score every row's whole text under a model of the rows whose ``part`` is COUNTED or LEFT_OUT.

    Gives doc_id, n_tokens (words and one end), n_known, train_tokens, base_score (single
    words with half a count added) and score, both log10 of the text's probability.  A
    null text counts as empty.  Rows with equal or no ids are scored one by one.
    """
    blocks = written(text_blocks(docs.select("doc_id", part.cast("int").alias("part"), whole_text().alias("data"))), "text-blocks")
    size = {r["part"]: r["n"] for r in blocks.groupBy("part").agg(
        F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda n, x: n + x)).alias("n")).collect()}
    ranges = 1 << min(24, max(3, (sum(size.values()) // RANGE_WORDS).bit_length()))
    answers = written(ask(blocks, ranges).groupBy("hash_range").applyInPandas(lambda asked: answer(asked, ranges), COUNTS), "pair-counts")
    distinct = answers.agg(F.sum("distinct_words")).first()[0] or 0
    counted, total = size.get(COUNTED, 0), size.get(COUNTED, 0) + size.get(LEFT_OUT, 0)

    def group(block: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        word, before, pair = block_counts(block, counts, "counted")
        shares = estimates(word, before, pair, counted, distinct)
        with np.errstate(divide="ignore"):
            steps = np.maximum(np.round(STEPS * np.log2(shares[:2])), -999)
        cells, times = np.unique(np.stack([frequency_class(before), *steps]).astype(np.int32), axis=1, return_counts=True)
        return pd.DataFrame({"class": cells[0], "after": cells[1], "alone": cells[2], "times": times})

    of_part = blocks.where(F.col("part") == LEFT_OUT)
    cells = (of_part.groupBy("block").cogroup(answers.where(F.col("counted").isNotNull()).groupBy("block"))
             .applyInPandas(group, "class int, after int, alone int, times bigint")
             .groupBy("class", "after", "alone").agg(F.sum("times").alias("times")).toPandas())  # bounded by the steps of a probability
    shares = np.stack([np.where(cells[c] > -999, 2.0 ** (cells[c] / STEPS), 0) for c in ("after", "alone")] + [np.full(len(cells), 1 / (distinct + 1))], axis=1)
    weights = fit_weights(cells["class"].to_numpy(dtype=int), shares, cells["times"].to_numpy(dtype=float))

    def score(block: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        if block.empty:
            return pd.DataFrame({"doc_id": []})
        word, before, pair = block_counts(block, counts, "counts")
        mixed = (weights[frequency_class(before)].T * estimates(word, before, pair, total, distinct)).sum(axis=0)
        lengths = np.array(block["lengths"].iloc[0])
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        add = lambda values: np.add.reduceat(values, starts)
        return pd.DataFrame({
            "doc_id": pd.array(list(block["doc_ids"].iloc[0]), dtype="Int64"), "n_tokens": lengths, "n_known": add((word > 0).astype(np.int64)),
            "train_tokens": total, "base_score": add(np.log10((word + 0.5) / (total + 0.5 * (distinct + 1)))), "score": add(np.log10(mixed))})

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        score, "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document, learned from four fifths of them; the others are held out."""
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5, F.lit(0))
    part = F.when(fold == 1, SCORED).when(fold == 2, LEFT_OUT).otherwise(COUNTED)
    return score_texts(read(spark, data_dir, "documents"), part).select(
        "doc_id", (fold == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
