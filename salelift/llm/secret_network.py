"""Finds credentials in texts by rules and by a character-level convolutional network.

Rules find credentials that are named or have a known form.  Every other run of letters,
digits and key signs that holds a digit is a candidate, which a small network judges by its
own characters and those around it.  The network learns from labelled candidates; those
that a rule found stand for secrets, the rest for other text.  The secrets are also
shown amid other surroundings and with their letters and digits drawn anew, so that the
network learns to tell any key without its name; words of the texts joined with numbers show
it what names of files and versions look like.
On candidates held out from training its outputs are calibrated to probabilities, and the
thresholds are set so that it finds nearly all known secrets.

Every distinct labelled candidate takes part.  Tasks train on one part of them each, all from
the same weights, and the means of their weights are where the next round starts.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from copy import deepcopy
from itertools import accumulate, chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salelift.llm.common import map_rows, map_slices, read, written

#: Rules by kind: a pattern and the fewest characters of its last group. Only ASCII letters have two cases.
RULES = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 6),
    "access": (re.compile(r"(AKIA[A-Z0-9]{16,})"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}
#: The kind of spans that only the network finds.
LEARNED = "learned"
KINDS = [*RULES, LEARNED]
#: Signs of a candidate, and its fewest characters.
KEY_SIGNS, LEAST_CHARS = "A-Za-z+/_.-", 12

#: Characters of a window before, inside and after a candidate; a longer candidate is read in several windows.
BEFORE, INSIDE, AFTER = 24, 40, 8
WIDTH = BEFORE + INSIDE + AFTER
#: Labelled windows of either kind that a task trains on, about, and the fewest; where a kind is rare, parts share its windows.
PART_WINDOWS, LEAST_WINDOWS = 4_000, 64
#: Rounds of training, and each task's steps in one and windows in a step: enough to see every window of a part.
ROUNDS, STEPS, BATCH = 4, 100, 128
#: Units of the weights and of the outputs that are added up as whole numbers, so that sums do not depend on their order.
WEIGHT_UNIT, OUTPUT_UNIT = 2.0 ** -40, 2.0 ** -10
#: Every fourth labelled window is held out to calibrate the network and to set thresholds that find this share of its secrets.
HELD_OUT, LEAST_RECALL = 4, 0.98
#: Values in a character's embedding, characters that a filter reads, filters, and units between them and the output.
EMBEDDING, REACH, FILTERS, HIDDEN = 8, 5, 24, 16

FOUND = "doc_id bigint, ruled array<struct<start:int,end:int,kind:string>>, others array<struct<start:int,end:int,windows:array<string>>>, known array<string>"
SPANS = "doc_id bigint, spans array<struct<start:int,end:int,kind:string,probability:double>>"

ALPHANUMERIC = np.array([code for code in range(128) if chr(code).isalnum()], dtype=np.uint32)
FROM_DIGIT = re.compile(f"[0-9][0-9{KEY_SIGNS}]*")
LETTERS_AND_SIGNS = "".join(c for c in map(chr, range(128)) if re.match(f"[{KEY_SIGNS}]", c))


def ruled_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of what the rules find, leftmost and without overlaps for each kind."""
    found = [(*m.span(), kind) for kind, (pattern, least) in RULES.items() for m in pattern.finditer(text) if len(m[m.lastindex]) >= least]
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def candidates(text: str) -> list[tuple[int, int]]:
    """Longest runs of letters, digits and key signs that hold a digit."""
    found, last = [], 0
    for match in FROM_DIGIT.finditer(text):
        start = last + len(text[last:match.start()].rstrip(LETTERS_AND_SIGNS))
        last = match.end()
        if last - start >= LEAST_CHARS:
            found.append((start, last))
    return found


def windows(text: str, start: int, end: int) -> list[str]:
    """A candidate's characters amid their surroundings, in windows of one width."""
    cuts = [(at, min(end, at + INSIDE)) for at in range(start, end, INSIDE)]
    return [text[max(0, at - BEFORE):at].rjust(BEFORE, "\0") + text[at:stop].ljust(INSIDE, "\0") + text[stop:stop + AFTER].ljust(AFTER, "\0")
            for at, stop in cuts]


def find_candidates(docs: DataFrame) -> DataFrame:
    """What the rules find in every whole text, the windows of candidates among it (``known``), and all other candidates."""

    def look(doc_id, text):
        text = text or ""
        ruled = ruled_spans(text)
        starts, reach = [span[0] for span in ruled], [0, *accumulate((span[1] for span in ruled), max)]
        known, others = [], []
        for start, end in candidates(text):
            if reach[bisect_left(starts, end)] > start:
                known += windows(text, start, end)
            else:
                others.append((start, end, windows(text, start, end)))
        yield doc_id, ruled, others, known

    return map_rows(docs.select("doc_id", "text"), lambda: look, FOUND)


def codes(texts: list[str]) -> np.ndarray:
    """Windows as ASCII codes; 0 is beyond the text's ends, 1 any other character."""
    coded = np.array(texts, dtype=f"U{WIDTH}").view(np.uint32).reshape(len(texts), WIDTH)
    return np.where(coded < 128, coded, 1)


class Network:
    """One layer of character filters, pooled before and inside the candidate, and a small classifier on top."""

    def __init__(self, seed: int = 0):
        self.random = np.random.default_rng(seed)
        shapes = [(128, EMBEDDING), (REACH * EMBEDDING, FILTERS), (FILTERS,), (3 * FILTERS, HIDDEN), (HIDDEN,), (HIDDEN,), (1,)]
        self.weights = [self.random.normal(0, (2 / shape[0]) ** 0.5 if len(shape) > 1 else 0.1, shape) for shape in shapes]
        self.weights[0] *= 128 ** 0.5 / 2
        self.weights = [w.astype(np.float32) for w in self.weights]
        self.means, self.squares = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        self.scale, self.shift = 1.0, 0.0
        self.thresholds = (1.0, 1.0)

    def forward(self, coded: np.ndarray) -> tuple:
        """The output before calibration, and the layers' values."""
        embedding, filters, bias, mix, mix_bias, top, top_bias = self.weights
        reads = np.lib.stride_tricks.sliding_window_view(embedding[coded], REACH, axis=1).transpose(0, 1, 3, 2).reshape(len(coded), -1, REACH * EMBEDDING)
        active = np.maximum(reads @ filters + bias, 0)
        inside = active[:, BEFORE:BEFORE + INSIDE]
        pooled = np.concatenate([active[:, :BEFORE].max(axis=1), inside.max(axis=1), inside.mean(axis=1)], axis=1)
        hidden = np.maximum(pooled @ mix + mix_bias, 0)
        return hidden @ top + top_bias[0], hidden, pooled, active, reads

    def gradients(self, coded: np.ndarray, secret: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean log loss, layer by layer from the output back to the characters."""
        embedding, filters, bias, mix, mix_bias, top, top_bias = self.weights
        output, hidden, pooled, active, reads = self.forward(coded)
        error = ((1 / (1 + np.exp(-output)) - secret) / len(secret)).astype(np.float32)
        to_hidden = np.outer(error, top) * (hidden > 0)
        to_before, to_most, to_mean = np.split(to_hidden @ mix.T, 3, axis=1)
        to_active = np.zeros_like(active)
        to_active[:, BEFORE:BEFORE + INSIDE] = to_mean[:, None] / INSIDE
        rows, columns = np.ogrid[:len(coded), :FILTERS]
        to_active[rows, active[:, :BEFORE].argmax(axis=1), columns] += to_before
        to_active[rows, BEFORE + active[:, BEFORE:BEFORE + INSIDE].argmax(axis=1), columns] += to_most
        to_active *= active > 0
        to_reads = (to_active @ filters.T).reshape(*active.shape[:2], REACH, EMBEDDING)
        to_characters = np.zeros((*coded.shape, EMBEDDING), dtype=np.float32)
        for at in range(REACH):
            to_characters[:, at:at + active.shape[1]] += to_reads[:, :, at]
        to_embedding = np.zeros_like(embedding)
        np.add.at(to_embedding, coded, to_characters)
        return [to_embedding, np.tensordot(reads, to_active, ((0, 1), (0, 1))), to_active.sum(axis=(0, 1)), pooled.T @ to_hidden,
                to_hidden.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]

    def state(self) -> np.ndarray:
        """All weights and the moments of their gradients in one row."""
        return np.concatenate([values.ravel() for values in chain(self.weights, self.means, self.squares)])

    def restore(self, state: np.ndarray) -> None:
        for layers in (self.weights, self.means, self.squares):
            for i, layer in enumerate(layers):
                values, state = np.split(state, [layer.size])
                layers[i] = values.reshape(layer.shape).astype(np.float32)

    def fit(self, coded: np.ndarray, secret: np.ndarray, first: int = 0, steps: int = ROUNDS * STEPS, rate: float = 0.004) -> None:
        """Steps by the Adam rule, the ``first`` of all being 0, over batches that hold as many secrets as other windows.

        The windows of a kind take turns in their order.
        """
        groups = [np.flatnonzero(secret == kind) for kind in (0, 1)]
        for step in range(first, first + steps):
            turns = np.arange(step * BATCH // 2, (step + 1) * BATCH // 2)
            chosen = np.concatenate([group[turns % len(group)] for group in groups])
            for i, slope in enumerate(self.gradients(coded[chosen], secret[chosen])):
                self.means[i] = 0.9 * self.means[i] + 0.1 * slope
                self.squares[i] = 0.99 * self.squares[i] + 0.01 * slope ** 2
                self.weights[i] -= rate * (self.means[i] / (1 - 0.9 ** (step + 1))) / (np.sqrt(self.squares[i] / (1 - 0.99 ** (step + 1))) + 1e-8)

    def calibrate(self, output: np.ndarray, secret: np.ndarray, named: np.ndarray, weight: np.ndarray) -> None:
        """Fit output scale and shift to the outputs for held-out windows, and set the thresholds for nameless and named candidates.

        Each row stands for ``weight`` windows.  A threshold is one half, or lower where that
        is needed to find LEAST_RECALL of the known secrets.
        """
        rows = np.column_stack([output, np.ones(len(output))])
        found, prior = np.array([1.0, 0.0]), np.diag([0.01, 0.01])
        for _ in range(50):  # Newton steps of a logistic regression, held near the uncalibrated output
            chance = 1 / (1 + np.exp(-rows @ found))
            slope = rows.T @ (weight * (chance - secret)) + prior @ (found - [1, 0])
            step = np.linalg.solve((rows * (weight * chance * (1 - chance))[:, None]).T @ rows + prior, slope)
            found = found - step / max(1, np.abs(step).max())
        self.scale, self.shift = found
        thresholds = []
        for kind in (False, True):
            known = np.flatnonzero((secret == 1) & (named == kind))
            chance = self.calibrated(output[known])
            order = np.argsort(chance)
            missed = np.cumsum(weight[known][order])
            thresholds.append(min(0.5, chance[order][np.argmax(missed > (1 - LEAST_RECALL) * missed[-1])]) if len(known) else 0.5)
        self.thresholds = tuple(thresholds)

    def calibrated(self, output: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.scale * output - self.shift))

    def outputs(self, coded: np.ndarray) -> np.ndarray:
        """The outputs before calibration, found for a few windows at a time."""
        return np.concatenate([self.forward(coded[i:i + 512])[0] for i in range(0, max(len(coded), 1), 512)])

    def probabilities(self, coded: np.ndarray) -> np.ndarray:
        return self.calibrated(self.outputs(coded))


def is_named(coded: np.ndarray) -> np.ndarray:
    """Whether an equals sign or colon stands among the three characters before a candidate."""
    return np.isin(coded[:, BEFORE - 3:BEFORE], [ord("="), ord(":")]).any(axis=1)


def made_name(window: str, random: np.random.Generator) -> str:
    """Words around a candidate joined with numbers, as in names of files, versions and hosts."""
    parts = re.findall("[A-Za-z]{2,}", window[:BEFORE] + " " + window[-AFTER:])[:4] + [str(random.integers(10 ** random.integers(1, 5))) for _ in range(2)]
    return "-_./"[random.integers(4)].join(random.permutation(parts))[:INSIDE]


def examples(part: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The coded windows of a part in random order, and which are secrets; the same rows give the same examples.

    Its secrets are also there amid other surroundings, as they are and drawn anew from all
    letters and digits, and so are made-up names.
    """
    part = part.sort_values("window")
    random = np.random.default_rng(len(part))
    coded, secret = codes(part["window"].tolist()), part["secret"].to_numpy()
    known, others = coded[secret == 1], coded[secret == 0]
    moved = others[random.permutation(np.arange(2 * len(known)) % len(others))]
    keys = np.concatenate([known, known])[:, BEFORE:BEFORE + INSIDE]
    redrawn = np.isin(keys, ALPHANUMERIC) & (np.arange(len(keys)) >= len(known))[:, None]
    moved[:, BEFORE:BEFORE + INSIDE] = np.where(redrawn, random.choice(ALPHANUMERIC, keys.shape), keys)
    named = others.copy()
    named[:, BEFORE:BEFORE + INSIDE] = codes([made_name(window, random) for window in part["window"][part["secret"] == 0]])[:, :INSIDE]
    order = random.permutation(len(coded) + len(moved) + len(named))
    return np.concatenate([coded, moved, named])[order], np.concatenate([secret, np.ones(len(moved)), np.zeros(len(named))])[order]


def dealt(windows: DataFrame, numbers: dict[int, int]) -> tuple[DataFrame, dict[int, int]]:
    """The labelled windows in parts that each hold both kinds, and in how many parts a window of either kind is."""
    parts = -(-max(numbers.values()) // PART_WINDOWS)
    copies = {kind: min(parts, -(-LEAST_WINDOWS * parts // number)) for kind, number in numbers.items()}
    copy = F.explode(F.sequence(F.lit(0), F.when(F.col("secret") == 1, copies[1] - 1).otherwise(copies[0] - 1)))
    part = (F.pmod(F.xxhash64(F.lit("part"), "window"), F.lit(parts)) + F.col("copy")) % parts
    return windows.select("window", "secret", copy.alias("copy")).select("window", "secret", part.alias("part")).repartition(parts, "part"), copies


def train_round(parts: DataFrame, network: Network, number: int, doubter: Network | None) -> None:
    """Train on every part from the network's weights, and give it the means of what the parts arrive at.

    Windows that no rule knows but the doubter takes for secrets are left out.
    """

    def learn(part):
        coded, secret = examples(part)
        if doubter:
            sure = (secret == 1) | (doubter.probabilities(coded) < 0.9)
            coded, secret = coded[sure], secret[sure]
        if len(set(secret)) == 2:
            network.fit(coded, secret, number * STEPS, STEPS)
        return pd.DataFrame({"state": [np.rint(network.state() / WEIGHT_UNIT).astype(np.int64)]})

    sums = (parts.groupBy("part").applyInPandas(learn, "state array<bigint>").select(F.posexplode("state"))
            .groupBy("pos").agg(F.sum("col").alias("sum"), F.count("col").alias("parts")).toPandas().sort_values("pos"))
    network.restore((sums["sum"] / sums["parts"]).to_numpy() * WEIGHT_UNIT)


def train(labelled: DataFrame, seed: int = 0) -> Network | None:
    """A network from all rows of (window, 1 for a secret or 0); None unless both kinds are there to fit and to calibrate."""
    labelled = labelled.withColumn("held_out", F.pmod(F.xxhash64(F.lit("held out"), "window"), F.lit(HELD_OUT)) == 0)
    numbers = {(r["held_out"], r["secret"]): r["count"] for r in labelled.groupBy("held_out", "secret").count().collect()}
    if len(numbers) < 4:
        return None
    (to_fit, _), (to_calibrate, copies) = (
        dealt(labelled.where(F.col("held_out") == held_out), {kind: numbers[held_out, kind] for kind in (0, 1)}) for held_out in (False, True))
    network, doubter = Network(seed), None
    for number in range(ROUNDS):
        train_round(to_fit, network, number, doubter)
        doubter = doubter or deepcopy(network)

    def judge(part):
        coded, secret = examples(part)
        output = np.rint(network.outputs(coded).clip(-50, 50) / OUTPUT_UNIT)
        return pd.DataFrame({"output": output.astype(int), "secret": secret.astype(int), "named": is_named(coded)})

    judged = (to_calibrate.groupBy("part").applyInPandas(judge, "output int, secret int, named boolean")
              .groupBy("output", "secret", "named").count().toPandas().sort_values(["output", "secret", "named"]))
    network.calibrate(judged["output"].to_numpy() * OUTPUT_UNIT, judged["secret"].to_numpy(), judged["named"].to_numpy(),
                      (judged["count"] / judged["secret"].map(copies)).to_numpy())
    return network


def labelled_windows(found: DataFrame) -> DataFrame:
    """All distinct windows of known secrets and of other candidates."""
    secrets = found.select(F.explode("known").alias("window"), F.lit(1).alias("secret"))
    others = found.select(F.explode(F.flatten("others.windows")).alias("window"), F.lit(0).alias("secret"))
    return written(secrets.unionByName(others).groupBy("window").agg(F.max("secret").alias("secret")), "secret-windows")


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and ``spans`` of every row's whole text: (start, end, kind, probability) in characters, the end exclusive.

    Spans that a rule finds have no probability; the network adds candidates of kind
    ``learned`` that no rule's span touches.  They are ordered by start, then by kind.  A
    null or empty text has no spans.  Without known secrets or without other candidates in
    the whole table only the rules apply.
    """
    found = written(find_candidates(docs), "secret-candidates")
    network = train(labelled_windows(found))

    def judge(doc_ids, ruled, others):
        every = [(row, span["start"], span["end"], span["windows"]) for row, spans in enumerate(others) for span in spans]
        learned = [[] for _ in doc_ids]
        for first in range(0, len(every) if network else 0, 512):
            part = every[first:first + 512]
            coded = codes(list(chain.from_iterable(span[3] for span in part)))
            starts = [0, *accumulate(len(span[3]) for span in part)][:-1]
            chances, named = np.maximum.reduceat(network.probabilities(coded), starts), is_named(coded)[starts]
            for (row, start, end, _), chance, name in zip(part, chances.tolist(), named.tolist()):
                if chance >= network.thresholds[name]:
                    learned[row].append((start, end, LEARNED, chance))
        for doc_id, spans, more in zip(doc_ids, ruled, learned):
            spans = [(s["start"], s["end"], s["kind"], None) for s in spans] + more
            yield doc_id, sorted(spans, key=lambda span: (span[0], KINDS.index(span[2])))

    return map_slices(found.select("doc_id", "ruled", "others"), lambda: judge, SPANS)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by rule, digest of the rules' spans, and all spans as text."""

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_rule = listed(F.filter("spans", lambda s: s["kind"] != LEARNED))
    return find_secrets(read(spark, data_dir, "documents")).select(
        "doc_id", *map(number, RULES), F.sha2(by_rule.cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
