"""The rules equal a plain search, and the network finds keys that no rule knows. All credentials here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from llm_data import DOC, prose
from salelift.llm import secret_network
from salelift.llm.secret_network import candidates, find_secrets, ruled_spans, windows


def key(seed: int, letters: str, n: int) -> str:
    return "".join(random.Random(seed).choices(letters, k=n))


MIXED = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"


def test_rules_equal_their_definition():
    texts = ["password=token: abcdefgh", "ToKeN : 'abcdef' secret=abc api_key=\"1234567\" apikey:zzzzzz", "ſecret=abcdefg paſſwd=abcdefg",
             "AKIA" + "A" * 15, "AKIA" + "A" * 16, "AKIAAKIA" + "Z9" * 8, "g" + "a" * 24 + "g" + "b" * 23 + "G" + "0" * 60, "é漢 token=\U0001F600 token=" + "é" * 9]
    generator = random.Random(5)
    texts += ["".join(generator.choices(["token", "=", " ", '"', "AKIA", "Z", "9f", "abcdef" * 3, "é", ":"], k=40)) for _ in range(300)]
    plain = [("assign", r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
             ("access", r"(AKIA[A-Z0-9]+)", 20), ("hex", r"([0-9a-f]+)", 24)]
    for text in texts:
        expected = [(m.start(), n, m.end(), kind) for n, (kind, pattern, least) in enumerate(plain) for m in re.finditer(pattern, text) if len(m[1]) >= least]
        assert ruled_spans(text) == [(start, end, kind) for start, _, end, kind in sorted(expected)]


def test_candidates_and_windows_cover_every_character():
    text = "see " + "ab1" * 50 + " x1 abcdefghijklm é12345678901234 " + "z" * 20 + "/7."
    found = candidates(text)
    assert found == [m.span() for m in re.finditer(r"[A-Za-z0-9+/_.-]{12,}", text) if re.search("[0-9]", m[0])]
    for start, end in found:
        assert "".join(w[24:64] for w in windows(text, start, end)).rstrip("\0") == text[start:end]


def test_gradients_match_differences():
    network = secret_network.Network(seed=3)
    network.weights = [w.astype(float) for w in network.weights]
    coded = secret_network.codes([w for i in range(6) for w in windows("the " + key(i, MIXED, 30) + " end", 4, 34)])
    secret = np.array([0, 1, 0, 1, 1, 0.0])

    def loss():
        output = network.forward(coded)[0]
        return np.mean(np.log1p(np.exp(output)) - secret * output)

    for layer, slopes in enumerate(network.gradients(coded, secret)):
        at = np.unravel_index(np.abs(slopes).argmax(), slopes.shape)
        network.weights[layer][at] += 1e-5
        more = loss()
        network.weights[layer][at] -= 2e-5
        less = loss()
        network.weights[layer][at] += 1e-5
        assert np.isclose((more - less) / 2e-5, slopes[at], rtol=1e-2, atol=1e-6)


def test_every_labelled_window_is_trained_on(spark):
    rows = [(i, f"see ref{i:014d} and token=t{i:014d}", None, None, None) for i in range(9_000)]
    labelled = secret_network.labelled_windows(secret_network.find_candidates(spark.createDataFrame(rows, DOC)))
    numbers = {r.secret: r["count"] for r in labelled.groupBy("secret").count().collect()}
    assert numbers == {0: 9_000, 1: 9_000}
    parts, copies = secret_network.dealt(labelled, numbers)
    held = parts.toPandas()
    assert copies == {0: 1, 1: 1} and held["part"].nunique() == 3 and len(set(held["window"])) == 18_000
    coded, secret = secret_network.examples(held[held["part"] == 0])
    seen = set()

    class Watched(secret_network.Network):
        def gradients(self, coded, secret):
            seen.update(map(bytes, coded))
            return [np.zeros_like(w) for w in self.weights]

    Watched().fit(coded, secret)
    assert seen == set(map(bytes, coded)) and set(map(bytes, secret_network.codes(held["window"][held["part"] == 0].tolist()))) <= seen


def test_rare_secrets_are_in_every_part(spark):
    rows = [(f"window {i}", int(i < 5)) for i in range(12_005)]
    parts, copies = secret_network.dealt(spark.createDataFrame(rows, "window string, secret int"), {0: 12_000, 1: 5})
    assert copies == {0: 1, 1: 3}
    assert sorted(tuple(r) for r in parts.where("secret = 1").groupBy("part").count().collect()) == [(0, 5), (1, 5), (2, 5)]


def test_finds_keys_that_no_rule_knows(spark):
    rows = [(i, f"{prose(i, 12)} password={key(i, '0123456789abcdef', 20)} {prose(i + 500, 9)}") for i in range(150)]
    rows += [(1000 + i, f"{prose(i, 9)} call 555{i:04d}{i * 7:06d} or mail{i}.example.com {prose(i + 900, 5)}") for i in range(300)]
    odd = [(5000, None), (5001, ""), (5002, f"{prose(3, 6)} take {key(77, MIXED, 32)} with you {prose(4, 6)}"),
           (5003, f"{prose(8, 6)} keep harbor-field-2019.7 here"), (5004, "9" * 100_000), (None, "token=abcdef1"), (5002, "same id")]
    frame = spark.createDataFrame([(i, text, None, None, None) for i, text in rows + odd], DOC).withColumnRenamed("lang", "spans")
    got = [(r.doc_id, [tuple(s)[:3] for s in r.spans]) for r in find_secrets(frame).collect()]
    assert len(got) == len(rows) + len(odd)
    for doc_id, text in rows + odd[:2] + odd[3:]:
        expected = ruled_spans(text or "")
        assert (doc_id, expected) in got
    start = odd[2][1].index(key(77, MIXED, 32))
    assert (5002, [(start, start + 32, "learned")]) in got


def test_without_examples_only_rules_apply(spark, docs, no_docs):
    assert find_secrets(no_docs).count() == 0
    found = find_secrets(docs).collect()
    assert len(found) == docs.count() and all(s.kind != "learned" for r in found for s in r.spans)


def test_digests_of_documents(spark, scratch):
    text = "é token=abcdef1 " + "0" * 24
    spark.createDataFrame([(1, text, None, None, None), (2, None, None, None, None)], DOC).write.parquet(scratch + "/documents.parquet")
    one, two = sorted(secret_network.document_secrets(spark, scratch).collect())
    assert tuple(one) == (1, 1, 0, 1, hashlib.sha256(b"assign:2:15,hex:16:40").hexdigest(), "assign:2:15,hex:16:40")
    assert tuple(two) == (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
