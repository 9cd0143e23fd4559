"""Finds licence notices in texts through an index of rare words and their positions.

Every phrase and notice is indexed under its rarest words, judged by how many documents
hold them.  A document's licence words are looked up in that index; each hit says where a
notice would have to begin.  Only where the hits of all indexed words agree on a beginning
are the notice's words compared, and a notice counts only if its key phrase stands in full.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salelift.llm.common import map_rows, read, whole_text

#: Key phrases and the label each one proves.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Usual notices: label, wording, and the phrase that must stand in it word for word.
NOTICES = [
    ("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     "permission is hereby granted free of charge"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "redistribution and use in source and binary forms"),
    ("cc-by-4.0", "licensed under cc by 4 0", "cc by 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc0", "released under cc0 1 0 universal", "cc0 1 0"),
    ("all-rights-reserved", "all rights reserved", "all rights reserved"),
]

#: Lower-cases A-Z and turns every other ASCII character but letters and digits into a space.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Rare words under which a notice is indexed, and the share of its words that must stand in place.
INDEXED_WORDS, LEAST_SHARE = 2, 0.7


def words_of(data: bytes) -> list[bytes]:
    return data.translate(WORD_BYTES).split()


def licence_word_counts(docs: DataFrame) -> tuple[int, dict[bytes, int]]:
    """The number of documents, and for each word of a notice how many documents hold it."""
    vocabulary = {w for text in [*PHRASES, *(n[1] for n in NOTICES)] for w in text.encode().split()}

    def held(data):
        return [(w.decode(),) for w in vocabulary.intersection(words_of(data))]

    found = map_rows(docs.select(whole_text()), lambda: held, "word string").groupBy("word").count().collect()
    return docs.count(), {r["word"].encode(): r["count"] for r in found}


class NoticeIndex:
    """Postings of the rarest words of every phrase and notice."""

    def __init__(self, n_docs: int, held_by: dict[bytes, int]):
        templates = [(label, text, text) for text, label in PHRASES.items()] + NOTICES
        #: word: the templates it begins to prove, its place there, and the other rare words by place.
        self.postings = defaultdict(list)
        for number, (label, text, key) in enumerate(templates):
            words, phrase = text.encode().split(), key.encode().split()
            at = next(i for i in range(len(words)) if words[i:i + len(phrase)] == phrase)
            rarity = {i: math.log((n_docs + 1) / (held_by.get(words[i], 0) + 1)) for i in range(at, at + len(phrase))}
            first, *others = sorted(rarity, key=rarity.get, reverse=True)[:INDEXED_WORDS]
            template = (number < len(PHRASES), label, words, at, phrase)
            self.postings[words[first]].append((first, [(i, words[i]) for i in others], template))

    def scan(self, words: list[bytes]) -> tuple[list[int], set[str], set[str], float]:
        """Starts of all phrases, labels they prove, all labels, and the best share of a notice found."""
        starts, base, labels, score = [], set(), set(), 0.0
        for i, word in enumerate(words):
            if word not in self.postings:
                continue
            for place, others, (is_phrase, label, notice, at, phrase) in self.postings[word]:
                begin = i - place
                if (begin + at < 0 or any(words[begin + j:begin + j + 1] != [other] for j, other in others)
                        or words[begin + at:begin + at + len(phrase)] != phrase):
                    continue
                if is_phrase:
                    starts.append(begin)
                    base.add(label)
                    score = max(score, 0.5)
                    continue
                share = sum(0 <= begin + j < len(words) and words[begin + j] == w for j, w in enumerate(notice)) / len(notice)
                if share >= LEAST_SHARE:
                    labels.add(label)
                    score = max(score, share)
        return starts, base, base | labels, score


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licence phrases, labels and a score for each row's whole text (doc_id, text).

    ``score`` is the largest share of a usual notice found in place, at least a half where
    a key phrase stands alone, and 0 without any.  A null text has no words; repeated
    rows are each reported; labels are distinct, sorted and joined by commas.
    """
    n_docs, held_by = licence_word_counts(docs)

    def prepare():
        index = NoticeIndex(n_docs, held_by)

        def scan(doc_id, data):
            words = words_of(data)
            starts, base, labels, score = index.scan(words)
            yield (doc_id, len(words), len(starts), min(starts, default=None), max(starts, default=None),
                   ",".join(sorted(base)), ",".join(sorted(labels)), score)
        return scan

    return map_rows(docs.select("doc_id", whole_text()), prepare,
                    "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
                    "base_labels string, labels string, score double")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence scan of all documents."""
    return scan_licences(read(spark, data_dir, "documents"))
