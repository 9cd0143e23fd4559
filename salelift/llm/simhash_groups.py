"""Groups near-duplicate documents by SimHash fingerprints with a multi-index over Hamming balls.

A fingerprint is split into two segments.  For each segment the index holds the
fingerprint with that segment's bits as they are or with one of them flipped (the ball of
radius one) and the other segment unchanged.  Two fingerprints that differ in one or two
bits meet in at least one entry.  An entry can hold 65 fingerprints at most, however many
documents share them, so no entry is too large and no pairs within a group are listed:
each fingerprint is linked to the smallest one in its entry, and the link is checked on
all bits.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salelift.llm.common import map_rows, read, whole_text, written

SEED = 42
SHINGLE_WORDS = 3
#: Differing bits over which the index finds every link.
MAX_DISTANCE = 2
SEGMENT_BITS = 32
#: Hashes whose bits are added up at once.
HASHES_AT_ONCE = 16_384


def fingerprint(data: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: a bit is set if over half of its shingles' hashes have it set.

    A-Z count as lower case.  A text of fewer words than a shingle is one shingle; without words it is 0.
    """
    words = data.lower().split()
    if not words:
        return 0
    shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))) or [b" ".join(words)]
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(shingles), HASHES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles[start:start + HASHES_AT_ONCE]], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(shingles)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and ``simhash`` (the 64 bits as a signed number) of every row's whole text; a null text has no words."""
    return map_rows(docs.select("doc_id", whole_text()), lambda: lambda doc_id, data: [(doc_id, fingerprint(data, shingle_words))],
                    "doc_id bigint, simhash bigint")


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links (a, b), b the smaller, that connect all distinct ``simhash`` values up to two bits apart.

    Segments never leave the 64-bit entry: one has its ball listed while the other stays as it is.
    """
    segments = [range(start, start + SEGMENT_BITS) for start in range(0, 64, SEGMENT_BITS)]
    flips = [0, *(1 << bit if bit < 63 else -1 << 63 for segment in segments for bit in segment)]
    entries = (prints.select(F.col("simhash").alias("a")).distinct()
               .withColumn("flip", F.explode(F.array(*(F.lit(f).cast("long") for f in flips))))
               .select("a", F.col("a").bitwiseXOR(F.col("flip")).alias("entry")))
    return (entries.select("a", F.min("a").over(Window.partitionBy("entry")).alias("b")).where("a != b")
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE).distinct())


def connected(links: DataFrame) -> DataFrame:
    """(a, b): each linked value with the smallest value it is connected to.

    Alternates two steps until nothing changes: link each node's larger neighbours to its
    smallest neighbour, then its smaller neighbours.  The number of rounds grows with the
    logarithm of the longest chain.  Every round is stored in the shared folder.
    """
    links = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        star = larger.where("a != b").distinct()
        least = star.groupBy("a").agg(F.min("b").alias("least"))
        smaller = star.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = written(smaller.union(least).distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links
        before = state


def duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, ``simhash`` and ``component_id``, the smallest doc_id reachable over links, of every row.

    Rows without an id get the component of their fingerprint too; it is null if no row of the component has an id.
    """
    prints = written(fingerprints(docs, shingle_words), "fingerprints")
    roots = connected(fingerprint_links(prints)).select(F.col("a").alias("simhash"), F.col("b").alias("root"))
    holders = (prints.groupBy("simhash").agg(F.min("doc_id").alias("first")).join(roots, "simhash", "left")
               .select("simhash", "first", F.coalesce("root", "simhash").alias("root")))
    components = holders.join(holders.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return prints.join(components.select("simhash", "component_id"), "simhash").select("doc_id", "simhash", "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return duplicate_groups(read(spark, data_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")
