"""Byte-level BPE over whole texts, with long texts pre-tokenised in overlapping chunks.

A text longer than one chunk is cut into chunks that overlap.  Tasks pre-tokenise the
chunks independently; where both neighbours of an overlap see the same boundary, their
pre-tokens have resynchronised and the text is cut there.  The pieces between cuts are
encoded in parallel and their ids joined in order.  Chunks without a common boundary (one
word longer than the overlap) stay together in one piece, so the ids always equal those
of the whole text.
"""

from __future__ import annotations

import base64
import os

import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salelift.llm.common import map_rows, read, row_key

#: The pre-token pattern that belongs to the rank files.
PRETOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 1_024


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file (base64 token and rank on each line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Codec:
    """Turns text into token ids and ids back into bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encode = tiktoken.Encoding("ranks", pat_str=PRETOKENS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.tokens = {rank: token for token, rank in ranks.items()}

    def decode(self, ids: list[int]) -> bytes:
        return b"".join([self.tokens[i] for i in ids])


def boundaries(text: str) -> list[int]:
    """Pre-token starts where white space follows another character.

    No pre-token holds white space after another character, so these starts do not
    depend on where the chunk began.
    """
    starts = [m.start() for m in regex.finditer(PRETOKENS, text)]
    return [s for s in starts if s and text[s].isspace() and not text[s - 1].isspace()]


def _pieces_of_long_texts(long_texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """(key, piece, parts): the stretches between resynchronised boundaries, each as the chunk parts that make it up."""

    def cut(key, text):
        for number, start in enumerate(range(0, len(text), chunk)):
            yield key, number, text[start:start + chunk + overlap]

    def ends(key, number, text):
        start = number * chunk
        found = [start + b for b in boundaries(text)]
        yield key, number, text, [b for b in found if b < start + overlap], [b for b in found if b >= start + chunk]

    key = "key struct<id:bigint,content:bigint>"
    chunks = map_rows(long_texts, lambda: cut, f"{key}, number int, text string").repartition("key", "number")
    seen = map_rows(chunks, lambda: ends, f"{key}, number int, text string, head array<int>, tail array<int>")
    order = Window.partitionBy("key").orderBy("number")
    return (seen.withColumn("until", F.array_min(F.array_intersect("tail", F.lead("head").over(order))))
            .withColumn("since", F.lag("until").over(order))
            .withColumn("piece", F.count("since").over(order))
            .withColumn("start", F.col("number") * chunk)
            .select("key", "piece", F.struct(
                "number", F.coalesce(F.col("since") - F.col("start"), F.lit(0)).alias("first"),
                F.coalesce(F.col("until") - F.col("start"), F.lit(chunk)).alias("last"), "text").alias("part"))
            .groupBy("key", "piece").agg(F.sort_array(F.collect_list("part")).alias("parts")))


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], decoded: bool = False, chunk: int = CHUNK_CHARS,
                 overlap: int = OVERLAP_CHARS) -> DataFrame:
    """doc_id and ``token_ids`` of every row's whole text; with ``decoded`` also the bytes the ids stand for.

    A null or empty text gives an empty list.  Special tokens' strings are ordinary text.
    Repeated rows each get their ids; other columns of ``docs`` are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    texts = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    fields = "token_ids array<int>" + ", decoded binary" * decoded

    def whole():
        codec = Codec(shared.value)

        def encode(doc_id, text):
            ids = codec.encode(text)
            yield (doc_id, ids, codec.decode(ids)) if decoded else (doc_id, ids)
        return encode

    def pieces():
        codec = Codec(shared.value)

        def encode(key, piece, parts):
            yield key, piece, codec.encode("".join(p["text"][p["first"]:p["last"]] for p in parts))
        return encode

    in_one = map_rows(texts.where(F.length("text") <= chunk), whole, f"doc_id bigint, {fields}")
    long_rows = texts.where(F.length("text") > chunk).withColumn("key", row_key("doc_id", "text"))
    encoded = map_rows(_pieces_of_long_texts(long_rows.select("key", "text").dropDuplicates(["key"]), chunk, overlap),
                       pieces, "key struct<id:bigint,content:bigint>, piece bigint, ids array<int>")
    joined = (encoded.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("piece", "ids"))).alias("pieces"))
              .select("key", F.flatten("pieces.ids").alias("token_ids")))
    long_ids = long_rows.select("doc_id", "key").join(joined, "key").select("doc_id", "token_ids")
    return in_one.unionByName(decode_tokens(long_ids, ranks) if decoded else long_ids)


def decode_tokens(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``: the concatenated raw bytes of each row's ``token_ids`` (null ids: no bytes)."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def prepare():
        codec = Codec(shared.value)
        return lambda doc_id, ids: [(doc_id, ids, codec.decode(ids or []))]

    return map_rows(encoded.select("doc_id", "token_ids"), prepare, "doc_id bigint, token_ids array<int>, decoded binary")


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes of every document."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    return encode_texts(read(spark, data_dir, "documents"), ranks, decoded=True).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
