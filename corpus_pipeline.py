"""From raw documents to token ids: quality rules, near-duplicates, repeated passages, language mix and tokens.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is stored before
the next one reads it.  All but the last return the columns of ``documents``, extra ones
included.  Null, empty and very short texts go in the first stage; rows that share an id are
treated alike by stages that decide by id; an empty table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salelift.llm import byte_bpe, line_frequency, mixing, passage_chains, simhash_groups
from salelift.llm.common import batches_by_size, read, written


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules, and the recurring lines of the others."""
    return line_frequency.cleaned(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of near-duplicates."""
    groups = simhash_groups.duplicate_groups(docs)
    repeats = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(repeats, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves each repeated passage in the first document that holds it, and drops texts that this leaves too short."""
    return passage_chains.without_passages(docs, passage_chains.repeated_passages(docs), least_words=passage_chains.PASSAGE_WORDS)


def mix_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats documents of languages that are below their target weight."""
    labelled = mixing.vouched_languages(docs, read(spark, data_dir, "labels"))
    mixed = mixing.mix(docs.select("doc_id", "text", F.struct(docs.columns).alias("row")), labelled)
    return mixed.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    return byte_bpe.encode_texts(docs, ranks).withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality rules", keep_good_text),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("language mix", mix_languages),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read(spark, data_dir, "documents")
    with batches_by_size(spark):
        for name, stage in STAGES:
            docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
