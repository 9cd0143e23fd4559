"""The prefix trie of conversations: which openings they share, and how much text that saves.

A conversation's path is the sequence of its turns' digests.  Paths are sorted and cut
into shards of neighbouring paths.  The members of a node lie side by side, so a node that
reaches into several shards is a beginning of a path at which two shards were split.  The
trie of those split paths, the skeleton, is small and broadcast.  Each shard finishes all
its other nodes in one pass over its sorted paths, and gives partial sums for the skeleton's
nodes, which are then added up.
"""

from __future__ import annotations

import hashlib
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salelift.llm.common import map_rows, map_stream, read, written

#: Bytes of a turn's digest.
WIDTH = 16
#: Turns that a shard should hold, and the most shards; beyond that many, shards grow instead of the skeleton.
SHARD_TURNS, MOST_SHARDS = 50_000, 20_000
#: Sampled paths for each shard, among which the split paths are chosen.
SAMPLED_PATHS = 8
#: Conversation ids that a shard hands on in one piece, for conversations that end at a skeleton node.
IDS_AT_ONCE = 4_096

PATH = "conv_id bigint, path binary, sizes array<int>"
#: A node as the result lists it, and what a shard adds for nodes that it cannot finish: the parent's or its own number in the skeleton.
NODE = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
SHARE = "parent_bone int, bone int, size bigint, ids_from bigint, ids string"


def turn_rows(conversations: DataFrame, family: int) -> DataFrame:
    """(family, conv_id, digest, size) of every turn, each partition holding whole families in the order of their turns.

    Turns are ordered by ``turn`` (null first), equal ones by role and by the beginning of
    their text.  A null role or text counts as empty; rows without conv_id belong to no
    conversation and are left out.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    turns = conversations.where("conv_id IS NOT NULL").select(
        (F.col("conv_id") - F.pmod("conv_id", F.lit(family))).alias("family"), "conv_id", "turn", role.alias("role"),
        F.substring(text, 1, 64).alias("beginning"), digest.alias("digest"), F.octet_length(text).alias("size"))
    order = ["family", "conv_id", F.asc_nulls_first("turn"), "role", "beginning", "digest"]
    return turns.repartition("family").sortWithinPartitions(*order).select("family", "conv_id", "digest", "size")


def opening_length(conv_id: int, most: int) -> int:
    """How many turns a conversation takes over, from 0 to ``most``."""
    return zlib.crc32(str(conv_id).encode()) % (most + 1)


def shared_openings(conversations: DataFrame, family: int = 5, most: int = 8) -> DataFrame:
    """Paths of conversations whose first turns are replaced by those of their family's first conversation.

    A family is ``family`` successive ids, and its first conversation the one whose id is a
    multiple of it.  The first ``opening_length`` turns come from there (fewer if it has
    fewer, none if it is missing), the later ones are the conversation's own.  A path is a
    row of 16 bytes a turn; ``sizes`` holds the UTF-8 bytes of the turns' texts.
    """

    def rebuild(rows: Iterator[tuple]) -> Iterator[tuple]:
        head, head_family = [], None
        for (group, conv_id), turns in groupby(rows, key=lambda row: row[:2]):
            own = [row[2:] for row in turns]
            if conv_id == group:
                head, head_family = own[:most], group
            taken = opening_length(conv_id, most)
            turns = (head[:taken] if head_family == group else []) + own[taken:]
            yield conv_id, b"".join(digest for digest, _ in turns), [size for _, size in turns]

    return map_stream(turn_rows(conversations, family), rebuild, PATH)


def split_paths(paths: DataFrame, shard_turns: int = SHARD_TURNS) -> list[tuple[bytes, int]]:
    """The (path, conv_id) at which each shard but the first begins, in order.

    Each path is cut behind the first turn that sets it apart from the sampled path before
    it; only copies of one conversation are split by their ids.
    """
    n_paths, n_turns = paths.agg(F.count("*"), F.coalesce(F.sum(F.size("sizes")), F.lit(0))).first()
    shards = min(MOST_SHARDS, -(-(n_paths + n_turns) // shard_turns))
    if shards < 2:
        return []
    share = int(1_000_000_000 * min(1, SAMPLED_PATHS * shards / n_paths))
    sampled = paths.where(F.pmod(F.xxhash64(F.lit("sample"), "conv_id"), F.lit(1_000_000_000)) < share)
    found = sorted((bytes(r["path"]), r["conv_id"]) for r in sampled.select("path", "conv_id").collect())
    splits = []
    for i in sorted({len(found) * shard // shards for shard in range(1, shards)} - {0}):
        (before, _), (path, conv_id) = found[i - 1], found[i]
        if path == before:
            splits.append((path, conv_id))
        else:
            splits.append((path[:(common_turns(before, path) + 1) * WIDTH], -2**63))
    return splits


def common_turns(a: bytes, b: bytes) -> int:
    """The number of turns at which two paths begin alike."""
    n = 0
    while n < min(len(a), len(b)) and a[n:n + WIDTH] == b[n:n + WIDTH]:
        n += WIDTH
    return n // WIDTH


def skeleton(splits: list[tuple[bytes, int]]) -> dict[tuple[int, bytes], int]:
    """The trie of split paths: (node, digest of the next turn) to the next node; the root is 0, and parents come before children."""
    children: dict[tuple[int, bytes], int] = {}
    for path, _ in splits:
        node = 0
        for start in range(0, len(path), WIDTH):
            node = children.setdefault((node, path[start:start + WIDTH]), len(children) + 1)
    return children


@dataclass(slots=True)
class Node:
    """A trie node while a shard's sorted paths still pass through it; ``bone`` is its number if it belongs to the skeleton."""

    depth: int
    size: int
    bone: int | None
    least: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: list[int] = field(default_factory=list)
    ends_hash: object = None
    children: list[tuple] = field(default_factory=list)

    def add_members(self, least: int, n_convs: int) -> None:
        self.least = least if self.least is None else min(self.least, least)
        self.n_convs += n_convs

    def ended_ids(self) -> tuple:
        """A piece of the ids of the conversations that end at this skeleton node."""
        row = (None,) * 9 + (self.bone, None, self.ends[0], ",".join(map(str, self.ends)))
        self.ends = []
        return row

    def end(self, conv_id: int) -> Iterator[tuple]:
        """Count a conversation that ends here; ids come in ascending order."""
        self.add_members(conv_id, 1)
        if self.bone is None:
            self.ends_hash = self.ends_hash or hashlib.sha256()
            self.ends_hash.update(f"{',' if self.n_convs > 1 else ''}{conv_id}".encode())
        else:
            self.ends.append(conv_id)
            if len(self.ends) == IDS_AT_ONCE:
                yield self.ended_ids()

    def close(self, parent: Node | None) -> Iterator[tuple]:
        """Rows that are complete once the last path has left this node; its own row waits for its parent's smallest member."""
        if self.bone is not None:
            if self.ends:
                yield self.ended_ids()
            yield self.least, self.depth, None, self.n_convs, self.n_children, self.n_leaves, self.saved, None, None, self.bone, self.size, None, None
        else:
            self.n_leaves += self.n_children == 0
            self.saved += (self.n_convs - 1) * self.size
            for child in self.children:
                yield *child[:2], self.least, *child[3:]
            row = (self.least, self.depth, None, self.n_convs, self.n_children, self.n_leaves, self.saved,
                   (self.ends_hash or hashlib.sha256()).hexdigest(), parent.bone, None, None, None, None)
            if parent.bone is None:
                parent.children.append(row)
            else:
                yield row
            parent.n_children += 1
            parent.n_leaves += self.n_leaves
            parent.saved += self.saved
        if parent:
            parent.add_members(self.least, self.n_convs)


def fold(rows: Iterator[tuple], bones: dict[tuple[int, bytes], int]) -> Iterator[tuple]:
    """Finished nodes, and shares of skeleton nodes, from one shard's (path, conv_id, sizes) in order."""
    nodes, last = [Node(0, 0, 0)], b""
    for path, conv_id, sizes in rows:
        shared = common_turns(last, path)
        while len(nodes) > shared + 1:
            yield from nodes.pop().close(nodes[-1])
        for depth in range(shared, len(sizes)):
            turn = path[depth * WIDTH:(depth + 1) * WIDTH]
            nodes.append(Node(depth + 1, sizes[depth], bones.get((nodes[-1].bone, turn))))
        yield from nodes[-1].end(conv_id)
        last = path
    while nodes and (len(nodes) > 1 or nodes[0].n_convs):
        node = nodes.pop()
        yield from node.close(nodes[-1] if nodes else None)


def joined_ids(rows: Iterator[tuple]) -> Iterator[tuple]:
    """(bone, digest) from the pieces of each skeleton node's ended ids, in order; a digest needs its ids in one stream."""
    for bone, pieces in groupby(rows, key=itemgetter(0)):
        digest, comma = hashlib.sha256(), ""
        for _, ids in pieces:
            digest.update((comma + ids).encode())
            comma = ","
        yield bone, digest.hexdigest()


def trie_nodes(paths: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each distinct beginning of the paths, the empty one included; no rows without paths.

    ``conv_id`` is the smallest member, ``parent_conv_id`` the parent's; ``n_leaves`` and
    ``saved_tokens`` cover the node's subtree.  ``paths`` is read three times.
    """
    spark = paths.sparkSession
    splits = split_paths(paths, shard_turns)
    shared_splits, shared_bones = spark.sparkContext.broadcast(splits), spark.sparkContext.broadcast(skeleton(splits))

    def find_shard():
        return lambda conv_id, path, sizes: [(bisect_right(shared_splits.value, (path, conv_id)), path, conv_id, sizes)]

    shards = (map_rows(paths.select("conv_id", "path", "sizes"), find_shard, "shard int, path binary, conv_id bigint, sizes array<int>")
              .repartitionById(len(splits) + 1, "shard").sortWithinPartitions("path", "conv_id").select("path", "conv_id", "sizes"))
    found = written(map_stream(shards, lambda rows: fold(rows, shared_bones.value), f"{NODE}, {SHARE}"), "trie-nodes")

    # Both collected tables have a row for each skeleton node at most, as the broadcast trie has.
    sums = found.where("n_convs IS NOT NULL AND bone IS NOT NULL").groupBy("bone").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("size").alias("size"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens"))).collect()
    pieces = found.where("ids IS NOT NULL").select("bone", "ids_from", "ids").repartition("bone").sortWithinPartitions("bone", "ids_from")
    ends = dict(map(tuple, map_stream(pieces.select("bone", "ids"), joined_ids, "bone int, ends_sha256 string").collect()))
    top = finished_skeleton({row["bone"]: row.asDict() for row in sums}, shared_bones.value, ends)

    parents = spark.createDataFrame([(bone, node["conv_id"]) for bone, node in top.items()], "parent_bone int, skeleton_conv_id bigint")
    columns = [c.split()[0] for c in NODE.split(", ")]
    rest = (found.where("bone IS NULL").join(F.broadcast(parents), "parent_bone", "left")
            .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "skeleton_conv_id")).select(columns))
    return rest.unionByName(spark.createDataFrame([tuple(node[c] for c in columns) for node in top.values()], NODE))


def finished_skeleton(nodes: dict[int, dict], bones: dict[tuple[int, bytes], int], ends: dict[int, str]) -> dict[int, dict]:
    """The skeleton's nodes with the sums of the skeleton nodes below them added, from the leaves up."""
    parents = {child: parent for (parent, _), child in bones.items()}
    for bone in sorted(nodes, reverse=True):
        node, parent = nodes[bone], nodes.get(parents.get(bone))
        node["n_leaves"] += node["n_children"] == 0
        node["saved_tokens"] += (node["n_convs"] - 1) * node["size"]
        node["ends_sha256"] = ends.get(bone, hashlib.sha256().hexdigest())
        node["parent_conv_id"] = parent and parent["conv_id"]
        if parent:
            parent["n_children"] += 1
            parent["n_leaves"] += node["n_leaves"]
            parent["saved_tokens"] += node["saved_tokens"]
    return nodes


def conversation_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix trie of all conversations, each opening as its family's first conversation does."""
    return trie_nodes(written(shared_openings(read(spark, data_dir, "conversations")), "conversation-paths"))
