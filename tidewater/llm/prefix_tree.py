"""A prefix tree over conversations: which openings they share, and what sharing them saves.

A conversation is a path of turn codes, ``CODE_BYTES`` bytes each, so paths sort like the
conversations and a shared opening is a shared beginning of bytes.  The sorted paths are cut
into shards at splitter paths.  Only an opening of a splitter can continue from one shard
into another, so the tree of all openings of the splitters, the skeleton, is sent to
every shard.  A shard finishes all its other nodes in one sorted pass; for skeleton
nodes it returns partial sums, which are then added up over the shards.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tidewater.llm.components import save
from tidewater.session import new_work_dir

#: 16 bytes of the turn's SHA-256, then the UTF-8 length of its text in 8 bytes.
CODE_BYTES = 24
SHARD_ROWS = 200_000
LEAST_SHARDS = 64
#: Sampled conversations per splitter; the sample only decides how even the shards are.
SAMPLE_ROWS = 20
#: Ids of conversations that end at a skeleton node are passed on in blocks of this many.
BLOCK_IDS = 100_000

NODE = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
        "saved_tokens bigint, ends_sha256 string")
#: ``skeleton`` is the skeleton node that a row adds to, ``under`` the one that a finished node hangs from.
PARTS = f"{NODE}, skeleton bigint, under bigint, ids string"
NO_IDS = hashlib.sha256().hexdigest()


def conversation_paths(turns: DataFrame) -> DataFrame:
    """One row ``(conv_id, codes)`` per conversation from rows ``(conv_id, turn, role, text)``.

    Turns go by number, null first, and equal numbers by role and code.  Null roles and
    texts are empty.  Rows without a conversation id are left out, as are other columns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    code = F.unhex(F.concat(F.substring(digest, 1, 32), F.lpad(F.hex(F.octet_length(text)), 16, "0")))
    steps = F.array_sort(F.collect_list(F.struct("turn", role.alias("role"), code.alias("code"))), _by_turn)
    return turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.transform(steps, lambda s: s["code"]).alias("codes"))


def _by_turn(a: F.Column, b: F.Column) -> F.Column:
    def known(s: F.Column) -> F.Column:
        return F.struct(s["turn"].isNotNull(), F.coalesce(s["turn"], F.lit(0)), s["role"], s["code"])
    return F.when(known(a) < known(b), -1).when(known(a) > known(b), 1).otherwise(0)


class Skeleton:
    """The tree of all openings of the splitter paths; node 0 is the root, and parents come before children."""

    def __init__(self, paths: Iterable[bytes]) -> None:
        self.child: dict[tuple[int, bytes], int] = {}
        self.parent, self.depth, self.tokens = [-1], [0], [0]
        for path in paths:
            node = 0
            for at in range(0, len(path), CODE_BYTES):
                code = path[at:at + CODE_BYTES]
                below = self.child.setdefault((node, code), len(self.parent))
                if below == len(self.parent):
                    self.parent.append(node)
                    self.depth.append(self.depth[node] + 1)
                    self.tokens.append(int.from_bytes(code[16:], "big"))
                node = below

    def finished(self, sums: dict[int, Row]) -> list[tuple]:
        """All nodes with their totals, from what the shards found outside the skeleton."""
        nodes = range(len(self.parent))
        children, leaves, saved = ([sums[i][k] for i in nodes] for k in ("n_children", "n_leaves", "saved_tokens"))
        for i in reversed(nodes):
            leaves[i] = leaves[i] or 1
            saved[i] += (sums[i].n_convs - 1) * self.tokens[i]
            if i:
                children[self.parent[i]] += 1
                leaves[self.parent[i]] += leaves[i]
                saved[self.parent[i]] += saved[i]
        return [(i, sums[i].conv_id, self.depth[i], sums[self.parent[i]].conv_id if i else None, sums[i].n_convs,
                 children[i], leaves[i], saved[i]) for i in nodes]


@dataclass(slots=True)
class _Open:
    """A node whose conversations are being read."""

    skeleton: int | None
    tokens: int = 0
    first: int | None = None
    convs: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    digest: hashlib._Hash | None = None
    ids: list[str] = field(default_factory=list)
    below: list[dict] = field(default_factory=list)


class _Shard:
    """Builds the nodes of one sorted shard; rows that are ready wait in ``out``."""

    def __init__(self, skeleton: Skeleton) -> None:
        self.skeleton, self.stack, self.last, self.out = skeleton, [_Open(0)], b"", []

    def add(self, path: bytes, conv_id: int) -> None:
        shared, most = 0, min(len(self.last), len(path))
        while shared < most and self.last[shared:shared + CODE_BYTES] == path[shared:shared + CODE_BYTES]:
            shared += CODE_BYTES
        self.close(shared // CODE_BYTES + 1)
        for at in range(shared, len(path), CODE_BYTES):
            code, above = path[at:at + CODE_BYTES], self.stack[-1].skeleton
            self.stack.append(_Open(self.skeleton.child.get((above, code)), int.from_bytes(code[16:], "big")))
        self.last, node = path, self.stack[-1]
        node.convs += 1
        node.first = conv_id if node.first is None else min(node.first, conv_id)
        if node.skeleton is not None:
            node.ids.append(str(conv_id))
            if len(node.ids) == BLOCK_IDS:
                self.pass_ids_on(node)
        elif node.digest is None:
            node.digest = hashlib.sha256(str(conv_id).encode())
        else:
            node.digest.update(f",{conv_id}".encode())

    def pass_ids_on(self, node: _Open) -> None:
        if node.ids:
            self.out.append({"skeleton": node.skeleton, "conv_id": int(node.ids[0]), "ids": ",".join(node.ids)})
            node.ids = []

    def close(self, depth: int = 0) -> None:
        """Finish all open nodes from ``depth`` downwards."""
        while len(self.stack) > depth:
            node, above = self.stack.pop(), self.stack[-1] if self.stack else None
            row = {"conv_id": node.first, "n_convs": node.convs, "n_children": node.children}
            if above:
                above.convs += node.convs
                above.first = node.first if above.first is None else min(above.first, node.first)
            if node.skeleton is not None:
                self.pass_ids_on(node)
                self.out.append(row | {"skeleton": node.skeleton, "n_leaves": node.leaves, "saved_tokens": node.saved})
                continue
            row |= {"depth": len(self.stack), "n_leaves": node.leaves or 1, "saved_tokens": node.saved + (node.convs - 1) * node.tokens,
                    "ends_sha256": node.digest.hexdigest() if node.digest else NO_IDS}
            self.out += [child | {"parent_conv_id": node.first} for child in node.below]
            above.children += 1
            above.leaves += row["n_leaves"]
            above.saved += row["saved_tokens"]
            if above.skeleton is None:
                above.below.append(row)
            else:
                self.out.append(row | {"under": above.skeleton})


def _finish(skeleton: Broadcast) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Reads a shard's sorted rows ``(path, conv_id)``; returns finished nodes, and parts of skeleton nodes."""
    schema = pa.schema([(name, pa.int64() if kind == "bigint" else pa.string()) for name, kind in map(str.split, PARTS.split(", "))])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, empty = _Shard(skeleton.value), True
        for batch in batches:
            for path, conv_id in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                shard.add(path, conv_id)
                empty = False
            ready, shard.out = shard.out, []
            yield pa.RecordBatch.from_pylist(ready, schema)
        if not empty:
            shard.close()
            yield pa.RecordBatch.from_pylist(shard.out, schema)
    return run


def _deal(splitters: Broadcast) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds the number of the shard that a row ``(path, conv_id)`` belongs to."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*[column.to_pylist() for column in batch.columns], strict=True)
            yield batch.append_column("shard", pa.array([bisect_right(splitters.value, row) for row in rows], pa.int32()))
    return run


def _hash_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per skeleton node from its blocks of ids, which arrive in order."""
    node, digest = None, None
    for batch in batches:
        for now, ids in zip(*[batch.column(name).to_pylist() for name in ("skeleton", "ids")], strict=True):
            if now == node:
                digest.update(f",{ids}".encode())
                continue
            if digest:
                yield pa.record_batch({"skeleton": [node], "ends_sha256": [digest.hexdigest()]})
            node, digest = now, hashlib.sha256(ids.encode())
    if digest:
        yield pa.record_batch({"skeleton": [node], "ends_sha256": [digest.hexdigest()]})


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """Every distinct opening of the conversations, as nodes of a tree.

    ``conversations`` has a unique bigint ``conv_id`` and ``codes``, its turns as
    ``conversation_paths`` gives them; other columns are ignored.  A node stands for an
    opening of ``depth`` turns, down to 0 for the root.  Its members are the conversations
    that begin with it.  Returned per node: ``conv_id`` (the smallest member), ``depth``,
    ``parent_conv_id`` (null at the root), ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (nodes without children in its subtree, itself included),
    ``saved_tokens`` (what its subtree saves if every shared turn is processed once, in
    bytes of text) and ``ends_sha256`` (SHA-256 of the comma-joined ids, in ascending order,
    of the conversations that end here).

    Rows without an id are left out; null codes are a conversation without turns.  Without
    conversations there are no nodes.  The path of a conversation is held as one value,
    and the list of ids that end at one node is hashed in one task, as a stream.
    """
    spark = conversations.sparkSession
    folder = new_work_dir(spark, "prefix-tree")
    path = F.unhex(F.array_join(F.transform(F.coalesce("codes", F.array().cast("array<binary>")), F.hex), ""))
    paths = save(spark, conversations.where("conv_id IS NOT NULL").select(path.alias("path"), "conv_id"), folder, "paths")
    shards = max(LEAST_SHARDS, paths.count() // SHARD_ROWS)
    sample = sorted(tuple(row) for row in paths.orderBy(F.xxhash64("conv_id"), "conv_id").limit(SAMPLE_ROWS * shards).collect())
    if not sample:
        return spark.createDataFrame([], NODE)
    splitters = [(bytes(p), c) for p, c in (sample[len(sample) * k // shards] for k in range(1, shards))]
    skeleton = Skeleton(path for path, _ in splitters)

    dealt = paths.mapInArrow(_deal(spark.sparkContext.broadcast(splitters)), "path binary, conv_id bigint, shard int")
    dealt = dealt.repartitionById(shards, "shard").select("path", "conv_id").sortWithinPartitions("path", "conv_id")
    parts = save(spark, dealt.mapInArrow(_finish(spark.sparkContext.broadcast(skeleton)), PARTS), folder, "parts")

    sums = parts.where("skeleton IS NOT NULL AND ids IS NULL").groupBy("skeleton").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    known = spark.createDataFrame(skeleton.finished({row.skeleton: row for row in sums.collect()}),
                                  ", ".join(f"{name} bigint" for name in ["skeleton", *names]))
    lists = parts.where("ids IS NOT NULL").repartition("skeleton").sortWithinPartitions("skeleton", "conv_id")
    digests = lists.select("skeleton", "ids").mapInArrow(_hash_ids, "skeleton bigint, ends_sha256 string")
    top = known.join(digests, "skeleton", "left").select(*names, F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"))
    above = known.select(F.col("skeleton").alias("under"), F.col("conv_id").alias("above"))
    rest = parts.where("skeleton IS NULL").join(F.broadcast(above), "under", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return top.union(rest.select(*top.columns))
