"""The tree of shared beginnings of conversations, and what it saves to read each beginning once."""

from __future__ import annotations

import hashlib
import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelog.llm import common
from ridelog.llm.common import stored
from ridelog.session import ship_by_value

NO_ENDS = hashlib.sha256(b"").hexdigest()
WORD = r"[^\x20\x09-\x0D]+"


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``turns``, an array of ``(key, words)`` in order of ``turn``.

    ``conversations`` needs ``conv_id, turn, role, text``. A key is a 128-bit digest of role and text, null
    read as empty, and ``words`` counts the text's words, so whole texts are never shuffled. A null turn
    comes first; turns with equal numbers go by key. Turns without a ``conv_id`` are left out.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    key = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    turns = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(
        F.col("turn"), key.alias("key"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words")).alias("t"))
    return turns.groupBy("conv_id").agg(F.transform(F.sort_array(F.collect_list("t")), lambda t: F.struct(t["key"], t["words"])).alias("turns"))


def neighbour_prefixes(keys: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Turns that each row of a sorted run shares with the row before it (the first row: -1)."""
    both = np.minimum(lengths[1:], lengths[:-1])
    first = np.cumsum(both) - both
    step = np.arange(both.sum()) - np.repeat(first, both)
    differ = np.flatnonzero((keys[np.repeat(starts[1:], both) + step] != keys[np.repeat(starts[:-1], both) + step]).any(axis=1))
    at = np.searchsorted(differ, first)
    found = np.append(differ, both.sum())[at]
    return np.r_[-1, np.minimum(found - first, both)]


def merge_neighbours(lengths: list[int], shared: list[int], ids: list[int], own: list[bool]) -> np.ndarray:
    """Union neighbouring rows by falling shared depth: one row ``(start, end, depth, parent, least, children)`` per branch.

    A set of merged rows is always a run, found at its two ends. Merging two runs at a depth makes a node
    there, unless the left run already ends in one. Equal depths are merged from left to right. A branch
    stands for all depths from its node up to the one below its parent; ``parent`` is -1 at the top and -2
    for rows that only repeat the row before them.
    """
    rows = len(lengths)
    first, last, node = list(range(rows)), list(range(rows)), list(range(rows))
    branches = [[i, i, lengths[i], -1, ids[i], 0] for i in range(rows)]
    for i in sorted(range(1, rows), key=lambda i: -shared[i]):
        depth, start, end = shared[i], first[i - 1], last[i]
        left, right = node[start], node[i]
        merged = left
        if branches[left][2] > depth:
            merged = len(branches)
            branches.append([start, end, depth, -1, branches[left][4], int(own[start])])
            branches[left][3] = merged
        branches[right][3] = merged if branches[right][2] > depth else -2
        branch = branches[merged]
        branch[1], branch[4] = end, min(branch[4], branches[right][4])
        branch[5] += own[i] and lengths[i] > depth
        node[start], first[end], last[start] = merged, start, end
    return np.array(branches, dtype=np.int64).reshape(-1, 6)


NODES = ("conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
         "ends_sha256 string, key binary, parent_key binary, part int, ends binary")
_ARROW = pa.schema([("conv_id", pa.int64()), ("depth", pa.int32()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
                    ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()),
                    ("key", pa.binary()), ("parent_key", pa.binary()), ("part", pa.int32()), ("ends", pa.binary())])
_NO_ID = np.iinfo(np.int64).max


def _prefix_keys(path: np.ndarray) -> list[bytes]:
    """Digest of each beginning of a path, from the empty one on."""
    state = hashlib.md5()
    keys = [state.digest()]
    for key in path:
        state.update(key.tobytes())
        keys.append(state.digest())
    return keys


def part_nodes(part: int, ids: np.ndarray, own: np.ndarray, lengths: np.ndarray, keys: np.ndarray, words: np.ndarray) -> pa.RecordBatch:
    """The nodes of one part of the sorted conversations.

    Rows that are not the part's ``own`` are its neighbours in the parts before and after. Nodes that hold
    one are shared with that part: they get a key, and their numbers count own rows only, to be added up.
    """
    starts = np.cumsum(lengths) - lengths
    before = np.r_[0, np.cumsum(words)]
    shared = neighbour_prefixes(keys, starts, lengths)
    b = merge_neighbours(lengths.tolist(), shared.tolist(), np.where(own, ids, _NO_ID).tolist(), own.tolist())
    top = np.where(b[:, 3] >= 0, b[b[:, 3], 2], -1)

    counted = np.r_[0, np.cumsum(own)]
    leaf = np.r_[0, np.cumsum(own & (np.r_[shared[1:], -1] < lengths))]
    saved = np.r_[0, np.cumsum(own * (before[starts + np.maximum(shared, 0)] - before[starts]))]
    again = np.r_[False, (shared[1:] == lengths[1:]) & (lengths[1:] == lengths[:-1])]
    run_end = np.r_[np.flatnonzero(~again)[1:], len(ids)][np.cumsum(~again) - 1]

    n_rows = counted[b[:, 1] + 1] - counted[b[:, 0]]
    live = np.flatnonzero((b[:, 3] != -2) & (n_rows > 0))
    depths = b[live, 2] - top[live]
    of = np.repeat(live, depths)
    depth = np.arange(len(of)) - np.repeat(np.cumsum(depths) - depths, depths) + 1 + top[of]
    start, end, lowest, is_top = b[of, 0], b[of, 1], depth == b[of, 2], depth == top[of] + 1
    above = before[starts[start] + np.maximum(depth - 1, 0)] - before[starts[start]]

    edges = [i for i in (0, len(ids) - 1) if not own[i]]
    prefixes = {i: _prefix_keys(keys[starts[i]:starts[i] + lengths[i]]) for i in edges}
    shared_with = np.full(len(b), -1)
    for i in edges:
        shared_with[(b[:, 0] <= i) & (i <= b[:, 1])] = i
    node_keys = [prefixes[i][d] if i >= 0 else None for i, d in zip(shared_with[of].tolist(), depth.tolist())]
    over = np.where(is_top, b[of, 3], of)
    over_edge = np.where(over >= 0, shared_with[over], -1)
    parent_keys = [prefixes[i][d - 1] if i >= 0 and d else None for i, d in zip(over_edge.tolist(), depth.tolist())]

    ends, digests = [None] * len(of), [NO_ENDS] * len(of)
    for i in np.flatnonzero(lowest & (lengths[start] == depth)):
        rows = slice(start[i], run_end[start[i]])
        members = ",".join(map(str, ids[rows][own[rows]].tolist())).encode()
        if node_keys[i] is None:
            digests[i] = hashlib.sha256(members).hexdigest()
        elif members:
            ends[i] = members
    columns = [b[of, 4], depth.astype(np.int32), pa.array(b[over, 4], mask=(over < 0) | (over_edge >= 0)), n_rows[of],
               np.where(lowest, b[of, 5], own[start]), leaf[end + 1] - leaf[start],
               saved[end + 1] - saved[start + 1] - (n_rows[of] - own[start]) * above,
               digests, node_keys, parent_keys, np.full(len(of), part, dtype=np.int32), ends]
    return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) if not isinstance(c, pa.Array) else c for c, f in zip(columns, _ARROW)], schema=_ARROW)


def _forests(batches):
    """Nodes of each part that a task gets, part by part."""
    held: list[pa.RecordBatch] = []

    def nodes():
        rows = pa.Table.from_batches(held).combine_chunks()
        turns = rows["turns"].combine_chunks()
        turns = turns.chunk(0) if isinstance(turns, pa.ChunkedArray) else turns
        flat = turns.flatten()
        keys = np.frombuffer(b"".join(flat.field(0).to_pylist()), dtype=np.uint64).reshape(-1, 2)
        return part_nodes(rows["part"][0].as_py(), rows["conv_id"].to_numpy(), rows["own"].to_numpy(), np.diff(np.asarray(turns.offsets)).astype(np.int64),
                          keys, flat.field(1).to_numpy())

    for batch in batches:
        parts = batch.column("part").to_numpy()
        cuts = np.r_[0, np.flatnonzero(parts[1:] != parts[:-1]) + 1, len(parts)] if len(parts) else [0]
        for start, end in zip(cuts, cuts[1:]):
            if held and held[-1].column("part")[0].as_py() != parts[start]:
                yield nodes()
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield nodes()


def _end_digests(batches):
    """SHA-256 of each key's members, hashed piece by piece in the given order."""
    key, state = None, None
    for batch in batches:
        for own, members in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if own == key:
                state.update(b",")
            else:
                if key is not None:
                    yield pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [state.hexdigest()]})
                key, state = own, hashlib.sha256()
            state.update(members)
    if key is not None:
        yield pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [state.hexdigest()]})


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """All distinct beginnings of conversations as a tree, with what each shares.

    ``conversations`` has one row per ``conv_id``, with ``turns`` as :func:`ordered_turns` gives them; null
    or no turns is a conversation that ends at the root. Other columns are ignored. Each distinct sequence
    of first turns is a node, named by its depth and its smallest member. No rows give no nodes.

    Conversations are sorted by their turns and cut into parts by range, so neither a common first turn nor
    many equal conversations land in one task. In each part, neighbours are merged by falling shared depth
    (see :func:`merge_neighbours`). Nodes that reach into the next part are added up by the digest of their turns.

    Returns per node ``conv_id, depth, parent_conv_id`` (null at the root), ``n_convs, n_children, n_leaves``
    (childless nodes below it, itself included), ``saved_tokens`` (words that its members need not repeat,
    from its last turn on) and ``ends_sha256`` (SHA-256 of the comma-joined members that end there).
    """
    spark = conversations.sparkSession
    ship_by_value(common, sys.modules[__name__])
    none = F.array().cast("array<struct<key:binary,words:bigint>>")
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.coalesce("turns", none).alias("turns"))
    # The order compares keys before word counts, which equal keys share.
    ranged = stored(spark, rows.repartitionByRange("turns", "conv_id").withColumn("part", F.spark_partition_id()), "sorted-conversations")

    row = F.struct("turns", "conv_id")
    in_order = Window.orderBy("part")
    edges = ranged.groupBy("part").agg(F.min(row).alias("first"), F.max(row).alias("last"))
    neighbours = (edges.select("part", F.array(F.lag("last").over(in_order), F.lead("first").over(in_order)).alias("both"))
                  .select("part", F.explode("both").alias("n")))
    both = ranged.select("part", "conv_id", "turns", F.lit(True).alias("own")).unionByName(
        neighbours.where("n is not null").select("part", "n.conv_id", "n.turns", F.lit(False).alias("own")))
    nodes = stored(spark, both.repartitionByRange("part").sortWithinPartitions("part", "turns", "conv_id").mapInArrow(_forests, NODES), "prefix-nodes")

    over_parts = nodes.where("key is not null")
    digests = (over_parts.where("ends is not null").select("key", "ends", "part").repartition("key").sortWithinPartitions("key", "part")
               .select("key", "ends").mapInArrow(_end_digests, "key binary, ends_sha256 string"))
    numbers = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    whole = over_parts.groupBy("key", "depth", "parent_key").agg(F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in numbers))
    whole = stored(spark, whole.join(digests, "key", "left").na.fill(NO_ENDS, ["ends_sha256"]), "shared-nodes")

    parents = whole.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    names = ["conv_id", "depth", "parent_conv_id", *numbers, "ends_sha256"]
    within = nodes.where("key is null")
    below = within.where("parent_key is not null").drop("parent_conv_id").select("parent_key", *(c for c in names if c != "parent_conv_id"))
    return (within.where("parent_key is null").select(*names)
            .unionByName(below.unionByName(whole.select(*below.columns)).join(parents, "parent_key", "left").select(*names))
            .withColumn("depth", F.col("depth").cast("long")))
