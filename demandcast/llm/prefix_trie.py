"""Trie of conversation prefixes: what conversations share when each common prefix is processed once.

Conversations are sorted by the digests of their turns, so that all members of
a prefix lie in a row, and cut into shards.  A shard's trie is a sequence of
balanced parentheses: a search over blocks of least excess finds where each
prefix closes, which delimits its subtree, and cumulative arrays over the
opening parentheses then give every subtree's members, leaves and savings.

Only the prefixes on a shard's first and last path, its spines, can go on in a
neighbouring shard.  Their open counts are handed on as at most two paths per
shard and merged in the same way, group by group of neighbours.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.words import string_bytes
from demandcast.operators.joins import join_small
from demandcast.session import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
DIGEST_BYTES = 16
SHARD_TURNS = 500_000
# Neighbours merged at once, and rows that a task can number, as powers of two.
MERGE_BITS = 6
PLACE_BITS = 40
ENDS_AT_ONCE = 100_000
NO_ENDS = hashlib.sha256(b"").hexdigest()
_NONE_YET = np.iinfo(np.int64).max

COUNTS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
_SCHEMA = pa.schema(
    [("kind", pa.string())]
    + [(name, pa.int64()) for name in COUNTS]
    + [("ends_sha256", pa.string()), ("key", pa.binary()), ("parent_key", pa.binary())]
    + [("place", pa.int64()), ("path", pa.binary()), ("open_counts", pa.binary()), ("ends", pa.string())]
)
_COLUMNS = (
    f"kind string, {', '.join(f'{name} long' for name in COUNTS)}, ends_sha256 string, key binary, parent_key binary, "
    "place long, path binary, open_counts binary, ends string"
)


def find_close(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """The closing parenthesis of each opening one: the first place behind it with a smaller excess.

    ``excess`` counts the parentheses open after each place.  Blocks that
    double in size keep their least excess.  The search climbs from block to
    larger block until one holds a smaller excess, then descends into it.
    """
    blocks = [excess]
    while len(blocks[-1]) > 1:
        blocks[-1] = np.append(blocks[-1], [_NONE_YET] * (len(blocks[-1]) % 2))
        blocks.append(blocks[-1].reshape(-1, 2).min(axis=1))
    at, wanted = opens + 1, excess[opens]
    height, climbing = np.full(len(opens), len(blocks) - 1), np.ones(len(opens), bool)
    for level, least in enumerate(blocks[:-1]):
        # The left block of a pair is looked at as part of the block above.
        right = np.flatnonzero(climbing & (at % 2 == 1))
        found = least[at[right]] < wanted[right]
        height[right[found]], climbing[right[found]] = level, False
        at[right[~found]] += 1
        at[climbing] //= 2
    for level in range(len(blocks) - 1, 0, -1):
        down = np.flatnonzero(height == level)
        left = 2 * at[down]
        at[down] = left + (blocks[level - 1][left] >= wanted[down])
        height[down] = level - 1
    return at


@dataclass
class Paths:
    """Sorted paths with what is counted on them so far.

    ``digests`` and ``words`` list the turns of all paths in a row, ``depths``
    how many each path has.  Each entry counts something at one prefix, given
    by its path and depth: ``sums`` holds members, leaves, saved tokens and
    children, ``least`` the smallest member.
    """

    digests: np.ndarray
    words: np.ndarray
    depths: np.ndarray
    entry_paths: np.ndarray
    entry_depths: np.ndarray
    sums: np.ndarray
    least: np.ndarray

    def path(self, n: int) -> bytes:
        low = int(self.depths[:n].sum())
        return self.digests[low : low + self.depths[n]].tobytes()


def prefix_keys(path: bytes) -> list[bytes]:
    """A short name of every prefix of a path, the empty one first."""
    running = hashlib.md5(usedforsecurity=False)
    keys = [running.digest()]
    for low in range(0, len(path), DIGEST_BYTES):
        running.update(path[low : low + DIGEST_BYTES])
        keys.append(running.digest())
    return keys


class Trie:
    """Counts of every prefix of sorted paths; ``edges`` says that neighbours may continue the spines."""

    def __init__(self, paths: Paths, edges: bool) -> None:
        self.paths, depths = paths, paths.depths
        firsts = np.cumsum(depths) - depths
        # A path opens what it does not share with the one before; the first opens the root too.
        shared = np.append(-1, self._shared(firsts))
        opened = depths - shared
        self.created, n = np.cumsum(opened), int(opened.sum())
        owner = np.repeat(np.arange(len(depths)), opened)
        self.depth = np.arange(n) - np.repeat(self.created - opened - shared - 1, opened)
        self.words = np.where(self.depth > 0, np.append(paths.words, 0)[firsts[owner] + self.depth - 1], 0)
        self.by_depth = np.argsort(self.depth, kind="stable")
        self._places = self.depth[self.by_depth] * n + self.by_depth
        self.parent = np.append(-1, self.node_at(owner[1:], self.depth[1:] - 1))
        counts = np.stack([opened, np.append(depths[:-1] - shared[1:], depths[-1] + 1)], axis=1).ravel()
        parentheses = np.repeat(np.tile([1, -1], len(depths)), counts)
        opens = np.flatnonzero(parentheses > 0)
        closes = find_close(np.cumsum(parentheses), opens)
        self.behind = np.arange(n) + (closes - opens + 1) // 2

        self.is_spine = np.zeros(n, bool)
        if edges:
            self.is_spine[: depths[0] + 1] = True
            self.is_spine[self.path_nodes(len(depths) - 1)] = True
        at = self.node_at(paths.entry_paths, paths.entry_depths)
        convs, leaves, saved, children = (np.zeros(n, np.int64) for _ in range(4))
        for counted, values in zip((convs, leaves, saved, children), paths.sums.T):
            np.add.at(counted, at, values)
        self.n_convs = self._subtree(convs)
        leaves += (closes == opens + 1) & (children == 0) & ~self.is_spine
        saved += np.where(self.is_spine, 0, (self.n_convs - 1) * self.words)
        self.n_leaves, self.saved_tokens = self._subtree(leaves), self._subtree(saved)
        self.n_children = children + np.bincount(self.parent[1:], minlength=n)
        self._own_least = np.full(n, _NONE_YET)
        np.minimum.at(self._own_least, at, paths.least)
        self.conv_id = self._own_least.copy()
        bounds = np.searchsorted(self.depth[self.by_depth], np.arange(1, int(self.depth.max()) + 2))
        for low, high in zip(bounds[-2::-1], bounds[:0:-1]):
            nodes = self.by_depth[low:high]
            np.minimum.at(self.conv_id, self.parent[nodes], self.conv_id[nodes])

    def _shared(self, firsts: np.ndarray) -> np.ndarray:
        """How many turns each path but the first has in common with the one before it."""
        depths, digests = self.paths.depths, self.paths.digests
        compared = np.minimum(depths[:-1], depths[1:])
        starts = np.cumsum(compared) - compared
        step = np.arange(compared.sum()) - np.repeat(starts, compared)
        before, behind = np.repeat(firsts[:-1], compared) + step, np.repeat(firsts[1:], compared) + step
        differing = np.flatnonzero((digests[before] != digests[behind]).any(axis=1))
        differing = np.append(differing, len(step))
        return np.minimum(differing[np.searchsorted(differing, starts)] - starts, compared)

    def _subtree(self, values: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(values))
        return sums[self.behind] - sums[:-1]

    def node_at(self, path: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """The node of a path's prefix: the last one of that depth opened up to that path."""
        return self.by_depth[np.searchsorted(self._places, depth * len(self.depth) + self.created[path]) - 1]

    def path_nodes(self, path: int) -> np.ndarray:
        depths = np.arange(self.paths.depths[path] + 1)
        return self.node_at(np.full(len(depths), path), depths)

    def spines(self) -> Iterator[tuple[bytes, np.ndarray]]:
        """The first and the last path with the counts that stay open on them; shared prefixes come once."""
        whole = np.flatnonzero(~self.is_spine)
        least = self._own_least.copy()
        np.minimum.at(least, self.parent[whole], self.conv_id[whole])
        sums = np.stack([self.n_convs, self.n_leaves, self.saved_tokens, self.n_children], axis=1)
        spine = np.flatnonzero(self.is_spine)[1:]
        own = sums.copy()
        for column in range(3):
            np.subtract.at(own[:, column], self.parent[spine], sums[spine, column])
        np.subtract.at(own[:, 3], self.parent[spine], 1)
        given = np.zeros(len(self.depth), bool)
        for path in (0, len(self.paths.depths) - 1):
            nodes = self.path_nodes(path)
            new = nodes[~given[nodes]]
            if len(new):
                given[new] = True
                table = np.zeros((len(nodes), 6), np.int64)
                table[:, 0], table[:, 5] = self.words[nodes], _NONE_YET
                table[self.depth[new], 1:5], table[self.depth[new], 5] = own[new], least[new]
                yield self.paths.path(path), table

    def rows(self, ends: dict[int, str] | None, keys: dict[int, bytes]) -> pa.RecordBatch:
        """Finished prefixes as a record batch; without ``ends``, their keys say where to look these up."""
        nodes = np.flatnonzero(~self.is_spine)
        parents = self.parent[nodes]
        unknown = (parents < 0) | self.is_spine[parents]
        columns = {
            "kind": ["node"] * len(nodes),
            "conv_id": self.conv_id[nodes],
            "depth": self.depth[nodes],
            "parent_conv_id": pa.array(self.conv_id[parents], mask=unknown),
            "n_convs": self.n_convs[nodes],
            "n_children": self.n_children[nodes],
            "n_leaves": self.n_leaves[nodes],
            "saved_tokens": self.saved_tokens[nodes],
            "parent_key": [keys[p] if u and p >= 0 else None for p, u in zip(parents.tolist(), unknown.tolist())],
        }
        if ends is None:
            columns["key"] = [keys[node] for node in nodes.tolist()]
        else:
            columns["ends_sha256"] = [ends.get(node, NO_ENDS) for node in nodes.tolist()]
        return _batch(columns, len(nodes))


def _array(values, kind: pa.DataType) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values, kind)


def _batch(columns: dict, n_rows: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [_array(columns[f.name], f.type) if f.name in columns else pa.nulls(n_rows, f.type) for f in _SCHEMA],
        schema=_SCHEMA,
    )


def merge_spines(spines: list[tuple[bytes, np.ndarray]], edges: bool) -> tuple[pa.RecordBatch, list[tuple[bytes, np.ndarray]]]:
    """Merge the spines of neighbouring shards, in order: finished prefixes, and what stays open."""
    tables = [table for _, table in spines]
    depths = np.array([len(table) - 1 for table in tables])
    entries = np.concatenate(tables)
    entry_depths = np.concatenate([np.arange(len(table)) for table in tables])
    paths = Paths(
        np.frombuffer(b"".join(path for path, _ in spines), np.uint8).reshape(-1, DIGEST_BYTES),
        entries[entry_depths > 0, 0],
        depths,
        np.repeat(np.arange(len(tables)), depths + 1),
        entry_depths,
        entries[:, 1:5],
        entries[:, 5],
    )
    trie = Trie(paths, edges)
    keys = {}
    for number, (path, _) in enumerate(spines):
        keys |= zip(trie.path_nodes(number).tolist(), prefix_keys(path))
    return trie.rows(None, keys), list(trie.spines()) if edges else []


def _shard(rows: pa.Table, place: int) -> tuple[list[pa.RecordBatch], list[tuple[bytes, np.ndarray]]]:
    """One shard's finished prefixes, the members that end on its spines, and the spines."""
    ids = rows["conv_id"].to_numpy()
    digests, offsets = string_bytes(rows["path"].combine_chunks().cast(pa.binary()))
    depths, numbers = np.diff(offsets) // DIGEST_BYTES, np.arange(len(ids))
    words = rows["words"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    sums = np.zeros((len(ids), 4), np.int64)
    sums[:, 0] = 1
    trie = Trie(Paths(digests.reshape(-1, DIGEST_BYTES), words, depths, numbers, depths, sums, ids), True)
    keys = {}
    for path in (0, len(ids) - 1):
        keys |= zip(trie.path_nodes(path).tolist(), prefix_keys(trie.paths.path(path)))
    ended = trie.node_at(numbers, depths)
    runs = np.append(np.flatnonzero(np.diff(ended, prepend=-1)), len(ids)).tolist()
    ends, open_ends = {}, {"kind": [], "key": [], "place": [], "ends": []}
    for low, high in zip(runs, runs[1:]):
        node = int(ended[low])
        if not trie.is_spine[node]:
            ends[node] = hashlib.sha256(",".join(map(str, ids[low:high].tolist())).encode()).hexdigest()
            continue
        for start in range(low, high, ENDS_AT_ONCE):
            text = ",".join(map(str, ids[start : min(high, start + ENDS_AT_ONCE)].tolist()))
            for name, value in zip(open_ends, ("ends", keys[node], place + start, text)):
                open_ends[name].append(value)
    return [trie.rows(ends, keys), _batch(open_ends, len(open_ends["key"]))], list(trie.spines())


def _spine_rows(spines: list[tuple[bytes, np.ndarray]], place: int) -> pa.RecordBatch:
    columns = {
        "kind": ["spine"] * len(spines),
        "place": [place + n for n in range(len(spines))],
        "path": [path for path, _ in spines],
        "open_counts": [table.tobytes() for _, table in spines],
    }
    return _batch(columns, len(spines))


def _fold_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut a partition's sorted conversations into shards and merge their spines."""
    first = TaskContext.get().partitionId() << PLACE_BITS
    spines, held, n_turns, n_rows = [], [], 0, 0

    def shard() -> Iterator[pa.RecordBatch]:
        nonlocal held, n_turns, n_rows
        table = pa.Table.from_batches(held)
        finished, open_spines = _shard(table, first + n_rows)
        held, n_turns, n_rows = [], 0, n_rows + len(table)
        spines.extend(open_spines)
        yield from finished

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            n_turns += len(batch.column("words").flatten())
            if n_turns >= SHARD_TURNS:
                yield from shard()
    if held:
        yield from shard()
    if len(spines) > 2:
        finished, spines = merge_spines(spines, True)
        yield finished
    yield _spine_rows(spines, first)


def _merge_neighbours(edges: bool) -> Callable[[pa.Table], pa.Table]:
    """Merges the spine rows of one group; ``edges`` says whether there are further groups."""

    def merged(rows: pa.Table) -> pa.Table:
        ordered = rows.sort_by("place")
        tables = [np.frombuffer(counts, np.int64).reshape(-1, 6) for counts in ordered["open_counts"].to_pylist()]
        finished, still_open = merge_spines(list(zip(ordered["path"].to_pylist(), tables)), edges)
        return pa.Table.from_batches([finished, _spine_rows(still_open, ordered["place"][0].as_py())])

    return merged


def _end_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest the members ending at each prefix from parts sorted by key and place, one part at a time."""
    schema = pa.schema([("key", pa.binary()), ("ends_sha256", pa.string())])
    current, running = None, None
    for batch in batches:
        for key, ends in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
            if key != current:
                if running:
                    yield pa.RecordBatch.from_pydict({"key": [current], "ends_sha256": [running.hexdigest()]}, schema)
                current, running = key, hashlib.sha256(ends.encode())
            else:
                running.update(b"," + ends.encode())
    if running:
        yield pa.RecordBatch.from_pydict({"key": [current], "ends_sha256": [running.hexdigest()]}, schema)


def sorted_paths(turns: DataFrame, conversations: DataFrame | None, key: str) -> DataFrame:
    """``conv_id, path, words`` per conversation, sorted and range-partitioned by path, then id."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * DIGEST_BYTES)
    turn = F.struct(F.col("turn"), digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).alias("words"))
    rows = turns.select(F.col(key).cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.union(conversations.select(F.col(key).cast("long"), F.lit(None).cast(rows.schema["turn"].dataType)))
    grouped = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    paths = grouped.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.words").alias("words"))
    return paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id") -> DataFrame:
    """One row per distinct prefix of conversations, from the empty one on.

    ``turns`` has the key, ``turn``, ``role`` and ``text``; turns are ordered
    by ``turn`` (null first), ties by content, and repeated rows stay.  Null
    roles and texts count as empty.  ``conversations`` may list further keys,
    so that conversations without turns count.  Turns without a key are left
    out; without any conversation there is no row.

    Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (words not
    processed again when each prefix of the subtree is processed once) and
    ``ends_sha256`` over the ids of the conversations that end there.

    A conversation takes part as 16 bytes and a word count per turn, all in
    one row.  However many conversations are equal, they are spread over
    tasks; only the digest over their ids is taken in one, part by part.
    """
    found = checkpointed(sorted_paths(turns, conversations, key).mapInArrow(_fold_partition, _COLUMNS))
    spines = found.where("kind = 'spine'")
    merged = found.where("kind = 'node' and key is not null")
    last_place = spines.agg(F.max("place")).first()[0] or 0
    bits, edges = PLACE_BITS, True
    while edges:
        bits += MERGE_BITS
        edges = last_place >> bits > 0
        neighbours = spines.groupBy(F.shiftright("place", bits).alias("neighbours"))
        level = checkpointed(neighbours.applyInArrow(_merge_neighbours(edges), _COLUMNS))
        merged, spines = merged.union(level.where("kind = 'node'")), level.where("kind = 'spine'")
    parts = found.where("kind = 'ends'").select("key", "place", "ends")
    digests = parts.repartition("key").sortWithinPartitions("key", "place").mapInArrow(_end_digests, "key binary, ends_sha256 string")
    merged = checkpointed(
        merged.drop("ends_sha256").join(digests, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS)))
    )
    columns = [*COUNTS, "ends_sha256"]
    nodes = found.where("kind = 'node' and key is null").select(*columns, "parent_key").union(merged.select(*columns, "parent_key"))
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent"))
    below_spines = join_small(nodes.where("parent_key is not null").drop("parent_conv_id"), parents, "parent_key", "left")
    below_spines = below_spines.withColumnRenamed("_parent", "parent_conv_id")
    return nodes.where("parent_key is null").select(*columns).union(below_spines.select(*columns))
