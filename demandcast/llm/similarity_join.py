"""Near-duplicate documents: an exact set-similarity join on word shingles.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least the threshold.  The join is size-aware.  Two small
sets that link share a subset of a fixed size, so small sets are met through
all their subsets of that size.  Large sets have too many; they are met
through inverted lists of their rarest shingles, of which linked sets share
at least one.  The boundary between small and large is the one with the least
cost, given how long the lists of the documents at hand are.

Work stays in proportion to what documents share.  Exact copies count as one,
and lists with the same members are scanned once.  A scan first compares small
parity sketches, which bound the similarity from above and rule out nearly all
chance meetings; only the groups that remain are compared set by set.  Long
lists and large groups are cut into blocks, and each reports its linked
members as a tree instead of all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.llm.components import connected_components
from demandcast.llm.numbering import NUMBER, with_row_numbers
from demandcast.llm.words import mix, shingles, split_words, text_slices
from demandcast.operators.joins import join_small
from demandcast.session import checkpointed

PERCENT = 80
# Sets beyond this size are always large: their subsets would outgrow the texts.
LARGEST_TRIED = 14
# Pairs of sketches compared in the time that it takes to list and sort one key.
PAIRS_PER_KEY = 32
# A key is crowded when it has more than one in so many of all entries.
CROWDED_SHARE = 10_000
KEY_BUCKETS = 1 << 16
FREQUENT_KEPT = 500_000
SHINGLES_AT_ONCE = 4_000_000
BLOCK_MEMBERS = 4_096


def least_shared(size: int, percent: int = PERCENT) -> int:
    """Members that a set of ``size`` shares at least with any set it links to."""
    return -(-size * percent // 100)


def subset_sizes(size: int, small: int, percent: int = PERCENT) -> set[int]:
    """What a small set shares with the partners, up to ``small`` members, that are no smaller than itself."""
    return {least_shared(partner, percent) for partner in range(size, min(small, size * 100 // percent) + 1)}


def largest_small(scans: dict[int, tuple[int, float]], percent: int = PERCENT) -> int:
    """The largest set size to meet through subsets, for the least cost in all.

    ``scans`` gives for each size up to ``LARGEST_TRIED`` the number of sets
    and what scanning their lists costs, in keys.
    """

    def cost(small: int) -> float:
        listed = sum(n * math.comb(size, k) for size, (n, _) in scans.items() for k in subset_sizes(size, small, percent))
        return listed + sum(scan for size, (_, scan) in scans.items() if size * 100 // percent > small)

    return min(range(LARGEST_TRIED + 1), key=cost)


def _sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text, sorted, and where each text's begin (and the end)."""
    hashes, firsts = shingles(split_words(data, offsets))
    n = len(firsts) - 1
    rows = np.repeat(np.arange(n, dtype=np.uint16 if n < 1 << 16 else np.int64), np.diff(firsts))
    order = np.argsort(hashes)
    order = order[np.argsort(rows[order], kind="stable")]
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], np.append(0, np.cumsum(np.bincount(rows[new], minlength=n)))


def _each_set(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows of ``batches``, some at a time, with the sets of their texts."""
    for batch in batches:
        for low, data, offsets in text_slices(batch.column("text")):
            yield batch.slice(low, len(offsets) - 1), *_sets(data, offsets)


def parity_sketch(members: np.ndarray) -> bytes:
    """One bit for every one or two members: whether an odd number of them fall on it.

    Two sketches differ in at most as many bits as the sets differ in members.
    """
    bits = max(64, 1 << int(len(members)).bit_length())
    odd = np.bincount((members & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def set_summaries(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, sign_a, sign_b, sketch, few``: equal sets have equal sizes and signs.

    ``few`` holds the members of sets up to ``LARGEST_TRIED``.
    """

    def summarize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, hashes, firsts in _each_set(batches):
            signs = []
            for salt in (1, 2):
                sums = np.append(np.uint64(0), np.cumsum(mix(hashes + np.uint64(salt))))
                signs.append((sums[firsts[1:]] - sums[firsts[:-1]]).view(np.int64))
            sketches = pa.array([parity_sketch(hashes[a:b]) for a, b in zip(firsts, firsts[1:])], pa.binary())
            few = [hashes[a:b].tobytes() if 0 < b - a <= LARGEST_TRIED else None for a, b in zip(firsts, firsts[1:])]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), *(pa.array(x) for x in (np.diff(firsts), *signs)), sketches, pa.array(few, pa.binary())],
                ["doc_id", "n_shingles", "sign_a", "sign_b", "sketch", "few"],
            )

    schema = "doc_id long, n_shingles long, sign_a long, sign_b long, sketch binary, few binary"
    return docs.mapInArrow(summarize, schema)


def frequent_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that many documents hold, sorted, with their counts; at most ``FREQUENT_KEPT``.

    Each task counts all its documents and reports what it saw three times or
    more.  The counts only order the inverted lists, where any order gives the
    same links, so shingles left out here cost time at most.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def report() -> pa.RecordBatch:
            found, counts = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(found[counts > 2].view(np.int64)), pa.array(counts[counts > 2])], ["shingle", "n"]
            )

        for _, hashes, _ in _each_set(batches):
            held.append(hashes)
            n += len(hashes)
            if n > SHINGLES_AT_ONCE:
                yield report()
                held, n = [], 0
        if held:
            yield report()

    counts = docs.mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "shingle").limit(FREQUENT_KEPT).toArrow()
    found, n = top.column("shingle").to_numpy().view(np.uint64), top.column("n").to_numpy()
    order = np.argsort(found)
    return found[order], n[order]


def _list_lengths(hashes: np.ndarray, frequent: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How many documents hold each shingle; 0 for those not known to be frequent."""
    if not len(frequent):
        return np.zeros(len(hashes), np.int64)
    at = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
    return np.where(frequent[at] == hashes, counts[at], 0)


def scan_costs(sets: DataFrame, known: Broadcast, percent: int = PERCENT) -> dict[int, tuple[int, float]]:
    """For each size up to ``LARGEST_TRIED``, the number of sets and the cost of scanning their lists, in keys.

    ``sets`` has ``n_shingles, few``; ``known`` holds the frequent shingles and their counts.
    """

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("n_shingles").to_numpy(zero_copy_only=False)
            found = []
            for size in np.unique(sizes):
                few = batch.column("few").filter(pa.array(sizes == size))
                members = np.frombuffer(b"".join(few.to_pylist()), np.uint64)
                lengths = np.sort(_list_lengths(members, *known.value).reshape(-1, size))
                others = np.maximum(lengths[:, : size - least_shared(size, percent) + 1] - 1, 0)
                found.append((int(size), len(few), others.size + float(others.sum()) / PAIRS_PER_KEY))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], ["size", "n", "cost"])

    costs = sets.where("few is not null").select("n_shingles", "few").mapInArrow(measure, "size long, n long, cost double")
    return {row.size: (row.n, row.cost) for row in costs.groupBy("size").agg(F.sum("n").alias("n"), F.sum("cost").alias("cost")).collect()}


def _subset_keys(members: np.ndarray, percent: int, small: int) -> set[int]:
    """Hashes of the subsets through which a small set meets every small set it may link to."""
    wanted = subset_sizes(len(members), small, percent)
    return {
        hash((shared, subset)) for shared in wanted for subset in combinations([int(m) for m in members], shared)
    }


def meeting_keys(docs: DataFrame, known: Broadcast, small: int, percent: int = PERCENT) -> DataFrame:
    """``key, doc_id``: documents that link have a key in common.

    ``known`` holds the frequent shingles and their counts; sets of up to
    ``small`` members meet through subsets.
    """

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, hashes, firsts in _each_set(batches):
            ids = part.column("doc_id").to_numpy(zero_copy_only=False)
            sizes = np.diff(firsts)
            rows = np.repeat(np.arange(len(ids)), sizes)
            # Rarest first: shingles that are not known to be frequent, then by count; ties by hash.
            level = np.minimum(_list_lengths(hashes, *known.value), (1 << 40) - 1)
            order = np.argsort((rows << 40) + level, kind="stable")
            place = np.arange(len(hashes)) - firsts[rows]
            shared = -(-sizes * percent // 100)
            # Sets that only small ones can link to need no lists.
            listed = (place <= (sizes - shared)[rows]) & ((sizes * 100 // percent) > small)[rows]
            found, owners = [hashes[order][listed].view(np.int64)], [ids[rows[listed]]]
            for row in np.flatnonzero((sizes > 0) & (sizes <= small)):
                subsets = _subset_keys(hashes[firsts[row] : firsts[row + 1]], percent, small)
                found.append(np.fromiter(subsets, np.int64, len(subsets)))
                owners.append(np.full(len(subsets), ids[row]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(found)), pa.array(np.concatenate(owners))], ["key", "doc_id"]
            )

    return docs.mapInArrow(keys, "key long, doc_id long")


def trees(ids: np.ndarray, linked) -> list[tuple[int, int]]:
    """An edge from each linked id to the smallest of its component; ``linked(one, others)`` flags one's links."""
    waiting = np.arange(len(ids))
    edges = []
    while len(waiting) > 1:
        component, reached, waiting = [], [waiting[0]], waiting[1:]
        while reached:
            component.append(one := reached.pop())
            near = linked(one, waiting)
            reached.extend(waiting[near])
            waiting = waiting[~near]
        if len(component) > 1:
            least = ids[component].min()
            edges += [(int(i), int(least)) for i in ids[component] if i != least]
    return edges


def linked_sets(ids: np.ndarray, members: list[bytes], sizes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Trees over the documents whose sets link."""
    sets = [np.frombuffer(packed, np.uint64) for packed in members]
    tokens, counts = np.unique(np.concatenate(sets), return_counts=True)
    tokens = tokens[counts > 1]
    if not len(tokens):
        return []
    bits = np.zeros((len(sets), -(-len(tokens) // 64) * 8), np.uint8)
    for n, own in enumerate(sets):
        held = np.zeros(bits.shape[1] * 8, bool)
        at = np.minimum(np.searchsorted(tokens, own), len(tokens) - 1)
        held[at[tokens[at] == own]] = True
        bits[n] = np.packbits(held)
    bits = bits.view(np.uint64)

    def linked(one: int, others: np.ndarray) -> np.ndarray:
        shared = np.bitwise_count(bits[others] & bits[one]).sum(axis=1, dtype=np.int64)
        return 100 * shared >= percent * (sizes[others] + sizes[one] - shared)

    return trees(ids, linked)


def possible_links(ids: np.ndarray, sketches: list[bytes], sizes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Trees over documents whose sketches leave a link possible; no link is missed.

    Sketches of two lengths are compared after folding the longer one, which
    keeps its meaning.  Linked sets are never more than one length apart.
    """
    lengths = np.array([len(sketch) for sketch in sketches])
    edges = []
    for length in np.unique(lengths):
        mine = np.flatnonzero((lengths == length) | (lengths == 2 * length))
        longer = lengths[mine] > length
        bits = np.empty((len(mine), length), np.uint8)
        for n, (at, fold) in enumerate(zip(mine, longer)):
            sketch = np.frombuffer(sketches[at], np.uint8)
            bits[n] = sketch[:length] ^ sketch[length:] if fold else sketch
        bits, own = bits.view(np.uint64), sizes[mine]

        def linked(one: int, others: np.ndarray) -> np.ndarray:
            apart = np.bitwise_count(bits[others] ^ bits[one]).sum(axis=1, dtype=np.int64)
            total = own[others] + own[one]
            fits = np.minimum(own[others], own[one]) * 100 >= percent * np.maximum(own[others], own[one])
            return fits & ((100 + percent) * apart <= (100 - percent) * total) & ~(longer[others] & longer[one])

        edges += trees(ids[mine], linked)
    return edges


def compare_groups(groups: DataFrame, find, percent: int) -> DataFrame:
    """Edges ``a, b`` that ``find`` reports inside each group.

    ``groups`` has ``group, members`` (their number), ``doc_id, n_shingles``
    and ``detail``, a set or its sketch.  A group of more than
    ``BLOCK_MEMBERS`` becomes blocks, and each pair of blocks is compared by
    itself.
    """
    blocks = F.ceil(F.col("members") / BLOCK_MEMBERS).cast("int")
    placed = (
        groups.withColumn("own", F.pmod(F.xxhash64("doc_id"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select(
            F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")).alias("group"),
            "doc_id",
            "n_shingles",
            "detail",
        )
    )

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        current = None

        def links() -> pa.RecordBatch:
            ids, sizes, details = zip(*held)
            edges = find(np.array(ids), details, np.array(sizes), percent)
            a, b = zip(*edges) if edges else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        for batch in batches:
            for group, *row in zip(*(column.to_pylist() for column in batch.columns)):
                if group != current:
                    if len(held) > 1:
                        yield links()
                    held, current = [], group
                held.append(row)
        if len(held) > 1:
            yield links()

    return placed.repartition("group").sortWithinPartitions("group").mapInArrow(compare, "a long, b long")


def shared_lists(keys: DataFrame) -> DataFrame:
    """``doc_id, members, group``: each document with the lists it shares, lists of the same members once.

    ``keys`` has ``key, doc_id`` and is read several times.  A window finds
    the length and signature of ordinary lists.  Crowded ones, of which there
    are at most ``CROWDED_SHARE``, are summed inside each task before the
    shuffle, and their entries are then spread over all tasks.
    """
    member = F.xxhash64("doc_id")
    bucketed = keys.withColumn("bucket", F.pmod("key", F.lit(KEY_BUCKETS)))
    buckets = checkpointed(bucketed.groupBy("bucket").agg(F.count(F.lit(1)).alias("entries")))
    most = (buckets.agg(F.sum("entries")).first()[0] or 0) // CROWDED_SHARE + 1
    crowded = (
        bucketed.join(F.broadcast(buckets.where(F.col("entries") > most)), "bucket")
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("all_members"), F.bit_xor(member).alias("all_sign"))
        .where(F.col("all_members") > most)
    )
    spread = F.when(F.col("all_members").isNotNull(), F.pmod(member, F.lit(CROWDED_SHARE)))
    by_key = Window.partitionBy("key", "spread")
    return (
        keys.join(F.broadcast(crowded), "key", "left")
        .withColumn("spread", spread)
        .select(
            "doc_id",
            F.coalesce("all_members", F.count(F.lit(1)).over(by_key)).alias("members"),
            F.coalesce("all_sign", F.bit_xor(member).over(by_key)).alias("sign"),
        )
        .where("members > 1")
        .select("doc_id", "members", F.xxhash64("members", "sign").alias("group"))
        .distinct()
    )


def linked_documents(docs: DataFrame, summaries: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Edges ``a, b`` that connect exactly the documents which links connect.

    ``docs`` has no exact copies; ``summaries`` are those of its documents and maybe others.
    """
    known = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs))
    small = largest_small(scan_costs(summaries, known, percent), percent)
    lists = shared_lists(checkpointed(meeting_keys(docs, known, small, percent)))
    sketches = summaries.select("doc_id", "n_shingles", F.col("sketch").alias("detail"))
    groups = connected_components(compare_groups(lists.join(sketches, "doc_id"), possible_links, percent))
    groups = checkpointed(
        groups.select(F.col("node").alias("doc_id"), F.col("component").alias("group")).withColumn(
            "members", F.count(F.lit(1)).over(Window.partitionBy("group"))
        )
    )

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, hashes, firsts in _each_set(batches):
            sets = pa.array([hashes[a:b].tobytes() for a, b in zip(firsts, firsts[1:])], pa.binary())
            yield rows.drop_columns("text").append_column("n_shingles", pa.array(np.diff(firsts))).append_column("detail", sets)

    schema = "doc_id long, group long, members long, n_shingles long, detail binary"
    sets = join_small(docs, groups, "doc_id").select("doc_id", "group", "members", "text").mapInArrow(pack, schema)
    return compare_groups(sets, linked_sets, percent)


def _components(texts: DataFrame, percent: int) -> DataFrame:
    """:func:`near_duplicates` of documents with distinct ids and without null texts."""
    summaries = checkpointed(set_summaries(texts))
    signs = ["n_shingles", "sign_a", "sign_b"]
    repeated = (
        summaries.where("n_shingles > 0")
        .groupBy(signs)
        .agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    classes = checkpointed(join_small(summaries.drop("sketch", "few"), repeated, signs, "left").withColumn("first", F.coalesce("first", "doc_id")))
    copies = classes.where("first != doc_id or n_shingles = 0").select("doc_id")
    links = linked_documents(join_small(texts, copies, "doc_id", "left_anti"), summaries, percent)
    components = connected_components(links).withColumnRenamed("node", "first")
    return join_small(classes, components, "first", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id")
    )


def _numbered_texts(rows: DataFrame) -> DataFrame:
    return rows.select(F.col(NUMBER).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document; ``docs`` has ``doc_id, text``.

    ``component_id`` is the smallest ``doc_id`` that links reach, the
    document's own included.  Case A-Z does not count.  A text of fewer than
    five words is one shingle; null and blank texts have none and link with
    nothing.  Rows that share a ``doc_id``, or have none, are documents of
    their own and keep a row each.
    """
    rows, distinct = with_row_numbers(docs.select("doc_id", "text"))
    found = _components(_numbered_texts(rows), percent)
    if distinct:
        return found
    names = rows.select(F.col(NUMBER).alias("number"), F.col("doc_id").cast("long").alias("name"))
    found = found.join(names.toDF("doc_id", "own"), "doc_id").join(names.toDF("component_id", "least"), "component_id")
    return found.select(F.col("own").alias("doc_id"), "n_shingles", F.col("least").alias("component_id"))


def one_of_each(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document, the smallest ``doc_id``, of each group that links connect.

    Of repeated rows one stays, unless their text has no words.
    """
    rows, _ = with_row_numbers(docs)
    others = _components(_numbered_texts(rows), percent).where("component_id != doc_id").select(F.col("doc_id").alias(NUMBER))
    return join_small(rows, others, NUMBER, "left_anti").select(*[F.col(f"`{name}`") for name in docs.columns])
