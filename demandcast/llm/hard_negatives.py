"""Hard negatives for contrastive training: rows of another label that score just below an anchor's positives.

Every anchor is searched against all rows.  The anchors of a block form a
minimum spanning tree.  A row's score with an anchor differs from its score
with the parent anchor by at most the length of the edge times the row's norm,
so bounds pass down the tree, and only rows whose bounds reach into a wanted
window of scores are scored again.  Vectors are rounded to whole numbers first,
which makes scores exact and results independent of the order of summation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, fields
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.llm.storage import file_names, new_file, open_file
from demandcast.session import checkpointed

ANCHORS_AT_ONCE = 512
ROWS_AT_ONCE = 4096
NUMBERS_PER_TASK = 8_000_000
# Whole numbers up to here are exact in double precision.
EXACT = 2.0**53
_ANY_SCORE = np.iinfo(np.int64).max
_FOUND = pa.schema([("anchor_id", pa.int64()), ("window", pa.int32()), ("found_id", pa.int64()), ("score", pa.int64())])


@dataclass(frozen=True)
class Anchors:
    """A block of anchors, parents before their children, with the windows of scores wanted for each."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    parents: np.ndarray
    edges: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def dump(self) -> bytes:
        out = BytesIO()
        np.savez(out, **{f.name: getattr(self, f.name) for f in fields(self)})
        return out.getvalue()

    @classmethod
    def load(cls, data: bytes) -> Anchors:
        return cls(**np.load(BytesIO(data)))


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order of the rows, and each one's parent (a place in that order) and distance to it.

    Grows a minimum spanning tree from the first row, its own parent, by
    always adding the row nearest to the tree.
    """
    points = vectors.astype(float)
    squares = (points**2).sum(axis=1)

    def distances(row: int) -> np.ndarray:
        return squares + squares[row] - 2 * (points @ points[row])

    order, nearest, parent = [0], distances(0), np.zeros(len(points), np.int64)
    nearest[0] = np.inf
    for place in range(1, len(points)):
        row = int(np.argmin(nearest))
        order.append(row)
        nearest[row] = np.inf
        closer = distances(row)
        closer[order] = np.inf
        update = closer < nearest
        nearest[update], parent[update] = closer[update], place
    parents = parent[order]
    edges = np.sqrt(((points[order] - points[order][parents]) ** 2).sum(axis=1))
    return np.array(order), parents, edges


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` numbers; shorter ones are filled up with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


class Rows:
    """Rows to search, by ascending id, so that the first of equal scores is the one wanted."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.norms = np.sqrt((self.vectors.astype(float) ** 2).sum(axis=1))

    def search(self, anchors: Anchors, n_best: int, same_label: bool, found: list[list[tuple[np.ndarray, np.ndarray]]]) -> None:
        """Update the best scores and ids ``found`` so far for every window of every anchor."""
        reach = self.norms.max(initial=0) * np.sqrt((anchors.vectors.astype(float) ** 2).sum(axis=1).max())
        number = np.float64 if reach < EXACT else np.int64
        vectors = self.vectors.astype(number)
        bounds: list[tuple[np.ndarray, np.ndarray]] = []
        for place, (anchor_id, label, vector) in enumerate(zip(anchors.ids, anchors.labels, anchors.vectors.astype(number))):
            if place:
                parent = anchors.parents[place]
                # Half a score more makes up for rounding.
                change = anchors.edges[place] * self.norms * (1 + 1e-9) + 0.5
                low, high = bounds[parent][0] - change, bounds[parent][1] + change
            else:
                low, high = np.full(len(self.ids), -np.inf), np.full(len(self.ids), np.inf)
            wanted = np.zeros(len(self.ids), bool)
            for window, (scores, _) in enumerate(found[place]):
                least = scores[-1] if len(scores) == n_best else anchors.lows[place, window]
                wanted |= (high >= least) & (low <= anchors.highs[place, window])
            wanted &= ((self.labels == label) == same_label) & (self.ids != anchor_id)
            # The root is scored whole, and so is an anchor that needs most rows anyway.
            rows = slice(None) if not place or 2 * wanted.sum() > len(wanted) else np.flatnonzero(wanted)
            exact = vectors[rows] @ vector
            low[rows] = high[rows] = exact
            bounds.append((low, high))
            chosen = wanted[rows]
            scores, ids = exact[chosen].astype(np.int64), self.ids[rows][chosen]
            for window, (best, best_ids) in enumerate(found[place]):
                least = best[-1] if len(best) == n_best else anchors.lows[place, window]
                inside = (scores >= least) & (scores <= anchors.highs[place, window])
                if inside.any():
                    all_scores = np.concatenate([best, scores[inside]])
                    all_ids = np.concatenate([best_ids, ids[inside]])
                    first = np.lexsort((all_ids, -all_scores))[:n_best]
                    found[place][window] = all_scores[first], all_ids[first]


def _write_anchors(anchors: DataFrame, folder: str, width: int) -> None:
    """Store anchors with their wanted windows in blocks; near ones mostly share a block.

    Anchors are dealt by the signs of their first components, then by id.
    """
    signs = F.transform(F.slice("vector", 1, 16), lambda x: (x < 0).cast("int"))
    rows = anchors.withColumn("signs", signs).repartitionByRange("signs", "id").sortWithinPartitions("signs", "id")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, n_blocks, held = TaskContext.get().partitionId(), 0, None

        def store(rows: pa.Table) -> None:
            nonlocal n_blocks
            rows = rows.combine_chunks().to_batches()[0]
            vectors = _matrix(rows.column("vector"), width)
            order, parents, edges = spanning_tree(vectors)
            n_windows = max(1, max(rows.column("lows").value_lengths().to_pylist()))
            # A window that an anchor does not have holds no score.
            lows = np.full((len(order), n_windows), _ANY_SCORE)
            highs = -lows
            for place, row in enumerate(order.tolist()):
                for name, out in (("lows", lows), ("highs", highs)):
                    values = rows.column(name)[row].as_py()
                    out[place, : len(values)] = values
            ids, labels = (rows.column(name).to_numpy(zero_copy_only=False)[order] for name in ("id", "label"))
            with new_file(folder, f"anchors-{part:05d}-{n_blocks:05d}.npz") as out:
                out.write(Anchors(ids, labels, vectors[order], parents, edges, lows, highs).dump())
            n_blocks += 1

        for batch in batches:
            new = pa.Table.from_batches([batch])
            held = new if held is None else pa.concat_tables([held, new])
            while len(held) >= ANCHORS_AT_ONCE:
                store(held.slice(0, ANCHORS_AT_ONCE))
                held = held.slice(ANCHORS_AT_ONCE)
        if held is not None and len(held):
            store(held)
        yield pa.RecordBatch.from_pydict({"n_blocks": pa.array([n_blocks], pa.int64())})

    rows.select("id", "label", "vector", "lows", "highs").mapInArrow(write, "n_blocks long").agg(F.sum("n_blocks")).first()


def _search_partition(
    folder: str, width: int, n_best: int, same_label: bool
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = []
        for batch in batches:
            ids, labels = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("id", "label"))
            vectors = _matrix(batch.column("vector"), width)
            for low in range(0, len(ids), ROWS_AT_ONCE):
                part = slice(low, low + ROWS_AT_ONCE)
                blocks.append(Rows(ids[part], labels[part], vectors[part]))
        for name in file_names(folder) if blocks else []:
            with open_file(folder, name) as source:
                anchors = Anchors.load(source.read())
            nothing = (np.empty(0, np.int64), np.empty(0, np.int64))
            found = [[nothing] * anchors.lows.shape[1] for _ in anchors.ids]
            for rows in blocks:
                rows.search(anchors, n_best, same_label, found)
            out = [
                (anchor_id, window, found_id, score)
                for anchor_id, windows in zip(anchors.ids.tolist(), found)
                for window, (scores, ids) in enumerate(windows)
                for found_id, score in zip(ids.tolist(), scores.tolist())
            ]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), _FOUND)], schema=_FOUND)

    return search


def _best(rows: DataFrame, anchors: DataFrame, folder: str, width: int, n_best: int, same_label: bool) -> DataFrame:
    """The ``n_best`` rows in every window of every anchor, ranked from 1, over all tasks."""
    _write_anchors(anchors, folder, width)
    found = rows.mapInArrow(
        _search_partition(folder, width, n_best, same_label), "anchor_id long, window int, found_id long, score long"
    )
    by_score = Window.partitionBy("anchor_id", "window").orderBy(F.col("score").desc(), "found_id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= n_best)


def mine_hard_negatives(
    embeddings: DataFrame,
    folder: str,
    key: str = "vec_id",
    vector: str = "embedding",
    scale: int = 256,
    anchor_every: int = 50,
    n_positives: int = 5,
    n_negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
) -> DataFrame:
    """The highest-scoring rows of other labels within ``percent`` of each positive's score.

    Anchors are the rows whose key is divisible by ``anchor_every``; an
    anchor's positives are its ``n_positives`` best other rows of its label.
    Components count as ``floor(scale * x)`` and scores are inner products;
    ties go to the smaller key.  ``folder`` takes the anchors' search trees.

    Rows without key, label or vector, or with a component that is null or
    not finite, take no part.  Of rows with one key, the smallest by label and
    vector counts.  Shorter vectors count as filled up with zeros.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``; an empty table gives none.
    """
    spark = embeddings.sparkSession
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    clean = (
        embeddings.where(F.col(key).isNotNull() & F.col("label").isNotNull() & F.col(vector).isNotNull() & usable)
        .groupBy(F.col(key).cast("long").alias("id"))
        .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"))).alias("row"))
        .select("id", "row.label", "row.vector")
    )
    rows = checkpointed(clean)
    width, n_numbers = rows.agg(F.max(F.size("vector")), F.sum(F.size("vector"))).first()
    width = max(1, width or 0)
    rows = rows.repartition(max(spark.sparkContext.defaultParallelism, (n_numbers or 0) // NUMBERS_PER_TASK + 1))

    anchors = rows.where(F.col("id") % anchor_every == 0)
    any_score = anchors.withColumns({"lows": F.array(F.lit(-_ANY_SCORE)), "highs": F.array(F.lit(_ANY_SCORE))})
    positives = checkpointed(_best(rows, any_score, f"{folder}/all_scores", width, n_positives, True))

    low, high = percent
    windows = positives.groupBy(F.col("anchor_id").alias("id")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "score"))), lambda p: p["score"]).alias("scores")
    )
    # The least and the largest whole score inside the window.
    windows = windows.select(
        "id",
        F.transform("scores", lambda s: F.ceil(low * s / F.lit(100).cast("decimal(20,0)")).cast("long")).alias("lows"),
        F.transform("scores", lambda s: F.floor(high * s / F.lit(100).cast("decimal(20,0)")).cast("long")).alias("highs"),
    )
    negatives = _best(rows, anchors.join(windows, "id"), f"{folder}/below_positives", width, n_negatives, False)
    return positives.select(
        "anchor_id",
        F.col("found_id").alias("positive_id"),
        (F.col("rank") - 1).alias("window"),
        F.col("score").alias("positive_score"),
    ).join(negatives, ["anchor_id", "window"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("found_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
