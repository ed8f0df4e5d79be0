"""Mix document sources to target weights.

Targets are in words.  Each source's documents are dealt into hash-permuted
blocks; whole blocks fill a source's quota, and one block per source is cut
at document level so that the quota is met closely.  The block quotas are
then divided among output shards by a splitting tree: every node sends half
of its blocks to each child, drawing how many come from which source without
replacement (a multivariate hypergeometric draw), so each shard holds the
mixture's proportions up to chance and no block is lost or doubled.

Everything runs as DataFrame operations over per-block and per-source sums.
The tree draws counts, never single blocks, and its nodes spread over tasks as
they multiply, so no task passes all blocks of the mixture or of one source.
Draws come from hashes of ids, so a rerun gives the same mixture.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.operators.joins import join_small
from demandcast.session import checkpointed

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLOCKS_PER_SPAN = 1024
# Levels of the splitting tree between two spreadings of its nodes over tasks.
LEVELS_PER_SPREAD = 8


@dataclass(frozen=True)
class MixtureConfig:
    """How much of each source the mixture takes.

    ``weights`` repeat over the sources in code-point order, the null source
    last.  The mixture holds ``total_ratio`` times all words; no source gives
    more than ``max_repeats`` times its own.  A block holds about
    ``block_docs`` documents, an output shard about ``shard_words`` words.
    """

    weights: tuple[float, ...] = (5, 2, 1)
    total_ratio: float = 1.5
    max_repeats: int = 2
    block_docs: int = 256
    shard_words: int = 1 << 20
    seed: int = 17


def word_count(text: Column) -> Column:
    """Number of white-space separated words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, config: MixtureConfig = MixtureConfig()) -> DataFrame:
    """Words to take per source: ``source, source_size, n_docs, rank, target``.

    ``sizes`` has ``source`` and ``size``.  A source whose share by weight
    exceeds ``max_repeats`` times its size stops there, and the excess is
    shared by weight among the others until none is above.  Sorted by words
    per weight at their limit, the limited sources come first, so one pass of
    running sums finds them all.
    """
    everything = Window.partitionBy()
    by_limit = Window.orderBy("full_at", "rank").rowsBetween(Window.unboundedPreceding, -1)
    weights = F.array(*[F.lit(float(w)) for w in config.weights])
    position = (F.pmod(F.col("rank") - 1, F.lit(len(config.weights))) + 1).cast("int")
    below = lambda name: F.coalesce(F.sum(name).over(by_limit), F.lit(0.0))
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
        .withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
        .withColumn("weight", F.element_at(weights, position))
        .withColumn("limit", F.col("source_size") * float(config.max_repeats))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn(
            "level",
            (F.sum("source_size").over(everything) * config.total_ratio - below("limit"))
            / (F.sum("weight").over(everything) - below("weight")),
        )
        .withColumn("order", F.row_number().over(Window.orderBy("full_at", "rank")))
        .withColumn("open", F.when(F.col("full_at") > F.col("level"), F.struct("order", "level")))
        .withColumn("level", F.min("open").over(everything)["level"])
        .withColumn("target", F.least("limit", F.coalesce(F.col("weight") * F.col("level"), F.col("limit"))))
        .select("source", "source_size", "n_docs", "rank", "target")
    )


def halve_quotas(nodes: DataFrame, seed: int) -> DataFrame:
    """Split every node of the tree in two; ``nodes`` has ``node, first, quota``.

    ``quota`` is an array of blocks per source and ``first`` the number of
    each source's first block.  The left child takes half of all blocks, in
    shares drawn without replacement: source by source, a hypergeometric count
    out of the places and blocks that are left.  A count is drawn from the
    weights of the possible ones, each found from the one before.  Only counts
    within ten standard deviations are weighed; the others are rarer than a
    double can tell from never.
    """
    spread = """named_struct(
        'mean', 1D * s.places * k / greatest(s.blocks, 1L),
        'reach', 10D + 10D * sqrt(1D * s.places * k / greatest(s.blocks, 1L)
            * (s.blocks - k) / greatest(s.blocks, 1L) * (s.blocks - s.places) / greatest(s.blocks, 1L)))"""
    bounds = """named_struct(
        'low', greatest(0L, s.places + k - s.blocks, floor(d.mean - d.reach)),
        'high', least(k, s.places, ceil(d.mean + d.reach)))"""
    chance = f"shiftrightunsigned(xxhash64({seed}L, node, s.i, x), 11) * 1.1102230246251565E-16D"
    count = f"""aggregate(
        sequence(b.low, b.high),
        named_struct('weight', 1D, 'total', 0D, 'count', b.low),
        (t, x) -> named_struct(
            'weight', t.weight * (k - x) * (s.places - x) / ((x + 1D) * (s.blocks - k - s.places + x + 1L)),
            'total', t.total + t.weight,
            'count', if({chance} * (t.total + t.weight) < t.weight, x, t.count)),
        t -> t.count)"""
    left = f"""aggregate(
        quota,
        named_struct('i', 0L, 'places', total div 2L, 'blocks', total, 'out', cast(array() as array<bigint>)),
        (s, k) -> element_at(transform(transform(transform(array({spread}), d -> {bounds}), b -> {count}), n -> named_struct(
            'i', s.i + 1L, 'places', s.places - n, 'blocks', s.blocks - k, 'out', concat(s.out, array(n)))), 1),
        s -> s.out)"""
    return (
        nodes.withColumn("total", F.expr("aggregate(quota, 0L, (a, k) -> a + k)"))
        .withColumn("left", F.expr(left))
        .select(
            F.expr(
                """inline(array(
                    named_struct('node', node * 2L, 'first', first, 'quota', left),
                    named_struct('node', node * 2L + 1L, 'first', zip_with(first, left, (a, b) -> a + b),
                        'quota', zip_with(quota, left, (a, b) -> a - b))))"""
            )
        )
    )


def split_quotas(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """Divide block quotas among ``2 ** levels`` shards: ``shard, rank, first, quota``.

    ``quotas`` has one row with ``quota``, an array of blocks per source.  A
    shard gets the ``quota`` blocks from number ``first`` on of each source.
    """
    tasks = int(quotas.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    nodes = quotas.select(F.lit(0).cast("long").alias("node"), F.expr("transform(quota, k -> 0L)").alias("first"), "quota")
    for level in range(levels):
        if level and level % LEVELS_PER_SPREAD == 0:
            nodes = nodes.repartition(tasks, "node")
        nodes = halve_quotas(nodes, seed)
    return nodes.select(F.col("node").alias("shard"), F.posexplode(F.arrays_zip("first", "quota")).alias("position", "own")).select(
        "shard", (F.col("position") + 1).alias("rank"), "own.*"
    )


def _with_places(blocks: DataFrame) -> DataFrame:
    """Add what comes before each block in its source, and ``n_blocks``, the source's number of blocks.

    ``begin`` counts words, ``place`` blocks and ``filled_place`` blocks with
    words.  Spans of blocks are summed first, so that no task has to pass all
    blocks of a large source.
    """
    counted = blocks.withColumns(
        {
            "begin": F.col("words"),
            "place": F.lit(1).cast("long"),
            "filled_place": (F.col("words") > 0).cast("long"),
            "span": F.floor(F.col("block") / BLOCKS_PER_SPAN),
        }
    )
    sums = ["begin", "place", "filled_place"]

    def before(name: str, keys: list[str], order: str) -> Column:
        earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(name).over(earlier), F.lit(0))

    spans = (
        counted.groupBy("rank", "span")
        .agg(*[F.sum(name).alias(name) for name in sums])
        .select(
            "rank",
            "span",
            F.sum("place").over(Window.partitionBy("rank")).alias("n_blocks"),
            *[before(name, ["rank"], "span").alias(f"{name}_of_span") for name in sums],
        )
    )
    placed = counted.withColumns({name: before(name, ["rank", "span"], "block") for name in sums})
    placed = join_small(placed, spans, ["rank", "span"])
    return placed.withColumns({name: F.col(name) + F.col(f"{name}_of_span") for name in sums})


def _block(seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.greatest(F.lit(1), F.ceil(F.col("n_docs") / F.col("block_docs"))))


@dataclass(frozen=True)
class Mixture:
    """A drawn mixture: small tables that say what is taken of each document."""

    config: MixtureConfig
    sources: DataFrame
    blocks: DataFrame
    picks: DataFrame

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add ``source_size, target, shards`` to rows with ``doc_id, source``.

        ``shards`` names the output shard of each copy taken, so its length is
        the number of copies.  Only the small tables move when they fit a
        broadcast; the rows of ``docs`` are neither shuffled nor dropped.
        """
        own = self.sources.select(
            F.col("source").alias("_source"), "source_size", "target", "n_docs", F.lit(self.config.block_docs).alias("block_docs")
        )
        placed = join_small(docs, own, F.col("source").eqNullSafe(F.col("_source")), "left")
        placed = placed.withColumn("_block", _block(self.config.seed))
        blocks = self.blocks.select(F.col("source").alias("_bs"), F.col("block").alias("_bb"), "whole", "cut_shard")
        placed = join_small(
            placed, blocks, F.col("source").eqNullSafe(F.col("_bs")) & (F.col("_block") == F.col("_bb")), "left"
        )
        picks = self.picks.select(F.col("source").alias("_ps"), F.col("doc_id").alias("_pd"), F.lit(True).alias("_picked"))
        placed = join_small(
            placed, picks, F.col("doc_id").eqNullSafe(F.col("_pd")) & F.col("source").eqNullSafe(F.col("_ps")), "left"
        )
        shards = F.when(F.col("_picked"), F.concat("whole", F.array("cut_shard"))).otherwise(F.col("whole"))
        return placed.withColumn("shards", shards).drop(
            "_source", "_block", "_bs", "_bb", "_ps", "_pd", "_picked", "n_docs", "block_docs", "whole", "cut_shard"
        )


def draw_mixture(sizes: DataFrame, config: MixtureConfig = MixtureConfig()) -> Mixture:
    """Decide how often each document is taken and into which shard each copy goes.

    ``sizes`` has ``doc_id, source, size`` and is read several times, so pass
    a written or checkpointed table.  Null sources form one source; documents
    without words are never drawn through the cut block; rows that repeat a
    ``doc_id`` within a source share one decision.
    """
    sources = checkpointed(source_targets(sizes, config))
    own = sources.select(
        F.col("source").alias("_source"), "rank", "n_docs", "source_size", "target", F.lit(config.block_docs).alias("block_docs")
    )
    placed = join_small(sizes, own, F.col("source").eqNullSafe(F.col("_source"))).withColumn("block", _block(config.seed))

    # Whole passes over the source, then blocks in order until the rest of the target is used up.
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    partly = (F.col("words") > 0) & (F.col("begin") < F.col("rest"))
    fits = F.col("begin") + F.col("words") <= F.col("rest")
    blocks = checkpointed(
        placed.groupBy("source", "rank", "source_size", "target", "block").agg(F.sum("size").alias("words"))
    )
    blocks = checkpointed(
        _with_places(blocks)
        .withColumn("passes", passes)
        .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
        .withColumn("copies", F.col("passes") + F.when(partly & fits, 1).otherwise(0))
        .withColumn("room", F.when(partly & ~fits, F.col("rest") - F.col("begin")))
        .withColumn("units", F.col("passes") + F.when(partly, 1).otherwise(0))
        .select("source", "rank", "block", "copies", "room", "units", "passes", "n_blocks", "place", "filled_place")
    )

    # One block per source is cut: its documents enter in random order while they fit,
    # and the smallest of the others too when that ends nearer to the target.
    cut = blocks.where("room is not null").select(F.col("rank").alias("_rank"), F.col("block").alias("_block"), "room")
    kind = sizes.schema["doc_id"].dataType.simpleString()
    picks = (
        join_small(placed.where("size > 0"), cut, (F.col("rank") == F.col("_rank")) & (F.col("block") == F.col("_block")))
        .groupBy("source", "rank", "room", "doc_id")
        .agg(F.sum("size").alias("size"))
        .withColumn("entry", F.struct(F.xxhash64(F.lit(config.seed + 1), "doc_id").alias("at"), "doc_id", "size"))
        .groupBy("source", "rank", "room")
        .agg(F.sort_array(F.collect_list("entry")).alias("entries"))
        .select(
            "source",
            F.explode(
                F.expr(
                    f"""aggregate(entries, named_struct('room', room, 'ids', cast(array() as array<{kind}>)),
                        (s, e) -> if(e.size <= s.room,
                            named_struct('room', s.room - e.size, 'ids', concat(s.ids, array(e.doc_id))), s),
                        s -> concat(s.ids, transform(slice(array_sort(transform(
                            filter(entries, e -> e.size < 2 * s.room and not array_contains(s.ids, e.doc_id)),
                            e -> named_struct('size', e.size, 'id', e.doc_id))), 1, 1), e -> e.id)))"""
                )
            ).alias("doc_id"),
        )
    )

    taken = sources.agg(F.sum("target")).first()[0] or 0.0
    levels = max(0, int(taken // config.shard_words).bit_length())
    per_source = blocks.groupBy("rank").agg(F.sum("units").alias("units"))
    quotas = per_source.agg(F.expr("transform(sort_array(collect_list(struct(rank, units))), x -> x.units)").alias("quota"))
    dealt = (
        split_quotas(quotas, levels, config.seed + 2)
        .where("quota > 0")
        .select("rank", "shard", F.explode(F.expr("sequence(first, first + quota - 1)")).alias("unit"))
    )
    # Copies of one block lie a whole pass apart, so they mostly reach different shards.
    place = F.when(F.col("copy") < F.col("passes"), F.col("place")).otherwise(F.col("filled_place"))
    dealt_blocks = (
        blocks.where("units > 0")
        .withColumn("copy", F.explode(F.expr("sequence(0L, units - 1)")))
        .withColumn("unit", F.col("copy") * F.col("n_blocks") + place)
        .join(dealt, ["rank", "unit"])
        .groupBy("source", "block", "copies")
        .agg(F.expr("transform(sort_array(collect_list(struct(copy, shard))), x -> x.shard)").alias("shards"))
        .select("source", "block", F.expr("slice(shards, 1, int(copies))").alias("whole"), F.expr("get(shards, int(copies))").alias("cut_shard"))
    )
    return Mixture(config, sources, checkpointed(dealt_blocks), checkpointed(picks))


def document_mixture(docs: DataFrame, config: MixtureConfig = MixtureConfig()) -> DataFrame:
    """What the mixture takes of each document.

    ``docs`` has ``doc_id, text, source``.  Returns ``doc_id, size,
    source_size, target, taken, source, shards``: sizes in words (a null text
    has none), ``taken`` counting a repeated document's words each time.
    """
    sizes = checkpointed(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    assigned = draw_mixture(sizes, config).assign(sizes)
    taken = F.col("size") * F.coalesce(F.size("shards"), F.lit(0))
    shards = F.coalesce("shards", F.array().cast("array<bigint>"))
    return assigned.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"), "source", shards.alias("shards"))


def mixed_documents(docs: DataFrame, config: MixtureConfig = MixtureConfig()) -> DataFrame:
    """The mixture itself: each document once per copy taken, shards together, shuffled inside.

    Keeps the columns of ``docs``, which needs ``doc_id, text, source``.
    """
    names = docs.columns
    sizes = checkpointed(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    mixture = draw_mixture(sizes, config)
    row = docs.select("doc_id", "source", F.struct(*[F.col(f"`{n}`") for n in names]).alias("_row"))
    copies = mixture.assign(row).select("_row", F.posexplode("shards").alias("_copy", "_shard"))
    order = F.xxhash64(F.lit(config.seed + 3), F.col("_row")["doc_id"], "_copy")
    return copies.repartition("_shard").sortWithinPartitions("_shard", order).select("_row.*")
