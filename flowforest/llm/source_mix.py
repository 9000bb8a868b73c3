"""Mixing sources to target weights by weighted fair queueing.

Documents of a source queue in shuffled order, each with a virtual finish time:
the source's words up to and including it, divided by the source's target.
All sources reach their targets at time 1, so taking documents by finish time
until the total budget is spent gives each source its share. A source may be
gone through more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowforest.llm.corpus import read_documents, with_keys, word_count

WEIGHTS = (3, 1, 2)
BUDGET_PERCENT = 150
PASSES = 2
SEED = 17
#: A source's queue is cut into stretches, and the common queue into ranges, of about so many documents.
DOCS_AT_ONCE = 20_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...], budget_percent: int, passes: int) -> DataFrame:
    """Per source: source, source_size and target, in words.

    Sources take the weights in turn, in code point order, null last. A target
    stops at ``passes`` times the source's size; what that leaves over goes to
    the others by weight. One row per source; ``sizes`` has source and size.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    most = F.col("source_size") * passes
    sources = sources.withColumn("weight", weight).withColumn("most", most).withColumn("full_at", most / weight)
    # Water filling: with sources in the order in which a rising level fills them, the level is right
    # at the first source that it does not fill. Later ones give lower levels, so it is the highest.
    order = Window.orderBy("full_at", F.col("source").isNull(), "source")
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    budget = F.sum("source_size").over(everything) * (budget_percent / 100)
    filled = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    sources = sources.withColumn("level", (budget - filled) / open_weight)
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    target = F.least(F.col("most").cast("double"), F.col("weight") * F.coalesce(level, F.lit(float("inf"))))
    return sources.select("source", "source_size", target.alias("target"))


def plan_mixture(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    budget_percent: int = BUDGET_PERCENT,
    passes: int = PASSES,
    seed: int = SEED,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Per row: id, size (words), source_size, target and ``copies``, how often the mix takes it.

    Null and empty texts have size 0; a source that has no others is not taken. A null source is a source of its own.
    Repeated rows queue one by one. Other columns are ignored. The order depends
    only on ids and the seed, so reruns agree.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
    rows = rows.withColumn("order", F.xxhash64(F.lit(seed), "id")).checkpoint()
    targets = source_targets(rows, weights, budget_percent, passes)
    total = rows.agg(F.count(F.lit(1)).alias("docs"), F.coalesce(F.sum("size"), F.lit(0)).alias("words")).first()
    parts = max(16, total["docs"] // DOCS_AT_ONCE)

    # Running words of each source, stretch by stretch, so that no source has to fit in one task.
    rows = rows.withColumn("stretch", F.floor((F.col("order") / 2.0**64 + 0.5) * parts))
    stretches = rows.groupBy("source", "stretch").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0))).drop("words")
    stretches = stretches.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    within = Window.partitionBy("source", "stretch").orderBy("order", "id").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("so_far", F.sum("size").over(within))
    stretches = stretches.withColumnsRenamed({"source": "s", "stretch": "t"})
    same = F.col("source").eqNullSafe(F.col("s")) & (F.col("stretch") == F.col("t"))
    queued = rows.join(stretches, same).withColumn("so_far", F.col("before") + F.col("so_far"))
    queued = queued.select("id", "size", "source_size", "target", "so_far").checkpoint()

    # A source without words has no target, and its documents no finish time.
    finish = lambda turn: F.try_divide(F.col("so_far") + turn * F.col("source_size"), "target")
    turns = F.explode(F.array(*[finish(turn) for turn in range(passes)]))
    last = _last_finish(queued.where("size > 0").select("size", turns.alias("finish")), total["words"] * budget_percent / 100, parts)
    taken = sum((F.coalesce(finish(turn) <= last, F.lit(False))).cast("int") for turn in range(passes))
    return queued.select(F.col("id").alias(id_col), "size", "source_size", "target", taken.alias("copies"))


def _last_finish(queue: DataFrame, budget: float, parts: int) -> float:
    """The latest finish time at which the words taken so far keep to the budget.

    Ranges of finish times are summed first; only the range in which the budget
    runs out is sorted.
    """
    place = F.floor(F.least(F.col("finish"), F.lit(2.0)) * parts)
    ranges = queue.groupBy(place.alias("range")).agg(F.sum("size").alias("words"))
    running = F.sum("words").over(Window.orderBy("range"))
    cut = ranges.withColumn("upto", running).where(F.col("upto") > budget).orderBy("range").first()
    if cut is None:
        return float("inf")
    inside = queue.where(place == cut["range"]).withColumn("upto", F.sum("size").over(Window.orderBy("finish")))
    last = inside.where(F.col("upto") <= budget - (cut["upto"] - cut["words"])).agg(F.max("finish")).first()[0]
    return last if last is not None else cut["range"] / parts


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The mixed documents themselves: every row as often as the mix takes it.

    Rows that share an id share its first decision, and so do rows without an id
    that share a text.
    """
    keyed = with_keys(docs, id_col, text_col)
    copies = plan_mixture(keyed, id_col="_key", text_col=text_col, **options).select("_key", F.col("copies").alias("_copies"))
    copies = copies.where("_copies > 0").groupBy("_key").agg(F.max("_copies").alias("_copies"))
    again = F.explode(F.array_repeat(F.lit(0), F.col("_copies"))).alias("_copy")
    return keyed.join(copies, "_key").select(*[keyed[c] for c in docs.columns], again).drop("_copy")


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that a 150 % mix of all sources takes."""
    taken: Column = (F.col("size") * F.col("copies")).cast("long")
    return plan_mixture(read_documents(spark, root)).select("doc_id", "size", "source_size", "target", taken.alias("taken"))
