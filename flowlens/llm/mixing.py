"""Mixing sources to target weights by weighted fair queueing.

Every source queues its documents in a shuffled order, as often as it may repeat
them. A document's virtual finish time is the number of words its source has sent
up to its end, divided by the source's weight. All queues are merged by finish
time and the merged list is cut at the total budget.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from flowlens.llm.tables import WORD_PATTERN, kept, text_or_empty

#: Parts into which a source's queue and the merged list are cut, so that no task holds a whole one.
QUEUE_PARTS = 1024


def source_targets(sizes: DataFrame, repeats: int = 3, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Words each source should give: source, source_size, weight, target.

    Sources in code-point order, null last, get the weights in turn. Together they
    share as many words as there are; a source stops at ``repeats`` times its size
    and what it leaves is shared among the others by weight. Takes one row per
    source through one task, never the documents.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = total.withColumn("_rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_rank") % len(weights) + 1).cast("int"))
    capped = ranked.withColumn("weight", weight).withColumn("_most", F.col("source_size") * float(repeats))
    by_room = Window.orderBy(F.col("_most") / F.col("weight"), "_rank")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    after = by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    levels = capped.withColumn("_level", level)
    # The first source that isn't full at its level sets the level of all.
    final = F.min_by("_level", F.when(F.col("_level") * F.col("weight") <= F.col("_most"), F.col("_most") / F.col("weight"))).over(everything)
    return levels.withColumn("target", F.least(F.col("_most"), F.col("weight") * F.coalesce(final, F.lit(float("inf"))))).select(
        "source", "source_size", "weight", "target")


def mix_sources(docs: DataFrame, repeats: int = 3, weights: tuple[int, ...] = (1, 2, 3), seed: int = 7,
                parts: int = QUEUE_PARTS) -> DataFrame:
    """Documents with the number of times the mix holds each.

    Adds size (words of ``text``), source_size, target (words wanted of its
    source), copies (0 to ``repeats``) and taken (size times copies) to the columns
    of ``docs``; columns of these names are replaced. Only whole documents are
    taken, so a source misses its target by half a document at most. A null or
    empty text has size 0 and counts as taken once. Equal rows are separate
    documents. An empty table gives an empty result. The same rows and seed give
    the same mix.
    """
    added = ["size", "source_size", "target", "copies", "taken"]
    docs = docs.select([F.col(f"`{c}`") for c in docs.columns if c not in added])
    order = F.xxhash64(F.lit(seed), F.col("doc_id"), text_or_empty())
    sized = docs.withColumn("size", F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")).withColumn("_order", order)
    facts = kept(sized.select("source", "size", "_order"))
    targets = kept(source_targets(facts, repeats, weights))

    # Running sums: whole parts first, then within each part.
    part = F.pmod(F.shiftrightunsigned("_order", 40), F.lit(parts))
    in_part = facts.withColumn("_part", part)
    per_part = in_part.groupBy("source", "_part").agg(F.sum("size").alias("_sum"))
    earlier = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("source", "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    same = lambda a, b, *names: [a[n].eqNullSafe(b[n]) for n in names]
    # Equal rows share one key and stay together, so that each row finds its place again by its key.
    queue = in_part.groupBy("source", "_part", "_order", "size").agg(F.count(F.lit(1)).alias("_rows"))
    upto = Window.partitionBy("source", "_part").orderBy("_order", "size").rowsBetween(Window.unboundedPreceding, 0)
    queue = queue.withColumn("_end", F.sum(F.col("size") * F.col("_rows")).over(upto))
    placed = queue.join(offsets, same(queue, offsets, "source", "_part")).select(
        queue["source"], queue["_order"], queue["size"], "_rows", (F.col("_end") + F.col("_offset")).alias("_end"))
    placed = kept(placed.join(targets, same(placed, targets, "source")).select(placed["*"], "source_size", "weight", "target"))

    def finish(turn):
        return (F.col("_end") + turn * F.col("source_size")) / F.col("weight")

    def near_target(turn):
        """Whether a copy lies before its source's target, by more than half if it reaches beyond."""
        return F.col("_end") + turn * F.col("source_size") - F.col("size") * F.col("_rows") / 2 <= F.col("target")

    turns = F.sequence(F.lit(0), F.lit(repeats - 1))
    copies = placed.withColumn("_turn", F.explode(turns)).withColumn("_finish", finish(F.col("_turn")))
    last_finish, last_order = _cut_at_budget(copies, parts)
    in_time = lambda turn: (finish(turn) < last_finish) | ((finish(turn) == last_finish) & (F.col("_order") <= last_order))
    # The cut falls inside one document of each source, which goes to the side where most of it lies.
    crosses = lambda turn: finish(turn) > F.col("target") / F.col("weight")
    decided = placed.select(
        "source", "_order", "size", "source_size", "target",
        F.when(F.col("size") == 0, 1).otherwise(F.size(F.filter(turns, lambda turn: near_target(turn) & (in_time(turn) | crosses(turn))))).alias("copies"))
    out = sized.join(decided, same(sized, decided, "source", "_order", "size"))
    return out.select(*[sized[f"`{c}`"] for c in docs.columns], sized["size"], "source_size", "target", "copies",
                      (sized["size"] * F.col("copies")).alias("taken"))


def _cut_at_budget(copies: DataFrame, parts: int) -> tuple[float, int]:
    """Finish time and order of the last copy that fits the budget when all copies are ranged by them."""
    words = F.col("size") * F.col("_rows")
    longest, budget = copies.agg(F.max("_finish"), F.sum(F.when(F.col("_turn") == 0, words))).first()
    if not budget:
        return 0.0, 0
    ranged = copies.withColumn("_range", F.floor(F.col("_finish") / longest * parts))
    upto = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    sums = ranged.groupBy("_range").agg(F.sum(words).alias("_sum")).withColumn("_upto", F.sum("_sum").over(upto))
    edge = sums.where(F.col("_upto") >= budget).orderBy("_range").first()
    in_order = Window.orderBy("_finish", "_order").rowsBetween(Window.unboundedPreceding, 0)
    inside = ranged.where(F.col("_range") == edge["_range"]).withColumn("_upto", F.sum(words).over(in_order))
    fits = inside.where(F.col("_upto") <= budget - (edge["_upto"] - edge["_sum"]))
    last = fits.orderBy(F.col("_finish").desc(), F.col("_order").desc()).select("_finish", "_order").first()
    # When not even the first copy of the range fits, all that comes before the range does.
    return tuple(last) if last else (edge["_range"] * longest / parts, -(1 << 63))
