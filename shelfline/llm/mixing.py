"""Mix sources to target weights that change over the course of training.

Every source has a weight schedule: a weight at the start of training and one
at its end, with a straight line between.  The integral of the schedule is the
source's share of all words taken.  A source's documents, in a fixed random
order, lie one after the other on the scale of its words; where the source's
cumulative demand reaches a document, the document gets its position in
training, a number from 0 to 1.  Sorting by position gives the training order.

The random order is kept as a histogram: each source's words are summed in
``CELLS`` cells of the order, and a document's place within its cell is
interpolated.  So no source is ever sorted or summed by a single task, however
large it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.stored import stored

# Weights at the start and the end of training; sources in code-point order take them in turn.
# Over the whole of training they weigh 5, 2 and 1.
SCHEDULES = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))
# Words taken in all, as a multiple of the words there are.
BUDGET = 1.5
# How often a source may be repeated at most.
MAX_REPEATS = 2
CELLS = 1024


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def document_key() -> Column:
    """Number that decides a document's place; the text takes part for documents without a doc_id of their own."""
    return F.xxhash64("doc_id", "text")


def _draw(key: Column) -> Column:
    """The document's place in the random order, a number in [0, CELLS)."""
    return F.pmod(F.xxhash64(key), F.lit(1 << 40)) / float((1 << 40) / CELLS)


def plan_mix(sized: DataFrame, schedules=SCHEDULES, budget: float = BUDGET,
             max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source of ``sized`` (source, size, key).

    ``target`` is the number of words to take.  Sources share ``budget`` times
    all words by weight; a target stops at ``max_repeats`` times the source's
    own words and the excess goes to the others by weight, until none is above
    its limit.  A null source is a source of its own, the last in order.
    ``reached`` lists the words before each cell of the random order, and
    ``reached[CELLS]`` all of them.
    """
    cells = sized.groupBy("source", F.floor(_draw(F.col("key"))).cast("int").alias("cell")) \
        .agg(F.sum("size").alias("words"))
    filled = F.map_from_entries(F.collect_list(F.struct("cell", "words")))
    per_source = cells.groupBy("source").agg(F.sum("words").alias("source_size"), filled.alias("filled"))
    running = F.aggregate(
        F.sequence(F.lit(0), F.lit(CELLS - 1)), F.array(F.lit(0).cast("long")),
        lambda sums, cell: F.concat(sums, F.array(F.element_at(sums, -1) + F.coalesce(F.col("filled")[cell], F.lit(0)))))
    in_order = Window.orderBy(F.asc_nulls_last("source"))
    turn = (F.row_number().over(in_order) - 1) % len(schedules)
    at_turn = lambda values: F.element_at(F.array(*map(F.lit, values)), turn + 1)
    weighted = per_source.select("source", "source_size", running.alias("reached"),
                                 at_turn([s for s, _ in schedules]).alias("first_weight"),
                                 at_turn([e for _, e in schedules]).alias("last_weight")) \
        .withColumn("weight", (F.col("first_weight") + F.col("last_weight")) / 2) \
        .withColumn("most", F.col("source_size") * float(max_repeats))
    # Words per unit of weight: sources below the common level are at their limit.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    level = (budget * F.sum("source_size").over(everything)
             - F.coalesce(F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))) \
        / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    levelled = weighted.withColumn("level", level)
    common = F.max(F.when(F.col("level") < F.col("most") / F.col("weight"), F.col("level"))).over(everything)
    return levelled.withColumn("target", F.least("most", common * F.col("weight"))) \
        .select("source", "source_size", "target", "first_weight", "last_weight", "reached")


def _positions(key: Column, size: Column, plan: Column, max_repeats: int) -> Column:
    """Positions in training of every time that a document is taken."""
    draw = _draw(key)
    before = plan["reached"][F.floor(draw).cast("int")]
    behind = plan["reached"][F.floor(draw).cast("int") + 1]
    middle = before + (draw - F.floor(draw)) * (behind - before - size) + size / 2
    first, last = plan["first_weight"], plan["last_weight"]
    # Null where nothing is to be taken, as from a source without words; its documents get no position.
    target = F.nullif(plan["target"], F.lit(0.0))

    def position(turn: Column) -> Column:
        """Solve first * t + (last - first) * t**2 / 2 = share of the schedule's integral for t."""
        share = (turn * plan["source_size"] + middle) / target
        return F.when(share < 1, F.when(first == last, share).otherwise(
            (F.sqrt(first * first + (last * last - first * first) * share) - first) / (last - first)))

    turns = F.sequence(F.lit(0), F.lit(max_repeats - 1))
    return F.coalesce(F.filter(F.transform(turns, position), lambda p: p.isNotNull()), F.array().cast("array<double>"))


def with_positions(documents: DataFrame, plan: DataFrame, size: Column, key: Column,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(document, size, plan, positions) of every row; the first and third are structs.

    ``positions`` has one entry for each time that the mix takes the document,
    none if it leaves it out.  Equal rows are placed each for itself.
    """
    rows = documents.select(F.struct("*").alias("document"), size.alias("size"), key.alias("key"))
    joined = rows.join(plan.select(F.struct("*").alias("plan")), F.col("document.source").eqNullSafe(F.col("plan.source")))
    return joined.withColumn("positions", _positions(F.col("key"), F.col("size"), F.col("plan"), max_repeats))


def mix_report(documents: DataFrame, schedules=SCHEDULES, budget: float = BUDGET,
               max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per row of ``documents``, what the mix takes of it, in training order.

    (doc_id, size, source_size, target, taken, positions): words of the text,
    of the source and of the source's target, words taken with repeats, and
    the positions in training.  Documents left out come last.
    """
    sized = stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), document_key().alias("key")),
                   "mix-sizes")
    plan = stored(plan_mix(sized, schedules, budget, max_repeats), "mix-plan")
    placed = with_positions(sized, plan, F.col("size"), F.col("key"), max_repeats)
    return placed.select("document.doc_id", "size", "plan.source_size", "plan.target",
                         (F.col("size") * F.size("positions")).alias("taken"), "positions") \
        .orderBy(F.asc_nulls_last(F.try_element_at("positions", F.lit(1))), "doc_id")


def mix_documents(documents: DataFrame, schedules=SCHEDULES, budget: float = BUDGET,
                  max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``documents`` in training order: each row as often as the mix takes it, sorted by position."""
    size = word_count(F.col("text"))
    sized = documents.select("source", size.alias("size"), document_key().alias("key"))
    plan = stored(plan_mix(sized, schedules, budget, max_repeats), "mix-plan")
    placed = with_positions(documents, plan, size, document_key(), max_repeats)
    return placed.select("document", F.explode("positions").alias("position")) \
        .orderBy("position", "document.doc_id").select("document.*")
