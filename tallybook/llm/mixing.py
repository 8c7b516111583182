"""Mix documents of several sources to target weights by Pareto order sampling.

A source's target in words is a multiple of its size.  Every document first gets the whole
copies that this multiple makes certain.  For the rest, documents are ranked by random odds
divided by the odds of inclusion, and taken in that order until the target is reached, so each
sample has the wanted size while each document keeps its own probability.

All of this comes down to a few numbers for each source: its rate and the last rank to be drawn.
They are found on sizes alone, so documents get their copies where they lie, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.plans.storage import materialize

WORD = r"[^\x20\x09-\x0D]+"
_BUCKETS = 1024


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Target words of each source: ``source, source_size, target``.

    ``sizes`` has ``source`` and ``source_size``.  Sources in code point order, null last, take
    the weights in turn and share all words by them.  No target is over ``most`` times its
    source's size; what is cut there is shared again by weight until no target is above.

    The targets are ``least(most * size, level * weight)`` for one common level, found by going
    through the sources from the first to reach its limit.  One row per source is in one task.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    named = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    so_far, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(so_far), F.lit(0.0))
    level = left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    named = named.withColumn("level", level)
    reached = F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything)
    return named.select("source", "source_size", F.least("limit", F.coalesce(reached, F.lit(0.0)) * F.col("weight")).alias("target"))


def _uniform(seed: int, *columns: str) -> Column:
    """A number between 0 and 1 that depends on the columns alone."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12) + 0.5) / float(1 << 52)


def _measured(docs: DataFrame, preference: str | None, seed: int, *kept: Column | str) -> DataFrame:
    """``kept`` and what the draw needs of each document: ``source, size, wanted, draw``."""
    wanted = F.greatest(F.coalesce(F.col(preference).cast("double"), F.lit(0.0)), F.lit(0.0)) if preference else F.lit(1.0)
    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    source = F.col("source").cast("string")
    return docs.select(*kept, source.alias("source"), size.alias("size"), wanted.alias("wanted"), _uniform(seed, "doc_id", "text").alias("draw"))


def _with_source(rows: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    """Add the columns of ``sources``, which has one row per source, null included."""
    named = sources.withColumnRenamed("source", "of")
    return rows.join(named, F.col("source").eqNullSafe(F.col("of")), how).drop("of")


def _ranked(rows: DataFrame, most: float) -> DataFrame:
    """Add the ``whole`` copies of each row, its ``rank`` in the draw for one more, and the rank's ``bucket``."""
    expected = F.least(F.lit(float(most)), F.col("rate") * F.col("wanted"))
    rows = rows.withColumn("expected", expected).withColumn("whole", F.floor(F.col("expected") + 1e-9))
    chance, odds = F.col("expected") - F.col("whole"), F.col("draw") / (1 - F.col("draw"))
    rows = rows.withColumn("rank", F.when(chance > 1e-9, odds * (1 - chance) / chance))
    return rows.withColumn("bucket", F.floor(F.col("rank") / (1 + F.col("rank")) * _BUCKETS))


def _source_draws(docs: DataFrame, weights: Sequence[float], most: float, preference: str | None, seed: int) -> DataFrame:
    """One row per source: ``source, source_size, target, rate``, and which ranks get one more copy.

    These are the ranks in buckets before ``cut``, those in that bucket up to ``cut_rank``, and
    ``last_rank``.
    """
    units = _measured(docs, preference, seed).groupBy("source", "size", "wanted", "draw").agg(F.count(F.lit(1)).alias("n"))
    units = materialize(units.withColumn("words", F.col("size") * F.col("n")), "mix-units")

    sums = units.groupBy("source").agg(F.sum("words").alias("source_size"), F.sum(F.col("words") * F.col("wanted")).alias("wanted_size"))
    sums = materialize(sums, "source-sizes")
    targets = _with_source(source_targets(sums.select("source", "source_size"), weights, most), sums.select("source", "wanted_size"))
    rate = F.coalesce(F.try_divide("target", "wanted_size"), F.lit(0.0))
    targets = materialize(targets.select("source", "source_size", "target", rate.alias("rate")), "targets")

    # The words to draw, and the bucket of ranks in which each source reaches them.
    ranked = _ranked(_with_source(units, targets.select("source", "rate")), most)
    given = ranked.groupBy("source").agg(F.sum(F.col("whole") * F.col("words")).alias("given"))
    missing = _with_source(targets, given).withColumn("missing", F.col("target") - F.col("given")).drop("given")
    ranked = ranked.filter("rank is not null").select("source", "bucket", "rank", "words")
    filled = ranked.groupBy("source", "bucket").agg(F.sum("words").alias("words"))
    filled = filled.withColumn("upto", F.sum("words").over(Window.partitionBy("source").orderBy("bucket")))
    over = _with_source(filled, missing.select("source", "missing")).filter("upto > missing")
    cut = over.groupBy("source").agg(F.min(F.struct("bucket", (F.col("upto") - F.col("words")).alias("before"))).alias("first"))
    cuts = _with_source(missing, cut, "left").withColumns({"cut": F.coalesce("first.bucket", F.lit(_BUCKETS + 1)), "before": F.coalesce("first.before", F.lit(0))})
    cuts = materialize(cuts.drop("first"), "cuts")

    # The last rank drawn inside that bucket, and of those left out the one that best fills the gap.
    edge = _with_source(ranked, cuts.select("source", "missing", "cut", "before")).filter("bucket = cut")
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("rank")) + F.col("before")
    edge = edge.withColumn("upto", upto).filter("upto <= missing").groupBy("source").agg(F.max("rank").alias("cut_rank"), F.max("upto").alias("upto"))
    draws = _with_source(cuts, edge, "left").withColumn("gap", F.col("missing") - F.coalesce("upto", "before"))
    draws = materialize(draws.select("source", "source_size", "target", "rate", "cut", F.coalesce("cut_rank", F.lit(-1.0)).alias("cut_rank"), "gap"), "draws")
    spare = _with_source(ranked, draws.select("source", "cut", "cut_rank", "gap")).filter(~_is_drawn()).filter("words > 0")
    off = F.abs(F.col("words") - F.col("gap"))
    last = spare.filter(off < F.col("gap")).groupBy("source").agg(F.min(F.struct(off.alias("off"), "rank")).alias("last"))
    last = last.select("source", F.col("last.rank").alias("last_rank"))
    return materialize(_with_source(draws.drop("gap"), last, "left"), "source-draws")


def _is_drawn() -> Column:
    return (F.col("bucket") < F.col("cut")) | (F.col("bucket") == F.col("cut")) & (F.col("rank") <= F.col("cut_rank"))


def _with_copies(docs: DataFrame, weights: Sequence[float], most: float, preference: str | None, seed: int, *kept: Column | str) -> DataFrame:
    draws = _source_draws(docs, weights, most, preference, seed)
    rows = _ranked(_with_source(_measured(docs, preference, seed, *kept), draws), most)
    one_more = F.coalesce(_is_drawn() | F.coalesce(F.col("rank") == F.col("last_rank"), F.lit(False)), F.lit(False))
    return rows.withColumn("copies", (F.col("whole") + one_more.cast("int")).cast("long"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3, preference: str | None = None, seed: int = 0) -> DataFrame:
    """Copies of each document in a mix with as many words as ``docs``.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are ignored, but for
    ``preference``, which may name a column of relative weights for the documents of a source
    (null or negative: 0).  Sizes are counts of words between white space; a null text has none.
    The last place of a source's sample goes to the document whose size best fills the words
    still missing.  A document has at most ``most`` copies, rounded up.  The draw depends on ids,
    texts and ``seed`` alone, so reruns agree; rows that repeat both id and text are drawn together.

    Returns one row per row of ``docs``: ``doc_id, source, size, source_size, target, copies, taken``.
    """
    rows = _with_copies(docs, weights, most, preference, seed, "doc_id")
    return rows.select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def repeat_to_weights(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3, preference: str | None = None, seed: int = 0) -> DataFrame:
    """The mix itself: each row of ``docs``, all columns, as often as ``mix_sources`` gives it copies."""
    rows = _with_copies(docs, weights, most, preference, seed, F.struct(*docs.columns).alias("document"))
    copies = rows.filter("copies > 0").select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return copies.select("document.*")
