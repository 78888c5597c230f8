"""Mix sources to target weights by entropy balancing.

Each source gets a target number of words.  Among all document rates between
nothing and ``most`` copies that meet the targets, the mix takes those closest
to one copy each in relative entropy.  They have a closed shape: the rate of
a document is ``most / (1 + exp(-tilt * size))`` up to a constant, with one
tilt per source.  Newton steps on the convex dual find the tilts; each step is
one aggregation over the distinct sizes of each source, so a source with a
third of all rows costs no more than its sizes.  Rates then become whole
copies: the fractions of a source are rounded up in a fixed hashed order until
its target is reached.

Everything is DataFrame work.  Per-source tables are the only small side of a
join, and Spark decides from their size whether to broadcast them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.interim import stored

WORD = r"[^\x20\x09-\x0D]+"
KEY = ["has_source", "source_name"]
WEIGHTS = (5.0, 2.0, 1.0)
#: Steps of the rounding cut: each of two passes deals fractions into so many bins.
BINS = 1024


def _keys() -> list[Column]:
    """Source keys without nulls, the size in words, and a fixed place in the rounding order."""
    return [
        F.col("source").isNotNull().alias("has_source"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source_name"),
        F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("bigint").alias("words"),
        (F.pmod(F.xxhash64(F.col("doc_id").cast("string"), F.lit(11)), F.lit(1 << 40)) / F.lit(float(1 << 40))).alias("place"),
    ]


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The target of each source: its weighted part of ``share`` times all words.

    ``sizes`` has a row per source with ``source_size``.  Sources take the
    ``weights`` in turn, by code point, the null source last.  A target stops
    at ``most`` times the source's size, and what is over is shared among the
    others by weight until no target is above.  That is a common level: with
    sources ordered by how soon they are full, it follows from running sums.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("has_source").desc(), "source_name")) - 1) % len(weights)
    known = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1)).withColumn(
        "full_at", F.lit(most) * F.col("source_size") / F.col("weight")
    )
    order = Window.orderBy("full_at", "has_source", "source_name")
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.lit(share) * F.sum("source_size").over(everything) - F.lit(most) * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    levels = known.withColumn("level", left / F.sum("weight").over(rest)).withColumn("nth", F.row_number().over(order))
    open_level = F.when(F.col("full_at") >= F.col("level"), F.struct("nth", "level"))
    level = F.min(open_level).over(everything)["level"]
    cap = F.lit(most) * F.col("source_size")
    return levels.withColumn("target", F.least(cap, F.coalesce(F.col("weight") * level, cap))).select(*KEY, "source_size", "target")


def _rate(most: float) -> Column:
    """Copies per document: one where the tilt is 0, all or nothing at its ends."""
    lean = F.greatest(F.lit(-700.0), F.least(F.lit(700.0), F.col("tilt") * F.col("words") / F.col("mean_words")))
    return F.lit(most) / (1 + F.lit(most - 1) * F.exp(-lean))


def _solve(docs: DataFrame, targets: DataFrame, most: float, turns: int = 60, near: float = 1e-9) -> DataFrame:
    """The tilt of each source, by Newton steps kept inside a bracket."""
    counts = docs.where("words > 0").groupBy(*KEY, "words").agg(F.count(F.lit(1)).alias("n"))
    counts = stored(counts, "size-counts")
    mean = counts.groupBy(*KEY).agg((F.sum(F.col("n") * F.col("words")) / F.sum("n")).alias("mean_words"))
    state = targets.join(mean, KEY).withColumns({"tilt": F.lit(0.0), "low": F.lit(-1e6), "high": F.lit(1e6), "off": F.lit(1.0)})
    state = stored(state, "tilts")
    for _ in range(turns):
        rate, x = F.col("rate"), F.col("words") / F.col("mean_words")
        sums = (
            counts.join(state, KEY)
            .withColumn("rate", _rate(most))
            .groupBy(*KEY)
            .agg(
                F.sum(F.col("n") * F.col("words") * rate).alias("got"),
                F.sum(F.col("n") * F.col("words") * rate * (1 - rate / most) * x).alias("bend"),
            )
        )
        step = F.col("tilt") - (F.col("got") - F.col("target")) / F.col("bend")
        over = F.col("got") > F.col("target")
        state = (
            state.join(sums, KEY)
            .withColumns({"high": F.when(over, F.col("tilt")).otherwise(F.col("high")), "low": F.when(over, F.col("low")).otherwise(F.col("tilt"))})
            .withColumn("off", F.abs(F.col("got") - F.col("target")) / F.greatest(F.lit(1.0), "target"))
            .withColumn("inside", (F.col("bend") > 0) & (step > F.col("low")) & (step < F.col("high")))
            .withColumn("tilt", F.when(F.col("off") <= near, F.col("tilt")).when(F.col("inside"), step).otherwise((F.col("low") + F.col("high")) / 2))
            .select(*KEY, "source_size", "target", "mean_words", "tilt", "low", "high", "off")
        )
        state = stored(state, "tilts")
        # Full sources approach their target from below for ever; they are settled by rule.
        if state.where((F.col("off") > near) & (F.col("target") < most * F.col("source_size") * (1 - near))).isEmpty():
            break
    return state.drop("low", "high", "off")


def _advance(rated: DataFrame, cut: DataFrame) -> DataFrame:
    """Move each source's cut up to where the next bin would take too much.

    ``cut`` has ``left`` (words still wanted), ``from`` (where to go on) and
    ``most_words`` (larger documents are passed over).  The second pass deals
    the bin that did not fit into finer bins.
    """
    rated = rated.select(*KEY, "key", "words").where("words > 0")
    cut = cut.withColumn("width", F.lit(1.0))
    for _ in range(2):
        width = F.col("width") / BINS
        inside = rated.join(cut, KEY).where("words <= most_words and key >= from and key < from + width")
        bins = inside.groupBy(*KEY, F.floor((F.col("key") - F.col("from")) / width).alias("bin")).agg(F.sum("words").alias("size"))
        # Stored first, so that each source brings one row a bin to the task that orders them.
        bins = stored(bins, "bins")
        running = bins.withColumn("so_far", F.sum("size").over(Window.partitionBy(*KEY).orderBy("bin"))).join(cut, KEY)
        fits = F.col("so_far") <= F.col("left")
        reached = running.groupBy(*KEY).agg(F.max(F.when(fits, F.col("so_far"))).alias("used"), F.min(F.when(~fits, F.col("bin"))).alias("bins"))
        cut = cut.join(reached, KEY, "left").select(
            *KEY,
            (F.col("left") - F.coalesce("used", F.lit(0))).alias("left"),
            (F.col("from") + F.coalesce("bins", F.lit(BINS)) * width).alias("from"),
            "most_words",
            width.alias("width"),
        )
        cut = stored(cut, "rounding")
    return cut.drop("width")


def _cut(docs: DataFrame, plan: DataFrame, most: float) -> DataFrame:
    """Up to which place in the order each source's fractions are rounded up.

    Where a long document no longer fits, short ones behind it (``fill_words``
    at most) are taken up to ``fill_cut``.
    """
    rated = docs.join(plan, KEY).withColumn("rate", _rate(most)).withColumn("key", _rounding_key())
    whole = rated.groupBy(*KEY).agg(F.sum(F.floor("rate") * F.col("words")).alias("whole"))
    left = (F.col("target") - F.col("whole")).alias("left")
    start = plan.join(whole, KEY).select(*KEY, left, F.lit(0.0).alias("from"), F.lit(1 << 62).alias("most_words"))
    # Stored first: Spark then knows how small it is and leaves the documents of a large source where they are.
    first = _advance(rated, stored(start, "rounding"))
    fill = first.withColumn("most_words", F.floor(F.col("left") / 3).cast("bigint"))
    second = _advance(rated, fill)
    cuts = first.select(*KEY, F.col("from").alias("cut")).join(
        second.select(*KEY, F.col("from").alias("fill_cut"), F.col("most_words").alias("fill_words")), KEY
    )
    return plan.join(cuts, KEY)


def _rounding_key() -> Column:
    """Between 0 and 1; documents with a large fraction tend to come first."""
    return (F.col("place") - (F.col("rate") - F.floor("rate")) + 1) / 2


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """What each source gives: a small table that :func:`mix_sources` applies.

    ``docs`` needs ``doc_id``, ``text`` and ``source``.
    """
    sized = stored(docs.select(*_keys()), "sizes")
    sizes = sized.groupBy(*KEY).agg(F.sum("words").alias("source_size"))
    targets = stored(source_targets(sizes, weights, share, most), "targets")
    plan = _cut(sized, _solve(sized, targets, most), most)
    return stored(targets.join(plan.drop("source_size", "target"), KEY, "left"), "mix-plan")


def mix_sources(docs: DataFrame, plan: DataFrame, most: float = 2.0) -> DataFrame:
    """Every document with its size in words and the copies the mix takes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; its other columns
    stay, except those named like an added one: ``size``, ``source_size``,
    ``target`` and ``copies`` (0 to ``most``).  A null source is a source of
    its own.  A null or empty text has size 0 and one copy.  Repeated rows
    get equal copies.  An empty table gives an empty one.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    # All columns travel in one, so that their names cannot clash with those of the plan.
    rated = docs.select(F.struct("*").alias("document"), *_keys()).join(plan, KEY).withColumn("rate", _rate(most))
    key = _rounding_key()
    up = (key < F.col("cut")) | (F.col("words") <= F.col("fill_words")) & (key < F.col("fill_cut"))
    full = F.col("target") >= most * F.col("source_size") * (1 - 1e-9)
    copies = F.when(F.col("words") == 0, 1).when(full, int(most)).otherwise(F.floor("rate") + up.cast("int")).cast("int")
    return rated.select("document.*", F.col("words").alias("size"), "source_size", "target", copies.alias("copies"))
