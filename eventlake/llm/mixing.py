"""Mixing sources to target weights by Pareto order sampling.

Each source has a target in words.  The whole part of target / size becomes
certain copies of every document; for the remaining fraction documents are
ranked by random odds divided by inclusion odds and taken in that order, passing
over those that exceed what the target still lacks.  Long documents have smaller
odds than short ones, so the same words come from more documents.  When none fits any more, one
longer document per source is added if that brings the source nearer its target.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.staging import staged

MAX_COPIES = 3
_DIGIT_BITS, _DIGITS = 12, 3
_END = 1 << _DIGIT_BITS * _DIGITS  # comes after every rank key
TYPICAL_WORDS = 500
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Runs of characters other than space and the ASCII controls tab to carriage return; null has none."""
    gaps = F.length(F.regexp_replace(text, r"[^\x20\x09-\x0D]++", "\x01")) - F.length(
        F.regexp_replace(text, r"[^\x20\x09-\x0D]++", ""))
    return F.coalesce(gaps, F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Targets for a table of one row per ``source`` with its ``source_size``.

    Sources weigh 1, 2, 3, repeating, in code point order with null last, and
    share the sum of all sizes.  No target exceeds ``max_copies`` times its
    source; the excess goes to the others by weight.  Filling by weight up to a
    common level gives those shares: sources are met in the order in which they
    fill up, and the first that does not fill sets the level.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumn("weight", ((F.row_number().over(order) - 1) % 3 + 1).cast("double")).withColumn(
        "most", F.col("source_size") * F.lit(float(max_copies)))
    by_level = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    leveled = ranked.withColumn(
        "level",
        (F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))),
    ).withColumn("level", F.max(F.when(F.col("most") / F.col("weight") >= F.col("level"), F.col("level"))).over(whole))
    return leveled.select(*sizes.columns, F.least("most", F.col("weight") * F.col("level")).alias("target"))


def _length(size: Column) -> Column:
    """How long a document is, from 0 to 1."""
    return size / (size + F.lit(float(TYPICAL_WORDS)))


def inclusion(share: Column, size: Column, mean_length: Column) -> Column:
    """A document's inclusion probability: above its source's ``share`` if shorter than the mean word's document.

    ``mean_length`` is the source's mean ``_length`` weighted by size, so the expected words stay ``share`` of all.
    """
    return share + F.least(share, 1 - share) * (mean_length - _length(size))


def _rank_key(random_key: Column, share: Column) -> Column:
    """Place in the Pareto order, as an integer of ``_DIGITS`` digits.

    A uniform u ranks by (u / (1 - u)) / (share / (1 - share)); r / (1 + r) maps
    that ratio r into 0..1 without changing the order.
    """
    u = (F.shiftrightunsigned(random_key, 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    ratio = (u / (1 - u)) / (share / (1 - share))
    return F.least((ratio / (1 + ratio) * F.lit(float(1 << _DIGIT_BITS * _DIGITS))).cast("long"),
                   F.lit((1 << _DIGIT_BITS * _DIGITS) - 1))


def _cuts(ranked: DataFrame, wanted: DataFrame) -> DataFrame:
    """Per source the rank key below which documents are taken, and the words that then still lack.

    ``wanted`` has the words each ``source`` is ``lacking``; if all its documents fit, its key is ``_END``.
    The key is found digit by digit: each step sums sizes per digit inside the
    interval that holds the cut, so no step sorts or gathers a source's documents.
    """
    cut = None
    ranked = ranked.select("source", "size", "key", "lacking").unionByName(wanted.select(
        "source", (F.ceil("lacking") + 1).alias("size"), F.lit(_END).alias("key"), "lacking"))
    for level in range(_DIGITS):
        shift = _DIGIT_BITS * (_DIGITS - 1 - level)
        digit = F.shiftright("key", shift)
        if cut is None:
            inside = ranked.withColumn("taken_before", F.lit(0).cast("long"))
        else:
            inside = ranked.join(cut, ranked["source"].eqNullSafe(cut["cut_source"])).where(
                F.shiftright("key", shift + _DIGIT_BITS) == F.col("cut_digit"))
        sums = inside.groupBy("source", digit.alias("digit")).agg(
            F.sum("size").alias("words"), F.first("taken_before").alias("taken_before"),
            F.first("lacking").alias("lacking"))
        running = F.sum("words").over(Window.partitionBy("source").orderBy("digit")) + F.col("taken_before")
        reached = sums.withColumn("running", running).where(F.col("running") > F.col("lacking"))
        first = reached.groupBy("source").agg(F.min(F.struct("digit", "running", "words", "lacking")).alias("at"))
        cut = staged(first.select(
            F.col("source").alias("cut_source"), F.col("at.digit").alias("cut_digit"),
            (F.col("at.running") - F.col("at.words")).alias("taken_before"),
            (F.col("at.lacking") - F.col("at.running") + F.col("at.words")).alias("short")), "mix_cut")
    return cut.select("cut_source", F.col("cut_digit").alias("cut_key"), "short")


def _later_picks(sampled: DataFrame, cuts: DataFrame, few_sources: bool) -> DataFrame:
    """``pick_source`` and ``pick_key`` of the documents taken from the first one on that did not fit.

    Each step takes, in order, the documents no longer than the gap, up to the next
    that exceeds what is left of it; so the gap falls below that document's size.
    """
    def of_sources(documents: DataFrame, state: DataFrame) -> DataFrame:
        return documents.join(F.broadcast(state) if few_sources else state, documents["source"].eqNullSafe(state["cut_source"]))

    later = staged(of_sources(sampled, cuts).where("key >= cut_key and size > 0").groupBy("source", "key").agg(
        F.sum("size").alias("size"), F.first("short").alias("short")).where("size < 2 * short").drop("short"), "mix_later")
    gaps, spans, last = cuts, [], []
    while not gaps.isEmpty():
        fitting = of_sources(later, gaps).where("key >= cut_key and size <= short").withColumnRenamed("short", "lacking")
        found = _cuts(fitting, gaps.select(F.col("cut_source").alias("source"), F.col("short").alias("lacking")))
        ends = found.select(F.col("cut_source").alias("end_source"), F.col("cut_key").alias("end_key"))
        spans.append(gaps.join(ends, gaps["cut_source"].eqNullSafe(ends["end_source"])).drop("end_source"))
        last.append(found.where(F.col("cut_key") == _END))
        gaps = found.where(F.col("cut_key") < _END)
    if not spans:
        return later.select(F.col("source").alias("pick_source"), F.col("key").alias("pick_key")).limit(0)
    picks = staged(of_sources(later, reduce(DataFrame.unionByName, spans)).where(
        "key >= cut_key and key < end_key and size <= short").select(
        F.col("source").alias("pick_source"), F.col("key").alias("pick_key")), "mix_picks")
    left = later.join(picks, later["source"].eqNullSafe(picks["pick_source"]) & (later["key"] == picks["pick_key"]), "left_anti")
    nearest = of_sources(left, reduce(DataFrame.unionByName, last)).where("size < 2 * short").groupBy("source").agg(
        F.min(F.struct("size", "key"))["key"].alias("pick_key")).withColumnRenamed("source", "pick_source")
    return staged(picks.unionByName(nearest), "mix_picks")


def mix_sources(documents: DataFrame, seed: int = 0, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` to every document.

    ``copies`` is how often the mix repeats the document, at most ``max_copies``;
    ``taken`` is ``copies * size``.  Null texts have size 0.  The random order
    comes from the seed, the id and the text, so reruns agree and rows alike in
    all three share their fate.  Columns of those five names are replaced.
    """
    replaced = ("size", "source_size", "target", "copies", "taken")
    columns = [c for c in documents.columns if c not in replaced]
    documents = documents.select("doc_id", "source", "text", F.struct(*columns).alias("_document"))
    random_key = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    narrow = staged(documents.select("source", word_count(F.col("text")).alias("size"), random_key.alias("u")), "mix")
    sizes = narrow.groupBy("source").agg(F.sum("size").alias("source_size"), (
        F.sum(F.col("size") * _length(F.col("size"))) / F.nullif(F.sum("size"), F.lit(0))).alias("mean_length"))
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = staged(source_targets(sizes, max_copies).select(
        F.col("source").alias("of"), "source_size", "target", F.coalesce("mean_length", F.lit(0.0)).alias("mean_length"),
        F.floor(times).cast("int").alias("whole"), (times - F.floor(times)).alias("share")), "mix_targets")
    odds = F.col("share"), F.col("size"), F.col("mean_length")
    sampled = narrow.join(targets, narrow["source"].eqNullSafe(targets["of"])).where("share > 0").select(
        "source", "size", "u", _rank_key(F.col("u"), inclusion(*odds)).alias("key"),
        (F.col("share") * F.col("source_size")).alias("lacking"))
    cuts = _cuts(sampled, targets.where("share > 0").select(
        F.col("of").alias("source"), (F.col("share") * F.col("source_size")).alias("lacking")))
    picks = _later_picks(sampled, cuts, targets.count() <= BROADCAST_SOURCES)
    plan = staged(targets.join(cuts, targets["of"].eqNullSafe(cuts["cut_source"]), "left").drop("cut_source", "short"), "mix_plan")
    source, rank = "_of", "_rank"
    plan = plan.withColumnRenamed("of", source)
    extra = (F.col(rank) < F.col("cut_key")) | F.col("pick_key").isNotNull()
    return (
        documents.join(plan, documents["source"].eqNullSafe(plan[source]))
        .withColumn("size", word_count(F.col("text")))
        .withColumn(rank, F.when(F.col("share") > 0, _rank_key(random_key, inclusion(*odds))))
        .join(picks, F.col(source).eqNullSafe(F.col("pick_source")) & (F.col(rank) == F.col("pick_key")), "left")
        .withColumn("copies", F.col("whole") + F.coalesce(extra, F.lit(False)).cast("int"))
        .withColumn("taken", F.col("copies") * F.col("size"))
        .select(*[F.col("_document")[c].alias(c) for c in columns], *replaced)
    )


def mixed_documents(documents: DataFrame, seed: int = 0, max_copies: int = MAX_COPIES) -> DataFrame:
    """The mix itself: every document as often as it was drawn, with its own columns only."""
    mixed = mix_sources(documents.select("doc_id", "source", "text", F.struct(*documents.columns).alias("_row")),
                        seed, max_copies)
    repeats = mixed.where("copies > 0").select("_row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeats.select(*[F.col("_row")[c].alias(c) for c in documents.columns])
