"""Mixing of sources to target weights on a low-discrepancy schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.arrow import column
from starloom.runtime import bounded_broadcast, staged

WORD = r"[^\x20\x09-\x0D]+"
#: A slot of the schedule holds at most this power of two's part of all words.
SLOT_BITS = 14
#: How often the mix may repeat a source, at most.
MAX_EPOCHS = 3
#: Runs of documents whose sizes are summed on their own, per source.
RUNS = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``source``, ``source_size``, ``target`` from per-source totals in ``source`` and ``source_size``.

    Sources in code-point order, null last, get the weights in turn and share
    the total by them.  A source stops at ``max_epochs`` times its size, and
    what it leaves is shared anew among the others.  In order of the point at
    which they stop, that is one running sum, over a table of one row a source.
    """
    # All windows here run over one row per source, not over documents.
    ordered = Window.partitionBy(F.lit(0)).orderBy(F.col("source").isNull(), "source")
    place = F.pmod(F.row_number().over(ordered) - 1, F.lit(len(weights))) + 1
    rows = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place.cast("int")).cast("double"))
    rows = rows.withColumn("most", F.lit(float(max_epochs)) * F.col("source_size"))
    every = Window.partitionBy(F.lit(0))
    by_stop = every.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_stop.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    still = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / still)
    stops = F.col("most") <= F.col("level") * F.col("weight")
    rows = rows.withColumn("stops", stops).withColumn(
        "open_level", F.max(F.when(~stops, F.col("level"))).over(every))  # after the first open source it only falls
    return rows.select("source", "source_size", F.when(F.col("stops"), F.col("most")).otherwise(
        F.col("open_level") * F.col("weight")).alias("target"))


def whole_words() -> F.Column:
    """A source's target in whole words: at least one if there is any target."""
    return F.when(F.col("target") > 0, F.greatest(F.rint("target"), F.lit(1.0))).otherwise(0.0).cast("long")


def with_slots(targets: DataFrame, slot_bits: int = SLOT_BITS) -> DataFrame:
    """``targets`` with ``words``, the target in whole words, and ``slots``, the number of slots that share them.

    A source with any target gets at least one word and one slot, however small
    its share is.  So there are about ``2 ** slot_bits`` slots, and up to one
    more for each source.
    """
    block = F.greatest(F.sum("source_size").over(Window.partitionBy(F.lit(0))) / F.lit(1 << slot_bits), F.lit(1.0))
    return targets.withColumn("words", whole_words()).withColumn("slots", F.ceil(F.col("words") / block))


def schedule(targets: DataFrame) -> DataFrame:
    """``source``, ``rank``, ``slot``: which slots take from each source, and the how-manieth of its slots each is.

    The sources' slots lie side by side as points on a line.  Slot t looks at
    the point that is t with its bits read backwards (the van der Corput
    sequence), and is left out if the line ends before it.  So the first slots
    of any number are spread evenly over the line, and every point is met once.
    """
    every = Window.partitionBy(F.lit(0))
    order = every.orderBy(F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, 0)
    edge = targets.where("slots > 0").select("source", "slots", F.sum("slots").over(order).alias("end"),
                                             F.length(F.bin(F.sum("slots").over(every) - 1)).alias("bits"))
    points = edge.select("source", "bits", F.explode(F.sequence(F.col("end") - F.col("slots"), F.col("end") - 1)).alias("point"))
    points = points.withColumn("slot", F.expr("cast(conv(reverse(lpad(bin(point), bits, '0')), 2, 10) as int)"))
    return points.select("source", (F.row_number().over(Window.partitionBy("source").orderBy("slot")) - 1).alias("rank"),
                         "slot")


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = MAX_EPOCHS, slot_bits: int = SLOT_BITS) -> DataFrame:
    """What the mix takes of every document, as pieces in training order.

    Each source's documents, in hash order, form one endless line of words.  It
    ends at the source's target and is cut into equal blocks, one for each of
    its slots; the source's n-th slot takes its n-th block.
    Returns ``id``, ``place`` (in hash order), ``source``, ``size``, ``source_size``, ``target`` and
    ``pieces``: per piece its ``slot``, ``epoch``, first word (``start``) and
    number of ``words``.  The sums of ``words`` per source are its target, to
    within a word, and no word is taken more than ``max_epochs`` times.

    A null text has size 0, and so have texts without words; they have no
    pieces.  A null source is a source of its own.  Equal ids and equal rows are
    documents of their own, in a fixed order of id and text.  Of an empty table
    nothing is taken.
    """
    text = column(docs, text_col)
    sized = staged(docs.select(
        column(docs, id_col).alias("id"), column(docs, source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(column(docs, id_col), text).alias("place")), "document-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = staged(with_slots(source_targets(totals, weights, max_epochs), slot_bits), "source-targets")

    # Words before each document of its source: a sum over runs of the hash order, then one within the run.
    rows = sized.withColumn("run", F.shiftright("place", 64 - RUNS.bit_length() + 1))
    runs = rows.groupBy("source", "run").agg(F.sum("size").alias("run_size"))
    earlier = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(F.col("source").alias("s"), F.col("run").alias("r"),
                       F.coalesce(F.sum("run_size").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy("source", "run").orderBy("place", "id").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    rows = rows.join(runs, F.col("source").eqNullSafe(F.col("s")) & (F.col("run") == F.col("r"))).withColumn(
        "start", F.col("base") + F.col("before")).withColumn("key", F.monotonically_increasing_id())
    named = targets.select(F.col("source").alias("s2"), "source_size", "target", "words", "slots")
    rows = staged(rows.join(named, F.col("source").eqNullSafe(F.col("s2"))).select(
        "key", "id", "place", "source", "size", "source_size", "target", "words", "slots", "start"), "document-lines")

    # Block r starts at word r * words / slots, rounded down; a source's lines of all epochs follow each other.
    lines = rows.where("size > 0").select("key", "source", "size", "words", "slots", F.explode(
        F.transform(F.sequence(F.lit(0), F.lit(max_epochs - 1)), lambda e: F.struct(
            e.alias("epoch"), (F.col("start") + e * F.col("source_size")).alias("at")))).alias("line")).select("*", "line.*")
    lines = lines.where("at < words").withColumn("upto", F.least(F.expr("at + size"), "words"))
    blocks = lines.withColumn("rank", F.explode(F.expr(
        "sequence(((at + 1) * slots - 1) div words, (upto * slots - 1) div words)")))
    # The schedule grows with the number of sources, not with the corpus.
    plan, _ = bounded_broadcast(schedule(targets).select(F.col("source").alias("s3"), F.col("rank").alias("r3"), "slot"))
    pieces = blocks.join(plan, F.col("source").eqNullSafe(F.col("s3")) & (F.col("rank") == F.col("r3"))).withColumns({
        "from": F.greatest("at", F.expr("rank * words div slots")),
        "to": F.least("upto", F.expr("(rank + 1) * words div slots"))}).where("to > from")
    pieces = pieces.groupBy("key").agg(F.sort_array(F.collect_list(F.struct(
        "slot", "epoch", F.expr("from - at").alias("start"), F.expr("to - from").alias("words")))).alias("pieces"))
    return rows.join(pieces, "key", "left").select(
        "id", "place", "source", "size", "source_size", "target", F.coalesce("pieces", F.array()).alias("pieces"))


def words_taken(pieces: str = "pieces") -> F.Column:
    return F.aggregate(pieces, F.lit(0).cast("long"), lambda n, p: n + p["words"])


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    **options) -> DataFrame:
    """``docs`` in the mix's proportions: each document as often as the mix takes it.

    Documents stay whole.  The one at which a source's last slot ends counts if
    the mix takes at least half of it, or if it is all that there is of the source.
    """
    taken = mix(docs, id_col, text_col, source_col, **options)
    words = F.transform(F.sequence(F.lit(0), F.lit(options.get("max_epochs", MAX_EPOCHS) - 1)), lambda e: F.aggregate(
        F.filter("pieces", lambda p: p["epoch"] == e), F.lit(0).cast("long"), lambda n, p: n + p["words"]))
    times = F.size(F.filter(words, lambda w: (w > 0) & (2 * w >= F.col("size"))))
    alone = (whole_words() > 0) & (words_taken() == whole_words())
    times = F.greatest(times, alone.cast("int"))
    same = Window.partitionBy("id", "place").orderBy("times")
    taken = taken.select("id", "place", times.alias("times")).withColumn("nth", F.row_number().over(same))
    place = F.xxhash64(column(docs, id_col), column(docs, text_col))
    names = docs.columns
    rows = docs.select(F.struct(*[column(docs, c) for c in names]).alias("row"), column(docs, id_col).alias("i"),
                       place.alias("p")).withColumn("n", F.row_number().over(Window.partitionBy("i", "p").orderBy("p")))
    out = rows.join(taken.where("times > 0"), F.col("i").eqNullSafe(F.col("id")) & (F.col("p") == F.col("place"))
                    & (F.col("n") == F.col("nth")))
    return out.select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")
