"""Mixing sources to target weights with hash-threshold histograms.

Every row gets a fixed hash. For each source, sizes are summed by the leading bits of the
hash; the running sum names the one bucket in which the source's budget runs out, and only
that bucket is summed again by the next bits. The result is one hash threshold a source,
so the mix is a filter: no row is sorted or numbered, and a rerun takes the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.shared import WORD, free_name, stored

#: Bits of the hash that one pass resolves, and the number of passes.
BITS, PASSES = 12, 4


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _code(id_col: str, text_col: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(id_col, text_col), 64 - BITS * PASSES)


def target_sizes(totals: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Adds `target` to (source, source_size), one row a source.

    Sources in code-point order, null last, take `weights` in turn and divide `share` times
    the sum of all sizes. None gets over `most` times its size; what it can't take goes to
    the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    pattern = F.array(*[F.lit(float(w)) for w in weights])
    weighted = totals.withColumn("weight", pattern[((F.row_number().over(order) - 1) % len(weights)).cast("int")])
    # In order of limit per weight, the sources at their limit come first. The level that
    # the rest share is the highest that the budget gives when all before a source are full.
    limit = F.col("source_size") * F.lit(float(most))
    by_level = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    level = (budget - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return weighted.withColumn("level", level).select(
        "source", "source_size", F.least(limit, F.max("level").over(everything) * F.col("weight")).alias("target")
    )


def _thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole copies that every row gives, and `cut`; rows whose code is below it give one more."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    state = targets.withColumn("whole", whole).select(
        "*", (F.col("target") - F.col("whole") * F.col("source_size")).alias("need"), F.lit(0).cast("long").alias("at")
    )
    # Each pass reads the state twice. Written in between, it doesn't double the query with every pass.
    state = stored(state, "targets")
    for level in range(1, PASSES + 1):
        below = BITS * (PASSES - level)
        open_ = state.select(F.col("source").alias("s"), "need", "at")
        bucket = F.shiftright("code", below)
        inside = sized.join(open_, sized["source"].eqNullSafe(open_["s"]) & (F.shiftright("code", below + BITS) == F.col("at")))
        sums = inside.groupBy("s", bucket.alias("bucket")).agg(F.sum("size").alias("size"), F.first("need").alias("need"))
        running = Window.partitionBy("s").orderBy("bucket")
        reached = sums.withColumn("upto", F.sum("size").over(running)).where(F.col("upto") > F.col("need"))
        edge = reached.groupBy("s").agg(F.min_by(F.struct("bucket", "size", (F.col("need") - F.col("upto") + F.col("size")).alias("need")), "bucket").alias("edge"))
        found = state.join(edge, state["source"].eqNullSafe(edge["s"]), "left").select(
            "source", "source_size", "target", "whole",
            F.col("edge.need").alias("need"), F.col("edge.bucket").alias("at"), F.col("edge.size").alias("edge_size"),
        )
        state = stored(found, "thresholds")
    # The last bucket holds one row, or rows alike in id and text: it is taken if that comes nearer.
    cut = F.col("at") + F.when(F.col("need") * 2 >= F.col("edge_size"), 1).otherwise(0)
    return state.select("source", "source_size", "target", "whole", F.coalesce(cut, F.lit(0)).alias("cut"))


def _mix(docs: DataFrame, id_col: str, text_col: str, source_col: str, weights, share, most) -> tuple[DataFrame, DataFrame]:
    sized = stored(
        docs.select(
            F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), _code(id_col, text_col).alias("code")
        ),
        "sizes",
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return sized, _thresholds(sized, target_sizes(totals, weights, share, most))


def mixture(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
) -> DataFrame:
    """One row per row of `docs`: doc_id, source, size in words, source_size, target of its
    source, copies in the mix, and taken (size times copies).

    Null text has size 0, and null is a source of its own. Texts without words fill no
    target, so they come as often as every row of their source does at least. Rows alike in id and text are
    taken together. An empty table gives an empty result; other columns are ignored.
    """
    sized, cuts = _mix(docs, id_col, text_col, source_col, weights, share, most)
    per_source = cuts.withColumnRenamed("source", "s")
    copies = F.col("whole") + F.when((F.col("code") < F.col("cut")) & (F.col("size") > 0), 1).otherwise(0)
    return sized.join(per_source, sized["source"].eqNullSafe(per_source["s"])).select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (F.col("size") * copies).alias("taken")
    )


def mix(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
) -> DataFrame:
    """The rows that the mix takes, with the columns of `docs`; a row taken twice comes twice."""
    _, cuts = _mix(docs, id_col, text_col, source_col, weights, share, most)
    s, whole, cut, n = (free_name(docs, x) for x in ("mix_source", "mix_whole", "mix_cut", "mix_copy"))
    per_source = cuts.select(F.col("source").alias(s), F.col("whole").alias(whole), F.col("cut").alias(cut))
    copies = (F.col(whole) + F.when((_code(id_col, text_col) < F.col(cut)) & (word_count(docs[text_col]) > 0), 1).otherwise(0)).cast("int")
    return (
        docs.join(per_source, docs[source_col].eqNullSafe(per_source[s]))
        .withColumn(n, F.explode(F.array_repeat(F.lit(1), copies)))
        .select(*[docs[c] for c in docs.columns])
    )
