"""Removal of lines that follow a template shared by many documents.

Lines are parsed like logs, by a tree of fixed depth: the number of words first, then the
leading words. Within a leaf, a word that many documents have in its place is constant;
anything else is a variable field. Lines with the same constants follow the same template,
and templates that recur across documents are page furniture. Spark's own functions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.shared import WORD, free_name, stored

FIELD = "<*>"


def remove_template_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    least_docs: int = 10, leading_words: int = 3, least_constant: float = 0.6,
) -> DataFrame:
    """One row per row of `docs`: doc_id, text without template lines, n_lines, n_removed.

    A template recurs if lines of at least `least_docs` documents follow it and at least
    `least_constant` of its words are constant. Words with a digit are fields from the
    start. Lines may be of any length; those without a word stay. Null text stays null and
    has no lines. Rows alike in id and text are one document. Other columns are ignored.
    """
    key = F.xxhash64(F.col(id_col).cast("string"), text_col)
    lines = F.split(F.coalesce(F.col(text_col), F.lit("")), "\n")
    placed = docs.select(key.alias("doc"), F.posexplode(lines).alias("place", "body"))
    words = F.filter(F.split("body", "[\\x20\\x09-\\x0D]+"), lambda w: w != "")
    plain = lambda w: F.when(w.rlike("[0-9]"), FIELD).otherwise(w)
    leading = F.transform(F.slice("words", 1, leading_words), plain)
    parsed = (
        placed.where(F.col("body").rlike(WORD))
        .select("doc", "place", words.alias("words"))
        .select("doc", "place", "words", F.xxhash64(F.size("words"), leading).alias("leaf"))
    )
    # Written first, so that Spark knows its size when it plans the join: only lines in
    # leaves that enough lines reach are spelled out, and no others are moved.
    busy = stored(parsed.groupBy("leaf").agg(F.count("*").alias("n")).where(F.col("n") >= least_docs).select("leaf"), "leaves")
    spelled = parsed.join(busy, "leaf").select("doc", "place", "leaf", F.transform("words", plain).alias("words"))
    placed = stored(spelled.withColumn("line", F.xxhash64("words")), "lines")
    met = stored(placed.select("leaf", "line", "doc").distinct(), "met")
    # A document with several lines in a leaf counts once for a word or template that they share.
    # The others are counted by line, so that few rows are left even of a very common one.
    several = met.groupBy("leaf", "doc").agg(F.count("*").alias("n")).where("n > 1").select("leaf", "doc")
    often = stored(met.join(several, ["leaf", "doc"]), "met-often")
    once = stored(met.join(several, ["leaf", "doc"], "left_anti").groupBy("leaf", "line").agg(F.count("*").alias("n")), "met-once")

    def recurring(lines: DataFrame, by: list[str]) -> DataFrame:
        """Values of `by` that lines of at least `least_docs` documents have."""
        counted = lines.join(once, ["leaf", "line"]).groupBy(*by).agg(F.sum("n").alias("n"))
        distinct = lines.join(often, ["leaf", "line"]).select(*by, "doc").distinct().groupBy(*by).agg(F.count("*").alias("n"))
        return counted.unionByName(distinct).groupBy(*by).agg(F.sum("n").alias("n")).where(F.col("n") >= least_docs).select(*by)

    spelled = placed.groupBy("leaf", "line").agg(F.any_value("words").alias("words"))
    cells = stored(spelled.select("leaf", "line", F.posexplode("words").alias("at", "word")), "cells")
    constant = recurring(cells.where(F.col("word") != FIELD), ["leaf", "at", "word"]).withColumn("constant", F.lit(True))
    field = F.when(F.col("constant"), F.col("word")).otherwise(FIELD)
    followed = cells.join(constant, ["leaf", "at", "word"], "left").groupBy("leaf", "line").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("at", field.alias("word")))), lambda c: c["word"]).alias("template")
    )
    constants = F.size(F.filter("template", lambda w: w != FIELD))
    templates = stored(
        followed.where(constants >= least_constant * F.size("template")).select("leaf", "line", F.xxhash64("leaf", "template").alias("template")), "templates"
    )
    shared = templates.join(recurring(templates, ["template"]), "template").select("line").distinct()
    removed = placed.select("doc", "place", "line").join(shared, "line").groupBy("doc").agg(F.collect_set("place").alias("places"))
    doc, places = free_name(docs, "doc"), free_name(docs, "places")
    joined = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), key.alias(doc)).join(
        removed.toDF(doc, places), doc, "left"
    )
    gone = F.coalesce(F.col(places), F.array().cast("array<int>"))
    left = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains(gone, i))
    return joined.select(
        "doc_id", F.array_join(left, "\n").alias("text"),
        F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long").alias("n_lines"), F.size(gone).cast("long").alias("n_removed"),
    )
