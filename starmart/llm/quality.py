"""Line-first cleaning of texts, with Spark's own functions only.

Every line is judged by itself: prose ends with punctuation and is not littered with
symbols, menus are rows of items or lines of a word or two, boilerplate is short and uses stock phrases. Lines
that fail are taken out, and a document that loses too much of its text is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.shared import SPACES

HAS_WORD = "[^\\x20\\x09-\\x0D]"

#: Stock phrases of page furniture, in lower case.
BOILERPLATE = [
    "all rights reserved", "terms of use", "terms of service", "privacy policy", "cookie policy", "use cookies",
    "sign up for", "subscribe to", "click here", "read more", "log in", "share this", "enable javascript", "lorem ipsum",
]


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules and of the text a document may lose."""

    line_ends: tuple[str, ...] = (".", "!", "?", ":", ";", "…", '"', "'", "”", "’", "»", ")", "。", "！", "？", "।", "؟", "۔")
    max_symbol_share: float = 0.05
    max_shout_share: float = 0.05
    menu_separators: int = 3
    menu_words: int = 2
    boilerplate_chars: int = 200
    max_lost_share: float = 0.3


def line_passes(line: Column, rules: LineRules = LineRules()) -> Column:
    """Whether a line with words passes the punctuation, navigation and boilerplate rules."""
    trimmed = F.rtrim(line, F.lit(SPACES))
    size = F.length(line)
    ends = F.substring(trimmed, -1, 1).isin(*rules.line_ends)
    clean = F.regexp_count(line, F.lit("[#*$%&|<>]")) <= size * rules.max_symbol_share
    calm = F.regexp_count(line, F.lit("!")) <= F.greatest(size * rules.max_shout_share, F.lit(1.0))
    menu = F.regexp_count(line, F.lit("[|•»›]")) >= rules.menu_separators
    short = ~line.rlike(f"(?:{HAS_WORD}+[\\x20\\x09-\\x0D]+){{{rules.menu_words}}}{HAS_WORD}")
    low = F.lower(line)
    stock = F.lit(False)
    for phrase in BOILERPLATE:
        stock = stock | low.contains(phrase)
    return ends & clean & calm & ~menu & ~short & ~((size <= rules.boilerplate_chars) & stock)


def clean_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """One row per row of `docs`: doc_id, clean_text, n_lines, n_failed_lines, lost_share, accepted.

    Lines without a word are neither judged nor counted, and stay. A text without words,
    null or empty, loses nothing and is not accepted. Other columns are ignored.
    """
    return with_line_verdict(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), rules).select(
        "doc_id",
        F.array_join(F.transform(F.filter("judged", lambda x: x["ok"]), lambda x: x["line"]), "\n").alias("clean_text"),
        "n_lines", "n_failed_lines", "lost_share", "accepted",
    )


def with_line_verdict(rows: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Adds the judged lines of column `text` and what they amount to."""
    lines = F.split(F.coalesce(F.col("text"), F.lit("")), "\n")
    judged = rows.withColumn(
        "judged",
        F.transform(
            lines,
            lambda x: F.struct(
                x.alias("line"), x.rlike(HAS_WORD).alias("words"), F.when(x.rlike(HAS_WORD), line_passes(x, rules)).otherwise(True).alias("ok")
            ),
        ),
    )
    chars = lambda lines: F.aggregate(lines, F.lit(0).cast("long"), lambda n, x: n + F.length(x["line"]))
    counted = judged.withColumns(
        {
            "n_lines": F.size(F.filter("judged", lambda x: x["words"])).cast("long"),
            "n_failed_lines": F.size(F.filter("judged", lambda x: ~x["ok"])).cast("long"),
            "lost": chars(F.filter("judged", lambda x: ~x["ok"])),
            "all": chars(F.filter("judged", lambda x: x["words"])),
        }
    )
    share = F.when(F.col("all") > 0, F.col("lost") / F.col("all")).otherwise(F.lit(0.0))
    return counted.withColumn("lost_share", share).withColumn(
        "accepted", (F.col("n_lines") > 0) & (F.col("lost_share") <= rules.max_lost_share)
    )


def with_text_counts(rows: DataFrame, window: int = 3) -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of column `text`.

    n_repeat_words counts the words in windows of `window` words that the text holds twice or
    more. Windows are compared by 64-bit hashes: sorting them with their positions brings
    equal ones together, within the row.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.filter(F.split(text, "[\\x20\\x09-\\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(HAS_WORD))
    split = rows.withColumns({"words": words, "lines": lines})
    counted = split.withColumns(
        {
            "n_words": F.size("words").cast("long"),
            "word_chars": F.length(F.array_join("words", "")).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
            "hashes": F.transform("words", lambda w: F.xxhash64(w)),
        }
    ).drop("words", "lines")
    starts = F.slice("hashes", F.lit(1), F.greatest(F.size("hashes") - (window - 1), F.lit(0)))
    windows = F.transform(
        starts, lambda h, i: F.struct(F.xxhash64(h, *[F.get("hashes", i + k) for k in range(1, window)]).alias("hash"), i.alias("at"))
    )
    ordered = counted.withColumn("windows", F.sort_array(windows)).drop("hashes")
    same = lambda x, i: F.coalesce(F.get("windows", i)["hash"] == x["hash"], F.lit(False))
    repeated = F.sort_array(F.transform(F.filter("windows", lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"]))
    covered = F.aggregate(
        repeated,
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda a, at: F.struct((at + window).alias("end"), (a["n"] + at + window - F.greatest(a["end"], at)).alias("n")),
        lambda a: a["n"],
    )
    return ordered.withColumn("n_repeat_words", covered).drop("windows")
