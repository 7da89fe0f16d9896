"""The corpus operators with production settings, over the tables in a folder.

Every function takes (spark, folder), reads whole tables and returns a full result.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import chat, exact_dedup, language, licenses, line_templates, main_text, mixing, near_dedup, packing, phrases, quality, repeats
from starmart.llm.license_texts import PHRASES, TEMPLATES
from starmart.llm.shared import read_table


def vocabulary() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language.fit(docs.where(~held_out))
    found = language.identify(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses when strings of 100 bytes that stand earlier are taken out."""
    left = repeats.remove_repeats(read_table(spark, folder, "documents"))
    return left.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stands for its text."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into the source mix."""
    return mixing.mixture(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document, or piece of one, in training sequences of 1024 tokens."""
    return packing.pack(read_table(spark, folder, "documents"), vocabulary())


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document and whether it is kept.

    Short or repetitive documents fail at once; the others stay unless line-first cleaning
    takes out too much of them.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    counted = quality.with_text_counts(quality.with_line_verdict(docs).drop("judged"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("accepted")).alias("kept"), "n_lines", "n_failed_lines", "lost_share",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document, and whether the document stands for it."""
    classes = near_dedup.near_duplicate_classes(read_table(spark, folder, "documents"))
    return classes.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def without_template_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return line_templates.remove_template_lines(read_table(spark, folder, "documents"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names or quotes.

    Phrases give the base labels; notices and full texts add labels of their own. The score
    is 1 where a notice or text matches in full, 0.5 where only a phrase does, else 0.
    """
    base = [f"phrase {label}" for _, label in PHRASES]
    found = licenses.license_spans(read_table(spark, folder, "documents"), [(f"phrase {label}", phrase) for phrase, label in PHRASES] + TEMPLATES)
    named = F.filter("spans", lambda s: s["label"].isin(base))
    names = lambda spans: F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(spans, lambda s: F.regexp_replace(s["label"], "^phrase ", "")))))
    starts = F.transform(named, lambda s: s["start"])
    return found.select(
        "doc_id", "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        names(named).alias("base_labels"), names(F.col("spans")).alias("labels"),
        F.when(F.size("spans") > F.size(named), 1.0).when(F.size(named) > 0, 0.5).otherwise(0.0).alias("score"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, without what stands around it."""
    found = main_text.main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"), name="text")
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words attract each other most."""
    return phrases.collocations(read_table(spark, folder, "documents"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats all turns, reads them back and sums up every conversation.

    Turns are ordered by number, then by what is formatted. They stream through in order,
    so no conversation is held in memory.
    """
    turns = chat.format_turns(conversations, chat.text_part(F.col("text"))).select("conv_id", "turn", "formatted", "loss")

    def row(conv, state) -> tuple:
        return conv, state["turns"], state["all"].hexdigest(), state["loss_chars"], state["loss"].hexdigest(), state["chars"]

    def read_back(batches):
        conv, state, kind = None, None, None
        for batch in batches:
            rows, kind = [], batch.schema.field(0).type
            for key, _, formatted, loss in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or key != conv:
                    if state:
                        rows.append(row(conv, state))
                    conv, state = key, {"turns": 0, "chars": 0, "loss_chars": 0, "all": hashlib.sha256(), "loss": hashlib.sha256()}
                role, text = chat.read_turn(formatted)
                trained = "".join(chat.unescape(formatted[s["start"] : s["stop"]]) for s in loss)
                state["turns"] += 1
                state["chars"] += len(formatted)
                state["loss_chars"] += len(trained)
                state["all"].update(f"{role}\n{text}\n".encode())
                state["loss"].update(trained.encode())
            yield from pack(rows, kind)
        if state:
            yield from pack([row(conv, state)], kind)

    def pack(rows, kind):
        if rows:
            columns = list(zip(*rows))
            kinds = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    kind = turns.schema["conv_id"].dataType.simpleString()
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted").mapInArrow(
        read_back, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
