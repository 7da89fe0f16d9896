"""Chat formatting of typed content parts.

A visitor flattens the parts of a turn (text, image, audio, document) in order: text is
escaped, anything else becomes a numbered placeholder whose reference and token count are
recorded. A turn is written as `<|turn|>role<|text|>content<|end|>`, and a conversation is
its turns one after the other, so a conversation of any length needs no more memory than
its longest turn. Control strings inside roles and texts get a backslash after their first
character (one more where there are some), which `read_turn` takes away again.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: What follows the first character of a control string, ours or other chat formats'.
_CONTROL = r"(?=\||/?s>|/?INST\]|<SYS>>|</SYS>>)"
_ESCAPE = re.compile(r"([<\[]\\*)" + _CONTROL)
_UNESCAPE = re.compile(r"([<\[]\\*)\\" + _CONTROL)
_PLACEHOLDER = re.compile(r"<\|(?:image|audio|document|attachment):\d+\|>")

PART = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
FORMATTED = (
    "conv_id {id}, turn {turn}, formatted string, loss array<struct<start:long,stop:long>>, "
    "attachments array<struct<type:string,ref:string,tokens:long>>, attachment_tokens long"
)


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1", text)


@dataclass(frozen=True)
class Expansion:
    """Tokens that a model puts in place of an attachment."""

    image_patch: int = 28
    audio_tokens_per_second: float = 25.0
    tokens_per_page: int = 1024


@dataclass
class FlatContent:
    """Visitor that collects the flat content of one turn."""

    expansion: Expansion
    pieces: list[str] = field(default_factory=list)
    texts: list[tuple[int, int]] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)
    length: int = 0

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['type']}", self.visit_other)(part)

    def add(self, piece: str) -> None:
        self.pieces.append(piece)
        self.length += len(piece)

    def attach(self, part: dict, kind: str, tokens: int) -> None:
        self.add(f"<|{kind}:{len(self.attachments)}|>")
        self.attachments.append({"type": part["type"], "ref": part["ref"], "tokens": tokens})

    def visit_text(self, part: dict) -> None:
        start = self.length
        self.add(escape(part["text"] or ""))
        self.texts.append((start, self.length))

    def visit_image(self, part: dict) -> None:
        across, down = (math.ceil((part[side] or 0) / self.expansion.image_patch) for side in ("width", "height"))
        self.attach(part, "image", across * down)

    def visit_audio(self, part: dict) -> None:
        self.attach(part, "audio", math.ceil((part["seconds"] or 0) * self.expansion.audio_tokens_per_second))

    def visit_document(self, part: dict) -> None:
        self.attach(part, "document", (part["pages"] or 0) * self.expansion.tokens_per_page)

    def visit_other(self, part: dict) -> None:
        self.attach(part, "attachment", 0)


def format_turn(role: str | None, parts: list[dict] | None, trained_role: str, expansion: Expansion) -> tuple:
    """(formatted turn, spans of it under the loss mask, attachments)."""
    content = FlatContent(expansion)
    for part in parts or []:
        if part is not None:
            content.visit(part)
    head = f"{TURN}{escape(role or '')}{TEXT}"
    spans = [{"start": len(head) + a, "stop": len(head) + b} for a, b in content.texts if b > a] if role == trained_role else []
    return f"{head}{''.join(content.pieces)}{END}", spans, content.attachments


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn, without its placeholders."""
    role, _, rest = formatted.removeprefix(TURN).partition(TEXT)
    return unescape(role), "".join(map(unescape, _PLACEHOLDER.split(rest.removesuffix(END))))


def text_part(text: Column) -> Column:
    """Content of a turn that has text only."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"))).cast(
        "array<struct<type:string,text:string>>"
    )


def format_turns(
    turns: DataFrame, parts: Column, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
    trained_role: str = "assistant", expansion: Expansion = Expansion(),
) -> DataFrame:
    """One row per turn: conv_id, turn, formatted, loss (spans of `formatted`), attachments
    (type, ref, tokens; in the order of their placeholders) and attachment_tokens.

    `parts` is an array of structs with type and any of text, ref, width, height, seconds
    and pages. Null roles, texts and part lists count as empty, parts of unknown type as
    attachments of no tokens, and a turn that comes twice is formatted twice. Only texts of
    `trained_role` are under the loss mask. Other columns are ignored.
    """
    names = ["type", "text", "ref", "width", "height", "seconds", "pages"]
    given = {f.name for f in turns.select(parts.alias("p")).schema["p"].dataType.elementType.fields}
    kinds = dict(zip(names, ["string", "string", "string", "int", "int", "double", "int"]))
    full = F.transform(
        parts, lambda p: F.struct(*[(p[n] if n in given else F.lit(None)).cast(kinds[n]).alias(n) for n in names])
    )
    rows = turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), full.alias("parts"))
    span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
    attachment = pa.list_(pa.struct([("type", pa.string()), ("ref", pa.string()), ("tokens", pa.int64())]))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [format_turn(r, p, trained_role, expansion) for r, p in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            texts, spans, attached = zip(*made) if made else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(spans, span), pa.array(attached, attachment),
                 pa.array([sum(a["tokens"] for a in each) for each in attached], pa.int64())],
                names=["conv_id", "turn", "formatted", "loss", "attachments", "attachment_tokens"],
            )

    kind = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    return rows.mapInArrow(write, FORMATTED.format(id=kind["conv_id"], turn=kind["turn"]))
