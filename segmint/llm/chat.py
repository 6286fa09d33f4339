"""Chat formatting of conversations made of typed content parts.

Text parts are written out; image, audio and document parts become numbered
placeholders, listed as attachments with the tokens that they will expand to.
Control strings inside texts are escaped so that they can be read back.
"""

from __future__ import annotations

import math
import re
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
TURN_START, TURN_END = "<|turn|>", "<|end|>\n"
# Starts and bodies of the strings that chat templates give a meaning: <|...|>, <s>, </s>, [INST], [/INST].
_CONTROL = r"\||/?s>|/?INST\]"
_PLAIN = re.compile(rf"([<\[])(\\*)({_CONTROL})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)({_CONTROL})")


def escape(text: str) -> str:
    """Put a backslash after the first character of every control string."""
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(r"\1\2\3", text)


class PartVisitor:
    """Flattens the parts of one conversation, in order, and keeps its attachments."""

    def __init__(self, patch: int = 28, audio_rate: float = 25.0, page_tokens: int = 1024):
        self.patch, self.audio_rate, self.page_tokens = patch, audio_rate, page_tokens
        self.attachments: list[dict] = []

    def visit_all(self, parts) -> str:
        """All parts of a turn.  Neighbouring texts are one text, so that no control string arises between them."""
        out = []
        for kind, run in groupby(parts, key=lambda part: part["type"]):
            run = list(run)
            out += [escape("".join(p["text"] or "" for p in run))] if kind == "text" else map(self.visit, run)
        return "".join(out)

    def visit(self, part) -> str:
        handler = getattr(self, f"visit_{part['type']}", None)
        if handler is None:
            raise ValueError(f"unknown content part type: {part['type']}")
        return handler(part)

    def visit_image(self, part) -> str:
        tokens = math.ceil((part["width"] or 0) / self.patch) * math.ceil((part["height"] or 0) / self.patch)
        return self._attach("image", part, max(tokens, 1))

    def visit_audio(self, part) -> str:
        return self._attach("audio", part, max(math.ceil((part["seconds"] or 0) * self.audio_rate), 1))

    def visit_document(self, part) -> str:
        return self._attach("document", part, max(part["pages"] or 0, 1) * self.page_tokens)

    def _attach(self, kind: str, part, tokens: int) -> str:
        number = len(self.attachments)
        self.attachments.append({"number": number, "type": kind, "ref": part["ref"], "tokens": tokens})
        return f"<|{kind}:{number}|>"


def _role(role: str | None) -> str:
    return escape((role or "").replace("\\", "\\\\").replace("\n", "\\n"))


def _read_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def text_parts(turns: DataFrame, text: str = "text") -> DataFrame:
    """Plain turns as turns with one text part each; a null text is an empty one."""
    part = F.struct(F.lit("text").alias("type"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                    *(F.lit(None).alias(x) for x in ("ref", "width", "height", "seconds", "pages")))
    return turns.withColumn("parts", F.array(part.cast(PART)))


def format_conversations(turns: DataFrame, learned_role: str = "assistant", key: str = "conv_id", turn: str = "turn",
                         role: str = "role") -> DataFrame:
    """One formatted text per conversation.

    ``turns`` has the columns ``key, turn, role, parts``.  Turns are ordered by
    number, then role and content; repeated rows are turns of their own, and a
    null role or list of parts is empty.  Returns ``key, formatted``,
    ``loss_spans`` (where the texts of ``learned_role`` stand, as code points)
    and ``attachments`` (number, type, ref and expanded tokens, in order).
    """
    ordered = turns.groupBy(key).agg(F.sort_array(F.collect_list(
        F.struct(F.col(turn).alias("turn"), F.col(role).alias("role"), F.col("parts").alias("parts")))).alias("turns"))

    def render(frames):
        for frame in frames:
            out = []
            for turns_ in frame["turns"]:
                visitor, text, spans, size = PartVisitor(), [], [], 0
                for t in turns_:
                    head = f"{TURN_START}{_role(t['role'])}\n"
                    body = visitor.visit_all(t["parts"] if t["parts"] is not None else [])
                    if t["role"] == learned_role:
                        spans.append({"start": size + len(head), "end": size + len(head) + len(body)})
                    text += head, body, TURN_END
                    size += len(head) + len(body) + len(TURN_END)
                out.append(("".join(text), spans, visitor.attachments))
            result = pd.DataFrame(out, columns=["formatted", "loss_spans", "attachments"])
            result.insert(0, key, frame[key].to_numpy())
            yield result

    kind = turns.schema[key].dataType.simpleString()
    return ordered.mapInPandas(render, f"`{key}` {kind}, formatted string, loss_spans array<struct<start:long,end:long>>, "
                                       "attachments array<struct<number:int,type:string,ref:string,tokens:long>>")


def read_turns(formatted: str) -> list[dict]:
    """Roles and texts of a formatted conversation, as they were before."""
    turns = []
    for block in formatted.split(TURN_START)[1:]:
        role, _, body = block.partition("\n")
        turns.append({"role": _read_role(role), "text": unescape(body.removesuffix(TURN_END))})
    return turns


def read_back(conversations: DataFrame, key: str = "conv_id") -> DataFrame:
    """Read the output of ``format_conversations``: ``key``, its ``turns`` and the unescaped ``loss_text``."""

    def read(frames):
        for frame in frames:
            yield pd.DataFrame({
                key: frame[key],
                "turns": [read_turns(x) for x in frame["formatted"]],
                "loss_text": ["".join(unescape(x[s["start"]: s["end"]]) for s in spans)
                              for x, spans in zip(frame["formatted"], frame["loss_spans"])],
                "formatted_chars": frame["formatted"].str.len(),
            })

    kind = conversations.schema[key].dataType.simpleString()
    return conversations.select(key, "formatted", "loss_spans").mapInPandas(
        read, f"`{key}` {kind}, turns array<struct<role:string,text:string>>, loss_text string, formatted_chars long")
