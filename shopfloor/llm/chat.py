"""Chat formatting: conversations as training text with a loss mask.

A template declares the control strings around a turn, the roles a model is
trained to speak, and a finite-state machine of the turn orders it allows.  All
of it runs as Spark expressions.

Control strings inside a message would break out of its turn.  They are escaped
with a backslash after their first character (``<|end|>`` becomes
``<\\|end|>``), and strings that already look so get one backslash more, so the
original text can always be read back.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How conversations are written and which turn orders are valid."""

    turn: str = "<|turn|>"
    says: str = "<|says|>"
    end: str = "<|end|>"
    #: Roles whose texts carry loss.
    trained: tuple[str, ...] = ("assistant",)
    #: Control strings of other formats, which tokenizers may treat as special.
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
                                 "<|endoftext|>")
    #: From a state and a role to the next state; the machine starts in "start".
    moves: dict[tuple[str, str], str] = field(default_factory=lambda: {
        ("start", "system"): "briefed", ("start", "user"): "asked", ("briefed", "user"): "asked",
        ("asked", "assistant"): "answered", ("answered", "user"): "asked"})
    #: States in which a conversation may end.
    complete: tuple[str, ...] = ("answered",)

    def tails(self) -> str:
        """A pattern for what follows the first character of a control string."""
        strings = sorted({self.turn, self.says, self.end, *self.reserved}, key=len, reverse=True)
        # "<<SYS>>" is covered by its part from the second "<" on.
        tails = list(dict.fromkeys(re.sub(r"^[<\[]+", "", s) for s in strings))
        if any(re.search(r"[<\[\\]", t) or not t for t in tails):
            raise ValueError("control strings start with < or [, and have neither later on")
        return "|".join(r"\Q" + t + r"\E" for t in tails)


def escape(text: Column, template: Template) -> Column:
    return F.regexp_replace(text, rf"([<\[]\\*)({template.tails()})", r"$1\\$2")


def unescape(text: Column, template: Template) -> Column:
    return F.regexp_replace(text, rf"([<\[]\\*)\\({template.tails()})", "$1$2")


def turn_order(roles: Column, template: Template) -> Column:
    """The 1-based turn at which the order first breaks; 0 for a valid, complete
    conversation, and one past the last turn for one that stops too early."""
    moves = F.create_map(*(F.lit(x) for (state, role), then in template.moves.items()
                           for x in (f"{state} {role}", then)))
    start = F.struct(F.lit("start").alias("state"), F.lit(0).alias("turn"))

    def move(at: Column, role: Column) -> Column:
        then = F.try_element_at(moves, F.concat_ws(" ", at["state"], F.coalesce(role, F.lit(""))))
        return F.when(at["state"] == "broken", at).otherwise(F.struct(
            F.coalesce(then, F.lit("broken")).alias("state"), (at["turn"] + 1).alias("turn")))

    return F.aggregate(roles, start, move, lambda at: F.when(
        at["state"] == "broken", at["turn"]).when(
        at["state"].isin(*template.complete), 0).otherwise(at["turn"] + 1))


def format_conversations(messages: DataFrame, template: Template = Template(),
                         conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One row per conversation: its id, ``broken_at`` (see ``turn_order``) and
    ``segments``, an array of ``text`` and ``loss`` that joins up to the formatted text.

    Turns are sorted by number, equal numbers by role and text; nulls come first.
    A null text or role is empty, repeated rows are turns of their own, and
    conversations with a broken order are formatted and marked, not dropped.
    """
    turns = messages.groupBy(F.col(conversation).alias("id")).agg(F.sort_array(F.collect_list(
        F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                 F.coalesce(F.col(text), F.lit("")).alias("text")))).alias("turns"))

    def segment(part: Column, loss: Column) -> Column:
        return F.struct(part.alias("text"), loss.alias("loss"))

    no = F.lit(False)
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(template.turn), escape(t["role"], template), F.lit(template.says)),
                no),
        segment(escape(t["text"], template), t["role"].isin(*template.trained)),
        segment(F.lit(template.end), no))))
    return turns.select(F.col("id").alias(conversation),
                        turn_order(F.col("turns.role"), template).alias("broken_at"),
                        segments.alias("segments"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(segments["text"], "")


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns of a formatted text, as an array of ``role`` and ``text``."""
    parts = F.split(formatted, r"\Q" + template.end + r"\E", -1)
    turns = F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))

    def read(part: Column) -> Column:
        sides = F.split(part, r"\Q" + template.says + r"\E", -1)
        name = F.substring(sides[0], len(template.turn) + 1, 1 << 30)
        return F.struct(unescape(name, template).alias("role"),
                        unescape(sides[1], template).alias("text"))

    return F.transform(turns, read)


def loss_text(segments: Column, template: Template = Template()) -> Column:
    """All original text under the loss mask."""
    under = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(under, lambda s: unescape(s["text"], template)), "")


def conversation_digest(messages: DataFrame, template: Template = Template()) -> DataFrame:
    """Each formatted conversation read back: its turns, its text under loss and its
    length, as sizes and SHA-256 digests."""
    done = format_conversations(messages, template).select(
        "conv_id", "broken_at", formatted_text(F.col("segments")).alias("formatted"),
        loss_text(F.col("segments"), template).alias("loss"))
    turns = done.withColumn("turns", read_turns(F.col("formatted"), template))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        (F.col("broken_at") == 0).alias("valid_order"))
