"""Chats as training text: a declarative template, a state machine over the roles, a loss flag per segment.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as ``<word>role``, a line break, its text, ``</word>`` and a line break.

    `follows` says which roles may come after which; the empty name stands for the start. A chat is in
    order if every turn follows its predecessor and the last one has a role of `ends`. The texts of
    `learned` roles are under the loss mask.
    """

    word: str = "turn"
    learned: Sequence[str] = ("assistant",)
    ends: Sequence[str] = ("assistant",)
    follows: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {
            "": ("system", "user"),
            "system": ("user",),
            "user": ("assistant", "tool"),
            "assistant": ("user", "tool"),
            "tool": ("assistant", "tool"),
        }
    )

    def escape(self, text: Column) -> Column:
        """Puts a backslash behind the first character of every control string, so that none is left."""
        return F.regexp_replace(text, rf"<(\\*/?{self.word}>)", r"<\\$1")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"<\\(\\*/?{self.word}>)", r"<$1")

    def escape_role(self, role: Column) -> Column:
        return self.escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))

    def unescape_role(self, role: Column) -> Column:
        whole = F.split(self.unescape(role), r"\\\\")
        return F.array_join(F.transform(whole, lambda part: F.replace(part, F.lit("\\n"), F.lit("\n"))), "\\")


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """(conv_id, segments, formatted, in_order) for every conversation of `turns` (conv_id, turn, role, text).

    `segments` are (text, loss) in order, and `formatted` is their texts joined. Turns are ordered by
    turn, then role and text; null turns come first, null roles and texts count as empty, repeated rows
    stay, and rows without conv_id form one conversation. Conversations out of order are formatted too.
    """
    moves = [(f"{a}\n{b}", b) for a, after in template.follows.items() for b in after]
    table = F.create_map(*[F.lit(x) for move in moves for x in move])
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    ordered = turns.groupBy("conv_id").agg(
        F.array_sort(
            F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))
        ).alias("turns")
    )
    state = F.aggregate(
        "turns", F.lit(""), lambda at, t: F.coalesce(F.try_element_at(table, F.concat(at, F.lit("\n"), t.role)), F.lit("\n"))
    )
    segments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                segment(F.concat(F.lit(f"<{template.word}>"), template.escape_role(t.role), F.lit("\n")), F.lit(False)),
                segment(template.escape(t.text), t.role.isin(*template.learned)),
                segment(F.lit(f"</{template.word}>\n"), F.lit(False)),
            ),
        )
    )
    return ordered.select("conv_id", segments.alias("segments"), state.isin(*template.ends).alias("in_order")).select(
        "conv_id", "segments", F.array_join("segments.text", "").alias("formatted"), "in_order"
    )


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The (role, text) turns that a formatted chat holds."""
    pieces = F.split(formatted, f"</{template.word}>\n")
    bodies = F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), lambda p: F.substring(p, len(template.word) + 3, 2**31 - 1))
    return F.transform(
        bodies,
        lambda b: F.struct(
            template.unescape_role(F.substring_index(b, "\n", 1)).alias("role"),
            template.unescape(F.substr(b, F.length(F.substring_index(b, "\n", 1)) + 2)).alias("text"),
        ),
    )


def learned_text(segments: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The original texts under the loss mask, with nothing between them."""
    under = F.filter(segments, lambda s: s.loss)
    return F.array_join(F.transform(under, lambda s: template.unescape(s.text)), "")
