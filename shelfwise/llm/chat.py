"""Write conversations as training text in which only chosen roles are learned from.

A template says how a turn opens and closes, which role may follow which, and whose words count for the
loss.  Every turn becomes three segments: opening, words, closing; each has a loss flag.  Where a role or
text holds one of the template's own strings, a backslash is put after the string's first character, and
one more where backslashes stand there already.  All other text is written as it is, and the written text
can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Strings around the role and the text of a turn.

    Each has two characters or more, no backslash, and its first character only once; those of ``before_role`` and
    ``after_text`` also don't stand further on in the other.  These two should be strings that ordinary text never holds.
    """

    before_role: str = "<turn "
    after_role: str = ">\n"
    after_text: str = "</turn>\n"
    learned: tuple[str, ...] = ("assistant",)
    #: The states are the roles: which may follow each; "" stands for the start and, among the followers, for the end.
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user", "")})


CHAT = Template()


def _held(strings: tuple[str, ...], backslash: str = "") -> str:
    """Pattern of the place after the first character of each string, where backslashes may stand."""
    return "|".join(rf"(?<={re.escape(x[0])}){backslash}(?=\\*{re.escape(x[1:])})" for x in strings)


def _around_text(template: Template) -> tuple[str, ...]:
    return template.before_role, template.after_text.rstrip("\n")


def escaped(text: Column, strings: tuple[str, ...]) -> Column:
    return F.regexp_replace(text, _held(strings), r"\\")


def unescaped(text: str, strings: tuple[str, ...]) -> str:
    return re.sub(_held(strings, r"\\"), "", text)


def segments(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """Rows of conv_id, place, part, segment, loss and in_order for ``turns`` (conv_id, turn, role, text).

    ``place`` numbers a conversation's turns by ``turn``; repeated turns follow each other by role and
    text.  ``in_order`` tells whether the template lets the turn follow the one before, and, for the
    last turn, end there.  Turns out of order are written all the same.  Null roles and texts count as
    empty; rows without a conversation belong together.
    """
    said = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = W.partitionBy("conv_id").orderBy("turn", "role", "text")
    steps = F.array(*[F.lit(f"{a}\n{b}") for a, after in template.follows.items() for b in after])
    follows = F.array_contains(steps, F.concat_ws("\n", F.coalesce(F.lag("role").over(order), F.lit("")), "role"))
    ends = F.lead("role").over(order).isNotNull() | F.array_contains(steps, F.concat("role", F.lit("\n")))
    parts = F.array(
        F.struct(F.concat(F.lit(template.before_role), escaped(F.col("role"), (template.after_role,)), F.lit(template.after_role)).alias("segment"), F.lit(False).alias("loss")),
        F.struct(escaped(F.col("text"), _around_text(template)).alias("segment"), F.col("role").isin(*template.learned).alias("loss")),
        F.struct(F.lit(template.after_text).alias("segment"), F.lit(False).alias("loss")))
    return (said.select("conv_id", F.row_number().over(order).alias("place"), (follows & ends).alias("in_order"), parts.alias("parts"))
            .select("conv_id", "place", "in_order", F.posexplode("parts").alias("part", "s"))
            .select("conv_id", "place", "part", "s.segment", "s.loss", "in_order"))


def read_back(written: DataFrame, template: Template = CHAT) -> DataFrame:
    """Digests of each conversation as read from its ``segments``, one row per conversation.

    Turns are found in the joined text by the template alone; the segments only say which parts are learned.
    They stream by in their order and a turn is dropped once read, so a conversation can be of any length.
    Text that the template can't read is an error.
    """
    turn = re.compile(f"{re.escape(template.before_role)}(.*?){re.escape(template.after_role)}(.*)", re.DOTALL)
    around = _around_text(template)

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, now, unread = None, None, ""

        def row():
            if unread:
                raise ValueError(f"conversation {conv} ends within a turn")
            return pd.DataFrame({"conv_id": pd.array([conv], "Int64"), "n_turns": now[0], "turns_sha256": now[1].hexdigest(), "loss_chars": now[2],
                                 "loss_sha256": now[3].hexdigest(), "formatted_chars": now[4], "in_order": now[5]})

        for batch in batches:
            done = []
            for s in batch.itertuples(index=False):
                this = None if pd.isna(s.conv_id) else int(s.conv_id)
                if now is None or this != conv:
                    if now:
                        done.append(row())
                    conv, now = this, [0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                if s.loss:
                    learned = unescaped(s.segment, around)
                    now[2] += len(learned)
                    now[3].update(learned.encode())
                now[4] += len(s.segment)
                now[5] &= bool(s.in_order)
                *turns, unread = (unread + s.segment).split(template.after_text)
                for written_turn in turns:
                    found = turn.fullmatch(written_turn)
                    if not found:
                        raise ValueError(f"conversation {conv} has text outside its turns")
                    now[0] += 1
                    now[1].update(f"{unescaped(found[1], (template.after_role,))}\n{unescaped(found[2], around)}\n".encode())
            if done:
                yield pd.concat(done)
        if now:
            yield row()

    return (written.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part")
            .mapInPandas(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                                 "formatted_chars long, in_order boolean"))
