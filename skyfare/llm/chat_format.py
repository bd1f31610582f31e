"""Formats conversations for instruction tuning, with a loss mask, and reads them back.

Template: each run of turns by one role becomes

    <|im_start|>role<|im_sep|>text<|im_end|>

and further turns of the same run follow as another <|im_sep|>text before the
end mark. Control strings inside texts and roles get one backslash after
their first character, ones that already have backslashes get one more, so
removing one restores the text exactly and no text can forge a mark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# The marks above and those of other common chat templates, without their first character.
CONTROL_TAILS = r"(?:\|im_start\||\|im_sep\||\|im_end\||/?s)>|/?INST\]"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*(?:{CONTROL_TAILS}))", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*(?:{CONTROL_TAILS}))", r"$1$2")


def format_conversations(rows: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conv_id: `formatted`, the training text, and `segments`, its loss mask.

    Segments are the pieces of `formatted` in order, each with `loss` true
    for the texts of trained_role; joined they are `formatted`. Turns are
    sorted by turn (nulls first), role and text, so ties have one order.
    Null texts and roles count as empty, repeated rows stay repeated turns,
    and rows with a null conv_id form one conversation. Other columns are ignored.
    """
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def pieces(t: Column, i: Column) -> Column:
        before = F.get(F.col("turns"), i - 1)["role"]
        merged = F.coalesce(before == t["role"], F.lit(False))
        opening = F.concat(F.when(i > 0, F.lit(END)).otherwise(""), F.lit(START), escape(t["role"]), F.lit(SEPARATOR))
        return F.array(
            F.struct(F.when(merged, F.lit(SEPARATOR)).otherwise(opening).alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(t["text"]).alias("text"), (t["role"] == trained_role).alias("loss")))

    end = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))
    segments = F.concat(F.flatten(F.transform("turns", pieces)), end)
    return (turns.select("conv_id", segments.alias("segments"))
            .select("conv_id", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments"))


def parse_turns(formatted: Column) -> Column:
    """The turns, as structs of role and text, that a formatted conversation holds."""
    blocks = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda b: b != "")

    def turns(block: Column) -> Column:
        parts = F.split(F.regexp_replace(block, r"<\|im_end\|>$", ""), r"<\|im_sep\|>")
        return F.transform(F.slice(parts, 2, F.size(parts)),
                           lambda text: F.struct(unescape(F.get(parts, F.lit(0))).alias("role"),
                                                 unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing in between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests of what formatted conversations hold, read back from them.

    turns_sha256 is over role, line feed, text, line feed per turn; loss_sha256
    over all text under the loss mask. Both tell whether a stored training set
    still holds the conversations it was made from.
    """
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (formatted
            .select("conv_id", parse_turns(F.col("formatted")).alias("turns"),
                    loss_text(F.col("segments")).alias("loss"), F.length("formatted").alias("chars"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.col("chars").cast("long").alias("formatted_chars")))
