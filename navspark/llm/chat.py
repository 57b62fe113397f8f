"""Chat transcripts as single training texts, with Spark expressions only.

Each turn becomes ``<|role|>`` and its text; a block of turns by one role ends with
``<|end|>``, and turns inside a block are parted by ``<|more|>``::

    <|user|>Hello<|end|><|assistant|>Hi.<|more|>How are you?<|end|>

Texts and roles may hold any characters.  Strings that would read as control
strings, of this template or of other common ones, get a backslash after their
first character (``<\\|end|>``, ``[\\/INST]``); reading takes one backslash away, so
texts that have such backslashes already come back whole too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END, MORE = "<|end|>", "<|more|>"
LOSS_ROLE = "assistant"

#: The first character of a control string, backslashes if any, and what follows.
_PLAIN = r"(?i)([<\[])(\\*)(\||/?s>|/?INST\]|</?SYS>>)"
_ESCAPED = r"(?i)([<\[])\\(\\*)(\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    """``text`` with its control strings disarmed."""
    return F.regexp_replace(text, _PLAIN, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def _escape_role(role: Column) -> Column:
    """Roles stand in a marker, so its end is disarmed in them too."""
    return F.regexp_replace(escape(role), r"\|(\\*)>", r"|\\$1>")


def _unescape_role(role: Column) -> Column:
    return unescape(F.regexp_replace(role, r"\|\\(\\*)>", "|$1>"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, ``formatted`` and ``loss_spans``.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  Rows are
    taken in order of turn, ties by role and text, NULL first; repeated rows are turns
    of their own.  NULL roles and texts are empty; rows with a NULL conv_id form one
    conversation.  ``loss_spans`` holds, for each turn of the assistant, where its text
    begins in ``formatted`` (from 1) and its length in characters.
    """
    ordered = turns.groupBy("conv_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.coalesce(F.col("turn").cast("bigint"), F.lit(-(2**63))).alias("turn"),
                    F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"),
                )
            )
        ).alias("turns")
    )
    empty = "CAST(array() AS array<struct<role:string,texts:array<string>>>)"
    merged = F.aggregate(
        "turns",
        F.expr(empty),
        lambda done, turn: F.when(
            (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["role"] == turn["role"]),
            F.concat(
                F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))),
                F.array(
                    F.struct(
                        turn["role"].alias("role"),
                        F.concat(F.try_element_at(done, F.lit(-1))["texts"], F.array(escape(turn["text"]))).alias("texts"),
                    )
                ),
            ),
        ).otherwise(
            F.concat(done, F.array(F.struct(turn["role"].alias("role"), F.array(escape(turn["text"])).alias("texts"))))
        ),
    )

    def pieces(block: Column) -> Column:
        """A block as (text before a turn's text, that text, whether it is learnt)."""
        head = F.concat(F.lit("<|"), _escape_role(block["role"]), F.lit("|>"))
        return F.transform(
            block["texts"],
            lambda text, i: F.struct(
                F.when(i == 0, head).otherwise(F.lit(MORE)).alias("before"),
                text.alias("text"),
                F.when(i == F.size(block["texts"]) - 1, F.lit(END)).otherwise(F.lit("")).alias("after"),
                (block["role"] == LOSS_ROLE).alias("learnt"),
            ),
        )

    parts = ordered.select("conv_id", merged.alias("blocks")).select(
        "conv_id", F.flatten(F.transform("blocks", pieces)).alias("parts")
    )
    start = "CAST(named_struct('at', 1L, 'spans', array()) AS struct<at:bigint,spans:array<struct<start:bigint,length:bigint>>>)"
    placed = F.aggregate(
        "parts",
        F.expr(start),
        lambda state, part: F.struct(
            (
                state["at"] + F.length(part["before"]) + F.length(part["text"]) + F.length(part["after"])
            ).cast("bigint").alias("at"),
            F.when(
                part["learnt"],
                F.concat(
                    state["spans"],
                    F.array(
                        F.struct(
                            (state["at"] + F.length(part["before"])).cast("bigint").alias("start"),
                            F.length(part["text"]).cast("bigint").alias("length"),
                        )
                    ),
                ),
            )
            .otherwise(state["spans"])
            .alias("spans"),
        ),
    )
    text = F.array_join(F.transform("parts", lambda p: F.concat(p["before"], p["text"], p["after"])), "")
    return parts.select("conv_id", text.alias("formatted"), placed["spans"].alias("loss_spans"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """All columns of formatted conversations and ``turns``, the (role, text) pairs read from them."""
    blocks = F.filter(F.split("formatted", r"<\|end\|>"), lambda block: block != "")
    head = r"(?s)^<\|(.*?)\|>(.*)$"

    def turns(block: Column) -> Column:
        role = _unescape_role(F.regexp_extract(block, head, 1))
        texts = F.split(F.regexp_extract(block, head, 2), r"<\|more\|>")
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return formatted.withColumn("turns", F.flatten(F.transform(blocks, turns)))


def learnt_text(formatted: str = "formatted", spans: str = "loss_spans") -> Column:
    """All text under the loss mask of a formatted conversation, control strings restored."""
    cut = F.transform(
        spans, lambda s: unescape(F.substring(F.col(formatted), s["start"].cast("int"), s["length"].cast("int")))
    )
    return F.array_join(cut, "")
