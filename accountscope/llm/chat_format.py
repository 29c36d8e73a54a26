"""Chat conversations as marked-up text segments with loss flags.

A template declares the marks around a turn, which roles are trained on, and which role
may follow which.  The last is a small state machine whose state is the role before.
Control strings inside texts are escaped with a backslash, so marks stay unambiguous and
the texts can be read back unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """``start role newline text end``.  Marks begin with ``<|``, which escaped texts never hold."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>\n"
    trained: tuple[str, ...] = ("assistant",)
    #: role before (empty at the beginning) -> roles that may follow
    follows: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("", ("system", "user")),
        ("system", ("user",)),
        ("user", ("assistant",)),
        ("assistant", ("user",)),
    )


CHAT_MARKUP = Template()


def escape(text: Column) -> Column:
    """``<|`` becomes ``<\\|``, and what looks escaped already gets one backslash more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_turns(turns: DataFrame, conversation: str, turn: str, role: str, text: str, template: Template = CHAT_MARKUP) -> DataFrame:
    """One row per turn: conversation_id, position, segments, in_order.

    ``segments`` are (text, loss) pairs: the opening mark, the text and the closing mark.
    Only texts of trained roles carry loss.  ``in_order`` is false where the role may not
    follow the one before.  Null texts and roles count as empty; an empty role is out of
    order.  Turns with one number are ordered by role, then text.
    """
    rows = turns.select(
        F.col(conversation).alias("conversation_id"),
        F.col(turn).alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    )
    order = Window.partitionBy("conversation_id").orderBy("turn", "role", "text")
    before = F.lag("role", 1, "").over(order)
    position = F.row_number().over(order)
    placed = rows.select("*", position.alias("position"), before.alias("before"))
    allowed = F.lit(False)
    for last, roles in template.follows:
        first = (F.col("position") == 1) if not last else F.col("position") > 1
        allowed = allowed | (first & (F.col("before") == last) & F.col("role").isin(*roles))

    def segment(content: Column, loss: Column) -> Column:
        return F.struct(content.alias("text"), loss.alias("loss"))

    opening = F.concat(F.lit(template.start), F.url_encode("role"), F.lit("\n"))
    return placed.select(
        "conversation_id",
        "position",
        F.array(
            segment(opening, F.lit(False)),
            segment(escape(F.col("text")), F.col("role").isin(*template.trained)),
            segment(F.lit(template.end), F.lit(False)),
        ).alias("segments"),
        allowed.alias("in_order"),
    )


def read_turns(formatted: DataFrame, template: Template = CHAT_MARKUP) -> DataFrame:
    """Parses formatted turns: role, text, trained_text (under the loss mask) and n_chars are added."""
    whole = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    body = F.substr("whole", F.lit(len(template.start) + 1), F.length("whole") - len(template.start) - len(template.end))
    code = F.substring_index("body", "\n", 1)
    trained = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: s["text"]), "")
    return (
        formatted.select("*", whole.alias("whole"))
        .select("*", body.alias("body"))
        .select(
            *formatted.columns,
            F.url_decode(code).alias("role"),
            unescape(F.substr("body", F.length(code) + 2)).alias("text"),
            unescape(trained).alias("trained_text"),
            F.length("whole").alias("n_chars"),
        )
    )
