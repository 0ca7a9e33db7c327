"""Chat formatting: turns of a conversation as one training text that reads back without loss.

A conversation is its turns' texts between marks: ``[INST] question [/INST]``, ``[SYS] instruction [/SYS]``,
an assistant's ``answer</s>``, and ``[TURN]role[TEXT]text[/TURN]`` for any other role. A text may hold such marks
itself. So every turn is rendered as it stands and read back by the grammar below. Where the reader finds
anything but that one turn, its marks are escaped by a backslash after their first sign, ``[\\INST]``, and it
is read again; a turn that still differed would stop the job. Every mark begins with a bracket and has none
further on, so no mark can arise across two turns, and turns that read back alone do so together.

The result is a list of segments whose texts joined are the formatted conversation. Segments with ``loss``
are what a model is trained to say: the assistant's texts.

Everything is built-in functions over columns. A conversation is one training text, so its turns meet in one
row; they are sent there once.

Odd rows: a null text or role is empty, an unknown role keeps its name. Turns are ordered by number, those
without one last, and equal numbers by role and text; repeated rows are turns of their own. A null
conversation id is a conversation. Further columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASKED, TOLD, END = ("[INST] ", " [/INST]"), ("[SYS] ", " [/SYS]"), "</s>"
TURN, TEXT, TURN_END = "[TURN]", "[TEXT]", "[/TURN]"

# One turn after another from the start of the text, each ending at the first closing mark of its kind.
GRAMMAR = (
    r"(?s)\G(?:\[INST\] .*? \[/INST\]|\[SYS\] .*? \[/SYS\]|\[TURN\].*?\[TEXT\].*?\[/TURN\]"
    r"|(?!\[INST\] |\[SYS\] |\[TURN\]).*?</s>)"
)
_MARK = r"(INST\]|/INST\]|SYS\]|/SYS\]|TURN\]|/TURN\]|TEXT\]|/s>)"


def escape(text: Column) -> Column:
    """``text`` with one more backslash in every mark, so that it holds none."""
    return F.regexp_replace(text, r"([\[<])(\\*)" + _MARK, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\[<])\\(\\*)" + _MARK, "$1$2$3")


def _between(turn: Column, opening: str, closing: str) -> Column:
    return F.substr(turn, F.lit(len(opening) + 1), F.length(turn) - len(opening) - len(closing))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, in order, as an array of ``role`` and ``text``."""
    def read(turn: Column) -> Column:
        def of(role: str, marks: tuple[str, str]) -> Column:
            return F.struct(F.lit(role).alias("role"), unescape(_between(turn, *marks)).alias("text"))

        inside = _between(turn, TURN, TURN_END)
        named = F.struct(
            unescape(F.substring_index(inside, TEXT, 1)).alias("role"),
            unescape(F.substr(inside, F.instr(inside, TEXT) + len(TEXT))).alias("text"),
        )
        return (
            F.when(turn.startswith(ASKED[0]), of("user", ASKED))
            .when(turn.startswith(TOLD[0]), of("system", TOLD))
            .when(turn.startswith(TURN), named)
            .otherwise(of("assistant", ("", END)))
        )

    return F.transform(F.regexp_extract_all(formatted, F.lit(GRAMMAR), F.lit(0)), read)


def _rendered(role: Column, text: Column, named: Column) -> Column:
    return (
        F.when(role == "user", F.concat(F.lit(ASKED[0]), text, F.lit(ASKED[1])))
        .when(role == "system", F.concat(F.lit(TOLD[0]), text, F.lit(TOLD[1])))
        .when(role == "assistant", F.concat(text, F.lit(END)))
        .otherwise(F.concat(F.lit(TURN), named, F.lit(TEXT), text, F.lit(TURN_END)))
    )


def _reads_back(rendered: str) -> Column:
    """Whether the reader finds exactly the turn that was rendered."""
    return read_turns(F.col(rendered)) == F.array(F.struct("role", "text"))


def format_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``segments``, an array of ``text`` and ``loss``."""
    role, text = F.col("role"), F.col("text")
    given = turns.select(
        F.col(id_col).alias("conv_id"), F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"),
    )
    escaped = (
        given.withColumn("plain", _rendered(role, text, role))
        .withColumn("clear", _reads_back("plain"))
        .withColumn("rendered", F.when(F.col("clear"), F.col("plain")).otherwise(_rendered(role, escape(text), escape(role))))
        .withColumn("right", F.col("clear") | _reads_back("rendered"))
    )
    checked = F.when(F.col("right"), F.col("rendered")).otherwise(F.raise_error(F.lit("a turn does not read back")))
    in_order = F.struct(F.col("turn").isNull(), "turn", "role", "text", checked.alias("rendered"))
    gathered = escaped.groupBy("conv_id").agg(F.sort_array(F.collect_list(in_order)).alias("turns"))

    def segments(turn: Column) -> Column:
        def segment(part: Column, loss: bool) -> Column:
            return F.struct(part.alias("text"), F.lit(loss).alias("loss"))

        said = F.array(segment(_between(turn["rendered"], "", END), True), segment(F.lit(END), False))
        return F.when(turn["role"] == "assistant", said).otherwise(F.array(segment(turn["rendered"], False)))

    return gathered.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"))


def formatted_text(segments: Column) -> Column:
    """The formatted conversation as one text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")
