"""Chat formatting by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are
context and only the reply may be learnt.  A template marks the turns; control
strings that texts themselves contain are escaped, and can be restored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Strings that steer a chat model, each as its first character and the rest.
# In texts a backslash is put between the two, and one more where some stand there.
CONTROL = r"([<\[])(\\*)(/?s>|\|[A-Za-z_]+\|>|/?INST\]|/?SYS>>)"
ESCAPED = r"([<\[])\\(\\*)(/?s>|\|[A-Za-z_]+\|>|/?INST\]|/?SYS>>)"

START, MIDDLE, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def expand_replies(turns: DataFrame, learnt_role: str = "assistant") -> DataFrame:
    """Turn ``conv_id, turn, role, text`` into examples.

    Returns ``conv_id, example, formatted, target_start, target_chars``:
    ``example`` counts from 1 within a conversation, and the characters of
    ``formatted`` from ``target_start`` (from 1) on, ``target_chars`` many, may
    be learnt.  Turns after the last reply come as a last example with nothing
    to learn, so each conversation can be read back whole.  Null roles and texts
    count as empty; equal turn numbers follow role and text, null ones come first.

    An example holds its whole context, so a conversation's examples grow with
    the square of its turns, by definition of the format.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    order = Window.partitionBy("conv_id").orderBy("turn", role, text)
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    written = F.concat(F.lit(START), escape(role), F.lit(MIDDLE), escape(text), F.lit(END))
    learnt = F.when(role == learnt_role, F.length(escape(text))).otherwise(0)
    marked = turns.select(
        "conv_id", "turn", role.alias("role"), text.alias("text"), learnt.alias("target_chars"),
        (role == learnt_role).alias("_reply"), written.alias("_written"))
    return (marked.withColumns({
        "_last": F.lead("conv_id").over(order).isNull() & F.lead(F.lit(1)).over(order).isNull(),
        "example": F.row_number().over(order),
        "formatted": F.concat_ws("", F.collect_list("_written").over(so_far))})
        .filter(F.col("_reply") | F.col("_last"))
        .select("conv_id", F.row_number().over(Window.partitionBy("conv_id").orderBy("example")).alias("example"),
                "formatted",
                (F.length("formatted") - len(END) - F.col("target_chars") + 1).alias("target_start"),
                "target_chars"))


def read_back(examples: DataFrame) -> DataFrame:
    """Digests of what the examples say, one row for each conversation.

    ``turns_sha256`` covers role, line break, text and line break of every
    turn, ``loss_sha256`` the learnt texts in order, both without escapes.
    """
    turns = F.split(F.max_by("formatted", "example"), r"<\|end\|>")
    turn = F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda t: F.split(F.substring(t, len(START) + 1, 1 << 30),
                                                                              r"<\|text\|>"))
    targets = F.transform(
        F.array_sort(F.collect_list(F.struct("example", F.substring("formatted", F.col("target_start"),
                                                                    F.col("target_chars")).alias("text")))),
        lambda t: unescape(t["text"]))
    return (examples.groupBy("conv_id")
            .agg(turn.alias("turns"), F.concat_ws("", targets).alias("learnt"),
                 F.sum(F.length("formatted")).alias("formatted_chars"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.concat_ws("", F.transform("turns", lambda t: F.concat(
                        unescape(t[0]), F.lit("\n"), unescape(t[1]), F.lit("\n")))), 256).alias("turns_sha256"),
                    F.length("learnt").cast("long").alias("loss_chars"),
                    F.sha2("learnt", 256).alias("loss_sha256"), "formatted_chars"))
