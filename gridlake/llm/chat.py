r"""Format conversations as training text with a loss mask.

Adjacent turns of one role share a heading, and each turn ends with a mark::

    ### user: How are you?</turn>
    ### assistant: Well.</turn> And you?</turn>

Inside texts, a backslash is doubled, ``##`` becomes ``#\#`` and ``</turn`` becomes
``<\/turn``, so that no text can pass for a heading or an end mark. ``read_turns`` undoes this.
Everything runs as Spark expressions over the collected turns of a conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAD, END = "### ", "</turn>"


def escape(text: Column) -> Column:
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(text, F.lit("##"), F.lit("#\\#")), F.lit("</turn"), F.lit("<\\/turn"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``formatted`` text and its ``pieces``, each with its ``loss`` flag.

    ``pieces`` joined give ``formatted``; only texts of the role ``learn_from`` carry loss.
    Turns are sorted by ``turn``, then role and text. A null role or text is an empty
    one; turns without ``conv_id`` form one conversation. Repeated turns stay.
    Extra columns are ignored. A conversation becomes one row, so it must fit into one.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    starts = F.filter(
        F.transform("turns", lambda t, i: F.when((i == 0) | (F.get("turns", i - 1)["role"] != t["role"]), i)),
        lambda i: i.isNotNull(),
    )

    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def block(start: Column, n: Column) -> Column:
        """All pieces of adjacent turns of one role."""
        end = F.coalesce(F.get("starts", n + 1), F.size("turns"))
        role = F.get("turns", start)["role"]
        head = F.concat(F.lit(HEAD), F.replace(escape(role), F.lit(":"), F.lit("\\:")), F.lit(":"))
        said = F.transform(F.slice("turns", start + 1, end - start), lambda t: F.array(
            piece(F.lit(" "), F.lit(False)),
            piece(escape(t["text"]), t["role"] == learn_from),
            piece(F.lit(END), F.lit(False)),
        ))
        return F.concat(F.array(piece(head, F.lit(False))), F.flatten(said), F.array(piece(F.lit("\n"), F.lit(False))))

    return (
        sorted_turns.withColumn("starts", starts)
        .select("conv_id", F.flatten(F.transform("starts", block)).alias("pieces"))
        .select("conv_id", F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("formatted"), "pieces")
    )


def read_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) that a formatted conversation holds, as they were."""

    def block(text: Column) -> Column:
        head = F.regexp_extract(text, r"(?s)\A((?:[^\\:]|\\.)*):", 1)
        said = F.split(F.substring(text, F.char_length(head) + 2, F.char_length(text)), END)
        return F.transform(F.slice(said, F.lit(1), F.size(said) - 1), lambda t: F.struct(
            unescape(head).alias("role"), unescape(F.substring(t, F.lit(2), F.char_length(t))).alias("text")
        ))

    blocks = F.split(formatted, HEAD)
    return F.flatten(F.transform(F.slice(blocks, F.lit(2), F.size(blocks)), block))


def learned_text(pieces: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    learned = F.filter(pieces, lambda p: p["loss"])
    return F.array_join(F.transform(learned, lambda p: unescape(p["text"])), "")
