"""Chat turns as training examples by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are context, and
only that reply is trainable.  A conversation that ends without a reply gives one more
example with nothing to train, so no turn is lost.

A turn is written as ``<turn role>text</turn>`` and a line feed.  In roles and texts the
characters ``&``, ``<`` and ``>`` are written as ``&amp;``, ``&lt;`` and ``&gt;``, so a
text can neither open nor close a turn, and the original is read back exactly.

The examples of a conversation grow with the square of its turns, as each repeats its
context; rows are made one at a time, so only one example is held in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLOSE = "</turn>\n"


def escape(text: Column) -> Column:
    """Text without characters that could be read as the template's marks."""
    for raw, written in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(raw), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    """The original of an escaped text."""
    for raw, written in ((">", "&gt;"), ("<", "&lt;"), ("&", "&amp;")):
        text = F.replace(text, F.lit(written), F.lit(raw))
    return text


def format_chats(turns: DataFrame) -> DataFrame:
    """Examples of conversations: ``conv_id``, ``example``, ``formatted``, ``loss_start``, ``loss_chars``.

    Takes rows (``conv_id``, ``turn``, ``role``, ``text``).  ``example`` is the place of the
    last turn, from 1; the trainable part are ``loss_chars`` code points of ``formatted``
    after the first ``loss_start``.  A null role or text counts as empty.  Turns are in
    order of ``turn``, then role and text, nulls first; repeated rows are turns of their own.
    """
    text_of = lambda name: F.coalesce(F.col(name), F.lit(""))
    ordered = (turns.groupBy("conv_id")
               .agg(F.sort_array(F.collect_list(F.struct("turn", text_of("role").alias("role"), text_of("text").alias("text")))).alias("turns"))
               .select("conv_id", F.transform("turns", lambda t: F.struct(
                   (t["role"] == "assistant").alias("trains"), escape(t["text"]).alias("text"),
                   F.concat(F.lit("<turn "), escape(t["role"]), F.lit(">"), escape(t["text"]), F.lit(CLOSE)).alias("written"))).alias("turns")))
    last = F.size("turns")
    ends = F.filter(F.sequence(F.lit(1), last), lambda i: F.element_at("turns.trains", i) | (i == last))
    target = F.element_at("turns", F.col("example"))
    return (ordered.select("conv_id", "turns", F.explode(ends).alias("example"))
            .select("conv_id", "example", F.array_join(F.slice("turns.written", F.lit(1), F.col("example")), "").alias("formatted"),
                    target["trains"].alias("trains"), F.length(target["text"]).alias("chars"))
            .select("conv_id", "example", "formatted", (F.length("formatted") - F.col("chars") - len(CLOSE)).alias("loss_start"),
                    F.when(F.col("trains"), F.col("chars")).otherwise(0).alias("loss_chars")))


def read_back(examples: DataFrame) -> DataFrame:
    """What the examples hold, by conversation, to check them against their source.

    ``n_turns`` and ``turns_sha256`` (role, line feed, text, line feed for each turn) are
    read from the longest example, ``loss_chars`` and ``loss_sha256`` from the trainable
    parts of all, in order; ``formatted_chars`` is the length of all examples.
    """
    target = F.substring("formatted", F.col("loss_start") + 1, F.col("loss_chars"))
    field = lambda i: F.regexp_extract_all("longest", F.lit("<turn ([^<>]*)>([^<>]*)</turn>\n"), F.lit(i))
    turns = F.zip_with(field(1), field(2), lambda role, text: F.concat(unescape(role), F.lit("\n"), unescape(text), F.lit("\n")))
    return (examples.select("conv_id", "example", "formatted", unescape(target).alias("target"))
            .groupBy("conv_id")
            .agg(F.max_by("formatted", "example").alias("longest"), F.sum(F.length("formatted")).alias("formatted_chars"),
                 F.sort_array(F.collect_list(F.struct("example", "target"))).alias("targets"))
            .select("conv_id", turns.alias("turns"), F.array_join("targets.target", "").alias("loss"), "formatted_chars")
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars"))
