"""Chat template that any text survives.

A turn is ``<turn ROLE>TEXT</turn>``; turns stand on lines of their own. Each turn is written and parsed again. If
the parser doesn't give back the same role and text, control strings in them are escaped and the turn is written
anew, until it does. Texts without conflicts, nearly all, stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, Window

_OPEN, _CLOSE = "<turn ", "</turn>"


def _escape_text(text: Column) -> Column:
    """One more backslash behind the ``<`` of every control string."""
    return F.regexp_replace(text, r"<(\\*)(/?turn)", r"<\\$1$2")


def unescape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)(/?turn)", r"<$1$2")


def _escape_role(role: Column) -> Column:
    for sign, code in (("~", "~0"), (">", "~1"), ("<", "~2")):
        role = F.replace(role, F.lit(sign), F.lit(code))
    return role


def _unescape_role(role: Column) -> Column:
    for sign, code in (("<", "~2"), (">", "~1"), ("~", "~0")):
        role = F.replace(role, F.lit(code), F.lit(sign))
    return role


def _turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(_OPEN), role, F.lit(">"), text, F.lit(_CLOSE))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text). A malformed turn has nulls."""

    def parse(part: Column) -> Column:
        part = F.regexp_replace(part, "^\n", "")
        end = F.locate(">", part)
        body = F.substring(part, end + 1, F.length(part))
        sound = part.startswith(_OPEN) & (end > 0) & ~body.contains("<turn")
        role = F.substring(part, F.lit(len(_OPEN) + 1), end - len(_OPEN) - 1)
        return F.struct(F.when(sound, _unescape_role(role)).alias("role"), F.when(sound, unescape_text(body)).alias("text"))

    parts = F.split(formatted, _CLOSE)
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), parse)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    ``formatted`` is the conversation in the template. ``loss_spans`` lists the stretches to learn from, the texts
    of assistant turns, each by its begin (from 0) and length in code points. Turns are ordered by ``turn``; those
    that share a number, repeated rows among them, by role and text. Null roles and texts are empty. Rows with a
    null conv_id form one conversation. Further columns are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    source = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    role, text = F.col("role"), F.col("text")
    attempts = [(role, text), (role, _escape_text(text)), (_escape_role(role), _escape_text(text))]
    same = lambda written: parse_turns(written) == F.array(F.struct("role", "text"))
    written = F.coalesce(*[F.when(same(_turn(*x)), F.struct(_turn(*x).alias("turn"), F.length(x[0]).alias("role_length"))) for x in attempts],
                         F.raise_error(F.lit("a turn doesn't survive the template")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = source.withColumn("written", written).select(
        "conv_id", "role", "written", F.row_number().over(order).alias("number"),
        (F.sum(F.length("written.turn") + 1).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.length("written.turn") - 1).alias("at"))
    head = F.lit(len(_OPEN) + 1) + F.col("written.role_length")
    span = F.struct((F.col("at") + head).cast("long").alias("begin"), (F.length("written.turn") - head - len(_CLOSE)).cast("long").alias("length"))
    listed = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "number", "written.turn", F.when(F.col("role") == "assistant", span).alias("span")))).alias("turns"))
    return listed.select("conv_id", F.array_join("turns.turn", "\n").alias("formatted"),
                         F.filter("turns.span", lambda x: x.isNotNull()).alias("loss_spans"))


def formatted_digests(turns: DataFrame) -> DataFrame:
    """What the formatted conversations hold, read back from them: turns, and text to learn from, as digests."""
    found = format_conversations(turns).withColumn("turns", parse_turns(F.col("formatted")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learnt = F.array_join(F.transform("loss_spans", lambda s: unescape_text(
        F.substring("formatted", (s["begin"] + 1).cast("int"), s["length"].cast("int")))), "")
    return found.withColumn("learnt", learnt).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
