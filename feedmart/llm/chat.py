"""Chat conversations as training text, with typed content parts and a loss mask.

A turn's content is a list of parts: text, or an attachment such as an image,
audio or a document.  Texts are escaped, attachments become placeholders in
order, and the references and token counts behind the placeholders are listed
beside the text.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CLOSE = "</turn>\n"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Take the sign that starts every control string out of a text, reversibly."""
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def escape_name(name: Column) -> Column:
    """Escape a role or kind, which ends at the first ``>`` of its control string."""
    return F.replace(escape(name), F.lit(">"), F.lit("&gt;"))


def unescape(text: Column) -> Column:
    """Undo ``escape`` and ``escape_name``."""
    return F.replace(F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&gt;"), F.lit(">")), F.lit("&amp;"), F.lit("&"))


def text_part(text: Column) -> Column:
    """A content list with one text part."""
    return F.array(
        F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(0).cast("long").alias("tokens"))
    )


def _render(part: Column) -> Column:
    """Text for a text part, else a placeholder that names the kind."""
    return F.when(part["kind"] == "text", escape(F.coalesce(part["text"], F.lit("")))).otherwise(
        F.concat(F.lit("<"), escape_name(F.coalesce(part["kind"], F.lit("file"))), F.lit("/>"))
    )


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation from rows ``conv_id``, ``turn``, ``role`` and ``parts``.

    ``parts`` is a list of ``(kind, text, ref, tokens)``.  Returns ``conv_id``; ``formatted``, the
    training text; ``loss``, where its learned text lies: turn number from 1, first character
    within that turn from 1, and length; ``attachments``, the ``(turn_no, kind, ref, tokens)`` behind the
    placeholders in order; and ``attachment_tokens``, how many tokens they expand to.

    Null roles, texts and lists count as empty.  Turns with the same number are ordered by
    their role and content, and repeated rows stay.  Other columns are ignored.  A conversation
    is one training text, so all its turns meet in one row.
    """
    parts = F.coalesce("parts", F.array().cast(turns.schema["parts"].dataType))
    role = escape_name(F.coalesce("role", F.lit("")))
    opening = F.concat(F.lit("<turn "), role, F.lit(">"))
    body = F.array_join(F.transform(parts, _render), "")
    files = F.transform(F.filter(parts, lambda p: ~p["kind"].eqNullSafe(F.lit("text"))), lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"), p["tokens"].alias("tokens")))
    rendered = turns.select(
        "conv_id", "turn", F.length(opening).alias("lead"), F.length(body).alias("size"), F.concat(opening, body, F.lit(CLOSE)).alias("piece"),
        F.coalesce(F.col("role") == LEARNED_ROLE, F.lit(False)).alias("learned"), files.alias("files"),
    )
    numbered = rendered.withColumn("turn_no", F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "piece")))
    rows = numbered.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn_no", "piece", "lead", "size", "learned", "files"))).alias("rows"))
    loss = F.transform(F.filter("rows", lambda r: r["learned"]), lambda r: F.struct(r["turn_no"].alias("turn_no"), (r["lead"] + 1).alias("start"), r["size"].alias("length")))
    attached = F.flatten(
        F.transform("rows", lambda r: F.transform(r["files"], lambda f: F.struct(r["turn_no"].alias("turn_no"), f["kind"].alias("kind"), f["ref"].alias("ref"), f["tokens"].alias("tokens"))))
    )
    out = rows.select("conv_id", F.array_join(F.col("rows.piece"), "").alias("formatted"), loss.alias("loss"), attached.alias("attachments"))
    return out.withColumn(
        "attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + F.coalesce(a["tokens"], F.lit(0)).cast("long"))
    )


def read_chats(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: ``conv_id``, ``turns`` (role and text) and ``learned``, the text under the loss mask."""
    closed = F.split("formatted", CLOSE)
    pieces = formatted.withColumn("pieces", F.slice(closed, 1, F.size(closed) - 1))
    turns = F.transform(
        "pieces",
        lambda p: F.struct(
            unescape(F.substring_index(F.substr(p, F.lit(7)), ">", 1)).alias("role"), unescape(F.substr(p, F.instr(p, ">") + 1)).alias("text")
        ),
    )
    learned = F.transform("loss", lambda s: unescape(F.substr(F.element_at("pieces", s["turn_no"]), s["start"], s["length"])))
    return pieces.select("conv_id", "formatted", turns.alias("turns"), F.array_join(learned, "").alias("learned"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format text conversations (``conv_id``, ``turn``, ``role``, ``text``), read them back and digest what was read."""
    back = read_chats(format_chats(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts"))))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
