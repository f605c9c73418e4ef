"""Chat formatting: rebuild conversations from their event log and render them.

A log row is one event of a conversation.  ``message`` opens a message with a
role and text, ``delta`` appends streamed text, ``edit`` replaces the text, and
``regenerate`` discards it so that later deltas start anew.  Logs are dealt by
conversation and sorted by sequence; what stands after the last replacement of
each message is its final text.

A rendered turn is ``<|im_start|>role``, a newline, the text, ``<|im_end|>``
and a newline.  Control strings inside a text get one backslash more between
``<`` and ``|``, which :func:`unescaped` takes away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """Text that holds no ``<|`` and can be turned back exactly."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role_written(role: Column) -> Column:
    return escaped(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _role_read(role: Column) -> Column:
    plain = F.regexp_replace(unescaped(role), r"(?<!\\)((?:\\\\)*)\\n", "$1\n")
    return F.replace(plain, F.lit("\\\\"), F.lit("\\"))


def final_messages(events: DataFrame) -> DataFrame:
    """Fold an event log into its final messages.

    ``events`` has ``conv_id``, ``seq``, ``kind``, ``role`` and ``text``; a
    column ``message`` may name the message (from 1, in order of opening) that
    an event changes, null meaning the one opened last.  Other columns are
    ignored.  Null text and roles count as empty.  Events of equal ``seq`` are
    ordered by role and text, null ``seq`` comes last, and repeated ``message``
    rows are messages of their own.  An event before any message is dropped.
    Returns ``conv_id, message, role, text``.
    """
    target = F.col("message").cast("long") if "message" in events.columns else F.lit(None).cast("long")
    log = events.select("conv_id", "seq", F.coalesce("kind", F.lit("message")).alias("kind"), target.alias("target"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = Window.partitionBy("conv_id").orderBy(F.col("seq").asc_nulls_last(), F.col("kind") != "message", "role", "text")
    opens = F.col("kind") == "message"
    log = (log.withColumn("place", F.row_number().over(ordered))
           .withColumn("opened", F.count(F.when(opens, 1)).over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("message", F.when(opens, F.col("opened")).otherwise(F.coalesce("target", "opened"))))
    whole = Window.partitionBy("conv_id", "message")
    log = (log.withColumn("replaced", F.max(F.when(F.col("kind") != "delta", F.col("place"))).over(whole))
           .withColumn("role", F.max(F.when(opens, F.struct("place", "role"))).over(whole)["role"])
           .where(F.col("role").isNotNull() & (F.col("place") >= F.col("replaced"))))
    part = F.struct("place", F.when(F.col("kind") == "regenerate", "").otherwise(F.col("text")).alias("text"))
    return (log.groupBy("conv_id", "message")
            .agg(F.first("role").alias("role"), F.array_sort(F.collect_list(part)).alias("parts"))
            .select("conv_id", "message", "role", F.array_join(F.col("parts.text"), "").alias("text")))


def format_conversations(events: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``turns``.

    ``turns`` holds each rendered turn with its loss mask: ``loss_start`` and
    ``loss_end`` count code points inside the turn and are null where nothing
    is trained on.  ``formatted`` is all turns in order.
    """
    head = F.concat(F.lit(OPEN), _role_written(F.col("role")), F.lit("\n"))
    body = escaped(F.col("text"))
    trained = F.col("role") == TRAINED_ROLE
    turn = F.struct("message", F.concat(head, body, F.lit(CLOSE + "\n")).alias("text"),
                    F.when(trained, F.length(head)).alias("loss_start"),
                    F.when(trained, F.length(head) + F.length(body)).alias("loss_end"))
    turns = final_messages(events).select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return turns.select("conv_id", F.array_join(F.col("turns.text"), "").alias("formatted"), "turns")


def read_back(formatted: Column) -> Column:
    """The turns of a formatted conversation, as array<struct<role, text>>."""
    pieces = F.filter(F.split(formatted, r"<\|im_end\|>\n", -1), lambda p: p != "")
    return F.transform(pieces, lambda p: F.struct(
        _role_read(F.substring_index(F.substr(p, F.lit(len(OPEN) + 1)), "\n", 1)).alias("role"),
        unescaped(F.substr(p, F.locate("\n", p) + 1)).alias("text")))


def trained_text(turns: Column) -> Column:
    """All text under the loss mask, unescaped and in order."""
    masked = F.filter(turns, lambda t: t["loss_start"].isNotNull())
    return F.array_join(F.transform(masked, lambda t: unescaped(F.substr(t["text"], t["loss_start"] + 1, t["loss_end"] - t["loss_start"]))), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format a table of finished turns and digest what can be read back.

    Every row of ``conversations`` (``conv_id, turn, role, text``) is one
    ``message`` event.  The digests let a reader check a formatted corpus
    against its source without storing the texts twice.
    """
    events = conversations.select("conv_id", F.col("turn").alias("seq"), F.lit("message").alias("kind"), "role", "text")
    done = format_conversations(events).select("conv_id", "formatted", read_back(F.col("formatted")).alias("read"), trained_text(F.col("turns")).alias("loss"))
    lines = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select("conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


