r"""Format conversations as training windows of a token budget, with a loss mask.

Each turn is written as ``<turn ROLE>``, its text and ``</turn>`` on lines of
their own.  Inside a text, a mark gets one more backslash in front, which
reading removes again, so no text can start or end a turn.

Everything is a Spark expression; no Python runs on the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Tokens of a window, and of the earlier turns that it repeats.
BUDGET = 1024
HISTORY = 256
#: Bytes that count as one token where a text's tokens aren't given.
TOKEN_BYTES = 4

_END = "\n</turn>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"(\\*</?turn)", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\*</?turn)", "$1")


def _with_prefix_sums(conversations: DataFrame, token_count: str | None) -> DataFrame:
    """One row per turn with its written form and running totals within the conversation."""
    given = F.col(token_count) if token_count else F.lit(None)
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                 F.coalesce("text", F.lit("")).alias("text"), given.cast("bigint").alias("given"))
    marks = F.octet_length("written") - F.octet_length("body")
    turns = (turns.withColumn("body", escape(F.col("text")))
             .withColumn("head", F.concat(F.lit("<turn "), F.url_encode("role"), F.lit(">\n")))
             .withColumn("written", F.concat("head", "body", F.lit(_END)))
             .withColumn("tokens", F.coalesce(F.col("given") + F.ceil(marks / TOKEN_BYTES),
                                              F.ceil(F.octet_length("written") / TOKEN_BYTES)))
             .withColumn("chars", F.char_length("written").cast("bigint")))
    so_far = (Window.partitionBy("conv_id").orderBy("turn", "role", "text")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (turns.withColumn("number", F.row_number().over(so_far))
            .withColumn("end_tokens", F.sum("tokens").over(so_far))
            .withColumn("end_chars", F.sum("chars").over(so_far)))


def _window_starts(talk: Column, room: Column) -> Column:
    """Positions in ``talk`` where a window's new turns begin.

    A turn opens a window when the tokens since the last opening, its own
    included, exceed ``room``.
    """
    def step(state: Column, turn: Column) -> Column:
        before = turn["end_tokens"] - turn["tokens"]
        full = (turn["end_tokens"] - state["base"] > room) & (before > state["base"])
        return F.struct(F.when(full, F.concat(state["starts"], F.array(turn["place"])))
                        .otherwise(state["starts"]).alias("starts"),
                        F.when(full, before).otherwise(state["base"]).alias("base"))

    first = F.struct(F.array(F.lit(0)).alias("starts"),
                     F.coalesce(F.get(talk, F.lit(0))["end_tokens"] - F.get(talk, F.lit(0))["tokens"],
                                F.lit(0).cast("bigint")).alias("base"))
    return F.aggregate(talk, first, step, lambda state: state["starts"])


def format_conversations(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY,
                         token_count: str | None = None) -> DataFrame:
    """``conv_id, window, text, repeated, loss``: the windows of every conversation.

    A window holds the conversation's opening system turn, the latest earlier
    turns within ``history`` tokens, and then new turns, all whole.  Earlier turns
    give way to new ones, so it exceeds ``budget`` only where the system turn and a
    single new turn do.  Column ``token_count`` has the tokens of each text; where
    it is null or not given, and for the marks around a text, bytes are counted.
    ``repeated`` counts the leading turns that an earlier window already had.
    ``loss`` lists (start, length) of each new assistant text, in characters from
    1, so every assistant text is a target once.

    Turns are ordered by turn, then role and text; null turns come first, and
    repeated rows stay.  Null roles and texts are empty.  Other columns are
    ignored; an empty table gives no windows.  A conversation is read as a
    whole, so each must fit a row.
    """
    whole = (_with_prefix_sums(conversations, token_count).groupBy("conv_id")
             .agg(F.sort_array(F.collect_list(F.struct(
                 "number", "role", "written", "tokens", "chars", "end_tokens", "end_chars",
                 F.char_length("head").alias("head_chars"), F.char_length("body").alias("body_chars"))))
                 .alias("turns")))
    opening = F.col("turns")[0]
    parted = (whole.withColumn("n_system", F.when(opening["role"] == "system", 1).otherwise(0))
              .withColumn("system_tokens", F.when(F.col("n_system") == 1, opening["tokens"]).otherwise(0))
              .withColumn("system_chars", F.when(F.col("n_system") == 1, opening["chars"]).otherwise(0))
              .withColumn("talk", F.transform(
                  F.slice("turns", F.col("n_system") + 1, F.size("turns")),
                  lambda turn, i: turn.withField("place", i))))
    room = F.lit(budget - history) - F.col("system_tokens")
    starts = parted.withColumn("starts", _window_starts(F.col("talk"), room))
    spans = (starts.select("*", F.posexplode("starts").alias("window", "start"))
             .withColumn("stop", F.coalesce(F.get("starts", F.col("window") + 1), F.size("talk")))
             .withColumn("new", F.slice("talk", F.col("start") + 1, F.col("stop") - F.col("start"))))
    first = F.get("new", F.lit(0))
    new_tokens = F.coalesce(F.element_at("new", -1)["end_tokens"] - first["end_tokens"] + first["tokens"], F.lit(0))
    free = F.least(F.lit(history), F.lit(budget) - F.col("system_tokens") - new_tokens)
    recent = F.filter(F.slice("talk", 1, F.col("start")),
                      lambda turn: first["end_tokens"] - first["tokens"]
                      - turn["end_tokens"] + turn["tokens"] <= free)
    filled = spans.withColumn("recent", recent).withColumn("shown", F.concat("recent", "new"))
    shown_first = F.get("shown", F.lit(0))
    before = F.col("system_chars") - shown_first["end_chars"] + shown_first["chars"]
    loss = F.transform(
        F.filter("new", lambda turn: turn["role"] == "assistant"),
        lambda turn: F.struct((before + turn["end_chars"] - turn["chars"] + turn["head_chars"] + 1)
                              .cast("int").alias("start"), turn["body_chars"].alias("length")))
    text = F.concat(F.when(F.col("n_system") == 1, opening["written"]).otherwise(""),
                    F.array_join(F.transform("shown", lambda turn: turn["written"]), ""))
    repeated = F.when(F.col("window") == 0, 0).otherwise(F.col("n_system") + F.size("recent"))
    return filled.select("conv_id", "window", text.alias("text"), repeated.alias("repeated"),
                         loss.alias("loss"))


def read_conversations(windows: DataFrame) -> DataFrame:
    """``conv_id, n_turns, turns, targets, formatted_chars``, read from formatted windows.

    ``turns`` has every turn once, as role, line feed, text, line feed.
    ``targets`` is all text under the loss masks, with nothing between.
    """
    def as_lines(part: Column) -> Column:
        role = F.url_decode(F.regexp_extract(part, "^<turn ([^>]*)>", 1))
        return F.concat(role, F.lit("\n"), unescape(F.substring(part, F.instr(part, ">\n") + 2, F.length(part))),
                        F.lit("\n"))

    parts = F.split("text", _END)  # the last part, after the last turn, is empty
    new = F.slice(parts, F.col("repeated") + 1, F.size(parts) - 1 - F.col("repeated"))
    masked = F.transform("loss", lambda span: unescape(F.substring(F.col("text"), span["start"], span["length"])))
    read = windows.select("conv_id", F.struct(
        "window", F.size(new).alias("n_turns"), F.array_join(F.transform(new, as_lines), "").alias("turns"),
        F.array_join(masked, "").alias("targets"), F.char_length("text").alias("chars")).alias("w"))
    whole = read.groupBy("conv_id").agg(F.sort_array(F.collect_list("w")).alias("w"),
                                        F.sum("w.n_turns").alias("n_turns"),
                                        F.sum("w.chars").alias("formatted_chars"))
    return whole.select("conv_id", "n_turns", F.array_join("w.turns", "").alias("turns"),
                        F.array_join("w.targets", "").alias("targets"), "formatted_chars")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Counts and digests of every conversation, formatted and read back."""
    read = read_conversations(format_conversations(conversations))
    return read.select("conv_id", "n_turns", F.sha2("turns", 256).alias("turns_sha256"),
                       F.char_length("targets").cast("bigint").alias("loss_chars"),
                       F.sha2("targets", 256).alias("loss_sha256"), "formatted_chars")
