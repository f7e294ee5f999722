"""Training windows over conversations, within a token budget.

Running sums of turn tokens cut a conversation into turn-aligned spans. Every window holds
one span's new turns, after the conversation's system turn and the turns just before. A
conversation within the budget is one window. Repeated turns carry no loss, so each assistant text is learned exactly once.

A turn is written as ``<|turn|>role<|text|>text<|end|>``. Control strings inside roles and
texts are broken up with a backslash, which reading undoes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Tokens of a window; only a turn that is longer by itself makes a longer one.
BUDGET = 2048
#: Turn numbers summed up together, so that no task needs a whole conversation.
TURNS_AT_ONCE = 256
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Where a control string starts: this template's own, and those of other common templates.
CONTROL = r"([<\[])(?=\|(?:turn|text|end)\|>|/?s>|/?INST\]|</?SYS>>)"
TOKEN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]"
#: Bytes of text that are at least one token, for scripts that write words without spaces.
BYTES_PER_TOKEN = 6


def escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def _placed_turns(conversations: DataFrame, budget: int) -> DataFrame:
    """Turns with the window they are new in, and the later ones that repeat them."""
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    least = F.ceil(F.octet_length("text") / BYTES_PER_TOKEN)
    turns = turns.withColumn("tokens", F.greatest(F.regexp_count("text", F.lit(TOKEN)), least) + 4)
    turns = turns.withColumn("part", F.floor(F.coalesce("turn", F.lit(-1)) / TURNS_AT_ONCE))
    system = F.col("role") == "system"
    parts = turns.groupBy("conv_id", "part").agg(
        F.sum("tokens").alias("sum"),
        F.min(F.when(system, F.col("turn"))).alias("system_turn"),
        F.max(F.when(system, F.col("tokens"))).alias("system_tokens"),
    )
    whole = Window.partitionBy("conv_id")
    space = budget - F.coalesce(F.max("system_tokens").over(whole), F.lit(0))
    parts = parts.select(
        F.col("conv_id").alias("conv"),
        F.col("part").alias("of"),
        (F.sum("sum").over(whole.orderBy("part")) - F.col("sum")).alias("before"),
        F.sum("sum").over(whole).alias("total"),
        F.min("system_turn").over(whole).alias("system_turn"),
        F.greatest(space, F.lit(budget // 2)).alias("space"),
    )
    turns = turns.join(parts, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("part") == F.col("of")))
    so_far = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    at = F.col("before") + F.sum("tokens").over(so_far) - F.col("tokens")
    # Half the space is for new turns; a quarter each for history and for the turn that crosses the line.
    span = F.floor(F.col("space") / 2)
    turns = turns.withColumn("at", at).withColumn("cell", F.floor(F.col("at") / span)).withColumn("line", (F.col("cell") + 1) * span)
    long = F.col("tokens") > F.col("space") / 4
    fits = F.col("total") <= budget
    alone = (~fits & long & (F.col("at") + F.col("tokens") > F.col("line"))).cast("int")
    turns = turns.withColumn("window", F.when(fits, 0).otherwise(2 * F.col("cell") + alone))
    # A turn with a window of its own follows what fits of the turns before it; they start in its cell or the one before.
    room = F.least(F.floor(F.col("space") / 4), F.greatest(F.col("space") - F.col("tokens"), F.lit(0)))
    lone = turns.where(F.col("window") % 2 == 1).select(
        F.col("conv_id").alias("lone_conv"),
        F.explode(F.array("cell", F.col("cell") - 1)).alias("near"),
        F.col("at").alias("until"),
        (F.col("at") - room).alias("since"),
        F.col("window").alias("lone_window"),
    )
    before = (F.col("at") >= F.col("since")) & (F.col("at") < F.col("until"))
    turns = turns.join(lone, F.col("conv_id").eqNullSafe(F.col("lone_conv")) & (F.col("cell") == F.col("near")) & before, "left")
    recent = ~long & (F.col("at") >= F.col("line") - F.floor(F.col("space") / 4))
    last = 2 * F.floor(F.col("total") / span) + 1
    kept = (F.col("role") == "system") & F.col("turn").eqNullSafe(F.col("system_turn")) & (F.col("window") < last)
    next_ones = F.array(F.when(recent, 2 * F.col("cell") + 2), F.col("lone_window"))
    again = F.when(fits, None).when(kept, F.sequence(F.col("window") + 1, last)).otherwise(F.array_compact(next_ones))
    return turns.withColumn("again", F.coalesce(again, F.array().cast("array<bigint>")))


def training_windows(conversations: DataFrame, budget: int = BUDGET) -> DataFrame:
    """Windows ``conv_id, window, formatted, n_repeated, loss`` of ``conv_id, turn, role, text``.

    ``n_repeated`` counts the turns at the start that earlier windows had; ``loss`` lists the
    character spans (``start``, exclusive ``end``) of ``formatted`` to learn from. Turns go by
    number, null first, and then by role and text; null roles and texts count as empty.
    Repeated rows are turns of their own.
    """
    turns = _placed_turns(conversations, budget)
    new = F.col("w") == F.col("window")
    rows = turns.select("*", F.explode(F.concat(F.array("window"), "again")).alias("w")).select(
        "conv_id",
        F.col("w").alias("window"),
        F.struct("at", new.alias("new"), escape(F.col("role")).alias("role"), escape(F.col("text")).alias("text")).alias("t"),
    )
    windows = rows.groupBy("conv_id", "window").agg(F.array_sort(F.collect_list("t")).alias("t")).where(F.exists("t", lambda t: t["new"]))

    def with_span(done: Column, t: Column) -> Column:
        start = done["at"] + F.char_length(t["role"]) + len(TURN) + len(TEXT)
        end = start + F.char_length(t["text"])
        learned = t["new"] & (t["role"] == "assistant")
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        spans = F.when(learned, F.concat(done["spans"], span)).otherwise(done["spans"])
        return F.struct((end + len(END)).alias("at"), spans.alias("spans"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    written = F.transform("t", lambda t: F.concat(F.lit(TURN), t["role"], F.lit(TEXT), t["text"], F.lit(END)))
    return windows.select(
        "conv_id",
        "window",
        F.array_join(written, "").alias("formatted"),
        F.size(F.filter("t", lambda t: ~t["new"])).alias("n_repeated"),
        F.aggregate("t", none, with_span, lambda x: x["spans"]).alias("loss"),
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """``turns`` (role and text) that are new in each window, and its ``learned`` texts, as written in it."""
    marks = "|".join(x.replace("|", r"\|") for x in (TEXT, END))
    pieces = F.split("formatted", TURN.replace("|", r"\|"), -1)
    turns = F.transform(pieces, lambda x: F.split(x, marks, -1))
    turns = F.slice(turns, F.col("n_repeated") + 2, F.size(pieces))
    learned = F.transform("loss", lambda x: F.substring("formatted", x["start"] + 1, x["end"] - x["start"]))
    return windows.select(
        "*",
        F.transform(turns, lambda x: F.struct(unescape(x[0]).alias("role"), unescape(x[1]).alias("text"))).alias("turns"),
        F.transform(learned, unescape).alias("learned"),
    )


def conversation_digests(conversations: DataFrame, budget: int = BUDGET) -> DataFrame:
    """What the windows of each conversation hold, read back: turns, learned text and size.

    A digest covers a whole conversation, so its text meets in one row here, and only here.
    """
    read = read_windows(training_windows(conversations, budget))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    parts = read.select(
        "conv_id",
        F.size("turns").alias("n"),
        F.char_length("formatted").alias("chars"),
        F.struct("window", F.array_join(lines, "").alias("turns"), F.array_join("learned", "").alias("learned")).alias("w"),
    )
    whole = parts.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"), F.array_sort(F.collect_list("w")).alias("w")
    )
    learned = F.array_join("w.learned", "")
    return whole.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("w.turns", ""), 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        "formatted_chars",
    )
