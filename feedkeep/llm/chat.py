"""Chat formatting: conversations as training windows of bounded length.

Turns are marked by a template. Running sums of the turns' tokens cut a
conversation between turns into windows. A window also repeats the system
turn and the last turns before it, whose text is then left out of the loss,
so each assistant text is a target exactly once. All of it counts toward the
window's budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tokens of a window; a longer turn has a window of its own, with the system turn alone.
WINDOW_TOKENS = 2048
#: Tokens of earlier turns that a window repeats at most.
HISTORY_TOKENS = 512
#: Turn numbers that are cut into windows together, so that one long conversation is spread over tasks.
BLOCK_TURNS = 512
#: What the template adds to a turn; so a history has few turns.
TURN_TOKENS = 4

#: Words, and other visible characters one by one.
TOKEN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"
TURN, NAME_END, END = "<turn ", ">", "</turn>\n"


def escape(text: Column) -> Column:
    """Break up the template's control strings, reversibly."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(text, F.lit("<turn"), F.lit("<\\turn")), F.lit("</turn"), F.lit("<\\/turn"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\/t>])", "$1")


def _spans(sizes: Column, system: Column, earliest: Column, budget: int, history: int) -> Column:
    """Windows of one block as {first, before}: the first new turn, from 1, and how many before it are repeated.

    ``system`` has the tokens of the system turn that windows repeat; the
    turns before ``earliest`` are in no history.
    """

    def turns_before(at: Column, room: Column) -> Column:
        """How many of the last turns before one fit into the room, and their tokens."""
        nearest = F.greatest(at - history // TURN_TOKENS, earliest)
        start = F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("tokens"), F.lit(True).alias("open"))

        def step(kept: Column, size: Column) -> Column:
            fits = kept["open"] & (kept["tokens"] + size <= room)
            more = F.struct((kept["n"] + 1).alias("n"), (kept["tokens"] + size).alias("tokens"), F.lit(True).alias("open"))
            return F.when(fits, more).otherwise(F.struct(kept["n"].alias("n"), kept["tokens"].alias("tokens"), F.lit(False).alias("open")))

        return F.aggregate(F.reverse(F.slice(sizes, nearest, F.greatest(at - nearest, F.lit(0)))), start, step)

    def place(seen: Column, at: Column) -> Column:
        size = F.element_at(sizes, at)
        before = turns_before(at, F.least(F.lit(history), budget - system - size))
        grown = F.struct((seen["tokens"] + size).alias("tokens"), seen["spans"].alias("spans"))
        span = F.struct(at.alias("first"), before["n"].alias("before"))
        repeated = F.when(at >= earliest, system).otherwise(0) + before["tokens"]
        new = F.struct((repeated + size).alias("tokens"), F.concat(seen["spans"], F.array(span)).alias("spans"))
        return F.when(seen["tokens"] + size <= budget, grown).otherwise(new)

    # The first turn opens the first window, as that is full from the start.
    start = F.expr(f"named_struct('tokens', {budget}L, 'spans', cast(array() as array<struct<first:int,before:int>>))")
    return F.aggregate(F.sequence(F.lit(1), F.size(sizes)), start, place)["spans"]


def _marked(turn: Column) -> Column:
    return F.concat(F.lit(TURN), F.replace(escape(turn["role"]), F.lit(">"), F.lit("\\>")), F.lit(NAME_END))


def _loss(turns: Column) -> Column:
    """Where the texts of new assistant turns stand in the formatted window."""
    start = F.expr("named_struct('at', 0L, 'loss', cast(array() as array<struct<start:bigint,size:bigint>>))")

    def step(seen: Column, turn: Column) -> Column:
        text_at = seen["at"] + F.length(_marked(turn))
        size = F.length(turn["body"]).cast("long")
        target = F.array(F.struct(text_at.cast("long").alias("start"), size.alias("size")))
        is_target = turn["own"] & (turn["role"] == "assistant")
        return F.struct((text_at + size + len(END)).alias("at"), F.when(is_target, F.concat(seen["loss"], target)).otherwise(seen["loss"]).alias("loss"))

    return F.aggregate(turns, start, step)["loss"]


def chat_windows(conversations: DataFrame, budget: int = WINDOW_TOKENS, history: int = HISTORY_TOKENS) -> DataFrame:
    """One row per window: ``conv_id``, ``window``, ``formatted``, ``tokens``, ``n_repeated``, ``n_turns`` and ``loss``.

    Reads ``conv_id, turn, role, text``; other columns are ignored. Turns go
    by number, null first, and equal numbers by role and text; repeated rows
    are turns of their own. A null role or text is empty. An empty table gives
    no rows. No window has more than ``budget`` tokens, but for one whose only
    new turn is too long beside the system turn. The first ``n_repeated``
    turns of a window were in an earlier one; a block of BLOCK_TURNS begins
    without a history. ``loss`` lists the target texts as {start, size} in
    characters of ``formatted``; there they stand escaped. ``window`` orders
    a conversation's windows and may skip numbers. Without an id, only the
    first block repeats its system turn. Where the rows already lie together by
    conversation, no text is shuffled again.
    """
    empty, no_turn = F.lit(""), -(1 << 30)
    text = F.coalesce("text", empty)
    turns = conversations.select(
        "conv_id",
        F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(no_turn)).alias("block"),
        F.struct(
            F.col("turn").cast("long").alias("turn"),
            F.coalesce("role", empty).alias("role"),
            escape(text).alias("body"),
            (F.regexp_count(text, F.lit(TOKEN)) + TURN_TOKENS).cast("long").alias("tokens"),
        ).alias("said"),
    )
    # Only a conversation of several blocks has to take its system turn from the first to the others.
    several = turns.groupBy("conv_id").agg(F.min("block").alias("first_block"), F.max("block").alias("last")).where("first_block < last")
    opening = (
        turns.join(several.drop("last"), "conv_id")
        .where("block = first_block")
        .groupBy("conv_id", "first_block")
        .agg(F.min("said").alias("opening"))
        .where("opening.role = 'system'")
    )
    blocks = turns.groupBy("conv_id", "block").agg(F.sort_array(F.collect_list("said")).alias("said")).join(opening, "conv_id", "left")
    first = F.col("said")[0]
    starts = first["role"] == "system"
    carried = F.when(F.col("block") > F.col("first_block"), F.col("opening"))
    system = F.coalesce(carried, F.when(starts, first))
    size = F.coalesce(system["tokens"], F.lit(0).cast("long"))
    own_system = carried.isNull() & starts
    blocks = blocks.select(
        "conv_id", "block", "said", own_system.alias("own_system"), system.alias("system"),
        _spans(F.col("said.tokens"), size, F.when(own_system, 2).otherwise(1), budget, history).alias("spans"),
    )
    tagged = lambda turns, own: F.transform(turns, lambda t: F.struct(F.lit(own).alias("own"), t["role"].alias("role"), t["body"].alias("body"), t["tokens"].alias("tokens")))

    def window(span: Column, number: Column) -> Column:
        end = F.coalesce(F.get("spans", number + 1)["first"], F.size("said") + 1)
        is_repeated = F.col("system").isNotNull() & ~(F.col("own_system") & (number == 0))
        repeated = F.filter(F.array("system"), lambda t: is_repeated)
        repeated = F.concat(repeated, F.slice("said", span["first"] - span["before"], span["before"]))
        own = F.slice("said", span["first"], end - span["first"])
        return F.struct(number.alias("number"), F.concat(tagged(repeated, False), tagged(own, True)).alias("turns"))

    return blocks.select("conv_id", "block", F.inline(F.transform("spans", window))).select(
        "conv_id",
        (F.col("block") * (1 << 32) + F.col("number")).alias("window"),
        F.array_join(F.transform("turns", lambda t: F.concat(_marked(t), t["body"], F.lit(END))), "").alias("formatted"),
        F.aggregate("turns", F.lit(0).cast("long"), lambda total, t: total + t["tokens"]).alias("tokens"),
        F.size(F.filter("turns", lambda t: ~t["own"])).alias("n_repeated"),
        F.size("turns").alias("n_turns"),
        _loss(F.col("turns")).alias("loss"),
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """What the formatted text says, for each window.

    ``turns`` holds {role, text} of the turns that are new in the window,
    ``targets`` the texts under the loss mask, both unescaped and in order.
    """
    marked = F.slice(F.split("formatted", F.lit(END), -1), F.col("n_repeated") + 1, F.col("n_turns") - F.col("n_repeated"))
    head = r"(?s)^<turn ((?:[^\\>]++|\\.)*+)>"  # possessive, so that a very long role needs no deep stack
    turns = F.transform(
        marked,
        lambda t: F.struct(
            unescape(F.regexp_extract(t, head, 1)).alias("role"), unescape(F.regexp_replace(t, head, "")).alias("text")
        ),
    )
    under = lambda s: F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["size"].cast("int"))
    targets = F.transform("loss", lambda s: unescape(under(s)))
    return windows.select("conv_id", "window", F.length("formatted").alias("chars"), turns.alias("turns"), targets.alias("targets"))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """One row per conversation: digests of its turns and targets, as read back from its windows.

    A digest runs over the whole conversation, so its text meets in one row.
    """
    read = read_windows(windows).select(
        "conv_id",
        F.struct(
            "window",
            "chars",
            F.size("turns").alias("n"),
            F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("said"),
            F.array_join("targets", "").alias("targets"),
        ).alias("w"),
    )
    joined = lambda name: F.array_join(F.transform("ws", lambda w: w[name]), "")
    summed = lambda name: F.aggregate("ws", F.lit(0).cast("long"), lambda n, w: n + w[name])
    return read.groupBy("conv_id").agg(F.sort_array(F.collect_list("w")).alias("ws")).select(
        "conv_id",
        summed("n").alias("n_turns"),
        F.sha2(F.encode(joined("said"), "UTF-8"), 256).alias("turns_sha256"),
        F.length(joined("targets")).cast("long").alias("loss_chars"),
        F.sha2(F.encode(joined("targets"), "UTF-8"), 256).alias("loss_sha256"),
        summed("chars").alias("formatted_chars"),
    )
