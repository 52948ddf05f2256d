"""Format conversations as training text in windows of bounded length.

Running sums of the turns' token counts deal the turns of a conversation to
windows, never cutting a turn. Each window opens with the conversation's system
turn and the last turns of the window before it. What the assistant says is a
training target in one window only; repeated turns are context.

A turn reads ``### role: text</turn>`` and a line break. Backslashes keep these
marks out of roles and texts, so :func:`read_turns` gets back exactly what went
in. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "</turn>\n"
#: Turn numbers that are worked on together; a longer conversation is spread over tasks.
STRETCH = 1024
#: Tokens that the marks around a turn take.
MARKS = 8
#: Roughly one match for each token of a subword vocabulary.
TOKEN = r"\p{L}{1,5}|\p{N}{1,3}|[^\s\p{L}\p{N}]"


def count_tokens(text: Column) -> Column:
    """An estimate of the tokens of ``text``: pieces of words and numbers, and single signs."""
    return F.regexp_count(text, F.lit(TOKEN))


def escape(text: Column) -> Column:
    """``text`` without any mark of the template; :func:`unescape` undoes it."""
    for plain, safe in (("\\", "\\\\"), ("##", "#\\#"), ("</", "<\\/")):
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _turns(conversations: DataFrame, reach: int) -> DataFrame:
    """The turns of each stretch, with what it needs from earlier ones.

    ``part`` is 2 for the stretch's own turns, 1 for the last ``reach`` turn
    numbers before it and 0 for the system turn of an earlier stretch.
    """
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(0)).alias("stretch"),
    )
    late = F.pmod("turn", F.lit(STRETCH)) >= STRETCH - reach
    own, next_one = F.struct("stretch", F.lit(2).alias("part")), F.struct((F.col("stretch") + 1).alias("stretch"), F.lit(1).alias("part"))
    used = turns.withColumn("use", F.explode(F.when(late, F.array(own, next_one)).otherwise(F.array(own))))
    used = used.select("conv_id", "turn", "role", "text", "use.*")
    first = (
        turns.where("role = 'system'").groupBy("conv_id")
        .agg(F.min(F.struct("stretch", "turn", "role", "text")).alias("s")).select("conv_id", "s.*")
    )
    later = turns.where("stretch > 0").select("conv_id", F.col("stretch").alias("at")).distinct()
    carried = first.join(later, "conv_id").where("at > stretch").select("conv_id", "turn", "role", "text", F.col("at").alias("stretch"), F.lit(0).alias("part"))
    return used.unionByName(carried)


def format_conversations(conversations: DataFrame, budget: int = 2048, history: int = 512) -> DataFrame:
    """``(conv_id, stretch, window, formatted, repeated, tokens, targets)``: the windows of each conversation.

    ``conversations`` holds ``conv_id``, ``turn``, ``role`` and ``text``. Turns
    follow each other by number, then role and text; a null number counts as 0
    and comes first. The first system turn of a conversation opens each window
    from its own on; of the turns just before a window, up to ``history`` tokens
    are repeated. A window takes at most ``budget`` tokens, unless one turn
    alone is longer, or the system turn leaves less than half of the budget.
    ``repeated`` counts the turns at the front that an earlier window holds
    already, and ``targets`` are the spans ``[start, end)``, in characters of
    ``formatted``, of the assistant turns that are new.

    Null roles and texts count as empty; repeated rows are separate turns.
    Other columns are ignored. An empty table gives an empty result.
    """
    turns = _turns(conversations, min(STRETCH, history // MARKS + 1)).withColumn("tokens", count_tokens(F.col("text")) + MARKS)
    stretch = Window.partitionBy("conv_id", "stretch")
    order = stretch.orderBy("part", "turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    turns = turns.withColumn("place", F.count("*").over(order))
    is_system = F.col("place") == F.min(F.when((F.col("role") == "system") & (F.col("part") != 1), F.col("place"))).over(stretch)
    turns = turns.withColumn("system", F.coalesce(is_system, F.lit(False)))
    turns = turns.withColumn("cost", F.when(F.col("system"), 0).otherwise(F.col("tokens")))
    begin = F.sum("cost").over(order) - F.col("cost") - F.sum(F.when(F.col("part") == 1, F.col("cost")).otherwise(0)).over(stretch)
    taken = F.coalesce(F.max(F.when(F.col("system"), F.col("tokens"))).over(stretch), F.lit(0))
    # Turns that begin in the same half of a window's room stay together. Only the last of them can
    # reach beyond it, and fits into the other half unless it is long, which gives it a window of its own.
    half = F.greatest(F.lit(budget) - history - taken, F.lit(budget // 2 - history), F.lit(2)) / 2
    turns = turns.withColumn("begin", begin).withColumn("half", half)
    span = Window.partitionBy("conv_id", "stretch", "part", F.floor(F.col("begin") / F.col("half")), F.col("cost") > F.col("half"))
    own = F.when(F.col("part") == 2, F.min("begin").over(span))
    # The next window begins where this one ends.
    following = F.when(F.col("part") == 2, F.max(F.col("begin") + F.col("cost")).over(span)).otherwise(0)
    turns = turns.withColumn("own", own).withColumn("following", following)
    recalled = (F.col("role") != "system") & (F.col("following") - F.col("begin") <= history)
    uses = F.array_compact(
        F.array(
            F.when((F.col("part") == 2) | F.col("system"), F.struct(F.coalesce("own", F.lit(-1)).alias("window"), F.lit(True).alias("new"))),
            F.when(recalled, F.struct(F.col("following").alias("window"), F.lit(False).alias("new"))),
        )
    )
    head = F.concat(F.lit("### "), F.replace(escape(F.col("role")), F.lit(":"), F.lit("\\:")), F.lit(": "))
    said = F.struct("place", "new", head.alias("head"), escape(F.col("text")).alias("body"), ((F.col("role") == "assistant") & F.col("new")).alias("target"), "tokens")
    windows = (
        turns.withColumn("use", F.explode(uses)).select("*", "use.*")
        .groupBy("conv_id", "stretch", "window")
        .agg(
            F.sort_array(F.collect_list(said)).alias("said"),
            F.min(F.when(F.col("system"), said)).alias("lead"),
            F.bool_or(F.col("new") & (F.col("part") == 2)).alias("filled"),
        )
        .withColumn("lead", F.first("lead", ignorenulls=True).over(stretch.orderBy("window").rowsBetween(Window.unboundedPreceding, 0)))
        .where("filled")
    )
    known = F.exists("said", lambda t: t["new"] & (t["place"] == F.col("lead.place")))
    again = F.col("lead").withField("new", F.lit(False))
    said = F.when(F.col("lead").isNull() | known, F.col("said")).otherwise(F.concat(F.array(again), F.col("said")))

    def add_target(done: Column, turn: Column) -> Column:
        start = done["length"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        spans = F.when(turn["target"], F.array_append(done["spans"], F.struct(start.alias("start"), end.alias("end")))).otherwise(done["spans"])
        return F.struct((end + len(END)).alias("length"), spans.alias("spans"))

    nothing = F.struct(F.lit(0).alias("length"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return windows.withColumn("said", said).select(
        "conv_id", "stretch", "window",
        F.array_join(F.transform("said", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("formatted"),
        F.size(F.filter("said", lambda t: ~t["new"])).alias("repeated"),
        F.aggregate("said", F.lit(0).cast("long"), lambda n, t: n + t["tokens"]).alias("tokens"),
        F.aggregate("said", nothing, add_target)["spans"].alias("targets"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted window, as an array of ``(role, text)``."""
    head = r"(?s)^### ((?:[^\\:]++|\\.)*+): "
    marked = F.filter(F.split(formatted, END), lambda t: t != "")
    return F.transform(
        marked, lambda t: F.struct(unescape(F.regexp_extract(t, head, 1)).alias("role"), unescape(F.regexp_replace(t, head, "")).alias("text"))
    )


def read_targets(formatted: Column, targets: Column) -> Column:
    """The texts under the training targets of a window."""
    return F.transform(targets, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["end"] - s["start"])))
