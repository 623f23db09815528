"""Formatting conversations as training text in windows of bounded length.

A template marks each turn. Long conversations are cut between turns into
windows that fit a token budget. Every window starts with the conversation's
system turn and some repeated history, and each assistant text is trained on in
exactly one window: the loss mask leaves repeated ones out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"
BUDGET = 1024
HISTORY = 256
#: Turns are packed in blocks of so many, so that no row holds an endless conversation. Each block also
#: gets the last turns before it, as history of its first window.
BLOCK = 256


def escape(text: Column) -> Column:
    """Keep control strings out of a text: a backslash enters every ``<|``, and ``<\\|`` gets one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def count_tokens(text: Column) -> Column:
    """Token estimate: one for each started four characters of every word, and the three marks of a turn."""
    return (F.ceil(F.char_length(text) / 4) + 3).cast("int")


def _windows_of_block(budget: int, history: int) -> str:
    """SQL for the windows of one block: ``first`` fresh turn and where its repeated ``history`` begins.

    ``_ends[i]`` is the number of tokens up to and including turn i, so the length
    of any span is a difference of two entries. The first ``_carried`` turns belong to
    earlier blocks and only serve as history.
    """
    head = "if(_lead = 1, _ends[0], _system_tokens)"
    span = "(_ends[i] - if(acc.since = 0, 0, _ends[acc.since - 1]))"
    room = f"least({history}, {budget} - {head} - (_ends[i] - _ends[i - 1]))"
    back = f"""if(_ends[i - 1] <= {room}, _lead,
        least(i, greatest(_lead, size(filter(_ends, e -> e < _ends[i - 1] - ({room}))) + 1)))"""
    start = f"if(_carried = 0, 0, transform(array(_carried), i -> {back})[0])"
    return f"""aggregate(sequence(_carried, size(_turns) - 1),
        transform(array({start}), s -> named_struct('since', s, 'cuts', array(named_struct('first', _carried, 'history', s))))[0],
        (acc, i) -> if(i <= greatest(_lead, _carried) OR {span} + if(acc.since = 0 AND _lead = 1, 0, {head}) <= {budget}, acc,
            named_struct('since', {back}, 'cuts', array_append(acc.cuts, named_struct('first', i, 'history', {back})))),
        acc -> acc.cuts)"""


def number_turns(rows: DataFrame) -> DataFrame:
    """Add ``at``, the place of each turn in its conversation from 0 on.

    Turns are counted by ranges of turn numbers first, so that a long conversation is
    sorted in many pieces.
    """
    rows = rows.withColumn("_range", F.floor(F.col("turn") / BLOCK))
    before = Window.partitionBy("_conv").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(F.col("conv_id").alias("_conv"), F.col("_range").alias("_of")).agg(F.count("*").alias("_n"))
    sizes = sizes.select("_conv", "_of", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("conv_id", "_range").orderBy("turn", "role", "text"))
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("_range") == F.col("_of"))
    return (rows.withColumn("_inside", inside).join(sizes, same)
            .withColumn("at", F.col("_before") + F.col("_inside") - 1).drop("_range", "_inside", "_conv", "_of", "_before"))


def format_conversations(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """One row per training window of each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Null texts and roles
    count as empty, null turn numbers come first, and turns with equal numbers
    follow by role and text. Returned columns:

    * ``conv_id``, ``window`` (counted from 0 in each conversation's order)
    * ``formatted``: the text to train on
    * ``repeated``: how many of its first turns an earlier window has already held
    * ``loss``: (start, length) of each stretch to learn, in characters
    * ``n_tokens``: estimated length; above ``budget`` only where a single turn, with
      the system turn, does not fit
    """
    rows = turns.select("conv_id", F.coalesce("turn", F.lit(-1)).cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    first = rows.groupBy("conv_id").agg(F.min(F.struct("turn", "role", "text")).alias("_first"))
    system = first.filter(F.col("_first.role") == "system").select(
        F.col("conv_id").alias("_conv"), F.struct("_first.role", "_first.text").alias("_system"))
    # every turn has three tokens or more, so no more turns than these fit into the history
    reach = history // 3 + 1
    block = F.floor(F.col("at") / BLOCK)
    reached = F.sequence(block, F.floor((F.col("at") + reach) / BLOCK))
    blocks = number_turns(rows).withColumn("_block", F.explode(reached)).groupBy("conv_id", "_block").agg(
        F.sort_array(F.collect_list(F.struct("at", "role", "text"))).alias("_turns"))
    blocks = blocks.withColumn("_carried", F.size(F.filter("_turns", lambda t: t.at < F.col("_block") * BLOCK)))
    # a block of history alone has no turns of its own
    blocks = blocks.filter(F.col("_carried") < F.size("_turns"))
    blocks = blocks.join(system, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").drop("_conv")
    size = F.transform("_turns", lambda t: count_tokens(t.text))
    leads = (F.col("_turns")[0]["role"] == "system") & (F.col("_turns")[0]["at"] == 0)
    blocks = (blocks.withColumn("_sizes", size)
              .withColumn("_ends", F.expr("transform(_sizes, (n, i) -> aggregate(slice(_sizes, 1, i + 1), 0, (a, b) -> a + b))"))
              .withColumn("_lead", F.when(F.coalesce(leads, F.lit(False)), 1).otherwise(0))
              .withColumn("_system_tokens", F.coalesce(count_tokens(F.col("_system.text")), F.lit(0))))
    cuts = blocks.withColumn("_cuts", F.expr(_windows_of_block(budget, history)))
    # the outer form keeps Spark from checking for empty lists early, with all of the packing repeated
    windows = cuts.select("*", F.posexplode_outer("_cuts").alias("_k", "_cut"))
    needs_system = "_system IS NOT NULL AND (_cut.history > 0 OR _lead = 0)"
    chosen = f"""concat(
        if({needs_system}, array(named_struct('role', _system.role, 'text', _system.text, 'fresh', false)),
            cast(array() AS array<struct<role: string, text: string, fresh: boolean>>)),
        transform(slice(_turns, _cut.history + 1,
                coalesce(get(_cuts, _k + 1).first, size(_turns)) - _cut.history),
            (t, i) -> named_struct('role', t.role, 'text', t.text, 'fresh', i + _cut.history >= _cut.first)))"""
    windows = windows.select("conv_id", "_block", "_k", F.expr(chosen).alias("_shown"))
    shown = windows.withColumn("_parts", F.transform("_shown", lambda t: F.struct(
        F.concat(F.lit(START), escape(t.role), F.lit(TEXT)).alias("head"), escape(t.text).alias("body"),
        (t.fresh & (t.role == "assistant")).alias("learn"))))
    place = f"""aggregate(_parts, named_struct('at', 0, 'loss', cast(array() AS array<struct<start: int, length: int>>)),
        (acc, p) -> named_struct('at', acc.at + char_length(p.head) + char_length(p.body) + {len(END)},
            'loss', if(p.learn, array_append(acc.loss,
                named_struct('start', acc.at + char_length(p.head), 'length', char_length(p.body))), acc.loss)),
        acc -> acc.loss)"""
    return shown.select(
        "conv_id", F.struct("_block", "_k").alias("window"),
        F.array_join(F.transform("_parts", lambda p: F.concat(p.head, p.body, F.lit(END))), "").alias("formatted"),
        F.size(F.filter("_shown", lambda t: ~t.fresh)).alias("repeated"), F.expr(place).alias("loss"),
        F.aggregate("_shown", F.lit(0), lambda n, t: n + count_tokens(t.text)).alias("n_tokens"))


def read_turns(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: adds ``turns`` (role, text), without repeated ones, and ``learned`` texts."""
    inside = F.split(F.expr(f"substring(formatted, {len(START) + 1})"), r"<\|start\|>")
    turn = lambda t: F.split(F.regexp_replace(t, r"<\|end\|>$", ""), r"<\|text\|>")
    fresh = F.slice(inside, F.col("repeated") + 1, F.size(inside))
    learned = F.transform("loss", lambda s: unescape(F.substring(F.col("formatted"), s.start + 1, s.length)))
    return (windows.withColumn("turns", F.transform(F.transform(fresh, turn), lambda t: F.struct(
        unescape(t[0]).alias("role"), unescape(t[1]).alias("text")))).withColumn("learned", learned))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Per conversation: turns, learned text and formatted length, all read back from its windows.

    A digest over a conversation needs its turns in one place, in order.
    """
    read = read_turns(windows)
    parts = read.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct(
            "window", F.size("turns").alias("n"),
            F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "").alias("said"),
            F.array_join("learned", "").alias("learned"), F.char_length("formatted").alias("length")))).alias("w"))
    joined = parts.select("conv_id", F.aggregate("w", F.lit(0).cast("long"), lambda n, w: n + w.n).alias("n_turns"),
                          F.array_join("w.said", "").alias("said"), F.array_join("w.learned", "").alias("learned"),
                          F.aggregate("w", F.lit(0).cast("long"), lambda n, w: n + w.length).alias("formatted_chars"),
                          F.size("w").alias("n_windows"))
    return joined.select("conv_id", "n_turns", F.sha2("said", 256).alias("turns_sha256"),
                         F.char_length("learned").cast("long").alias("loss_chars"),
                         F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars", "n_windows")
