"""Conversation repair: the cheapest edits after which roles alternate as they should.

A conversation is in order if it is empty, or has an optional system turn and then one or more
pairs of a user and an assistant turn. An LR automaton of that grammar reads the turns. Where
the next turn doesn't fit, or fits in several ways, the parse goes on with every edit at once:
the turn is deleted or gets another role, or an empty turn is inserted before it. The stacks of
all these parses share their lower parts as one graph, and of parses with the same stack only
the one with the least (cost, audit) goes on. Stacks of this grammar hold at most four symbols,
so the work grows with the turns alone.

An audit has one letter an edit, in order: Keep, Rerole, Delete or Insert.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

KEEP, REROLE, DELETE, INSERT = (0, "K"), (3, "R"), (4, "D"), (3, "I")
#: What a turn costs besides that ends without a full stop and isn't deleted.
TRUNCATED = 3
#: First letters of the roles that turns can be given.
ROLES = {"u": "user", "a": "assistant"}
WHITE = " \t\n\x0b\x0c\r"
#: Turn numbers whose texts are held together; a whole conversation's texts never are.
TURNS_AT_ONCE = 256
#: Turns after which the letters that all parses agree on are set aside.
SETTLE = 64
#: A parse that costs this much more than another can't win: the other could insert a turn or two,
#: delete a system turn, and then make the same edits.
NO_HOPE = 13

#: The grammar: dialogue = nothing | pairs | s pairs; pairs = u a | pairs u a. For each state of its
#: automaton, the state after each symbol; P stands for pairs.
NEXT = {0: {"s": 1, "P": 2, "u": 4}, 1: {"P": 3, "u": 4}, 2: {"u": 5}, 3: {"u": 5}, 4: {"a": 6}, 5: {"a": 7}}
#: States that complete pairs, with the number of symbols that these replace.
COMPLETE = {6: 2, 7: 3}
#: States in which a dialogue may end.
FINAL = {0, 2, 3}

#: A stack is its top state and the stack below it, which longer stacks share.
Stack = tuple[int, "Stack | None"]
Parses = dict[Stack, tuple[int, str]]
START: Stack = (0, None)


@cache
def after(stack: Stack, symbol: str) -> Stack | None:
    """The stack after reading ``symbol``, or None where it doesn't fit."""
    state = NEXT.get(stack[0], {}).get(symbol)
    if state is None:
        return None
    found = (state, stack)
    if state in COMPLETE:
        for _ in range(COMPLETE[state]):
            found = found[1]
        found = after(found, "P")
    return found


def _offer(parses: Parses, stack: Stack | None, so_far: tuple[int, str], edit: tuple[int, str], extra: int = 0) -> bool:
    if stack is None:
        return False
    offered = so_far[0] + edit[0] + extra, so_far[1] + edit[1]
    better = stack not in parses or offered < parses[stack]
    if better:
        parses[stack] = offered
    return better


def _with_inserts(parses: Parses) -> Parses:
    waiting = list(parses)
    while waiting:
        stack = waiting.pop()
        for role in ROLES:
            longer = after(stack, role)
            if _offer(parses, longer, parses[stack], INSERT):
                waiting.append(longer)
    least = min(cost for cost, _ in parses.values())
    return {stack: x for stack, x in parses.items() if x[0] <= least + NO_HOPE}


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair, of equal ones that with the least audit.

    ``turns`` has two characters a turn: the first letter of its role, and ``!`` if it must be
    deleted, ``~`` if it is truncated, else a space.
    """
    parses, settled = _with_inserts({START: (0, "")}), []
    for i in range(0, len(turns), 2):
        role, fault = turns[i], turns[i + 1]
        extra, read = TRUNCATED * (fault == "~"), {}
        for stack, so_far in parses.items():
            _offer(read, stack, so_far, DELETE)
            if fault != "!":
                _offer(read, after(stack, role), so_far, KEEP, extra)
                for other in ROLES:
                    _offer(read, after(stack, other), so_far, REROLE, extra)
        parses = _with_inserts(read)
        if i % (2 * SETTLE) == 0:
            same = len(commonprefix([audit for _, audit in parses.values()]))
            settled.append(next(iter(parses.values()))[1][:same])
            parses = {stack: (cost, audit[same:]) for stack, (cost, audit) in parses.items()}
    cost, audit = min(x for stack, x in parses.items() if stack[0] in FINAL)
    return cost, "".join(settled) + audit


def edited_turns(roles: str, audit: str) -> Iterator[tuple[int | None, str | None]]:
    """For every turn after the edits, the number of the original turn (None: inserted) and its new role, if any."""
    turn, last = 0, ""
    for edit in audit:
        if edit != "D":
            last = roles[turn] if edit == "K" else "a" if last == "u" else "u"
            yield None if edit == "I" else turn, None if edit == "K" else ROLES[last]
        turn += edit != "I"


EDIT = StructType().add("turn", IntegerType()).add("role", StringType())
REPAIR = StructType()
for _name in ("blank", "duplicate", "truncated", "illegal", "cost"):
    REPAIR.add(_name, LongType())
REPAIR.add("audit", StringType()).add("edits", ArrayType(ArrayType(EDIT)))
REPAIR_KIND = pa.struct(
    [(x, pa.int64()) for x in ("blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string()), ("edits", pa.list_(pa.list_(pa.struct([("turn", pa.int32()), ("role", pa.string())]))))]
)


def repair(parts: list[list[dict]]) -> dict:
    """Faults and edits of one conversation, given as parts of turns with ``role``, ``ends`` and ``digest``."""
    turns = [t for part in parts for t in part]
    seen, faults = set(), []
    for t in turns:
        blank, copy = t["ends"] == "", t["digest"] in seen
        seen.add(t["digest"])
        faults.append("blank" if blank else "duplicate" if copy else "truncated" if t["ends"] not in ".!?" else "")
    # A role without a letter gets one that no rule knows.
    roles = "".join(t["role"] or " " for t in turns)
    marks = {"blank": "!", "duplicate": "!", "truncated": "~", "": " "}
    cost, audit = cheapest_edits("".join(r + marks[f] for r, f in zip(roles, faults, strict=True)))
    edits, starts, k = [[] for _ in parts], [], 0
    for part in parts:
        starts.append(k)
        k += len(part)
    at = 0
    for turn, role in edited_turns(roles, audit):
        while turn is not None and at + 1 < len(parts) and turn >= starts[at + 1]:
            at += 1
        edits[at].append({"turn": None if turn is None else turn - starts[at], "role": role})
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:], strict=False))
    counts = {x: faults.count(x) for x in ("blank", "duplicate", "truncated")}
    return counts | {"illegal": illegal, "cost": cost, "audit": audit, "edits": edits}


def _parts(conversations: DataFrame) -> DataFrame:
    """Turns in order, in parts of neighbouring turn numbers."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    part = F.coalesce(F.floor(F.col("turn") / TURNS_AT_ONCE), F.lit(-(1 << 62))).alias("part")
    return conversations.groupBy("conv_id", part).agg(F.array_sort(F.collect_list(turn)).alias("turns"))


def _marks(turns: Column) -> Column:
    def mark(t: Column) -> Column:
        return F.struct(
            F.left(t["role"], F.lit(1)).alias("role"),
            F.right(F.rtrim(t["text"], F.lit(WHITE)), F.lit(1)).alias("ends"),
            F.xxhash64(t["role"], t["text"]).alias("digest"),
        )

    return F.transform(turns, mark)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Conversations in order, with what was wrong: one row for each part of a conversation.

    Takes ``conv_id, turn, role, text``; turns go by number, null first, then by role and text,
    and null roles and texts count as empty. Returns ``conv_id``, ``part`` (they go in order),
    ``turns`` (role and text after the edits), and the same on every part: ``gaps`` (missing turn
    numbers), ``blank``, ``duplicate`` and ``truncated`` (turns by their first fault), ``illegal``
    (neighbours whose roles may not follow each other), ``cost`` and ``audit``. Repeated rows
    are duplicate turns. A conversation's marks and audit meet in one row; its texts don't.
    """

    @F.arrow_udf(REPAIR)
    def of(parts: pa.Array) -> pa.Array:
        return pa.array([repair(x.as_py()) for x in parts], REPAIR_KIND)

    parts = _parts(conversations)
    numbers = F.array_compact(F.array_distinct("turns.turn"))
    marked = parts.select(
        "conv_id",
        F.struct("part", _marks(F.col("turns")).alias("marks")).alias("p"),
        F.size(numbers).alias("n"),
        F.array_min(numbers).alias("first"),
        F.array_max(numbers).alias("last"),
    )
    whole = marked.groupBy("conv_id").agg(
        F.array_sort(F.collect_list("p")).alias("p"),
        F.coalesce(F.max("last") - F.min("first") + 1 - F.sum("n"), F.lit(0)).cast("long").alias("gaps"),
    )
    found = whole.select("conv_id", "gaps", F.col("p.part").alias("parts"), of(F.col("p.marks")).alias("r"))
    edits = found.select(
        F.col("conv_id").alias("of"),
        "gaps",
        *[f"r.{x}" for x in REPAIR.names[:-1]],
        F.explode(F.arrays_zip("parts", F.col("r.edits").alias("edits"))).alias("e"),
    )

    def turn(e: Column) -> Column:
        old = F.get("turns", e["turn"])
        return F.struct(F.coalesce(e["role"], old["role"]).alias("role"), F.coalesce(old["text"], F.lit("")).alias("text"))

    joined = parts.join(edits, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("part") == F.col("e.parts")))
    return joined.select("conv_id", "part", F.transform("e.edits", turn).alias("turns"), "gaps", *REPAIR.names[:-1])


def repair_digests(conversations: DataFrame, known: DataFrame) -> DataFrame:
    """What was wrong with each conversation of ``known`` (``conv_id``), and a digest of its repaired turns.

    Conversations without turns have no faults and an empty text. A digest covers a whole
    conversation, so its text meets in one row here, and only here.
    """
    repaired = repair_conversations(conversations)
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    counts = ["gaps", *REPAIR.names[:5]]
    text = F.array_join(F.array_sort(F.collect_list(F.when(F.size("turns") > 0, F.struct("part", lines.alias("lines")))))["lines"], "\n")
    whole = repaired.groupBy(F.col("conv_id").alias("of")).agg(*[F.first(x).alias(x) for x in [*counts, "audit"]], F.sha2(text, 256).alias("repaired_sha256"))
    ids = known.select("conv_id").distinct()
    nothing = {x: 0 for x in counts} | {"audit": ""}
    empty = F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    return ids.join(whole, F.col("conv_id").eqNullSafe(F.col("of")), "left").fillna(nothing).select("conv_id", *counts, "audit", empty)
