"""Repair conversations: find broken turns and the cheapest edits that restore the order of speakers.

A conversation is sound when it is empty or holds an optional system turn followed by pairs of a user and an
assistant turn. Each one is reduced to a signature, one letter per turn for its role and fault. Signatures
with the same ending share the nodes of an automaton built from the end: a node knows, for every state of the
grammar, the least cost of the turns from it on and the best edits for them. Conversations are sorted by
their reversed signature, so that shared endings meet in one task, which keeps only the nodes of the current one.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.llm.frames import stored

# Costs of the edits. Keeping or renaming a truncated turn costs TRUNCATED more.
KEEP, RENAME, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5

# Grammar states: at the start, after a system, a user or an assistant turn. A conversation may end in the
# first and the last. Each state has one speaker that can be named or inserted, and roles that can be kept.
_NEXT = [("u", 2), ("u", 2), ("a", 3), ("u", 2)]
_KEPT = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
_ENDS = (0, 3)
_NAMES = {"u": "user", "a": "assistant"}

# Signature letters: a role's initial (x for other roles), upper case if truncated, or this for a turn that must go.
_GONE = "-"
_WHITE = " \t\n\x0b\x0c\r"
_PLAN = "cost long, audit string, edits array<struct<edit:string,place:int,role:string>>"


def _node(letter: str, after: list[tuple]) -> list[tuple]:
    """For every grammar state: the least cost of this turn and those after it, and the best edits as a linked list.

    ``after`` is the node of the turns after this one. Equal costs are settled by the edits' first letter, which
    differs between the choices of a state. An edit is a letter and the role it gives, if any.
    """
    choices = []
    for state in range(4):
        own = [(DELETE + after[state][0], "D", None, after[state])]
        if letter != _GONE:
            extra = TRUNCATED if letter.isupper() else 0
            kept = _KEPT[state].get(letter.lower())
            if kept is not None:
                own.append((KEEP + extra + after[kept][0], "K", None, after[kept]))
            role, then = _NEXT[state]
            own.append((RENAME + extra + after[then][0], "R", role, after[then]))
        choices.append(min(own, key=lambda c: c[:2]))
    return _with_inserts(choices)


def _with_inserts(choices: list[tuple]) -> list[tuple]:
    """The choices of all states, with a turn inserted first where that is cheaper, or as cheap and first in the alphabet."""
    best, open_ = list(choices), {0, 1, 2, 3}
    while open_:
        # An insert only adds cost, so the cheapest state left is settled.
        done = min(open_, key=lambda state: best[state][0])
        open_.remove(done)
        for state in open_:
            role, then = _NEXT[state]
            if then == done:
                best[state] = min(best[state], (INSERT + best[done][0], "I", role, best[done]), key=lambda c: c[:2])
    return best


# The node after the last turn: nothing is left to do in a state that may end.
_END = _with_inserts([(0 if state in _ENDS else float("inf"), "", None, None) for state in range(4)])


def _plan(node: list[tuple]) -> dict:
    """Cost, edit letters and edits of a whole conversation; an edit's place is the number of its turn, null if inserted."""
    cost, at, edits, place = node[0][0], node[0], [], 0
    while at[1]:
        place += at[1] != "I"
        edits.append({"edit": at[1], "place": None if at[1] == "I" else place, "role": _NAMES.get(at[2])})
        at = at[3]
    return {"cost": cost, "audit": "".join(e["edit"] for e in edits), "edits": edits}


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the plan to conversations that come sorted by ``reversed``, their signature from the last turn to the first."""
    path, ending, plan = [_END], "", _plan(_END)
    for batch in batches:
        plans = []
        for signature in batch.column("reversed").to_pylist():
            if signature != ending:
                same = next((i for i, (a, b) in enumerate(zip(signature, ending)) if a != b), min(len(signature), len(ending)))
                del path[same + 1:]
                for letter in signature[same:]:
                    path.append(_node(letter, path[-1]))
                ending, plan = signature, _plan(path[-1])
            plans.append(plan)
        own = pa.array(plans, pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("edits", pa.list_(pa.struct(
            [("edit", pa.string()), ("place", pa.int32()), ("role", pa.string())])))]))
        yield pa.RecordBatch.from_arrays([*batch.columns, *own.flatten()], [*batch.schema.names, "cost", "audit", "edits"])


def marked_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role`` and ``text`` with each turn's ``place`` from 1, its ``fault`` and signature ``letter``.

    Turns are in order of ``turn``, nulls first, then of role and text. The first fault that applies counts:
    ``blank`` text, a ``duplicate`` of an earlier turn's role and text, or ``truncated`` text that does not end
    in a full stop, question or exclamation mark. A missing role or text counts as one space.
    """
    filled = turns.select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")])
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    conversation = Window.partitionBy("conv_id").orderBy(*order)
    copies = Window.partitionBy("conv_id", "role", "text").orderBy(order[0])
    initial = F.substring("role", 1, 1)
    printed = F.rtrim("text", F.lit(_WHITE))
    fault = (F.when(printed == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.right(printed, F.lit(1)).isin(".", "!", "?"), "truncated"))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    letter = (F.when(F.col("fault").isin("blank", "duplicate"), _GONE).when(F.col("fault") == "truncated", F.upper(known)).otherwise(known))
    return (filled.withColumn("copy", F.row_number().over(copies)).withColumn("place", F.row_number().over(conversation))
            .withColumn("pair", F.concat(F.lag(initial).over(conversation), initial))
            .withColumn("fault", fault).withColumn("letter", letter).drop("copy"))


def plan_repairs(marked: DataFrame) -> DataFrame:
    """One row per conversation of ``marked_turns``: what is wrong with it and the cheapest edits that mend it.

    Counts ``gaps`` in the turn numbers, ``blank``, ``duplicate`` and ``truncated`` turns and ``illegal`` pairs of
    neighbouring speakers; gives the ``cost``, the ``audit`` (one letter per edit: K keep, R rename, D delete, I
    insert; of equally cheap ones the first in the alphabet) and the ``edits`` themselves.
    """
    count = lambda condition: F.count_if(condition).alias
    turns = F.array_sort(F.collect_list(F.struct("place", "letter")))
    found = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[count(F.col("fault") == f)(f) for f in ("blank", "duplicate", "truncated")],
        count(~F.col("pair").isin("su", "ua", "au"))("illegal"),
        F.reverse(F.array_join(F.transform(turns, lambda t: t["letter"]), "")).alias("reversed"))
    # Sorting by conversation too splits a signature that very many of them have.
    sorted_ = found.repartitionByRange("reversed", "conv_id").sortWithinPartitions("reversed")
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in found.schema)
    return sorted_.mapInArrow(_plans, f"{fields}, {_PLAN}").drop("reversed")


def apply_repairs(marked: DataFrame, plans: DataFrame) -> DataFrame:
    """The mended conversations: ``conv_id``, ``position`` from 0, ``turn``, ``role`` and ``text`` of every turn that is left.

    Inserted turns have an empty text and no turn number.
    """
    edits = (plans.select("conv_id", F.posexplode("edits").alias("position", "e")).where("e.edit <> 'D'")
             .select(F.col("conv_id").alias("conv"), "position", F.col("e.place").alias("at"), F.col("e.role").alias("named")))
    return (edits.join(marked, F.col("conv").eqNullSafe(F.col("conv_id")) & (F.col("at") == F.col("place")), "left")
            .select(F.col("conv").alias("conv_id"), "position", "turn", F.coalesce("named", "role").alias("role"),
                    F.coalesce("text", F.lit("")).alias("text")))


def transcript_digest() -> Column:
    """Aggregate of mended turns: the SHA-256 of their ``role:text`` lines in order."""
    lines = F.array_sort(F.collect_list(F.struct("position", F.concat_ws(":", "role", "text").alias("line"))))
    return F.sha2(F.array_join(F.transform(lines, lambda t: t["line"]), "\n").cast("binary"), 256)


def repair(turns: DataFrame) -> DataFrame:
    """Conversations of ``turns`` with their turns mended; see ``marked_turns``, ``plan_repairs`` and ``apply_repairs``.

    An empty table gives an empty result. Columns other than ``conv_id``, ``turn``, ``role`` and ``text`` are not read.
    Turns with a null ``conv_id`` form one conversation. A conversation whose turns all go has no rows left.
    """
    marked = stored(marked_turns(turns), "conversations")
    return apply_repairs(marked, plan_repairs(marked))
