"""Conversation repair against a search over all edits, on made-up and deliberately broken turns."""

from __future__ import annotations

import heapq
import random
import re

from pyspark.sql import functions as F

from carelens.llm import conversations
from carelens.llm.frames import stored

TURNS = "conv_id long, turn long, role string, text string, place string"


def cheapest(rows: list[tuple]) -> tuple:
    """Cost, edits and mended lines by uniform-cost search over every way to edit the turns."""
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, lines = heapq.heappop(heap)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, lines
        if (at, roles[-1:]) in done:
            continue
        done.add((at, roles[-1:]))
        fits = lambda role: re.fullmatch("(s?(ua)*u?)?", roles + role[:1]) is not None
        offers = [(5, "I", at, role, role + ":") for role in ("user", "assistant")]
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, roles, lines))
            if fault not in ("blank", "duplicate"):
                more = 5 if fault == "truncated" else 0
                offers += [(more, "K", at + 1, role, f"{role}:{text}")] if role[:1] in ("s", "u", "a") else []
                offers += [(more + 1, "R", at + 1, name, f"{name}:{text}") for name in ("user", "assistant")]
        for extra, edit, then, role, line in offers:
            if fits(role):
                heapq.heappush(heap, (cost + extra, audit + edit, then, roles + role[:1], (*lines, line)))


def test_plans_equal_a_search_over_all_edits(spark):
    rng = random.Random(3)
    rows = [(conv, rng.choice([None, *range(6)]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None]),
             rng.choice(["Yes.", "No", " \t", "", None, "Why?", "Why?  \n", "So", "é!", "Go."]), "x")
            for conv in range(400) for _ in range(rng.randrange(1, 9))]
    rows += [(None, 1, "user", "Hi.", "x"), (None, 2, "assistant", "Hi.", "x")]
    marked = stored(conversations.marked_turns(spark.createDataFrame(rows, TURNS)), "test")
    plans = {r.conv_id: r for r in conversations.plan_repairs(marked).collect()}
    mended: dict = {}
    for r in conversations.apply_repairs(marked, conversations.plan_repairs(marked)).orderBy("position").collect():
        mended.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    turns: dict = {}
    for r in marked.orderBy("place").collect():
        turns.setdefault(r.conv_id, []).append((r.role, r.text, r.fault))
    assert set(plans) == set(turns) == {r[0] for r in rows}
    for conv, own in turns.items():
        cost, audit, lines = cheapest(own)
        assert (plans[conv].cost, plans[conv].audit, tuple(mended.get(conv, []))) == (cost, audit, lines)


def test_faults_and_order(spark):
    rows = [(1, 4, "user", "End", "x"), (1, None, "system", "Be kind.", "x"), (1, 1, "user", "Hi.", "x"), (1, 2, "user", "Hi.", "x"),
            (1, 2, "assistant", "\n", "x"), (1, 4, "user", "End", "x")]
    marked = conversations.marked_turns(spark.createDataFrame(rows, TURNS))
    assert [(r.role, r.fault) for r in marked.orderBy("place").collect()] == [
        ("system", None), ("user", None), ("assistant", "blank"), ("user", "duplicate"), ("user", "truncated"), ("user", "duplicate")]
    plan = conversations.plan_repairs(marked).first()
    assert (plan.gaps, plan.blank, plan.duplicate, plan.truncated, plan.illegal) == (1, 1, 2, 1, 2)
    assert conversations.repair(spark.createDataFrame([], TURNS)).count() == 0


def test_very_long_conversation(spark):
    rows = spark.range(6001).select(F.lit(7).alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"),
                                    F.concat(F.col("id").cast("string"), F.lit(".")).alias("text"))
    plan = conversations.plan_repairs(stored(conversations.marked_turns(rows), "test")).first()
    assert (plan.cost, len(plan.audit), plan.audit[0]) == (3002, 6001, "D")
