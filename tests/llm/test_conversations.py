"""Conversation repair against a plain search over all edits, on conversations made up for the tests."""

import hashlib
import random
import re
from functools import cache

import numpy as np
import pytest

from joblake.llm import conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, extra string"
SPACE = " \t\n\r\x0b\x0c"


def plain(rows):
    """The result for one conversation, by searching the cheapest and then first letters from every turn on."""
    rows = sorted(((t is not None, t or 0, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows))
    seen, faults = set(), []
    for _, _, role, text in rows:
        bare = text.rstrip(SPACE)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else
                      "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))

    @cache
    def best(i, last, inserted=0):
        """(cost, letters, turns that stay) from turn i on, where the roles so far end with the letter `last`."""
        options, follow = [], "a" if last == "u" else "u"
        if i == len(rows) and last in ("", "a"):
            options.append((0, "", ()))
        if inserted < 2:  # more in a row lead nowhere new
            cost, letters, kept = best(i, follow, inserted + 1)
            options.append((5 + cost, "I" + letters, (("", follow), *kept)))
        if i < len(rows):
            _, _, role, text = rows[i]
            cost, letters, kept = best(i + 1, last)
            options.append((2 + cost, "D" + letters, kept))
            if faults[i] not in ("blank", "duplicate"):
                extra = 5 * (faults[i] == "truncated")
                if role and re.fullmatch("s?(ua)*u?", {"a": "ua"}.get(last, last) + role[0]):
                    cost, letters, kept = best(i + 1, role[0])
                    options.append((extra + cost, "K" + letters, ((text, role), *kept)))
                cost, letters, kept = best(i + 1, follow)
                options.append((1 + extra + cost, "R" + letters, ((text, follow), *kept)))
        return min(options, key=lambda x: x[:2], default=(10 ** 6, "", ()))

    for i in range(len(rows), 0, -1):
        for last in ("", "s", "u", "a"):
            best(i, last)
    cost, letters, kept = best(0, "")
    names = {"u": "user", "a": "assistant"}
    numbers = [t for known, t, _, _ in rows if known]
    roles = [r[:1] for _, _, r, _ in rows]
    return {"gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), "cost": cost, "audit": letters,
            "repaired_sha256": hashlib.sha256("\n".join(f"{names.get(r, r)}:{x}" for x, r in kept).encode()).hexdigest()}


def made_up(rng, n):
    return [(rng.choice([None, *range(n)]) if rng.random() < 0.2 else i,
             rng.choice(["user", "assistant", "system", "tool", "", None]) if rng.random() < 0.3 else ["user", "assistant"][i % 2],
             rng.choice(["", None, "Cut off", "Same answer.", " \n"]) if rng.random() < 0.3 else f"Turn {rng.randrange(99)}. ") for i in range(n)]


def check(found, made):
    assert len(found) == len(made)
    for r in found:
        assert r.asDict() == {"conv_id": r.conv_id} | plain(made[r.conv_id]), made[r.conv_id]


def test_repairs_match_a_plain_search(spark):
    rng = random.Random(11)
    made = {i: made_up(rng, rng.randint(1, 7)) for i in range(300)}
    rows = [(i, *row, "x") for i, own in made.items() for row in own]
    check(conversations.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect(), made)


def test_a_long_conversation_is_repaired_over_several_tasks(spark, monkeypatch):
    rng = random.Random(12)
    made = {0: made_up(rng, 5), 1: made_up(rng, 700), 2: made_up(rng, 5), 3: [(1, "user", "Same.")] * 40 + made_up(rng, 300)}
    rows = [(i, *row, "x") for i, own in made.items() for row in own]
    monkeypatch.setattr(conversations, "_BLOCK_CHARS", 500)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = conversations.repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    check(found, made)


@pytest.mark.parametrize("n", [1, 2, 7, 64, 1000])
def test_runs_cost_as_much_as_their_turns_one_by_one(n):
    for symbol in ("u", "a!", "s", "-", "x"):
        costs = conversations.AT_END
        each = [costs]
        for _ in range(n):
            costs = conversations.before_run(symbol, 1, costs)
            each.append(costs)
        assert (conversations.before_run(symbol, n, conversations.AT_END) == costs).all()
        assert (conversations._within_run(symbol, n, conversations.AT_END) == np.array(each[:-1])).all()


def test_an_empty_table_gives_an_empty_result(spark):
    assert conversations.repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
