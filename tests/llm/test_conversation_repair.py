"""Repairs against a search that keeps whole strings of edits. All conversations here are made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from sifter.llm import conversation_repair
from sifter.llm.conversation_repair import DELETE, FINE, INSERT, KEEP, REROLE, Repair, audit_conversations, repair_conversations

ROLES = ["user", "assistant", "system", "tool", None, ""]
TEXTS = ["Yes.", "No", "Why?", "", " \n", None, "More!", "cut off,  ", "a", "b", "c.", "d?"]


def key(row):
    return row[0] is not None, row[0] or 0, row[1].encode(), row[2].encode()


def faults_of(rows):
    """(turn, role, text, must go, truncated) and the counts of one conversation's rows."""
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=key)
    seen, out, counts = set(), [], [0, 0, 0]
    for turn, role, text in rows:
        bare = text.rstrip(" \t\n\x0b\x0c\r")
        fault = 0 if not bare else 1 if (role, text) in seen else 2 if bare[-1] not in ".!?" else None
        seen.add((role, text))
        if fault is not None:
            counts[fault] += 1
        out.append((turn, role, text, fault in (0, 1), fault == 2))
    return out, counts


def best_repair(rows):
    """(cost, audit, lines) of the cheapest edits, of equals the alphabetically first, by plain strings."""
    states = {("", ""): (0, "", ())}  # by the roles' initials, shortened to what still matters

    def extended(states):
        for _ in range(2):
            for (lead, last), (cost, audit, lines) in list(states.items()):
                role = "assistant" if last == "u" else "user"
                put(states, (lead or "-", role[0]), (cost + 2, audit + "I", (*lines, f"{role}:")))
        return states

    def put(states, at, value):
        if at not in states or value[:2] < states[at][:2]:
            states[at] = value

    for _, role, text, must_go, truncated in rows:
        after = {}
        for (lead, last), (cost, audit, lines) in extended(states).items():
            put(after, (lead, last), (cost + 3, audit + "D", lines))
            if must_go:
                continue
            for new, letter in [(role, "K"), ("user", "R"), ("assistant", "R")]:
                opens = new[:1]
                if (opens == "s" and not lead and letter == "K") or (opens == "u" and last != "u") or (opens == "a" and last == "u"):
                    put(after, (lead or "-", opens), (cost + 2 * (letter == "R") + truncated, audit + letter, (*lines, f"{new}:{text}")))
        states = after
    return min(value for (_, last), value in extended(states).items() if last in ("", "a"))


def check(spark, conversations):
    rows = [(c, t, r, x, "k", 1) for c, turns in conversations.items() for t, r, x in turns]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string, place int").repartition(3)
    got = {r.conv_id: r for r in audit_conversations(turns).collect()}
    lines = defaultdict(list)
    for r in sorted(repair_conversations(turns).collect(), key=lambda r: r.place):
        lines[r.conv_id].append(f"{r.role}:{r.text}")
    assert set(got) == set(conversations)
    for conv_id, turns in conversations.items():
        ordered, counts = faults_of(turns)
        cost, audit, expected = best_repair(ordered)
        r = got[conv_id]
        numbers = {t for t, *_ in ordered if t is not None}
        opens = [role[:1] for _, role, *_ in ordered]
        assert (r.cost, r.audit, lines[conv_id]) == (cost, audit, list(expected)), turns
        assert [r.blank, r.duplicate, r.truncated] == counts
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(opens, opens[1:]))
        assert r.repaired_sha256 == hashlib.sha256("\n".join(expected).encode()).hexdigest()
        assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines[conv_id]))


def made_up(seed, conversations, longest):
    rng = random.Random(seed)
    return {c: [(rng.choice([None, *range(9)]), rng.choice(ROLES), rng.choice(TEXTS)) for _ in range(rng.randint(1, longest))]
            for c in [None, *range(conversations)]}


def test_repairs_are_the_cheapest_and_first(spark):
    check(spark, made_up(3, 600, 9) | {-1: [(0, "user", "again")] * 3 + [(0, "assistant", "so")] * 2})


def test_long_conversations_settle_early(spark):
    turns = [(i, "user" if i % 2 else "assistant", f"{i}{'.' if i % 7 else ''}") for i in range(12_000)]
    turns += [(i, "system", f"{i}?") for i in range(0, 12_000, 997)]
    check(spark, {1: turns, 2: [(i, None, f"{i}!") for i in range(9000)]})


@pytest.mark.parametrize("modulus, stretch", [(3, 2), ((1 << 61) - 1, 1), (5, 4096)])
def test_equal_hashes_and_short_stretches_change_nothing(monkeypatch, modulus, stretch):
    monkeypatch.setattr(conversation_repair, "MODULUS", modulus)
    monkeypatch.setattr(conversation_repair, "STRETCH", stretch)
    for turns in made_up(modulus, 1500, 14).values():
        ordered, _ = faults_of(turns)
        repair, lines = Repair(), []
        for turn, role, text, must_go, truncated in ordered:
            repair.add(turn, role, text, conversation_repair.BLANK if must_go else conversation_repair.TRUNCATED if truncated else FINE)
            lines += repair.settled()
        lines += repair.finish()
        assert (repair.cost, "".join(repair.audit), tuple(f"{r}:{x}" for _, r, x, _ in lines)) == best_repair(ordered)


def test_edits_by_hand(spark):
    def edits(*turns):
        repair = Repair()
        for i, (role, text) in enumerate(turns):
            repair.add(i, role, text, FINE)
        list(repair.finish())
        return repair.cost, "".join(repair.audit)

    assert edits(("user", "Hi."), ("assistant", "Hello.")) == (0, KEEP * 2)
    assert edits(("user", "Hi.")) == (2, KEEP + INSERT)
    assert edits(("system", "Be kind.")) == (3, DELETE)
    assert edits(("user", "Hi."), ("user", "Hello."), ("user", "Bye."), ("assistant", "Bye.")) == (2, KEEP + REROLE + KEEP * 2)


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert audit_conversations(empty).collect() == [] and repair_conversations(empty).collect() == []
