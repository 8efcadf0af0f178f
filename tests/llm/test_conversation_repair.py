"""Conversation repair against a search through all edits and a plain version, on conversations made up for the test."""

import hashlib
import random
import re
from itertools import product

import pytest

from carepanel.llm import conversation_repair as cr
from carepanel.llm.scratch import settings

GOOD = re.compile(r"(s?(ua)+)?")


def outcomes(turns, inserts):
    """Every audit with so many inserts before each turn and at the end: (cost, letters, roles left)."""
    for added in product(range(inserts + 1), repeat=len(turns) + 1):
        steps = []
        for n, turn in zip(added, [*turns, None]):
            steps += [[(2, "I", "u"), (2, "I", "a")]] * n
            if turn is None:
                continue
            extra, role = int(turn in cr.TRUNCATED), turn.lower()
            keep = [] if turn in cr.SPOILT else [(extra, "K", role), (2 + extra, "R", "u"), (2 + extra, "R", "a")]
            steps.append([*keep, (3, "D", "")])
        for chosen in product(*steps):
            yield sum(c for c, _, _ in chosen), "".join(x for _, x, _ in chosen), "".join(r for _, _, r in chosen)


@pytest.mark.parametrize("length", range(4))
def test_edits_are_the_cheapest_and_first(length):
    for turns in product("suaxSUA1" if length < 3 else "suxU0", repeat=length):
        best = min((cost, audit, roles) for cost, audit, roles in outcomes(turns, 2) if GOOD.fullmatch(roles))
        assert cr.cheapest_edits("".join(turns)) == best[:2]
        assert cr.edited_roles("".join(turns), best[1]).replace("-", "") == best[2]


def plain_edits(turns):
    """The same choice with whole audits as strings."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}

    def inserted(states):
        states = dict(states)
        for _ in range(3):
            for last, (cost, audit) in list(states.items()):
                for new in follow[last].replace("s", ""):
                    states[new] = min(states.get(new, (10**9, "")), (cost + 2, audit + "I"))
        return states

    states = {"": (0, "")}
    for turn in turns:
        after = {}
        for last, (cost, audit) in inserted(states).items():
            options = [(last, 3, "D")]
            if turn not in cr.SPOILT:
                options += [(n, (n != turn.lower()) * 2 + (turn in cr.TRUNCATED), "K" if n == turn.lower() else "R") for n in follow[last] if n != "s" or turn.lower() == "s"]
            for new, more, letter in options:
                after[new] = min(after.get(new, (10**9, "")), (cost + more, audit + letter))
        states = after
    ends = inserted(states)
    return min(ends[last] for last in ("", "a") if last in ends)


@pytest.mark.parametrize("prime", [cr._HASH_PRIME, 3], ids=["usual hashes", "colliding hashes"])
def test_long_conversations(prime, monkeypatch):
    monkeypatch.setattr(cr, "_HASH_PRIME", prime)
    draw = random.Random(3)
    for length in (50, 400):
        for symbols in ("ua", "suaxSUAX0123", "u", "aU"):
            turns = "".join(draw.choices(symbols, k=length))
            assert cr.cheapest_edits(turns) == plain_edits(turns)


def expected(turns):
    """Report and repaired lines of one conversation, given in order."""
    seen, symbols, faults = set(), [], []
    for _, role, text in turns:
        role, text = " " if role is None else role, " " if text is None else text
        kind = role[:1] if role[:1] in ("s", "u", "a") else "x"
        stripped = text.strip(cr.SPACES)
        fault = "blank" if not stripped else "duplicate" if (role, text) in seen else "truncated" if stripped[-1] not in ".!?" else None
        seen.add((role, text))
        faults.append(fault)
        symbols.append(kind.upper() if fault == "truncated" else kind if fault is None else cr.SPOILT[cr.ROLES.index(kind)])
    cost, audit = plain_edits("".join(symbols))
    lines, left, last = [], iter(turns), ""
    for letter in audit:
        _, role, text = (None, None, "") if letter == "I" else next(left)
        if letter == "D":
            continue
        last = role[0] if letter == "K" else "a" if last == "u" else "u"
        lines.append(f"{role if letter == 'K' else {'u': 'user', 'a': 'assistant'}[last]}:{' ' if text is None else text}")
    numbers = {t for t, *_ in turns if t is not None}
    kinds = [((" " if r is None else r) or "x")[0] for _, r, _ in turns]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(kinds, kinds[1:])), cost, audit), lines


class Split(cr.Scratch):
    """Keeps small partitions apart, so that a conversation is spread over several."""

    def table(self, df, name):
        with settings(df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
            return super().table(df, name)


def test_repair_matches_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(cr, "Scratch", Split)
    draw = random.Random(9)
    talks = {i: [(t, draw.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""]),
                  draw.choice(["Yes.", "No!", f"Turn {t}.", "cut off", " \n", "", None, "Why? \t"])) for t in sorted(draw.sample(range(20), draw.randrange(1, 9)))] for i in range(60)}
    talks[100] = [(t, "user" if t % 2 else "assistant", f"Line {t}{'.' * (t % 5 > 0)}") for t in range(3000)]
    talks[None] = [(None, "user", "Hi."), (4, "assistant", "Hello.")]
    rows = [(i, *turn, "mine", "mine") for i, talk in talks.items() for turn in talk]
    draw.shuffle(rows)
    found = cr.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position string, audit string").repartition(5))
    wanted = {i: expected(talk) for i, talk in talks.items()}
    assert {r[0]: tuple(r[1:]) for r in found.conversations.collect()} == {i: report for i, (report, _) in wanted.items()}
    lines = {}
    for r in sorted(found.turns.collect(), key=lambda r: r.position):
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert lines == {i: held for i, (_, held) in wanted.items() if held}
    digests = {r.conv_id: r.repaired_sha256 for r in cr.conversation_digests(found.turns).collect()}
    assert digests == {i: hashlib.sha256("\n".join(held).encode()).hexdigest() for i, held in lines.items()}


def test_empty_table(spark):
    found = cr.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert found.conversations.count() == found.turns.count() == cr.conversation_digests(found.turns).count() == 0
