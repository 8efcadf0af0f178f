"""Repairs the structure of conversations by the cheapest edits.

A conversation should open with at most one system turn and then alternate
between user and assistant, ending with the assistant. Turns can be kept, given
another role, deleted or inserted. The edits that lead to every state of the
conversation are linked nodes that share their beginnings, so a long audit is
never copied; ties between equally cheap audits are settled where they first
differ, found by jumping back over ancestors with equal hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepanel.llm.scratch import Scratch

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: A truncated turn that stays costs so much more.
TRUNCATED_COST = 1
ROLE_NAMES = {"u": "user", "a": "assistant"}
SPACES = " \t\n\x0b\x0c\r"

#: A turn as one character: the initial of its role (x for others), in upper case if truncated, as a digit if it has to go.
ROLES, TRUNCATED, SPOILT = "suax", "SUAX", "0123"
_INITIALS = str.maketrans(TRUNCATED + SPOILT, ROLES * 2)
#: What may follow: after nothing (""), and after a turn of each role.
_NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
_HASH_BASE, _HASH_PRIME = 1_000_003, (1 << 61) - 1


class Edit:
    """The last edit of an audit; the ones before it are its ancestors.

    ``jump`` is an ancestor at a distance that depends on the depth alone and
    grows like a power of two, so that any depth is reached in logarithmic time.
    """

    __slots__ = ("parent", "letter", "depth", "hash", "jump")

    def __init__(self, parent: Edit | None, letter: str) -> None:
        self.parent, self.letter = parent, letter
        if parent is None:
            self.depth, self.hash, self.jump = 0, 0, self
            return
        self.depth = parent.depth + 1
        self.hash = (parent.hash * _HASH_BASE + ord(letter)) % _HASH_PRIME
        far = parent.jump
        self.jump = far.jump if parent.depth - far.depth == far.depth - far.jump.depth else parent

    def at_depth(self, depth: int) -> Edit:
        node = self
        while node.depth > depth:
            node = node.jump if node.jump.depth >= depth else node.parent
        return node

    def letters(self) -> str:
        found, node = [], self
        while node.parent is not None:
            found.append(node.letter)
            node = node.parent
        return "".join(reversed(found))


def _same_letters(one: Edit, other: Edit) -> bool:
    """Whether two audits of one depth are equal, letter by letter up to where they join."""
    while one is not other:
        if one.letter != other.letter:
            return False
        one, other = one.parent, other.parent
    return True


def comes_first(one: Edit, other: Edit) -> bool:
    """Whether the audit that ends in ``one`` sorts before that of ``other``."""
    depth = min(one.depth, other.depth)
    a, b = one.at_depth(depth), other.at_depth(depth)
    if a.hash == b.hash and _same_letters(a, b):
        return one.depth < other.depth
    while a.parent.hash != b.parent.hash:
        a, b = (a.jump, b.jump) if a.jump.hash != b.jump.hash else (a.parent, b.parent)
    if a.letter == b.letter or not _same_letters(a.parent, b.parent):  # unequal audits shared a hash
        return one.letters() < other.letters()
    return a.letter < b.letter


_States = dict[str, tuple[int, Edit]]


def _offer(states: _States, role: str, cost: int, edit: Edit) -> None:
    held = states.get(role)
    if held is None or cost < held[0] or (cost == held[0] and comes_first(edit, held[1])):
        states[role] = cost, edit


def _with_inserts(states: _States) -> _States:
    found = dict(states)
    for role, before in (("u", "sa"), ("a", "u")):
        for last in ("", *before) if role == "u" else before:
            if last in found:
                cost, edit = found[last]
                _offer(found, role, cost + COSTS[INSERT], Edit(edit, INSERT))
    return found


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that put the turns right; of equally cheap ones the first in ASCII order.

    Equal costs and as many turns passed mean that no audit is the beginning of
    another, so the better beginning stays better whatever follows.
    """
    states: _States = {"": (0, Edit(None, ""))}
    for turn in turns:
        role, extra, passed = turn.translate(_INITIALS), TRUNCATED_COST * (turn in TRUNCATED), {}
        for last, (cost, edit) in _with_inserts(states).items():
            _offer(passed, last, cost + COSTS[DELETE], Edit(edit, DELETE))
            if turn not in SPOILT:
                for new in _NEXT[last]:
                    if new == role:
                        _offer(passed, new, cost + extra, Edit(edit, KEEP))
                    elif new in ROLE_NAMES:
                        _offer(passed, new, cost + COSTS[REROLE] + extra, Edit(edit, REROLE))
        states = passed
    ends = _with_inserts(states)
    best: _States = {}
    for last in ("", "a"):
        if last in ends:
            _offer(best, "", *ends[last])
    cost, edit = best[""]
    return cost, edit.letters()


#: Most conversations are short and alike.
_known_edits = lru_cache(1 << 16)(cheapest_edits)


def edited_roles(turns: str, audit: str) -> str:
    """The initial of the role that each edit leaves; a hyphen for a deleted turn."""
    last, roles, left = "", [], iter(turns.translate(_INITIALS))
    for letter in audit:
        held = next(left) if letter != INSERT else ""
        if letter == DELETE:
            roles.append("-")
            continue
        last = held if letter == KEEP else "a" if last == "u" else "u"
        roles.append(last)
    return "".join(roles)


@dataclass
class Repair:
    """What was found and done.

    conversations: conv_id; gaps (turn numbers missing between the first and
    the last); blank, duplicate and truncated (turns by their first fault);
    illegal (neighbours whose roles may not follow each other); cost; audit
    (the initials of Keep, Rerole, Delete and Insert in order).
    turns: the repaired conversations: conv_id, position, role and text.
    """

    conversations: DataFrame
    turns: DataFrame


def repair(rows: DataFrame) -> Repair:
    """Repairs the conversations of ``rows`` (conv_id, turn, role, text).

    Turns are taken in order of ``turn``, nulls first; rows that share a number
    stay as they are read. A null role or text counts as one space. A turn is
    blank without anything but white space, a duplicate if an earlier turn of
    the conversation has its role and text, and truncated if it doesn't end in
    ``.``, ``!`` or ``?``. Blank and duplicate turns are deleted. Rows without
    a conv_id form one conversation. Other columns are not read.

    A long conversation is spread over many tasks. Only one character a turn
    comes together, where its edits are chosen.
    """
    scratch = Scratch(rows.sparkSession)
    order = [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), F.col("read")]
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    ordered = scratch.table(
        rows.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.monotonically_increasing_id().alias("read"))
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .select("conv_id", "turn", "role", "text", F.monotonically_increasing_id().alias("at")), "ordered")
    conversations = scratch.table(_segments(ordered).mapInArrow(
        _decided, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, roles string, places array<long>"), "decided")

    letters, roles = F.split("audit", ""), F.split("roles", "")
    edits = (conversations.select("conv_id", F.posexplode(F.arrays_zip(letters.alias("edit"), roles.alias("initial"), F.col("places").alias("at"))).alias("position", "e"))
             .select("conv_id", "position", "e.*").where(F.col("edit") != DELETE))
    new_role = F.when(F.col("initial") == "u", ROLE_NAMES["u"]).otherwise(ROLE_NAMES["a"])
    stay = edits.where(F.col("edit") != INSERT).join(ordered.select("at", "role", "text"), "at").select(
        "conv_id", "position", F.when(F.col("edit") == KEEP, F.col("role")).otherwise(new_role).alias("role"), "text")
    added = edits.where(F.col("edit") == INSERT).select("conv_id", "position", new_role.alias("role"), F.lit("").alias("text"))
    return Repair(conversations.drop("roles", "places"), stay.unionByName(added))


def _segments(ordered: DataFrame) -> DataFrame:
    """conv_id and its segments in order: the turns of one sorted partition, a character each, and their counts."""
    initial = F.left("role", F.lit(1))
    initial = F.when(initial.isin(*ROLES[:-1]), initial).otherwise(ROLES[-1])
    ending = F.rtrim("text", F.lit(SPACES))
    thin = ordered.select("conv_id", "turn", "at", initial.alias("initial"), (ending == "").alias("blank"),
                          (~F.right(ending, F.lit(1)).isin(".", "!", "?")).alias("truncated"),
                          F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256).alias("digest"))
    first = thin.groupBy("conv_id", "digest").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = (F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(F.col("truncated"), "truncated"))
    turn = (F.when(F.col("fault") == "truncated", F.upper("initial"))
            .when(F.col("fault").isNotNull(), F.translate("initial", ROLES, SPOILT)).otherwise(F.col("initial")))
    marked = thin.join(first, "at", "left").withColumn("fault", fault).withColumn("symbol", turn)

    def faults(name: str) -> Column:
        return F.count_if(F.col("fault") == name).alias(name)

    in_order = F.transform(F.sort_array(F.collect_list(F.struct("at", "symbol"))), lambda x: x.symbol)
    parts = marked.groupBy("conv_id", F.shiftright("at", 33).alias("part")).agg(
        F.min("at").alias("start"), F.array_join(in_order, "").alias("symbols"), faults("blank"), faults("duplicate"), faults("truncated"),
        F.min("turn").alias("low"), F.max("turn").alias("high"), F.size(F.collect_set("turn")).alias("numbers"))
    return parts.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list(F.struct("start", "symbols", "blank", "duplicate", "truncated", "low", "high", "numbers"))).alias("segments"))


def _decided(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chooses the edits of each conversation."""
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            segments = row["segments"]
            turns = "".join(s["symbols"] for s in segments)
            cost, audit = _known_edits(turns) if len(turns) <= 64 else cheapest_edits(turns)
            initials = turns.translate(_INITIALS)
            numbered = [s for s in segments if s["numbers"]]
            numbers = sum(s["numbers"] for s in numbered) - sum(a["high"] == b["low"] for a, b in zip(numbered, numbered[1:]))
            rows = (s["start"] + i for s in segments for i in range(len(s["symbols"])))
            found.append({
                "conv_id": row["conv_id"],
                "gaps": numbered[-1]["high"] - numbered[0]["low"] + 1 - numbers if numbered else 0,
                **{name: sum(s[name] for s in segments) for name in ("blank", "duplicate", "truncated")},
                "illegal": sum(b not in _NEXT.get(a, "") for a, b in zip(initials, initials[1:])),
                "cost": cost, "audit": audit, "roles": edited_roles(turns, audit),
                "places": [None if letter == INSERT else next(rows) for letter in audit],
            })
        yield pa.RecordBatch.from_pylist(found, pa.schema({
            "conv_id": pa.int64(), "gaps": pa.int64(), "blank": pa.int64(), "duplicate": pa.int64(), "truncated": pa.int64(), "illegal": pa.int64(),
            "cost": pa.int64(), "audit": pa.string(), "roles": pa.string(), "places": pa.list_(pa.int64())}))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of each conversation's ``role:text`` lines, joined by line breaks.

    The digest needs the text in order, so one task goes through a
    conversation; it never holds more than one batch of it.
    """
    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, digest = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if digest is None or row["conv_id"] != conv_id:
                    if digest is not None:
                        done.append((conv_id, digest.hexdigest()))
                    conv_id, digest = row["conv_id"], hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{row['role']}:{row['text']}".encode())
            yield _digest_batch(done)
        if digest is not None:
            yield _digest_batch([(conv_id, digest.hexdigest())])

    in_order = turns.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return in_order.mapInArrow(digested, "conv_id long, repaired_sha256 string")


def _digest_batch(rows: list[tuple[int | None, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())], ["conv_id", "repaired_sha256"])
