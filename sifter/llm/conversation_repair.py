"""Repair of conversations: the cheapest edits that make roles alternate.

A repaired conversation may open with a system turn, then user and assistant
take turns, and the assistant has the last word. A dynamic programme reads the
turns in order and keeps, for each role that may have spoken last, the cheapest
edits so far. Such a string of edits is a chain of linked nodes, so that all
share their beginnings. Of equally cheap strings the alphabetically first
counts. Nodes know their ancestors at distances of powers of two and a rolling
hash of their string, so the first difference of two strings is found by
halving; what equal hashes say is verified letter by letter.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Callable, Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What edits cost: a turn stays, gets another role, goes, or an empty one comes in. A truncated turn that stays costs one more.
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
FINE, BLANK, DUPLICATE, TRUNCATED = range(4)
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Who spoke last: nobody, the system, the user or the assistant.
NOBODY, SYSTEM, USER, ASSISTANT = range(4)
BASE, MODULUS = 0x5DEECE66D, (1 << 61) - 1
#: Turns that wait for a decision before common beginnings are settled.
STRETCH = 4096
ROWS_A_BATCH = 4096

AUDIT_SCHEMA = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
                "repaired_sha256 string")
TURNS_SCHEMA = "conv_id long, place long, turn long, role string, text string, edit string"


class Edits:
    """A string of edits: its last letter, behind the string that its parent stands for."""

    __slots__ = ("letter", "depth", "hash", "up")

    def __init__(self, parent: Edits | None = None, letter: str = "") -> None:
        self.letter = letter
        if parent is None:
            self.depth, self.hash, self.up = 0, 0, []
            return
        self.depth, self.hash = parent.depth + 1, (parent.hash * BASE + ord(letter)) % MODULUS
        self.up, above = [parent], parent
        while len(above.up) >= len(self.up):  # up[k] is the ancestor at distance 2 ** k
            above = above.up[len(self.up) - 1]
            self.up.append(above)

    def at(self, depth: int) -> Edits:
        """The beginning of this string that has ``depth`` letters."""
        node, distance = self, self.depth - depth
        while distance:
            node = node.up[distance.bit_length() - 1]
            distance = node.depth - depth
        return node

    def __str__(self) -> str:
        letters, node = [], self
        while node.up:
            letters.append(node.letter)
            node = node.up[0]
        return "".join(reversed(letters))


def first_difference(a: Edits, b: Edits) -> tuple[Edits, Edits] | None:
    """The nodes of two equally long strings at their first different letter, letter by letter from the end."""
    found = None
    while a is not b:
        if a.letter != b.letter:
            found = a, b
        a, b = a.up[0], b.up[0]
    return found


def precedes(a: Edits, b: Edits) -> bool:
    """Whether string ``a`` comes before ``b`` in the alphabet."""
    depth = min(a.depth, b.depth)
    x, y = a.at(depth), b.at(depth)
    if x.hash == y.hash:
        differ = first_difference(x, y)
        return differ[0].letter < differ[1].letter if differ else a.depth < b.depth
    for k in reversed(range(len(x.up))):
        if k < len(x.up) and x.up[k].hash != y.up[k].hash:
            x, y = x.up[k], y.up[k]
    differ = first_difference(x.up[0], y.up[0])
    if differ:  # different strings had the same hash
        return differ[0].letter < differ[1].letter
    x.up[0] = y.up[0]  # one node for what is surely one string, so that the next comparison stops here
    return x.letter < y.letter


class Repair:
    """The edits of one conversation, turn by turn."""

    def __init__(self) -> None:
        self.best: list[tuple[int, Edits] | None] = [(0, Edits()), None, None, None]
        self.waiting: deque[tuple] = deque()
        self.enough, self.last, self.audit = STRETCH, NOBODY, []

    def add(self, turn: int | None, role: str, text: str, fault: int) -> None:
        self._insert()
        before, self.best = self.best, [None] * 4
        opens, truncated = role[:1], fault == TRUNCATED
        for last, state in enumerate(before):
            if state is None:
                continue
            self._offer(last, state, DELETE)
            if fault in (BLANK, DUPLICATE):
                continue
            following = ASSISTANT if last == USER else USER
            if opens == "ua"[following - USER]:
                self._offer(following, state, KEEP, truncated)
            else:
                self._offer(following, state, REROLE, truncated)
            if opens == "s" and last == NOBODY:
                self._offer(SYSTEM, state, KEEP, truncated)
        self.waiting.append((turn, role, text))

    def _offer(self, last: int, state: tuple[int, Edits], letter: str, more: int = 0) -> None:
        cost, present = state[0] + COST[letter] + more, self.best[last]
        if present is None or cost <= present[0]:
            edits = Edits(state[1], letter)
            if present is None or cost < present[0] or precedes(edits, present[1]):
                self.best[last] = cost, edits

    def _insert(self) -> None:
        """Let empty turns come in here, and forget states that can't win any more."""
        for last, following in ((NOBODY, USER), (SYSTEM, USER), (ASSISTANT, USER), (USER, ASSISTANT)):
            if self.best[last]:
                self._offer(following, self.best[last], INSERT)
        # What follows nobody or a system turn could follow an assistant too, but for a system turn, which would have to go.
        for last, more in ((NOBODY, COST[DELETE]), (SYSTEM, 0)):
            if self.best[last] and self.best[ASSISTANT][0] + more < self.best[last][0]:
                self.best[last] = None

    def settled(self) -> Iterator[tuple]:
        """The repaired turns that no later turn can change, once enough wait: (turn, role, text, edit)."""
        if len(self.waiting) < self.enough:
            return
        strings = [str(state[1]) if state else None for state in self.best]
        common = commonprefix([s for s in strings if s is not None])
        yield from self._apply(common)
        root = Edits()
        for last, string in enumerate(strings):
            if string is not None:
                edits = root
                for letter in string[len(common):]:
                    edits = Edits(edits, letter)
                self.best[last] = self.best[last][0], edits
        self.enough = max(STRETCH, 2 * len(self.waiting))

    def finish(self) -> Iterator[tuple]:
        """The rest of the repaired turns; afterwards ``cost`` and ``audit`` are whole."""
        self._insert()
        ends = [self.best[last] for last in (NOBODY, ASSISTANT) if self.best[last]]
        self.cost, edits = min(ends, key=lambda end: end[0])
        for cost, other in ends:
            if cost == self.cost and precedes(other, edits):
                edits = other
        yield from self._apply(str(edits))

    def _apply(self, letters: str) -> Iterator[tuple]:
        self.audit.append(letters)
        for letter in letters:
            turn, role, text = (None, "", "") if letter == INSERT else self.waiting.popleft()
            if letter == DELETE:
                continue
            following = ASSISTANT if self.last == USER else USER
            if letter == KEEP and role[0] == "s":
                following = SYSTEM
            elif letter != KEEP:
                role = "assistant" if following == ASSISTANT else "user"
            self.last = following
            yield turn, role, text, letter


class Faults:
    """What is wrong with the turns of a conversation, counted as they come."""

    def __init__(self) -> None:
        self.counts, self.illegal, self.opened = [0] * 4, 0, None
        self.first = self.latest = None
        self.distinct = 0

    def add(self, turn: int | None, role: str, fault: int) -> None:
        self.counts[fault] += 1
        self.illegal += self.opened is not None and self.opened + role[:1] not in ("su", "ua", "au")
        self.opened = role[:1]
        if turn is not None and turn != self.latest:
            self.first = turn if self.first is None else self.first
            self.latest, self.distinct = turn, self.distinct + 1

    def row(self) -> list[int]:
        gaps = self.latest - self.first + 1 - self.distinct if self.distinct else 0
        return [gaps, *self.counts[1:], self.illegal]


def in_order(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, fault): each conversation's turns one after another within a partition."""
    filled = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), filled("role"), filled("text")).repartition("conv_id")
    end = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    rows = rows.withColumn("said", F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")))
    fault = F.when(end == "", BLANK).when(F.col("said") > 1, DUPLICATE).when(~end.isin(".", "!", "?"), TRUNCATED).otherwise(FINE)
    return rows.select("*", fault.alias("fault")).sortWithinPartitions("conv_id", "turn", "role", "text", "said").drop("said")


def _by_conversation(batches: Iterator[pa.RecordBatch], rows: Callable, schema: str) -> Iterator[pa.RecordBatch]:
    """What ``rows(conv_id, turns)`` yields for each conversation, in batches."""
    names, out, turns, present = [c.split()[0] for c in schema.split(", ")], [], None, ()
    kinds = [pa.int64() if c.endswith("long") else pa.string() for c in schema.split(", ")]
    as_batch = lambda: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*out)) or [()] * len(names), kinds)], names)
    for batch in batches:
        for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
            if present != (conv_id,):
                if turns:
                    out.extend(turns.send(None))
                present, turns = (conv_id,), rows(conv_id)
                next(turns)
            out.extend(turns.send(turn))
            if len(out) >= ROWS_A_BATCH:
                yield as_batch()
                out = []
    if turns:
        out.extend(turns.send(None))
    yield as_batch()


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its faults and its cheapest repair.

    Turns come in the order of ``turn``, nulls first, ties by role and text; a
    null role or text is one space. A blank turn, or one whose role and text
    stood earlier, is always deleted. gaps counts missing turn numbers; blank,
    duplicate and truncated count turns by their first such fault, illegal the
    neighbours whose roles can't follow each other. audit holds the initials of
    the edits (Keep, Rerole, Delete, Insert), repaired_sha256 the hash of the
    repaired lines ``role:text``. A null conv_id is a conversation too.

    A conversation is one sequence, so one task reads it, from a sort that can
    spill. It holds only the turns about which later ones can still decide.
    """

    def rows(conv_id: int | None) -> Iterator[list[tuple]]:
        repair, faults, digest, line_feed = Repair(), Faults(), hashlib.sha256(), b""

        def add_lines(repaired: Iterator[tuple]) -> None:
            nonlocal line_feed
            for _, role, text, _ in repaired:
                digest.update(line_feed + f"{role}:{text}".encode())
                line_feed = b"\n"

        turn = yield []
        while turn:
            repair.add(*turn)
            faults.add(turn[0], turn[1], turn[3])
            add_lines(repair.settled())
            turn = yield []
        add_lines(repair.finish())
        yield [(conv_id, *faults.row(), repair.cost, "".join(repair.audit), digest.hexdigest())]

    return in_order(turns).mapInArrow(lambda batches: _by_conversation(batches, rows, AUDIT_SCHEMA), AUDIT_SCHEMA)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired turns themselves, by the rules of `audit_conversations`.

    One row per turn: conv_id, place (from 0), turn (its old number; null if
    inserted), role, text, edit. A conversation of which nothing stays has no row.
    """

    def rows(conv_id: int | None) -> Iterator[list[tuple]]:
        repair, place = Repair(), 0
        turn = yield []
        while turn:
            repair.add(*turn)
            repaired = [(conv_id, place + i, *row) for i, row in enumerate(repair.settled())]
            place += len(repaired)
            turn = yield repaired
        yield [(conv_id, place + i, *row) for i, row in enumerate(repair.finish())]

    return in_order(turns).mapInArrow(lambda batches: _by_conversation(batches, rows, TURNS_SCHEMA), TURNS_SCHEMA)
