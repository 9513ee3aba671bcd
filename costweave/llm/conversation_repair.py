"""Repair the turns of conversations by the cheapest edits, found by iterative-deepening A*.

A conversation is well formed when it is empty or has at most one system turn,
then user and assistant in turn, ending with the assistant. Turns without
visible text and repeats of an earlier turn have to go; turns cut off in the
middle of a sentence may stay, at a price.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

SPACES = " \t\n\x0b\f\r"
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3

# What came last: nothing, the system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
DONE = (START, ASSISTANT)
# The state after the one role that an inserted or changed turn can have.
FOLLOWING = (USER, USER, ASSISTANT, USER)
KEPT = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}

COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

Move = tuple[str, int, int, int]
Turn = tuple[str, str]


def _moves(turns: list[Turn], at: int, state: int) -> list[Move]:
    """The edits possible before turn ``at``, in ASCII order: letter, cost, next turn and next state."""
    insert = ("I", INSERT, at, FOLLOWING[state])
    if at == len(turns):
        return [insert]
    role, fault = turns[at]
    found = [("D", DELETE, at + 1, state), insert]
    if fault in ("b", "d"):
        return found
    extra = CUT_OFF if fault == "t" else 0
    if (role, state) in KEPT:
        found.append(("K", extra, at + 1, KEPT[role, state]))
    return [*found, ("R", REROLE + extra, at + 1, FOLLOWING[state])]


def _least_costs(turns: list[Turn], spans: int = 8) -> list[list[int]]:
    """A lower bound on the cost from every turn and state on.

    It is exact for a conversation that may break the order of roles for free
    at the borders of ``spans`` equal parts, so it never exceeds the true cost.
    """
    span = max(16, -(-len(turns) // spans))
    least = [[0, 2 * INSERT, INSERT, 0]]
    for at in range(len(turns) - 1, -1, -1):
        after, costs = least[-1], []
        for state in range(4):
            costs.append(min(cost + after[then] for _, cost, to, then in _moves(turns, at, state) if to > at))
        for _ in range(2):
            costs = [min(cost, INSERT + costs[FOLLOWING[state]]) for state, cost in enumerate(costs)]
        least.append([min(costs)] * 4 if at and at % span == 0 else costs)
    return least[::-1]


def cheapest_edits(turns: list[Turn]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that make a conversation well formed; ties go to the ASCII-least letters.

    ``turns`` has each turn's role initial and fault (``b`` for blank, ``d``
    for duplicate, ``t`` for truncated, or nothing). K keeps a turn, R gives it
    the role that fits, D deletes it, I inserts an empty one. The search goes
    depth first in ASCII order and gives up where the cost would exceed a
    bound, which grows until a path is found. ``need`` is the table of failed
    states: each failure raises the least cost known to be needed from there.
    """
    need = _least_costs(turns)
    while True:
        bound = need[0][START]
        # Frames: turn, state, budget left, moves not yet tried, least cost seen to be needed, letter and cost that led here.
        stack = [[0, START, bound, iter(_moves(turns, 0, START)), None, "", 0]]
        while stack:
            frame = stack[-1]
            at, state, left, moves = frame[:4]
            if at == len(turns) and state in DONE:
                return bound, "".join(f[5] for f in stack)
            for letter, cost, to, then in moves:
                if cost + need[to][then] <= left:
                    stack.append([to, then, left - cost, iter(_moves(turns, to, then)), None, letter, cost])
                    break
                frame[4] = min(frame[4] or cost + need[to][then], cost + need[to][then])
            else:
                need[at][state] = max(need[at][state], frame[4])
                stack.pop()
                if stack:
                    total = frame[6] + need[at][state]
                    stack[-1][4] = min(stack[-1][4] or total, total)


def _marked(conversations: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """Every turn twice, sorted so that a conversation's marks come before its texts.

    The marks are all the search needs, so no task holds the texts of a whole
    conversation. Turns with the same number are ordered by role and text.
    """
    role_text, words = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in (role, text))
    last = F.right(F.rtrim(words, F.lit(SPACES)), F.lit(1))
    fault = F.when(last == "", "b").when(last.isin(".", "!", "?"), "").otherwise("t")
    digest = F.unhex(F.sha2(F.concat_ws("\0", role_text, words), 256))
    nothing: Column = F.lit(None)
    rows = conversations.select(F.col(conv).alias("conv"), F.col(turn).cast("long").alias("turn"), role_text.alias("role"),
                                fault.alias("fault"), digest.alias("digest"), F.left(words, F.lit(64)).alias("start"),
                                words.cast("binary").alias("text"))
    both = F.array(F.struct(F.lit(0).alias("step"), F.col("digest").alias("mark"), nothing.cast("binary").alias("text")),
                   F.struct(F.lit(1).alias("step"), nothing.cast("binary").alias("mark"), F.col("text").alias("text")))
    return (rows.withColumn("both", F.explode(both)).repartition("conv")
            .sortWithinPartitions("conv", "both.step", F.col("turn").asc_nulls_first(), "role", "start", "digest")
            .select("conv", "turn", "role", "fault", "both.mark", "both.text"))


class _Conversation:
    """What the marks of one conversation say, and the edits that follow from them."""

    def __init__(self, conv):
        self.conv, self.turns, self.seen, self.numbers = conv, [], set(), []
        self.distinct, self.illegal, self.at, self.state, self.cost, self.audit = 0, 0, 0, START, 0, None

    def mark(self, number: int | None, role: str, fault: str, digest: bytes) -> None:
        if number is not None:
            self.distinct += not self.numbers or self.numbers[1] != number
            self.numbers = [self.numbers[0] if self.numbers else number, number]
        if fault != "b" and digest in self.seen:
            fault = "d"
        self.seen.add(digest)
        self.illegal += bool(self.turns) and self.turns[-1][0] + role[:1] not in ("su", "ua", "au")
        self.turns.append((role[:1], fault))

    def plan(self) -> None:
        self.seen = None
        self.cost, self.audit = cheapest_edits(self.turns)

    def inserted(self) -> Iterator[tuple]:
        """Empty turns that the edits put before the next turn, or at the end."""
        while self.audit[self.at:self.at + 1] == "I":
            self.at, self.state = self.at + 1, FOLLOWING[self.state]
            yield None, "assistant" if self.state == ASSISTANT else "user", b"", "I"

    def edited(self, number: int | None, role: str, text: bytes) -> Iterator[tuple]:
        """What becomes of the next turn: turn number, role, text and edit of each resulting turn."""
        yield from self.inserted()
        edit = self.audit[self.at]
        self.at += 1
        if edit == "D":
            return
        self.state = KEPT[role[:1], self.state] if edit == "K" else FOLLOWING[self.state]
        yield number, role if edit == "K" else "assistant" if self.state == ASSISTANT else "user", text, edit

    def counts(self) -> tuple:
        gaps = self.numbers[1] - self.numbers[0] + 1 - self.distinct if self.numbers else 0
        faults = [fault for _, fault in self.turns]
        return gaps, faults.count("b"), faults.count("d"), faults.count("t"), self.illegal, self.cost, self.audit


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Conversation, tuple | None]]:
    """All turns after the repair, each with its conversation; a conversation ends with None."""
    current = None
    for batch in batches:
        for conv, number, role, fault, mark, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if current is None or current.conv != conv:
                if current:
                    yield from ((current, turn) for turn in current.inserted())
                    yield current, None
                current = _Conversation(conv)
            if mark is not None:
                current.mark(number, role, fault, mark)
                continue
            if current.audit is None:
                current.plan()
            yield from ((current, turn) for turn in current.edited(number, role, text))
    if current:
        yield from ((current, turn) for turn in current.inserted())
        yield current, None


def _stream(conversations: DataFrame, names: tuple[str, str, str, str], rows, columns: str) -> DataFrame:
    """Run ``rows`` over the sorted turns; it yields tuples of ``columns`` after the conversation's id."""
    conv = StructField(names[0], conversations.schema[names[0]].dataType)
    schema = StructType([conv, *StructType.fromDDL(columns).fields])
    arrow = to_arrow_schema(schema)
    conversations.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "16m")

    def run(batches):
        out, size = [], 0
        for row in rows(_repaired(batches)):
            out.append(row)
            size += 200 + len(row[-1] or "")
            if size > 8_000_000:
                yield from packed(out)
                out, size = [], 0
        yield from packed(out)

    def packed(out):
        if out:
            columns = zip(zip(*out, strict=True), arrow.types, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in columns], schema=arrow)
    return _marked(conversations, *names).mapInArrow(run, schema)


def audit_conversations(conversations: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                        text_col: str = "text") -> DataFrame:
    """Faults of every conversation, and the cheapest edits that repair it.

    Per conversation: ``gaps`` (turn numbers missing between the first and the
    last), turns that are ``blank``, ``duplicate`` (role and text seen earlier)
    or ``truncated`` (no sentence end), each turn counting for the first fault
    it has, ``illegal`` (neighbours whose roles can't follow each other),
    ``cost``, ``audit`` (the edits' letters, see ``cheapest_edits``) and
    ``repaired_sha256`` of the repaired ``role:text`` lines. A NULL role or
    text counts as one space; turns with a NULL number come first; turns with
    the same number are ordered by role and text. A NULL id is a conversation.
    An empty table gives no rows.
    """
    def rows(repaired):
        digest, lines = sha256(), 0
        for conversation, turn in repaired:
            if turn is None:
                yield conversation.conv, *conversation.counts(), digest.hexdigest()
                digest, lines = sha256(), 0
            else:
                digest.update(b"\n" * bool(lines) + turn[1].encode() + b":")
                digest.update(turn[2])
                lines += 1
    return _stream(conversations, (conv_col, turn_col, role_col, text_col), rows,
                   ", ".join(f"{name} long" for name in COUNTS) + ", audit string, repaired_sha256 string")


def repair_conversations(conversations: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """The turns of all conversations after the cheapest repair.

    Returns the conversation's id, ``position`` (from 0), ``turn`` (the old
    number; NULL for inserted turns), ``role``, ``edit`` (K, R or I) and
    ``text``. Odd rows are treated as in ``audit_conversations``; a
    conversation of which nothing is left has no rows.
    """
    def rows(repaired):
        position = 0
        for conversation, turn in repaired:
            if turn is None:
                position = 0
            else:
                number, role, text, edit = turn
                yield conversation.conv, position, number, role, edit, text.decode()
                position += 1
    return _stream(conversations, (conv_col, turn_col, role_col, text_col), rows,
                   "position long, turn long, role string, edit string, text string")
