"""Repair of conversations whose turns are damaged or out of step.

A sound conversation is a system turn, if any, followed by pairs of a user and
an assistant turn. Edits make it so at the least cost: keep a turn, give it
another role, delete it, or insert an empty one. What is cheapest depends on
the whole conversation, so its turns are read twice, both times as a stream:

1. From the last turn to the first, a dynamic program works out what the rest
   of the conversation costs from each state (nothing yet, after a system, a
   user or an assistant turn). What to do with the turn in each state is two
   bits; these travel along with the turn as a column.
2. From the first turn to the last, the state picks its edits from that column.

One shuffle brings the turns of a conversation together. Both orders are
sorts within the partitions, which Spark spills to disk, and a task holds one
Arrow batch and a few numbers at a time. So a conversation can be of any
length, though not spread over tasks: its digest runs through all its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
SENTENCE_ENDS = (".", "!", "?")
#: In ASCII order, which decides between repairs of equal cost.
EDITS = "DIKR"
DELETE, INSERT, RENAME, LEFT_TRUNCATED = 2, 5, 1, 5  # costs; keeping a turn is free
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
DUE = "uuau"                                         # whose turn it is in each state
NEXT = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
AT_END = (0, 2 * INSERT, INSERT, 0)                  # cost of ending in each state
ROLES = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = {"su", "ua", "au"}
PLAN = "turn long, role string, text string, fault string, edits string, roles string"
SUMMARY = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
           "audit string, repaired_sha256 string")

# The kind of a turn is the initial of its role, in upper case if the turn is
# truncated, or "-" if it has to go.


def after_keeping(state: int, initial: str) -> int | None:
    """The state after a turn with this initial, or none if it can't stand here."""
    if initial == "s" and state == START:
        return AFTER_SYSTEM
    return NEXT[state] if initial == DUE[state] else None


@lru_cache(maxsize=1 << 16)
def choose(ahead: tuple[int, ...], kind: str) -> tuple[tuple[int, ...], int]:
    """From the costs of what follows a turn in each state, the costs from the
    turn on (less what all states share) and the best edit in each state, two
    bits each."""
    extra = LEFT_TRUNCATED if kind.isupper() else 0
    options = []
    for state in range(4):
        cost = {"D": DELETE + ahead[state]}
        if kind != "-":
            cost["R"] = RENAME + extra + ahead[NEXT[state]]
            kept = after_keeping(state, kind.lower())
            if kept is not None:
                cost["K"] = extra + ahead[kept]
        options.append(cost)
    least = [min(cost.values()) for cost in options]
    user, assistant = least[AFTER_USER], least[AFTER_ASSISTANT]
    best = [0, 0, min(user, INSERT + assistant), min(assistant, INSERT + user)]
    best[:2] = (min(least[state], INSERT + best[NEXT[state]]) for state in (START, AFTER_SYSTEM))
    choices = 0
    for state, cost in enumerate(options):
        cost["I"] = INSERT + best[NEXT[state]]
        edit = min(e for e, c in cost.items() if c == best[state])
        choices |= EDITS.index(edit) << 2 * state
    return tuple(c - min(best) for c in best), choices


@lru_cache(maxsize=1 << 16)
def apply_choices(state: int, choices: int, kind: str, last: bool) -> tuple[str, str, int]:
    """The edits at a turn, the initials of the roles they give, and the state after."""
    edits = roles = ""
    while not edits or edits[-1] == "I":
        edit = EDITS[choices >> 2 * state & 3]
        edits += edit
        if edit == "K":
            roles += kind.lower()
            state = after_keeping(state, kind.lower())
        elif edit != "D":
            roles += DUE[state]
            state = NEXT[state]
    while last and AT_END[state]:
        edits, roles, state = edits + "I", roles + DUE[state], NEXT[state]
    return edits, roles, state


def with_faults(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns with the first fault of each. A null role or text counts as empty.
    ``copy`` numbers the turns of a conversation that say the same."""
    rows = turns.select(F.col(f"`{conversation}`").alias("conversation"), F.col(f"`{turn}`").cast("long").alias("turn"),
                        *(F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(name) for c, name in ((role, "role"), (text, "text"))))
    same = Window.partitionBy("conversation", "role", "text").orderBy(F.asc_nulls_first("turn"))
    said = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (F.when(said == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.right(said, F.lit(1)).isin(*SENTENCE_ENDS), "truncated"))
    return rows.repartition("conversation").withColumn("copy", F.row_number().over(same)).withColumn("fault", fault)


def kind_of(role: Column, fault: Column) -> Column:
    initial = F.when(F.left(role, F.lit(1)).isin("s", "u", "a"), F.left(role, F.lit(1))).otherwise("x")
    return (F.when(fault.isin("blank", "duplicate"), "-").when(fault == "truncated", F.upper(initial))
            .otherwise(initial))


def look_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns from the last to the first, with the choices and whether a turn is its conversation's last."""
    current, ahead, begun = None, AT_END, False
    for batch in batches:
        choices, lasts = [], []
        for conversation, kind in zip(batch.column("conversation").to_pylist(), batch.column("kind").to_pylist()):
            last = not begun or conversation != current
            if last:
                current, ahead, begun = conversation, AT_END, True
            ahead, choice = choose(ahead, kind)
            choices.append(choice)
            lasts.append(last)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(choices, pa.int32()), pa.array(lasts, pa.bool_())],
                                         names=[*batch.schema.names, "choices", "last"])


def look_ahead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns from the first to the last, with their edits."""
    state = START
    for batch in batches:
        edits, roles = [], []
        for choices, kind, last in zip(*(batch.column(c).to_pylist() for c in ("choices", "kind", "last"))):
            edit, role, state = apply_choices(state, choices, kind, last)
            edits.append(edit)
            roles.append(role)
            if last:
                state = START
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("conversation", "turn", "role", "text", "fault")),
             pa.array(edits, pa.string()), pa.array(roles, pa.string())],
            names=["conversation", "turn", "role", "text", "fault", "edits", "roles"])


def plan_repairs(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """Every turn with its ``fault`` and the cheapest ``edits``.

    A fault is ``blank`` (white space only), ``duplicate`` (an earlier turn has
    the same role and text) or ``truncated`` (no full stop, exclamation or
    question mark at its end). Edits are letters: K keeps the turn, R gives it
    the role that is due, D deletes it, I inserts an empty turn before it, or
    after it at the end of the conversation; ``roles`` has the initials of the
    roles that result. Blank and duplicate turns have to go. Of repairs that
    cost the same, the alphabetically first is taken.

    Turns are taken in ascending order, those without a number first, equal
    numbers by role and text. A null id is a conversation of its own. The rows
    of a conversation lie in order in one partition.
    """
    order = [F.asc_nulls_first("turn"), F.asc("role"), F.asc("text"), F.asc("copy")]
    back = [F.desc_nulls_last("turn"), F.desc("role"), F.desc("text"), F.desc("copy")]
    marked = (with_faults(turns, conversation, turn, role, text)
              .withColumn("kind", kind_of(F.col("role"), F.col("fault")))
              .sortWithinPartitions("conversation", *back))
    id_type = turns.schema[conversation].dataType.simpleString()
    chosen = marked.mapInArrow(look_back, f"conversation {id_type}, turn long, role string, text string, copy int, "
                                          "fault string, kind string, choices int, last boolean")
    return chosen.sortWithinPartitions("conversation", *order).mapInArrow(
        look_ahead, f"conversation {id_type}, {PLAN}")


def repaired_turns(plan: DataFrame) -> DataFrame:
    """The turns after repair: ``conversation``, ``turn`` (of the turn that was
    kept or stands next to an inserted one), ``step`` among those of one
    turn, ``role`` and ``text``."""
    steps = plan.select("*", F.posexplode(F.split("roles", "")).alias("step", "initial")).where("initial != ''")
    edit = F.substring(F.replace("edits", F.lit("D"), F.lit("")), F.col("step") + 1, F.lit(1))
    due = F.when(F.col("initial") == "u", ROLES["u"]).otherwise(ROLES["a"])
    return steps.select("conversation", "turn", "step", F.when(edit == "K", F.col("role")).otherwise(due).alias("role"),
                        F.when(edit == "I", "").otherwise(F.col("text")).alias("text"))


class Summary:
    """Figures of one conversation, gathered turn by turn."""

    def __init__(self, conversation):
        self.conversation = conversation
        self.first = self.turn = None
        self.turns = self.illegal = self.cost = 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.initial = None
        self.audit: list[str] = []
        self.digest, self.separator = hashlib.sha256(), b""

    def say(self, role: bytes, text: bytes) -> None:
        for part in (self.separator, role, b":", text):
            self.digest.update(part)
        self.separator = b"\n"

    def add(self, turn, role: bytes, text: bytes, fault, edits: str, roles: str) -> None:
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.turn, self.turns = turn, self.turns + 1
        initial = role[:1].decode("latin-1")
        self.illegal += self.initial is not None and self.initial + initial not in LEGAL_PAIRS
        self.initial = initial
        if fault:
            self.faults[fault] += 1
        given = iter(roles)
        for edit in edits:
            if edit == "D":
                self.cost += DELETE
            elif edit == "I":
                self.cost += INSERT
                self.say(ROLES[next(given)].encode(), b"")
            else:
                due = next(given)
                self.cost += LEFT_TRUNCATED * (fault == "truncated") + RENAME * (edit == "R")
                self.say(role if edit == "K" else ROLES[due].encode(), text)
        self.audit.append(edits)

    def row(self) -> tuple:
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        return (self.conversation, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit),
                self.digest.hexdigest())


def summarize_repairs(plan: DataFrame) -> DataFrame:
    """Per conversation of ``plan_repairs``: ``gaps`` (missing turn numbers),
    the number of turns with each fault, ``illegal`` (neighbours whose roles
    can't follow each other, before the repair), the ``cost`` of the repair, its
    edits as ``audit`` and a digest of the repaired ``role:text`` lines."""
    schema = f"conversation {plan.schema['conversation'].dataType.simpleString()}, {SUMMARY}"
    columns = ["turn", "role", "text", "fault", "edits", "roles"]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_, kinds = None, None
        for batch in batches:
            kinds = [batch.schema.field("conversation").type, *[pa.int64()] * 6, pa.string(), pa.string()]
            done = []
            cast = {"role": pa.binary(), "text": pa.binary()}
            values = (batch.column(c).cast(cast[c]) if c in cast else batch.column(c) for c in columns)
            for conversation, *turn in zip(batch.column("conversation").to_pylist(), *(v.to_pylist() for v in values)):
                if open_ is None or open_.conversation != conversation:
                    done += [open_.row()] if open_ else []
                    open_ = Summary(conversation)
                open_.add(*turn)
            yield rows_of(done, kinds)
        if open_:
            yield rows_of([open_.row()], kinds)

    def rows_of(rows: list[tuple], kinds: list[pa.DataType]) -> pa.RecordBatch:
        names = ["conversation", *(c.split()[0] for c in SUMMARY.split(", "))]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=names)

    return plan.mapInArrow(gather, schema)
