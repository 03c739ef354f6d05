"""Repair of conversations whose roles, order or texts are broken.

A sound conversation is a system turn or none, then pairs of a user and an assistant turn.
A generalised LR parser reads the roles and may mend them on the way: keep a turn, give it
another role, delete it, or insert an empty turn.  Every edit has a price, and the cheapest
repair wins; of equally cheap ones, that whose list of edits (K, R, D, I) comes first in the
alphabet.  Blank and repeated turns must go.

The parser carries several stacks at once.  Stacks that end in the same state accept the
same rest, so they merge into the cheapest: a handful is left, however long the
conversation.  It also means that stretches of a conversation can be parsed apart, each from
every state in which it may begin, and then be joined like single turns.  Turns are sorted
over all tasks, so a conversation of any length is parsed by many of them.

Turns are taken by number, those without one first, and equal numbers by role and text.  A
null role or text counts as one blank, so a turn without text is blank.  Rows that repeat a
turn whole are repeated turns.  Turns without a conversation's id form one conversation.  An
empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field
from itertools import product

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgate.llm.tables import stored
from feedgate.operators.scans import same_values

REROLE, DELETE, INSERT, KEEP_TRUNCATED = 3, 4, 3, 3
NAMES = {"u": "user", "a": "assistant"}
FAULTS = ("blank", "duplicate", "truncated")

# The role grammar S -> T | s T | nothing, T -> u a | T u a as an LR automaton: the state that
# a role leads to; how many states a reduction takes off the stack; the state that a finished
# T leads to; states in which a conversation may end.
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 5, (3, "u"): 6, (4, "u"): 6, (6, "a"): 7}
REDUCE = {5: 2, 7: 3}
GO_TO = {0: 3, 1: 4}
ACCEPT = (0, 3, 4)
# A stack for each state that can be on top between two turns.
STACKS = {0: (0,), 1: (0, 1), 2: (0, 2), 3: (0, 3), 4: (0, 1, 4), 6: (0, 3, 6)}
START, DONE = 0, -1
# The state doesn't foretell whether a conversation's first turn is a system turn, so edits
# mark it.  Edits that agree up to the mark keep the same turn: it changes no order.
KEEP_SYSTEM = "K "

# State before: state after: cost and edits of the cheapest way.
Moves = dict[int, dict[int, tuple[int, str]]]


def after(top: int, role: str) -> int | None:
    """The state on top once ``role`` is read, or None if the grammar forbids it."""
    state = SHIFT.get((top, role))
    if state not in REDUCE:
        return state
    return GO_TO[(*STACKS[top], state)[-1 - REDUCE[state]]]


def next_role(top: int) -> str:
    """The initial of the turn that can be put after ``top``."""
    return "u" if after(top, "u") is not None else "a"


def inserted(top: int) -> dict[int, tuple[int, str]]:
    """States that inserted turns lead to, with their cost and edits."""
    reached, edits = {}, ""
    while top not in reached:
        reached[top] = (INSERT * len(edits), edits)
        top, edits = after(top, next_role(top)), edits + "I"
    return reached


def turn_moves(role: str, fault: str) -> Moves:
    """What a turn can do to every stack; ``role`` is its initial."""
    moves: Moves = {top: {} for top in STACKS}
    for top, best in moves.items():
        for between, (cost, edits) in inserted(top).items():
            options = [(DELETE, "D", between)]
            if fault not in ("blank", "duplicate"):
                kept = KEEP_TRUNCATED if fault == "truncated" else 0
                options += [(kept, KEEP_SYSTEM if role == "s" else "K", after(between, role)),
                            (kept + REROLE, "R", after(between, next_role(between)))]
            for more, edit, state in options:
                if state is not None:
                    new = (cost + more, edits + edit)
                    best[state] = min(best.get(state, new), new)
    return moves


MOVES = {of: turn_moves(*of) for of in product(["s", "u", "a", ""], ["", *FAULTS])}
END = {top: {DONE: min(way for state, way in inserted(top).items() if state in ACCEPT)} for top in STACKS}


@dataclass
class Parse:
    """The stacks of a parser by their top, and how each was reached.

    At the same turn the edits of one stack are never the beginning of another's, so a rank
    is enough to keep their order.
    """
    tops: dict[int, tuple[int, int]]                                        # cost and rank
    steps: list[dict[int, tuple[int, str]]] = field(default_factory=list)   # state before and edits

    def step(self, moves: Moves) -> None:
        ways = sorted((cost + more, rank, edits, state, top) for top, (cost, rank) in self.tops.items()
                      for state, (more, edits) in moves.get(top, {}).items())
        merged = {}
        for way in ways:
            merged.setdefault(way[3], way)
        order = sorted({way[1:3] for way in merged.values()})
        self.tops = {state: (way[0], order.index(way[1:3])) for state, way in merged.items()}
        self.steps.append({state: (way[4], way[2]) for state, way in merged.items()})

    def path(self, state: int) -> list[tuple[int, str]]:
        """The state before and the edits of every step that led to ``state``."""
        out = []
        for step in reversed(self.steps):
            out.append(step[state])
            state = step[state][0]
        return out[::-1]


@dataclass
class Summary:
    """What a stretch of a conversation holds."""
    blank: int = 0
    duplicate: int = 0
    truncated: int = 0
    illegal: int = 0
    first: str | None = None        # initial of its first role
    last: str | None = None
    low: int | None = None          # its turn numbers
    high: int | None = None
    numbers: int = 0

    def join(self, other: Summary) -> None:
        for name in (*FAULTS, "illegal", "numbers"):
            setattr(self, name, getattr(self, name) + getattr(other, name))
        if self.last is not None:
            self.illegal += self.last + other.first not in ("su", "ua", "au")
        if other.low is not None:
            self.numbers -= self.high == other.low
            self.low, self.high = other.low if self.low is None else self.low, other.high
        self.first, self.last = other.first if self.first is None else self.first, other.last

    def gaps(self) -> int:
        return 0 if self.low is None else self.high - self.low + 1 - self.numbers


def with_faults(turns: DataFrame) -> DataFrame:
    """Each different turn with its first fault and the number of its ``copies``."""
    blank = F.lit(" ")
    seen = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    bare = F.regexp_replace("text", r"[\x20\x09-\x0D]+$", "")
    # Equal rows are counted before anything is sorted, so that no turn is hot.
    return (turns.groupBy("conv_id", "turn", F.coalesce("role", blank).alias("role"),
                          F.coalesce("text", blank).alias("text"))
            .agg(F.count("*").alias("copies"))
            .withColumn("again", F.row_number().over(seen) > 1)
            .withColumn("fault", F.when(F.length(bare) == 0, "blank").when(F.col("again"), "duplicate")
                        .when(~F.substring(bare, -1, 1).isin(".", "!", "?"), "truncated").otherwise("")))


TURNS = "conv_id string, part int, at long, role string, text string, summary string, moves string"


def _parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The turns of sorted conversations, numbered, and a row for each stretch: its
    summary and what it can do to every stack."""
    part = TaskContext.get().partitionId()
    conv_id, summary, parses, at = None, None, {}, 0

    def stretch() -> tuple:
        moves = {start: {state: (cost, "".join(edits for _, edits in parse.path(state)))
                         for state, (cost, _) in parse.tops.items()} for start, parse in parses.items()}
        return conv_id, part, None, None, None, json.dumps(asdict(summary)), json.dumps(moves)

    for batch in batches:
        rows = []
        for own_id, turn, role, text, copies, fault in batch.itertuples(index=False):
            if summary is None or own_id != conv_id:
                # The task's first conversation may have begun in another task.
                starts = STACKS if summary is None else [START]
                if summary is not None:
                    rows.append(stretch())
                conv_id, summary, at = own_id, Summary(), 0
                parses = {start: Parse({start: (0, 0)}) for start in starts}
            initial, number = role[:1], None if turn is None else int(turn)
            for copy in range(copies):
                own = "duplicate" if copy and fault != "blank" else fault
                summary.join(Summary(**({own: 1} if own else {}), first=initial, last=initial,
                                     low=number, high=number, numbers=number is not None))
                for parse in parses.values():
                    parse.step(MOVES[initial if initial in ("s", "u", "a") else "", own])
                rows.append((conv_id, part, at, role, None if copy else text, None, None))
                at += 1
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in TURNS.split(", ")], dtype=object)
    if summary is not None:
        yield pd.DataFrame([stretch()], columns=[c.split()[0] for c in TURNS.split(", ")], dtype=object)


REPORT = ("conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, ways array<struct<part:int,top:int,edits:string>>")


def _joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The cheapest repair of each conversation, from its stretches."""
    for batch in batches:
        rows = []
        for conv_id, stretches in zip(batch["conv_id"], batch["stretches"]):
            parse, summary = Parse({START: (0, 0)}), Summary()
            for stretch in stretches:
                summary.join(Summary(**json.loads(stretch["summary"])))
                parse.step({int(top): {int(state): tuple(way) for state, way in ways.items()}
                            for top, ways in json.loads(stretch["moves"]).items()})
            parse.step(END)
            path = parse.path(DONE)
            parts = [int(stretch["part"]) for stretch in stretches]
            rows.append((conv_id, summary.gaps(), summary.blank, summary.duplicate, summary.truncated,
                         summary.illegal, parse.tops[DONE][0], "".join(edits for _, edits in path).replace(KEEP_SYSTEM, "K"),
                         [{"part": part, "top": top, "edits": edits}
                          for part, (top, edits) in zip([*parts, parts[-1] + 1], path)]))
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in REPORT.split(", ")])


EDITS = ("_of_conv_id string, _of_part int, _of_at long, added array<string>, edit string, new_role string")


def _edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For every turn that stays: roles of turns put before it, and its new role."""
    for batch in batches:
        rows = []
        for conv_id, part, top, edits in zip(*[batch[c] for c in ("conv_id", "part", "top", "edits")]):
            at, added = 0, []
            for edit in edits.replace(KEEP_SYSTEM, "S"):
                if edit == "D":
                    at += 1
                    continue
                role = "s" if edit == "S" else next_role(top)
                top = after(top, role)
                if edit == "I":
                    added.append(NAMES[role])
                    continue
                rows.append((conv_id, part, at, added, "K" if edit == "S" else edit,
                             NAMES[role] if edit == "R" else None))
                at, added = at + 1, []
            if added:
                rows.append((conv_id, part, at, added, None, None))
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in EDITS.split(", ")])


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns one row per conversation with its faults, the cost and the list of edits; and
    the repaired turns with the edit that each went through, ordered by ``place`` within a
    conversation.
    """
    kind = turns.schema["conv_id"].dataType
    order = [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), "role", "text"]
    in_order = (with_faults(turns).repartitionByRange(*order).sortWithinPartitions(*order)
                .select(F.col("conv_id").cast("string"), F.col("turn").cast("string"), "role", "text",
                        "copies", "fault"))
    parsed = stored(in_order.mapInPandas(_parsed, TURNS), "parsed-turns")
    stretches = F.sort_array(F.collect_list(F.struct("part", "summary", "moves")))
    joined = stored(parsed.where("summary IS NOT NULL").groupBy("conv_id").agg(stretches.alias("stretches"))
                    .mapInPandas(_joined, REPORT), "repairs")
    edits = joined.select("conv_id", F.inline("ways")).mapInPandas(_edits, EDITS)
    read = parsed.where("at IS NOT NULL").select("conv_id", "part", "at", "role", "text")
    own = F.struct(F.coalesce("new_role", "role").alias("role"), "text", "edit")
    new = F.transform("added", lambda role: F.struct(role.alias("role"), F.lit("").alias("text"),
                                                     F.lit("I").alias("edit")))
    repaired = (edits.join(read, same_values(["conv_id", "part", "at"]), "left")
                .select("_of_conv_id", "_of_part", "_of_at", F.posexplode(
                    F.when(F.col("edit").isNull(), new).otherwise(F.concat(new, F.array(own)))).alias("nth", "turn"))
                .select(F.col("_of_conv_id").cast(kind).alias("conv_id"),
                        F.struct(F.col("_of_part").alias("part"), F.col("_of_at").alias("at"), "nth").alias("place"),
                        "turn.role", "turn.text", "turn.edit"))
    return joined.drop("ways").withColumn("conv_id", F.col("conv_id").cast(kind)), repaired


def text_hashes(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's turns, ``role:text`` line by line.  The hash of a text
    is a chain, so one task reads a conversation; it never holds more than a block of it."""
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv_id, found = None, None
        for batch in batches:
            rows = []
            for own_id, line in zip(batch["conv_id"], batch["line"]):
                if found is None or own_id != conv_id:
                    if found is not None:
                        rows.append((conv_id, found.hexdigest()))
                    conv_id, found = own_id, hashlib.sha256(line.encode())
                else:
                    found.update(b"\n" + line.encode())
            yield pd.DataFrame(rows, columns=["conv_id", "sha256"])
        if found is not None:
            yield pd.DataFrame([(conv_id, found.hexdigest())], columns=["conv_id", "sha256"])

    kind = repaired.schema["conv_id"].dataType
    lines = repaired.select(F.col("conv_id").cast("string"), "place", F.concat_ws(":", "role", "text").alias("line"))
    return (lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "line")
            .mapInPandas(hashed, "conv_id string, sha256 string").withColumn("conv_id", F.col("conv_id").cast(kind)))
