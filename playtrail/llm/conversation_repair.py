"""Repairing the structure of conversations by the cheapest edits.

A conversation is one letter a turn: who speaks, and what is wrong with it.
All such signatures form one automaton that shares equal endings, with a node
for each distinct ending.  A node knows, for each state of the grammar, what
the ending costs to repair and how the best repair begins, so every ending is
worked out once however many conversations end in it.  Signatures come sorted
from their last letter backwards; then the nodes of one path are all that has
to be held.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtrail.llm.words import small_batches
from playtrail.llm.workspace import Workspace

REROLE, DELETE, INSERT, LEFT_TRUNCATED = 3, 4, 3, 3
WHITE = " \t\n\x0b\x0c\r"
LEGAL_PAIRS = ("su", "ua", "au")
NAMES = {"u": "user", "a": "assistant"}
BEGUN, SYSTEM, USER, ASSISTANT = range(4)
SPEAKS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
MUST_GO = "x"
FAULTS = ("blank", "duplicate", "truncated")

# For each grammar state: the cost from here on, the letter of the first edit, and the state after it.
Node = list[tuple[int, str, int]]
END: Node = [(0, "", BEGUN), (2 * INSERT, "I", USER), (INSERT, "I", ASSISTANT), (0, "", ASSISTANT)]


def next_speaker(state: int) -> str:
    return "a" if state == USER else "u"


def node(letter: str, rest: Node) -> Node:
    """The node for a turn followed by ``rest``; equal costs go to the first letter of the alphabet."""
    who, truncated = letter.lower(), LEFT_TRUNCATED * letter.isupper()
    best = []
    for state in range(4):
        options = [(DELETE + rest[state][0], "D", state)]
        if who != MUST_GO:
            wanted = next_speaker(state)
            if who == wanted or (who == "s" and state == BEGUN):
                options.append((truncated + rest[SPEAKS[who]][0], "K", SPEAKS[who]))
            if who != wanted:
                options.append((truncated + REROLE + rest[SPEAKS[wanted]][0], "R", SPEAKS[wanted]))
        best.append(min(options))
    user, assistant = best[USER], best[ASSISTANT]
    best[USER] = min(user, (INSERT + assistant[0], "I", ASSISTANT))
    best[ASSISTANT] = min(assistant, (INSERT + user[0], "I", USER))
    for state in (BEGUN, SYSTEM):
        best[state] = min(best[state], (INSERT + best[USER][0], "I", USER))
    return best


def audit(path: list[Node]) -> str:
    """The letters of the cheapest edits for the longest ending of a path of nodes."""
    at, state, letters = len(path) - 1, BEGUN, []
    while path[at][state][1]:
        _, edit, state = path[at][state]
        letters.append(edit)
        at -= edit != "I"
    return "".join(letters)


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost and audit of signatures that come sorted from their last letter backwards."""
    before, path, edits = "", [END], ""
    for batch in batches:
        costs, audits = [], []
        for back in batch.column(1).to_pylist():
            if back != before:
                shared = next((k for k, (x, y) in enumerate(zip(before, back)) if x != y), min(len(before), len(back)))
                del path[shared + 1 :]
                for letter in back[shared:]:
                    path.append(node(letter, path[-1]))
                before, edits = back, audit(path)
            costs.append(path[-1][BEGUN][0])
            audits.append(edits)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(costs, pa.int64()), pa.array(audits, pa.string())], names=["conv_id", "cost", "audit"])


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Signature, from the last turn backwards, and fault counts of conversations whose turns come in order."""
    names = ["conv_id", "back", "gaps", *FAULTS, "illegal"]
    held, letters, turns, counts, speaker, last = None, [], [None, None, 0], dict.fromkeys((*FAULTS, "illegal"), 0), None, None

    def row() -> tuple:
        low, high, distinct = turns
        return (held, "".join(reversed(letters)), high - low + 1 - distinct if distinct else 0, *counts.values())

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, pa.string() if k == 1 else pa.int64()) for k, x in enumerate(zip(*rows))], names=names)

    for batch in batches:
        out = []
        for conv, turn, who, fault in zip(*(c.to_pylist() for c in batch.columns)):
            if conv != held:
                if held is not None:
                    out.append(row())
                held, letters, turns, counts, speaker, last = conv, [], [turn, turn, 0], dict.fromkeys(counts, 0), None, None
            if speaker is not None and speaker + who not in LEGAL_PAIRS:
                counts["illegal"] += 1
            if fault:
                counts[fault] += 1
            letter = MUST_GO if fault in ("blank", "duplicate") else who if who in SPEAKS else "o"
            letters.append(letter.upper() if fault == "truncated" else letter)
            if turn is not None and turn != last:
                turns = [turn if turns[0] is None else turns[0], turn, turns[2] + 1]
            speaker, last = who, turn
        if out:
            yield table(out)
    if held is not None:
        yield table([row()])


def _turns(turns: DataFrame) -> DataFrame:
    """Turns of known conversations, null roles and texts as one space, with a digest of both."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text)))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), digest.alias("digest"), text.alias("text"))
    return rows.where("conv_id is not null")


def find_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  A turn's first
    fault counts: ``blank`` (white space only), ``duplicate`` (same role and
    text as an earlier turn) or ``truncated`` (doesn't end in a full stop,
    exclamation or question mark).  ``gaps`` counts missing turn numbers and
    ``illegal`` the neighbours whose roles may not follow each other.

    Repaired roles read: perhaps system, then user and assistant in turn, or
    nothing at all.  Keeping a turn is free, a new role or an inserted empty
    turn costs 3, a deletion 4; blank and duplicate turns must go, and a
    truncated turn that stays costs 3.  ``audit`` spells the edits in order:
    Keep, Rerole, Delete, Insert; the alphabet breaks ties.

    Roles count by their first letter.  Turns are taken by number, nulls
    first, then by role and a digest of the text.  A null role or text counts
    as one space; rows without a conversation are left out.  What is gathered
    for one conversation is a letter a turn, as in its audit.
    """
    work = Workspace(turns.sparkSession)
    body = F.rtrim("text", F.lit(WHITE))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy(F.asc_nulls_first("turn"))) - 1
    facts = _turns(turns).select("conv_id", "turn", "role", "digest", (body == "").alias("blank"), F.substring(body, -1, 1).isin(".", "!", "?").alias("whole"))
    fault = F.when(F.col("blank"), "blank").when(F.col("earlier") > 0, "duplicate").when(~F.col("whole"), "truncated")
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "digest", "earlier"]
    ordered = facts.withColumn("earlier", earlier).withColumn("fault", fault).repartition("conv_id").sortWithinPartitions(*order)
    signed = work.keep(ordered.select("conv_id", "turn", F.substring("role", 1, 1).alias("who"), "fault").mapInArrow(
        _signatures, "conv_id long, back string, gaps long, blank long, duplicate long, truncated long, illegal long"
    ))
    paths = signed.select("conv_id", "back").repartitionByRange("back", "conv_id").sortWithinPartitions("back", "conv_id")
    return signed.drop("back").join(paths.mapInArrow(_repairs, "conv_id long, cost long, audit string"), "conv_id")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns; each conversation's audit comes before its turns."""
    conv, edits, state, place, out = None, iter(""), BEGUN, 0, []

    def speak(who: str, role: str, text: str) -> None:
        nonlocal state, place
        out.append((conv, place, role, text))
        state, place = SPEAKS[who], place + 1

    def next_edit() -> str:
        """Carry out the insertions that come next, and return the edit after them."""
        for edit in edits:
            if edit != "I":
                return edit
            speak(next_speaker(state), NAMES[next_speaker(state)], "")
        return ""

    for batch in small_batches(batches):
        for own, is_turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if not is_turn:
                next_edit()
                conv, edits, state, place = own, iter(text), BEGUN, 0
                continue
            edit = next_edit()
            if edit == "K":
                speak(role[0], role, text)
            elif edit == "R":
                speak(next_speaker(state), NAMES[next_speaker(state)], text)
        if out:
            yield _rows(out)
            out.clear()
    next_edit()
    if out:
        yield _rows(out)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), [pa.int64(), pa.int64(), pa.string(), pa.string()])], names=["conv_id", "place", "role", "text"])


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns that remain after the edits of ``find_repairs``: ``conv_id``, ``place`` from 0, ``role``, ``text``.

    The turns of a conversation come one after another in order, in one
    partition; they are streamed, never held together.
    """
    rows = _turns(turns).select("conv_id", F.lit(True).alias("is_turn"), "role", "text", "turn", "digest")
    audits = repairs.select("conv_id", F.lit(False).alias("is_turn"), F.lit(None).cast("string").alias("role"), F.col("audit").alias("text"), F.lit(None).cast("long").alias("turn"), F.lit(None).cast("binary").alias("digest"))
    ordered = rows.unionByName(audits).repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", F.asc_nulls_first("turn"), "role", "digest")
    return ordered.select("conv_id", "is_turn", "role", "text").mapInArrow(_edited, "conv_id long, place long, role string, text string")


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, digest = None, hashlib.sha256()
    for batch in small_batches(batches):
        out = []
        for own, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if place == 0:
                if conv is not None:
                    out.append((conv, digest.hexdigest()))
                conv, digest = own, hashlib.sha256()
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], names=["conv_id", "sha256"])
    if conv is not None:
        yield pa.RecordBatch.from_arrays([pa.array([conv]), pa.array([digest.hexdigest()])], names=["conv_id", "sha256"])


def digests(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's lines ``role:text``, for turns in the order of ``repaired_turns``."""
    return repaired.mapInArrow(_digested, "conv_id long, sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """``find_repairs`` with ``repaired_sha256``, a digest of the repaired conversation."""
    work = Workspace(turns.sparkSession)
    repairs = work.keep(find_repairs(turns))
    sums = digests(repaired_turns(turns, repairs))
    return repairs.join(sums, "conv_id", "left").select("*", F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")).drop("sha256")
