"""Conversation repair against a search over all edits, on chat turns made up for the tests."""

import hashlib
import random
import re
from heapq import heappop, heappush

from pyspark.sql import functions as F

from playtrail.llm import conversation_repair as repair

TURNS = "conv_id long, turn long, role string, text string, cost string, back string"


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        body = text.strip("\t\n\x0b\x0c\r ")
        out.append("blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def plain(rows):
    """Cost, audit and lines of the cheapest repair: a search by cost, then by audit."""
    found, heap, done = faults(rows), [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, lines = heappop(heap)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, "\n".join(lines)
        state = (at, roles[-1:])
        if state in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add(state)
        for new in ("user", "assistant"):
            heappush(heap, (cost + 3, audit + "I", at, roles + new[0], (*lines, new + ":")))
        if at < len(rows):
            role, text = rows[at]
            heappush(heap, (cost + 4, audit + "D", at + 1, roles, lines))
            if found[at] not in ("blank", "duplicate"):
                left = 3 * (found[at] == "truncated")
                heappush(heap, (cost + left, audit + "K", at + 1, roles + (role[:1] or "?"), (*lines, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    heappush(heap, (cost + left + 3, audit + "R", at + 1, roles + new[0], (*lines, f"{new}:{text}")))


def test_equal_to_a_search_over_all_edits(spark):
    rng = random.Random(1)
    chats = {}
    for k in range(600):
        n = rng.randrange(0, 9)
        roles = [rng.choice(["user", "assistant", "system", "tool", "", "User"]) if rng.random() < 0.4 else ("user", "assistant")[t % 2] for t in range(n)]
        chats[k] = [(t * rng.choice([1, 1, 2]), r, rng.choice(["Yes.", "No!", "cut off", "", " \n", f"Text {t}?", "Why? "])) for t, r in enumerate(roles)]
    chats[1000] = [(t, "user", f"number {t}.") for t in range(1500)]
    rows = [(k, *turn, "x", "y") for k, chat in chats.items() for turn in chat]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, TURNS)
    got = {r.conv_id: r for r in repair.repair_report(frame).collect()}
    assert set(got) == {k for k, chat in chats.items() if chat}
    for k, r in got.items():
        chat = sorted(chats[k], key=lambda x: x[0])
        if k < 1000 and len({t for t, _, _ in chat}) == len(chat):
            cost, audit, text = plain([x[1:] for x in chat])
            found = faults([x[1:] for x in chat])
            initials = [x[1][:1] for x in chat]
            assert (r.cost, r.audit, r.repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest()), chat
            assert [r.blank, r.duplicate, r.truncated] == [found.count(x) for x in ("blank", "duplicate", "truncated")]
            assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
            turns = [t for t, _, _ in chat]
            assert r.gaps == max(turns) - min(turns) + 1 - len(turns)
    # Fifteen hundred user turns: every second becomes the assistant's.
    assert (got[1000].cost, got[1000].audit) == (750 * 3, "KR" * 750)


def test_nulls_and_repeated_turns(spark):
    rows = [(1, None, "user", "Hi."), (1, None, "user", "Hi."), (1, 3, "assistant", "Hello."), (1, 5, None, "What."), (1, 5, "user", None), (None, 1, "user", "Lost.")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("extra", F.lit(1))
    (r,) = repair.repair_report(frame).collect()
    assert (r.conv_id, r.gaps, r.blank, r.duplicate, r.truncated, r.illegal) == (1, 1, 1, 1, 0, 3)
    assert (r.cost, r.audit) == (12, "KDKDD")
    repairs = repair.find_repairs(frame)
    assert [tuple(x) for x in repair.repaired_turns(frame, repairs).collect()] == [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello.")]
    assert repair.repair_report(frame.limit(0)).count() == 0
