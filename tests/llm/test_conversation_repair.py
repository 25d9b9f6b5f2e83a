"""Conversation repair against a search through all edits. All turns are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest

from faregate.llm.conversations import repair_conversations, repair_report

WHITE = " \t\n\x0b\x0c\r"
SCHEMA = "conv_id long, turn long, role string, text string, edits string, copy int"


def expected(turns):
    """The report of one conversation's (turn, role, text) by trying edits in order of their cost."""
    turns = sorted(turns, key=lambda t: tuple((x is not None, x or 0) if i == 0 else (x is not None, x or "") for i, x in enumerate(t)))
    seen, faults = set(), []
    for _, role, text in turns:
        kept = (text or "").strip(WHITE)
        fault = "blank" if not kept else "duplicate" if (role, text) in seen else None if kept[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faults.append(fault)
    waiting, best = [(0, "", 0, "", ())], None
    while waiting:
        cost, audit, at, roles, out = heapq.heappop(waiting)
        if best and cost > best[0]:
            break
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = best or (cost, audit, out)
            continue
        for name in ("user", "assistant"):
            heapq.heappush(waiting, (cost + 2, audit + "I", at, roles + name[0], (*out, f"{name}:")))
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(waiting, (cost + 3, audit + "D", at + 1, roles, out))
            if faults[at] not in ("blank", "duplicate"):
                more = cost + (faults[at] == "truncated")
                heapq.heappush(waiting, (more, audit + "K", at + 1, roles + ((role or "")[:1] or "?"), (*out, f"{role}:{text}")))
                for name in ("user", "assistant"):
                    heapq.heappush(waiting, (more + 2, audit + "R", at + 1, roles + name[0], (*out, f"{name}:{text}")))
    numbers = {t for t, _, _ in turns if t is not None}
    pairs = [(a[1] or "")[:1] + (b[1] or "")[:1] for a, b in zip(turns, turns[1:])]
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(p not in ("su", "ua", "au") for p in pairs),
        *best[:2],
        hashlib.sha256("\n".join(best[2]).encode()).hexdigest(),
    )


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(3)
    texts = ["Yes.", "No", "Why?", "", " \n", None, "So it is.", "é　"]
    found = {}
    for conv in [None, *range(120)]:
        roles = ["system", "user", "assistant", "user", "assistant", "tool", None, ""]
        found[conv] = [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 5))]
    found[0] = found[0][:1] * 3
    return found


def frame(spark, conversations):
    rows = [(conv, *turn, "x", 1) for conv, turns in conversations.items() for turn in turns]
    random.Random(5).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_report_equals_a_search_through_all_edits(spark, conversations):
    found = {r[0]: tuple(r)[1:] for r in repair_report(frame(spark, conversations)).collect()}
    assert found == {conv: expected(turns) for conv, turns in conversations.items()}


def test_a_conversation_over_many_batches_equals_its_parts(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        turns = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}." + "x" * (i == 500) * 200_000 + "!") for i in range(1001)]
        report = repair_report(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")).first()
        # The last turn has no answer: an empty one costs less than deleting it.
        assert (report.cost, report.audit) == (2, "K" * 1001 + "I")
        whole = "\n".join([f"{role}:{text}" for _, _, role, text in turns] + ["assistant:"])
        assert report.repaired_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_edited_turns(spark):
    turns = [("a", 1, "user", "Hi."), ("a", 2, "user", "Hi."), ("a", 3, "bot", "Oh"), ("b", 1, "assistant", "Go.")]
    rows = repair_conversations(spark.createDataFrame(turns, "conv_id string, turn int, role string, text string")).collect()
    assert [tuple(r) for r in sorted(rows, key=lambda r: (r.conv_id, r.position))] == [
        ("a", 0, 1, None, "K", "user", "user", "Hi."),
        ("a", 1, 2, "duplicate", "D", "user", None, "Hi."),
        ("a", 2, 3, "truncated", "R", "bot", "assistant", "Oh"),
        ("b", 0, None, None, "I", None, "user", ""),
        ("b", 1, 1, None, "K", "assistant", "assistant", "Go."),
    ]


def test_no_turns(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert repair_report(nothing).count() == repair_conversations(nothing).count() == 0
