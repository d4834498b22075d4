"""Conversation repair against a search by rising cost, and on odd conversations."""

from __future__ import annotations

import hashlib
import heapq
import random

from roadrisk.llm.turns import apply_edits, cheapest_edits, repair_conversations, repair_digests


def cheapest_by_cost(initials, marks):
    """Least (cost, edits) by always extending the cheapest sequence of edits."""
    after = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, edits, i, state = heapq.heappop(queue)
        if i == len(initials) and state in ("", "a"):
            return cost, edits
        if (i, state) in done:
            continue
        done.add((i, state))
        wanted = "a" if state == "u" else "u"
        heapq.heappush(queue, (cost + 5, edits + "I", i, wanted))
        if i < len(initials):
            heapq.heappush(queue, (cost + 2, edits + "D", i + 1, state))
            if marks[i] in "t.":
                extra = 5 * (marks[i] == "t")
                heapq.heappush(queue, (cost + 1 + extra, edits + "R", i + 1, wanted))
                if (state, initials[i]) in after:
                    heapq.heappush(queue, (cost + extra, edits + "K", i + 1, initials[i]))


def test_edits_are_the_cheapest_and_first_in_order():
    rng = random.Random(5)
    for _ in range(3000):
        n = rng.randrange(12)
        initials = tuple(rng.choice(["u", "a", "u", "a", "s", "t", ""]) for _ in range(n))
        marks = "".join(rng.choice("....tbd") for _ in range(n))
        assert cheapest_edits(initials, marks) == cheapest_by_cost(initials, marks), (initials, marks)


def test_long_conversations_end():
    initials, marks = tuple("uau" * 100), "." * 300
    cost, edits = cheapest_edits(initials, marks)
    assert (cost, edits) == cheapest_by_cost(initials, marks)
    turns = apply_edits([(i, "x.") for i in initials], edits)
    assert "".join(r[0] for r, _ in turns) == "ua" * (len(turns) // 2)


def test_repair_of_odd_conversations(spark):
    # Made-up conversations: missing numbers, repeats, blanks, nulls and roles that do not exist.
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi there!"),
        (2, 0, "system", "Be kind."), (2, 3, "user", "cut off he"), (2, 4, "assistant", "Yes."), (2, 4, "assistant", "Yes."),
        (3, None, "user", None), (3, None, None, None),
        (4, 5, "tool", "Result."), (4, 9, "assistant", "Done. \n"),
    ]
    df = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    got = {r["conv_id"]: r for r in repair_digests(repair_conversations(df)).collect()}

    def row(i):
        return tuple(got[i][c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"))

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert row(1) == (0, 0, 0, 0, 0, 0, "KK", digest("user:Hello.\nassistant:Hi there!"))
    assert row(2) == (2, 0, 1, 1, 1, 5, "RDKD", digest("user:Be kind.\nassistant:Yes."))
    assert row(3) == (0, 2, 0, 0, 1, 4, "DD", digest(""))
    assert row(4) == (3, 0, 0, 0, 1, 1, "RK", digest("user:Result.\nassistant:Done. \n"))
    assert repair_conversations(df.limit(0)).count() == 0
