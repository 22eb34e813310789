"""Conversation repair against a search of all edits. The chat turns are made up for the test."""

import random
from functools import lru_cache

from demlake.llm.conversation_repair import cheapest_audit, repair_conversations


def all_edits(initials, faults):
    """Least cost and audit over every edit, by recursion."""
    n = len(initials)

    @lru_cache(None)
    def rest(i, last, inserts):
        found = [(0, "")] if i == n and last in ("", "a") else []
        after = "a" if last == "u" else "u"
        steps = [(2, "I", i, after, inserts - 1)] if inserts else []
        if i < n:
            steps.append((3, "D", i + 1, last, inserts))
            if faults[i] not in "bd":
                extra = faults[i] == "t"
                steps.append((2 + extra, "R", i + 1, after, inserts))
                if initials[i] == after or (initials[i], last) == ("s", ""):
                    steps.append((0 + extra, "K", i + 1, initials[i], inserts))
        found += [(cost + r[0], letter + r[1]) for cost, letter, *to in steps if (r := rest(*to))]
        return min(found, default=None)

    return rest(0, "", n + 2)


def test_audits_are_the_cheapest():
    rng = random.Random(1)
    for _ in range(3000):
        n = rng.randint(0, 8)
        turns = "".join(rng.choices("sua-", [1, 4, 4, 1], k=n)), "".join(rng.choices("-btd", [6, 1, 2, 1], k=n))
        assert cheapest_audit(*turns) == all_edits(*turns), turns


def summary(repaired, conv):
    return [tuple(r)[1:] for r in repaired.summary.collect() if r.conv == conv]


def turns_of(repaired, conv):
    return [(r.role, r.text) for r in sorted(repaired.turns.collect(), key=lambda r: r.place) if r.conv == conv]


def test_faults_and_results(spark):
    rows = [
        ("sound", 0, "system", "Be brief."), ("sound", 1, "user", "Hi?"), ("sound", 2, "assistant", "Hello!\n"),
        ("gap", 0, "user", "One."), ("gap", 5, "user", "Two."), ("gap", 9, "assistant", "no stop"),
        ("odd", None, None, "Who?"), ("odd", 1, "assistant", None), ("odd", 1, "assistant", " \t"), ("odd", 2, "assistant", "Me."),
        ("again", 3, "user", "Same."), ("again", 3, "user", "Same."), ("again", 7, "assistant", "Fine."), ("again", 9, "assistant", "Fine."),
        ("lost", 4, "user", ""), (None, 1, "user", "A."), (None, 2, "assistant", "B."),
    ]
    rows = [(*r, "x", 1) for r in rows]
    random.Random(2).shuffle(rows)
    found = repair_conversations(spark.createDataFrame(
        rows, "conv string, turn int, role string, text string, part string, audit int").repartition(3), "conv")
    assert summary(found, "sound") == [(0, 0, 0, 0, 0, 0, "KKK")]
    assert turns_of(found, "sound") == [("system", "Be brief."), ("user", "Hi?"), ("assistant", "Hello!\n")]
    assert summary(found, "gap") == [(7, 0, 0, 1, 1, 3, "KIKK")]
    assert turns_of(found, "gap") == [("user", "One."), ("assistant", ""), ("user", "Two."), ("assistant", "no stop")]
    assert summary(found, "odd") == [(0, 2, 0, 0, 3, 8, "RDDK")]
    assert turns_of(found, "odd") == [("user", "Who?"), ("assistant", "Me.")]
    assert summary(found, "again") == [(4, 0, 2, 0, 2, 6, "KDKD")]
    assert summary(found, "lost") == [(0, 1, 0, 0, 0, 3, "D")] and turns_of(found, "lost") == []
    assert turns_of(found, None) == [("user", "A."), ("assistant", "B.")]


def test_a_long_conversation_keeps_its_order_over_all_parts(spark):
    turns = [(7, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(5000) if i not in (0, 1023, 1024, 3000)]
    found = repair_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    (row,) = found.summary.collect()
    initials = "".join(t[2][0] for t in turns)
    assert (row.gaps, row.cost, row.audit) == (3, *cheapest_audit(initials, "-" * len(turns)))
    result = found.turns.orderBy("place").collect()
    assert [r.place for r in result] == list(range(len(result)))
    assert [r.role for r in result] == ["user", "assistant"] * (len(result) // 2)
    numbers = [int(r.text[5:-1]) for r in result if r.text]
    assert numbers == sorted(numbers) and len(numbers) == len(turns) - row.audit.count("D")


def test_no_conversations(spark):
    found = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert found.summary.count() == found.turns.count() == 0
