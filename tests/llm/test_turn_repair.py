import random
import re

from souk.llm.turn_repair import cheapest_edits, repair_report, repair_turns

SCHEMA = "conv_id long, turn long, role string, text string, position string"


def every_repair(roles, faults):
    """Least (cost, audit) among all lists of edits with up to three inserted turns."""
    best = (1 << 30, "")

    def extend(at, cost, audit, order):
        nonlocal best
        if cost > best[0]:
            return
        if at == len(roles) and re.fullmatch("(s?(ua)+)?", order):
            best = min(best, (cost, audit))
        if audit.count("I") < 3:
            for role in "ua":
                extend(at, cost + 5, audit + "I", order + role)
        if at < len(roles):
            extend(at + 1, cost + 2, audit + "D", order)
            if faults[at] in (0, 3):
                extra = 5 * (faults[at] == 3)
                extend(at + 1, cost + extra, audit + "K", order + "xsua"[roles[at]])
                for role in "ua":
                    extend(at + 1, cost + 1 + extra, audit + "R", order + role)

    extend(0, 0, "", "")
    return best


def test_search_equals_trying_every_repair():
    rng = random.Random(5)
    for _ in range(600):
        rows = rng.randint(0, 6)
        roles, faults = bytes(rng.choices([0, 1, 2, 2, 3, 3], k=rows)), bytes(rng.choices([0, 0, 0, 1, 2, 3], k=rows))
        assert cheapest_edits(roles, faults) == every_repair(roles, faults)


def test_long_conversations_take_linear_time():
    assert cheapest_edits(bytes([2]) * 100_000, bytes(100_000)) == (50_000, "KR" * 50_000)


def test_repaired_turns_and_report(spark):
    # Made-up turns with a fault each; conversation 3 has ties, NULLs and a role that can't be kept.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."), (1, 4, "user", "Hi!"),
        (1, 5, "user", "More?"), (1, 6, "assistant", " \n"), (2, 0, "user", "Well."), (2, 1, "user", "Yes."),
        (3, None, None, None), (3, None, "tool", "Done."), (3, 7, "assistant", "Fine."), (None, 0, "user", None),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    repaired = {}
    for r in sorted(repair_turns(turns).collect(), key=lambda r: (r.conv_id, r.position)):
        repaired.setdefault(r.conv_id, []).append((r.edit, r.role, r.text))
    assert repaired == {
        1: [("K", "system", "Be brief."), ("K", "user", "Hi!"), ("K", "assistant", "Hello.")],
        2: [("K", "user", "Well."), ("R", "assistant", "Yes.")],
        3: [("R", "user", "Done."), ("K", "assistant", "Fine.")],
    }
    report = {r.conv_id: tuple(r)[1:-1] for r in repair_report(turns).collect()}
    assert report == {
        1: (1, 1, 1, 0, 1, 6, "KKKDDD"), 2: (0, 0, 0, 0, 1, 1, "KR"), 3: (0, 1, 0, 0, 2, 3, "DRK"),
        None: (0, 1, 0, 0, 0, 2, "D"),
    }
    assert repair_report(turns.limit(0)).count() == 0


def test_a_truncated_turn_stays_only_where_that_is_cheapest(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Why?", ""), (1, 1, "assistant", "Because of the", "")], SCHEMA)
    assert [(r.truncated, r.cost, r.audit) for r in repair_report(turns).collect()] == [(1, 4, "DD")]
