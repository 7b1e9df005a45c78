"""Dialogue repair against a search of all edits. The dialogues are made up for the test, faults included."""

import hashlib
import random
import re

from fleetbook.llm.repair import DialogueRepair, repair_dialogues, summarise_repairs

MESSAGES = "conv_id long, turn long, role string, text string, position string"
SOUND = re.compile(r"(s?(ua)+)?\Z")


def faults_of(rows):
    found, seen = [], set()
    for role, text in rows:
        end = text.rstrip(" \t\n\x0b\x0c\r")
        found.append("blank" if not end else "duplicate" if (role, text) in seen else
                     None if end[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(rows):
    """(cost, audit, repaired) by trying every edit, with up to two inserts in every place."""
    faults, best = faults_of(rows), None

    def go(at, cost, audit, out, inserts):
        nonlocal best
        if best and cost > best[0] or not re.match(r"s?(ua)*u?\Z", "".join(r[:1] or "-" for r, _ in out)):
            return
        if at == len(rows) and SOUND.match("".join(r[:1] or "-" for r, _ in out)):
            best = min(best or (cost, audit, out), (cost, audit, out))
        if inserts < 2:
            for role in ("user", "assistant"):
                go(at, cost + 3, audit + "I", [*out, (role, "")], inserts + 1)
        if at == len(rows):
            return
        role, text = rows[at]
        go(at + 1, cost + 4, audit + "D", out, 0)
        if faults[at] not in ("blank", "duplicate"):
            extra = 3 if faults[at] else 0
            go(at + 1, cost + extra, audit + "K", [*out, rows[at]], 0)
            for new in ("user", "assistant"):
                go(at + 1, cost + 3 + extra, audit + "R", [*out, (new, text)], 0)

    go(0, 0, "", [], 0)
    return best


def test_equals_a_search_of_all_edits(spark):
    rnd = random.Random(6)
    dialogues = {k: [(rnd.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]),
                      rnd.choice(["Hi.", "Ho!", "cut", " \n", "Why? ", "So.\n"])) for _ in range(rnd.randint(1, 5))]
                 for k in range(250)}
    rows = [(k, 2 * n, role, text, "other") for k, d in dialogues.items() for n, (role, text) in enumerate(d)]
    rnd.shuffle(rows)
    got = {r.conv_id: r for r in summarise_repairs(repair_dialogues(spark.createDataFrame(rows, MESSAGES))).collect()}
    assert set(got) == set(dialogues)
    for k, d in dialogues.items():
        cost, audit, out = cheapest(d)
        faults, r = faults_of(d), got[k]
        assert (r.cost, r.audit) == (cost, audit), d
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in out).encode()).hexdigest()
        assert (r.blank, r.duplicate, r.truncated) == tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))
        assert r.gaps == len(d) - 1
        assert r.illegal == sum((a[:1], b[:1]) not in {("s", "u"), ("u", "a"), ("a", "u")}
                                for (a, _), (b, _) in zip(d, d[1:]))


def test_odd_rows(spark):
    rows = [(None, None, None, None, None), (None, None, "user", "Hi.", None), (None, 4, "assistant", "Ho.", None),
            (1, 0, "user", "Hi.", None), (1, 0, "user", "Hi.", None), (1, 0, "assistant", "Ho.", None)]
    edits = repair_dialogues(spark.createDataFrame(rows, MESSAGES)).collect()
    told = {k: [(r.edit, r.role, r.text) for r in sorted(edits, key=lambda r: r.position) if r.conv_id == k]
            for k in (None, 1)}
    assert told[None] == [("delete", None, None), ("keep", "user", "Hi."), ("keep", "assistant", "Ho.")]
    # Equal turns go by role, so the answer comes first; the repeated question has to go.
    assert told[1] == [("insert", "user", ""), ("keep", "assistant", "Ho."), ("keep", "user", "Hi."),
                       ("delete", None, None), ("insert", "assistant", "")]
    empty = spark.createDataFrame([], MESSAGES)
    assert summarise_repairs(repair_dialogues(empty)).collect() == []


def test_settled_edits_are_handed_on():
    repair, left = DialogueRepair(), 0
    for n in range(20_000):
        role = "user" if n % 2 == 0 else "assistant"
        fault = "blank" if n % 100 > 90 else None
        left += 1 - sum(e[0] != "insert" for e in repair.add(n, role, "text", fault))
        assert left < 30
    assert left - sum(e[0] != "insert" for e in repair.finish()) == 0
