import hashlib
import itertools
import random

import numpy as np
import pytest

from tendero.llm.conversation_repair import WHITE_SPACE, cheapest_edits, compressed, repair_plans, repair_report, repaired


def sound(initials):
    rest = initials[1:] if initials.startswith("s") else initials
    return initials == "" or (rest != "" and rest == "ua" * (len(rest) // 2))


def by_trial(symbols):
    """Cost and edits of the best of all repairs, up to two insertions at each place."""
    best = None
    choices = [[("D", "", 2)] for _ in symbols]
    for symbol, choice in zip(symbols, choices):
        if symbol != "x":
            extra = 5 * symbol.isupper()
            choice += [("K", symbol.lower(), extra), ("R", "u", 1 + extra), ("R", "a", 1 + extra)]
    gaps = [("", "", 0), ("I", "u", 5), ("I", "a", 5), ("II", "ua", 10), ("II", "au", 10)]
    for kept in itertools.product(*choices):
        for added in itertools.product(gaps, repeat=len(symbols) + 1):
            cost = sum(c for *_, c in (*kept, *added))
            if best is None or cost <= best[0]:
                steps = [s for pair in itertools.zip_longest(added, kept, fillvalue=("", "", 0)) for s in pair]
                if sound("".join(role for _, role, _ in steps)):
                    found = (cost, "".join(edit for edit, *_ in steps))
                    best = min(best or found, found)
    return best


def test_cheapest_edits_equal_trying_everything():
    sequences = ["".join(s) for n in range(1, 4) for s in itertools.product("suaoSUAx", repeat=n)]
    rng = random.Random(3)
    sample = [s for s in sequences if len(s) < 3] + rng.sample(sequences, 60)
    assert cheapest_edits(sample) == [by_trial(s) for s in sample]


def test_long_and_repetitive_sequences():
    # The grammar may group symbols in any way, so a text solved among others equals the text solved alone.
    rng = random.Random(5)
    sequences = ["ua" * 20_000, "u" * 999, *("".join(rng.choices("suaoUAx", [1, 9, 9, 1, 2, 2, 2], k=rng.randrange(1, 200))) for _ in range(200))]
    together = cheapest_edits(sequences)
    assert together == [cheapest_edits([s])[0] for s in sequences]
    assert together[0] == (0, "K" * 40_000)


@pytest.mark.parametrize("text", [[1, 1, 1, 1, 1], [0, 1, 0, 1, 0, 1, 1, 1], [2]])
def test_rules_spell_the_text(text):
    rules, (short, same) = compressed([np.array(text), np.array(text)], 3)
    spelled = lambda s: [s] if s < 3 else spelled(rules[s - 3][0]) + spelled(rules[s - 3][1])
    assert [x for s in short for x in spelled(s)] == text and list(short) == list(same)


def reference(rows):
    """The report of one conversation, written plainly."""
    rows = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in rows))
    turns = [t for known, t, _, _ in rows if known]
    found = {"gaps": max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, "blank": 0, "duplicate": 0, "truncated": 0}
    seen, symbols = set(), ""
    for _, _, role, text in rows:
        said = text.strip(WHITE_SPACE)
        initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            found[fault] += 1
        symbols += initial if fault is None else initial.upper() if fault == "truncated" else "x"
    initials = [role[:1] for _, _, role, _ in rows]
    found["illegal"] = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit = cheapest_edits([symbols])[0] if rows else (0, "")
    lines, left = [], iter(rows)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(left)[2:]
        if edit in "IR":
            role = "assistant" if lines and lines[-1][0] == "u" else "user"
        if edit != "D":
            lines.append(f"{role}:{text}")
    return (*found.values(), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()), lines


def test_report_and_repaired_messages(spark):
    # Chat turns made up for this test, with nulls, repeats, ties and one long conversation.
    rng = random.Random(8)
    texts = ["Hello.", "Hello.", "Yes!", "and then", " \t", "", None, "Why?\n", "ok…", "No."]
    rows = [(rng.choice([0, 1, 2, 3, 4, None]), rng.choice([None, *range(6)]), rng.choice(["user", "assistant", "system", "tool", None]), rng.choice(texts)) for _ in range(60)]
    rows += [(9, i, ("user", "assistant")[i % 2], f"Message {i}.") for i in range(5000)]
    rows += [(7, 3, "assistant", "long text " * 50_000), (7, 3, "assistant", "long text " * 50_000)]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "conv_id long, turn long, role string, text string, cost int, audit string")
    listed = spark.createDataFrame([(i,) for i in (None, *range(12), 9)], "conv_id long")
    got = {r[0]: tuple(r[1:]) for r in repair_report(df, listed).collect()}
    want = {i: reference([r[1:] for r in rows if r[0] == i]) for i in (None, *range(12))}
    assert got == {i: report for i, (report, _) in want.items()}
    messages = repaired(df, repair_plans(df)).orderBy("place").collect()
    assert {i: [f"{m.role}:{m.text}" for m in messages if m.conv_id == i] for i in want} == {i: lines for i, (_, lines) in want.items()}


def test_empty_table(spark):
    assert repair_report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
