"""Mends the structure of chat conversations with as few changes as possible.

A sound conversation is empty, or an optional system message followed by pairs of a user and an
assistant message. A message may be kept, given another role (cost 1) or deleted (cost 2), and an
empty one may be inserted anywhere (cost 5). Blank messages and repeats of an earlier message must be
deleted; keeping one that breaks off costs 5 more.

What the repair depends on is only each message's role and fault, so a conversation becomes a short
string of symbols and equal strings are solved once, however many conversations share them. The
distinct strings are compressed by a grammar: the commonest pair of neighbours becomes a rule, again
and again. Each rule has one table of the cheapest way from every state of the conversation to every
other, made from the tables of its two halves, with the edits as a rope of the halves' edits.

Texts stay out of all this. They are read once, in order, when the edits are applied, one message at a
time, so a very long conversation needs memory for one letter per message only.

Defined results for odd input: a null role or text counts as an empty one. Null turns come first,
and messages of the same turn are taken by role, then text. Conversations without an id are one
conversation. An empty table gives no rows. Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendero.llm.storage import stored

WHITE_SPACE = " \t\n\x0b\f\r"
REROLE_COST, DELETE_COST, INSERT_COST, BROKEN_OFF_COST = 1, 2, 5, 5
# Neighbouring roles, by first letter, that a sound conversation can have.
SOUND_PAIRS = ("su", "ua", "au")

# States: nothing said yet, after the system, after the user, after the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
# Where a message of each role leads to, from the states that allow it.
STEPS = {"s": [(START, SYSTEM)], "u": [(START, USER), (SYSTEM, USER), (ASSISTANT, USER)], "a": [(USER, ASSISTANT)], "o": []}

# A rule is worth making while its pair makes up this share of the text.
_LEAST_SHARE = 1 / 1000
_ROWS = 1_000
# Strings that share one grammar.
_SOLVED_TOGETHER = 5_000

Rope = str | tuple
Table = list[list[tuple[int, Rope] | None]]


def letters(rope: Rope) -> str:
    """The edits of a rope, put together from its parts."""
    parts, left = [], [rope]
    while left:
        part = left.pop()
        if isinstance(part, str):
            parts.append(part)
        else:
            left += (part[1], part[0])
    return "".join(parts)


def cheaper(a: tuple[int, Rope] | None, b: tuple[int, Rope] | None) -> tuple[int, Rope] | None:
    """The way that costs less; of equal ones, that whose edits come first in ASCII order.

    Ways of equal cost through the same messages are never the start of one another, so what
    comes first for a part also comes first for the whole.
    """
    if a is None or b is None:
        return a or b
    if a[0] != b[0]:
        return min(a, b, key=itemgetter(0))
    return a if letters(a[1]) <= letters(b[1]) else b


def followed_by(first: Table, second: Table) -> Table:
    """The cheapest ways through two parts, one after the other."""
    table: Table = [[None] * 4 for _ in range(4)]
    for i, row in enumerate(first):
        for way, onward in zip(row, second):
            if way:
                for j, rest in enumerate(onward):
                    if rest:
                        table[i][j] = cheaper(table[i][j], (way[0] + rest[0], (way[1], rest[1])))
    return table


def _insertions() -> Table:
    table: Table = [[(0, "") if i == j else None for j in range(4)] for i in range(4)]
    for state in (START, SYSTEM, ASSISTANT):
        table[state][USER] = (INSERT_COST, "I")
    table[USER][ASSISTANT] = (INSERT_COST, "I")
    for state in (START, SYSTEM):
        table[state][ASSISTANT] = (2 * INSERT_COST, "II")
    return table


INSERTIONS = _insertions()


def message_table(symbol: str) -> Table:
    """Ways through one message, with insertions before it.

    Symbols are a role's first letter, ``o`` for other roles, in upper case if the message breaks
    off, and ``x`` for a message that must go.
    """
    table: Table = [[(DELETE_COST, "D") if i == j else None for j in range(4)] for i in range(4)]
    if symbol != "x":
        extra = BROKEN_OFF_COST if symbol.isupper() else 0
        for i, j in STEPS["u"] + STEPS["a"]:
            table[i][j] = cheaper(table[i][j], (REROLE_COST + extra, "R"))
        for i, j in STEPS[symbol.lower()]:
            table[i][j] = cheaper(table[i][j], (extra, "K"))
    return followed_by(INSERTIONS, table)


def compressed(texts: list[np.ndarray], n_symbols: int) -> tuple[list[tuple[int, int]], list[np.ndarray]]:
    """Replace the commonest pair of neighbours by a new symbol for as long as that saves enough.

    Returns the rules, the first of which has the number ``n_symbols``, and the shortened texts.
    """
    between = np.array([-1])
    line = np.concatenate([part for text in texts for part in (text, between)])
    least, rules = max(2, int(len(line) * _LEAST_SHARE)), []
    while len(line) > 1:
        inside = (line[:-1] >= 0) & (line[1:] >= 0)
        base = n_symbols + len(rules)
        pairs, counts = np.unique(line[:-1][inside] * base + line[1:][inside], return_counts=True)
        if not len(pairs) or counts.max() < least:
            break
        a, b = (int(x) for x in divmod(pairs[counts.argmax()], base))
        places = np.flatnonzero((line[:-1] == a) & (line[1:] == b))
        if a == b:
            # Of a run of equal symbols take every other place, so that pairs don't overlap.
            starts = np.flatnonzero(np.diff(places, prepend=-2) > 1)
            places = places[(np.arange(len(places)) - np.repeat(starts, np.diff(starts, append=len(places)))) % 2 == 0]
        line[places] = base
        line = np.delete(line, places + 1)
        rules.append((a, b))
    ends = np.flatnonzero(line < 0)
    return rules, [part[part >= 0] for part in np.split(line, ends)[: len(texts)]]


def cheapest_edits(sequences: list[str]) -> list[tuple[int, str]]:
    """Cost and edits of the cheapest repair of each string of symbols."""
    names = sorted(set("".join(sequences)))
    number = {name: i for i, name in enumerate(names)}
    texts = [np.fromiter(map(number.__getitem__, s), np.int64, len(s)) for s in sequences]
    rules, texts = compressed(texts, len(names))
    tables = [message_table(name) for name in names]
    for a, b in rules:
        tables.append(followed_by(tables[a], tables[b]))
    found = []
    for text in texts:
        parts = [tables[symbol] for symbol in text] + [INSERTIONS]
        while len(parts) > 1:
            joined = [followed_by(a, b) for a, b in zip(parts[::2], parts[1::2])]
            parts = joined + parts[len(joined) * 2 :]
        cost, rope = cheaper(parts[0][START][START], parts[0][START][ASSISTANT])
        found.append((cost, letters(rope)))
    return found


# --- Spark steps -------------------------------------------------------------


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _in_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _ROWS)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _task(each: Callable[[Iterator[dict]], Iterator[dict]], schema: list[tuple[str, pa.DataType]]):
    """A function over Arrow batches from one over rows."""
    return lambda batches: _in_batches(each(_rows(batches)), pa.schema(schema))


_FAULTS = {"b": "blank", "d": "duplicate", "t": "truncated"}
_COUNTS = ["gaps", *_FAULTS.values(), "illegal"]
_SEQUENCES = [("conv_id", pa.int64()), ("symbols", pa.string()), *((name, pa.int64()) for name in _COUNTS)]


def _sequences(rows: Iterator[dict]) -> Iterator[dict]:
    """One row per conversation: its symbols and fault counts. Its messages come in order."""
    for conv_id, messages in groupby(rows, itemgetter("conv_id")):
        found, symbols = dict.fromkeys(_COUNTS, 0), []
        first = last = before = None
        turns = 0
        for m in messages:
            role, fault, turn = m["role"], m["fault"], m["turn"]
            if role is None:
                continue
            if turn is not None and turn != last:
                first, last, turns = turn if first is None else first, turn, turns + 1
            if before is not None and before + role not in SOUND_PAIRS:
                found["illegal"] += 1
            if fault:
                found[_FAULTS[fault]] += 1
            symbols.append("x" if fault in ("b", "d") else role.upper() if fault == "t" else role)
            before = role
        found["gaps"] = last - first + 1 - turns if turns else 0
        yield {"conv_id": conv_id, "symbols": "".join(symbols), **found}


def _solved(rows: Iterator[dict]) -> Iterator[dict]:
    while chunk := [row["symbols"] for row in islice(rows, _SOLVED_TOGETHER)]:
        for symbols, (cost, audit) in zip(chunk, cheapest_edits(chunk)):
            yield {"symbols": symbols, "cost": cost, "audit": audit}


def _messages(conversations: DataFrame) -> DataFrame:
    text = [F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text")]
    return conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *text)


# Spark's ascending order puts nulls first.
_IN_TURN = ["conv_id", "turn", "role", "text"]


def repair_plans(conversations: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Per conversation its faults and cheapest repair.

    Returns conv_id; ``gaps`` (missing turn numbers); the number of ``blank``, ``duplicate`` and
    ``truncated`` messages and of ``illegal`` neighbours; ``cost``; and ``audit``, one letter per edit
    in order: K(eep), R(erole), D(elete), I(nsert). ``conv_ids`` names conversations to list even if
    no message of theirs is left.
    """
    rows = _messages(conversations)
    if conv_ids is not None:
        listed = conv_ids.select(F.col("conv_id").cast("long")).distinct()
        rows = rows.unionByName(listed, allowMissingColumns=True)
    said = F.rtrim("text", F.lit(WHITE_SPACE))
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    initial = F.substring("role", 1, 1)
    fault = (
        F.when(said == "", "b")
        .when(F.row_number().over(earlier) > 1, "d")
        .when(~F.substring(said, -1, 1).isin(".", "!", "?"), "t")
    )
    marked = (
        rows.repartition("conv_id")
        .withColumn("fault", fault)
        .sortWithinPartitions(*_IN_TURN)
        .select("conv_id", "turn", F.when(initial.isin("s", "u", "a"), initial).when(F.col("role").isNotNull(), "o").alias("role"), "fault")
    )
    counts = ", ".join(f"{name} long" for name in _COUNTS)
    sequences = stored(marked.mapInArrow(_task(_sequences, _SEQUENCES), f"conv_id long, symbols string, {counts}"), "symbols")
    solutions = [("symbols", pa.string()), ("cost", pa.int64()), ("audit", pa.string())]
    solved = sequences.select("symbols").distinct().mapInArrow(_task(_solved, solutions), "symbols string, cost long, audit string")
    return sequences.join(solved, "symbols").select("conv_id", *_COUNTS, "cost", "audit")


def _edited(plan: dict, messages: Iterator[dict]) -> Iterator[dict]:
    """The repaired conversation's messages, with the edit that made each."""
    place, before = 0, ""
    for edit in plan["audit"]:
        message = {"role": "", "text": ""} if edit == "I" else next(messages)
        if edit != "D":
            role = message["role"] if edit == "K" else "assistant" if before == "u" else "user"
            yield {"conv_id": plan["conv_id"], "place": place, "edit": edit, "role": role, "text": message["text"]}
            place, before = place + 1, role[:1]


def _with_plans(rows: Iterator[dict]) -> Iterator[tuple[dict, Iterator[dict]]]:
    """Each conversation's plan, which comes before its messages, and its repaired messages."""
    for _, group in groupby(rows, itemgetter("conv_id")):
        plan = next(group)
        yield plan, _edited(plan, group)


def _in_order(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """All messages in order, each conversation's behind the row of its plan."""
    rows = _messages(conversations).unionByName(plans, allowMissingColumns=True)
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_last("audit"), *_IN_TURN[1:])


_REPAIRED = [("conv_id", pa.int64()), ("place", pa.int64()), *((name, pa.string()) for name in ("edit", "role", "text"))]


def repaired(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The messages (conv_id, place, edit, role, text) of the repaired conversations."""

    def apply(rows: Iterator[dict]) -> Iterator[dict]:
        for _, messages in _with_plans(rows):
            yield from messages

    schema = "conv_id long, place long, edit string, role string, text string"
    return _in_order(conversations, plans).mapInArrow(_task(apply, _REPAIRED), schema)


def repair_report(conversations: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """``repair_plans`` with the SHA-256 of each repaired conversation as lines of ``role:text``."""
    plans = repair_plans(conversations, conv_ids)
    columns = plans.columns

    def digest(rows: Iterator[dict]) -> Iterator[dict]:
        for plan, messages in _with_plans(rows):
            total = hashlib.sha256()
            for m in messages:
                total.update(("\n" * (m["place"] > 0) + f"{m['role']}:{m['text']}").encode())
            yield {**{name: plan[name] for name in columns}, "repaired_sha256": total.hexdigest()}

    kinds = {"audit": pa.string()}
    schema = [*((name, kinds.get(name, pa.int64())) for name in columns), ("repaired_sha256", pa.string())]
    names = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in plans.schema)
    return _in_order(conversations, plans).mapInArrow(_task(digest, schema), f"{names}, repaired_sha256 string")
