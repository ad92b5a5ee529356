import random
from collections import defaultdict

from tendero.llm.bin_packing import OpenBins, pack_documents, pack_sequences


def test_each_item_takes_the_tightest_compatible_bin():
    rng = random.Random(8)
    bins, room, held = OpenBins(100), [], []
    for _ in range(800):
        size, source, cluster = rng.randrange(1, 60), 1 << rng.randrange(6), 1 << rng.randrange(40)
        fitting = [room[i] for i in range(len(room)) if room[i] >= size and not any(source == s or cluster == c for s, c in held[i])]
        number = bins.place(size, source, cluster)
        if fitting:
            assert room[number] == min(fitting)
        else:
            assert number == len(room)
            room.append(100)
            held.append([])
        assert not any(source == s or cluster == c for s, c in held[number])
        room[number] -= size
        held[number].append((source, cluster))


def sizes(rng, n):
    rows = [(i, rng.choice(["a", "a", "b", "c", None]), rng.choice([rng.randrange(50), None]), rng.randrange(0, 250)) for i in range(n)]
    return rows + rows[:3] + [(None, None, None, 1000), (n + 1, "a", 1, None)]


def test_every_token_is_placed_once_and_conflicts_are_kept_apart(spark):
    rows = sizes(random.Random(1), 700)
    df = spark.createDataFrame(rows, "doc_id long, source string, cluster long, n_tokens long")
    placed = pack_sequences(df, capacity=100, group_rows=200).collect()
    kind = {r[0]: r[1:3] for r in rows}
    tokens, sequences = defaultdict(int), defaultdict(list)
    for p in placed:
        tokens[p.doc_id] += p.n_tokens
        sequences[p.sequence].append(p)
    want = defaultdict(int)
    for doc_id, _, _, n in rows:
        want[doc_id] += n or 0
    assert tokens == {k: v for k, v in want.items() if v}
    for members in sequences.values():
        assert sum(p.n_tokens for p in members) <= 100
        assert sorted(p.place for p in members) == list(range(len(members)))
        for values in zip(*(kind[p.doc_id] for p in members)):
            known = [v for v in values if v is not None]
            assert len(known) == len(set(known))


def test_documents_with_odd_rows(spark):
    rows = [(1, "a", "one two three", 5), (1, "a", "one two three", 5), (2, "b", None, 5), (3, "b", " ", 5), (4, "c", "word " * 5000, 5)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string, row int")
    placed = pack_documents(df).collect()
    assert sorted((p.doc_id, p.first_token, p.n_tokens) for p in placed) == [(1, 0, 3), (1, 0, 3), (4, 0, 2048), (4, 2048, 2048), (4, 4096, 904)]
    assert len({p.sequence for p in placed if p.doc_id == 1}) == 2
    assert pack_documents(df.limit(0)).count() == 0


def test_near_copies_are_kept_apart(spark):
    # Made-up texts: a copy with one word changed, one with other white space, and an unrelated text.
    rng = random.Random(4)
    words = [[rng.choice("one two three four five six seven eight nine ten red green blue black white".split()) for _ in range(400)] for _ in range(2)]
    changed = [*words[0][:200], "yellow", *words[0][201:]]
    texts = [" ".join(words[0]), " ".join(changed), "\n".join(words[0]), " ".join(words[1])]
    df = spark.createDataFrame([(i, f"s{i}", t) for i, t in enumerate(texts)], "doc_id long, source string, text string")
    sequence = {p.doc_id: p.sequence for p in pack_documents(df).collect()}
    assert len({sequence[i] for i in range(3)}) == 3 and len(set(sequence.values())) == 3
