import unicodedata

from tendero.plans import identity as I


def _fold(s):
    s = s.strip().lower()
    return "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c))


def brute_force_groups(rows):
    """Union-find over all pairs of the (small) test table."""
    ids = sorted({r.customer_id for r in rows})
    parent = {i: i for i in ids}

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    keyed = [(r.customer_id, r.email.strip().lower() if r.email is not None else None,
              r.name.strip().lower() if r.name is not None else None,
              _fold(r.city) if r.city is not None else None) for r in rows]
    for i, (a, ea, na, ca) in enumerate(keyed):
        for b, eb, nb, cb in keyed[i + 1:]:
            if a == b:
                continue
            if (ea is not None and ea == eb) or (na is not None and ca is not None and na == nb and ca == cb):
                union(a, b)
    groups = {i: find(i) for i in ids}
    sizes = {}
    for g in groups.values():
        sizes[g] = sizes.get(g, 0) + 1
    return {i: (g, sizes[g]) for i, g in groups.items()}


def test_chain_of_links(spark):
    # Made-up accounts: 1-2 share an inbox, 2-3 share name and city, 4 stands alone.
    rows = [
        (1, "Ana", "a@x.com ", "Cali", None),
        (2, "Bea", "A@X.com", "Bogotá", None),
        (3, " bea", "b@x.com", "bogota ", None),
        (4, "Bea", None, None, None),
    ]
    df = spark.createDataFrame(rows, "customer_id bigint, name string, email string, city string, created_at timestamp")
    got = {r.customer_id: (r.group_id, r.group_size) for r in I.account_identity_components(df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1)}


def test_long_chain_with_large_ids(spark):
    from tendero.operators.components import connected_components

    # A path of 300 vertices whose ids are near the top of the 64-bit range,
    # listed out of order, plus one isolated vertex: labels must settle well
    # within the round limit and their sum must not overflow.
    base = 2**62
    ids = [base + 7 * i for i in range(300)]
    shuffled = ids[::2] + ids[1::2]
    edges = spark.createDataFrame([(shuffled[i], shuffled[i + 1]) for i in range(len(shuffled) - 1)], "src bigint, dst bigint")
    vertices = spark.createDataFrame([(i,) for i in ids + [5]], "id bigint")
    got = {r.id: r.component for r in connected_components(vertices, edges, "id").collect()}
    assert got == {**{i: base for i in ids}, 5: 5}
