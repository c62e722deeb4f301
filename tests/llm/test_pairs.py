"""Groups of near-duplicates and nearest vectors against comparing all rows."""

import random

import numpy as np

from eventide.llm import forest, simhash, top_k
from eventide.llm.components import connected_components

PRINTS = "id bigint, print bigint"


def groups(near: np.ndarray, ids: list[int]) -> dict[int, int]:
    """The smallest id that links lead to, by following them."""
    out = {}
    for i in range(len(ids)):
        reached, todo = {i}, [i]
        while todo:
            new = set(np.flatnonzero(near[todo.pop()]).tolist()) - reached
            reached |= new
            todo += new
        out[ids[i]] = min(ids[j] for j in reached)
    return out


def test_components_of_chains_stars_and_repeats(spark):
    rng = random.Random(0)
    links = [(i, i + 1) for i in range(40)] + [(500, i) for i in range(501, 900)] + [(7, 7), (901, 902), (902, 901), (None, 3)]
    links += [(rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    ids = sorted({i for a, b in links if a != b and a is not None for i in (a, b)})
    near = np.zeros((len(ids), len(ids)), bool)
    for a, b in links:
        if a is not None and a != b:
            near[ids.index(a), ids.index(b)] = near[ids.index(b), ids.index(a)] = True
    assert got == groups(near, ids)
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def close_prints(seed: int, n: int) -> np.ndarray:
    """Random fingerprints, a third of them within a few bits of one, others of each other."""
    rng = random.Random(seed)
    out = [rng.getrandbits(64) for _ in range(n // 3)]
    while len(out) < n:
        near = rng.choice(out[:1] if rng.random() < 0.5 else out)
        for _ in range(rng.randint(1, 5)):
            near ^= 1 << rng.randrange(64)
        out.append(near)
    return np.unique(np.array(out, "u8"))


def test_trees_lose_no_linked_fingerprints(monkeypatch):
    monkeypatch.setattr(simhash, "LEAF", 20)
    prints = close_prints(1, 3000)
    ids = np.arange(len(prints)) * 3
    a, b = (np.concatenate(x) for x in simhash.linked_in_shard(ids, prints, 3))
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 3
    found = np.eye(len(ids), dtype=bool)
    found[a // 3, b // 3] = found[b // 3, a // 3] = True
    assert groups(found, ids.tolist()) == groups(near, ids.tolist())


def test_shards_overlap_at_their_borders(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD", 100)
    prints = close_prints(2, 1500)
    table = spark.createDataFrame(list(zip(range(len(prints)), prints.view("i8").tolist())), PRINTS)
    found = np.eye(len(prints), dtype=bool)
    for a, b in simhash.link_fingerprints(table, 3).collect():
        found[a, b] = found[b, a] = True
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 3
    assert groups(found, list(range(len(prints)))) == groups(near, list(range(len(prints))))


def test_a_dense_group_of_fingerprints_is_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD", 50)
    rng = np.random.default_rng(4)
    flipped = np.packbits(rng.random((400, 64)) < 0.06, axis=1).view("u8").ravel()
    prints = np.unique(flipped ^ np.uint64(rng.integers(1 << 62)))
    compared = simhash.linked_in_shard
    table = spark.createDataFrame(list(zip(range(len(prints)), prints.view("i8").tolist())), PRINTS)

    def small(ids, *rest):
        assert len(ids) < 170, "one task has most of the group"
        return compared(ids, *rest)

    monkeypatch.setattr(simhash, "linked_in_shard", small)
    found = np.eye(len(prints), dtype=bool)
    for a, b in simhash.link_fingerprints(table, 3).collect():
        found[a, b] = found[b, a] = True
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 3
    assert groups(found, list(range(len(prints)))) == groups(near, list(range(len(prints))))


def test_near_duplicate_documents(spark):
    rng = random.Random(3)
    text = " ".join("".join(rng.choices("abcdef", k=5)) for _ in range(3000))
    rows = [(5, text), (3, text.upper()), (9, text.replace(" ", "\t\n", 900) + " end"), (4, "other words here"), (8, None), (7, "  "), (6, ""), (4, "other words here"), (1, "one")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, component_id string")
    got = [tuple(r) for r in simhash.near_duplicates(docs).collect()]
    assert sorted((i, c) for i, _, c in got) == [(1, 1), (3, 3), (4, 4), (4, 4), (5, 3), (6, 6), (7, 6), (8, 6), (9, 3)]
    assert {f for i, f, _ in got if i in (6, 7, 8)} == {"0" * 16}
    # The hash of Spark's own function, as a text of up to three words is a single shingle.
    assert {f for i, f, _ in got if i == 4} == {spark.sql("select lower(hex(xxhash64('other words here')))").first()[0].zfill(16)}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def vectors(seed: int, n: int) -> list[list[float]]:
    rng = np.random.default_rng(seed)
    x = rng.standard_normal((n, 24))
    x[n // 2 :] = x[rng.integers(0, 12, n - n // 2)] + 0.15 * rng.standard_normal((n - n // 2, 24))
    return x.astype("f4").tolist()


# Made up for the test: vectors that can't be compared, and copies.
ODD = [None, [], [0.0] * 24, [None] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23]


def test_near_duplicate_vectors(spark):
    usable = vectors(0, 1500)
    usable += [usable[0]] * 40 + [[2 * v for v in usable[1]]]
    rows = [(i, v, "x") for i, v in enumerate(usable + ODD)]
    got = {r.vec_id: r for r in forest.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, vector string")).collect()}
    x = np.array(usable)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    want = near.sum(1) - 1
    links = np.array([got[i].n_links for i in range(len(usable))])
    assert (links <= want).all() and links.sum() >= 0.95 * want.sum()
    component = groups(near, list(range(len(usable))))
    assert np.mean([got[i].component_id == component[i] for i in component]) > 0.99
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(len(usable), len(rows)))


def dense_vectors(n: int) -> np.ndarray:
    """Random vectors, a third of them almost the same."""
    rng = np.random.default_rng(5)
    x = rng.standard_normal((n, 24))
    x[: n // 3] = x[0] + 0.03 * rng.standard_normal((n // 3, 24))
    return x


def test_a_dense_group_of_vectors_stays_in_few_leaves():
    x = forest.unit(dense_vectors(20_000))
    rows, _ = forest.Forest(x, len(x)).leaves(x)
    assert np.bincount(rows)[: len(x) // 3].mean() < 2 * forest.TREES


def test_a_dense_group_of_vectors_is_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(forest, "PART", 200)
    x = dense_vectors(3000)
    compared = forest.links_in_leaf

    def small(leaf, side, ids, *rest):
        assert len(ids) < 700, "one task has most of the group"
        return compared(leaf, side, ids, *rest)

    monkeypatch.setattr(forest, "links_in_leaf", small)
    table = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id bigint, embedding array<double>")
    got = {r.vec_id: r for r in forest.near_duplicate_vectors(table).collect()}
    x = forest.unit(x)
    near = x @ x.T >= 0.9
    assert [got[i].n_links for i in range(1000)] == (near.sum(1) - 1)[:1000].tolist()
    assert {got[i].component_id for i in range(1000)} == {0}


def test_top_k_equals_scoring_all(spark, monkeypatch):
    monkeypatch.setattr(top_k, "SHARD", 300)
    monkeypatch.setattr(top_k, "BLOCK", 7)
    usable = vectors(1, 1000)
    usable += [usable[3]] * 15 + [[0.0] * 24]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(usable + [v for v in ODD if v is None or None in v])], "vec_id bigint, embedding array<float>")
    x = np.floor(np.array(usable, "f4").astype(float) * 1024)
    want = {(q, rank + 1, i, int(x[i] @ x[q])) for q in range(0, len(x), 35)
            for rank, i in enumerate([i for i in np.lexsort((np.arange(len(x)), -(x @ x[q]))).tolist() if i != q][:10])}
    assert {tuple(r) for r in top_k.top_k(table, table.where("vec_id % 35 = 0")).collect()} == want
    assert {tuple(r) for r in top_k.top_k(table, table.where("vec_id % 35 = 0").union(table.where("vec_id = 0"))).collect()} == want
    few = table.where("vec_id < 4")
    assert top_k.top_k(few, few).count() == 12
    twice = top_k.top_k(few.union(few.where("vec_id = 0")), few.where("vec_id = 0").union(few.where("vec_id = 0")))
    assert sorted((r["rank"], r.vec_id) for r in twice.collect())[0][0] == 1 and {r.vec_id for r in twice.collect()} == {1, 2, 3} and twice.count() == 3
    assert top_k.top_k(table.limit(0), few).count() == 0


def test_threshold_stops_early_and_scores_large_numbers_exactly():
    rng = np.random.default_rng(2)
    x = np.floor(1000 * rng.standard_normal((5000, 2)))
    lists = top_k.SortedLists(np.arange(5000), x)
    ids, scores = lists.best(x[0], 0, 10)
    assert scores.tolist() == sorted((x[1:] @ x[0]).tolist(), reverse=True)[:10]
    assert lists.scored < 2500
    big = np.array([[2.0**40, 1.0], [2.0**40, 2.0]])
    assert top_k.search((np.array([1, 2]), big), (np.array([9]), np.array([[2.0**20, 1.0]])), 2) == ([9, 9], [2, 1], [2**60 + 2, 2**60 + 1])


def test_one_of_equal_rows_stays(spark):
    text = "a quiet text of its own about ships and harbours in the north"
    rows = [(1, text, "x"), (1, text, "x"), (2, text, "y"), (3, "something else entirely, said once and never again by anybody", None), (4, None, None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    kept = simhash.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[3], rows[4]]
