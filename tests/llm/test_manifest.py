"""The Merkle manifest against trees that are built plainly, one row at a time."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from eventide.llm import manifest


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def tree(level: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root and proofs of the leaves in their order."""
    at, proofs = list(range(len(level))), [[] for _ in level]
    while len(level) > 1:
        for i, p in enumerate(at):
            first = p // 2 * 2
            proofs[i].append(("".join(level[first:p]), "".join(level[p + 1 : first + 2])))
            at[i] = p // 2
        level = [h(*level[i : i + 2]) for i in range(0, len(level), 2)]
    return level[0], proofs


def expected(rows: list[tuple]) -> list[tuple]:
    """(id, group, subroot, root, proof) of rows (id, group, leaf)."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([r[2] for r in groups[g]]) for g in order]
    root, above = tree([t[0] for t in trees]) if trees else (None, [])
    return [(r[0], g, subroot, root, p + up) for g, (subroot, proofs), up in zip(order, trees, above, strict=True) for r, p in zip(groups[g], proofs, strict=True)]


def proven(rows) -> list[tuple]:
    return [(r.row.doc_id, r.row.lang, r.subroot, r.root, [tuple(p) for p in r.proof]) for r in manifest.with_proofs(rows).collect()]


@pytest.mark.parametrize("levels", [2, 10])
def test_proofs_equal_plain_trees(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    rng = random.Random(levels)
    ids = [*range(40), 2**63 - 1, -(2**63), -5, 32767, 32768, 32769, *(rng.randrange(-(2**62), 2**62) for _ in range(20)), 7, 7, 7, None, None]
    rows = [(i, rng.choice([None, "", "=", "de", "en", "ü", "z"]), h(str(rng.random()))) for i in ids] + [(50 + i, "en", h("same")) for i in range(70)]
    rows += rows[:3]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id bigint, lang string, leaf string, tree string, place int")
    assert sorted(proven(df), key=str) == sorted(expected(rows), key=str)


def test_many_groups_make_a_tall_tree(spark, monkeypatch):
    monkeypatch.setattr(manifest, "LEVELS", 2)
    rows = [(i, f"g{i:03}", h(str(i))) for i in range(37)]
    assert sorted(proven(spark.createDataFrame(rows, "doc_id bigint, lang string, leaf string"))) == sorted(expected(rows))


def test_a_lone_row_is_the_root_and_no_rows_give_none(spark):
    one = spark.createDataFrame([(3, None, h("a"))], "doc_id bigint, lang string, leaf string")
    assert proven(one) == [(3, None, h("a"), h("a"), [])]
    assert proven(one.where("false")) == []


def test_digests_and_folding(spark):
    row = spark.createDataFrame([(12, None, "ü€")], "a bigint, b string, c string").select(manifest.digest("a", "b", "c").alias("d")).first()
    assert row.d == h("2:12", "-", "5:ü€")
    rows = spark.createDataFrame([(i, "en", h(str(i))) for i in range(5)], "doc_id bigint, lang string, leaf string")
    changed = F.when(F.col("row.doc_id") == 3, h("other")).otherwise(F.col("row.leaf"))
    folded = manifest.with_proofs(rows).select("row.doc_id", (manifest.fold(changed, F.col("proof")) == F.col("root")).alias("same"),
                                               manifest.proof_digest(F.col("proof")).alias("digest")).collect()
    assert {r.doc_id for r in folded if not r.same} == {3}
    assert {r.doc_id: r.digest for r in folded}[4] == h(h(h(h("0"), h("1")), h(h("2"), h("3"))))
