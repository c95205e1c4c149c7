"""The manifest against a hash tree built row by row, on documents made up for the tests."""

from __future__ import annotations

from hashlib import sha256

from carestar.llm import manifest
from carestar.llm.manifest import folded_root, leaf_digest, proof_digest, with_proofs

DOCS = "doc_id long, source string, lang string, n_chars long, text string, path string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(row) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top node and the path of each of ``nodes``."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, k in zip(paths, at):
            start = k // 16 * 16
            path.append(("".join(nodes[start:k]), "".join(nodes[k + 1:start + 16])))
        at = [k // 16 for k in at]
        nodes = [digest("".join(nodes[k:k + 16])) for k in range(0, len(nodes), 16)]
    return nodes[0], paths


def tree_by_hand(rows) -> dict[str, set]:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        leaves = [leaf(r) for r in sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))]
        trees.append((leaves, *climb(leaves)))
    root, above = climb([top for _, top, _ in trees])
    return {node: (top, root, path + further) for (leaves, top, paths), further in zip(trees, above) for node, path in zip(leaves, paths)}


def rows_of(**sizes: int) -> list[tuple]:
    return [(k * 7 % 1009 * 1000 + n, source, "en", k, f"text {k}é", "mine") for n, (source, size) in enumerate(sizes.items())
            for k in range(size)]


def check(spark, rows):
    leaves = spark.createDataFrame(rows, DOCS).select("*", leaf_digest(*manifest.COVERED).alias("leaf"))
    found = with_proofs(leaves).select("*", folded_root("leaf").alias("folded"), proof_digest().alias("proof")).collect()
    expected = tree_by_hand(rows)
    assert len(found) == len(rows)
    for r in found:
        top, root, path = expected[r.leaf]
        assert (r.subroot, r.root, r.folded) == (top, root, root)
        if rows.count(tuple(r)[:5] + ("mine",)) < 2:
            assert [tuple(step) for step in r.path] == path
            assert r.proof == digest("".join(a + b for a, b in path))


def test_proofs_equal_a_tree_built_by_hand(spark):
    # Sizes around the limits of a run (16) and of a window (256), and a source over three windows' levels.
    check(spark, rows_of(a=1, b=2, c=16, d=17, e=256, f=257, g=700, Z=33, ä=5))


def test_many_sources_and_missing_values(spark):
    rows = rows_of(**{f"s{k}": 1 + k % 3 for k in range(300)})
    check(spark, rows + [(None, "s1", None, None, None, "mine"), (None, None, "en", 1, "", "mine"), (5, None, None, 2, "x" * 100_000, "mine")])


def test_repeated_rows_are_leaves_of_their_own(spark):
    check(spark, rows_of(a=20) * 3)


def test_one_row_and_none(spark):
    check(spark, rows_of(a=1))
    leaves = spark.createDataFrame([], DOCS).select("*", leaf_digest(*manifest.COVERED).alias("leaf"))
    assert with_proofs(leaves).count() == 0


def test_a_changed_row_leads_to_another_root(spark):
    leaves = spark.createDataFrame(rows_of(a=40, b=3), DOCS).select("*", leaf_digest(*manifest.COVERED).alias("leaf"))
    other = leaf_digest(*manifest.COVERED[:-1], manifest.F.lit("other"))
    changed = with_proofs(leaves.withColumn("found", other)).select("root", folded_root("found").alias("folded"))
    assert changed.where("folded = root").count() == 0 and changed.select("root").distinct().count() == 1
