"""Merkle manifests against a plain tree over all rows, on small made-up tables."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from starmart.llm import manifest

SCHEMA = "doc_id long, lang string, n_chars long, text string, tree string, at long, size long, digest string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def up(nodes):
    """The root over ``nodes`` and the siblings that each meets on the way."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, path in enumerate(paths):
            run = at[i] // 2 * 2
            path.append(("".join(nodes[run : at[i]]), "".join(nodes[at[i] + 1 : run + 2])))
            at[i] //= 2
        nodes = [h(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def plain(rows):
    """For each (id, group, digest, present digest): subroot, root, proof and the root that the present row leads to."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
    subroots = {name: up([r[2] for r in groups[name]]) for name in names}
    root, above = up([subroots[name][0] for name in names])
    out = []
    for name, rest in zip(names, above):
        for (doc, _, digest, present), path in zip(groups[name], subroots[name][1]):
            folded = present or digest
            for before, after in path + rest:
                folded = h(before, folded, after)
            out.append((doc, digest, subroots[name][0], root, tuple(path + rest), folded))
    return out


def rows_of(sizes):
    """Ids in no order, with one null id and one repeated row in each larger group."""
    rows, i = [], 0
    for group, n in sizes.items():
        for k in range(n):
            i = (i * 31 + 17) % 100_003
            rows.append((None if k == 7 else i, group, 5 if k % 3 else None, f"text é {i}"))
        if n > 8:
            rows.append(rows[-1])
    return rows


@pytest.mark.parametrize("sizes", [{"en": 1}, {None: 1, "": 2, "Z": 3, "a": 4, "é": 5, "one": 1}, {"en": 70, "fr": 17, None: 33}], ids=str)
def test_manifest_matches_one_tree(spark, monkeypatch, sizes):
    monkeypatch.setattr(manifest, "_LEVELS", 2)  # so that trees have many blocks in several rounds
    rows = rows_of(sizes)
    docs = spark.createDataFrame([(i, g, n, t, "t", 1, 2, "d") for i, g, n, t in rows], SCHEMA).repartition(3)

    def digest(n):
        return manifest.row_digest(F.col("doc_id"), F.col("lang"), n, F.col("text"))

    changed = F.when(F.col("doc_id") % 3 == 0, digest(F.col("n_chars") + 1))
    got = manifest.verify_rows(docs, "doc_id", "lang", digest(F.col("n_chars")), changed).collect()
    want = plain(
        [(i, g, leaf(i, g, n, t), leaf(i, g, None if n is None else n + 1, t) if i is not None and i % 3 == 0 else None) for i, g, n, t in rows]
    )
    key = lambda r: tuple(map(str, r))
    assert sorted([(r.id, r.digest, r.subroot, r.root, tuple(map(tuple, r.proof)), r.folded_root) for r in got], key=key) == sorted(want, key=key)
    assert all((r.folded_root == r.root) == (r.folded_root in {w[3] for w in want}) for r in got)


def test_versions_share_untouched_nodes():
    tree = manifest.build(list("abcdefgh"), 3)
    version = manifest.with_leaf(tree, 3, 5, "x")
    assert version.left is tree.left and version.right.right is tree.right.right and version.right.left.left is tree.right.left.left
    assert version.digest == manifest.build(list("abcdexgh"), 3).digest != tree.digest


def test_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert manifest.verify_rows(docs, "doc_id", "lang", manifest.row_digest(F.col("text"))).collect() == []
