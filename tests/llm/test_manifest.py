"""The Merkle manifest against a plain recomputation. All rows are made up."""

import hashlib

import pytest
from pyspark.sql import functions as F

from flowforest.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, top string, digest string"


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def climb(nodes):
    """Root of a list of digests, and for each the siblings on its way up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
        for leaf, i in enumerate(at):
            run = runs[i // 3]
            paths[leaf] += [("".join(run[: i % 3]), "".join(run[i % 3 + 1 :]))]
            at[leaf] = i // 3
        nodes = [sha(*run) for run in runs]
    return nodes[0], paths


def made_up_rows():
    rows, n = [], 0
    for source, count in ((None, 4), ("", 1), ("a", 100), ("é", 28), ("b", 27), ("z", 2)):
        for i in range(count):
            n += 1
            rows.append((n * 7 % 1009, source, None if i % 3 else "de", None if i % 5 == 0 else i, None if i % 11 == 3 else "é\n" * (i % 4), "x", "y", "z"))
    return [*rows, rows[10], rows[10], (None, "a", None, None, None, "", "", "")]


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_equals_recomputation(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    rows = made_up_rows()
    text = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = {}
    for doc_id, source, lang, n_chars, body, *_ in rows:
        leaves.setdefault(source, []).append((doc_id is not None, doc_id or 0, sha(*map(text, (doc_id, source, lang, n_chars, body)))))
    order = sorted(leaves, key=lambda s: (s is not None, (s or "").encode()))
    climbed = {s: climb([digest for *_, digest in sorted(leaves[s])]) for s in order}
    root, upper = climb([climbed[s][0] for s in order])
    wanted = []
    for s, rest in zip(order, upper, strict=True):
        for (known, doc_id, digest), path in zip(sorted(leaves[s]), climbed[s][1], strict=True):
            wanted.append((doc_id if known else None, digest, climbed[s][0], root, [*path, *rest]))
    found = manifest.build_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), keep=("tree",))
    got = found.withColumns({"again": manifest.folded_root(F.col("leaf"), F.col("proof")), "sum": manifest.proof_digest(F.col("proof"))}).collect()
    plain = [(r.doc_id, r.leaf, r.subroot, r.root, [tuple(step) for step in r.proof]) for r in got]
    assert sorted(map(repr, plain)) == sorted(map(repr, wanted))
    assert all(r.again == root and r["sum"] == sha(*[x for step in r.proof for x in step]) for r in got)


def test_a_changed_row_does_not_give_the_root(spark):
    rows = spark.createDataFrame(made_up_rows(), SCHEMA)
    changed = rows.withColumn("now", manifest.leaf_digest(*[F.concat("text", F.lit("!")) if c == "text" else c for c in manifest.COLUMNS]))
    checked = manifest.build_manifest(changed, keep=("now",)).withColumn("same", manifest.folded_root(F.col("now"), F.col("proof")) == F.col("root"))
    assert checked.where(F.col("same") != (F.col("now") == F.col("leaf"))).count() == 0
    assert checked.where("not same").count() > 100


def test_single_row_and_empty_table(spark):
    rows = spark.createDataFrame([(1, "a", None, None, "x", "", "", "")], SCHEMA)
    only = manifest.build_manifest(rows).first()
    assert only.leaf == only.subroot == only.root and only.proof == []
    assert manifest.build_manifest(rows.limit(0)).count() == 0
