"""Merkle manifests against trees built node by node.  All texts are made up."""

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from adresreg.llm import merkle_manifest as manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def hashed(parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars):
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return hashed("-" if v is None else f"{len(v.encode())}:{v}" for v in values)


def tree(nodes):
    """(root, siblings of every leaf)"""
    holds, siblings = [[k] for k in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        pairs = [range(k, min(k + 2, len(nodes))) for k in range(0, len(nodes), 2)]
        for pair in pairs:
            for k in pair:
                for member in holds[k]:
                    siblings[member] += [nodes[o] for o in pair if o != k]
        nodes, holds = ([hashed(nodes[k] for k in pair) for pair in pairs],
                        [[m for k in pair for m in holds[k]] for pair in pairs])
    return nodes[0], siblings


def expected(rows):
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = []
    for lang in langs:
        own = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is None, r[0] or 0, leaf(*r)))
        trees.append((own, *tree([leaf(*r) for r in own])))
    root, above = tree([t[1] for t in trees])
    return sorted((repr(r[0]), leaf(*r), subroot, root, hashed(s + above[k]))
                  for k, (own, subroot, siblings) in enumerate(trees) for r, s in zip(own, siblings))


ODD = [(1, "one", "en", "a", 3), (2, None, "en", "a", None), (3, "", "en", None, 0), (4, "vier é漢😀", "de", "b", 8),
       (5, "no language", None, "b", 11), (6, "empty language", "", "b", 14), (7, "x" * 50_000, "en", "c", 50_000),
       (7, "same id", "en", "c", 7), (8, "copy", "en", "c", 4), (8, "copy", "en", "c", 4), (None, "no id", "en", "c", 5)]


@pytest.mark.parametrize("height", [1, 2, 10])
def test_manifest_equals_a_tree_built_node_by_node(spark, height):
    small = [(k, f"text {k}", "fr", "d", k) for k in range(20, 33)]
    docs = spark.createDataFrame(ODD + small, SCHEMA).withColumns({n: F.lit(-1) for n in ("tree", "run", "index", "total", "path")})
    found = manifest.prove_documents(docs.repartition(3), height=height).collect()
    assert sorted((repr(r.doc_id), r.leaf, r.subroot, r.root, r.proof_sha256) for r in found) == expected(ODD + small)
    assert all(r.verified and r.folded_root == r.root for r in found)


def test_altered_documents_do_not_verify(spark):
    docs = spark.createDataFrame(ODD, SCHEMA).withColumn("seen", F.when(F.col("doc_id") == 4, "changed").otherwise(F.col("text")))
    found = manifest.prove_documents(docs, {"text": "seen"}).collect()
    assert {r.doc_id for r in found if not r.verified} == {4}


def test_a_single_document_and_an_empty_table(spark):
    docs = spark.createDataFrame(ODD[:1], SCHEMA)
    only = manifest.prove_documents(docs).first()
    assert only.leaf == only.subroot == only.root == only.folded_root and only.proof_sha256 == hashed([])
    assert manifest.prove_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("leaves", [1, 2, 3, 5, 8, 13, 64, 100])
def test_places_in_postorder(leaves):
    height = (leaves - 1).bit_length()
    log = manifest.append_run([f"{k:064x}" for k in range(leaves)], height)
    level = [f"{k:064x}" for k in range(leaves)]
    for k in range(height + 1):
        places = manifest.postorder_place(np.arange(len(level)), k, leaves)
        assert [log[p] for p in places] == level
        level = [hashed(level[j:j + 2]) for j in range(0, len(level), 2)]
