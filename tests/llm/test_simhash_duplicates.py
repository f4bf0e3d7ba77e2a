"""SimHash duplicates against comparisons of all pairs.  All texts are made up."""

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from adresreg.llm import simhash_duplicates as simhash
from adresreg.llm.components import connected_components

SCHEMA = "doc_id long, text string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    """The smallest id that links reach, for (id, fingerprint) pairs."""
    group = {k: k for k, _ in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints:
            for b, y in prints:
                if (x ^ y).bit_count() <= 3 and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_documents_match_a_comparison_of_all_pairs(spark):
    draw = random.Random(1)
    base = [draw.choice("alpha Beta gamma delta épsilon zeta eta theta 漢字 iota kappa".split()) + str(draw.randrange(30))
            for _ in range(400)]
    rows = [(5, None), (6, ""), (7, " \n\t "), (8, "One two"), (9, "one TWO"), (10, "single"), (11, "a b c\x1cd e")]
    for k in range(20, 60):
        words = list(base)
        for _ in range(draw.randrange(12)):
            words[draw.randrange(400)] = "changed"
        rows.append((k, " ".join(words)))
    rows += [(3, rows[-1][1]), (70, "x" * 100_000), (71, " ".join(base * 200)), (71, " ".join(base * 200))]
    docs = spark.createDataFrame(rows + [(None, "no id")], SCHEMA).withColumns({n: F.lit(0) for n in ("bits", "id", "cell", "node")})
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.simhash_duplicates(docs).collect()}
    prints = {k: plain_fingerprint(t) for k, t in rows}
    groups = components(list(prints.items()))
    assert found.pop(None) == (f"{plain_fingerprint('no id'):016x}", None)
    assert found == {k: (f"{v:016x}", groups[k]) for k, v in prints.items()}
    assert 1 < len({groups[k] for k in range(20, 60)}) < 40


@pytest.mark.parametrize("crowd", [100, 2])
def test_links_in_crowded_cells_connect_the_same_groups(spark, crowd):
    draw = random.Random(2)
    bits = set()
    for _ in range(12):
        value = draw.getrandbits(64)
        for _ in range(12):  # a chain of neighbours, one to five bits apart
            bits.add(value)
            for place in draw.sample(range(64), draw.choice([1, 2, 3, 3, 4, 5])):
                value ^= 1 << place
    points = list(enumerate(sorted(bits)))
    table = spark.createDataFrame([(k, b - (b >> 63 << 64)) for k, b in points], "id long, bits long")
    found = {r.node: r.component for r in connected_components(simhash.near_links(table, crowd)).collect()}
    assert {k: found.get(k, k) for k, _ in points} == components(points)


def test_an_empty_table(spark):
    assert simhash.simhash_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
