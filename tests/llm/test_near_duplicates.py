"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import pytest
import xxhash

from slotwise.llm import simhash
from slotwise.llm.components import connected_components


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[n : n + 3]) for n in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return bits - (1 << 64) if bits >> 63 else bits


def components(ids, linked):
    """Smallest member reachable from each of ``ids``."""
    found = {}
    for start in sorted(ids):
        todo = [] if start in found else [start]
        while todo:
            if (at := todo.pop()) not in found:
                found[at] = start
                todo += [x for x in ids if x not in found and linked(at, x)]
    return found


def close(a, b, bits):
    return ((a ^ b) & (2**64 - 1)).bit_count() <= bits


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: exact copies, copies with one word changed, and odd ones."""
    rnd = random.Random(5)
    words = ["".join(rnd.choices("abcdeéß漢", k=rnd.randint(1, 6))) for _ in range(300)]
    out = [None, "", " \t\n", "one", "one two", "ONE Two", "x " * 40_000]
    for _ in range(12):
        base = rnd.choices(words, k=rnd.randint(60, 400))
        out += [" ".join(base)] * 3
        for _ in range(4):
            changed = list(base)
            changed[rnd.randrange(len(changed))] = "new"
            out.append("\n".join(changed))
    return out


def test_groups_equal_a_comparison_of_all_pairs(spark, texts):
    rows = [(n, t, n, "kept out") for n, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id long, fingerprint string").repartition(5)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = {n: plain_fingerprint(t) for n, t in enumerate(texts)}
    roots = components(list(prints), lambda a, b: close(prints[a], prints[b], 2))
    assert got == {n: (prints[n], roots[n]) for n in prints}
    assert len(set(roots.values())) < len(texts) - 24


@pytest.mark.parametrize("bits", [0, 1, 2, 3])
def test_links_connect_all_close_fingerprints(spark, bits):
    rnd = random.Random(bits)
    values = {0, -1}
    for _ in range(6):
        value = rnd.getrandbits(64)
        for _ in range(6):
            values.add(value - (1 << 64) if value >> 63 else value)
            for _ in range(rnd.randint(1, 4)):
                value ^= 1 << rnd.randrange(64)
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = simhash.close_fingerprints(prints, bits).collect()
    assert all(close(a, b, bits) and a != b for a, b in links)
    direct = {frozenset(x) for x in links}
    got = components(list(values), lambda a, b: frozenset((a, b)) in direct)
    assert got == components(list(values), lambda a, b: close(a, b, bits))


def test_components_of_chains_stars_and_loops(spark):
    chain = [(n, n + 1) for n in range(40)]
    star = [(100, n) for n in range(101, 140)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (200, None), (3, 2)], "a long, b long")
    got = {r.vertex: r.root for r in connected_components(links).collect()}
    assert set(got) == set(range(41)) | set(range(100, 140))
    assert len({got[n] for n in range(41)}) == 1 and len({got[n] for n in range(100, 140)}) == 1
    assert got[0] != got[100]
    assert connected_components(links.where("a = b")).count() == 0


def test_one_document_of_each_group_stays(spark, texts):
    rows = [(n, t, "src") for n, t in enumerate(texts)] + [(0, None, "src"), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    roots = {r.component_id for r in simhash.near_duplicates(docs.where("doc_id is not null")).collect()}
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(roots)
    assert kept.where("doc_id is null").count() == 1
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_different_texts_with_one_id_all_stay(spark):
    """Made-up texts: two under one id are near copies of each other, a third is not, a fourth copies another document."""
    rnd = random.Random(9)
    first, second, third = (" ".join(rnd.choices("abcdefghijklmnop", k=300)) for _ in range(3))
    rows = [(5, first), (5, first), (5, second), (5, third), (2, third), (7, second), (8, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(map(tuple, simhash.drop_near_duplicates(docs).collect()), key=str)
    assert [r for r in kept if r[0] != 8] == sorted([(2, third), (5, first), (5, second)], key=str) and len(kept) == 4
