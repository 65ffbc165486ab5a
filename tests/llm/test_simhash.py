"""SimHash fingerprints and their links against plain versions."""

import random

import numpy as np
import xxhash

from marquee.llm import simhash
from marquee.llm.gray_index import GrayIndex, gray_rank
from tests.llm.test_text_operators import ODD, prose


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_groups(bits, most=4):
    """For every fingerprint the first one that links lead to."""
    group = list(range(len(bits)))
    moved = True
    while moved:
        moved = False
        for i, a in enumerate(bits):
            low = min(group[j] for j, b in enumerate(bits) if (a ^ b).bit_count() <= most)
            moved |= low < group[i]
            group[i] = low
    return group


def near(draw, n, centres, flips):
    some = [draw.getrandbits(64) for _ in range(centres)]
    bits = [draw.choice(some) for _ in range(n)]
    for _ in range(flips):
        bits = [b ^ (1 << draw.randrange(64)) for b in bits]
    return bits


def test_index_joins_what_a_plain_comparison_joins():
    draw = random.Random(2)
    for turn in range(60):
        bits = np.array(near(draw, draw.randrange(1, 120), draw.randrange(1, 5), turn % 9), np.uint64)
        bits = bits[np.argsort(gray_rank(bits), kind="stable")]
        got = GrayIndex(bits, np.zeros(len(bits), np.int64)).link(np.arange(len(bits)), 4)
        assert got.tolist() == plain_groups(bits.tolist())


def test_places_cut_into_blocks_lose_no_link(spark, monkeypatch):
    draw = random.Random(6)
    bits = sorted({b - (1 << 64) if b >> 63 else b for b in near(draw, 250, 3, 7)})
    distinct = spark.createDataFrame([(b,) for b in bits], "bits bigint")
    want = plain_groups([b % (1 << 64) for b in bits])
    for rows in (50_000, 25):
        monkeypatch.setattr(simhash, "BLOCK_ROWS", rows)
        found = {r["bits"]: r["group"] for r in simhash.similar_fingerprints(distinct).collect()}
        assert [found.get(b, b) for b in bits] == [bits[g] for g in want]


def test_documents_get_the_smallest_linked_id(spark, documents):
    long = prose(1, 400)
    texts = [*ODD, long, long.upper(), long + " more", prose(2, 50), "É one two", "é one two", None]
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.fingerprint_components(documents(texts)).collect()}
    bits = [plain_fingerprint(t) for t in texts]
    assert got == {i: (f"{b:016x}", g) for i, (b, g) in enumerate(zip(bits, plain_groups(bits)))}


def test_documents_without_id_and_empty_tables(spark):
    schema = "doc_id bigint, text string, bits string, group string"
    rows = spark.createDataFrame([(None, "a b", "", ""), (5, "a b", "", ""), (None, "c d e", "", ""), (5, "a b", "", "")], schema)
    got = [(r["doc_id"], r["component_id"]) for r in simhash.fingerprint_components(rows).collect()]
    assert sorted(got, key=str) == [(5, 5), (5, 5), (None, 5), (None, None)]
    assert simhash.fingerprint_components(rows.limit(0)).count() == 0
