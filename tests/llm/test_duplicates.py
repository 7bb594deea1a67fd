"""Exact and near duplicates, components and repeated passages, against brute force on small rows."""

import hashlib
import random
from collections import Counter

import pytest

from agency_metrics.llm import exact_dedup, repeated_passages, simhash
from agency_metrics.llm.components import components

LONG = " ".join(f"w{i * 7919 % 10007}" for i in range(400))
ROWS = [(5, "same", "x"), (9, "same", "y"), (9, "same", "y"), (None, "same", None), (1, None, "z"), (2, "", None), (3, "other", "x"), (4, LONG, "q")]
SCHEMA = "doc_id bigint, text string, keep_id string"  # a further column with a name the result uses


def test_exact_duplicates_keep_one_row_of_each_text(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    found = exact_dedup.exact_duplicates(docs).collect()
    assert len(found) == len(ROWS)
    assert sorted((r.keep_id, r.group_size) for r in found if r.kept) == [(2, 2), (3, 1), (4, 1), (9, 4)]
    assert {r.text_sha256 for r in found if r.keep_id == 2} == {hashlib.sha256(b"").hexdigest()}
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 9]
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_frequent_texts_take_the_same_decision_as_others(spark):
    docs = spark.createDataFrame([(i, "often" if i % 3 else f"t{i % 30}") for i in range(600)], "doc_id bigint, text string")
    rows = lambda share: Counter(map(tuple, exact_dedup.exact_duplicates(docs, share=share).collect()))
    assert rows(0.1) == rows(0.9)


def test_components_match_union_find(spark):
    random.seed(3)
    links = [(i, i + 1) for i in range(40)] + [(random.randrange(100, 200), random.randrange(100, 200)) for _ in range(60)]
    parent = {n: n for link in links for n in link}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {n: root(n) for n in parent if any(n in link and link[0] != link[1] for link in links)}


def test_links_connect_all_fingerprints_within_three_bits(spark):
    random.seed(5)
    base = [random.getrandbits(63) for _ in range(30)]
    prints = sorted({b ^ sum(1 << i for i in random.sample(range(63), k)) for b in base for k in (0, 1, 2, 3, 5, 6)})
    found = simhash.links(spark.createDataFrame([(p,) for p in prints], "bits bigint")).collect()
    assert all((r.a ^ r.b).bit_count() <= 3 for r in found)
    reach = {p: {p} for p in prints}
    for r in found:
        joined = reach[r.a] | reach[r.b]
        for p in joined:
            reach[p] = joined
    assert all(b in reach[a] for a in prints for b in prints if (a ^ b).bit_count() <= 3)


def test_near_duplicates_of_odd_rows(spark):
    docs = spark.createDataFrame([*ROWS, (7, " \t", "x"), (8, LONG.upper() + " ", None), (6, "Same", None)], SCHEMA)
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert {(4, 4), (8, 4), (6, 5), (None, 5), (1, 1), (2, 1), (7, 1), (3, 3)} <= found
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {None, 1, 3, 4, 5}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_an_id_with_two_texts_keeps_its_own_group(spark):
    copy = LONG.replace("w0 ", "W0 ")
    docs = spark.createDataFrame([(3, LONG), (5, copy), (5, "quite another text with words of its own"), (6, copy)], "doc_id bigint, text string")
    assert sorted(r.doc_id for r in simhash.drop_near_duplicates(docs).collect()) == [3, 5, 5]


def _brute(docs, length):
    seen = Counter(b[i:i + length] for _, b in docs for i in range(len(b) - length + 1))
    for doc, b in docs:
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        yield doc, len(b), sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1])), bytes(x for x, g in zip(b, gone) if not g)


@pytest.mark.parametrize("block_bytes", [repeated_passages.BLOCK_BYTES, 64])
def test_repeated_passages_match_brute_force(spark, block_bytes):
    random.seed(11)
    parts = ["".join(random.choices("abcé ", k=random.randrange(5, 90))) for _ in range(12)] + ["ab" * 60, "a" * 50]
    rows = [(i, "".join(random.choices(parts, k=random.randrange(0, 5)))) for i in range(60)] + [(None, None), (3, "x"), (3, "x"), (7, parts[0] * 9)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = Counter((r.doc_id, r.n_bytes, r.runs, bytes(r.kept)) for r in repeated_passages.remove_repeats(docs, length=40, block_bytes=block_bytes).collect())
    assert got == Counter(_brute([(i, (t or "").encode()) for i, t in rows], 40))
    assert repeated_passages.remove_repeats(docs.limit(0)).count() == 0


def test_repeated_passages_move_texts_once_and_bring_nothing_to_the_driver(spark):
    docs = spark.createDataFrame([(2**60 + 1, LONG), (None, LONG + "x"), (3, "y")], "doc_id bigint, text string")
    found = repeated_passages.remove_repeats(docs)
    assert {(r.doc_id, r.runs, bytes(r.kept)) for r in found.collect()} == {(2**60 + 1, 1, b""), (None, 1, b"x"), (3, 0, b"y")}
    plan = found._jdf.queryExecution().executedPlan().toString()
    final = plan.split("== Initial Plan ==")[0]
    assert final.count("ReusedExchange") == 3 and "Broadcast" not in plan
