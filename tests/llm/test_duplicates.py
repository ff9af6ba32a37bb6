"""Near-duplicate documents, components and repeated passages against brute force."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
import xxhash

from corpus_pipeline import keep_one_of_near_duplicates
from panelkit.llm import passages
from panelkit.llm.components import connected_components
from panelkit.llm.passages import remove_repeated_passages, repeated_passages
from panelkit.llm.simhash import close_fingerprints, fingerprints, near_duplicates
from tests.llm.conftest import words


def _groups(edges):
    """Smallest node that each node reaches."""
    near = defaultdict(set)
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    found = {}
    for start in sorted(near):
        todo = [start] if start not in found else []
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += near[node]
    return found


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(5)
    chain = list(range(100, 160))
    rng.shuffle(chain)
    edges = [*zip(chain, chain[1:]), *[(7, k) for k in range(200, 400)], (9, 8), (8, 9), (5, 5), (-3, 9)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {n: c for n, c in _groups(edges).items() if n != 5}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("piece", [4, 512])
def test_close_fingerprints_connect_all_close_pairs(spark, piece):
    rng = random.Random(2)
    prints = set()
    for _ in range(12):
        centre = rng.getrandbits(64)
        prints |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for _ in range(25)}
    signed = {p: p - (1 << 64) if p >> 63 else p for p in prints}
    rows = spark.createDataFrame([(s,) for s in signed.values()], "fingerprint long")
    links = {(r["a"], r["b"]) for r in close_fingerprints(rows, piece=piece).collect()}
    want = [(signed[a], signed[b]) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 4]
    assert _groups(links) == _groups(want)


def test_near_duplicates_take_odd_rows(make_docs, odd_rows):
    rows = near_duplicates(make_docs(odd_rows)).collect()
    assert len(rows) == len(odd_rows)
    found = {r["doc_id"]: r for r in rows}
    assert found[8]["component_id"] == 1 and found[8]["fingerprint"] == found[1]["fingerprint"]
    assert {found[i]["component_id"] for i in (2, 3, 4)} == {2} and found[2]["fingerprint"] == 0
    assert found[5]["fingerprint"] % (1 << 64) == xxhash.xxh64_intdigest(b"word", 42)
    assert near_duplicates(make_docs([])).count() == 0
    assert fingerprints(make_docs([(1, "One two"), (2, "one\n TWO")])).select("fingerprint").distinct().count() == 1


def test_passages_shared_by_many_documents_are_found_and_kept_once(make_docs, odd_rows):
    passage = words(77, 55)
    holders = [(100 + k, f"{words(1000 + k, 40 + k)} {passage} {words(2000 + k, 30)}") for k in range(30)]
    edited = passage.split()
    edited[27] = "changed"
    holders.append((200, f"{words(5, 30)} {' '.join(edited)} {words(6, 30)}"))
    clean = [(300 + k, words(3000 + k, 200)) for k in range(20)]
    docs = make_docs(holders + clean + odd_rows)
    found = repeated_passages(docs).collect()
    named = {r["doc_id"] for r in found} | {r["source_id"] for r in found}
    assert {i for i, _ in holders} | {1, 8} <= named
    assert not named & {i for i, _ in clean}
    texts = {i: (t or "").split() for i, t in holders}
    for r in found:
        if r["doc_id"] in range(100, 130):
            assert set(passage.split()) <= set(texts[r["doc_id"]][r["start"]:r["end"]])

    left = remove_repeated_passages(docs)
    assert left.columns == docs.columns
    rows = left.collect()
    assert sum(passage in (r["text"] or "") for r in rows) == 1
    kept = {r["doc_id"]: r["text"] for r in rows}
    assert all(kept[i] == t for i, t in clean) and kept[2] is None and kept[3] == ""
    assert repeated_passages(make_docs([])).count() == 0


def _between(seed, passage):
    return f"{words(seed, 40)} {passage} {words(seed + 1, 40)}"


def _replaced(passage, at, *new):
    text = passage.split()
    return " ".join([*text[:at], *new, *text[at + len(new):]])


def test_every_passage_with_one_changed_word_is_found(make_docs):
    rows = []
    for k in range(120):
        passage = words(10_000 + k, 50)
        rows += [(2 * k, _between(20_000 + 4 * k, passage)), (2 * k + 1, _between(20_002 + 4 * k, _replaced(passage, 5 + k % 40, "changed")))]
    found = {frozenset((r["doc_id"], r["source_id"])) for r in repeated_passages(make_docs(rows)).collect()}
    assert found == {frozenset((2 * k, 2 * k + 1)) for k in range(120)}


def test_passages_are_found_beside_documents_that_hold_only_a_part(make_docs):
    rows = []
    for k in range(40):
        passage = words(30_000 + k, 50)
        part = " ".join(passage.split()[:40])
        rows += [(10 * k + j, _between(40_000 + 20 * k + 2 * j, part if j < 6 else passage)) for j in range(8)]
    found = {frozenset((r["doc_id"], r["source_id"])) for r in repeated_passages(make_docs(rows)).collect()}
    assert found == {frozenset((10 * k + 6, 10 * k + 7)) for k in range(40)}


def test_steps_do_not_grow_with_the_documents_that_share_a_line(make_docs, monkeypatch):
    line = words(88, 9)
    rows = [(k, f"{line} {words(80_000 + k, 60)}") for k in range(60)]
    steps, stored = [], passages._stored
    monkeypatch.setattr(passages, "_stored", lambda rows, path: steps.append(path) or stored(rows, path))
    assert repeated_passages(make_docs(rows)).isEmpty()
    assert len(steps) <= 20


def test_all_copies_inside_documents_are_cut_but_one(make_docs):
    passage = words(77, 60)
    rows = [(k, f"{_between(50_000 + 4 * k, passage)} {_between(50_002 + 4 * k, passage)}") for k in range(5)]
    left = remove_repeated_passages(make_docs(rows)).collect()
    assert len(left) == 5 and sum(r["text"].count(passage) for r in left) == 1


def test_passages_with_replaced_phrases_are_found(make_docs):
    rows = []
    for k in range(40):
        passage = words(60_000 + k, 100)
        phrase = ("some", "other", "phrase")[:1 + k % 3]
        rows += [(2 * k, _between(70_000 + 4 * k, passage)), (2 * k + 1, _between(70_002 + 4 * k, _replaced(passage, 48, *phrase)))]
    found = repeated_passages(make_docs(rows)).collect()
    assert {frozenset((r["doc_id"], r["source_id"])) for r in found} == {frozenset((2 * k, 2 * k + 1)) for k in range(40)}
    assert all(r["start"] <= 40 and r["end"] >= 140 for r in found)


def test_one_row_stays_of_copies_with_null_or_repeated_ids(spark, make_docs):
    a, b, c = words(1, 80), words(2, 80), words(3, 80)
    docs = make_docs([(None, a), (None, a), (5, b), (5, b), (5, b), (None, b), (7, c), (6, c), (5, words(4, 80))])
    left = keep_one_of_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in left.collect()) == sorted([(0, a), (5, b), (6, c), (5, words(4, 80))])
