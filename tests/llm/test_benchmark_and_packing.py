"""Decontamination and packing against brute force, tokenisation against the tokenizer itself."""

from __future__ import annotations

import bisect
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from panelkit.llm.decontamination import find_contamination
from panelkit.llm.packing import pack, plan_packing, token_pieces
from panelkit.llm.textbytes import text_slices
from panelkit.llm.tokenization import Encoder
from tests.llm.conftest import words

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.isfile(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer")


def test_contamination_matches_brute_force(spark, make_docs, odd_rows):
    item = words(50, 30)
    items = [("b", item), ("a", item[:90]), (None, words(51, 12)), ("short", "Lone Pair"), ("one", "solitaire"), ("e", ""), ("n", None)]
    docs = odd_rows + [(20, f"{words(60, 5)}, {item.upper()}! {item}"), (21, f"x lone-pair y {words(51, 12)}"),
                       (22, "lone x pair"), (23, " ".join(item.split()[:9])), (24, "a solitaire")]
    found = find_contamination(make_docs(docs), spark.createDataFrame(items, "item_id string, text string")).collect()
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    windows = {}
    for name, text in items:
        w = cut(text)
        n = min(10, len(w))
        for i in range(len(w) - n + 1) if n else ():
            windows.setdefault(tuple(w[i:i + n]), set()).add(name)
    want = []
    for i, text in docs:
        w, hit, names = cut(text), set(), set()
        for window, of in windows.items():
            if window[0] in w:
                for k in range(len(w) - len(window) + 1):
                    if tuple(w[k:k + len(window)]) == window:
                        hit |= set(range(k, k + len(window)))
                        names |= of
        want.append((str(i), len(w), len(hit), sorted(n for n in names if n)))
    assert sorted((str(r["doc_id"]), r["n_words"], r["n_hit"], r["item_ids"]) for r in found) == sorted(want)
    assert all(r["n_hit"] == sum(s["end"] - s["start"] for s in r["spans"]) for r in found)


def test_contamination_of_empty_tables(spark, make_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r["n_hit"] for r in find_contamination(make_docs([(1, "some words")]), none).collect()] == [0]
    assert find_contamination(make_docs([]), none).count() == 0


@needs_tokenizer
def test_encoder_equals_the_tokenizer():
    from tokenizers import Tokenizer

    with open(TOKENIZER, encoding="utf-8") as file:
        definition = file.read()
    plain, encoder = Tokenizer.from_str(definition), Encoder(definition)
    rng = random.Random(3)
    texts = ["", " ", "x<|endoftext|> y", "中文 é  a b", *("".join(rng.choice(" \n\tab1,'sé") for _ in range(rng.randrange(40))) for _ in range(3000))]
    got = []
    for _, _, data, offsets in text_slices(pa.array(texts), 2000):
        ids, bounds = encoder.encode(data, offsets)
        got += [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]
    assert got == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def _best_fit(lengths: list[int]) -> int:
    """Sequences that piece-by-piece best fit needs, longest pieces first."""
    gaps: list[int] = []
    for length in sorted(lengths, reverse=True):
        at = bisect.bisect_left(gaps, length)
        bisect.insort(gaps, (gaps.pop(at) if at < len(gaps) else 1024) - length)
    return len(gaps)


def test_plans_use_the_stock_and_waste_little():
    rng = random.Random(4)
    for counts in ({}, {1024: 3}, {1: 5}, {512: 7}, {600: 10, 424: 4, 212: 12}, {rng.randint(1, 1024): rng.randint(1, 50) for _ in range(300)}):
        plan = plan_packing(counts)
        used = {}
        for times, pattern in plan.patterns:
            assert times > 0 and sum(x * k for x, k in pattern.items()) <= 1024
            for x, k in pattern.items():
                used[x] = used.get(x, 0) + times * k
        assert used == counts
        assert plan.n_sequences <= _best_fit([x for x, k in counts.items() for _ in range(k)])


@needs_tokenizer
def test_packed_pieces_stand_without_gaps(make_docs, odd_rows):
    packed = pack(token_pieces(make_docs(odd_rows), TOKENIZER)).toPandas()
    packed = packed.sort_values(["sequence_id", "offset"])
    assert ((packed.groupby("sequence_id")["length"].cumsum() - packed["length"]) == packed["offset"]).all()
    assert packed.groupby("sequence_id")["length"].sum().max() <= 1024
    assert (packed["token_ids"].map(len) == 4 * packed["length"]).all()
    empty = packed[packed["doc_id"].isin([2, 3])]
    assert [np.frombuffer(t, "<u4").tolist() for t in empty["token_ids"]] == [[2], [2]]
    long = packed[packed["doc_id"] == 7].sort_values("piece")
    assert (long["length"].iloc[1:] == 1024).all() and len(long) > 100
    assert pack(token_pieces(make_docs([]), TOKENIZER)).count() == 0
