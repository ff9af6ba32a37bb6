"""Fill-in-middle rearrangement against plain string work, and its exact round trip."""

from __future__ import annotations

import hashlib
import re

from panelkit.llm.middle_filling import fill_in_middle, restore_texts

# Made-up texts with sentinels, white space of all kinds, and characters of several bytes.
_ODD = [(20, "<P> is a mark"), (21, "a<M>"), (22, " \n"), (23, " é ß 中文\t\tend \r\n"), (24, "x"), (25, "  lead and trail  ")]


def _plain_version(i, text, seed=42):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    key = hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()
    h = [int(key[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted(v % (len(units) + 1) for v in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return i, len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return i, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return i, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts_match_string_slices_and_restore_exactly(make_docs, odd_rows):
    rows = odd_rows + _ODD + [(100 + k, f"one two{k}\nthree  é中{k} four ") for k in range(60)]
    found = restore_texts(fill_in_middle(make_docs(rows))).collect()
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    want = [_plain_version(i, t) for i, t in rows]
    assert {w[2] for w in want} == {"plain", "spm", "psm"}
    assert sorted(map(repr, ((r["doc_id"], r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) for r in found))) \
        == sorted(map(repr, want))
    assert all(r["output_sha256"] == sha(r["output"]) and r["restored_sha256"] == sha(r["restored"]) for r in found)
    assert sorted((str(r["doc_id"]), r["restored"]) for r in found) == sorted((str(i), t or "") for i, t in rows)


def test_empty_table(make_docs):
    assert restore_texts(fill_in_middle(make_docs([]))).count() == 0
