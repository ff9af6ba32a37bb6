"""Archives by exact round trip, main text by pages with known articles (all made up)."""

from __future__ import annotations

import hashlib
import io

import pytest

from panelkit.llm.warc import WarcFormatError, read_chunks, read_warc, record_table, write_warc
from panelkit.llm.wrappers import extract_main_text
from tests.llm.conftest import words


def _pages(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], "page_id long, url string, html string, host string, text string")


def test_archives_return_every_payload(spark, scratch):
    shared = "same " * 40
    rows = [(3, "http://a/3", shared), (1, "http://a/1", shared), (2, None, shared), (4, "http://a/4", "tiny"), (5, "u\r\nv", "tiny"),
            (6, "http://a/6", None), (7, "http://a/7", "é" * 5000 + "\r\n\r\nWARC/1.1\r\n")]
    write_warc(record_table(_pages(spark, rows), chunk_bytes=999), f"{scratch}/w", "2024-01-01T00:00:00Z", file_bytes=4000)
    chunks = read_warc(spark, f"{scratch}/w", chunk_bytes=700).toPandas().sort_values(["record_id", "chunk_no"])
    for page, _, html in rows:
        own, data = chunks[chunks["record_id"] == str(page)], (html or "").encode()
        last = own[own["is_last"]].iloc[0]
        assert (last["payload_length"], last["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        revisit = page in (2, 3)
        assert last["record_type"] == ("revisit" if revisit else "response") and (last["refers_to"] == "1") == revisit
        assert b"".join(own["payload"]) == (b"" if revisit else data)
    write_warc(record_table(_pages(spark, [])), f"{scratch}/none", "2024-01-01T00:00:00Z")
    assert read_warc(spark, f"{scratch}/none").count() == 0


def test_cut_archives_are_rejected():
    from panelkit.llm.warc import _Lines, _head

    row = {"record_id": "1", "record_type": "response", "target_uri": None, "refers_to": None, "payload_length": 5,
           "payload_digest": hashlib.sha256(b"hello").hexdigest()}
    whole = _head(row, "2024-01-01T00:00:00Z") + b"hello\r\n\r\n"
    assert [r["payload"] for r in read_chunks(_Lines(io.BytesIO(whole)), "w", 2)] == [b"he", b"ll", b"o"]
    for broken in (whole[:-6], whole.replace(b"hello", b"jello"), b"x" + whole):
        with pytest.raises(WarcFormatError):
            list(read_chunks(_Lines(io.BytesIO(broken)), "w"))


def _plain(k: int) -> tuple[str, str]:
    """A page without an article element; its notice is the same on every page."""
    parts = [words(10 * k + j, 25 + 3 * j) for j in range(1 + k % 4)]
    body = "".join(f"<p>{p[:20]}<b>{p[20:]}</b>" for p in parts)
    html = (f"<html><body><div class='top'><ul><li><a href=/>{words(k, 1)}</a></ul></div><div class=wrap><div class=story><h2>T&amp;{k}</h2>{body}"
            f"<p>Please read our house rules before you write to us.</p></div><div id='comments'><p>{words(k + 900, 30)}</div></div>"
            f"<footer>{words(k + 500, 9)}</footer><script>var a='<p>no</p>';</script></body></html>")
    return html, "\n\n".join([f"T&{k}", *parts])


def _article(k: int) -> tuple[str, str]:
    text = words(k, 40)
    return (f"<title>t</title><nav><a>{text[:9]}</a></nav><article><header><h1>Head {k}</h1></header><p>a<br>{k}  &eacute;<p>{text}"
            f"<aside>more</aside></article><form>q</form>"), f"Head {k}\n\na {k} é\n\n{text}"


def test_main_text_of_known_pages(spark):
    rows, want = [], {}
    for k in range(40):
        for base, host, make in ((0, "plain.example", _plain), (1000, "news.example", _article)):
            html, want[base + k] = make(k)
            rows.append((base + k, f"http://{host}/{k}", html))
    rows += [(5000, "http://lone.example/", _article(3)[0]), (5001, None, None), (5002, "no url", ""), (5003, "http://lone.example/x", "<p>open"), rows[0]]
    want |= {5000: _article(3)[1], 5001: "", 5002: "", 5003: "open"}
    found = extract_main_text(_pages(spark, rows)).collect()
    assert len(found) == len(rows)
    assert {r["page_id"]: r["text"] for r in found} == want
    assert extract_main_text(_pages(spark, [])).count() == 0


def test_headline_and_lead_beside_a_long_list_are_kept(spark):
    rows, want = [], {}
    for k in range(30):
        items = [f"entry {k} {j} with a good many words in it" for j in range(30)]
        listed = "".join(f"<li>{i}</li>" for i in items)
        rows.append((k, f"http://lists.example/{k}", f"<body><nav>Home</nav><div><h1>Title {k}</h1><p>Lead {k}</p><ul>{listed}</ul></div></body>"))
        want[k] = "\n\n".join([f"Title {k}", f"Lead {k}", *items])
    rows.append((100, "http://alone.example/", rows[0][2]))
    want[100] = want[0]
    assert {r["page_id"]: r["text"] for r in extract_main_text(_pages(spark, rows)).collect()} == want
