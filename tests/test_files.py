"""Listing finished snapshot folders."""

from __future__ import annotations

import os
import tempfile

from panelkit.sources.files import list_files, numbered_subfolders, open_input, ranges


def test_only_finished_numbered_folders_count():
    root = tempfile.mkdtemp(prefix="panelkit-test-snap-")
    for name, done in [("batch=0", True), ("batch=2", True), ("batch=3", False), ("batch=x", True),
                       ("other=1", True)]:
        os.makedirs(os.path.join(root, name))
        if done:
            open(os.path.join(root, name, "_SUCCESS"), "w").close()
    assert numbered_subfolders(root, "batch=") == [0, 2]
    assert numbered_subfolders(root, "batch=", finished=False) == [0, 2, 3]
    assert numbered_subfolders("file:" + root, "batch=") == [0, 2]
    assert numbered_subfolders(os.path.join(root, "missing"), "batch=") == []


def test_ranges_cover_all_records():
    assert ranges(10, 4) == [(0, 4), (4, 8), (8, 10)]
    assert ranges(0, 4) == []


def test_uri_listing_and_reading():
    root = tempfile.mkdtemp(prefix="panelkit-test-uri-")
    with open(os.path.join(root, "part.dbf"), "wb") as fh:
        fh.write(b"0123456789")
    open(os.path.join(root, "note.txt"), "w").close()
    files = list_files("file://" + root, (".dbf",))
    assert files == ["file://" + os.path.join(root, "part.dbf")]
    with open_input(files[0]) as fh:
        fh.seek(3)
        assert fh.read(4) == b"3456"
