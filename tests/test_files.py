"""Files by URI: resumed downloads and complete writes. Web answers are made up for the tests."""

from __future__ import annotations

import os
import urllib.request

import pytest
from pyarrow import fs

from dyadspark.sinks import files
from web import Web


@pytest.fixture()
def shop(scratch, monkeypatch):
    """A file system under the made-up scheme ``shop://``."""
    os.makedirs(f"{scratch}/store")
    monkeypatch.setattr(files, "_connect", lambda store: (fs.SubTreeFileSystem(f"{scratch}/store", fs.LocalFileSystem()), ""))
    return f"{scratch}/store"


def test_same_files_on_every_file_system(scratch, shop):
    for base, folder in ((scratch, scratch), (f"file://{scratch}/b%20c", f"{scratch}/b c"), ("shop://any", shop)):
        assert files.atomic_write_parts(f"{base}/x/y.gz", [b"one", b"two"]) == 6
        assert files.atomic_write(f"{base}/x/y.gz", b"three") == 5
        with open(f"{folder}/x/y.gz", "rb") as f:
            assert f.read() == b"three"
        with files.open_source(f"{base}/x/y.gz", 2) as f:
            assert f.read() == b"ree"
        assert os.listdir(f"{folder}/x") == ["y.gz"]


def test_a_failed_write_leaves_the_old_file(scratch):
    def broken():
        yield b"half"
        raise OSError("lost")
    files.atomic_write(f"{scratch}/a", b"old")
    with pytest.raises(OSError, match="lost"):
        files.atomic_write_parts(f"{scratch}/a", broken())
    assert os.listdir(scratch) == ["a"] and open(f"{scratch}/a", "rb").read() == b"old"


def test_a_stopped_download_goes_on(scratch, monkeypatch):
    web = Web(bytes(range(250)) * 4, limit=730)
    monkeypatch.setattr(urllib.request, "urlopen", web)
    with pytest.raises(EOFError):
        files.download("https://made.up/shard", f"{scratch}/shard", piece_bytes=300)
    assert not os.path.exists(f"{scratch}/shard")
    web.limit, web.asked = 10_000, []
    assert files.download("https://made.up/shard", f"{scratch}/shard", piece_bytes=300) == 1000
    assert open(f"{scratch}/shard", "rb").read() == web.data
    assert [low for method, low in web.asked if method == "GET"] == [600, 900]


def test_a_server_without_ranges(scratch, monkeypatch):
    web = Web(b"0123456789" * 9, limit=10_000, ranges=False)
    monkeypatch.setattr(urllib.request, "urlopen", web)
    files.download("https://made.up/shard", f"{scratch}/shard", piece_bytes=40)
    assert open(f"{scratch}/shard", "rb").read() == web.data
