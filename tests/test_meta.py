"""Driver-side metadata files."""

import os
import tempfile

import pytest

from taxilake.sources import meta


def test_write_read_list_and_refuse_overwrite():
    root = tempfile.mkdtemp(prefix="meta-")
    meta.write_json(f"{root}/_log/000000000001.json", {"version": 1})
    meta.write_json(f"file:{root}/_log/000000000002.json", {"version": 2})
    assert meta.read_json(f"{root}/_log/000000000002.json") == {"version": 2}
    assert meta.read_json(f"{root}/_log/000000000003.json") is None
    assert meta.list_names(f"{root}/_log", ".json") == ["000000000001.json", "000000000002.json"]
    with pytest.raises(FileExistsError):
        meta.write_json(f"{root}/_log/000000000001.json", {"version": 9})
    assert meta.read_json(f"{root}/_log/000000000001.json") == {"version": 1}
    # No temporary files are left behind, and hidden names are not listed.
    assert sorted(os.listdir(f"{root}/_log")) == ["000000000001.json", "000000000002.json"]


def test_list_files_sees_hidden_and_empty_files():
    root = tempfile.mkdtemp(prefix="meta-")
    for name, body in (("a.csv", "x\n"), ("_b.csv", "y\n"), ("empty.csv", "")):
        with open(os.path.join(root, name), "w") as fh:
            fh.write(body)
    os.makedirs(os.path.join(root, "sub"))
    with open(os.path.join(root, "sub", "c.csv"), "w") as fh:
        fh.write("z\n")
    assert [f[0] for f in meta.list_files(root)] == ["_b.csv", "a.csv", "empty.csv"]
    assert "sub/c.csv" in [f[0] for f in meta.list_files(root, recursive=True)]
    assert meta.is_dir(root) and not meta.is_dir(os.path.join(root, "a.csv"))
