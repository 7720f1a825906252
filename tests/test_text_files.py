"""Loading folders of files and keeping tables that later runs replace."""

from __future__ import annotations

import gzip

import pytest

from graphloom.plans.corpus import import_corpus_folder, write_corpus_report


def _write(path, data: bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(data) if path.suffix == ".gz" else data)


@pytest.mark.parametrize("split_bytes", ["700b", "4000b", "128m"])
def test_line_numbers_do_not_depend_on_splits(spark, tmp_path, split_bytes):
    # Made-up lines: edges between comments, blank lines, a lone carriage return and malformed ones.
    lines = [["# note", "", f"{i} {i + 1}\r", "12", f"{i}\t7 x", "1 2\r3 4", "a b"][i % 7] for i in range(600)]
    body = "\n".join(lines).encode()
    names = ["web/a b+c%20é=1.txt", "web/deep/er/x.txt.gz", "x.txt.bak"]
    for name in names:
        _write(tmp_path / "in" / name, body)
    _write(tmp_path / "in" / "empty.txt", b"")
    _write(tmp_path / "in" / "other.csv", b"1 2\n")
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, split_bytes)
    try:
        edges = import_corpus_folder(spark, str(tmp_path / "in"), str(tmp_path / "out"))
        got = {tuple(r) for r in edges.collect()}
    finally:
        spark.conf.set(setting, before)
    want = set()
    for pos, line in enumerate(lines, 1):
        kind, i = (pos - 1) % 7, pos - 1
        if kind in (2, 4):
            want |= {(name, pos, i, i + 1 if kind == 2 else 7) for name in names}
    assert got == want and edges.count() == len(want)
    rejects = spark.read.parquet(str(tmp_path / "out" / "rejects")).where("graph_id = 'x.txt.bak'").collect()
    assert {(r.pos, r.line, r.reason) for r in rejects} == {
        (i + 1, lines[i], "fields" if i % 7 == 3 else "number") for i in range(600) if i % 7 in (3, 5, 6)
    }
