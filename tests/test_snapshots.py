"""Snapshot jobs checked against a plain-Python reading of the same files."""

import csv
import io
from collections import Counter

import duckdb
import pyarrow as pa
import pytest

from freshet.functions import csv_text
from freshet.functions.csv_text import csv_records
from freshet.functions.columns import NA_TOKENS
from freshet.functions.csv_text import split_records
from freshet.plans import snapshots as S
from freshet.sources.ledger_store import read_ledger
from freshet.sources.snapshots import LISTING_COLUMNS, SNAPSHOT_COLUMNS, read_snapshot_file
from freshet.sources.tables import Tables


def files(root):
    con = duckdb.connect()
    return con.execute(
        f"SELECT file_id, folder, file_name, modified_at, content "
        f"FROM '{root}/snapshot_files.parquet'").fetchall()


def read_file(content):
    """(status, header, rows as dicts) by the standard library alone."""
    if content == "":
        return "empty", [], []
    recs = [r for r in csv.reader(io.StringIO(content, newline="")) if r]
    header, data = recs[0], recs[1:]
    if any(len(r) > len(header) for r in data):
        return "malformed", header, []
    rows = [{h: (None if (v in NA_TOKENS) else v) for h, v in zip(header, r)} for r in data]
    return ("ok" if "job_url" in header else "no_key"), header, rows


def project(rows, cols):
    return [tuple(r.get(c) for c in cols) for r in rows]


@pytest.fixture(params=["sf_mid", "odd_root", "sf_small"])
def root(request):
    return request.getfixturevalue(request.param)


def test_file_status(spark, root):
    got = {r.file_id: (r.status, r.data_rows, r.url_keys)
           for r in S.snapshot_file_status(spark, root).collect()}
    for fid, _, _, _, content in files(root):
        st, _, rows = read_file(content)
        keys = len({r["job_url"] for r in rows if r.get("job_url") is not None})
        want = (st, len(rows), keys) if st == "ok" else (st, None, None)
        assert got[fid] == want


def test_scan_and_concat(spark, root):
    scan, concat, listing = Counter(), Counter(), Counter()
    for fid, folder, name, _, content in files(root):
        st, header, rows = read_file(content)
        if st in ("empty", "malformed"):
            continue
        for r in project(rows, (*SNAPSHOT_COLUMNS, "url")):
            concat[(fid, *r)] += 1
        if folder == "data/raw" and st == "ok":
            for r in project(rows, SNAPSHOT_COLUMNS):
                scan[(fid, name, *r)] += 1
        if folder == "data/output" and all(c in header for c in LISTING_COLUMNS):
            for r in project(rows, LISTING_COLUMNS):
                listing[(fid, *r)] += 1
    assert Counter(tuple(r) for r in S.scan_snapshot_rows(spark, root).collect()) == scan
    assert Counter(tuple(r) for r in S.concat_results(spark, root).collect()) == concat
    assert Counter(tuple(r) for r in S.listing_all_new(spark, root).collect()) == listing


def test_rebuild_and_breakdown(spark, root):
    con = duckdb.connect()
    seed = {r[0] for r in con.execute(
        f"SELECT job_url FROM '{root}/seen_ledger.parquet' WHERE job_url IS NOT NULL").fetchall()}
    keys, per_file = set(), {}
    for fid, folder, _, _, content in files(root):
        st, _, rows = read_file(content)
        if folder == "data/raw" and st == "ok":
            ks = {r["job_url"] for r in rows if r["job_url"] is not None}
            per_file[fid] = len(ks)
            keys |= ks
    assert {r.job_url for r in S.rebuild_seen_ledger(spark, root).collect()} == keys | seed
    got = {(r.kind, r.file_id): r.url_keys for r in S.source_breakdown(spark, root).collect()}
    want = {("file", f): n for f, n in per_file.items()}
    want.update({("ledger", None): len(seed), ("all_files", None): len(keys),
                 ("total", None): len(keys | seed)})
    assert got == want


def test_filter_latest_raw(spark, root):
    con = duckdb.connect()
    seed = {r[0] for r in con.execute(
        f"SELECT job_url FROM '{root}/seen_ledger.parquet' WHERE job_url IS NOT NULL").fetchall()}
    raw = [f for f in files(root) if f[1] == "data/raw" and f[4] != ""]
    latest = max(raw, key=lambda f: (f[3], f[0]))
    st, _, rows = read_file(latest[4])
    assert st == "ok"
    want = Counter(r for r in project(rows, SNAPSHOT_COLUMNS) if r[1] is None or r[1] not in seed)
    got = Counter(tuple(r) for r in S.filter_latest_raw(spark, root).collect())
    assert got == want


def test_named_file_errors(spark, sf_small):
    with pytest.raises(FileNotFoundError):
        S.filter_named_raw(spark, sf_small, file_id=10_000)
    with pytest.raises(ValueError):
        S.view_named_new(spark, sf_small, file_id=2)


def test_split_records_keeps_text():
    # Made-up CSV text with the awkward cases: quotes, newline, backslash, spaces.
    text = 'a,b,a\n" x, ""q"" ",\\\\path\\n, z \n\n"multi\nline",NA,\n'
    assert split_records(text) == [["a", "b", "a.1"], [' x, "q" ', "\\\\path\\n", " z "],
                                   ["multi\nline", "NA", ""]]


def test_byte_order_mark_and_crlf():
    # Made-up file text saved with a byte-order mark and Windows line ends.
    text = '\ufeffjob_url,title\r\nu1,"a\r\nb"\r\n'
    assert split_records(text) == [["job_url", "title"], ["u1", "a\r\nb"]]


@pytest.mark.parametrize("scale", ["sf_mid", "odd_root"])
def test_round_trip_is_lossless(spark, request, scale):
    where = request.getfixturevalue(scale)
    back = S.snapshot_csv_round_trip(spark, where)
    con = duckdb.connect()
    cols = ", ".join(S.ROUND_TRIP_COLUMNS)
    want = Counter(tuple(None if v == "" else v for v in r) for r in con.execute(
        f"SELECT {cols} FROM '{where}/job_postings.parquet'").fetchall())
    got = Counter(tuple(r) for r in back.collect())
    assert got == want


def test_read_files_and_ledgers_from_storage(spark, tmp_path):
    # Made-up snapshot files: reordered header, an NA token, a quoted newline.
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "jobs_24h_2026-01-01_00-00.csv").write_text(
        'title,job_url\n"Data ""Lead""",u1\nN/A,"u2\nx"\n')
    rows = read_snapshot_file(spark, str(tmp_path / "raw" / "jobs_24h_2026-01-01_00-00.csv"),
                              columns=("job_url", "title")).collect()
    assert sorted((r.job_url, r.title) for r in rows) == [("u1", 'Data "Lead"'), ("u2\nx", None)]
    with pytest.raises(FileNotFoundError):
        read_snapshot_file(spark, str(tmp_path / "raw" / "missing.csv"))
    assert read_ledger(spark, str(tmp_path / "no-ledger"), required=False).count() == 0
    with pytest.raises(Exception):
        read_ledger(spark, str(tmp_path / "no-ledger"), required=True)


def test_a_field_of_any_length_comes_through(spark):
    long = "x" * 200_000
    row = spark.createDataFrame([(f'job_url,description\nu,"{long}"\n',)], "content string")
    assert row.select(csv_records("content").alias("r")).first()["r"][1] == ["u", long]


def test_records_of_many_files_come_a_few_at_a_time(monkeypatch):
    monkeypatch.setattr(csv_text, "CHARACTERS", 50)
    monkeypatch.setattr(csv_text, "FIELDS", 3)
    # Made-up file texts: quoted line ends, blank lines, no text, an empty file, single line ends of each kind.
    texts = ['job_url,title\nu1,"a\r\nb"\n\nu2,"c, ""d""\n"\n', None, "", "job_url\ru1\ru2", "a,a\r\n1,2\r\n,"] * 4
    parts = list(csv_text.split_batches([pa.array(texts), pa.array([], pa.string()), pa.array(texts[:1])]))
    assert len(parts) > 4 and max(len(p) for p in parts) < len(texts)
    assert [r for p in parts for r in p.to_pylist()] == [split_records(t) for t in [*texts, texts[0]]]


def test_scan_parses_every_file_once(spark, sf_small, capsys):
    S.scan_snapshot_rows(spark, sf_small).explain()
    assert capsys.readouterr().out.count("EvalPython") == 1


def test_ledger_rebuild_parses_only_raw_files_and_once(spark, sf_small, capsys):
    S.rebuilt_keys(Tables(spark, sf_small)).explain()
    plan = capsys.readouterr().out
    parsing = plan.index("EvalPython")
    assert plan.count("EvalPython") == 1 and S.snap.RAW_FOLDER in plan[parsing:]
