"""Zipped archives: a round trip through real ZIP files equals the records written."""

from __future__ import annotations

import zipfile

from pyspark.sql import functions as F

from eventlake.jobs import context
from eventlake.operators.feeds import parse_records
from eventlake.plans.backfill import run_backfill
from eventlake.schemas import EVENTS, LOOKUPS, MENTIONS, SUMMARY_COLUMNS
from eventlake.session import fresh_dir
from eventlake.sources.archives import PublishedFeed, archive_lines, read_archives, read_code_list
from eventlake.sources.raw import RawTables
from eventlake.sources.storage import arrow_uri


def _write_zip(path, lines):
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("data.CSV", "\n".join(lines) + "\n")


def test_archive_round_trip(spark, tmp_path, small_dir):
    raw = spark.read.parquet(f"{small_dir}/mention_records.parquet")
    files = [r[0] for r in raw.select("source_file").distinct().orderBy("source_file").limit(3).collect()]
    chosen = raw.where(F.col("source_file").isin(*files)).collect()
    folder = tmp_path / "feed"
    folder.mkdir()
    local = {}
    for url in files:
        name = folder / url.rsplit("/", 1)[1]
        local[url] = f"file://{name}"
        rows = [r for r in chosen if r["source_file"] == url]
        lines = ["\t".join("" if r[c] is None else r[c] for c in MENTIONS.names) for r in rows
                 if all(r[c] is not None for c in MENTIONS.names)]
        _write_zip(name, lines)
    back = read_archives(spark, list(local.values()), MENTIONS)
    expected = sorted(
        tuple(r[c] for c in MENTIONS.names) for r in chosen if all(r[c] is not None for c in MENTIONS.names)
    )
    got = sorted(tuple(r[c] for c in MENTIONS.names) for r in back.collect())
    assert got == expected
    assert back.where(F.col("_field_count") != len(MENTIONS.names)).count() == 0


def test_wrong_width_and_broken_zip_are_bad(spark, tmp_path):
    good = "\t".join(["1", "20230301", "202303", "2023"] + [""] * 57)
    wide = good + "\textra"
    folder = tmp_path / "feed"
    folder.mkdir()
    _write_zip(folder / "20230301000000.export.CSV.zip", [good, wide])
    (folder / "20230302000000.export.CSV.zip").write_bytes(b"not a zip")
    paths = [f"file://{folder}/20230301000000.export.CSV.zip", f"file://{folder}/20230302000000.export.CSV.zip"]
    parsed = parse_records(read_archives(spark, paths, EVENTS), EVENTS)
    bad = sorted((r["_bad"]) for r in parsed.collect())
    assert bad == [False, True, True]


def test_only_newlines_end_lines_and_failures_stay_with_their_archive(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as z:
        z.writestr("one", "x\ty\r\n\n\x85\u2028\x0b\n")
        z.writestr("two", b"last")
    whole = (tmp_path / "a.zip").read_bytes()
    (tmp_path / "b.zip").write_bytes(whole[: len(whole) // 2])
    with zipfile.ZipFile(tmp_path / "c.zip", "w") as z:
        z.writestr("none", "")
    urls = [f"http://feed.example/{name}.zip" for name in "abcd"]
    got = sorted((r.source_file[-5], r.line_no, r.line) for r in archive_lines(spark, urls, str(tmp_path)).collect())
    assert got == [("a", 1, "last"), ("a", 1, "x\ty\r"), ("a", 3, "\x85\u2028\x0b"), ("b", 0, None), ("d", 0, None)]
    assert archive_lines(spark, [], str(tmp_path)).collect() == []


def test_storage_names():
    assert [arrow_uri(p) for p in ("/a/b", "file:///a", "file:/a", "s3a://b/k", "hdfs://n:1/a", "dbfs:/x", "wasbs://c@acc.blob.core.windows.net/p")] == [
        "/a/b", "/a", "/a", "s3://b/k", "hdfs://n:1/a", "/dbfs/x", "abfs://c@acc.dfs.core.windows.net/p",
    ]


def test_code_list_file_header(spark, tmp_path):
    path = tmp_path / "CAMEO.country.txt"
    path.write_text("CODE\tLABEL\nAAA\tAland\nNAM\t\"Nam \"\"land\"\"\"\n")
    rows = sorted((r["line_no"] > 1, r["code"], r["label"]) for r in read_code_list(spark, str(path), "cameo_country").collect())
    assert rows == [(True, "AAA", "Aland"), (True, "NAM", 'Nam "land"')]


def test_backfill_from_published_files_equals_raw_tables(spark, tmp_path, small_dir):
    raw, feed, tables = RawTables(spark, small_dir), tmp_path / "feed", tmp_path / "raw"
    feed.mkdir()
    urls = []
    for spec in (EVENTS, MENTIONS):
        records = raw.records(spec.name).where("source_file like '%/202304%'")
        chosen = [r[0] for r in records.select("source_file").distinct().orderBy("source_file").limit(6).collect()]
        whole = records.where(F.col("source_file").isin(*chosen) & F.col(spec.names[-1]).isNotNull())
        whole.write.parquet(f"{tables}/{'export' if spec is EVENTS else 'mention'}_records.parquet")
        rows = whole.collect()
        for url in chosen:
            _write_zip(feed / url.rpartition("/")[2], ["\t".join(r[c] for c in spec.names) for r in rows if r["source_file"] == url])
        urls += chosen
    # Made up: their days are skipped.
    damaged, missing = (f"http://feed.example/2023050{i}000000.export.CSV.zip" for i in (1, 2))
    (feed / damaged.rpartition("/")[2]).write_bytes(b"not a zip")
    (tmp_path / "list.txt").write_text("".join(f"100 hash {u}\n" for u in [*urls, damaged, missing]))
    spark.createDataFrame([("100", "hash", u) for u in urls], "Size string, Id string, FileUrl string").write.parquet(f"{tables}/masterlist.parquet")
    raw.code_lists().write.parquet(f"{tables}/code_lists.parquet")
    files = {}
    for name in LOOKUPS:
        lines = raw.code_lists().where(F.col("list_name") == name).orderBy("line_no").collect()
        files[name] = str(tmp_path / name)
        (tmp_path / name).write_text("".join(f"{r['code']}\t{r['label']}\n" for r in lines), encoding="utf-8")

    published = PublishedFeed(spark, str(tmp_path / "list.txt"), files, str(feed))
    results = [
        run_backfill(spark, source, fresh_dir(spark, "lake"), context.new_database_name())
        for source in (published, RawTables(spark, str(tables)))
    ]
    got, want = (sorted(map(str, r.events_summary().select(*[c for c, _ in SUMMARY_COLUMNS]).collect())) for r in results)
    assert got == want and len(got) > 0
    skipped = [{(r["feed"], str(r["ingest_date"])) for r in x.rejects.collect()} for x in results]
    assert skipped[0] - skipped[1] == {("export", "2023-05-01"), ("export", "2023-05-02")}
