import gzip
import hashlib
import re
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tests.helpers import assert_same_rows, collect_rows, setting
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_tables,
    generate_words,
    add_conflicting_columns,
)
from tonewheel.llm import queries, warc

SMALL_SIZE_LIMITS = {"shard_bytes": 60_000, "file_bytes": 8_000}


def make_pages_df(spark, rows):
    return spark.createDataFrame(
        rows, "page_id bigint, url string, html string"
    ).coalesce(3)


def make_crawl_rows() -> list[tuple]:
    """Generate page rows for a single host, a third of which have duplicate content."""
    html = [" ".join(generate_words(0 if n % 3 == 0 else n, 60)) for n in range(300)]
    return [
        (n, f"https://one.example/{n * 7919 % 100}", text)
        for n, text in enumerate(html)
    ]


def read_files(directory: Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes()
        for path in sorted(directory.iterdir())
        if path.is_file()
    }


def test_edge_case_pages_round_trip(spark, tmp_path):
    nested_record = "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    texts = [*EDGE_CASE_TEXTS, nested_record, "x" * 99, "é" * 50, "long " * 500_000] * 2
    rows = [
        (99 - n, f"https://a.example/{n}" if n % 4 else None, t)
        for n, t in enumerate(texts)
    ]
    payloads = {page_id: (text or "").encode() for page_id, _, text in rows}
    min_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads.items(), reverse=True)
    }
    expected = [
        (page_id, len(data), hashlib.sha256(data).hexdigest())
        + (
            ("response", None)
            if len(data) < 100 or min_id == page_id
            else ("revisit", min_id)
        )
        for page_id, data in payloads.items()
        for min_id in [min_id_by_payload[data]]
    ]
    report = queries.archive_round_trip(
        spark, write_tables(tmp_path, pages=make_pages_df(spark, rows))
    )
    assert_same_rows(report.drop("file"), expected)


def test_archive_handles_duplicate_ids_null_ids_and_unsafe_urls(
    spark, tmp_path, no_broadcast
):
    html = "p" * 100
    rows = [
        (0, "", html),
        (0, "", html),
        (None, None, html),
        (4, "a b\r\nWARC-Type: é", html),
    ]
    warc.write_archive(
        add_conflicting_columns(make_pages_df(spark, rows)), f"file://{tmp_path}"
    )
    result = warc.read_archive(spark, str(tmp_path)).select(
        "page_id", "url", "refers_to", "payload"
    )
    revisits = [(None, None, 0, None), (4, "a%20b%0D%0AWARC-Type:%20é", 0, None)]
    assert_same_rows(result, [(0, "", None, html.encode())] * 2 + revisits)


def test_files_are_sorted_size_capped_in_manifest_and_independent_of_partitioning(
    spark, tmp_path
):
    manifest = warc.write_archive(
        make_pages_df(spark, make_crawl_rows()), f"{tmp_path}/a", **SMALL_SIZE_LIMITS
    )
    warc.write_archive(
        make_pages_df(spark, make_crawl_rows()[::-1]).repartition(7),
        f"{tmp_path}/b",
        **SMALL_SIZE_LIMITS,
    )
    files = read_files(tmp_path / "a")
    assert files == read_files(tmp_path / "b")

    expected_manifest = [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    ]
    assert_same_rows(manifest.select("file", "bytes", "sha256"), expected_manifest)
    assert 1 < manifest.select("shard").distinct().count() < len(files)
    assert max(map(len, files.values())) <= SMALL_SIZE_LIMITS["file_bytes"]
    text = gzip.decompress(b"".join(files.values())).decode()
    written_ids = [int(page_id) for page_id in re.findall(r"\nPage-ID: (\d+)", text)]
    assert written_ids == [
        row[0] for row in sorted(make_crawl_rows(), key=lambda row: (row[1], row[0]))
    ]


def test_failed_write_attempt_leaves_no_visible_output(spark, tmp_path):
    def yield_member_then_fail():
        yield gzip.compress(b"half a file")
        raise ConnectionError

    with pytest.raises(ConnectionError):
        list(
            warc._write_shard(
                str(tmp_path), 0, yield_member_then_fail(), 1000, "2020-01-01T00:00:00Z"
            )
        )
    assert not list(tmp_path.glob("*.gz"))
    warc.write_archive(make_pages_df(spark, make_crawl_rows()), str(tmp_path))
    assert warc.read_archive(spark, str(tmp_path)).count() == 300
    with pytest.raises(FileExistsError):
        warc.write_archive(make_pages_df(spark, []), str(tmp_path))


def test_read_detects_corrupted_payload(spark, tmp_path):
    warc.write_archive(
        make_pages_df(spark, [(1, "https://a.example", "intact")]), str(tmp_path)
    )
    (path,) = tmp_path.glob("*.gz")
    # Deliberately corrupt the payload so it no longer matches its digest.
    records = gzip.decompress(path.read_bytes())
    path.write_bytes(gzip.compress(records.replace(b"intact", b"broken")))
    with pytest.raises(PythonException, match="does not match its digest"):
        warc.read_archive(spark, str(tmp_path)).collect()


def test_empty_table_produces_empty_archive(spark, tmp_path):
    assert (
        collect_rows(warc.write_archive(make_pages_df(spark, []), str(tmp_path))) == []
    )
    assert warc.read_archive(spark, str(tmp_path)).count() == 0


def test_paths_resolve_through_hadoop_filesystem(spark, tmp_path, monkeypatch):
    pages = make_pages_df(spark, make_crawl_rows()[:9])
    with setting(spark, "fs.viewfs.mounttable.crawls.link./mounted", tmp_path.as_uri()):
        with setting(spark, "fs.defaultFS", "viewfs://crawls"):
            warc.write_archive(pages, "/mounted/first crawl")
        assert (
            warc.read_archive(spark, "viewfs://crawls/mounted/first crawl").count() == 9
        )
    assert list(read_files(tmp_path / "first crawl")) == ["pages-00000-00000.warc.gz"]

    monkeypatch.setattr(warc, "SCHEMES", ("hdfs",))
    with pytest.raises(ValueError, match="tasks cannot open"):
        warc.write_archive(pages, str(tmp_path / "refused"))
