"""Tests that compare parallel reads of synthetic CSV files against Python's CSV reader."""

import gzip
import random
from contextlib import nullcontext

import pytest
from pyspark.sql import functions as F

from tests.brute_force import records
from tests.helpers import assert_same_rows, collect_rows, setting
from tonewheel.cli import main
from tonewheel.jobs.ingest import ingest_splits
from tonewheel.operators import lookups
from tonewheel.sources import csv_records
from tonewheel.sources.csv_files import read_csv
from tonewheel.sources.tables import store

FIELD_FRAGMENTS = ["xe", " êm ", "🙂", "e\u0301", "NA", "\\", ","]
FIELD_FRAGMENTS += ['"', '""', "\n", "\r", "\r\n", "\n\n", "\ufeff"]


def make_edge_case_csv(seed: int, num_records: int) -> str:
    rng = random.Random(seed)

    def make_field() -> str:
        value = "".join(rng.choices(FIELD_FRAGMENTS, k=rng.randint(0, 6)))
        if rng.random() < 0.1:
            return 'mâm 19"'
        if rng.random() < 0.02:
            value = "7,looks like a record,positive\r\n" * 40
        needs_quotes = any(char in value for char in ',"\r\n') or rng.random() < 0.2
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    line_endings = rng.choices(
        ["\r\n", "\n", "\r", "\r\n\r\n", "\n\n\n"], k=num_records
    )
    body = "".join(
        f"{ending}{n},{make_field()},{make_field()}"
        for n, ending in enumerate(line_endings)
    )
    return '\ufeff\r\n"The\nId", Comment ,LABEL' + body


def parse_numbered_records(content: str) -> list[tuple]:
    return [
        (*record, record_no)
        for record_no, record in enumerate(records(content))
        if record_no
    ]


@pytest.fixture
def blocks_of(spark, monkeypatch):
    """Return a function that sets the CSV partition size without affecting intermediate tables."""

    def set_partition_bytes(max_bytes: int) -> None:
        def store_with_partition_limit(df, folder, name):
            partition_limit = setting(
                spark, "spark.sql.files.maxPartitionBytes", max_bytes
            )
            with partition_limit if name == "pieces" else nullcontext():
                return store(df, folder, name)

        monkeypatch.setattr(csv_records, "store", store_with_partition_limit)

    return set_partition_bytes


@pytest.mark.parametrize("size, block_bytes, batch_rows", [(4, 5, 100), (300, 701, 7)])
def test_records_are_independent_of_file_partitioning(
    spark, tmp_path, blocks_of, size, block_bytes, batch_rows
):
    content = make_edge_case_csv(size, size)
    path = tmp_path / "train.csv"
    path.write_bytes(content.encode())
    blocks_of(block_bytes)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows):
        df = read_csv(spark, str(path), position="place", scratch=str(tmp_path))
    assert df.columns == ["The\nId", " Comment ", "LABEL", "place"]
    assert_same_rows(df, parse_numbered_records(content))
    assert len(list(tmp_path.glob("pieces/part-*"))) > 10


def test_records_are_numbered_per_file_without_broadcast(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 0)
    contents = [make_edge_case_csv(seed, 40) for seed in range(3)]
    for day, content in enumerate(contents):
        (tmp_path / f"day={day}").mkdir()
        (tmp_path / f"day={day}/part.csv.gz").write_bytes(
            gzip.compress(content.encode())
        )
    expected = [
        (*r[:3], str(day), r[3])
        for day, content in enumerate(contents)
        for r in parse_numbered_records(content)
    ]
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        assert_same_rows(read_csv(spark, str(tmp_path), position="place"), expected)


def test_unclosed_quote_or_duplicate_header_is_quarantined_in_full(spark, tmp_path):
    (input_dir := tmp_path / "inbox").mkdir()
    (input_dir / "open.csv").write_bytes(b'comment\nfine\n"never\n\nclosed\nat all')
    (input_dir / "twice.csv").write_bytes(b"comment, Comment\na,b")
    with pytest.raises(ValueError, match="unclosed_quote in .*open.csv, record 2"):
        read_csv(spark, str(input_dir / "open.csv"))
    assert collect_rows(
        read_csv(spark, str(input_dir), set_aside_in=str(tmp_path))
    ) == [("fine",)]
    rejected_by_reason = spark.read.parquet(f"{tmp_path}/rejected").groupBy("reason")
    lengths_df = rejected_by_reason.agg(F.sum(F.length("content")))
    assert_same_rows(lengths_df, [("unclosed_quote", 22), ("header_clash", 19)])


def test_cli_ingests_splits_and_overwrites_existing_output(spark, tmp_path):
    contents = {"train": make_edge_case_csv(1, 2_000), "val": make_edge_case_csv(2, 5)}
    for split, content in contents.items():
        (tmp_path / f"{split}.csv").write_bytes(content.encode())
    output_dir = str(tmp_path / "out")
    ingest_splits(spark, {"stale": f"{tmp_path}/val.csv"}, output_dir)
    split_args = [f"{split}={tmp_path}/{split}.csv" for split in contents]
    with setting(spark, "spark.sql.files.maxPartitionBytes", 20_000):
        main(
            [
                "ingest",
                "--input",
                *split_args,
                "--types",
                "the\nid=int",
                "--output",
                output_dir,
            ]
        )
    expected = [
        (int(row[0]), *row[1:], split)
        for split, content in contents.items()
        for row in parse_numbered_records(content)
    ]
    ingested_df = spark.read.parquet(f"{output_dir}/comments")
    assert ingested_df.columns == ["the\nid", "comment", "label", "record_no", "split"]
    assert_same_rows(ingested_df, expected)

    (tmp_path / "bare.csv").write_text("label\npositive")
    with pytest.raises(ValueError, match="no text column"):
        ingest_splits(spark, {"train": f"{tmp_path}/bare.csv"}, output_dir)
