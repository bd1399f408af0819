"""Tests for deliveries split across tasks, using synthetic valid and malformed files."""

import pytest
from pyspark.sql import functions as F

from tests.brute_force import records
from tests.helpers import assert_same_rows, get_physical_plan, collect_rows, setting
from tonewheel.cli import main
from tonewheel.operators import lookups
from tonewheel.sources import deliveries

BLOCK_SETTING = "spark.sql.files.maxPartitionBytes"
BLOCK_BYTES = 1_500
LARGE_CSV = "\ufeffNote, Text ,LABEL\r\n" + "".join(
    f'"{i},""a""\r\n\r\nb",zebra,{("positive", "negative")[i % 2]}\r\n'
    for i in range(200)
)
FILES = {
    "large one.csv": LARGE_CSV,
    "ragged.csv": "label,comment,year\nneutral\nneutral,a, b,2020\n\nneutral,yak,2021",
    "clash.csv": "comment,Comment\na,b",
    "textless.csv": "label\npositive",
    "header-only.csv": "comment\n",
    "blank.csv": "\n\r\n",
}


@pytest.fixture(scope="module")
def inbox(tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("inbox")
    for name, content in FILES.items():
        (input_dir / name).write_bytes(content.encode())
    return str(input_dir)


@pytest.fixture(scope="module")
def cut(spark, inbox, tmp_path_factory) -> deliveries.ScannedDeliveries:
    paths = {"train": inbox, "val": f"{inbox}/ragged.csv"}
    with setting(spark, BLOCK_SETTING, BLOCK_BYTES):
        return deliveries.scan_deliveries(
            spark, paths, str(tmp_path_factory.mktemp("work"))
        )


def get_accepted_records(files: deliveries.Deliveries):
    accepted_df = deliveries.accepted_records(
        files, ["comment", "label"], keep_others=True
    )
    return accepted_df.withColumn(
        deliveries.OTHER_COLUMNS, F.to_json(deliveries.OTHER_COLUMNS)
    )


@pytest.mark.parametrize("broadcast_rows", [lookups.MAX_BROADCAST_ROWS, 1])
def test_block_scan_matches_whole_file_read(
    spark, inbox, cut, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", broadcast_rows)
    train = deliveries.read_deliveries(spark, inbox, "train")
    val = deliveries.read_deliveries(spark, f"{inbox}/ragged.csv", "val")
    expected_df = get_accepted_records(train.union(val))
    assert expected_df.count() == 200 + 2 + 2
    assert_same_rows(get_accepted_records(cut), expected_df)


def test_large_file_spans_multiple_partitions_without_shuffle(cut):
    large_file_df = get_accepted_records(cut).filter("comment = 'zebra'")
    assert len(set(collect_rows(large_file_df.select(F.spark_partition_id())))) > 2
    assert "hashpartitioning" not in get_physical_plan(large_file_df)


def test_invalid_records_are_rejected_with_reason(cut):
    expected = [
        ("train", "ragged.csv", 2, "too_many_fields", "neutral,a, b,2020"),
        ("val", "ragged.csv", 2, "too_many_fields", "neutral,a, b,2020"),
        ("train", "clash.csv", 0, "header_clash", "comment,Comment"),
        ("train", "clash.csv", 1, "header_clash", "a,b"),
        ("train", "textless.csv", 0, "no_text_column", "label"),
        ("train", "textless.csv", 1, "no_text_column", "positive"),
        ("train", "blank.csv", None, "empty", ""),
    ]
    assert_same_rows(deliveries.get_rejections(cut).drop("file_id"), expected)


def test_unclosed_quote_rejects_only_remainder_of_same_file(spark, tmp_path):
    (inbox := tmp_path / "inbox").mkdir()
    (inbox / "a.csv").write_text('comment\nfine\n"never closed\nlost\n')
    (inbox / "b.csv").write_text('"comment\nheadless\n')
    (inbox / "c.csv").write_text("comment\nspared\n")
    scanned = deliveries.scan_deliveries(
        spark, {"test": str(inbox)}, f"{tmp_path}/work"
    )
    assert_same_rows(
        get_accepted_records(scanned).select("comment"), [("fine",), ("spared",)]
    )
    rejected = deliveries.get_rejections(scanned).collect()
    assert {row.reason for row in rejected} == {"unclosed_quote"}
    lines = sorted(line for row in rejected for line in row.content.splitlines())
    assert lines == ['"comment', '"never closed', "headless", "lost"]


def test_cli_preserves_extra_columns_of_multi_partition_file(spark, inbox, tmp_path):
    args = ["preprocess-deliveries", "--input", f"train={inbox}"]
    for name, line in {
        "slang": "zebra: xe hơi",
        "compounds": "xe hơi",
        "stopwords": "thì",
    }.items():
        (tmp_path / f"{name}.txt").write_text(line, "utf-8")
        args += [f"--{name}", f"{tmp_path}/{name}.txt"]
    with setting(spark, BLOCK_SETTING, 2 * BLOCK_BYTES):
        main([*args, "--output", f"{tmp_path}/out"])

    paths = tmp_path.glob("out/processed/*/*/part-*")
    parts = [records(path.read_bytes().decode()) for path in paths]
    output_rows = [
        row[1:] for header, *body in parts if header[-1] == "note" for row in body
    ]
    numbered_rows = enumerate(records(LARGE_CSV)[1:], start=1)
    assert_same_rows(
        output_rows,
        [(str(n), "xe_hơi", label, note) for n, (note, _, label) in numbered_rows],
    )
    classes_df = spark.read.parquet(f"{tmp_path}/out/classes")
    assert_same_rows(classes_df, [("negative", 0), ("neutral", 1), ("positive", 2)])
    assert spark.read.parquet(f"{tmp_path}/out/rejected").count() == 6
