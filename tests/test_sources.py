"""Test file readers and writers. All file contents are synthetic."""

import dataclasses
from datetime import date, datetime
from functools import partial

import pyarrow as pa
import pyarrow.feather
import pytest

from tallyworks.errors import InputError
from tallyworks.operators.cleaning import one_row_per_key
from tallyworks.sources.delimited import (
    CsvExport,
    read_headers,
    read_records,
    split_fields,
)
from tallyworks.sources.feather import read_feather
from tallyworks.sources.keyed_table import KeyedTable
from tallyworks.sources.reports import publish
from tests.support import rows, settings, write_text


def test_csv_columns_are_matched_by_header_name(spark, tmp_path):
    csv_path = write_text(
        tmp_path / "a.csv",
        '﻿;Day;Note;N;N\n0;2025-01-02;"a;""b""";1;9\n1;soon;"";x;9\n2\n',
    )
    df = CsvExport("n int, note string, day date", separator=";").read(spark, csv_path)
    assert rows(df) == [
        (None, None, None),
        (None, "", None),
        (1, 'a;"b"', date(2025, 1, 2)),
    ]


def test_mismatched_csv_headers_are_rejected(spark, tmp_path):
    write_text(tmp_path / "one.csv", "a,b\n1,2\n")
    write_text(tmp_path / "two.csv", "b,a\n2,1\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        CsvExport("a int, b int").read(spark, str(tmp_path)).collect()


def test_missing_or_empty_csv_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="does not exist"):
        CsvExport("a int").read(spark, str(tmp_path / "absent.csv"))
    with pytest.raises(InputError, match="no header"):
        CsvExport("a int").read(spark, write_text(tmp_path / "empty.csv", ""))


@pytest.mark.parametrize("multi_line", [True, False])
def test_records_match_their_file_header_across_input_splits(
    spark, tmp_path, multi_line
):
    write_text(tmp_path / "x" / "a b+c.csv", "a,b\n" + '1,"x, y"\n' * 500 + "a,b\n")
    write_text(tmp_path / "other.csv", "z\n 9 \n")
    write_text(tmp_path / "other.csv.bak", "z\n0\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        headers_df = read_headers(spark, str(tmp_path))
        df = read_records(spark, str(tmp_path), 2, multi_line=multi_line).join(
            headers_df, "path"
        )
        counts = rows(df.groupBy("file_name", "header_text", "fields").count())
    assert counts == [
        ("a b+c.csv", "a,b", ["1", "x, y"], 500),
        ("a b+c.csv", "a,b", ["a", "b"], 1),
        ("other.csv", "z", [" 9 ", None], 1),
    ]


def test_split_fields_handles_quoted_fields(table):
    long_memo = 'a "b", ' * 20_000
    lines = ['a,,"b,c","say ""hi""",', '"' + long_memo.replace('"', '""') + '",1']
    actual = (
        table([(line,) for line in lines], "line string")
        .select(split_fields("line"))
        .collect()
    )
    assert [row[0] for row in actual] == [
        ["a", "", "b,c", 'say "hi"', ""],
        [long_memo, "1"],
    ]


def test_feather_files_are_conformed_to_schema(spark, tmp_path):
    pyarrow.feather.write_feather(
        pa.table({"seqNum": [1, 2], "px": [1.5, None]}), tmp_path / "a.feather"
    )
    pyarrow.feather.write_feather(
        pa.table({"px": [7], "extra": [0], "n": [3]}), tmp_path / "b.feather"
    )
    schema = "seq_num long, px double"
    actual = rows(read_feather(spark, str(tmp_path), schema, {"n": "seq_num"}))
    assert actual == [(1, 1.5), (2, None), (3, 7)]
    defaulted_df = read_feather(spark, str(tmp_path), schema, defaults={"seq_num": 0})
    assert rows(defaulted_df, "seq_num") == [(0,), (1,), (2,)]
    with pytest.raises(Exception, match="b.feather does not fit"):
        read_feather(spark, str(tmp_path), schema).collect()


def test_publish_round_trips_values_and_overwrites_previous_report(table, tmp_path):
    schema = "text string, v double, at timestamp_ntz"
    texts = [None, "", " padded\t", 'a,"b"\nc', "\\N", "back\\slash", "ünï"]
    df = table(
        [(text, 0.1 + 0.2, datetime(2025, 3, 9, 2, 30, 0, 1)) for text in texts], schema
    )
    result = publish(df, str(tmp_path / "report"), ["text"], note=1)
    assert rows(result.table) == rows(df)
    assert result.figures == {"note": 1, "rows_written": len(texts)}
    empty_result = publish(df.filter("v < 0"), str(tmp_path / "report"), ["text"])
    assert rows(empty_result.table) == [] and empty_result.figures == {
        "rows_written": 0
    }


def test_publish_does_not_overwrite_unrelated_files(spark, tmp_path):
    notes_path = write_text(tmp_path / "report" / "notes.csv", "kept")
    for path in (notes_path, str(tmp_path / "report"), str(tmp_path)):
        with pytest.raises(InputError, match="other files"):
            publish(spark.range(1), path)
    assert (tmp_path / "report" / "notes.csv").read_text() == "kept"


class TestKeyedTable:
    schema = "id int, version int, v string"

    @pytest.fixture
    def stored(self, spark, tmp_path):
        keep_latest = partial(
            one_row_per_key, key=["id"], order_by=["version"], last=True
        )
        return KeyedTable(
            spark, str(tmp_path / "table"), self.schema, "id div 10", keep_latest
        )

    def test_upsert_rewrites_only_affected_partitions(self, stored, table):
        assert rows(stored.read()) == [] and stored.upsert(table([], self.schema)) == []
        stored.upsert(
            table([(1, 2, "old"), (2, 2, "kept"), (11, 1, "far")], self.schema)
        )
        unaffected_files = stored.read(["1"]).inputFiles()
        updates = table(
            [(1, 3, None), (2, 1, "stale"), (3, 1, "new"), (3, 1, "new")], self.schema
        )
        for _ in range(2):
            assert stored.upsert(updates) == ["0"]
            assert rows(stored.read(), "id", "v") == [
                (1, None),
                (2, "kept"),
                (3, "new"),
                (11, "far"),
            ]
        assert stored.read(["1"]).inputFiles() == unaffected_files

    def test_interrupted_overwrite_recovers_without_data_loss(
        self, stored, table, monkeypatch
    ):
        stored.upsert(table([(1, 1, "old"), (2, 1, "kept")], self.schema))
        original_replace = KeyedTable._replace_partitions

        def fail_after_partial_write(self, merged_df):
            original_replace(self, merged_df.filter("id = 1"))
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(KeyedTable, "_replace_partitions", fail_after_partial_write)
            stored.upsert(table([(1, 2, "new")], self.schema))
        assert rows(stored.read(), "id") == [(1,)]

        stored.upsert(table([(11, 1, "far")], self.schema))
        assert rows(stored.read(), "id", "v") == [(1, "new"), (2, "kept"), (11, "far")]
        assert stored.upsert(table([], self.schema)) == []

    def test_upsert_rejects_mismatched_partitioning(self, stored, table):
        stored.upsert(table([(1, 1, "x")], self.schema))
        with pytest.raises(InputError, match="not partitioned by id div 20"):
            dataclasses.replace(stored, partition_by="id div 20").upsert(stored.read())

    def test_upsert_rejects_null_keys(self, stored, table):
        with pytest.raises(ValueError, match="null key"):
            stored.upsert(table([(None, 1, "x")], self.schema))
