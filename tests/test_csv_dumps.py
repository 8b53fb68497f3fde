"""Reading CSV dumps, against Python's csv module. The dumps, broken ones included, are made up for the tests."""

import csv
import gzip
import io
import random
import re

import pytest

from moderato.operators import csv_cells
from moderato.sources.csv_folder import CsvFolder, restore_objects
from tests.support import timestamp_at, table, values

DUMPS = [
    'id,text_raw\n1,привет\n2,"a, b"\n3,"l1\nl2"\n4,"say ""hi"""\n5,\n6,""\n7,"  "\n8\n9,x,y\n\n10,"c:\\d\\"\n11,null',
    '\ufeffid,"text_raw"\r\n1,"r1\r\nr2\rr3"\r2, pad \r\nid,text_raw\n',
    "text_raw,id,text_raw\nfirst,1,last\nshort,2\n",
    "text_raw\n\ufeffmarked\n\n \n#comment\n\u2028\n",
    '"two\nlines",text_raw\n1,5" disk\n2,"closed"after\n3,"never closed\n4,x\n',
    "id,Text_Raw\n1,wrong case\n",
    "text_raw",
    "",
    "," * 3000 + "text_raw\n" + "," * 3000 + '"' + 'long ""text""\n' * 5000 + '"\n',
]


def random_dumps(count: int) -> list[str]:
    rng = random.Random(2)
    tokens = ['"', '"', '""', ",", ",", "\n", "\n", "\r", "\r\n", "a", "я😀", " ", "\\"]
    headers = ["text_raw\n", "a,text_raw\n", 'a,"b\n",text_raw,c\r\n']
    return [
        rng.choice(headers) + "".join(rng.choices(tokens, k=150)) + "\n"
        for _ in range(count)
    ]


def expected_cells(dumps: dict[str, str]) -> list[tuple]:
    def parse_texts(dump: str):
        rows = csv.DictReader(io.StringIO(dump.removeprefix("\ufeff"), newline=None))
        return filter(None, (row.get("text_raw") for row in rows))

    return sorted(
        (key, seq, text)
        for key, dump in dumps.items()
        for seq, text in enumerate(parse_texts(dump), 1)
    )


def make_csv_objects_df(spark, dumps: dict[str, str]):
    rows = [
        {"object_key": key, "source_name": "s3-csv", "csv_text": dump}
        for key, dump in dumps.items()
    ]
    return table(spark, "csv_objects", rows)


@pytest.fixture(scope="module")
def dumps() -> dict[str, str]:
    return {
        f"выгрузка [a+b] 100%/{n}.csv": dump
        for n, dump in enumerate(DUMPS + random_dumps(20))
    }


@pytest.fixture(scope="module")
def folder(dumps, tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("dumps") / "daily run"
    for key, dump in dumps.items():
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_bytes(dump.encode())
    return str(root)


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_each_document_is_parsed_with_its_own_header(spark):
    documents = {str(n): dump for n, dump in enumerate(DUMPS + random_dumps(500))}
    cells = csv_cells.extract_cells(make_csv_objects_df(spark, documents))
    assert values(cells, "object_key", "seq", "text") == expected_cells(documents)


def test_object_key_is_relative_file_path(spark, dumps, folder):
    assert values(
        CsvFolder(spark, folder).read_csv_texts(), "object_key", "seq", "text"
    ) == expected_cells(dumps)


@pytest.mark.parametrize(
    ("whole_file_bytes", "block_lines"), [(0, 1), (100, 3), (100, 4096)]
)
def test_large_files_are_parsed_in_blocks(
    spark, dumps, folder, small_splits, whole_file_bytes, block_lines
):
    cells = CsvFolder(
        spark, folder, whole_file_bytes=whole_file_bytes, block_lines=block_lines
    ).read_csv_texts()
    assert values(cells, "object_key", "seq", "text") == expected_cells(dumps)


def test_reads_single_file_with_custom_column(spark, tmp_path):
    (tmp_path / "one.csv").write_text("comment,text_raw\nhello,other\n")
    cells = CsvFolder(
        spark, str(tmp_path / "one.csv"), column="comment", source_name="desk"
    ).read_csv_texts()
    assert values(cells) == [("one.csv", "desk", 1, "hello")]


@pytest.mark.parametrize("whole_file_bytes", [0, 10**6])
def test_file_result_is_independent_of_size_threshold(
    spark, tmp_path, whole_file_bytes
):
    contents = {
        "cells": b"text_raw\nx\ny\n",
        "empty": b"\n",
        "header": b"text_raw\n",
        "other": b"id\n1\n",
    }
    for name, content in contents.items():
        (tmp_path / f"{name}.csv").write_bytes(content)
        (tmp_path / f"{name}.csv.gz").write_bytes(gzip.compress(content))
    results = csv_cells.dump_results(
        CsvFolder(spark, str(tmp_path), whole_file_bytes=whole_file_bytes).parse()
    )
    expected = zip(
        contents, [(2, "sent"), (0, "no_column"), (0, "no_cells"), (0, "no_column")]
    )
    assert values(results, "object_key", "cells", "file_result") == [
        (name + extension, *outcome)
        for name, outcome in expected
        for extension in (".csv", ".csv.gz")
    ]


def test_hidden_files_raise_or_are_logged_when_skipped(spark, tmp_path, caplog):
    for name in ("a.csv", "_b.csv", "deep/er/.c.csv", "_2025/d.csv"):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("text_raw\nx\n")
    (tmp_path / "_SUCCESS").touch()
    with pytest.raises(ValueError, match="3 hidden .* _2025, _b.csv, deep/er/.c.csv"):
        CsvFolder(spark, str(tmp_path)).read_csv_texts()
    with pytest.raises(ValueError, match="1 hidden"):
        CsvFolder(spark, str(tmp_path / "_b.csv")).read_csv_texts()
    assert values(
        CsvFolder(spark, str(tmp_path), skip_hidden=True).read_csv_texts(), "object_key"
    ) == [("a.csv",)]
    assert "_b.csv" in caplog.text


def test_unclosed_quote_exceeding_max_record_size_raises(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_cells, "MAX_RECORD_CHARS", 100)
    (tmp_path / "open.csv").write_text('text_raw\n"' + "line\n" * 100)
    with pytest.raises(ValueError, match="open.csv"):
        CsvFolder(
            spark, str(tmp_path), whole_file_bytes=0, block_lines=5
        ).read_csv_texts()


def test_restored_objects_preserve_keys_that_are_invalid_paths(spark, tmp_path, capsys):
    documents = dict.fromkeys(
        ["", "../up", "_hidden", "a:b", "я" * 500], "text_raw\nsame\n"
    )
    archive = make_csv_objects_df(spark, documents)
    restore_objects(archive, str(tmp_path / "dumps"))
    cells = CsvFolder(spark, str(tmp_path / "dumps"), restored=True).read_csv_texts()
    cells.explain()
    assert not re.search("Join|Exchange", capsys.readouterr().out)
    assert values(cells, "object_key", "seq", "text") == expected_cells(documents)


def test_chunk_totals_accumulate_per_source_in_upload_order(spark):
    def make_csv_object(
        key: str, source_name: str, uploaded_at_s: int, cell_count: int
    ) -> dict:
        content = "text_raw\n" + "x\n" * cell_count
        return {
            "object_key": key,
            "source_name": source_name,
            "modified_at": timestamp_at(uploaded_at_s),
            "csv_text": content,
        }

    rows = [
        make_csv_object("a", "one", 9, 4),
        make_csv_object("b", "one", 0, 10),
        make_csv_object("c", "one", 0, 0),
        make_csv_object("d", "two", 5, 1),
    ]
    counts = csv_cells.count_messages_by_chunk(
        csv_cells.extract_cells(table(spark, "csv_objects", rows)), chunk_size=4
    )
    assert values(counts, "object_key", "chunk_no", "messages", "total_sent") == [
        ("a", 1, 4, 14),
        ("b", 1, 4, 4),
        ("b", 2, 4, 8),
        ("b", 3, 2, 10),
        ("d", 1, 1, 1),
    ]
