"""Tests for reading landing zone files. All test data, including the deliberately malformed files, is synthetic."""

import csv
import gzip
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopstrata import Dataset
from shopstrata.operators.profiling import preview_tables
from shopstrata.sources import csv_files, csv_text, landing
from shopstrata.sources.archive import unpack_archive
from tests.support import assert_rows, land, session_settings

NOTES_DATASET = Dataset("notes", "notes*.csv")

TEXT_FRAGMENTS = [
    "a",
    " ",
    ",",
    ";",
    '"',
    "\\",
    "\n",
    "\r\n",
    "\t",
    "#",
    "é",
    "🎉",
    "null",
]
TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)
CSV_FILE_STRATEGY = st.tuples(
    st.permutations("xyz"),
    st.lists(st.lists(TEXT, max_size=5), max_size=8),
    st.sampled_from(["\n", "\r\n"]),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    st.booleans(),
)


def read(spark, landing_dir, files, dataset=NOTES_DATASET):
    land(landing_dir, files)
    return landing.read_dataset(spark, str(landing_dir), dataset)


@settings(
    max_examples=8, deadline=None, database=None, derandomize=True, phases=["generate"]
)
@given(files=st.lists(CSV_FILE_STRATEGY, min_size=8, max_size=8))
def test_csv_writer_output_round_trips(spark, tmp_path_factory, files):
    landing_dir = tmp_path_factory.mktemp("files")
    expected = []
    for i, (
        header,
        records,
        line_terminator,
        quoting,
        has_trailing_newline,
    ) in enumerate(files):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_terminator, quoting=quoting).writerows(
            [header, *records]
        )
        land(
            landing_dir,
            {
                f"{i}.csv": (
                    buffer.getvalue()
                    if has_trailing_newline
                    else buffer.getvalue().removesuffix(line_terminator)
                )
            },
        )
        for record in filter(None, records):
            values = dict(zip(header, record, strict=False))
            malformed_reason = (
                "short" if len(record) < 3 else "long" if len(record) > 3 else None
            )
            expected.append(
                (*[values.get(name) or None for name in "xyz"], malformed_reason)
            )

    listing = landing.list_files(spark, str(landing_dir), NOTES_DATASET)
    assert_rows(
        landing.read_files(spark, listing, NOTES_DATASET).select(*"xyz"),
        [row[:3] for row in expected],
    )
    flagged_df = landing.read_files(spark, listing, NOTES_DATASET, flag_malformed=True)
    assert_rows(flagged_df.select(*"xyz", "_malformed.reason"), expected)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        pytest.param("\ufeffx,y\n1,2\n", [("1", "2")], id="byte order mark"),
        pytest.param('"x","y"\r\n"1","2"\r\n', [("1", "2")], id="quoted header"),
        pytest.param("x,y\nx,y\n", [("x", "y")], id="record equal to the header"),
        pytest.param(
            "x,y\n1,2\r\n3,4\n\r\n5,\r\n",
            [("1", "2"), ("3", "4"), ("5", None)],
            id="mixed line ends",
        ),
        pytest.param("x,y\n,\n  \n", [(None, None), ("  ", None)], id="blank records"),
        pytest.param(
            "x,y\n#1,\x00a\n\x00b,2\n",
            [("#1", "\x00a"), ("\x00b", "2")],
            id="no comment character",
        ),
        pytest.param(
            'x,y\n5" nail,2\n', [('5" nail', "2")], id="quote inside a bare field"
        ),
        pytest.param(
            'x,y\n"a\r","b\rc"\n', [("a\r", "b\rc")], id="lone CR inside a record"
        ),
        pytest.param(
            'x,y\n"a\r",\n1,"b\r"\n',
            [("a\r", None), ("1", "b\r")],
            id="lone CR at the end of a record",
        ),
        pytest.param('x,y,z\n"\r",,3\n', [("\r", None)], id="lone CR as a value"),
        pytest.param("x,y\r1,2\r\r3,4", [("1", "2"), ("3", "4")], id="CR line ends"),
        pytest.param(
            "\r\nx,y\r\n1,2\r\n", [("1", "2")], id="empty line before the header"
        ),
        pytest.param(
            "x,y\n1,2" + ",3" * 21_000 + "\n4,5\n",
            [("1", "2"), ("4", "5")],
            id="very many fields",
        ),
        pytest.param(
            f"x,y\n{'a' * 3_000_000},2\n",
            [("a" * 3_000_000, "2")],
            id="very long field",
        ),
    ],
)
@pytest.mark.parametrize("is_large", [False, True], ids=["small", "large"])
def test_parses_csv_edge_cases(spark, tmp_path, monkeypatch, text, expected, is_large):
    if is_large:
        monkeypatch.setattr(csv_files, "BYTES_PER_TASK", len(text) // 3)
    assert_rows(read(spark, tmp_path, {"a.csv": text}).select("x", "y"), expected)


@pytest.mark.parametrize(
    ("last_comment", "is_split"), [("plain", True), ("two\nlines", False)]
)
def test_large_file_is_split_unless_it_has_multiline_records(
    spark, tmp_path, monkeypatch, last_comment, is_split
):
    monkeypatch.setattr(csv_files, "BYTES_PER_TASK", 1000)
    records = [(str(i), 'a "b", c') for i in range(2000)] + [("last", last_comment)]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("x", "y"), *records])
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        df = read(spark, tmp_path, {"a b.csv": buffer.getvalue()})
        assert_rows(df, records)
        assert (df.select(F.spark_partition_id()).distinct().count() > 1) == is_split


@given(
    st.lists(st.sampled_from(['a,"b"\n', "\r\n", '"a\nb"\n', " \n", 'a"\n', "a\rb\n"])),
    st.integers(1, 9),
)
def test_line_mode_detection_agrees_between_splits_and_whole_file(lines, split_size):
    data = "".join(["x,y\n", *lines]).encode()

    def is_line_mode(*byte_range: int) -> bool:
        return (
            csv_text.detect_read_mode(
                io.BufferedReader(io.BytesIO(data)), ",", *byte_range
            )
            == csv_text.BY_LINE
        )

    expected = set(lines) <= {'a,"b"\n', "\r\n"}
    assert (
        all(
            is_line_mode(start, start + split_size)
            for start in range(0, len(data), split_size)
        )
        == is_line_mode()
        == expected
    )


@pytest.mark.parametrize("is_declared_plain", [False, True])
def test_standard_csv_is_parsed_without_python_udfs(spark, tmp_path, is_declared_plain):
    text = 'x,y\r\n"a""",2\r\n' if is_declared_plain else 'x,y\r\n"a""","\r\n"\r\n'
    df = read(
        spark,
        tmp_path,
        {"a.csv": text},
        Dataset("notes", "*.csv", plain=is_declared_plain),
    )
    assert_rows(df.select("x"), [('a"',)])
    assert "Arrow" not in df._jdf.queryExecution().executedPlan().toString()


def test_preview_opens_only_required_files(spark, tmp_path):
    land(tmp_path, {f"notes/{i:02}.csv": f"x\n{i}\n" for i in range(20)})
    land(tmp_path, {"notes/z.csv.gz": "not gzip"})
    batches = landing.iter_dataset_batches(
        spark, str(tmp_path), Dataset("notes", "notes*")
    )
    assert preview_tables(spark, {"notes": batches}).count() == 5


def test_renames_empty_duplicate_and_reserved_column_names(spark, tmp_path):
    files = {
        "a.csv": "a.b,,id,ID,_source_file,_metadata,`q`\n1,2,3,4,5,6,7\n",
        "b.csv": "Id\n8\n",
    }
    df = read(spark, tmp_path, files)
    assert df.columns == [
        "a.b",
        "_c1",
        "id",
        "ID_c3",
        "_source_file_c4",
        "_metadata_c5",
        "`q`",
    ]
    assert_rows(df, [tuple("1234567"), (None, None, "8", None, None, None, None)])


def test_headerless_files_get_positional_column_names(spark, tmp_path):
    df = read(
        spark,
        tmp_path,
        {"a.csv": "1||2\n3||4\n"},
        Dataset("notes", "*.csv", has_header=False, delimiter="||"),
    )
    assert df.columns == ["_c0", "_c1"]
    assert_rows(df, [("1", "2"), ("3", "4")])


def test_reads_compressed_files(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b"y,x\n2,1\n"))
    assert_rows(
        read(spark, tmp_path, {}, Dataset("notes", "*.csv.gz")).select("x", "y"),
        [("1", "2")],
    )


def test_reads_json_fields_as_strings(spark, tmp_path):
    files = {
        "a.json": '{"id": 1, "tags": ["a"]}\n',
        "b.json": '{"id": 2, "paid": true}\n',
    }
    df = read(spark, tmp_path, files, Dataset("notes", "*.json", "json"))
    assert_rows(
        df.select("id", "paid", "tags"), [("1", None, '["a"]'), ("2", "true", None)]
    )


def test_preserves_raw_text_of_malformed_records(spark, tmp_path):
    land(tmp_path, {"a.csv": 'x,y\r\n1,2\r\n\r\n"a,\nb"\r\n1,2,\r\n'})
    listing = landing.list_files(spark, str(tmp_path), NOTES_DATASET)
    flagged_df = landing.read_files(
        spark, listing, NOTES_DATASET, flag_malformed=True
    ).select("x", "_malformed.*")
    assert_rows(
        flagged_df,
        [("1", None, None), ("a,\nb", '"a,\nb"', "short"), ("1", "1,2,", "long")],
    )


def test_classifies_malformed_records_throughout_large_file(spark, tmp_path):
    raw_records = [
        f'{i},"{"é," * (i * 37 % 9000)}\n"' + ",c,surplus" * (i % 2) for i in range(700)
    ]
    land(tmp_path, {"a.csv": "\n".join(["x,y,z", *raw_records])})
    flagged_df = landing.read_files(
        spark,
        landing.list_files(spark, str(tmp_path), NOTES_DATASET),
        NOTES_DATASET,
        flag_malformed=True,
    )
    malformed_rows = flagged_df.select("_malformed.*").collect()
    assert [row.reason for row in malformed_rows] == ["short", "long"] * 350
    assert (
        sum(
            row.record_text != text
            for row, text in zip(malformed_rows, raw_records, strict=True)
        )
        == 0
    )


def test_finds_dataset_in_nested_or_flat_layout(spark, tmp_path):
    land(
        tmp_path,
        {
            "nested/notes/a.csv": "x\n1\n",
            "nested/notes_old/a.csv": "x\n2\n",
            "flat/notes_7.csv": "x\n3\n",
        },
    )
    for zone, expected in ("nested", "1"), ("flat", "3"):
        location = landing.find_dataset_location(
            spark, str(tmp_path / zone), NOTES_DATASET
        )
        assert_rows(landing.read_dataset(spark, location, NOTES_DATASET), [(expected,)])
    assert landing.find_dataset_location(spark, str(tmp_path), NOTES_DATASET) is None


def test_unpack_archive_writes_exact_bytes(spark, tmp_path):
    files = {"a b/c%20.csv": "é,\r\n\n", "a b/empty.csv.gz": ""}
    unpack_archive(
        spark.createDataFrame(files.items(), "file_path string, file_text string"),
        str(tmp_path),
    )
    assert {name: (tmp_path / name).read_bytes().decode() for name in files} == files


def test_unpack_archive_rejects_path_traversal(spark, tmp_path):
    archive_df = spark.createDataFrame(
        [("a/../../outside.csv", "x")], "file_path string, file_text string"
    )
    with pytest.raises(Exception, match="Not a path inside the landing zone"):
        unpack_archive(archive_df, str(tmp_path / "zone"))
    assert not (tmp_path / "outside.csv").exists()
