"""All files here are made up for the tests, the damaged ones included."""

import csv
import io
import math
import random
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    flatten,
    format_string,
    size,
    spark_partition_id,
)

from tallyband.plans.file_audits import header_spellings, intake_audit
from tallyband.sources.catalog import LEGACY_EXPORT, SCHEMAS
from tallyband.sources.decoding import CHUNK_RECORDS, ReaderOptions
from tallyband.sources.deliveries import Field, read_source_files
from tallyband.sources.folders import read_folder, repartition_files
from tallyband.sources.inference import INFERENCE_SAMPLE_SIZE, infer_file_types
from tallyband.sources.inputs import read_inputs, read_table
from tests.building import (
    make_raw_workbook,
    make_parquet_bytes,
    make_text_cell,
    make_text_row,
    write_files,
)
from tests.compare import assert_rows, get_query_plan, collect_rows

FIELDS = (
    Field("Site_ID", "site", "bigint"),
    Field("Note", "note"),
    Field("Paid_Y_N", "paid", "boolean", needed=False),
)


@pytest.fixture(scope="module")
def deliver(spark, table):
    def read(files, fields=FIELDS, **kwargs):
        return read_source_files(
            spark,
            table("file_name string, content binary", *files.items()),
            fields,
            **kwargs,
        )

    return read


def test_each_csv_file_uses_its_own_header(deliver):
    files = {
        "a.csv": b'Site ID,Note\n1,"x ""y"", z"\n\n2,"two\r\nlines"\n3\nx, padded \n',
        "b.CSV": '\ufeff"Paid Y/N",Note,Extra,Site_ID\r\nTrue,"N/A",e,4\r\nmaybe,é,e,99999999999999999999'.encode(),
    }
    expected = [
        ("a.csv", 2, 1, 'x "y", z', None),
        ("a.csv", 3, 2, "two\r\nlines", None),
        ("a.csv", 4, 3, None, None),
        ("a.csv", 5, None, " padded ", None),
        ("b.CSV", 2, 4, None, True),
        ("b.CSV", 3, None, "é", None),
    ]
    assert_rows(deliver(files).records("file_name", "file_row"), expected)


def test_reads_first_worksheet_by_default(deliver):
    shared_strings = "<si><t>Note</t></si><si><r><t>rich </t></r><r><t>text</t></r><rPh><t>hint</t></rPh></si>"
    rows = (
        f'<row r="1">{make_text_cell("A1", "Site ID")}<c r="B1" t="s"><v>0</v></c>{make_text_cell("C1", "Paid Y/N")}</row>'
        '<row r="2"><c r="A2"><v>1.18E2</v></c><c r="B2" t="s"><v>1</v></c><c r="C2" t="b"><v>0</v></c></row>'
        '<row r="3"/>'
        '<row r="7"><c r="C7" t="b"><v>1</v></c><c r="F7" s="1"/></row>'
        '<row><c><v>9007199254740993</v></c><c t="e"><v>#DIV/0!</v></c></row>'
        f'<row r="9"><c r="A9"><v>1.5</v></c>{make_text_cell("B9", " a_x000D_&#10;&lt;b ")}</row>'
        f'<row r="10">{make_text_cell("B10", "NULL")}</row>'
    )
    expected = [
        (2, 118, "rich text", False),
        (7, None, None, True),
        (8, 9007199254740993, None, None),
        (9, None, " a\r\n<b ", None),
        (10, None, None, None),
    ]
    assert_rows(
        deliver({"book.xlsx": make_raw_workbook(rows, shared_strings)}).records(
            "file_row"
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("sheet", "header"),
    [(0, ["data"]), (1, ["decoy"]), ("Notes", ["decoy"]), ("Other", [])],
)
def test_selects_sheet_by_index_or_name(deliver, sheet, header):
    source_files = deliver(
        {"book.xlsx": make_raw_workbook(make_text_row(1, "data"))},
        options=ReaderOptions(sheet=sheet),
    )
    assert [row.raw_name for row in source_files.headers().collect()] == header


def test_streams_large_sheet_without_dropping_rows(deliver):
    row_numbers = range(2, 9_000)
    shared_strings = "".join(
        f"<si><t>note {i}</t></si>" for i in range(row_numbers.stop)
    )
    rows = "".join(
        f'<row><c><v>{i}</v></c><c t="s"><v>{i}</v></c></row>' for i in row_numbers
    )
    source_files = deliver(
        {
            "book.xlsx": make_raw_workbook(
                make_text_row(1, "Site ID", "Note") + rows, shared_strings
            )
        }
    )
    assert_rows(
        source_files.records("file_row"),
        [(i, i, f"note {i}", None) for i in row_numbers],
    )


def test_parses_date_fields_from_excel_serials_or_strings(deliver):
    serial_date_row = "<row><c><v>45292</v></c><c><v>45292.75</v></c></row>"
    rows = (
        make_text_row(1, "Day", "At")
        + serial_date_row
        + make_text_row(3, "2024-02-29", "soon")
    )
    fields = [Field("Day", "day", "date"), Field("At", "at", "timestamp_ntz")]
    records_df = deliver({"dates.xlsx": make_raw_workbook(rows)}, fields).records()
    assert_rows(
        records_df,
        [(date(2024, 1, 1), datetime(2024, 1, 1, 18)), (date(2024, 2, 29), None)],
    )


def test_preserves_parquet_values(deliver):
    files = {
        "a.parquet": make_parquet_bytes(
            {
                "Note": ["", "N/A", None],
                "Site ID": [1, 2**62, None],
                "Tags": [["x"], [], None],
            }
        ),
        "b.parquet": make_parquet_bytes(
            {
                "Site_ID": [30000027468.0, math.nan],
                "Note": ["n", "m"],
                "Paid Y/N": [True, None],
            }
        ),
    }
    expected = [
        (1, "", None),
        (2**62, "N/A", None),
        (None, None, None),
        (30000027468, "n", True),
        (None, "m", None),
    ]
    assert_rows(deliver(files).records(), expected)


def test_invalid_files_get_a_status_and_yield_no_records(deliver):
    valid_csv = b"Site ID,Note\n1,a\n"
    workbook = make_raw_workbook(
        make_text_row(1, "Site ID", "Note") + make_text_row(2, "1", "a")
    )
    files_by_status = {
        "unsupported": {
            "a.csv.gz": valid_csv,
            "a.xls": workbook,
            "csv": valid_csv,
            "a.csv/b": valid_csv,
        },
        "unreadable": {
            "empty.csv": b"",
            "mark only.csv": b"\xef\xbb\xbf\n",
            "late long record.csv": valid_csv + b"1,a\n" * CHUNK_RECORDS + b"1,a,\n",
            "open quote.csv": valid_csv + b'2,"never closed\n',
            "latin.csv": valid_csv + b"2,\xe9\n",
            "cut.xlsx": workbook[:200],
            "no header.xlsx": make_raw_workbook(make_text_row(2, "Site ID", "Note")),
            "long record.xlsx": make_raw_workbook(
                make_text_row(1, "Site ID", "Note") + make_text_row(2, "1", "a", "b")
            ),
            "text.parquet": valid_csv,
        },
        "name_clash": {"clash.csv": b"Site ID,site/id\n1,2\n"},
        "missing_column": {"case.csv": b"site id,Note\n1,a\n"},
        "accepted": {"header only.csv": b"Site ID,Note\n"},
    }
    source_files = deliver(
        {
            name: content
            for files in files_by_status.values()
            for name, content in files.items()
        }
    )
    status_rows = source_files.statuses().collect()
    actual = {
        row.file_name: (row.status, row.reason is None, row.record_count)
        for row in status_rows
    }
    assert actual == {
        name: (status, True, 0) if status == "accepted" else (status, False, None)
        for status, files in files_by_status.items()
        for name in files
    }
    assert source_files.records().isEmpty()


def test_parses_text_after_closing_quote_and_ids_with_decimal_point(deliver):
    content = b'Site ID,Note\n118.0,"St. Anne" West\n118.5,5" disk'
    assert_rows(
        deliver({"a.csv": content}).records(),
        [(118, "St. Anne West", None), (None, '5" disk', None)],
    )


def test_parquet_numbers_skip_string_conversion(deliver):
    fields = [Field("Id", "id", "int"), Field("Sum", "sum", "double")]
    files = {
        "a.parquet": make_parquet_bytes(
            {"Id": [7, 2**40], "Sum": [0.1 + 0.2, math.nan]}
        ),
        "b.parquet": make_parquet_bytes({"Id": [8.0, 8.5], "Sum": [3, None]}),
    }
    with deliver(files, fields).cached() as source_files:
        assert_rows(
            source_files.records(),
            [(7, 0.1 + 0.2), (None, None), (8, 3.0), (None, None)],
        )
        assert source_files.decoded.filter(size(flatten("columns")) > 0).isEmpty()


def test_large_files_and_cells_are_not_truncated(deliver):
    row_count = 2 * CHUNK_RECORDS + 1
    long_note = "n" * 300_000
    content = (
        "Site ID,Note\n"
        + "".join(f"{i},\n" for i in range(row_count))
        + f"-1,{long_note}\n"
    )
    records_df = deliver({"long.csv": content.encode()}).records("file_row")
    assert_rows(
        records_df,
        [
            *((i + 2, i, None, None) for i in range(row_count)),
            (row_count + 2, -1, long_note, None),
        ],
    )


def test_reader_options_support_legacy_export_format(deliver):
    bodies = {
        "a.csv": 'Id;Name;Sum\r\n1;"É;x";1.234,50\r\n\r\n-;N/A; -2,5e1 \r\n1.000;-\r\n2;;1,2,3;more\r\n',
        "any name.txt": "Id;Name;Sum\r\n3;b;4\r\n",
        "title only.csv": "",
        "other order.csv": "Name;Id;Sum\r\nb;3;4\r\n",
        "late header.csv": "\r\nId;Name;Sum\r\n3;b;4\r\n",
    }
    files = {
        name: f'Billing "export\r\nRecords: 4\r\n{body}'.encode("latin-1")
        for name, body in bodies.items()
    }
    fields = [
        Field("Id", "id", "bigint"),
        Field("Name", "name"),
        Field("Sum", "sum", "double"),
    ]
    expected = [
        (1, "É;x", 1234.5),
        (None, "N/A", -25.0),
        (None, None, None),
        (2, None, None),
        (3, "b", 4.0),
    ]
    options = replace(LEGACY_EXPORT, header=("Id", "Name", "Sum"))
    assert_rows(deliver(files, fields, options=options).records(), expected)


@pytest.mark.parametrize(
    "options",
    [
        {"encoding": "no such"},
        {"separator": ";;"},
        {"decimal_mark": ","},
        {"format": "xls"},
    ],
)
def test_invalid_reader_options_fail_fast(options):
    with pytest.raises((LookupError, ValueError)):
        ReaderOptions(**options)


def test_types_are_inferred_from_every_record(deliver):
    content = (
        "flag,whole,wide,mixed,comma,day,none\n"
        + "TRUE, +7 ,1,1,1,2024-01-01\n" * CHUNK_RECORDS
        + 'false,NA,9223372036854775808,true,"1,200"\n'
    )
    types_df = infer_file_types(
        deliver({"a.csv": content.encode(), "b.csv": b"lone\n"}, fields=())
    )
    n = CHUNK_RECORDS
    expected = [
        ("a.csv", 1, "flag", "boolean", n + 1, 0),
        ("a.csv", 2, "whole", "bigint", n, 1),
        ("a.csv", 3, "wide", "double", n + 1, 0),
        ("a.csv", 4, "mixed", "string", n + 1, 0),
        ("a.csv", 5, "comma", "string", n + 1, 0),
        ("a.csv", 6, "day", "string", n, 1),
        ("a.csv", 7, "none", "double", 0, n + 1),
        ("b.csv", 1, "lone", "double", 0, 0),
    ]
    assert_rows(types_df, expected)


def test_header_spellings_count_each_readable_file_once(deliver):
    files = {"a.csv": b"a b,A/B,c\n", "b.csv": b"a b,,\n", "broken.csv": b"a b\n1,2\n"}
    expected = [
        ("a b", "a_b", 2, 1),
        ("A/B", "A_B", 1, 1),
        ("c", "c", 1, 0),
        ("", "", 1, 1),
    ]
    assert_rows(header_spellings(deliver(files)), expected)


def test_duplicate_files_reference_earliest_file_regardless_of_status(table):
    early = datetime(2024, 1, 1)
    late = datetime(2024, 1, 2)
    content = b"Site ID,Note\n1,a\n"
    rows = [
        ("a.csv", late, content),
        ("c.csv", early, content),
        ("b.txt", early, content),
        ("d.csv", early, b""),
    ]
    audit_df = intake_audit(table(SCHEMAS["rental_files"], *rows), FIELDS).select(
        "file_name", "record_count", "copy_of"
    )
    assert_rows(
        audit_df,
        [
            ("a.csv", 1, "b.txt"),
            ("c.csv", 1, "b.txt"),
            ("b.txt", None, None),
            ("d.csv", None, None),
        ],
    )


def test_read_folder_includes_empty_and_hidden_files(spark, tmp_path):
    files = {
        "a.csv": b"x",
        "sub folder/b 100% é+#.csv": b"y",
        "sub folder/empty %20 é+.csv": b"",
        "a.csv.gz": b"z",
    }
    files |= {
        "_b.csv": b"b",
        ".c.csv": b"c",
        "_late/d.csv": b"d",
        "sub folder/.old/_e.csv": b"e",
    }
    folder = write_files(tmp_path / "drop [1] folder", files)
    assert_rows(
        read_folder(spark, folder).select("file_name", "content"), files.items()
    )


@pytest.mark.parametrize(
    ("pattern", "names"),
    [
        ("a.csv", ["a.csv"]),
        ("*.csv", ["a.csv", "_b.csv"]),
        ("{m,n}?/*", ["m1/c.csv", "m1/x/d.txt"]),
        ("[!a]*.txt", []),
    ],
)
def test_read_folder_accepts_file_path_or_glob(spark, tmp_path, pattern, names):
    write_files(
        tmp_path,
        dict.fromkeys(
            ["a.csv", "_b.csv", "a.txt", "m1/c.csv", "m1/x/d.txt", "o1/e.csv"], b"x"
        ),
    )
    assert_rows(
        read_folder(spark, f"{tmp_path}/{pattern}").select("file_name"),
        [(name,) for name in names],
    )


def test_read_folder_allows_empty_folder_and_raises_on_missing_folder(spark, tmp_path):
    assert read_folder(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileNotFoundError):
        read_folder(spark, str(tmp_path / "absent"))


def test_repartition_files_shuffles_only_when_underpartitioned(spark):
    parallelism = spark.sparkContext.defaultParallelism

    def make_files_df(num_partitions):
        return spark.range(0, 1_000, 1, num_partitions).select(
            format_string("%d.csv", "id").alias("file_name")
        )

    assert (
        repartition_files(make_files_df(1))
        .select(spark_partition_id())
        .distinct()
        .count()
        == parallelism
    )
    assert "Exchange" not in get_query_plan(
        repartition_files(make_files_df(parallelism + 1))
    )


def test_read_table_follows_spreadsheet_csv_conventions(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "in.CSV": b'\xef\xbb\xbfid,a.b,day,share\n1,"x ""y"",\nz",2024-01-01,NA\n2,NULL,,0.5\n'
        },
    )
    df = read_table(spark, tmp_path / "in.CSV")
    assert df.dtypes == [
        ("id", "bigint"),
        ("a.b", "string"),
        ("day", "string"),
        ("share", "double"),
    ]
    assert_rows(df, [(1, 'x "y",\nz', "2024-01-01", None), (2, None, None, 0.5)])


@pytest.mark.parametrize("multi_line", [True, False])
def test_read_table_round_trips_stdlib_csv_with_mixed_line_endings(
    spark, tmp_path, multi_line
):
    rng, tokens = random.Random(3), [
        "a",
        "é",
        " ",
        ",",
        '"',
        "#",
        "\\",
        *(["\n", "\r\n", "\r"] * multi_line),
    ]
    records = [
        [
            f"r{i}",
            *(
                "".join(rng.choices(tokens, k=rng.randrange(4)))
                for _ in range(rng.randrange(4))
            ),
        ]
        for i in range(3_000)
    ]
    for name, file_records in {"a.csv": records[::2], "b.csv": records[1::2]}.items():
        lines = ["w,x,y,z\n" if name == "a.csv" else "w,x,y,z\r\n"]
        for record in file_records:
            csv.writer(buffer := io.StringIO()).writerow(record)
            lines.append(
                buffer.getvalue()[:-2] + rng.choice(["\n", "\r\n", "\n\n", "\r\n\r\n"])
            )
        write_files(tmp_path, {name: "".join(lines).encode()})
    expected = [
        [cell or None for cell in record] + [None] * (4 - len(record))
        for record in records
    ]
    assert_rows(
        read_table(
            spark,
            tmp_path / "*.csv",
            dict.fromkeys("wxyz", "string"),
            multiLine=multi_line,
        ),
        expected,
    )


@pytest.mark.parametrize("multi_line", [True, False])
@pytest.mark.parametrize(
    ("record", "message"),
    [
        *((record, "more cells") for record in (b"2,7,500\n", b"2,7,\r\n", b"2,7,,x")),
        (b'2,"7\n3,8\n', "open quote"),
    ],
)
def test_malformed_record_raises_error_with_file_name(
    spark, tmp_path, record, message, multi_line
):
    write_files(tmp_path, {"bills.csv": b"id,amount\n1,30\n" + record})
    with pytest.raises(Exception, match=f"bills.csv: .*{message}"):
        read_table(
            spark, tmp_path / "bills.csv", {"id": "int"}, multiLine=multi_line
        ).filter("id = 1").count()


def test_large_csv_can_be_split_across_partitions(spark, tmp_path, configure):
    write_files(
        tmp_path,
        {
            "in.csv": b"id,note\n"
            + b"".join(b'%d,"a, b"\r\n' % i for i in range(50_000))
        },
    )
    configure("spark.sql.files.maxPartitionBytes", "100000")
    df = read_table(spark, tmp_path / "in.csv", {"id": "bigint"}, multiLine=False)
    with_partition_id_df = df.withColumn("task", spark_partition_id())
    num_partitions, row_count, id_sum = with_partition_id_df.agg(
        count_distinct("task"), count("*"), F.sum("id")
    ).first()
    assert num_partitions > 4 and (row_count, id_sum) == (50_000, sum(range(50_000)))


@pytest.mark.parametrize("multi_line", [True, False])
def test_only_first_csv_record_is_treated_as_header(spark, tmp_path, multi_line):
    write_files(tmp_path, {"in.csv": b"\r\nx,y\r\n1,2\nx,y\r\n"})
    df = read_table(
        spark, tmp_path / "in.csv", dict.fromkeys("xy", "string"), multiLine=multi_line
    )
    assert_rows(df, [("1", "2"), ("x", "y")])
    assert_rows(df.filter("x = '1'"), [("1", "2")])


@pytest.mark.parametrize(
    ("odd_record", "is_shared"),
    [
        (b'"x ""y"""\r\n\r\n', True),
        (b'"x\ny"\n', False),
        (b'"x\ry"\n', False),
        (b" \n", False),
    ],
)
def test_large_csv_is_split_only_when_records_are_preserved(
    spark, tmp_path, configure, odd_record, is_shared
):
    records = b"".join(b'%d,"a, b"\r\n%d\n' % (i, i) for i in range(2_000))
    write_files(
        tmp_path, {"in.csv": b"id,note\n" + records + odd_record + b"last,one\r\n"}
    )
    configure("spark.sql.files.maxPartitionBytes", "5000")
    path = tmp_path / "in.csv"
    column_types = {"id": "string", "note": "string"}
    df = read_table(spark, path, column_types)
    assert (df.rdd.getNumPartitions() > 4) == is_shared
    assert_rows(df, collect_rows(read_table(spark, path, column_types, multiLine=True)))


def test_read_table_merges_parquet_schemas(spark, tmp_path):
    files = {
        "1.parquet": make_parquet_bytes({"a": [1]}),
        "2.parquet": make_parquet_bytes({"a": [2], "b": [3]}),
    }
    assert_rows(
        read_table(spark, write_files(tmp_path / "in.parquet", files)),
        [(1, None), (2, 3)],
    )


def test_read_table_includes_last_record_in_schema_inference(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "in.csv": b"a,b,c,d,e\n"
            + b"1,1,,x,1\n" * 3 * INFERENCE_SAMPLE_SIZE
            + b"x,0.5,true,1,1\n"
        },
    )
    column_types = [dtype for _, dtype in read_table(spark, tmp_path / "in.csv").dtypes]
    assert column_types == ["string", "double", "boolean", "string", "bigint"]


def test_read_table_allows_blank_and_duplicate_column_names(spark, tmp_path):
    workbook = make_raw_workbook(
        f'<row r="1">{make_text_cell("B1", "a")}</row>' + make_text_row(2, "0", "x")
    )
    write_files(
        tmp_path,
        {"blank.csv": b",a\n0,x\n", "twice.csv": b"a,A\n0,x\n", "blank.xlsx": workbook},
    )
    for name, columns in {
        "blank.csv": ["_c0", "a"],
        "twice.csv": ["a0", "A1"],
        "blank.xlsx": ["", "a"],
    }.items():
        df = read_table(spark, tmp_path / name)
        assert (df.columns, collect_rows(df)) == (columns, [(0, "x")])


def test_read_table_rejects_mismatched_csv_headers(spark, tmp_path):
    write_files(tmp_path, {"a.csv": b"x,y\n1,2\n", "b.csv": b"y,x\n2,1\n"})
    with pytest.raises(Exception, match="header does not conform"):
        read_table(spark, tmp_path / "*.csv").collect()


def test_read_table_accepts_column_types_and_reader_options(spark, tmp_path):
    write_files(
        tmp_path, {"in.csv": "id;name;day\n007;é;2024-01-01\n".encode("latin-1")}
    )
    column_types = {"day": "date", "id": "string", "name": "string"}
    df = read_table(
        spark, tmp_path / "in.csv", column_types, sep=";", encoding="iso-8859-1"
    )
    assert collect_rows(df) == [(date(2024, 1, 1), "007", "é")]


def test_read_table_requires_readable_workbooks_with_matching_columns(spark, tmp_path):
    workbooks = {
        "a.xlsx": make_raw_workbook(
            make_text_row(1, "Site ID", "Note") + make_text_row(2, "1", "x")
        ),
        "b.xlsx": make_raw_workbook(
            make_text_row(1, "Note", "Site ID") + make_text_row(2, "y", "2")
        ),
    }
    write_files(tmp_path, workbooks)
    assert read_table(spark, tmp_path / "a.xlsx").dtypes == [
        ("Site ID", "bigint"),
        ("Note", "string"),
    ]
    assert_rows(read_table(spark, tmp_path / "*.xlsx"), [(1, "x"), (2, "y")])
    write_files(
        tmp_path,
        {
            "c.xlsx": make_raw_workbook(make_text_row(1, "Other")),
            "more/cut.xlsx": workbooks["a.xlsx"][:50],
        },
    )
    with pytest.raises(ValueError, match="c.xlsx: its columns are not those of a.xlsx"):
        read_table(spark, tmp_path / "*.xlsx")
    with pytest.raises(ValueError, match="cut.xlsx: BadZipFile"):
        read_table(spark, tmp_path / "more/cut.xlsx")


@pytest.mark.parametrize("name", ["a.txt", "a.csv.gz", "a.xls", "csv"])
def test_read_table_rejects_unsupported_extensions(spark, name):
    with pytest.raises(ValueError, match="Cannot read"):
        read_table(spark, name)


def test_read_inputs_deduplicates_paths_and_preserves_order(spark, tmp_path):
    folder = write_files(
        tmp_path, {"z.parquet": make_parquet_bytes({"z": [1]}), "a.csv": b"a\n1\n"}
    )
    tables = read_inputs(spark, ["z.parquet", "a.csv", "z.parquet"], folder)
    assert [(name, df.columns) for name, df in tables.items()] == [
        ("z.parquet", ["z"]),
        ("a.csv", ["a"]),
    ]
