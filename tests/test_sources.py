"""Tests for reading files and uploads. All file content, including the malformed lines, is synthetic."""

from __future__ import annotations

import csv
import re

import pandas as pd
import pytest

from pricewright.functions.sql import literal
from pricewright.queries.profiling import csv_folder_round_trip, csv_upload_ingest
from pricewright.runtime import (
    OUTPUT_ROOT_SETTING,
    get_checkpoint_dir,
    checkpoint_with_size,
)
from pricewright.sources.files import (
    NULL_TOKENS,
    clean_column_names,
    load_table,
    with_row_key,
)
from pricewright.sources.folders import Folder, sanitize_path_component
from pricewright.sources.uploads import parse_uploads
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    frame,
    load,
    read_json,
    collect_sorted_rows,
    to_pandas,
)


def parse_fields_strict(line):
    """Split a CSV line into fields, or return None if its quoting is malformed."""
    state = "start"
    for char in line:
        char_class = char if char in '",' else "other"
        state = {
            "start": {'"': "quoted", ",": "start", "other": "bare"},
            "bare": {",": "start", "other": "bare"},
            "quoted": {'"': "closed", ",": "quoted", "other": "quoted"},
            "closed": {'"': "quoted", ",": "start"},
        }[state].get(char_class)
        if state is None:
            return None
    return None if state == "quoted" else next(csv.reader([line]))


def reference_parse_line(header, line, columns):
    names = [
        name.lower().replace(" ", "_") if name and "Unnamed" not in name else None
        for name in header or []
    ]
    valid_names = [name for name in names if name]
    fields = parse_fields_strict(line)
    if header is None or len(set(valid_names)) < len(valid_names):
        return ["bad_header"] + [None] * len(columns)
    if fields is None or len(fields) > len(names):
        return ["bad_line"] + [None] * len(columns)
    record = {
        name: field for name, field in zip(names, fields) if field not in NULL_TOKENS
    }
    for name in {"inches", "price"} & set(record):
        record[name] = (
            float(record[name])
            if re.fullmatch(r" *[-+]?[\d.]+([eE][-+]?\d+)? *", record[name])
            else None
        )
    return ["ok"] + [record.get(column) for column in columns]


def test_upload_ingest_matches_reference_parser(
    any_size, medium_tables, output, tmp_path
):
    actual, expected = csv_upload_ingest(any_size, medium_tables, output.path), []
    for file_id, file in (
        load(medium_tables, "upload_lines").sort_values("line_no").groupby("file_id")
    ):
        (_, header_line), *lines = (
            (n, line.removesuffix("\r")) for n, line in zip(file.line_no, file.line)
        )
        header = parse_fields_strict(header_line.removeprefix(chr(0xFEFF)))
        expected += [
            (file_id, n, *reference_parse_line(header, line, actual.columns[3:]))
            for n, line in lines
            if line
        ]
    assert_same_rows(actual.collect(), expected)
    n_ok = sum(row[2] == "ok" for row in expected)
    lines = output.read_table("lines")
    assert (
        lines.where("status = 'ok'").count()
        == read_json(tmp_path / "report.json")["rows_loaded"]
        == n_ok
    )
    assert (
        lines.where("NOT is_header").dropna(subset=["reason", "raw_line"]).count()
        == len(expected) - n_ok
        > 0
    )
    assert all("/lines/status=" in file for file in actual.inputFiles())


def test_parse_uploads_handles_edge_cases(spark):
    long_note = 'say ""hi"", ' * 20_000
    lines = [
        (1, 5, chr(0xFEFF) + ',"Seller Note",PRICE\r'),
        (1, 6, '0,"a, ""b"" \\", 1e3 \r'),
        (1, 7, "\r"),
        (1, 8, '1,"NA"'),
        (1, 9, '2,15" screen,5'),
        (1, 10, "3,x,5,"),
        (1, 11, f'4,"{long_note}",1e999'),
        (2, 1, "price,Price"),
        (2, 2, "1,2"),
        (3, 1, '"price'),
        (3, 2, "1"),
        (4, 1, "only a header"),
    ]
    uploads = frame(spark, "file_id int, line_no int, line string", lines)
    parsed = parse_uploads(uploads, "seller_note string, price double")
    assert collect_sorted_rows(
        parsed.where("is_header").select("file_id", "raw_line")
    ) == [(2, "price,Price"), (3, '"price')]
    assert_same_rows(
        parsed.where("NOT is_header").drop("is_header", "reason", "raw_line").collect(),
        [
            (1, 6, "ok", 'a, "b" \\', 1000.0),
            (1, 8, "ok", None, None),
            (1, 9, "bad_line", None, None),
            (1, 10, "bad_line", None, None),
            (1, 11, "ok", long_note.replace('""', '"'), None),
            (2, 2, "bad_header", None, None),
            (3, 2, "bad_header", None, None),
        ],
    )


def test_load_csv_normalizes_column_names_and_infers_types(spark, tmp_path):
    lines = [
        ",Type Name,Ram,Inches,Touch,Unnamed: 5",
        '0,"Note, ""book""",8,13.3,True,',
        "1,n/a,NA,15,false,",
    ]
    (tmp_path / "in.csv").write_text("\r\n".join(lines), encoding="utf-8-sig")
    df = load_table(spark, str(tmp_path / "in.csv"))
    assert df.dtypes == [
        ("type_name", "string"),
        ("ram", "bigint"),
        ("inches", "double"),
        ("touch", "boolean"),
    ]
    keyed_df, key = with_row_key(df, None)
    ordered_rows = [row[1:] for row in keyed_df.orderBy(key).collect()]
    assert ordered_rows == [('Note, "book"', 8, 13.3, True), (None, None, 15.0, False)]


def test_column_name_collision_after_cleaning_raises(spark):
    with pytest.raises(ValueError, match="seller_note"):
        clean_column_names(frame(spark, "`Seller Note` int, seller_note int", []))


def test_csv_round_trip_preserves_values(spark, output):
    df = frame(
        spark,
        "note string, price double",
        [(' padded, "quoted" \\ ', 1.5), (None, -2.0)],
    )
    output.write_csv("table.csv", df)
    assert collect_sorted_rows(
        load_table(spark, (output / "table.csv").path)
    ) == collect_sorted_rows(df)


def test_csv_folder_round_trip_handles_different_headers(spark, awkward_tables, output):
    offers = load(awkward_tables, "offers").set_index("offer_id").sort_index()
    expected = offers.mask(offers.isin(NULL_TOKENS), None)
    actual = to_pandas(
        csv_folder_round_trip(spark, awkward_tables, output.path), "offer_id"
    )
    assert expected.title.str.contains("\n").any()
    pd.testing.assert_frame_equal(actual, expected, check_dtype=False, check_exact=True)
    inferred = load_table(spark, (output / "offers").path)
    assert (
        inferred.count() == len(offers)
        and dict(inferred.dtypes)["offer_id"] == "bigint"
    )


def test_csv_round_trip_preserves_embedded_newlines_and_quotes(spark, output):
    notes = [
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        'ends in "',
        '"',
        '""',
        'x","y',
        "back\\",
        '\\"\n',
        "#1",
        "note",
        " ",
    ]
    df = frame(
        spark, "note string, id bigint", [(note, i) for i, note in enumerate(notes)]
    )
    for name, table in {
        "one file": df.coalesce(1),
        "many": df.repartitionByRange(len(notes), "id"),
    }.items():
        output.write_csv(name, table)
        assert collect_sorted_rows(
            load_table(spark, (output / name).path)
        ) == collect_sorted_rows(df)


def test_csv_files_are_unioned_by_column_name(spark, tmp_path):
    for name, content in {
        "a [1]": "ram,price\n8,500\n",
        "b": "Price,Ram,Note\n900,16,x\n",
        "c": "price,ram\n",
    }.items():
        (tmp_path / name).write_text(content)
    actual = load_table(spark, str(tmp_path)).select("ram", "price", "note")
    assert sorted(collect_sorted_rows(actual)) == [(8, 500, None), (16, 900, "x")]


@pytest.mark.parametrize(
    "records", ['1,"open\n2,x', '1,"open\n2,"x"y"', "1,x,surplus", "1"]
)
def test_malformed_records_raise(spark, tmp_path, records):
    (tmp_path / "in.csv").write_text(f"id,note\n0,fine\n{records}\n")
    with pytest.raises(ValueError, match="broken quoting"):
        load_table(spark, str(tmp_path / "in.csv"))


def test_folder_does_not_overwrite_existing_output(spark, output):
    output.write_table("table", spark.range(3))
    output.write_document("figures", {"defined": 1.5, "undefined": NAN})
    with pytest.raises(Exception, match="already exists"):
        output.write_table("table", spark.range(1))
    with pytest.raises(Exception, match="already exists"):
        output.write_document("figures", {})
    assert output.read_table("table").count() == 3
    assert output.read_document("figures") == {"defined": 1.5, "undefined": None}


def test_checkpoint_counts_rows_when_observed_metrics_are_missing(spark, monkeypatch):
    monkeypatch.setattr("pyspark.sql.Observation.get", {})
    assert checkpoint_with_size(spark.range(7)).n_rows == 7


def test_run_folders_are_unique_and_outside_checkpoint_dir(spark, tmp_path):
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    assert not Folder.for_run(spark, "job").path.startswith(get_checkpoint_dir(spark))
    assert Folder.for_run(spark, "job").path.startswith(
        f"{warehouse}/pricewright/runs/job-"
    )
    session = spark.newSession()
    session.conf.set(OUTPUT_ROOT_SETTING, str(tmp_path))
    first_path, second_path = (Folder.for_run(session, "job").path for _ in range(2))
    assert first_path != second_path and first_path.startswith(f"{tmp_path}/job-")


def test_sanitize_path_component_prevents_path_traversal():
    assert sanitize_path_component("../../etc") == "etc"


def test_sql_literals_preserve_exact_values(spark):
    values = [
        "it's",
        "back\\slash",
        "${env:HOME}",
        "岚\n",
        -0.1,
        1e-320,
        -INF,
        -(2**63),
        True,
        None,
        [1.5, 2.5],
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
