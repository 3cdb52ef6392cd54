"""Tests for reading and writing CSV. The malformed files are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import random

import pytest

from marginbook import Books, Csv, InputError, jobs, reports
from marginbook.sources.csv_files import scan_csv_files
from marginbook.sources.layouts import PRODUCT_COSTS
from marginbook.storage.outputs import OutputFolder
from tests import samples
from tests.samples import REPORT_HEADER, EDGE_CASE_NAME, delivered_file
from tests.support import assert_rows_equal, make_df, collect_rows


def _random_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(3)
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\r",
        "\n\n",
        "\\",
        " ",
        "a",
        "é",
        "😀",
        "#",
        "'",
        "\t",
    ]
    return ["".join(rng.choices(tokens, k=rng.randrange(1, 7))) for _ in range(count)]


def _scan_costs(spark, path):
    return scan_csv_files(spark, [(PRODUCT_COSTS, str(path))])["product_costs"]


def test_reads_quoted_fields_across_input_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 701)
    texts = [*_random_edge_case_texts(300), "long\n" * 400]
    expected = []
    for file_no, line_ending in enumerate(["\r\n", "\n"], 1):
        buffer = io.StringIO(
            f'\ufeff{line_ending}"other\nnotes",REAL COST,product.id{line_ending}', ""
        )
        buffer.seek(0, io.SEEK_END)
        writer = csv.writer(
            buffer, lineterminator=line_ending, quoting=csv.QUOTE_NONNUMERIC
        )
        for index, text in enumerate(texts):
            expected.append(
                (file_no, buffer.getvalue().count("\n") + 1, text, str(index))
            )
            writer.writerow([text, index, text])
            buffer.write(line_ending if index % 50 == 0 else "")
        (tmp_path / f"costs {file_no}.csv").write_bytes(buffer.getvalue().encode())
    scan = _scan_costs(spark, tmp_path)
    assert_rows_equal(scan.rows.drop("source_file"), expected)
    assert scan.ragged.isEmpty()


def test_lookup_files_are_concatenated_in_name_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Item,real_cost\nP,1\nP,2\nQ,3\nR,4,5\n")
    (tmp_path / "b.CSV.gz").write_bytes(gzip.compress(b"real_cost,Item\n9,Q"))
    (tmp_path / "notes.txt").write_text("not an export")
    books = Books(spark, {"product_costs": Csv(str(tmp_path), {"product_id": "Item"})})
    assert_rows_equal(
        books.costs.selectExpr("product_id", "int(cost)"), [("P", 2), ("Q", 9)]
    )
    assert_rows_equal(
        books.input(PRODUCT_COSTS).ragged.drop("source_file"), [(5, "R,4,5")]
    )


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("Product_id,price\nP,1\n", "bad.csv lacks the required column 'real_cost'"),
        ("", "1 of its 2 files are empty"),
        (
            'Product_id,real_cost\nP,1\n"Q,2\nR,3\n',
            "bad.csv has broken quotes on line 3",
        ),
        (
            'Product_id,real_cost\n13" A,1\nQ,2\n15" B,3\n',
            "bad.csv has broken quotes on line 2",
        ),
        (
            'Product_id,real_cost\n"P,1\nQ,2\n"R,3\n',
            "bad.csv has broken quotes on line 2",
        ),
        ('Product_id,real_cost\n"P"x,1\n', "bad.csv has broken quotes on line 2"),
    ],
)
def test_invalid_files_raise_descriptive_errors(spark, tmp_path, text, complaint):
    (tmp_path / "good.csv").write_text("Product_id,real_cost\nP,1\n")
    (tmp_path / "bad.csv").write_text(text)
    with pytest.raises(InputError, match=complaint):
        _scan_costs(spark, tmp_path)


def test_missing_inputs_and_columns_raise_descriptive_errors(spark, tmp_path):
    error_cases = {
        "there is nothing at": str(tmp_path),
        "needs the input product_costs": {},
        "there is no CSV file": {"product_costs": Csv(str(tmp_path))},
        "lacks the required column 'entry_no', 'cost_text'": {
            "product_costs": make_df(spark, [], "product_id string")
        },
    }
    for expected_error, source in error_cases.items():
        with pytest.raises(InputError, match=expected_error):
            jobs.keep_last_per_product(spark, source)


def test_arrival_time_is_required_only_by_jobs_that_use_it(spark, empty_source):
    no_arrival_df = Books(spark, empty_source).flat_sales.drop("received_at")
    assert jobs.clean_flat_lines(spark, {"flat_sales": no_arrival_df}).isEmpty()
    with pytest.raises(InputError, match="needs the column 'received_at'"):
        reports.approx_best_sellers(spark, {"flat_sales": no_arrival_df})


@pytest.mark.parametrize("null", ["", "NA"])
def test_csv_round_trip_is_lossless(spark, tmp_path, null):
    texts = [
        *_random_edge_case_texts(300),
        EDGE_CASE_NAME,
        "x" * 100_000,
        "null",
        "a\0b",
        None,
    ]
    rows = [(text, index / 7e-9, text) for index, text in enumerate(texts)] + [
        (None, None, None)
    ]
    input_df = make_df(spark, rows, "first string, number double, last string")
    written_df = OutputFolder(spark, str(tmp_path)).csv("table", input_df, null)
    assert sorted(collect_rows(written_df), key=repr) == sorted(rows, key=repr)


def _reference_parse_csv(text: str) -> list[list[str]] | None:
    """Parse CSV text into records character by character; return None on malformed quoting."""
    records, cells, cell, state = [], [], "", "start"
    for index, char in enumerate(f"{text}\n"):
        if state == "quoted":
            state, cell = ("closed", cell) if char == '"' else ("quoted", cell + char)
        elif char == '"':
            if state == "plain":
                return None
            state, cell = "quoted", cell + '"' * (state == "closed")
        elif char in ",\n":
            if char == "," or cells or state != "start":
                cells.append(cell)
            if char == "\n" and cells:
                records, cells = [*records, cells], []
            state, cell = "start", ""
        elif text[index : index + 2] != "\r\n":
            if state == "closed":
                return None
            state, cell = "plain", cell + char
    return None if state == "quoted" else records


def test_delivered_file_scan_matches_reference_parser(spark, tmp_path):
    rng = random.Random(5)
    cells = [
        "",
        "a",
        "NA",
        '""',
        '"NA"',
        '"a,b"',
        '""""',
        '"x\n\ny"',
        '"\r\n"',
        "\r",
        " ",
        "\\",
    ]
    texts, expected = [], []
    for file_id in range(1, 200):
        widths = rng.choices([12, 12, 12, 11, 13, 1, 0], k=rng.randrange(6))
        lines = [
            REPORT_HEADER,
            *(",".join(rng.choices(cells, k=width)) for width in widths),
        ]
        text = rng.choice(["\n", "\r\n"]).join(lines)
        offset = rng.randrange(len(REPORT_HEADER), len(text) + 1)
        texts.append(
            rng.choice([text, text, text[:offset], f'{text[:offset]}"{text[offset:]}'])
        )
        for record_no, record in enumerate(_reference_parse_csv(texts[-1]) or []):
            if record_no and len(record) == 12:
                values = (None if cell in ("", "NA") else cell for cell in record)
                expected.append((file_id, record_no, *values))
    source = samples.write_inputs(
        tmp_path, csv_exports=[delivered_file(text) for text in texts]
    )
    assert len(expected) > 100
    assert_rows_equal(jobs.scan_sales_report(spark, source), expected)


def test_intake_check_classifies_files(spark, tmp_path):
    flat_header = (
        "Date,Transaction.Number,LOCATION,sales_amount,Sales Returns,Product id"
    )
    flat_csv = f"{flat_header}\n1,2,3,4,5,6\n1\n"
    texts = [
        "\ufeff\r\n",
        f'{REPORT_HEADER}\n"cut off',
        "a,b",
        REPORT_HEADER,
        flat_csv,
        flat_csv,
    ]
    source = samples.write_inputs(
        tmp_path / "in", csv_exports=[delivered_file(text) for text in texts]
    )
    assert_rows_equal(
        jobs.export_intake_check(spark, source, output=str(tmp_path)),
        [
            (1, "empty", None, None, None),
            (2, "bad_quotes", None, None, None),
            (3, "unknown", None, None, None),
            (4, "report", 0, 0, None),
            (5, "flat", 1, 1, None),
            (6, "flat", 1, 1, 5),
        ],
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine/unusable_files"))
    assert_rows_equal(
        quarantine_df.select("file_id", "csv_text"), list(enumerate(texts[:3], 1))
    )
