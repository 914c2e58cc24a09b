"""Tests for parsing delivered files. All inputs are synthetic and contain deliberate errors."""

from datetime import date

import pytest
from keepwell.operators.deliveries import (
    audit_lines,
    refused_lines,
    split_deliveries,
    parse_accepted_lines,
)
from keepwell.plans.refresh import Refresher
from keepwell.schemas import RAW_FILES
from keepwell.sources.raw import RawTables
from tests.builders import add_file, april_timestamp, make_df, sorted_rows

MEMBER_FILE = (
    '\ufeff"gender",bd,remark,msno\r\n'
    ' não diz ,+031,"checked, then ""resent""",a\r\n'
    "\r\n"
    "male,31,too few\n"
    'male,31,,""\n'
    '"""x"",y","2147483648",, b\n'
    " \n"
    ", 7,,c"
)


@pytest.fixture
def files(spark):
    return lambda *rows: make_df(spark, RAW_FILES, rows)


@pytest.fixture
def refresher(spark, tmp_path, workspace):
    add_file(tmp_path, "train_labels", [("a", 0), ("b", 1)])
    add_file(
        tmp_path,
        "members",
        [("a", 1, 20, "male", 7, 20170101), ("new", 2, 40, None, 3, 20170301)],
    )
    add_file(tmp_path, "payments", [(900, "a", 30, 149, 149, 1, 20170301, 20170331, 0)])
    add_file(
        tmp_path, "user_logs", [{"msno": "a", "log_date": 20170101, "total_secs": 30.0}]
    )
    return Refresher(RawTables(spark, tmp_path), workspace)


def test_lines_are_classified_as_accepted_or_rejected(files):
    lines = split_deliveries(
        files(*[(1, "members", april_timestamp(1), MEMBER_FILE)] * 2)
    )
    assert sorted_rows(
        parse_accepted_lines(lines, "members"), "row_no", "msno", "city", "bd", "gender"
    ) == [
        (1, "a", None, 31, " não diz "),
        (2, " b", None, None, '"x",y'),
        (3, "c", None, None, None),
    ]
    assert sorted_rows(refused_lines(lines), "line_no", "reason", "line") == [
        (4, "malformed", "male,31,too few"),
        (5, "keyless", 'male,31,,""'),
        (7, "malformed", " "),
    ]


def test_audit_includes_empty_files_and_files_without_key_column(files):
    contents = [
        MEMBER_FILE,
        "",
        "\ufeff",
        "msno,city\n",
        "MSNO,bd\na,1\n",
        "\na\nb,c\n",
        'msno,""\n',
    ]
    audit = audit_lines(
        split_deliveries(
            files(
                *(
                    (n, "members", april_timestamp(1), text)
                    for n, text in enumerate(contents)
                )
            )
        )
    )
    assert sorted_rows(audit.drop("dataset", "arrived_at")) == [
        (0, 6, 2, 1, 3, 3, 1),
        (1, 0, 0, 0, 0, 6, 0),
        (2, 0, 0, 0, 0, 6, 0),
        (3, 0, 0, 0, 0, 4, 0),
        (4, 1, 0, 1, 0, 5, 1),
        (5, 2, 1, 1, 0, 6, 1),
        (6, 0, 0, 0, 0, 5, 1),
    ]


def test_total_secs_parses_only_decimal_literals(files):
    invalid_values = ["NaN", "Infinity", "1d", " 1", "0x1p3", "."]
    expected = {
        "1.5": 1.5,
        "-2E3": -2000,
        ".5": 0.5,
        "+7.": 7,
        **dict.fromkeys(invalid_values),
    }
    content = "msno,total_secs,log_date\n" + "".join(
        f"{text},{text},20170228\n" for text in expected
    )
    parsed_df = parse_accepted_lines(
        split_deliveries(files((1, "user_logs", april_timestamp(1), content))),
        "user_logs",
    )
    assert dict(sorted_rows(parsed_df, "msno", "total_secs")) == expected
    assert set(sorted_rows(parsed_df, "log_date")) == {(date(2017, 2, 28),)}
