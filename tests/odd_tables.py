"""Small synthetic versions of every input table, covering the edge cases the inputs may contain."""

import csv
import io
import random
from itertools import product
from pathlib import Path

from keepwell.schemas import FEATURE_SOURCES, TABLE_SCHEMAS, file_schema
from tests.builders import add_file, april_timestamp

LEAST, GREATEST = -(2**31), 2**31 - 1
# The first two keys sort differently in UTF-8 and UTF-16.
KEYS = [
    *("\N{MUSICAL NOTE}", "\N{FULLWIDTH TILDE}", "a", "A", " a", "a ", " "),
    *("com,ma", 'quo"te', '""', "back\\", "#hash", "msno", "null"),
]
KEYS_WITH_LINE_BREAKS = ["two\nlines", "cr\r\nlf", "ends\r"]
VALID_DATES = [
    20170331,
    20170401,
    20170301,
    20170228,
    20161201,
    20161130,
    20160229,
    16770922,
    22620411,
]
INVALID_DATES = [
    20170229,
    16770921,
    22620412,
    99991231,
    0,
    -20170301,
    LEAST,
    GREATEST,
    None,
]
NUMBERS = [0, 1, 1, 18, 19, 35, 50, 51, 149, -1, LEAST, GREATEST, None]
SECONDS = [
    0.0,
    -0.0,
    0.25,
    -5.0,
    86400.0,
    86400.5,
    1e300,
    float("inf"),
    float("-inf"),
    float("nan"),
    None,
]
REQUEST_BODIES = [
    *(
        None,
        "",
        "[]",
        "{}",
        '{"features": 1}',
        '{"features": {}}',
        '{"features": {"bd": null}}',
    ),
    '{"features": {"bd": 18.5, "city": "1", "age_group": 3, "": true}, "top_n": -1}',
    '{"top_n": 0, "features": {"bd": 1, "bd": 51, "total_paid": -1e3}}',
    '{"features": {"total_paid": 149}, "top_n": 2.5}',
]
LOGGED_FEATURES = [None, "{}", '{"bd": 20}', '{"bd": 1, "bd": 60}', '{"bd": "20"}', "{"]
HYPERPARAMETERS = [
    ("rate", "0.050"),
    ("rate-2", ""),
    ("\N{MUSICAL NOTE}", " a;b"),
    ("\N{FULLWIDTH TILDE}", "="),
]


def _random_value(rng: random.Random, column: str) -> object:
    if column.endswith(("date", "time")):
        return rng.choice(VALID_DATES * 4 + INVALID_DATES)
    choices = {
        "msno": [*KEYS, "a", "a", "stranger", "", None],
        "gender": ["male", "", " ", "unknown", 'a, "b"', None],
        "is_churn": [0, 1, 2, None],
        "total_secs": SECONDS,
    }
    return rng.choice(choices.get(column, NUMBERS))


def _rows(rng: random.Random, table: str, count: int) -> list[dict]:
    return [
        {column: _random_value(rng, column) for column in file_schema(table).names}
        for _ in range(count)
    ]


def _random_csv_content(rng: random.Random, table: str) -> str:
    columns = [*file_schema(table).names, "extra"]
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer,
        rng.sample(columns, len(columns) - rng.randint(0, 1)),
        extrasaction="ignore",
        lineterminator=rng.choice(["\n", "\r\n"]),
        quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
    )
    writer.writeheader()
    writer.writerows(_rows(rng, table, rng.randint(0, 3)))
    prefix = rng.choice(["", "\N{BYTE ORDER MARK}"])
    suffix = rng.choice(["", "\n", "cut off", "," * 12])
    return prefix + buffer.getvalue() + suffix


def write_models(folder: Path) -> None:
    """Write one model that uses age group but not age, has a single-leaf tree and can predict log-odds of exactly 0."""
    add_file(
        folder,
        "model_meta",
        [
            (
                7,
                "m",
                "1",
                april_timestamp(2),
                0.5,
                0.5,
                3,
                2,
                "x",
                ["total_paid", "age_group", "city"],
            )
        ],
    )
    nodes = [
        (0, 0, "age_group", 0.0, ["unknown", "51+"], 1, 2, 0.0, 10),
        (0, 1, "total_paid", 149.0, [], 3, 4, 0.0, 6),
        (0, 2, "", 0.0, [], -1, -1, -0.5, 4),
        (0, 3, "", 0.0, [], -1, -1, -30.0, 5),
        (0, 4, "", 0.0, [], -1, -1, 30.0, 1),
        (1, 0, "", 0.0, [], -1, -1, 0.5, 10),
    ]
    add_file(folder, "model_nodes", [(7, *node) for node in nodes])


def write_edge_case_tables(folder: Path) -> None:
    """Write every table with extreme values, invalid dates, near-identical keys and duplicate rows."""
    rng = random.Random(11)
    labelled_keys = [*KEYS, *KEYS_WITH_LINE_BREAKS]
    members = zip(_rows(rng, "members", 15), labelled_keys[2:], strict=True)
    contents = [
        (table, _random_csv_content(rng, table)) for table in FEATURE_SOURCES * 6
    ] + [("members", "")]
    files = [
        (n, table, april_timestamp(20 - n % 3), content)
        for n, (table, content) in enumerate(contents)
    ]
    requests = [
        (
            n,
            april_timestamp(1 + n % 3),
            ["single", "explain", "Single"][n // 20],
            REQUEST_BODIES[n % 10],
        )
        for n in range(60)
    ]
    scores = [0.0, 0.1, 0.3, 0.5, 1.0]
    batch_preds = [
        (april_timestamp(1 + n % 3), rng.choice([*KEYS, ""]), None) for n in range(60)
    ]
    single_preds = [
        (april_timestamp(4), None, features) for features in LOGGED_FEATURES
    ]
    metric_keys = list(
        product("xyz", ["cv"], ["fold_logloss", "fold_auc"], range(1, 6))
    )
    metric_values = [0.25, 0.5, 0.75] * 3 + [float("inf"), float("-inf"), float("nan")]
    tables = {
        "train_labels": [(key, n % 2) for n, key in enumerate(labelled_keys)],
        "sample_submission": [
            (key, None) for key in [*labelled_keys, "a", "", None, "stranger"]
        ],
        "members": [{**row, "msno": key} for row, key in members],
        "payments": [
            {**row, "src_seq": n - 50}
            for n, row in enumerate(_rows(rng, "payments", 200))
        ],
        "user_logs": _rows(rng, "user_logs", 100) * 2,
        "raw_files": files + files[:5],
        "api_requests": requests + requests[::4],
        "prediction_log": [
            (n, *row, rng.choice(scores), n % 2)
            for n, row in enumerate(batch_preds + single_preds)
        ],
        "run_metrics": [
            (*row, rng.choice(metric_values), april_timestamp(1))
            for row in metric_keys * 2
        ],
        "run_params": [
            (run, param, value) for run in "xyw" for param, value in HYPERPARAMETERS
        ]
        * 2,
    }
    for table, rows in tables.items():
        add_file(folder, table, rows)
    write_models(folder)


def write_empty_tables(folder: Path) -> None:
    """Write every table with no rows, except the model tables, which hold one model."""
    for table in TABLE_SCHEMAS.keys() - {"model_meta", "model_nodes"}:
        add_file(folder, table, [])
    write_models(folder)
