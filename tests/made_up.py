"""Generators for small synthetic test tables with dirty data and hot keys."""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from txnrisk.columns import COMPONENTS

DAY = 86_400
CLOCK_EPOCH = datetime(2024, 1, 1, tzinfo=UTC)
TEXT_COMPONENTS = ("v9", "v22")

_TIMESTAMP_TYPE = pa.timestamp("us", tz="UTC")
_PAYMENT_FIELDS = [
    ("merchant_id", pa.int64()),
    ("time", pa.struct([("long", pa.int64()), ("string", pa.string())])),
    *(
        (name, pa.string() if name in TEXT_COMPONENTS else pa.float64())
        for name in COMPONENTS
    ),
    ("amount", pa.float64()),
]
_LINE_FIELDS = [
    ("file_path", pa.string()),
    ("line_no", pa.int64()),
    ("line", pa.string()),
]

SCHEMAS = {
    "card_txns": pa.schema(
        [("txn_id", pa.int64()), *_PAYMENT_FIELDS, ("class", pa.int64())]
    ),
    "txn_feed": pa.schema(
        [
            ("message_id", pa.int64()),
            ("txn_id", pa.int64()),
            ("received_at", _TIMESTAMP_TYPE),
            *_PAYMENT_FIELDS,
        ]
    ),
    "label_updates": pa.schema(
        [
            ("update_id", pa.int64()),
            ("txn_id", pa.int64()),
            ("reported_at", _TIMESTAMP_TYPE),
            ("class", pa.int64()),
            ("note", pa.string()),
        ]
    ),
    "run_predictions": pa.schema(
        [(name, pa.int64()) for name in ("run_id", "txn_id", "merchant_id")]
        + [(name, pa.float64()) for name in ("time_seconds", "amount", "class")]
        + [(name, pa.float64()) for name in ("prediction", "fraud_score")]
    ),
    "model_runs": pa.schema(
        [
            ("run_id", pa.int64()),
            ("model_name", pa.string()),
            ("baseline_run_id", pa.int64()),
            ("output_folder", pa.string()),
            ("started_at", _TIMESTAMP_TYPE),
        ]
    ),
    "landing_lines": pa.schema([*_LINE_FIELDS, ("uploaded_at", _TIMESTAMP_TYPE)]),
    "export_lines": pa.schema(_LINE_FIELDS),
    "manifests": pa.schema(
        [("manifest_id", pa.int64()), ("title", pa.string()), ("body", pa.string())]
    ),
}

EDGE_CASE_STRINGS = (
    *(
        "",
        " ",
        " 2 ",
        "+.5",
        "7.",
        "-1E-2",
        "1e",
        "1.5d",
        "0x1p3",
        "1_000",
        "1,5",
        "\t1",
        "1 2",
    ),
    *("NaN", "-nan", " inf", "-Infinity", "+INF", "−1", "１２", "x" * 5_000),
)
_EDGE_CASE_DOUBLES = (None, math.nan, math.inf, -math.inf)
_EDGE_CASE_AMOUNTS = (*_EDGE_CASE_DOUBLES, 0.0, -3.5, 10.0, 50.0, 100.0, 500.0)
_EDGE_CASE_TIMES = (
    None,
    *(
        {"long": None, "string": text}
        for text in (None, "", "n/a", " 4.32e5 ", "-0.5", "inf")
    ),
    *(
        {"long": second, "string": None}
        for second in (-1, 0, 3_599, 3_600, 432_000, -DAY - 1)
    ),
)


def seconds_to_timestamp(seconds: float) -> datetime:
    """Convert seconds since `CLOCK_EPOCH` to a timestamp."""
    return CLOCK_EPOCH + timedelta(seconds=seconds)


def payment(
    rng: random.Random, time_seconds: int, is_fraud: bool = False, **overrides
) -> dict:
    """Generate a valid payment record. Fraudulent payments have elevated v3, v9 and v14 values."""
    values = {name: round(rng.gauss(0, 1), 4) for name in COMPONENTS}
    if is_fraud:
        values |= {name: round(values[name] + 3, 4) for name in ("v3", "v9", "v14")}
    return {
        "merchant_id": 1 if rng.random() < 0.4 else rng.randrange(2, 12),
        "time": {"long": time_seconds, "string": None},
        **{
            name: str(value) if name in TEXT_COMPONENTS else value
            for name, value in values.items()
        },
        "amount": (
            1.0 if rng.random() < 0.35 else round(rng.lognormvariate(3.5, 1.5), 2)
        ),
        **overrides,
    }


def _inject_dirty_values(rng: random.Random, rows: list[dict]) -> list[dict]:
    dirty_values = [
        *(("v9", text) for text in (None, *EDGE_CASE_STRINGS)),
        *(("v22", text) for text in EDGE_CASE_STRINGS[::3]),
        *((name, value) for name in ("v1", "v28") for value in _EDGE_CASE_DOUBLES),
        *(("amount", value) for value in _EDGE_CASE_AMOUNTS),
        *(("time", value) for value in _EDGE_CASE_TIMES),
        *[("merchant_id", None)] * 4,
    ]
    for name, value in dirty_values:
        rng.choice(rows)[name] = value
    return rows


def _sample_clustered_second(rng: random.Random, first_day: int, days: int) -> int:
    """Sample an event time. Half fall near midnight so that bursts span hour and day boundaries."""
    midnight = (first_day + rng.randrange(days)) * DAY
    if rng.random() < 0.5:
        return midnight + rng.randrange(-4, 5) * rng.choice((30, 61, 900))
    return midnight + rng.randrange(DAY)


def card_txns(rng: random.Random, count: int = 500) -> list[dict]:
    labels = rng.choices((0, 1, None, -1, 2), (80, 14, 4, 1, 1), k=count)
    rows = [
        payment(rng, _sample_clustered_second(rng, 0, 22), label == 1)
        | {"class": label}
        for label in labels
    ]
    _inject_dirty_values(rng, rows)
    duplicates = [*rng.sample(rows, 60), *[rows[0]] * 30]
    rows += [
        row | {"class": rng.choice((row["class"], row["class"], 0, 1))}
        for row in duplicates
    ]
    return [row | {"txn_id": txn_id} for txn_id, row in enumerate(rows, start=1)]


def txn_feed(rng: random.Random, count: int = 400) -> list[dict]:
    rows = []
    for message_id in rng.sample(range(count), count):
        time_seconds = _sample_clustered_second(rng, 28, 2)
        delay = rng.choice((-5, 2, 3_600, 3_600.000001, 3 * DAY))
        txn_id = rng.choice(
            (rng.randrange(1, 30), 1_000, 1_000 + message_id, 1_000 + message_id)
        )
        metadata = {
            "message_id": message_id,
            "txn_id": txn_id,
            "received_at": seconds_to_timestamp(time_seconds + delay),
        }
        rows.append(payment(rng, time_seconds, rng.random() < 0.1) | metadata)
    _inject_dirty_values(rng, rows)
    return rows + rng.sample(rows, 50) + [rows[3]] * 100


def label_updates(rng: random.Random, feed: list[dict]) -> list[dict]:
    rows = []
    for update_id in rng.sample(range(200), 200):
        message = rng.choice(feed)
        delay = rng.choice(
            (-DAY - 1e-6, -DAY, 0, 0, 90.5, 7 * DAY, 7 * DAY + 1e-6, 20 * DAY)
        )
        rows.append(
            {
                "update_id": update_id,
                "txn_id": rng.choice((message["txn_id"], rng.randrange(1, 700))),
                "reported_at": message["received_at"] + timedelta(seconds=delay),
                "class": rng.choice((0, 1, 1, None, 2)),
            }
        )
    return rows + rows[:25]


def run_predictions(rng: random.Random) -> list[dict]:
    labels = {
        txn_id: rng.choices((0.0, 1.0, None), (80, 16, 4))[0]
        for txn_id in range(1, 401)
    }
    txn_ids_by_run = {
        1: list(labels),
        2: list(labels)[:300],
        3: [txn_id for txn_id, label in labels.items() if label == 0][:7],
        4: [txn_id for txn_id, label in labels.items() if label == 1][:3],
        5: [txn_id for txn_id, label in labels.items() if label is None][:2],
        -9: list(labels)[:40],
    }
    rows = []
    for run_id, txn_ids in txn_ids_by_run.items():
        for txn_id in txn_ids:
            label = labels[txn_id] if rng.random() < 0.97 or run_id != 2 else 1.0
            score = min(1.0, max(0.0, rng.gauss(0.7 if label else 0.2, 0.25)))
            score = round(score * 20) / 20 if run_id == 1 else score
            rows.append(
                {
                    "run_id": run_id,
                    "txn_id": txn_id,
                    "merchant_id": rng.choice((None, 1, 2)),
                    "time_seconds": rng.choice(
                        (*_EDGE_CASE_DOUBLES, -0.5, *[5.0] * 6)
                        + tuple(rng.uniform(0, 25 * DAY) for _ in range(9))
                    ),
                    "amount": rng.choice(
                        (*_EDGE_CASE_AMOUNTS, *(rng.uniform(0, 700) for _ in range(10)))
                    ),
                    "class": label,
                    "prediction": float(score > 0.5),
                    "fraud_score": score,
                }
            )
    hot_key_row = max(
        rows, key=lambda row: (row["time_seconds"] == 5.0, row["fraud_score"])
    )
    return rows + rng.sample(rows, 60) + [hot_key_row] * 300


def model_runs() -> list[dict]:
    runs = [
        (1, "forest", None, "runs/a/"),
        (2, "forest", 1, "runs/a/nested/"),
        (3, None, 3, "runs/b c+d%20/"),
        (4, "rules", 77, "runs/b c+d%20/"),
        (5, "blank", 6, "../outside/"),
        (6, "failed", 1, "runs/failed/"),
    ]
    return [dict(zip(SCHEMAS["model_runs"].names, (*run, CLOCK_EPOCH))) for run in runs]


def generate_upload_files(rng: random.Random) -> dict[str, list[str]]:
    """Generate the lines of each uploaded CSV file, keyed by path."""
    default_columns = [
        "Time",
        *(name.upper() for name in COMPONENTS),
        "Amount",
        "Class",
    ]

    def make_line(columns: list[str], **overrides: str) -> str:
        is_fraud = rng.random() < 0.15
        row = payment(rng, 0, is_fraud) | {
            "time": rng.randrange(DAY),
            "class": int(is_fraud),
            "note": "ok",
        }
        return ",".join(
            str((row | overrides).get(name.strip(' "').lower(), "")) for name in columns
        )

    def make_upload(columns: list[str], count: int, bom: str = "") -> list[str]:
        header = ",".join(columns)
        edge_cases = [
            *({"time": text} for text in ("", '""', " ", " +7 ", '"8"')),
            *({"time": text} for text in ("7.0", '" 1e+05"', "9" * 19)),
            *({"v9": text} for text in EDGE_CASE_STRINGS if "," not in text),
            {"v2": '"1,5"', "amount": "?"},
            {"amount": '"-0.5"'},
            {"amount": "1" + "0" * 400},
            *({"class": text} for text in ('"1"', " 0 ", "1.0", "2", "")),
            *(
                {"note": text}
                for text in ('"a, ""b"""', 'say "x" twice', '"open', "é" * 3)
            ),
        ]
        valid_lines = [make_line(columns) for _ in range(count)]
        dirty_lines = [
            "",
            "   ",
            header,
            valid_lines[0],
            valid_lines[1][:40],
            valid_lines[1] + "," + valid_lines[2],
            ",",
        ]
        body = (
            valid_lines
            + dirty_lines
            + [
                make_line(columns, **case)
                for case in rng.sample(edge_cases, min(count, len(edge_cases)))
            ]
        )
        return [bom + header, *rng.sample(body, len(body))]

    lines_with_note = make_upload([*default_columns, "Note"], 60)
    return {
        "raw/big.csv": make_upload([f'"{name}"' for name in default_columns], 300),
        "raw/d 1/a+b%41 [x].csv": make_upload(
            [f" {name.upper()}" for name in default_columns], 50, "﻿"
        ),
        "raw/d 1/_reordered.csv": make_upload(default_columns[::-1], 50),
        "raw/note.csv": lines_with_note,
        "raw/note copy.csv": lines_with_note,
        "raw/no_class.csv": make_upload(default_columns[:-1], 5),
        "raw/no_time.csv": make_upload(default_columns[1:], 5),
        "raw/clash.csv": make_upload([*default_columns, "class", "Zeta", "zeta"], 3),
        "raw/header_only.csv": [",".join([*default_columns, "Unused"])],
    }


def generate_export_files(rng: random.Random) -> dict[str, list[str]]:
    """Generate the lines of each exported prediction file, keyed by path."""

    def make_export(
        count: int, delimiter: str = ",", quote: str = "", header: bool = True
    ) -> list[str]:
        def format_line(*fields: object) -> str:
            return delimiter.join(f"{quote}{field}{quote}" for field in fields)

        header_line = format_line("Time_seconds", "Amount", "class", "prediction")
        valid_lines = [
            format_line(
                float(n),
                rng.choice(_EDGE_CASE_AMOUNTS[4:]),
                rng.choice((0.0, 1.0)),
                rng.choice((0, 1)),
            )
            for n in range(count)
        ]
        quote_char = quote or '"'
        dirty_lines = [
            *(
                "",
                " ",
                header_line,
                valid_lines[0],
                format_line(1, 2, 1),
                format_line(1, 2, 1, 0, 0),
            ),
            *(
                format_line(1, "n/a", 1, 1),
                format_line(1, "NaN", "", 0),
                format_line("1e1", " 5 ", 2, 0),
            ),
            delimiter.join(["1", f"{quote_char}2{delimiter}5{quote_char}", "1", "0"]),
            delimiter.join(["1", f"{quote_char}2", "1", "0"]),
        ]
        return (
            [header_line, *valid_lines, *dirty_lines]
            if header
            else [*valid_lines, *dirty_lines]
        )

    return {
        "out/latest/part-0.csv": make_export(150),
        "out/latest/deep/er/part [1]*.csv": make_export(10),
        "out/latest_old/part-0.csv": make_export(10),
        "out/Header only.csv": make_export(1)[:1],
        "semi/part-0.csv": make_export(10, ";", "'"),
        "pipes/part-0.csv": make_export(10, "|", header=False),
    }


def manifests() -> list[dict]:
    def make_entries_json(*entries: tuple[str | None, object]) -> str:
        return json.dumps(
            {"entries": [{"url": url, "mandatory": flag} for url, flag in entries]}
        )

    def make_prefixes_json(*prefixes: str, **settings: object) -> str:
        locations = [{"URIPrefixes": [prefix]} for prefix in prefixes]
        return json.dumps(
            {"fileLocations": locations, "globalUploadSettings": settings or None}
        )

    bodies = [
        make_entries_json(
            ("out/latest/", True), ("out/latest/part-0.csv", "true"), ("gone/", False)
        ),
        make_entries_json(("out/latest", True)),
        make_entries_json(("out/latest_old/", None), ("OUT/latest/", "true")),
        make_entries_json(
            ("out/latest/deep/er/part [1]*.csv", True), ("out/Header only.csv", True)
        ),
        make_entries_json(("out/latest_old/", "false"), (None, False)),
        make_entries_json(),
        make_entries_json(("out/", True)) + " trailing text",
        make_entries_json(("out/", True)).replace('"', "'"),
        make_entries_json(("out/", True))[:-2],
        "[]",
        None,
        make_prefixes_json("out/lat", "out/latest/deep/", "nothing"),
        make_prefixes_json(
            "semi/",
            format="Csv",
            delimiter=";",
            textqualifier="'",
            containsHeader="true",
        ),
        make_prefixes_json("pipes/", delimiter="|", containsHeader=False),
        make_prefixes_json("pipes/", delimiter="|"),
        make_prefixes_json("", containsHeader="false"),
        make_prefixes_json("out/", format="JSON"),
        make_prefixes_json("runs/a/", "runs/a", format="parquet", delimiter=";"),
        make_prefixes_json(
            "runs/b c+", "runs/failed/", "runs/a/part", "../", format="PARQUET"
        ),
    ]
    return [{"manifest_id": i, "body": body} for i, body in enumerate(bodies, start=1)]


def _make_archive_rows(lines_by_path: dict[str, list[str]]) -> list[dict]:
    return [
        {
            "file_path": path,
            "line_no": line_no,
            "line": line,
            "uploaded_at": seconds_to_timestamp(file_index * DAY),
        }
        for file_index, (path, lines) in enumerate(lines_by_path.items())
        for line_no, line in enumerate(lines, start=1)
    ]


def write_table(data_dir: Path, name: str, rows: list[dict]) -> None:
    """Write rows to a Parquet file using the named input table's schema."""
    pq.write_table(
        pa.Table.from_pylist(rows, SCHEMAS[name]), data_dir / f"{name}.parquet"
    )


def write_files(
    base_dir: Path, lines_by_path: dict[str, list[str]], line_ending: str = "\n"
) -> None:
    """Write each path's lines to a text file under `base_dir`."""
    for path, lines in lines_by_path.items():
        (base_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / path).write_bytes(
            "".join(line + line_ending for line in lines).encode()
        )


def write_dirty_tables(data_dir: Path, seed: int = 7) -> None:
    """Generate all input tables and write them to `data_dir` with rows in random order."""
    rng = random.Random(seed)
    feed = txn_feed(rng)
    tables = {
        "card_txns": card_txns(rng),
        "txn_feed": feed,
        "label_updates": label_updates(rng, feed),
        "run_predictions": run_predictions(rng),
        "model_runs": model_runs(),
        "landing_lines": _make_archive_rows(generate_upload_files(rng)),
        "export_lines": _make_archive_rows(generate_export_files(rng)),
        "manifests": manifests(),
    }
    for name, rows in tables.items():
        write_table(data_dir, name, rng.sample(rows, len(rows)))


def delete_last_commit(table_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between batch write and commit."""
    commits_dir = table_dir / "_checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
