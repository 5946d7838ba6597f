"""Builders for small test datasets. All subjects, samples and malformed values are synthetic."""

import csv
import io
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from cytocohort.schema import (
    DAY,
    DELIVERY_SCHEMAS,
    POPULATIONS,
    SHEET_COLUMNS,
    STORE_SCHEMAS,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
SCHEMAS = {
    name: pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, ddl.split(","))
    )
    for name, ddl in {**STORE_SCHEMAS, **DELIVERY_SCHEMAS}.items()
}

START_TIME = datetime(2024, 3, 1, tzinfo=UTC)

# A trial dataset small enough to compute expected results by hand.
TEN_SAMPLES_CSV = f"""{",".join(SHEET_COLUMNS)}
prj2,sbj1,melanoma,50,M,miraclib,yes,s01,PBMC,0,10,20,30,15,25
prj2,sbj1,melanoma,50,M,miraclib,yes,s02,PBMC,7,40,40,60,20,40
prj1,sbj2,Melanoma,61,male,Miraclib,YES,s03,pbmc,0,30,10,30,10,20
prj1,sbj10,melanoma,45,F,miraclib,no,s04,PBMC,0,5,25,30,20,20
prj1,sbj10,melanoma,45,F,miraclib,no,s05,WB,0,8,22,30,20,20
prj1,sbj1,melanoma,70,M,other,yes,s06,PBMC,0,51,9,20,10,10
prj2,sbj3,healthy,,,none,,s07,PBMC,0,20,20,20,20,20
prj2,sbj4,melanoma,58,,miraclib,,s08,PBMC,0,12,18,30,20,20
prj2,sbj5,melanoma,66,F,miraclib,no,s09,PBMC,14,0,0,0,0,0
prj2,sbj10,melanoma,39,F,miraclib,yes,s10,PBMC,0,25,25,20,15,15
"""


def write_table(path: Path, name: str, rows: list[dict]) -> str:
    """Write rows to Parquet using the named table's schema; missing columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[name]), path)
    return str(path)


def write_folder(folder: Path, **tables: list[dict]) -> str:
    """Write a data folder; omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def make_sheet_row(line_no: int, **overrides) -> dict:
    """Build a loadable sheet row in the responder cohort, with optional field overrides."""
    defaults = [
        "p",
        "a",
        "melanoma",
        "50",
        "M",
        "miraclib",
        "yes",
        f"s{line_no}",
        "PBMC",
        "0",
    ]
    values = dict(zip(SHEET_COLUMNS, [*defaults, "10", "20", "30", "15", "25"]))
    return {
        "line_no": line_no,
        "source_file": "run.csv",
        "sent_at": START_TIME,
        **values,
        **overrides,
    }


def make_store_tables(samples: list[dict]) -> dict[str, list[dict]]:
    """Build store tables from samples, each with five `counts` and optional column overrides."""
    defaults = {
        "condition": "melanoma",
        "treatment": "miraclib",
        "sample_type": "PBMC",
        DAY: 0,
    }
    rows = [
        {"sample_id": f"s{i}", "patient_id": i, "project_id": 1, "response": "yes"}
        | defaults
        | sample
        for i, sample in enumerate(samples)
    ]
    counts = [
        {"sample_id": row["sample_id"], "population": name, "count": int(count)}
        for row in rows
        for name, count in zip(POPULATIONS, row["counts"])
        if count is not None
    ]
    patients = {row["patient_id"]: row for row in rows}
    project_ids = {row["project_id"] for row in rows}
    return {
        "projects": [
            {"project_id": key, "project_code": f"p{key}"} for key in project_ids
        ],
        "patients": [
            {**row, "subject_code": f"u{key}"} for key, row in patients.items()
        ],
        "samples": rows,
        "cell_counts": [
            {**row, "cell_count_id": key} for key, row in enumerate(counts, 1)
        ],
    }


_NO_BREAK = "\N{NO-BREAK SPACE}"
_WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
# The last two values sort in opposite orders by code point and by UTF-16 code unit.
_PROJECTS = ["alpha", "Alpha", "007", "NA", "a, b", "Ｚ", "𝐀"]
_SUBJECTS = [
    "pt1",
    "pt2",
    "pt10",
    "pt1 ",
    "0042",
    "nan",
    "é",
    'o"b',
    "a\\b",
    "N/A",
    "x",
    "y",
]
_BARCODES = ["", "nan", "NA", " s", "s ", "S", "a,b", 'q"q', "b\\", "l\nf", "c\r\nl"]
_BARCODES += ["#1", "𝐀", "Ｚ"]
_SEXES = ["M", "M", "male", "MALE", "m ", "F", "F", "Female", "", None]
_LABELS = {
    "condition": ["melanoma"] * 8
    + ["MELANOMA", "melanoma\t", "healthy", "Healthy", "MÉL", "nan"],
    "treatment": ["miraclib"] * 10 + ["Miraclib", _WIDE_SPACE + "miraclib", "none"],
    "response": ["yes", "no"] * 5
    + ["YES", "No", "no" + _NO_BREAK, "nan", " None ", " NA "],
    "sample_type": ["PBMC"] * 6 + ["pbmc", "WB", "WB", "Wb", "WB ", "  "],
}
_DAYS = [0, 0, 0, 7, 7, 14, -7, 29]
_VALID_NUMBERS = [
    "12.0",
    "+012",
    "120E-1",
    "12.7",
    "-3.7",
    " 5 ",
    ".5",
    "5.",
    "-0",
    "999999999999999",
]
_INVALID_NUMBERS = [
    None,
    "",
    "NA",
    "<LOD",
    "8,215",
    "7d",
    "1e",
    "0x1F",
    "５",
    "5\n",
    "\t5",
    "1e15",
    "Infinity",
]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Build all eight tables with key collisions and small counts that produce ties."""
    rng = Random(seed)
    store = _make_edge_case_store(rng)
    barcodes = [row["sample_id"] for row in store["samples"]] + ["lost-1", "lost-2"]
    sheet = [_make_edge_case_sheet_row(rng, 3 * i + 1, barcodes) for i in range(400)]
    sheet += [row | {"line_no": row["line_no"] + 1} for row in rng.sample(sheet, 30)]
    rng.shuffle(sheet)
    targets = [
        {"project_id": 0},
        {"project_id": 99},
        {"patient_id": 9999},
        {"sample_id": "lost-1"},
    ]
    targets += [
        {"patient_id": row["patient_id"]} for row in rng.choices(store["patients"], k=9)
    ]
    targets += [{"sample_id": barcode} for barcode in rng.choices(barcodes, k=20)]
    targets += [{}, {"project_id": 0, "sample_id": ""}]
    return store | {
        "sample_sheet": sheet,
        "lab_uploads": [
            _make_edge_case_upload(rng, key, sheet) for key in range(1, 80)
        ],
        "count_feed": _make_edge_case_feed(rng, barcodes),
        "withdrawals": [
            {"request_id": key, "requested_at": START_TIME, **ids}
            for key, ids in enumerate(targets)
        ],
    }


def _make_edge_case_store(rng: Random) -> dict[str, list[dict]]:
    projects = [
        {"project_id": 3 * i - 3, "project_code": code}
        for i, code in enumerate(_PROJECTS)
    ]
    project_ids = [row["project_id"] for row in projects[:-1]] + [99]
    subject_keys = [
        (project_id, code)
        for project_id in project_ids
        for code in rng.sample(_SUBJECTS, 9)
    ]
    patients = [
        {
            "patient_id": 3 * i - 10,
            "project_id": project_id,
            "subject_code": code,
            "age": rng.choice([None, -1, 999, 40, 41, 55, 70]),
            "sex": rng.choice(_SEXES),
        }
        for i, (project_id, code) in enumerate(subject_keys)
    ]
    patient_ids = [row["patient_id"] for row in patients] + [-10] * 25 + [9999]
    barcodes = _BARCODES + [f"s{i}" for i in range(420)]
    samples = [
        {
            "sample_id": barcode,
            "patient_id": rng.choice(patient_ids),
            DAY: rng.choice(_DAYS),
        }
        | {name: rng.choice(values) for name, values in _LABELS.items()}
        for barcode in barcodes
    ]
    for row in samples:
        if row["patient_id"] % 5 and rng.random() < 0.9:
            row["response"] = "yes" if row["patient_id"] % 2 else "no"
    for row in samples[: len(_BARCODES)]:
        row |= {
            "condition": "melanoma",
            "treatment": "miraclib",
            "sample_type": "WB",
            DAY: 0,
        }

    count_ranges = [
        (0, 0),
        (-2, 2),
        (0, 3),
        (1, 2),
        (10**10, 10**11),
        *[(500, 900)] * 8,
    ]
    counts = [
        {"sample_id": barcode, "population": name, "count": rng.randint(*bounds)}
        for barcode in [*barcodes[:-5], "lost-1", "lost-2"]
        for bounds in [rng.choice(count_ranges)]
        for name in POPULATIONS
        if rng.random() < 0.96
    ]
    rng.shuffle(counts)
    counts = [{"cell_count_id": 2 * key, **row} for key, row in enumerate(counts)]
    return {
        "projects": projects,
        "patients": patients,
        "samples": samples,
        "cell_counts": counts,
    }


def _make_edge_case_sheet_row(
    rng: Random, line_no: int, stored_barcodes: list[str]
) -> dict:
    def make_numeric_field(default: int) -> str | None:
        return rng.choice(
            rng.choices([[str(default)], _VALID_NUMBERS, _INVALID_NUMBERS], [90, 7, 3])[
                0
            ]
        )

    barcodes = rng.choice(
        [stored_barcodes, [None, *_BARCODES, "lost-1"], [f"n{line_no}"]]
    )
    return {
        "line_no": line_no,
        "source_file": f"run-{line_no // 100}.csv",
        "sent_at": rng.choice(
            [None, *(START_TIME + timedelta(hours=7 * i) for i in range(9))]
        ),
        "project": rng.choice([*_PROJECTS, *_PROJECTS[:2], "new", " alpha", None]),
        "subject": rng.choice([*_SUBJECTS, *(f"new{i}" for i in range(12)), None]),
        "sex": rng.choice(_SEXES),
        "sample": rng.choice(barcodes),
        "age": make_numeric_field(rng.choice([50, 50, 51])),
        DAY: make_numeric_field(rng.choice(_DAYS)),
        **{name: rng.choice([*values, None]) for name, values in _LABELS.items()},
        **{name: make_numeric_field(rng.randint(0, 2)) for name in POPULATIONS},
    }


def _make_edge_case_upload(rng: Random, upload_id: int, sheet: list[dict]) -> dict:
    header = rng.sample([*SHEET_COLUMNS, "remark"], 16)
    header = rng.choice(
        [header] * 8 + [header[1:], [*header, "age"], [" age", *header]]
    )
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        lineterminator=rng.choice(["\n", "\r\n", "\n \t\n"]),
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    writer.writerow(header)
    for row in rng.choices(sheet[:60], k=rng.randint(0, 4)):
        record = [row.get(name, 'said "ok",\n\nthen left') for name in header]
        writer.writerow(rng.choice([record] * 25 + [record[:-1], [*record, ""]]))
    content = rng.choice(["", "", "\N{BYTE ORDER MARK}", "\r\n"]) + buffer.getvalue()
    content = rng.choice(
        [content] * 8 + [content.rstrip(), content + 'x,"cut\n', "", None]
    )
    return {
        "upload_id": upload_id,
        "file_name": "a.csv",
        "uploaded_at": START_TIME,
        "content": content,
    }


def _make_edge_case_feed(rng: Random, barcodes: list[str]) -> list[dict]:
    sample_ids = [*barcodes[:30], *barcodes[-8:], *["s1"] * 15, "unknown", None]
    timestamps = [START_TIME + timedelta(days=day) for day in range(3)]
    readings = [
        {
            "reading_id": key,
            "sample_id": rng.choice(sample_ids),
            "population": rng.choice(
                [*POPULATIONS * 6, "B_cell", "monocyte ", "", None]
            ),
            "count": rng.choice([None, -1, 0, 0, 0, 1, 2, 700]),
            "measured_at": rng.choice([None, *timestamps * 3]),
            "received_at": START_TIME,
        }
        for key in range(800)
    ]
    return rng.sample(readings + readings[:60], 860)
