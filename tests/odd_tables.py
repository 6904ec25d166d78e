"""Generate small test tables dominated by edge cases. All data, including the malformed text, is synthetic."""

import json
import random
from datetime import date, timedelta

from casesift.schemas import TEXT_RELATION_SCHEMAS
from casesift.vocabulary import OUTCOME_CODES
from tests.support import (
    make_manifest_json,
    parse_utc_timestamp,
    make_raw_file_row,
    make_report_json,
    make_zip_archive,
)

IDS = [str(i) for i in range(1, 90)] + ["", " 7", "7-X", "é", "unknown"]
HOT_ID = "7"
DRUGS = [
    "ASPIRIN",
    "aspirin",
    " Aspirin ",
    "ASPIRIN\t",
    "ASPIRIN/WARFARIN",
    "Wárfarin",
    "apomorphine 5 mg",
    "INSULIN",
    "ALPHAZOL",
    "ALPHAZOL",
    "ALPHAZOL",
    "Alphazol",
    "BETAMIDE",
    "BETAMIDE",
    "GAMMAVIR",
    "GAMMAVIR",
    "𝒳IN 錠",
    "ＸIN",
    'say "x"\n',
    "...",
    "",
    " ",
    None,
]
REACTIONS = [
    "Rash",
    "rash ",
    "RASH",
    "Fall",
    "Cough",
    "Ache",
    "Itch",
    "Ödema",
    "Zoster",
    "",
    None,
]
SEXES = ["1", "1", "2", "2", "2", "M", "F", "m", "0", "", None]
AGES = [
    0.0,
    0.5,
    17.9,
    18.0,
    40.0,
    64.5,
    65.0,
    90.0,
    120.0,
    120.5,
    -1.0,
    float("nan"),
    None,
]
AGE_TEXTS = [
    "45",
    "45",
    "70",
    " 45 ",
    ".5",
    "5.",
    "+30",
    "1e2",
    "121",
    "-1",
    "6d",
    "NaN",
    "4,5",
    "45\n",
    "",
    None,
]
DATE_TEXTS = [
    "20200229",
    "20251231",
    "20260101",
    "20230230",
    "202301",
    "2023-01-15",
    "00000000",
    "20200229\n",
    "",
    None,
]
REPORTERS = ["1", "2", "5", "05", "9", " 1", "Physician", "", None]
COUNTRIES = ["US", "US", "US", "us", "NA", "ALL", "", None]
CODES = ["DE", "LT", "HO", "DS", "DS", "CA", "OT", "OT", "de", "XX", None]
SCORES = [0.0, 0.1, 0.3, 0.5, 0.5, 0.5, 0.7, 1.0, 1.0, -0.1, 1.5]
TIMES = [
    "2026-01-31T23:59:59.999999",
    "2026-02-01T00:00:00",
    "2026-02-01T03:00:00",
    "2026-03-08T10:30:00",
]

CORRUPT_DOCUMENTS = [
    "",
    "  ",
    "null",
    "[]",
    '[{"results": []}]',
    "<html>503</html>",
    "{'results': []}",
    "{} x",
    "{}{}",
]
EMPTY_DOCUMENTS = [
    "{}",
    '{"results": []}',
    '{"results": null}',
    '{"results": "none"}',
    '{"results": {"a": 1}}',
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate rows for every table in a data directory, keyed by table name."""
    rng = random.Random(seed)
    return {
        **_generate_stored_tables(rng),
        **_generate_file_tables(rng),
        "staged_lines": _generate_staged_lines(rng),
        "report_feed": _generate_deliveries(rng),
    }


def _generate_child_id(rng):
    return (
        HOT_ID
        if rng.random() < 1 / 3
        else rng.choice([*IDS, None, None, "no such report"])
    )


def _generate_stored_tables(rng):
    choice = rng.choice
    dates = [
        None,
        date(2014, 6, 1),
        *[date(2020, 1, 1) + timedelta(days=200 * step) for step in range(5)],
    ]
    return {
        "reports": [
            (
                report_id,
                choice(dates),
                choice(["1", "2", "3", None]),
                choice(REPORTERS),
                choice(COUNTRIES),
            )
            for report_id in IDS
        ],
        "patients": [
            (_generate_child_id(rng), choice(SEXES), choice(AGES)) for _ in range(200)
        ],
        "drugs": [
            (
                _generate_child_id(rng),
                choice(DRUGS),
                choice(["PS", "PS", "C", "ps", None]),
            )
            for _ in range(900)
        ],
        "reactions": [(_generate_child_id(rng), choice(REACTIONS)) for _ in range(400)],
        "outcomes": [(_generate_child_id(rng), choice(CODES)) for _ in range(200)],
        "risk_scores": [
            (
                report_id,
                parse_utc_timestamp(choice(TIMES)),
                choice([*SCORES, rng.random()]),
            )
            for report_id in [*IDS[5:], "unstored"]
        ],
    }


def _generate_nested_report(rng, lone_objects):
    choice = rng.choice

    def generate_entries(make_entry):
        entries = [
            choice([make_entry(), make_entry(), make_entry(), {}, None])
            for _ in range(rng.randrange(5))
        ]
        return choice(
            [
                entries,
                entries,
                entries,
                None,
                *([make_entry(), {}] if lone_objects else []),
            ]
        )

    patient = {
        "patientsex": choice(SEXES),
        "patientonsetage": choice(AGE_TEXTS),
        "drug": generate_entries(
            lambda: {
                "medicinalproduct": choice(DRUGS),
                "drugcharacterization": choice(["1", "2", None]),
            }
        ),
        "reaction": generate_entries(lambda: {"reactionmeddrapt": choice(REACTIONS)}),
    }
    report = {
        "safetyreportid": choice(
            [
                _generate_child_id(rng),
                "UNKNOWN",
                *[f"N{rng.randrange(300)}" for _ in range(4)],
            ]
        ),
        "receivedate": choice(DATE_TEXTS),
        "serious": choice(["1", "2", None]),
        **{flag: choice(["1", "2", None, None, None]) for flag in OUTCOME_CODES},
        "primarysource": choice(
            [
                None,
                {
                    "qualification": choice(REPORTERS),
                    "reportercountry": choice(COUNTRIES),
                },
            ]
        ),
        "patient": None if rng.random() < 0.1 else patient,
    }
    return {key: value for key, value in report.items() if rng.random() < 0.95}


def _generate_file_tables(rng):
    def make_document():
        return make_report_json(
            *[
                _generate_nested_report(rng, lone_objects=True)
                for _ in range(rng.randrange(1, 12))
            ]
        )

    contents = [
        *[make_document() for _ in range(8)],
        make_document()[:-2],
        make_report_json(None, {}),
        *CORRUPT_DOCUMENTS,
    ]
    files = [
        make_raw_file_row(f"f{i}.json", text)
        for i, text in enumerate(contents + EMPTY_DOCUMENTS)
    ]
    files += [
        make_raw_file_row(path, make_document())
        for path in ("old/a1.json", "a2.JSON", "a3.json.tmp", "größe 1.json")
    ]
    files += [
        make_raw_file_row(path, contents[1])
        for path in ("_a.json", ".b.json", "2026-01-01T10:00.json")
    ]
    files.append(
        make_raw_file_row(
            "forged.json", '{"results": [{}]},{"__end_of_document":""}]} and more'
        )
    )
    files.append(make_raw_file_row("link.json", contents[0], is_link=True))

    archives = {
        "q1/f1.json.zip": make_zip_archive({"f1.json": make_document()}),
        "q1/a1.json.zip": make_zip_archive(
            {
                "a1.json": make_document(),
                "shared.json": make_document(),
                "notes.txt": "text",
                "dir/": "",
            }
        ),
        "q1/a2.json.zip": make_zip_archive({"a2.json": make_document()})[:-10],
        "q2/a2.json.zip": make_zip_archive(
            {
                "a2.json": make_document(),
                "shared.json": make_document(),
                "f2.json": make_document(),
            }
        ),
        "q3/a2.json.zip": make_zip_archive({"a2.json": make_document()}),
        "q1/a3.zip.json.zip": make_zip_archive(
            {"other.json": make_document(), "sub/deep.json": make_document()}
        ),
        "q1/a4.json.zip": make_zip_archive({"a4.json": make_document()}).replace(
            b'"meta"', b'"META"'
        ),
        "q1/a5.json.zip": make_zip_archive(
            {"a5.json": b'{"results": [{"safetyreportid": "\xff"}]}', "cut.json": "{"}
        ),
        "q1/a6.json.zip": make_zip_archive({"a6.json": ""}),
        "q1/a7.json.zip": make_zip_archive({}),
        "q1/a8.json.zip": b"",
        "q1/a9.json.zip": make_zip_archive(
            {"_a9.json": make_document(), "12:00.json": make_document()}
        ),
    }
    sizes = ["1.5", "512", "n/a", None]
    manifest_entries = [
        {
            "display_name": "2020 Q1",
            "file": f"https://host.example/{path}",
            "size_mb": rng.choice(sizes),
        }
        for path in [*archives, "q1/gone.json.zip", "q4/a2.json.zip"]
    ]
    incomplete_entries = [
        {"display_name": "2015 Q4", "file": "early.zip"},
        {"display_name": "batch 120168"},
        {"file": "x"},
        None,
    ]
    return {
        "raw_files": files,
        "archives": [
            (f"https://host.example/{path}", content)
            for path, content in archives.items()
        ],
        "manifests": [
            ("all", make_manifest_json(*manifest_entries)),
            ("again", make_manifest_json(*manifest_entries[:3], *incomplete_entries)),
            ("cut", make_manifest_json(*manifest_entries)[:-1]),
            ("other", '{"results": {"drug": []}}'),
        ],
    }


def _generate_staged_lines(rng):
    values_by_column = {
        "receive_date": DATE_TEXTS,
        "patient_age": AGE_TEXTS,
        "drug_name": DRUGS,
    }
    lines = [("notes", '{"report_id": "1"}')]
    for table, schema in TEXT_RELATION_SCHEMAS.items():
        for _ in range(120):
            row = {
                name: rng.choice(values_by_column.get(name, ["1", "", None]))
                for name in schema.names[1:]
            }
            line = json.dumps(
                {
                    "report_id": _generate_child_id(rng),
                    **row,
                    "pt": rng.choice(REACTIONS),
                }
            )
            malformed_lines = [
                line[:-1],
                line + line,
                line + " x",
                f"[{line}]",
                "{}",
                "",
            ]
            lines.append((table, rng.choice([line] * 15 + malformed_lines)))
    return lines


def _generate_deliveries(rng):
    deliveries = [
        {
            "delivery_id": delivery_id,
            "arrived_at": parse_utc_timestamp(rng.choice(TIMES)),
            **_generate_nested_report(rng, lone_objects=False),
        }
        for delivery_id in range(150)
    ]
    deliveries += rng.sample(deliveries, 20) + [deliveries[3]] * 80
    rng.shuffle(deliveries)
    return deliveries
