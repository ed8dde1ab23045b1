"""Small edge-case tables with nulls, blank values, duplicates, ties and hot keys.

All data is synthetic, and the malformed dates, CSV lines and messages are intentional.
"""

import csv
import io
import random

from jobtide.schemas import POSTING_COLUMNS
from tests.support import at, event, make_feed_record

HOT_LINK = "link-0"
BOT_USER_ID = 0

_DATES = [
    *[
        f"{year}-{month}-{day}"
        for year in (2022, 2023, 2024)
        for month in ("01", "02", "12")
        for day in ("01", "28")
    ],
    *["2024-01-31 23:21:34.329863+00", "2024-03-01T23:21:34Z", "1970-01-01"],
    *[
        "2023-02-30",
        "2024",
        "2024-3-7",
        "17/03/2024",
        " 2024-01-01",
        "unknown",
        "",
        None,
    ],
]
_FLAGS = ["t", "t", "f", "T", "true", "false", "", None]
_VALUES = {
    "last_processed_time": _DATES,
    "got_summary": _FLAGS,
    "got_ner": _FLAGS,
    "is_being_worked": _FLAGS,
    "job_title": ["Cook"] * 6 + ['Clerk, "night"', "Back\\slash", "", None],
    "company": ["Acme"] * 6 + ["acme", "Acme ", "Zeta", "ｚeta", "🧰 Tools", "", None],
    "job_location": ["Aby, AB"] * 6
    + ["Aby, AB ", "REMOTE", "Ély (remote)", "   ", "\t", "", None],
    "first_seen": _DATES,
    "search_city": ["Aby", "Aby", "Ély", "aby", "", None],
    "search_country": ["North", "North", "South", " ", "", None],
    "search_position": ["Cook", "Clerk", "", None],
    "job_level": ["Entry level", "Entry level", "Senior", "Senior_a", "", None],
    "job_type": ["Full-time", "Remote", "Contract, remote", "ｚ", "🧰", "", None],
}
_SKILLS = [
    "a",
    "a_b",
    "b",
    "c",
    "d",
    "e",
    "f",
    "É",
    "é",
    "顧客",
    "ｅ",
    "🧰",
    "Tools (x",
    "y)",
    '"q"',
    "\t",
    " ",
    "",
]
_MALFORMED_CSV_LINES = [
    "",
    '"never closed,x',
    'a,"b"c',
    'a,b"c',
    ",",
    '""',
    "short,row",
    ",".join("x" * 16),
]
_MALFORMED_MESSAGES = [
    *[
        None,
        "",
        " ",
        "plain text",
        "[1]",
        "7",
        '{"job_link": "cut',
        '{"job_link": "a"b"}',
        '{"job_link": "a"} more',
    ],
    *[
        {},
        {"job_link": None},
        {"job_link": ""},
        {"job_link": 7},
        {"job_link": ["a"]},
        {"JOB_LINK": "a"},
    ],
]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def make_job_link(num_links: int) -> str | None:
        return rng.choices(
            [f"link-{rng.randrange(num_links)}", HOT_LINK, "", None], [12, 6, 1, 1]
        )[0]

    def make_posting(num_links: int) -> dict:
        return {
            "job_link": make_job_link(num_links),
            **{column: rng.choice(values) for column, values in _VALUES.items()},
        }

    def make_skills_row(num_links: int) -> dict:
        skills = rng.sample(_SKILLS[:7], rng.choice([0, 2, 5, 6])) + rng.choices(
            _SKILLS, k=rng.randrange(3)
        )
        return {
            "job_link": make_job_link(num_links),
            "job_skills": rng.choices(
                [rng.choice([",", ", "]).join(skills), None], [9, 1]
            )[0],
        }

    def add_duplicates(rows: list) -> list:
        return rng.sample(rows + rows[::7], len(rows) + len(rows[::7]))

    def format_csv_line(values) -> str:
        buffer = io.StringIO()
        csv.writer(
            buffer,
            lineterminator="",
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        ).writerow(values)
        return buffer.getvalue()

    def make_csv_line_rows(columns, make_row) -> list[dict]:
        def make_body_lines() -> list[str]:
            return add_duplicates(
                [format_csv_line(make_row(160).values()) for _ in range(25)]
                + _MALFORMED_CSV_LINES
                + [format_csv_line(columns)]
            )

        files = {
            "plain.csv": [format_csv_line(columns), *make_body_lines()],
            "day 2+3=5%.csv": [format_csv_line(columns).upper(), *make_body_lines()],
            "_blank header.csv": ["", *make_body_lines()],
            "header only.csv": [format_csv_line(columns)],
        }
        return [
            {"file_name": file_name, "line_no": line_no, "line_text": text}
            for first_line_no, (file_name, lines) in enumerate(files.items(), 1)
            for line_no, text in enumerate(lines, first_line_no)
        ]

    def make_posting_update() -> dict:
        fields = {
            name: value
            for name, value in make_posting(160).items()
            if name == "job_link" or rng.random() < 0.6
        }
        return fields | rng.choice(
            [
                {},
                {},
                {"is_being_worked": True},
                {"salary": 3},
                {"Company": "x"},
                {"tags": [1]},
            ]
        )

    messages = [make_posting_update() for _ in range(200)] + _MALFORMED_MESSAGES
    feed_positions = rng.sample(
        [(offset, partition) for offset in range(90) for partition in range(3)],
        len(messages),
    )
    events = [
        event(
            event_id,
            rng.choices([rng.randrange(1, 15), BOT_USER_ID, None], [12, 6, 1])[0],
            make_job_link(rng.choice([12, 160])),
            rng.choices(["like", "skip", "share", "LIKE", None], [12, 6, 1, 1, 1])[0],
            minute=30 * rng.randrange(150),
        )
        for event_id in range(400)
    ]
    lookup_keys = [
        *set(_VALUES["job_location"] + _VALUES["search_city"]) - {None},
        "2024",
        "1970",
        "2024 ",
        "1999",
    ]
    lookups = [
        (kind, key)
        for kind in ("location", "city", "year")
        for key in [*sorted(lookup_keys), None]
    ]
    return {
        "job_postings": add_duplicates([make_posting(120) for _ in range(300)]),
        "job_skills": add_duplicates([make_skills_row(130) for _ in range(220)]),
        "posting_csv_lines": make_csv_line_rows(POSTING_COLUMNS, make_posting),
        "skill_csv_lines": make_csv_line_rows(
            ("job_link", "job_skills"), make_skills_row
        ),
        "live_feed": add_duplicates(
            [
                make_feed_record(
                    offset, message, partition, minute=30 * rng.randrange(150)
                )
                | {"msg_key": make_job_link(5)}
                for (offset, partition), message in zip(feed_positions, messages)
            ]
        ),
        "feedback_events": add_duplicates(events),
        "lookup_requests": [
            {
                "request_id": request_id,
                "report_kind": kind,
                "lookup_key": key,
                "requested_at": at(request_id),
            }
            for request_id, (kind, key) in enumerate(lookups)
        ],
    }
