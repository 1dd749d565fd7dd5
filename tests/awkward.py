"""Small input tables that cover the edge cases and data quality issues found in real exports.

All data is synthetic, including the malformed dates, ids and URLs. Values are drawn from short lists
so that ties, duplicates and collisions are common. The data is skewed: one visitor has a third of the rows.
"""

from datetime import datetime, timedelta
from random import Random

from clickloom.functions.dates import DAY, HOUR, MINUTE, SECOND
from clickloom.schemas import SCALAR_COLUMNS, STRUCT_COLUMNS
from tests.rows import START, to_utc_datetime, entry, fact_row, raw_row

VISITORS = [
    *["crawler"] * 9,
    None,
    None,
    None,
    "",
    "u1",
    "u12",
    "U1",
    "u1 ",
    "￿",
    "\U0001f600",
    *"012345678",
]
EVENT_NAMES = [
    *["page_view"] * 7,
    *["session_start"] * 3,
    "paywall_view",
    "begin_checkout",
    "purchase",
]
EVENT_NAMES += ["Page_View", "Unknown", "", None]
SOURCES = ["mail", "Mail", "search", "(direct)", "", "a|b"]
COMPANIES = ["Acme", "acme ", "Café", "Café", "N/A", "", " "]
PLANS = ["basic", "gold", ""]
FLAGS = ["true", "false", "false", "True", ""]
ACCOUNTS = ["", "u1", *(f"account-{number}" for number in range(60))]
PAGES = [
    f"https://news.example/{section}/{number}"
    for section in ("law", "tax")
    for number in range(8)
] + ["", "N/A"]
URLS = [
    *PAGES[:4],
    "https://news.example/law/1?from=mail",
    "http://news.example:8080",
    "https://news.example?next=/tax",
    "HTTPS://news.example/law",
    "go?to=https://other.example/page",
    "https://news.example/one\rtwo\nthree",
    "?only=query",
    "",
]
PARAMS = {
    "ga_session_id": [
        1,
        1,
        1,
        2,
        2,
        -5,
        10**12,
        "1",
        " 2 ",
        "+2",
        "\t1",
        "1.5",
        "0x1",
        "",
        "9" * 20,
        1.0,
        None,
    ],
    "source": [*SOURCES, 7, None],
    "medium": ["b", "cpc", "", "(none)"],
    "campaign": ["spring", ""],
    "user_id": ACCOUNTS,
    "company": COMPANIES,
    "plan": PLANS,
    "is_pro": [*FLAGS, 1],
    "page_location": URLS,
    "engagement_time_msec": [0, -3, 10, 250, 4_000, "12"],
    "percent_scrolled": [89, 90, "100"],
    "Source": ["ignored"],
    None: ["no key"],
}
BAD_DATES = [
    "20240230",
    "2024-03-01",
    " 20240301",
    "20240301\n",
    "2024031",
    "",
    "٢٠240301",
]
# Offsets around the time boundaries that jobs depend on: 30 minutes, one hour and midnight.
TIME_OFFSETS = [
    0,
    1,
    15 * MINUTE,
    30 * MINUTE,
    HOUR,
    HOUR + 1,
    90 * MINUTE + 2,
    5 * HOUR,
    12 * HOUR - 1,
    12 * HOUR,
]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate unordered rows for each input table, keyed by table name."""
    rng = Random(seed)
    raw_rows = _make_export_rows(rng, [0, 1, 2, 5], 600)
    unchanged_rows = [
        row for row in raw_rows if row["shard_day"] == "20240302" and rng.random() < 0.7
    ]
    return {
        "raw_events": raw_rows,
        "reissued_events": unchanged_rows
        + [
            row
            for row in _make_export_rows(rng, [1, 7], 90)
            if row["shard_day"][-1] in "28"
        ],
        "flat_events": [
            flat_row
            for row in _make_export_rows(rng, [-2, 0], 200)
            for flat_row in _flatten_row(row)
        ],
        "event_facts": _make_fact_rows(rng, 700),
        "company_sheet": _make_company_sheet(rng),
        "run_requests": _make_run_requests(),
        "erasure_requests": _make_erasure_requests(),
        "audit_events": _make_export_rows(rng, [8], 150),
        "session_labels": _make_session_labels(rng),
    }


def _make_export_rows(rng: Random, days: list[int], count: int) -> list[dict]:
    rows = [
        _make_raw_event(rng, rng.choice(days) * DAY + rng.choice(TIME_OFFSETS))
        for _ in range(count)
    ]
    redelivered_rows = [
        {**row, "shard_day": rng.choice(rows)["shard_day"]}
        for row in rng.choices(rows, k=count // 10)
    ]
    modified_rows = [
        {**row, "event_params": _make_event_params(rng)} for row in redelivered_rows
    ]
    rows += redelivered_rows + modified_rows + rng.choices(rows, k=count // 10)
    return rng.sample(rows, len(rows))


def _make_raw_event(rng: Random, time_offset: int) -> dict:
    choice = rng.choice
    row = raw_row(
        choice(VISITORS),
        time_offset,
        _make_event_params(rng),
        shard_day=f"{to_utc_datetime(time_offset + choice([0, 0, 0, 0, DAY, -DAY])):%Y%m%d}",
        event_name=choice(EVENT_NAMES),
        event_value_in_usd=choice([None, None, None, 0.0, -0.0, 19.9]),
        platform=choice(["WEB", "WEB", "IOS", None]),
        user_id=choice(ACCOUNTS) if rng.random() < 0.02 else None,
        user_first_touch_timestamp=choice(
            [None, START - 12 * HOUR, START - 12 * HOUR - 1, START + 40 * DAY]
        ),
        user_ltv=choice(
            [
                None,
                None,
                {
                    "revenue": choice([None, 0.0, 9.5]),
                    "currency": choice([None, "USD", "BRL"]),
                },
            ]
        ),
        privacy_info=choice(
            [None, {}, {"analytics_storage": "Yes", "ads_storage": "No"}]
        ),
        device=choice(
            [
                None,
                {},
                {"category": "N/A"},
                {"category": "desktop", "language": "pt"},
                {"browser": ""},
            ]
        ),
        geo=choice(
            [
                None,
                {},
                {"continent": "South", "region": "a|b", "city": "c"},
                {"region": "a", "city": "b|c"},
            ]
        ),
    )
    return (
        {**row, "event_date": choice(BAD_DATES)}
        if time_offset < HOUR and rng.random() < 0.2
        else row
    )


def _make_event_params(rng: Random) -> list[dict | None] | None:
    keys = [
        "ga_session_id",
        "page_location",
        *rng.choices(list(PARAMS), k=rng.randrange(4)),
    ]
    entries = [
        entry(key, rng.choice(PARAMS[key])) for key in keys if rng.random() < 0.9
    ]
    return rng.choice(
        [*[rng.sample(entries, len(entries))] * 12, [None, *entries], [None], [], None]
    )


def _flatten_row(row: dict) -> list[dict]:
    event = {name: row.get(name) for name in SCALAR_COLUMNS}
    event |= {
        f"{name}_{field}": value
        for name in STRUCT_COLUMNS
        for field, value in (row[name] or {}).items()
    }
    rows = []
    for param in row["event_params"] or [None]:
        key, values = (param["key"], param["value"] or {}) if param else (None, {})
        rows.append(
            event
            | {"event_params_key": key}
            | {f"event_params_value_{f}": v for f, v in values.items()}
        )
    return rows


def _make_fact_rows(rng: Random, count: int) -> list[dict]:
    choice = rng.choice

    def sample_or_null(values: list) -> str | None:
        return choice(values) if rng.random() < 0.25 else None

    rows = [
        fact_row(
            choice(VISITORS),
            choice([0, 2, 3, 10, 30, 31, 45]) * DAY + choice(TIME_OFFSETS[:-1]),
            choice(EVENT_NAMES),
            **{key: choice([1, 2]) for key in ("traffic_sk", "sk_geo", "page_sk")},
            fact_id=choice([None, 1, 2]),
            user_id=sample_or_null(ACCOUNTS[:5]),
            user_company=sample_or_null(COMPANIES),
            user_plan=choice([None, *PLANS]),
            is_pro_user_flag=sample_or_null(FLAGS),
            platform=choice(["WEB", None]),
            event_value_in_usd=choice([None, 0.0, 19.9]),
            traffic_source_source=choice([None, None, *SOURCES]),
            traffic_source_medium=sample_or_null(["(none)", "cpc"]),
            geo_region=sample_or_null(["N/A", "North"]),
            geo_city=sample_or_null(["", "Springs"]),
            page_url_clean=choice([None, *PAGES]),
            hostname=choice([None, "N/A", "news.example", "News.example"]),
        )
        for _ in range(count)
    ]
    rows += [
        fact_row("crawler", step * 20 * SECOND, page_url_clean=choice(PAGES))
        for step in range(120)
    ]
    rows += [
        fact_row("gone", 0, user_company="Dormant Ltd"),
        fact_row("leaving", 31 * DAY, user_company="Edge"),
    ]
    rows += [
        {**row, "user_id": sample_or_null(ACCOUNTS[:5])}
        for row in rng.choices(rows, k=count // 5)
    ]
    return rng.sample(rows, len(rows))


def _make_company_sheet(rng: Random) -> list[dict]:
    cell_values = [None, "", " ", " large ", "small"]
    return [
        {
            "sheet_row": row_number,
            "company": company,
            **{
                column: rng.choice(cell_values)
                for column in ("account_tier", "market_segment", "account_manager")
            },
            "edited_at": rng.choice([None, to_utc_datetime(0), to_utc_datetime(DAY)]),
        }
        for row_number, company in enumerate(
            [*COMPANIES[1:], " ACME", "dormant ltd", "Edge", "Never Seen", None] * 3
        )
    ]


def _make_run_requests() -> list[dict]:
    local_midnight = datetime(2024, 3, 3, 3)
    start_times = [
        local_midnight - timedelta(microseconds=1),
        local_midnight,
        datetime(2018, 1, 2, 2, 30),
    ]
    requests = [(start, None) for start in start_times]
    requests += [
        (local_midnight, day)
        for day in ("", "20240306", "20240306 ", "2024-03-01", "20991231")
    ]
    return [
        {"run_id": run_id, "started_at": start, "run_date": day}
        for run_id, (start, day) in enumerate(requests)
    ]


def _make_erasure_requests() -> list[dict]:
    data_subjects = [
        ("gone", None),
        ("gone", ""),
        ("", None),
        (None, None),
        ("U12", "nobody"),
        (None, "account-2"),
    ]
    data_subjects += [(None, f"account-{number}") for number in range(20, 50)]
    return [
        {
            "request_id": request_id,
            "requested_at": to_utc_datetime(0),
            "user_pseudo_id": visitor,
            "user_id": account,
        }
        for request_id, (visitor, account) in enumerate(data_subjects)
    ]


def _make_session_labels(rng: Random) -> list[dict]:
    choices = {
        "user_pseudo_id": VISITORS,
        "session_id": [1, 2, 3, None],
        "automated": [True, False, None],
    }
    return [
        {
            "label_id": i,
            **{name: rng.choice(values) for name, values in choices.items()},
        }
        for i in range(80)
    ]
