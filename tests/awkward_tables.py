"""Small edge-case versions of the standard tables: boundary values, missing values, ties, duplicates and a hot key.

All data is synthetic, including the malformed CSV lines and JSON bodies.
"""

import json
import random
from datetime import date, timedelta
from pathlib import Path

from holdfast.schema import MEASURES, SEGMENTS, INTEGER_MEASURES
from tests.support import INF, NAN, TYPICAL_PLAYER, at, write_tables

EDGE_CASE_SEGMENTS = [
    None,
    "",
    "casual",
    " Whale",
    'a "b", c',
    "two\nlines",
    "back\\slash",
    "Ｚ",
    "🦈",
    "é",
    "é",
]

BOUNDARY_VALUES = {
    "days_since_registration": [
        -7,
        -1,
        0,
        1,
        7,
        8,
        29,
        30,
        31,
        90,
        91,
        180,
        181,
        365,
        366,
    ],
    "total_playtime_hours": [-3.0, -1.0, 0.0, 1.9, 2.0, 199.9, 200.0, 1500.5],
    "session_frequency_per_week": [-1.0, -0.1, 0.0, 1.9, 2.0, 2.9, 3.0, 50.0, 50.1],
    "avg_session_duration_min": [-1.0, 0.0, 14.9, 15.0, 400.0],
    "total_spending_usd": [
        -4.99,
        -1.0,
        -0.01,
        -0.005,
        0.0,
        10.0,
        10.01,
        15.0,
        50.0,
        50.01,
        100.0,
        1000.0,
        1000.01,
    ],
    "days_since_last_login": [
        -9000,
        -1,
        0,
        1,
        3,
        4,
        6,
        7,
        8,
        14,
        15,
        29,
        30,
        31,
        365,
        366,
    ],
    "achievement_count": [-1, 0, 150, 151],
    "friend_count": [-2, -1, 0, 2, 3, 5, 6, 20, 21],
    "chat_messages_sent": [-1, 0, 50, 51, 2**40],
    "in_game_purchases_count": [-1, 0, 1, 300],
    "level_reached": [-1, 0, 1, 100, 101],
}
PROBABILITIES = [
    None,
    NAN,
    INF,
    -1.0,
    0.0,
    0.29996,
    0.3,
    1 / 3,
    0.5,
    0.500001,
    0.6,
    0.8,
    0.8,
    1.0,
    1.01,
]
TIMESTAMPS = [
    at(1, 4, 23, 59, 59, 999_999),
    at(1, 5),
    at(1, 29, 23, 30),
    at(1, 30),
    at(2, 21, 19),
    at(2, 22),
    at(3, 9),
]
DELAYS = [
    timedelta(0),
    timedelta(hours=1),
    timedelta(hours=1, microseconds=1),
    timedelta(days=5),
]

VALID_CSV_FIELDS = (
    "P3,2025-12-21,70,Regular,49.0,4.9,48.0,24.0,2,60,9,40,2,19,0,0".split(",")
)
EDGE_CASE_CSV_FIELDS = [
    *(
        "",
        '""',
        " 1",
        "1 ",
        "+1",
        "-3",
        "007",
        "12.0",
        "12.00",
        "12.5",
        "1.",
        ".5",
        "1e3",
        "-2.5E-2",
        "1d",
        "0x1F",
    ),
    *(
        "inf",
        "-inf",
        "nan",
        "NaN",
        "Infinity",
        "$4",
        '"1,5"',
        '"7"',
        'a"b',
        '"open',
        '"x""y"',
        '"a"b',
        "１",
    ),
    *(
        "2147483648",
        "9223372036854775807",
        "9223372036854775808",
        "2026-02-30",
        "2024-02-29",
        "2026-3-1",
        '"1\n"',
    ),
]


def _generate_measures(
    rng: random.Random, edge_case_rate: float, as_doubles: bool = False
) -> dict:
    row = {
        "segment": rng.choice(
            EDGE_CASE_SEGMENTS if rng.random() < edge_case_rate else SEGMENTS
        )
    }
    for name in MEASURES:
        is_integer = name in INTEGER_MEASURES
        special_values = (
            [None] if is_integer and not as_doubles else [None, NAN, INF, -INF, 2.5]
        )
        typical_value = (
            rng.randint(1, 40) if is_integer else round(rng.uniform(0, 50), 1)
        )
        row[name] = (
            rng.choice(BOUNDARY_VALUES[name] + special_values)
            if rng.random() < edge_case_rate
            else typical_value
        )
    return row


def _generate_player_id(rng: random.Random) -> str | None:
    return rng.choice(
        [
            "P1",
            "P1",
            rng.choice([None, "", "p2", "P2 "]),
            *(f"P{rng.randrange(450)}" for _ in "abc"),
        ]
    )


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 3)
    rng.shuffle(rows)
    return rows


def _generate_csv_line(rng: random.Random) -> str | None:
    fields = [
        f"P{rng.randrange(380, 420)}",
        *VALID_CSV_FIELDS[1:-3],
        str(rng.randrange(100)),
        *VALID_CSV_FIELDS[-2:],
    ]
    fields[rng.randrange(16)] = rng.choice(EDGE_CASE_CSV_FIELDS)
    line = ",".join(fields)
    return rng.choice([None, "", "player_id,more", line + ",", line[:30], *[line] * 25])


def _generate_request_body(rng: random.Random) -> str | None:
    def generate_player_entry():
        fields = list(TYPICAL_PLAYER.items())
        rng.shuffle(fields)
        edge_value = rng.choice(
            [
                None,
                True,
                "12",
                "-1.5",
                "1e2",
                " 3",
                "NaN",
                "many",
                [4],
                {"n": 4},
                2.5,
                1e21,
                7,
                "",
            ]
        )
        corrupted = {**TYPICAL_PLAYER, fields[0][0]: edge_value}
        return rng.choice(
            [
                None,
                3,
                json.dumps(TYPICAL_PLAYER),
                dict(fields[1:]),
                *[corrupted] * 8,
                *[dict(fields)] * 8,
            ]
        )

    players = [generate_player_entry() for _ in range(rng.randrange(4))]
    body = json.dumps(
        {"note": {"players": 1}, "players": players}, indent=rng.choice([None, 2])
    )
    malformed = [
        None,
        "",
        body[:-1],
        body + "]",
        body + body,
        f"{body},{body}",
        f"[{body}]",
        body.replace('"', "'"),
    ]
    return rng.choice(
        [
            *malformed,
            '{"players": null}',
            '{"Players": []}',
            '{"players": "[]"}',
            *[body] * 30,
        ]
    )


def write(folder: Path) -> str:
    rng = random.Random(11)
    players = [
        {
            "player_id": f"P{i}",
            "registration_date": rng.choice(
                [None, date(2026, 2, 22), date(2026, 1, 30)]
            ),
            **_generate_measures(rng, 0.35),
            "churned_7day": int(rng.random() < 0.3),
            "churned_30day": int(rng.random() < 0.1),
            "source_file": "test" if rng.random() < 0.25 else "train",
        }
        for i in range(400)
    ]
    players.append(
        {
            **players[0],
            "player_id": "",
            "segment": "only in test",
            "friend_count": 0,
            "source_file": "test",
        }
    )
    accounts = [
        {
            "player_key": 3 * key,
            "account_age_days": row["days_since_registration"],
            **_generate_measures(rng, 0.25),
        }
        for key, row in enumerate(
            _generate_measures(rng, 0.5, as_doubles=True) for _ in range(300)
        )
    ]
    requests, predictions = [], []
    for i in range(500):
        timestamp = rng.choice(TIMESTAMPS)
        delay = rng.choice(DELAYS)
        times = {
            "sent_at": rng.choice([None, timestamp, timestamp + 2 * delay]),
            "received_at": timestamp + delay,
        }
        requests.append(
            {
                "request_id": i,
                "player_id": _generate_player_id(rng),
                **times,
                **_generate_measures(rng, 0.08, True),
            }
        )
        predictions.append(
            {
                "prediction_id": i,
                "player_id": _generate_player_id(rng),
                "prediction_timestamp": timestamp,
                "logged_at": timestamp + delay,
                "churn_prob_7day": rng.choice([*PROBABILITIES, rng.random()]),
                "churn_prob_30day": rng.choice(PROBABILITIES),
            }
        )
    label_score_samplers = [
        lambda: (rng.choice([0, 0, 1, None, 2]), rng.choice(PROBABILITIES)),
        lambda: (rng.randrange(2), rng.random()),
        lambda: (rng.randrange(2), 0.25),
        lambda: (0, rng.random()),
        lambda: (1, rng.random()),
        lambda: rng.choice([(1, 0.6 + rng.random() / 4), (0, rng.random() / 4)]),
        lambda: (None, 0.5),
    ]
    scores = [
        {
            "run_id": run_id,
            "horizon": horizon,
            "player_id": _generate_player_id(rng) or "",
            "churned": churned,
            "score": score,
        }
        for run_id, sampler in enumerate(label_score_samplers)
        for horizon in rng.sample(["7day", "30day", "14day"], 2)
        for churned, score in (sampler() for _ in range(60))
    ]
    feature_names = [
        *MEASURES,
        "is_spender",
        "Social_Rank",
        "recency_score",
        "éclat",
        *(f"extra_{n}" for n in range(25)),
    ]
    importances = [
        {
            "run_id": run_id,
            "horizon": horizon,
            "feature": feature,
            "importance": rng.choice([0.0, 0.1, 0.2, 0.3, 1 / 7]),
        }
        for run_id in range(6)
        for horizon in rng.sample(["7day", "30day", "7Day"], 2)
        for feature in rng.sample(feature_names, rng.choice([4, 20, 40]))
    ]
    lines = [
        {
            "line_id": i,
            "file_name": f"{file_id}.csv",
            "export_date": date(2026, 3, 1 + file_id % 4),
            "csv_line": line,
        }
        for i, (file_id, line) in enumerate(
            (rng.randrange(150), _generate_csv_line(rng)) for _ in range(2500)
        )
    ]
    bodies = [_generate_request_body(rng) for _ in range(300)] + [
        json.dumps({"players": [TYPICAL_PLAYER] * n}) for n in (1000, 1001)
    ]
    batches = [
        {"batch_id": i, "received_at": at(2, 1), "body_json": body}
        for i, body in enumerate(bodies)
    ]
    return write_tables(
        folder,
        players=players,
        player_activity=accounts,
        snapshot_lines=lines,
        score_requests=_add_duplicates(rng, requests),
        request_batches=_add_duplicates(rng, batches),
        prediction_log=_add_duplicates(rng, predictions),
        holdout_scores=_add_duplicates(rng, scores),
        feature_importances=importances,
    )
