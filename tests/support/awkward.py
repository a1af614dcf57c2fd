"""Generators for small input tables full of edge cases.

Values are drawn from narrow ranges so that ties, duplicates and boundary cases are common. Each
key is skewed, with one value covering about a third of the rows. All data is synthetic,
including the deliberately corrupted file contents.
"""

import json
from datetime import date, timedelta
from random import Random

from tests.support.rows import HEADER, at, make_delivery

# The last two sort one way by code point and the other way in UTF-16.
_EDGE_CASE_IDS = [None, "", " ", "～", "\U0001f600"]
_AMOUNTS = [
    None,
    0.0,
    -0.0,
    -5.0,
    0.25,
    49.0,
    50.0,
    51.0,
    98.0,
    100.0,
    102.0,
    900.0,
    40000.0,
]
_YEAR_BOUNDARY_DATES = [
    date(1969, 12, 31),
    date(1970, 1, 1),
    date(2025, 12, 31),
    date(2026, 1, 1),
]
_EDGE_CASE_DATES = [None, date.min, date.max, *_YEAR_BOUNDARY_DATES]
_LANDING_TIMES = [
    at(text)
    for text in (
        "2025-03-31 23:50",
        "2025-04-01 00:00",
        "2025-09-30 23:50",
        "2025-10-01 00:00",
        "2025-10-20 12:00",
        "2025-11-02 04:00",
        "2025-11-30 23:50",
        "2025-12-01 00:00",
        "2025-12-31 00:00",
    )
]
_PARSEABLE_AMOUNTS = ["12", " 12.50 ", "-3", "+.5", "1.2e+03"]
_AMOUNT_STRINGS = [*_PARSEABLE_AMOUNTS, "1e999", "NaN", "12d", '"1,200"', '""', " "]
_DATE_STRINGS = [
    "2025-10-05",
    " 2025-10-06",
    "2025-02-30",
    "2025-1-5",
    "2025",
    "31/12/2025",
    "",
]
_TIMESTAMP_STRINGS = [
    "2025-10-07 10:00:00",
    "2025-10-07T10:00:00Z",
    "2025-10-07T10:00:00.25-03:30",
    "2025-03-09 02:30:00",
    "2025-10-07 24:00:00",
    "2025-10-07 10:00",
    "",
]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for the five input tables, keyed by table name."""
    rng = Random(seed)
    claims = [_random_claim(rng) for _ in range(900)]
    policies = [_random_policy(rng) for _ in range(250)]
    return {
        "claims_bronze": claims + rng.choices(claims, k=80) + claims[:1] * 20,
        "policy_raw": policies + rng.choices(policies, k=20),
        "claim_files": _random_claim_files(rng),
        "policy_files": _random_policy_files(rng),
        "claim_reviews": [_random_review(rng, review_id) for review_id in range(250)],
    }


def _id(rng: Random, prefix: str, cardinality: int) -> str | None:
    base_id = f"{prefix}{rng.randrange(cardinality)}"
    choices = [
        f"{prefix}0",
        base_id,
        base_id.lower(),
        f"{base_id} ",
        rng.choice(_EDGE_CASE_IDS),
    ]
    return rng.choices(choices, weights=[30, 56, 3, 3, 8])[0]


def _random_timestamp(rng: Random):
    offset = timedelta(
        hours=12 * rng.randrange(150), microseconds=rng.choice([0, 0, 1, -1])
    )
    return at("2025-09-01 00:00") + offset


def _random_claim(rng: Random) -> dict:
    claim_date = date(2025, 9, 1) + timedelta(
        days=rng.choice([rng.randrange(70), 28, 29, 32])
    )
    landing_index = rng.randrange(len(_LANDING_TIMES))
    timestamps = [_random_timestamp(rng), None, at("1969-12-31 23:55")]
    return {
        "claim_id": _id(rng, "C", 500),
        "policy_id": _id(rng, "P", 70),
        "customer_id": _id(rng, "U", 40),
        "claim_amount": rng.choice([*_AMOUNTS, *[100.0] * 6]),
        "claim_date": rng.choice([claim_date] * 9 + [rng.choice(_EDGE_CASE_DATES)]),
        "claim_type": rng.choice(
            ["DENTAL"] * 6 + ["SURGERY", " dental", "déntal", None]
        ),
        "hospital_id": _id(rng, "H", 6),
        "diagnosis_code": _id(rng, "D", 2),
        "created_timestamp": rng.choices(timestamps, weights=[92, 6, 2])[0],
        "source_file": f"claims/{min(landing_index, rng.choice([8, 8, 8, 6]))}.csv",
        "landed_at": _LANDING_TIMES[landing_index],
    }


def _random_policy(rng: Random) -> dict:
    start = date(2025, 12, 1) - timedelta(days=31 * rng.randrange(6))
    end = start + timedelta(
        days=31 * rng.randrange(-1, 7) - rng.choice([1, 1, 1, 2, 0])
    )
    return {
        "policy_id": _id(rng, "P", 60),
        "customer_id": _id(rng, "U", 25),
        "policy_start_date": rng.choice([start] * 20 + [None, date(1969, 12, 1)]),
        "policy_end_date": rng.choice(
            [end] * 20 + [None, date(2040, 1, 1), date(9999, 12, 31)]
        ),
        "sum_insured": rng.choice([None, 0.0, -1.0, *[100.0, 500.0, 50000.0] * 5]),
        "ingestion_date": rng.choice(_LANDING_TIMES),
        "source_file": f"policy/ingestion_20251231/{rng.randrange(3)}.json",
    }


def _random_review(rng: Random, review_id: int) -> dict:
    return {
        "review_id": review_id,
        "claim_id": _id(rng, "C", 550) or "",
        "reviewed_at": _random_timestamp(rng),
        "is_fraud": rng.choices([True, False, None], weights=[1, 8, 2])[0],
    }


def _make_file_text(rng: Random, lines: list[str]) -> str:
    line_end = rng.choice(["\n", "\r\n"])
    for blank in rng.choices(["", "  "], k=2):
        lines.insert(rng.choice([0, rng.randrange(len(lines) + 1)]), blank)
    return line_end.join(lines) + rng.choice(["", line_end])


def _random_claim_line(rng: Random) -> str:
    fields = [
        *(_id(rng, prefix, 50) or "" for prefix in "CPU"),
        rng.choice(_AMOUNT_STRINGS),
        rng.choice(_DATE_STRINGS),
        "DENTAL",
        rng.choice(["7", "-8", "1234567890123456789"]),
        rng.choice(["D1", '"a, b"', " "]),
        rng.choice(_TIMESTAMP_STRINGS),
        "surplus",
    ]
    return ",".join(fields[: rng.choice([9, 9, 9, 9, 10, 4])])


def _random_claim_files(rng: Random) -> list[dict]:
    drifted_headers = [
        HEADER + ",channel,,channel",
        HEADER + ",claim_id",
        HEADER.upper(),
        HEADER.replace("hospital_id,", ""),
        HEADER.replace("policy_id,customer_id", "customer_id,policy_id"),
    ]
    texts = [
        _make_file_text(
            rng,
            [header, *(_random_claim_line(rng) for _ in range(rng.choice([1, 25])))],
        )
        for header in [HEADER] * 10 + drifted_headers
    ]
    texts += ["", "", " \r\n", HEADER, f"{HEADER}\n{HEADER}\n", *texts[:3]]
    rng.shuffle(texts)
    files = [
        make_delivery(n, f"claims/{rng.randrange(6, 45)}.csv", t)
        for n, t in enumerate(texts)
    ]
    return [files[0] | {"file_id": 99}, *files]


def _random_policy_line(rng: Random) -> str:
    fields = {
        "policy_id": rng.choice([_id(rng, "P", 80), 17]),
        "customer_id": _id(rng, "U", 25),
        "policy_start_date": rng.choice(
            [*_DATE_STRINGS, *["2025-01-01"] * 9, None, 20250101]
        ),
        "policy_end_date": rng.choice(
            ["2025-12-30", "2025-12-31", "2026-06-30", "open"]
        ),
        "sum_insured": rng.choice(
            [*_AMOUNT_STRINGS, *[5000, 1e22, 0.5] * 4, True, {"a": [1]}]
        ),
        "Policy_Id": "ignored",
        "rider": {"policy_id": "nested"},
    }
    line = json.dumps(dict(rng.sample(list(fields.items()), rng.choice([7, 7, 7, 5]))))
    malformed = [
        line[:30],
        f"{line} x",
        line * 2,
        f"[{line}]",
        "null",
        "7",
        "{}",
        "export stopped",
    ]
    return rng.choice([line] * 4 + [rng.choice(malformed)])


def _random_policy_files(rng: Random) -> list[dict]:
    folders = ["ingestion_20251231"] * 8 + [
        "ingestion_20251230",
        "ingestion_20250230",
        "ingestion_20251231/late",
        "old_ingestion_20251229",
        "manual",
    ]
    return [
        make_delivery(
            file_id,
            f"policy/{folder}/{rng.randrange(2, 9)}.json",
            _make_file_text(
                rng, [_random_policy_line(rng) for _ in range(rng.choice([0, 20, 20]))]
            ),
        )
        for file_id, folder in enumerate(folders)
    ]
