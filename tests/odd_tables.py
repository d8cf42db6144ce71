"""Small synthetic input tables that cover edge cases."""

import random
from datetime import date, datetime, time, timedelta
from itertools import count

from crestcast.operators.features import FEATURES

NOON = datetime(2025, 2, 1, 12)
NAN = float("nan")


def make_edge_case_tables():
    """Generate deterministic rows for every input table."""
    rng = random.Random(7)
    holidays = [None, "2022-01-04", "2024-05-01", "2025-01-03", "2025-09-15"] + [
        "2025-01-01"
    ] * 2
    return {
        "peak_reports": _make_reports(rng),
        "peak_files": _make_observation_files(rng),
        "series_catalog": [
            (1, "NORTH", "  padded "),
            (2, "north", None),
            (3, None, "no zone"),
            (-4, "(all)", "zone named like a total"),
            (5, "(none)", ""),
            (99, "ÖST", "listed without data"),
        ],
        "holiday_dates": [(day and date.fromisoformat(day),) for day in holidays],
        "model_leaves": _make_model_leaves(rng),
        "forecast_requests": _make_requests(),
        "saved_forecasts": _make_forecasts(rng),
        "hour_scores": _make_scores(rng),
        "forecast_files": _make_forecast_files(),
        "events": _make_events(),
    }


def _date_range(start_date, end_date):
    return [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def _make_reports(rng):
    ids = iter(rng.sample(range(-(10**12), 10**12), 10_000))
    rows = []

    def add_report(series_id, day, hour, received_at=None):
        received_at = received_at or datetime.combine(
            day + timedelta(1), time(6, rng.randrange(60), 0, 999_999)
        )
        rows.append((next(ids), series_id, rng.randrange(3), day, hour, received_at))

    # Series 1 covers weekdays only, with one month missing. Series 2 is sparse and noisy.
    for day in _date_range(date(2021, 12, 20), date(2025, 7, 31)):
        if day.weekday() < 5 and (day.year, day.month) != (2022, 3):
            add_report(
                1,
                day,
                (14 if day.month in (6, 7, 8) else 9) + day.year % 3 + rng.randrange(2),
            )
        if rng.random() < 0.15 and day.year != 2023:
            add_report(2, day, rng.choice((0, 1, 11, 12, 22, 23)))
    # Series 3 is constant and stops early. Series -4 has three days, and series 5 starts late.
    for day in _date_range(date(2024, 10, 1), date(2024, 11, 20)):
        add_report(3, day, 10)
    for day, hour in zip(_date_range(date(2022, 1, 1), date(2022, 1, 3)), (5, 6, 7)):
        add_report(-4, day, hour)
    for day in _date_range(date(2025, 3, 10), date(2025, 4, 2)):
        for _ in range(12):
            received_at = datetime.combine(day + timedelta(1), time(rng.randrange(3)))
            add_report(5, day, rng.choice((17, 17, 18, None, 24)), received_at)
    # Series 6 has no valid reports, series 7 none since the start date, series 8 only a late one.
    for day, hour in (
        (None, None),
        (None, 3),
        (date(2025, 1, 2), None),
        (date(2025, 1, 2), -1),
    ):
        add_report(6, day, hour, NOON)
    add_report(7, date(1970, 1, 1), 8, NOON)
    add_report(7, date(1969, 12, 31), 8, NOON + timedelta(hours=168))
    add_report(7, None, 8, NOON + timedelta(hours=336, microseconds=1))
    add_report(8, date(2024, 2, 29), 2, datetime(2025, 7, 1))
    # Series 10 has less than a week of history before 2025.
    add_report(10, date(2022, 1, 2), 15)
    add_report(10, date(2025, 1, 20), 15)
    # A late-arriving correction, a subsequent invalid report, and a future-dated observation.
    add_report(1, date(2023, 5, 2), 20, datetime(2025, 7, 15))
    add_report(1, date(2023, 5, 2), 99, datetime(2025, 7, 16))
    add_report(2, date(2025, 12, 3), 11, datetime(2025, 3, 13))
    add_report(2, date(2024, 12, 31), 4, datetime(2025, 1, 1))
    rows += rng.sample(rows, 200)
    rng.shuffle(rows)
    return rows


def _make_observation_files(rng):
    def make_content(start_date, end_date):
        days = [
            day
            for day in _date_range(start_date, end_date)
            if day.weekday() < 5 and day.month != 3
        ]
        lines = [f"{day:%d.%m.%Y}     {rng.choice((10, 10, 11, 14))}" for day in days]
        return "\n".join(lines[40:] + lines[:40]) + "\n\f"

    # Synthetic file content with deliberately malformed lines.
    malformed_content = (
        "\N{BOM}3.2.2025\t7\r\n\r\ndate hour\n 04.02.2025 \v 08 \n04.02.2025 9\n04.02.2025\n"
        "31.02.2025 9\n2025-02-05 9\n05.02.25 9\n06.02.2025 24\n07.02.2025 -1\n10.02.2025 007\n"
        "11.02.2025 9 9\n12.02.2025\N{NBSP}9\n13.02.2025 \N{ARABIC-INDIC DIGIT NINE}\n"
        "\N{BOM}14.02.2025 9\n17.02.2025 9\N{LINE SEPARATOR}\n"
        "01.01.0000 9\n29.02.2024 5\n18.02.2025 1.0\n" + "x" * 5000
    )
    old_ts, new_ts = NOON, NOON + timedelta(1)
    return [
        (
            1,
            1,
            "a.csv",
            date(2022, 1, 1),
            old_ts,
            make_content(date(2022, 1, 1), date(2024, 12, 27)),
        ),
        (
            2,
            1,
            "b.csv",
            date(2024, 6, 1),
            old_ts,
            make_content(date(2024, 5, 1), date(2025, 2, 20)),
        ),
        (3, 1, "B.csv", date(2025, 2, 1), old_ts, malformed_content),
        (4, 2, "a.csv", None, old_ts, "05.01.2021 4\n12.01.2021 5\n20.01.2021 x"),
        (
            5,
            2,
            "b.csv",
            date(2023, 1, 1),
            old_ts,
            make_content(date(2023, 1, 1), date(2023, 2, 1)),
        ),
        (
            6,
            2,
            "b.csv",
            date(2023, 1, 1),
            old_ts,
            "02.01.2023 1\n02.01.2023 1\n09.01.2023 2",
        ),
        (8, 3, "a.csv", date(2024, 10, 1), old_ts, "01.10.2024 10\n02.10.2024 11"),
        (7, 3, "a.csv", date(2024, 10, 1), new_ts, ""),
        (9, 5, "a.csv", date(2025, 1, 1), old_ts, None),
        (10, 5, "b.csv", date(2025, 1, 1), old_ts, "03.01.2025 none"),
        (11, 9, "a.csv", date(2025, 1, 1), old_ts, "31.12.2024 12"),
    ]


def _make_model_leaves(rng):
    """Build leaves of depth-2 trees for three boosting rounds and six hours, using all features."""
    thresholds = {
        "is_": (0.5,),
        "hour_std": (0, 1.7),
        "hour_unique": (2, 3.5),
        "hist": (-0.5, 0),
    }
    thresholds |= {"hour_trend": (0, 10), "dow": (1.5, 4), "": (6, 10, 10.5, 11.5)}
    features = iter(FEATURES * 3)
    ids, rows = count(), []

    def make_split():
        feature = next(features)
        null_is_above = rng.random() < 0.5
        threshold = rng.choice(
            next(
                candidates
                for prefix, candidates in thresholds.items()
                if feature.startswith(prefix)
            )
        )
        return [
            (feature, float(threshold), is_above, is_above == null_is_above)
            for is_above in (False, True)
        ]

    for boost_round in (1, 2, 5):
        for hour in (0, 9, 10, 11, 15, 23):
            for root_condition in make_split():
                for child_condition in make_split():
                    score = rng.randrange(-4, 5) * 250
                    rows.append(
                        (
                            next(ids),
                            boost_round,
                            hour,
                            score,
                            [root_condition, child_condition],
                        )
                    )
    return rows


def _make_requests():
    requests = [
        (1, "January"),
        (1, "January"),
        (1, "December"),
        (2, "September"),
        (3, "February"),
    ]
    requests += [
        (5, "March"),
        (5, "April"),
        (7, "May"),
        (None, "May"),
        (99, "May"),
        (-4, "January"),
    ]
    requests += [
        (1, month) for month in (None, "", " ", "MAY", "May ", "5", "May" * 500)
    ]
    requests += [(1, "\N{CYRILLIC CAPITAL LETTER EM}ay")]
    rows = [
        (request_id, series_id, month, NOON)
        for request_id, (series_id, month) in enumerate(requests)
    ]
    return rows + rows[:3]


def _make_forecasts(rng):
    ids, rows = count(), []
    for model in ("plain", "007", "a/b=c %é", "", "Plain"):
        for series_id in rng.sample((1, 1, 2, 5, 6, 99), 4):
            for issued_at in (
                datetime(2024, 12, 30),
                NOON,
                NOON,
                datetime(2025, 3, 20, 1),
            ):
                start_date = rng.choice((date(2024, 12, 25), date(2025, 3, 5)))
                for day in _date_range(
                    start_date, start_date + timedelta(rng.randrange(15, 40))
                ):
                    hour = rng.choice(
                        (9, 9, 10, 10, 11, 17, 18, 3, None, -1, 24, -(2**31))
                    )
                    rows.append((next(ids), series_id, model, issued_at, day, hour))
    rows.append((next(ids), 1, "never in range", NOON, date(2025, 1, 2), 24))
    rows.append((next(ids), 3, "always right", NOON, date(2024, 11, 1), 10))
    rows.append((next(ids), 7, "never paired", NOON, date(2025, 1, 2), 8))
    return rows + rng.sample(rows, 100)


def _make_scores(rng):
    def make_vector(peak_hour, peak_score):
        return [
            peak_score if h == peak_hour else rng.choice((0.0, 0.01, 0.05))
            for h in range(24)
        ]

    vectors = [
        make_vector(rng.choice((9, 10)), tenths / 10)
        for tenths in range(1, 11)
        for _ in range(3)
    ]
    vectors += [
        None,
        [],
        [0.5] * 23,
        [0.04] * 25,
        [0.0] * 24,
        [0.04] * 24,
        [0.0] * 23 + [1.0],
    ]
    vectors += [
        make_vector(3, invalid_score) for invalid_score in (None, NAN, -0.1, 55.0)
    ] + [[-0.0, 0.0] * 11 + [0.0, 0.2]]
    days = _date_range(date(2025, 1, 27), date(2025, 2, 5))
    return [
        (score_id, 1, rng.choice(("plain", "007")), rng.choice(days), probabilities)
        for score_id, probabilities in enumerate(vectors * 3)
    ]


def _make_forecast_files():
    # Synthetic file content with deliberately malformed lines.
    malformed_content = (
        "2025-01-01,10\r\n\r\ndate,predicted_hour\r\n2025-01-02,11.0\n2025-01-02,11.0\n"
        "2025-01-03,11.00\n2025-1-4,9\n2025-02-30,9\n2025-01-05, 9\n2025-01-06;9\n2025-01-07,9,\n"
        ',\n \n"2025-01-08",9\n2025-01-09,24\n2025-01-10,09\r\r\n\N{BOM}date,predicted_hour\n'
        "0000-01-01,1\n2025-01-11T00,1\n2025-01-12,00\r"
    )
    contents = (
        None,
        "",
        "date,predicted_hour\n",
        "date,predicted_hour\n2025-03-01,0\n",
        malformed_content,
    )
    contents += ("".join(f"2025-01-{day:02d},{9 + day % 2}\n" for day in range(1, 32)),)
    return [
        (file_id, 1, "any name", content) for file_id, content in enumerate(contents)
    ]


def _make_events():
    end_of_day = datetime(2024, 3, 10, 23, 59, 59, 999_999)
    night = datetime(2024, 3, 10, 2, 30)
    morning = datetime(2024, 3, 10, 9)
    values = (0.1, 0.2, None, NAN, float("inf"), -2e15)
    rows = [(1, morning, value) for value in values] + [
        (1, night, 0.3),
        (1, end_of_day, 0.3),
    ]
    rows += [
        (2, night, -0.125),
        (2, night, -0.125),
        (2, end_of_day, -0.375),
        (3, end_of_day, 1e15),
    ]
    return rows + [(None, end_of_day, 1.0), (4, None, 1.0), (5, end_of_day, NAN)]
