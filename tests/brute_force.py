"""Naive pure-Python reference implementations that process one series at a time."""

import math
from datetime import date, timedelta
from statistics import mean, median, multimode, stdev

START = date(2022, 1, 1)
DAY = timedelta(1)


def get_observed_hours(reports):
    """Return ``{series_id: {date: hour}}`` from the latest valid report per series and day."""
    series = {}
    for _, series_id, _, day, hour, _ in sorted(
        reports, key=lambda row: (row[5], row[0])
    ):
        if day is not None and hour in range(24):
            series.setdefault(series_id, {})[day] = hour
    return series


def fill(observed, before=date.max, start=START):
    """Return gap-filled ``{date: hour}`` from ``start`` to the last observation before a cutoff."""
    observed = {day: hour for day, hour in observed.items() if start <= day < before}
    if not observed:
        return {}
    hours_by_season = {}
    for day, hour in observed.items():
        hours_by_season.setdefault((day.weekday(), day.month), []).append(hour)
    medians = {
        season: round(median(hours)) for season, hours in hours_by_season.items()
    }
    days = [start + offset * DAY for offset in range((max(observed) - start).days + 1)]
    hours = {
        day: observed.get(day, medians.get((day.weekday(), day.month))) for day in days
    }
    fallback = round(median(hour for hour in hours.values() if hour is not None))
    return {day: fallback if hour is None else hour for day, hour in hours.items()}


def compute_next_day_features(history, holidays, causal=False):
    """Compute the features for the day after a gap-filled history."""
    day = max(history) + DAY
    hours = list(history.values())
    median_hour = round(median(hours))
    last_week = hours[-7:]
    tomorrow = day + DAY
    hours_1y_ago, hours_2y_ago = (
        [
            h
            for d, h in history.items()
            if d.month == day.month and d.year == day.year - lag
        ]
        for lag in (1, 2)
    )
    return {
        "is_imputed": 0,
        "dow": day.weekday(),
        "month": day.month,
        "day": day.day,
        "weekofyear": day.isocalendar().week,
        "is_weekend": day.weekday() > 4,
        "is_month_start": day.day == 1,
        "is_month_end": tomorrow.day == 1,
        "is_quarter_start": day.day == 1 and day.month in (1, 4, 7, 10),
        "is_quarter_end": tomorrow.day == 1 and day.month in (3, 6, 9, 12),
        "is_year_start": (day.month, day.day) == (1, 1),
        "is_year_end": (day.month, day.day) == (12, 31),
        "hour_yesterday": history.get(day - DAY),
        "hour_2days_ago": history.get(day - 2 * DAY),
        "hour_7days_ago": history.get(day - 7 * DAY),
        "hour_14days_ago": history.get(day - 14 * DAY),
        "hour_unique_7d": len(set(last_week)) if len(hours) >= 7 else None,
        "is_holiday": day in holidays,
        "historical_mode_diff": (
            min(multimode(hours_1y_ago)) - min(multimode(hours_2y_ago))
            if hours_1y_ago and hours_2y_ago
            else 0
        ),
        "hour_mean_7d": mean(last_week) if len(hours) >= 7 else median_hour,
        "hour_std_7d": stdev(last_week) if len(hours) >= 7 else median_hour,
        "hour_median_30d": median(hours[-30:]) if len(hours) >= 30 else median_hour,
        "hour_trend_365d": (
            hours[-1] - hours[-366] if causal and len(hours) >= 366 else median_hour
        ),
    }


def predict(leaves, features):
    """Return the hour with the highest total leaf score, breaking ties by the earliest hour."""

    def matches_split(feature, threshold, is_above, if_null):
        return (
            if_null
            if features[feature] is None
            else (features[feature] > threshold) == is_above
        )

    scores = {}
    for _, _, hour, score, splits in leaves:
        scores[hour] = scores.get(hour, 0) + score * all(
            matches_split(*split) for split in splits
        )
    return min(scores, key=lambda hour: (-scores[hour], hour))


def forecast(observed, month_start, holidays, predictor, causal=False, start=START):
    """Recursively forecast ``{date: hour}`` for the month beginning on ``month_start``."""
    history = fill(observed, month_start, start)
    end = (month_start + 31 * DAY).replace(day=1)
    while history and (day := max(history) + DAY) < end:
        history[day] = predictor(compute_next_day_features(history, holidays, causal))
    return {day: hour for day, hour in history.items() if day >= month_start}


def dbscan(history, radius, min_neighbours):
    """Run standard DBSCAN over the days in date order and return ``{date: (kind, cluster)}``."""
    points = {
        d: (d.weekday(), d.month, d.weekday() > 4, hour) for d, hour in history.items()
    }
    neighbours = {
        a: [b for b in points if math.dist(points[a], points[b]) <= radius]
        for a in points
    }
    core = {day for day in points if len(neighbours[day]) >= min_neighbours}
    clusters, n_clusters = {}, 0
    for seed in sorted(core):
        if seed not in clusters:
            pending = [seed]
            while pending:
                if (day := pending.pop()) not in clusters:
                    clusters[day] = n_clusters
                    pending += neighbours[day] if day in core else []
            n_clusters += 1
    kinds = {day: "core" if day in core else "border" for day in clusters}
    return {day: (kinds.get(day, "noise"), clusters.get(day, -1)) for day in points}
