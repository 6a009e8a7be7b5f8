"""Reference SQL for the feed jobs: their final tables equal these batch queries
over views ``passenger_train`` and ``manifest_feed``."""

from __future__ import annotations

from tabforge.functions.names import TITLE_GROUPS

PROFILED = ["pclass", "name", "sex", "age", "sibsp", "parch", "ticket", "fare", "cabin", "embarked"]


def _mode(col: str) -> str:
    return (
        f"(SELECT {col} FROM passenger_train WHERE {col} IS NOT NULL GROUP BY {col} "
        f"ORDER BY count(*) DESC, {col} ASC LIMIT 1)"
    )


_FILLED = (
    "SELECT event_id, passenger_id, boarded_at, received_at, pclass, name, "
    f"coalesce(sex, {_mode('sex')}) AS sex, "
    "coalesce(age, (SELECT avg(age) FROM passenger_train)) AS age, "
    "coalesce(sibsp, (SELECT CAST(trunc(avg(sibsp)) AS INTEGER) FROM passenger_train)) AS sibsp, "
    "coalesce(parch, (SELECT CAST(trunc(avg(parch)) AS INTEGER) FROM passenger_train)) AS parch, "
    "coalesce(fare, (SELECT avg(fare) FROM passenger_train)) AS fare, "
    f"coalesce(embarked, {_mode('embarked')}) AS embarked FROM manifest_feed"
)
_RAW_TITLE = (
    "CASE WHEN strpos(replace(name, ' ', ''), ',') > 0 "
    "THEN split_part(split_part(replace(name, ' ', ''), ',', 2), '.', 1) END"
)
_GROUP = "CASE " + _RAW_TITLE + " " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in TITLE_GROUPS.items()) + " END"

CLEANED_FEED_SQL = (
    "SELECT event_id, passenger_id, boarded_at, received_at, pclass, sex, age, sibsp, parch, fare, embarked, "
    f"{_GROUP} AS title, "
    "CASE WHEN sex = 'female' AND age > 18 AND parch > 0 THEN 'True' ELSE 'False' END AS mother, "
    "sibsp + parch + 1 AS family_size, "
    f"CASE WHEN sibsp + parch + 1 > 2 THEN 'Family' ELSE 'No_Family' END AS family FROM ({_FILLED})"
)

DAILY_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT CAST(boarded_at AS DATE) AS boarded_day, '{c}' AS column_name, count(*) AS rows_seen, "
    f"count(*) - count({c}) AS null_count, CAST(count(*) - count({c}) AS DOUBLE) / count(*) AS null_share "
    "FROM manifest_feed GROUP BY 1"
    for c in PROFILED
)

LATE_RECORDS_SQL = """
SELECT event_id, passenger_id, boarded_at, received_at,
       (epoch_us(received_at) - epoch_us(boarded_at)) / 1e6 AS delay_seconds
FROM manifest_feed
WHERE epoch_us(received_at) - epoch_us(boarded_at) > 3600000000
"""
