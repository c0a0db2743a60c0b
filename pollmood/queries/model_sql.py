"""DuckDB SQL for the queries in `model` that do not require model fitting."""

from pollmood.queries.communities_sql import WEEKLY_COMMUNITY_SENTIMENT
from pollmood.queries.polls_sql import ERROR_METRICS, NAIVE_FORECAST, WEEKLY_APPROVAL

_COMMUNITIES = (
    "askleftbank",
    "askrightbank",
    "bluelantern",
    "civicporch",
    "redgranary",
    "wonkcellar",
)
_FEATURES = ", ".join([*(f"sentiment_{name}" for name in _COMMUNITIES), "party"])
_HAS_ALL_FEATURES = f"list_count([{_FEATURES}]) = 7"

PARTY_CODE = "CASE party WHEN 'D' THEN 0 WHEN 'R' THEN 1 END"


def era(date_expr: str) -> str:
    return f"""CASE WHEN {date_expr} < '2017-01-20' THEN 'era1' WHEN {date_expr} < '2021-01-20' THEN 'era2'
        WHEN {date_expr} < '2025-01-20' THEN 'era3' ELSE 'era4' END"""


COMMUNITY_FEATURES = f"""
SELECT week, {", ".join(f"max(avg_engagement) FILTER (subreddit = '{c}') AS sentiment_{c}" for c in _COMMUNITIES)}
FROM ({WEEKLY_COMMUNITY_SENTIMENT}) WHERE subreddit IN {_COMMUNITIES} GROUP BY week"""

FEATURES_WITH_LABELS = f"""
SELECT * FROM ({COMMUNITY_FEATURES})
LEFT JOIN (SELECT week, {PARTY_CODE} AS party, approving FROM ({WEEKLY_APPROVAL}) w WHERE w.party IN ('D', 'R'))
    USING (week)"""

TRAINING_TABLE = f"SELECT *, {era('week')} AS era FROM ({FEATURES_WITH_LABELS})"

ERA_COUNTS = f"""
SELECT era, count(*) AS n_rows, count(approving) AS n_labelled, count(approving) FILTER ({_HAS_ALL_FEATURES}) AS n_complete,
       row_number() OVER (ORDER BY count(*) DESC, era)::INT AS era_rank
FROM ({TRAINING_TABLE}) GROUP BY era"""

LATEST_ERA_ROWS = f"SELECT * FROM ({TRAINING_TABLE}) WHERE week >= '2025-01-20'"

THIRD_ERA_ROWS = (
    f"SELECT * FROM ({TRAINING_TABLE}) WHERE week BETWEEN '2021-01-20' AND '2025-01-19'"
)

FEATURE_COLUMNS = f"SELECT {_FEATURES} FROM ({TRAINING_TABLE})"

FEATURE_VECTORS = f"SELECT week, party, [{_FEATURES}] AS features, approving FROM ({TRAINING_TABLE}) WHERE {_HAS_ALL_FEATURES}"

NAIVE_FORECAST_ERRORS = f"SELECT {ERROR_METRICS} FROM ({NAIVE_FORECAST})"
