"""DuckDB SQL for the expected results of ``queries.datasets``."""

from holdfast.queries.common_sql import (
    VALIDATED_FIELDS,
    CLEAN_PLAYERS,
    FRACTIONAL_MEASURES,
    MEASURES,
    expand_template,
    fails,
    finite_or_null,
)

_ACCOUNTS = f"""(
    SELECT * REPLACE ({expand_template(finite_or_null("#") + " AS #", ("account_age_days", *FRACTIONAL_MEASURES))}),
           coalesce(days_since_last_login >= 7, false)::INT AS churned_7day,
           coalesce(days_since_last_login >= 30, false)::INT AS churned_30day
    FROM player_activity)"""

PLAYER_IDENTITY = f"""
SELECT player_key, 'P' || (player_key::HUGEINT + 1000) AS player_id,
       DATE '2026-03-01' - age::INT AS registration_date, age::BIGINT AS days_since_registration
FROM (SELECT *, CASE WHEN account_age_days IS NOT NULL THEN floor(greatest(1, least(365, account_age_days))) END AS age
      FROM {_ACCOUNTS})"""

CHURN_LABELS = f"SELECT player_key, churned_7day, churned_30day FROM {_ACCOUNTS}"

DERIVE_COUNTERS = f"""
SELECT player_key,
       CASE segment WHEN 'Casual' THEN 45 WHEN 'Regular' THEN 75 WHEN 'Hardcore' THEN 112 WHEN 'Whale' THEN 97
       END::BIGINT AS achievement_count,
       CASE WHEN total_playtime_hours IS NOT NULL THEN least(100, trunc(total_playtime_hours / 2))
       END::BIGINT AS level_reached,
       CASE WHEN total_spending_usd = 0 THEN 0
            WHEN total_spending_usd IS NOT NULL THEN greatest(1, trunc(total_spending_usd / 15))
       END::BIGINT AS in_game_purchases_count
FROM {_ACCOUNTS}"""

SCORED_ACCOUNTS = f"""(
    SELECT *,
           CASE segment WHEN 'Casual' THEN 0.3 WHEN 'Regular' THEN 0.5 WHEN 'Hardcore' THEN 0.75 WHEN 'Whale' THEN 0.65
           END::DOUBLE AS rate,
           CASE segment WHEN 'Casual' THEN 0.35 WHEN 'Regular' THEN 0.2 WHEN 'Hardcore' THEN 0.1 WHEN 'Whale' THEN 0.08
           END::DOUBLE AS base,
           session_frequency_per_week / 14 * 0.3 + avg_session_duration_min / 120 * 0.2
               + total_playtime_hours / 200 * 0.2 + rate * 0.15 + least(1, friend_count / 20) * 0.15 AS mix,
           CASE WHEN mix + friend_count IS NOT NULL THEN least(1, mix) END AS engagement,
           base + least(0.5, days_since_last_login / 14 * 0.5) + CASE WHEN account_age_days < 30 THEN 0.15 ELSE 0 END
               - engagement * 0.3 - least(0.2, total_spending_usd / 500 * 0.2) AS risk,
           CASE WHEN risk + days_since_last_login + account_age_days + total_spending_usd IS NOT NULL
                THEN floor(greatest(0, least(0.95, risk)) * 10000 + 0.5) / 10000 END AS score
    FROM {_ACCOUNTS})"""

HEURISTIC_CHURN_SCORE = (
    f"SELECT player_key, engagement, score AS churn_probability FROM {SCORED_ACCOUNTS}"
)

# The published dataset, excluding the train/test split because players are assigned pseudo-randomly.
LABELLED_DATASET = f"""
SELECT player_id, registration_date, days_since_registration, segment, {expand_template("#", MEASURES[1:])},
       score AS churn_probability, churned_7day, churned_30day
FROM {SCORED_ACCOUNTS} JOIN ({PLAYER_IDENTITY}) USING (player_key) JOIN ({DERIVE_COUNTERS}) USING (player_key)"""

EXPORT_PLAYERS_CSV = f"SELECT * FROM {CLEAN_PLAYERS}"

_COLUMN_TYPES = {
    "player_id": "VARCHAR",
    "registration_date": "DATE",
    "days_since_registration": "BIGINT",
    "segment": "VARCHAR",
    **{
        name: "DOUBLE" if name in FRACTIONAL_MEASURES else "BIGINT"
        for name in MEASURES[1:]
    },
    "churned_7day": "INT",
    "churned_30day": "INT",
}
_NUMBER_PATTERN = r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?|inf|-inf|nan"

# A CSV line is well formed if rejoining its parsed fields reproduces the original line.
_RECORDS = """(
    SELECT *, CASE WHEN len(pieces) = 16 AND array_to_string(pieces, ',') = csv_line
                   THEN [CASE WHEN p LIKE '"%' THEN replace(p[2:-2], '""', '"') ELSE p END FOR p IN pieces]
                   END AS fields
    FROM (SELECT *, regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^",\\r\\n]*),', 1) AS pieces
          FROM snapshot_lines WHERE csv_line <> '' AND NOT starts_with(csv_line, 'player_id,')))"""


def _cast_field(position: int, sql_type: str) -> str:
    field = f"fields[{position}]"
    if sql_type == "VARCHAR":
        return f"nullif({field}, '')"
    pattern = {"DATE": "[0-9]{4}-[0-9]{2}-[0-9]{2}", "DOUBLE": _NUMBER_PATTERN}.get(
        sql_type, r"-?[0-9]+(\.0)?"
    )
    cast_input = f"split_part({field}, '.', 1)" if "INT" in sql_type else field
    return f"(CASE WHEN regexp_full_match({field}, '{pattern}') THEN try_cast({cast_input} AS {sql_type}) END)"


_TYPED_VALUES = {
    name: _cast_field(position, sql_type)
    for position, (name, sql_type) in enumerate(_COLUMN_TYPES.items(), start=1)
}
_HAS_INVALID_VALUE = " OR ".join(
    f"(fields[{i + 1}] <> '' AND {value} IS NULL)"
    for i, value in enumerate(_TYPED_VALUES.values())
)
_VALID_VALUES = ", ".join(
    f"CASE WHEN status = 'ok' THEN {finite_or_null(value) if name in FRACTIONAL_MEASURES else value} END AS {name}"
    for name, value in _TYPED_VALUES.items()
)
_PARSED_RECORDS = f"""(
    SELECT line_id, export_date, status, {_VALID_VALUES}
    FROM (SELECT *, CASE WHEN fields IS NULL THEN 'wrong_shape' WHEN {_HAS_INVALID_VALUE} THEN 'bad_value'
                         WHEN fields[1] = '' THEN 'no_id' ELSE 'ok' END AS status
          FROM {_RECORDS}))"""

INGEST_SNAPSHOT_CSV = f"SELECT * EXCLUDE (export_date) FROM {_PARSED_RECORDS}"

INFER_CSV_TYPES = f"""
SELECT file_name, column_name,
       CASE WHEN bool_and(regexp_full_match(f, '-?[0-9]+') AND try_cast(f AS BIGINT) IS NOT NULL) FILTER (f <> '')
                 THEN 'bigint'
            WHEN bool_and(regexp_full_match(f, '{_NUMBER_PATTERN}')) FILTER (f <> '') THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(*) FILTER (f <> '') AS filled_fields, count(*) FILTER (f = '') AS empty_fields
FROM (SELECT file_name, unnest([{expand_template("'#'", _COLUMN_TYPES)}]) AS column_name, unnest(fields) AS f
      FROM {_RECORDS} WHERE fields IS NOT NULL)
GROUP BY ALL"""

MERGE_SNAPSHOT_EXPORTS = f"""
WITH changes AS (
    SELECT * FROM {_PARSED_RECORDS} WHERE status = 'ok' AND export_date > DATE '2026-03-01'
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY export_date DESC, line_id DESC) = 1)
SELECT {expand_template("#", _COLUMN_TYPES)}, export_date AS as_of_date,
       CASE WHEN player_id IN (SELECT player_id FROM players) THEN 'updated' ELSE 'inserted' END AS merge_result
FROM changes
UNION ALL
SELECT {expand_template("#", _COLUMN_TYPES)}, DATE '2026-03-01', 'kept' FROM {CLEAN_PLAYERS} ANTI JOIN changes USING (player_id)"""

_RULES = {
    **{field: fails(field) for field in VALIDATED_FIELDS},
    "idle_exceeds_tenure": "days_since_last_login > days_since_registration",
    "date_mismatch": "DATE '2026-03-01' - registration_date <> days_since_registration",
    "label_mismatch": """(churned_7day = 1) <> (days_since_last_login >= 7)
                         OR (churned_30day = 1) <> (days_since_last_login >= 30)""",
}

SNAPSHOT_QUALITY_AUDIT = f"""
SELECT source_file, rule_name, count(*) AS player_count, count(*) FILTER (failed) AS failed_players,
       failed_players / player_count AS failed_share
FROM (SELECT source_file, unnest([{expand_template("'#'", _RULES)}, 'any_rule']) AS rule_name,
             unnest([{", ".join(_RULES.values())}, {" OR ".join(_RULES.values())}]) AS failed
      FROM players)
GROUP BY source_file, rule_name"""
