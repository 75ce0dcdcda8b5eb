"""DuckDB SQL that computes the expected results for ``queries.requests``."""

from holdfast.queries.common_sql import (
    ANY_FIELD_FAILS,
    VALIDATED_FIELDS,
    CLEAN_PLAYERS,
    MEASURES,
    VALID_REQUESTS,
    expand_template,
    fails,
    unpivot_columns,
    to_utc,
)

_FAILED_FIELDS = ", ".join(
    f"CASE WHEN {fails(field)} THEN '{field}' END" for field in VALIDATED_FIELDS
)

VALIDATE_REQUESTS = f"""
SELECT DISTINCT request_id, NOT {ANY_FIELD_FAILS} AS is_valid, list_count([{_FAILED_FIELDS}])::INT AS error_count,
       concat_ws(',', {_FAILED_FIELDS}) AS failed_fields
FROM score_requests"""

_BATCH_CALLS = """(
    SELECT batch_id, if(json_type(body, '$.players') = 'ARRAY', json_extract(body, '$.players[*]'), NULL) AS listed
    FROM (SELECT DISTINCT batch_id, CASE WHEN json_valid(body_json) THEN body_json END AS body FROM request_batches))"""

_TEXT_FIELD_TEMPLATE = (
    "CASE WHEN json_type(entry, '$.#') = 'VARCHAR' THEN entry ->> '$.#' END AS #"
)
_NUMERIC_FIELD_TEMPLATE = r"""
    CASE WHEN json_type(entry, '$.#') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              OR regexp_full_match(entry ->> '$.#', '-?[0-9]+(\.[0-9]+)?')
         THEN try_cast(entry ->> '$.#' AS DOUBLE) END AS #"""

# DuckDB uses the first occurrence of a duplicate JSON key, so bodies with duplicate keys are tested separately.
PARSE_REQUEST_BATCHES = f"""
SELECT batch_id, entry_no::INT AS entry_no, {expand_template(_TEXT_FIELD_TEMPLATE, ["player_id", "segment"])}, {expand_template(_NUMERIC_FIELD_TEMPLATE, MEASURES)}
FROM (SELECT batch_id, generate_subscripts(listed, 1) AS entry_no, unnest(listed) AS entry FROM {_BATCH_CALLS})"""

VALIDATE_REQUEST_BATCHES = f"""
SELECT batch_id,
       CASE WHEN listed IS NULL THEN 'unreadable' WHEN len(listed) > 1000 THEN 'too_large'
            WHEN faults > 0 THEN 'invalid' ELSE 'accepted' END AS status,
       len(listed)::INT AS entry_count,
       CASE WHEN listed IS NOT NULL THEN coalesce(faults, 0) END::INT AS invalid_entries,
       first_invalid_entry
FROM {_BATCH_CALLS} LEFT JOIN (
    SELECT batch_id, count(*) AS faults, min(entry_no) AS first_invalid_entry
    FROM ({PARSE_REQUEST_BATCHES}) WHERE {ANY_FIELD_FAILS} GROUP BY batch_id) USING (batch_id)"""

FEATURE_DRIFT = f"""
WITH baseline AS (
    SELECT column_name, x FROM {unpivot_columns(CLEAN_PLAYERS, MEASURES)} WHERE source_file = 'train' AND x IS NOT NULL),
cuts AS (
    SELECT DISTINCT column_name,
           unnest([sorted[ceil(k * len(sorted) / 10)::BIGINT] FOR k IN range(1, 10)] || ['inf'::DOUBLE]) AS high
    FROM (SELECT column_name, list(x ORDER BY x) AS sorted FROM baseline GROUP BY column_name)),
bins AS (
    SELECT column_name, low, high, greatest(avg((x > low AND x <= high)::INT), 0.0001) AS b
    FROM (SELECT *, lag(high, 1, '-inf'::DOUBLE) OVER (PARTITION BY column_name ORDER BY high) AS low FROM cuts)
    JOIN baseline USING (column_name) GROUP BY ALL),
weeks AS (
    SELECT date_trunc('week', {to_utc("received_at")})::DATE AS week_start, column_name, high, b,
           count(*) AS request_count, greatest(avg((x > low AND x <= high)::INT), 0.0001) AS r
    FROM {unpivot_columns(VALID_REQUESTS, MEASURES)} LEFT JOIN bins USING (column_name) GROUP BY ALL)
SELECT week_start, column_name, request_count, sum((r - b) * ln(r / b)) AS psi FROM weeks GROUP BY ALL"""
