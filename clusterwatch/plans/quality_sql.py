"""DuckDB reference queries for the data quality reports."""

from clusterwatch.sources.schema import FEATURES, RECORD_COLUMNS, RECORD_TYPES

# Infer the narrowest type that can represent a non-empty field.
FIELD_TYPE = r"""CASE
    WHEN NOT regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        THEN 'STRING'
    WHEN NOT regexp_full_match(field, '[+-]?[0-9]+') THEN 'DOUBLE'
    WHEN try_cast(field AS INT) IS NOT NULL THEN 'INT'
    WHEN try_cast(field AS BIGINT) IS NOT NULL THEN 'BIGINT'
    ELSE 'DOUBLE' END"""

VALIDATED_LINES = f"""
WITH split_lines AS (
    SELECT *, string_split(line, ',') AS fields FROM connection_lines WHERE trim(line, ' ') <> ''
),
typed_fields AS (
    SELECT *, {FIELD_TYPE} AS found_type
    FROM (
        SELECT line_id, unnest(range(1, 43)) AS position, unnest(fields) AS field,
               unnest({list(RECORD_COLUMNS)}) AS column_name,
               unnest({list(RECORD_TYPES.values())}) AS declared_type
        FROM split_lines WHERE len(fields) = 42
    )
),
checked_lines AS (
    SELECT *, CASE WHEN len(fields) <> 42 THEN 'field_count'
                   WHEN bad_column IS NOT NULL THEN 'bad_number' END AS reason
    FROM split_lines LEFT JOIN (
        SELECT line_id, arg_min(column_name, position) AS bad_column
        FROM typed_fields
        WHERE field <> '' AND (declared_type = 'INT' AND found_type <> 'INT'
                               OR declared_type = 'DOUBLE' AND found_type = 'STRING')
        GROUP BY line_id
    ) USING (line_id)
)"""

PREVIEW_ROWS = """
SELECT row_number() OVER (ORDER BY conn_id)::INT AS position, * FROM connections
QUALIFY position <= 5
"""

MALFORMED_LINE_REPORT = f"""{VALIDATED_LINES}
SELECT line_id, file_name, line, len(fields)::INT AS n_fields, reason, bad_column
FROM checked_lines WHERE reason IS NOT NULL
"""

_FEATURE_CHECKS = ", ".join(
    (
        f"CASE WHEN {name} IS NULL THEN 'null' WHEN isnan({name}) THEN 'nan' "
        f"WHEN isinf({name}) THEN 'infinite' END"
        if RECORD_TYPES[name] == "DOUBLE"
        else f"CASE WHEN {name} IS NULL THEN 'null' END"
    )
    for name in FEATURES
)

UNUSABLE_RECORD_REPORT = f"""
SELECT conn_id, count(*)::INT AS n_bad, arg_min(feature, place) AS first_bad,
       arg_min(problem, place) AS problem
FROM (
    SELECT conn_id, unnest(range(41)) AS place, unnest({list(FEATURES)}) AS feature,
           unnest([{_FEATURE_CHECKS}]) AS problem
    FROM connections
)
WHERE problem IS NOT NULL
GROUP BY conn_id
"""
