WITH lines AS (
    SELECT line_no, regexp_replace(line_text, '\r$', '') AS text
    FROM zone_csv_lines
    WHERE line_no > (SELECT min(line_no) FROM zone_csv_lines) AND text <> ''
),
split AS (
    SELECT line_no, regexp_full_match(text || ',', '(("([^"]|"")*"|[^",]*),){4}') AS well_formed,
        [nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
         FOR field IN regexp_extract_all(text || ',', '("([^"]|"")*"|[^",]*),', 1)] AS fields
    FROM lines
),
judged AS (
    SELECT line_no,
        CASE WHEN NOT well_formed THEN 'malformed'
             WHEN fields[1] IS NULL THEN 'loaded'
             WHEN regexp_full_match(fields[1], ' *[+-]?[0-9]+ *')
                 AND TRY_CAST(fields[1] AS INT) IS NOT NULL THEN 'loaded'
             ELSE 'bad_id' END AS status,
        if(status = 'loaded', fields, NULL) AS loaded
    FROM split
)
SELECT line_no, status, loaded[1]::INT AS location_id, loaded[2] AS borough, loaded[3] AS zone,
    loaded[4] AS service_zone
FROM judged
