-- Raw bike telemetry with its parsed UTC instant and the first cleaning rule each fails.
SELECT p.*,
    CASE WHEN p.missing THEN 'missing_required'
         WHEN p.inst IS NULL THEN 'bad_timestamp'
         WHEN row_number() OVER (PARTITION BY p.bike_id, p.inst, (NOT p.missing AND p.inst IS NOT NULL)
                                 ORDER BY p._file, p._pos) > 1 THEN 'duplicate'
         WHEN p.lat IS NULL OR p.lon IS NULL
              OR NOT (p.lat BETWEEN -90 AND 90 AND p.lon BETWEEN -180 AND 180) THEN 'bad_coordinates'
    END AS reject_reason
FROM (
    SELECT b.*,
        CASE WHEN regexp_full_match(b."timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
             THEN try_cast(regexp_extract(b."timestamp", '^[0-9-]+T[0-9:.]+') AS TIMESTAMP)
                  - CASE WHEN regexp_matches(b."timestamp", '[+-]\d{2}:\d{2}$')
                         THEN to_minutes(CAST((CASE WHEN substr(b."timestamp", -6, 1) = '-' THEN -1 ELSE 1 END)
                              * (CAST(substr(b."timestamp", -5, 2) AS INTEGER) * 60
                                 + CAST(substr(b."timestamp", -2, 2) AS INTEGER)) AS BIGINT))
                         ELSE to_minutes(0) END
        END AS inst,
        (b.bike_id IS NULL OR b.status IS NULL OR b."timestamp" IS NULL) AS missing
    FROM bike_telemetry b
) p
