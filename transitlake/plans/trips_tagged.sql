-- Trip extract rows: superseded versions, and the rule a current version fails.
SELECT t.*,
    CASE WHEN t.rn > 1 THEN 'superseded'
         WHEN t.modal IS NULL OR t.trip_date IS NULL OR t.trip_id IS NULL THEN 'missing_required'
         WHEN t.modal NOT IN ('onibus', 'metro', 'bicicleta') THEN 'bad_modal'
    END AS reject_reason
FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY _file DESC, _pos DESC) AS rn
      FROM trips) t
