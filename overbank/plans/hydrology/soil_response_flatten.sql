WITH lists AS (
    SELECT response_id, state,
           TRY_CAST(document -> '$.daily.time' AS VARCHAR[]) AS days,
           TRY_CAST(document -> '$.daily.soil_moisture_0_to_7cm_mean' AS DOUBLE[]) AS shallow,
           TRY_CAST(document -> '$.daily.soil_moisture_7_to_28cm_mean' AS DOUBLE[]) AS deep
    FROM (SELECT *, if(json_valid(payload), payload, NULL) AS document FROM soil_responses)
), entries AS (
    SELECT *, unnest(range(len(days)))::INT AS entry_no
    FROM lists
    WHERE len(days) = len([day FOR day IN days
                           IF regexp_full_match(day, '\d{4}-\d\d-\d\d') AND TRY_CAST(day AS DATE) IS NOT NULL])
      AND coalesce(len(shallow) = len(days), true) AND coalesce(len(deep) = len(days), true)
)
SELECT response_id, entry_no, state, days[entry_no + 1]::DATE AS date,
       shallow[entry_no + 1] AS soil_moisture_0_7cm, deep[entry_no + 1] AS soil_moisture_7_28cm,
       'weather_archive' AS soil_source
FROM entries
