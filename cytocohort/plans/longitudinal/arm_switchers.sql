WITH histories AS (
    SELECT *, lower(response) AS arm, row_number() OVER history AS place,
           lower(response) <> lag(lower(response)) OVER history AS switched
    FROM ($described_samples)
    WHERE in_response
    WINDOW history AS (PARTITION BY patient_id ORDER BY time_from_treatment_start, sample_id)
)
SELECT patient_id, project, subject, count(*) FILTER (arm = 'yes') AS n_yes,
       count(*) FILTER (arm = 'no') AS n_no, arg_min(arm, place) AS first_response,
       arg_max(arm, place) AS last_response, count(*) FILTER (switched) AS n_switches,
       min(time_from_treatment_start) FILTER (switched) AS first_switch_day
FROM histories
GROUP BY patient_id, project, subject
HAVING n_switches > 0
