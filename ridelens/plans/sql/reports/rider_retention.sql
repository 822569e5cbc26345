WITH rides AS (
    SELECT DISTINCT passenger_name, CAST(date_trunc('week', ts) AS DATE) AS week_start
    FROM trips
    WHERE passenger_name <> ''
), riders AS (
    SELECT min(week_start) AS cohort_week, max(week_start) AS last_week, list(week_start) AS weeks
    FROM rides
    GROUP BY passenger_name
)
SELECT cohort_week, week_start, count(*) AS cohort_size,
       count(*) FILTER (list_contains(weeks, week_start)) AS active_riders,
       count(*) FILTER (last_week < week_start) AS lost_riders,
       active_riders / cohort_size AS retention
FROM riders
JOIN (SELECT DISTINCT week_start FROM rides) ON week_start >= cohort_week
GROUP BY cohort_week, week_start
