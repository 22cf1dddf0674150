-- Visits of each user: events at most 30 minutes apart.
WITH seen AS (
  SELECT user_id, ts, event_id, event_type,
         ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= INTERVAL 30 MINUTE AS goes_on
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), visits AS (
  SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM seen
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(DISTINCT event_id) AS events,
       count(DISTINCT event_id) FILTER (event_type = 'purchase') AS purchases
FROM visits GROUP BY user_id, visit
