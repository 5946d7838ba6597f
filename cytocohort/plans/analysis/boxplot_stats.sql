SELECT population, arm AS response, count(*) AS n,
       least(q1, min(percentage) FILTER (percentage >= low_fence)) AS whisker_low,
       q1, median(percentage) AS median, q3,
       greatest(q3, max(percentage) FILTER (percentage <= high_fence)) AS whisker_high
FROM ($fenced_shares)
GROUP BY population, arm, q1, q3
