SELECT date, feed, outcome, count(*) AS n_responses FROM {{judged_responses}} GROUP BY date, feed, outcome
