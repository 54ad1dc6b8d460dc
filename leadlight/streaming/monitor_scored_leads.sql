-- Every valid live score, once.
SELECT DISTINCT score_id, prospect_id, contacted,
    (score > 0.5)::DOUBLE AS prediction,
    [1 - score, score] AS probability
FROM score_log
WHERE serving = 'live' AND score BETWEEN 0 AND 1
