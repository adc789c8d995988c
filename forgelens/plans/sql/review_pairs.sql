WITH pairs AS (
    SELECT actor_login AS reviewer, doc ->> '$.pull_request.user.login' AS author,
           count(*) AS reviews, count(DISTINCT repo_id) AS repos,
           count(*) FILTER (lower(doc ->> '$.review.state') = 'approved') AS approvals
    FROM ({{shared/events}})
    WHERE event_type = 'PullRequestReviewEvent'
      AND json_type(doc, '$.pull_request.user.login') = 'VARCHAR'
      AND reviewer <> '' AND author NOT IN ('', reviewer)
    GROUP BY ALL
)
SELECT *, EXISTS (SELECT 1 FROM pairs AS back
                  WHERE back.reviewer = pairs.author AND back.author = pairs.reviewer) AS is_mutual
FROM pairs
