SELECT sha, count(DISTINCT event_id) AS pushes,
       count(DISTINCT event_id) FILTER (forced) AS forced_pushes,
       count(DISTINCT repo_id) AS repos, min(pushed_at) AS first_pushed_at,
       first(repo_id ORDER BY pushed_at, commit_id) AS origin_repo_id,
       first(pusher_login ORDER BY pushed_at, commit_id) AS origin_pusher
FROM push_commits
WHERE sha IS NOT NULL
GROUP BY sha
HAVING pushes >= 2
