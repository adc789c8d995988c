-- Common table expressions that derive the rows of all four tables from one named arrivals.
elements AS (
    SELECT arrival_no, unnest(list) AS element, generate_subscripts(list, 1) - 1 AS commit_pos
    FROM (SELECT arrival_no, json_extract(doc, '$.commits[*]') AS list FROM arrivals)
),
shaped AS (
    SELECT *, CASE
        WHEN event_type = 'PullRequestEvent' THEN (
            SELECT min(path)
            FROM unnest(['pull_request', 'pull_request.base', 'pull_request.base.repo']) AS p (path)
            WHERE json_type(doc, '$.' || path) <> 'OBJECT'
              AND json_extract(doc, '$.' || path)::VARCHAR NOT IN ({{shared/falsy}}))
        WHEN event_type <> 'PushEvent' THEN NULL
        WHEN json_type(doc, '$.commits') NOT IN ('ARRAY', 'OBJECT', 'VARCHAR')
         AND json_extract(doc, '$.commits')::VARCHAR NOT IN ({{shared/falsy}}) THEN 'commits'
        WHEN arrival_no IN (
            SELECT arrival_no FROM elements
            WHERE json_type(element, '$.author') <> 'OBJECT'
              AND json_extract(element, '$.author')::VARCHAR NOT IN ({{shared/falsy}}))
        THEN 'commits.author'
    END AS bad_path
    FROM arrivals
),
wide AS (
    SELECT *, {{shared/is_bot}} AS is_bot,
           CASE WHEN event_type = 'PullRequestEvent' AND bad_path IS NULL THEN doc END AS pr,
           try_cast(pr ->> '$.pull_request.number' AS INTEGER) AS pr_number,
           nullif(pr ->> '$.pull_request.user.login', '') AS pr_author_login,
           pr ->> '$.action' AS pr_action,
           CASE WHEN pr_action = 'closed' THEN
               coalesce((pr -> '$.pull_request.merged')::VARCHAR, 'null') NOT IN ({{shared/falsy}})
           END AS pr_merged,
           nullif(pr ->> '$.pull_request.base.repo.language', '') AS pr_language,
           nullif(try_cast(pr ->> '$.pull_request.base.repo.id' AS BIGINT), 0) AS pr_base_repo_id,
           CASE WHEN event_type = 'ForkEvent' THEN try_cast(doc ->> '$.forkee.id' AS BIGINT)
           END AS fork_forkee_repo_id
    FROM shaped
),
offered_commits AS (
    SELECT arrival_no, event_id, commit_pos::INTEGER AS commit_pos, element ->> '$.sha' AS sha,
           repo_id, repo_name, actor_login AS pusher_login,
           element ->> '$.author.name' AS author_name, element ->> '$.author.email' AS author_email,
           coalesce((doc -> '$.forced')::VARCHAR, 'null') NOT IN ({{shared/falsy}}) AS forced,
           created_at AS pushed_at
    FROM wide JOIN elements USING (arrival_no)
    WHERE event_type = 'PushEvent' AND bad_path IS NULL AND json_type(element) = 'OBJECT'
),
offered_edges AS (
    SELECT arrival_no, actor_login, repo_id, 'commit_author' AS contribution_type, repo_name,
           created_at AS first_contributed
    FROM wide WHERE event_type = 'PushEvent' AND bad_path IS NULL AND actor_login <> ''
    UNION ALL
    SELECT arrival_no, pr_author_login, repo_id, 'pr_author', repo_name, created_at
    FROM wide WHERE pr_author_login IS NOT NULL
),
offered_steps AS (
    SELECT arrival_no, actor_login, repo_id, event_type, created_at AS occurred_at, repo_name,
           pr_action
    FROM wide WHERE event_type IN ('WatchEvent', 'ForkEvent', 'PullRequestEvent')
),
first_events AS (
    SELECT event_id, event_type, created_at, actor_login, actor_id, is_bot, repo_id, repo_name,
           pr_number, pr_author_login, pr_action, pr_merged, pr_language, pr_base_repo_id,
           fork_forkee_repo_id
    FROM wide
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_no) = 1
),
first_commits AS (
    SELECT * EXCLUDE (arrival_no) FROM offered_commits
    QUALIFY row_number() OVER (
        PARTITION BY event_id, sha, CASE WHEN sha IS NULL THEN commit_pos END
        ORDER BY arrival_no, commit_pos) = 1
),
first_edges AS (
    SELECT * EXCLUDE (arrival_no) FROM offered_edges
    QUALIFY row_number() OVER (
        PARTITION BY actor_login, repo_id, contribution_type ORDER BY arrival_no) = 1
),
first_steps AS (
    SELECT * EXCLUDE (arrival_no) FROM offered_steps
    QUALIFY row_number() OVER (
        PARTITION BY actor_login, repo_id, event_type, occurred_at ORDER BY arrival_no) = 1
),
new_events AS (SELECT * FROM first_events ANTI JOIN stored_events USING (event_id)),
new_commits AS (
    SELECT * FROM first_commits AS offer ANTI JOIN push_commits AS known
      ON known.event_id = offer.event_id AND known.sha IS NOT DISTINCT FROM offer.sha
),
new_edges AS (
    SELECT * FROM first_edges
    ANTI JOIN actor_repo_contributions USING (actor_login, repo_id, contribution_type)
),
new_steps AS (
    SELECT * FROM first_steps
    ANTI JOIN funnel_events USING (actor_login, repo_id, event_type, occurred_at)
)
