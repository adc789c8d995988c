WITH {{shared/waiting}}
SELECT * EXCLUDE (commit_pos), true AS is_new FROM new_commits
UNION ALL BY NAME
SELECT * EXCLUDE (commit_id), false AS is_new FROM push_commits
