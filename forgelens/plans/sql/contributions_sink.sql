WITH {{shared/waiting}}
SELECT *, true AS is_new FROM new_edges
UNION ALL BY NAME
SELECT *, false AS is_new FROM actor_repo_contributions
