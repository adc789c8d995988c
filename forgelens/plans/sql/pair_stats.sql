SELECT one.actor_login AS actor_a, other.actor_login AS actor_b,
       count(DISTINCT repo_id) AS shared_repos, count(*) AS combined_contributions
FROM actor_repo_contributions AS one JOIN actor_repo_contributions AS other USING (repo_id)
WHERE actor_a < actor_b
GROUP BY ALL
HAVING shared_repos >= 3
