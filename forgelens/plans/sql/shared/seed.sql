SELECT actor_login FROM ({{shared/top_contributors}} LIMIT 1)
