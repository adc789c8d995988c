SELECT * FROM push_commits WHERE NOT forced AND author_name IS NOT NULL
