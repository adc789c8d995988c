WITH RECURSIVE spellings AS (
    SELECT trim(author_name, ' ') AS name, lower(trim(author_email, ' ')) AS email,
           count(*) AS commits
    FROM push_commits
    WHERE name <> '' AND email <> ''
    GROUP BY ALL
),
links AS (
    SELECT DISTINCT one.email, other.email AS linked
    FROM spellings AS one JOIN spellings AS other USING (name)
),
-- Only an email that is smaller than all its neighbours can be the smallest of an identity.
reached (email, start) AS (
    SELECT email, email FROM links GROUP BY email HAVING email = min(linked)
    UNION
    SELECT linked, start FROM reached JOIN links USING (email)
)
SELECT name AS author_name, email AS author_email, identity_email,
       count(*) OVER (PARTITION BY identity_email) AS identity_pairs,
       (sum(commits) OVER (PARTITION BY identity_email))::BIGINT AS identity_commits
FROM spellings
JOIN (SELECT email, min(start) AS identity_email FROM reached GROUP BY email) USING (email)
