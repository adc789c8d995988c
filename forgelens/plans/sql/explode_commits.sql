WITH {{shared/waiting}}
SELECT * FROM offered_commits
