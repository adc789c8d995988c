SELECT * FROM (VALUES
    (1, '[bot]'), (2, '-bot'), (3, '_bot'),
    (4, 'dependabot'), (5, 'github-actions'), (6, 'renovate')
) AS patterns (place, pattern)
