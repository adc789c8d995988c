SELECT * FROM ({{contribution_edges}}) WHERE contribution_type = 'commit_author'
