SELECT * FROM ({{contribution_edges}}) WHERE contribution_type = 'pr_author'
