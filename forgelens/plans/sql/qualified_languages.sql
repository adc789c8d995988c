SELECT * FROM ({{language_counts}}) JOIN ({{author_totals}}) USING (actor)
