EXISTS (SELECT 1 FROM ({{shared/bot_patterns}}) WHERE contains(lower(actor_login), pattern))
