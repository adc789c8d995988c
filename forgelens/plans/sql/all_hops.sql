({{first_hop}}) UNION ALL ({{second_hop}})
