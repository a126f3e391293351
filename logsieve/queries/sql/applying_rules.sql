SELECT *, row_number() OVER (PARTITION BY context ORDER BY place)::INTEGER AS ordinal,
       place IS NOT DISTINCT FROM
           max(place) FILTER (contains(pattern, 'Traceback')) OVER (PARTITION BY context)
           AS is_traceback
FROM scopes JOIN match_rules USING (rule_set, scope)
