-- A context is a rule set with an executable list. All its chunks have the same rules.
SELECT DISTINCT to_json([rule_set, execname]) AS context, rule_set,
       unnest(list_append(string_split(execname, ','), 'global')) AS scope
FROM chunks
