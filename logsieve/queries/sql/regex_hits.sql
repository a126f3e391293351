-- Every line with each of its context's regexes that matches it. DuckDB compiles a regex anew for
-- every row, so each is first tried on a whole bundle of lines.
WITH bundles AS (
    SELECT context, list(line) AS lines, string_agg(line, chr(10)) AS joined
    FROM (
        SELECT context, line,
               row_number() OVER (PARTITION BY context ORDER BY ltrim(line,
               '0123456789-/:., ')) // 40
                   AS bundle
        FROM numbered_lines
        GROUP BY context, line
    )
    GROUP BY context, bundle
), regexes AS (
    SELECT context, regex FROM applying_rules
    UNION
    SELECT context, regex FROM scopes JOIN ignore_rules USING (rule_set, scope)
)
SELECT *
FROM (
    SELECT context, regex, unnest(lines) AS line
    FROM bundles JOIN regexes USING (context)
    WHERE regexp_matches(joined, '(?im)' || regex)
)
WHERE regexp_matches(line, '(?is)' || regex)
