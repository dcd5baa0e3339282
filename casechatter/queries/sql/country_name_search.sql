WITH wanted AS (
    SELECT DISTINCT name, lower(strip_accents(trim(name, ' '))) AS folded
    FROM issue_cells JOIN resolved_names ON name = country WHERE issue_no = 0 AND override IS NULL AND standard IS NULL
), spellings AS (
    SELECT alpha_2, lower(strip_accents(trim(unnest([country_name, official_name, common_name]), ' '))) AS spelling FROM countries
), candidates AS (
    SELECT name, alpha_2, 'contains' AS method, instr(spelling, folded) - 1 AS score
    FROM wanted, spellings WHERE folded <> '' AND contains(spelling, folded)
    UNION ALL
    SELECT name, alpha_2, 'edit', levenshtein(spelling, folded) FROM wanted, spellings WHERE levenshtein(spelling, folded) <= 2
    UNION ALL
    SELECT name, NULL, 'none', NULL FROM wanted
)
SELECT name AS report_name, alpha_2 AS code, method, score::INT AS score
FROM candidates QUALIFY row_number() OVER (PARTITION BY name ORDER BY method, score, alpha_2) = 1
