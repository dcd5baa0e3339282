WITH spellings AS (
    SELECT alpha_2, lower(strip_accents(trim(unnest([country_name, official_name, common_name]), ' '))) AS spelling FROM countries
), unresolved AS (
    SELECT name, lower(strip_accents(trim(name, ' '))) AS folded FROM resolved_names WHERE override IS NULL AND standard IS NULL
), proposals AS (
    SELECT name, alpha_2 AS proposed
    FROM (SELECT name, alpha_2, 1 AS method, instr(spelling, folded) AS score
          FROM unresolved, spellings WHERE folded <> '' AND contains(spelling, folded)
          UNION ALL
          SELECT name, alpha_2, 2, levenshtein(spelling, folded) FROM unresolved, spellings WHERE levenshtein(spelling, folded) <= 2)
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY method, score, alpha_2) = 1
), once AS (
    SELECT DISTINCT file_path, report_date, list_transform(district, lambda v: coalesce(v, 'null')) AS district,
           coalesce(proposed, code, 'null') AS placed,
           coalesce(COLUMNS('^(state|last_update|.*itude|confirmed|deaths|recovered|active|.*_rat.*)$'), 'null')
    FROM issue_cells LEFT JOIN resolved_names r ON r.name = country LEFT JOIN proposals p ON p.name = country
    WHERE issue_no = 0
)
SELECT placed AS country, report_date AS day,
       sum(try_cast(regexp_extract(COLUMNS('confirmed|deaths|recovered'), '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS INT))::BIGINT
FROM once GROUP BY placed, report_date
