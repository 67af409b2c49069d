-- uses: integer_legacy_questions
SELECT
    point_id,
    first(spelling ORDER BY n DESC, spelling) AS point_name,
    sum(n)::BIGINT AS n_uses,
    count(*) AS n_spellings
FROM (
    SELECT point_id, trim(written, ' ') AS spelling, count(*) AS n
    FROM (SELECT unnest(points) AS point_id, unnest(points_name) AS written FROM integer_legacy_questions)
    WHERE point_id IS NOT NULL AND spelling <> ''
    GROUP BY ALL
)
GROUP BY point_id
