-- The usable documents of the current collection with their root, topic and last point.
SELECT
    *,
    coalesce(points[1], 0) AS root_id,
    coalesce(points[3], 0) AS topic_id,
    coalesce(points[-1], 0) AS point_id,
    concat_ws(':', subject, exam_year, area, point_id) AS point_key
FROM questions
WHERE question_id IS NOT NULL
    AND len(points) > 2
    AND exam_year IS NOT NULL
    AND area IS NOT NULL
    AND subject IS NOT NULL
