-- uses: valid_legacy_questions
SELECT question_id, subject, exam_year, area, points[3] AS point_id FROM valid_legacy_questions
