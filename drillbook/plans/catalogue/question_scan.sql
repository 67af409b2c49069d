-- uses: valid_questions
SELECT question_id, subject, exam_year, area, len(points)::INT AS n_points FROM valid_questions
