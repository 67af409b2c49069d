-- uses: record_point_counts
SELECT category, user_id, point_key, sum(n_events)::BIGINT AS n_events FROM record_point_counts GROUP BY ALL
