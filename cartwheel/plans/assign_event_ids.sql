SELECT row_seq,
    (SELECT coalesce(max(evento_id), 0) FROM fact_eventos) + row_number() OVER (ORDER BY row_seq)
        AS evento_id
FROM valid_rows
