SELECT vec_id, CAST((row_number() OVER (ORDER BY vec_id) - 1) // 64 AS INTEGER) AS batch,
       CAST((row_number() OVER (ORDER BY vec_id) - 1) % 64 AS INTEGER) AS slot
FROM embeddings
