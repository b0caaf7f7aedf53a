-- Every query is compared with every code.
WITH codes AS (
  SELECT vec_id, array_to_string([if(x > 0, '1', '0') FOR x IN embedding], '')::BITSTRING AS code
  FROM embeddings
  WHERE len(embedding) > 0
)
SELECT query_id,
  row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbour_id)::INT AS rank,
  neighbour_id, distance
FROM (
  SELECT q.vec_id AS query_id, c.vec_id AS neighbour_id,
    bit_count(xor(q.code, c.code))::INT AS distance
  FROM codes AS q, codes AS c
  WHERE q.vec_id % 100 = 0
)
QUALIFY rank <= 10
