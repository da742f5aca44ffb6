-- The relation `pairs` with the edit distance between `text_a` and `text_b`, in code points.
-- DuckDB's levenshtein counts bytes, so each pair's characters are first given one-byte stand-ins.
WITH spelt AS (
  SELECT *, array_to_string(list_distinct(regexp_extract_all(text_a || text_b, '(?s).')), '')
              AS alphabet,
         array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS stand_ins
  FROM pairs
)
SELECT * EXCLUDE (alphabet, stand_ins),
       levenshtein(translate(text_a, alphabet, stand_ins), translate(text_b, alphabet, stand_ins))
         AS distance
FROM spelt
