WITH s AS (SELECT DISTINCT dataset, improve_sample_id FROM {{_wide}}),
e AS (SELECT DISTINCT improve_sample_id FROM transcriptomics WHERE dataset IN {{_eligible}}),
c AS (SELECT DISTINCT improve_sample_id FROM copy_number WHERE dataset IN {{_eligible}}),
m AS (SELECT DISTINCT improve_sample_id FROM mutations WHERE dataset IN {{_eligible}} AND entrez_id IS NOT NULL),
f AS (
  SELECT s.dataset, e.improve_sample_id IS NOT NULL AS he, c.improve_sample_id IS NOT NULL AS hc, m.improve_sample_id IS NOT NULL AS hm
  FROM s LEFT JOIN e USING (improve_sample_id) LEFT JOIN c USING (improve_sample_id) LEFT JOIN m USING (improve_sample_id)
)
SELECT dataset, count(*) AS response_samples, count(*) FILTER (WHERE he) AS with_expression,
       count(*) FILTER (WHERE hc) AS with_copy_number, count(*) FILTER (WHERE hm) AS with_mutations,
       count(*) FILTER (WHERE he AND hc AND hm) AS with_all
FROM f GROUP BY dataset
