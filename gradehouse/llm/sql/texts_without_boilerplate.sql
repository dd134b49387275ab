-- Every document without the lines that at least three, and more than a hundredth, of its source's pages contain.
WITH lines AS (
    SELECT doc_id, source, place, line, trim(line, E' \t\r') AS content, site_pages
    FROM (SELECT *, count(*) OVER (PARTITION BY source) AS site_pages FROM documents),
         unnest(string_split(text, E'\n')) WITH ORDINALITY AS t(line, place)
), judged AS (
    SELECT *, content <> '' AND pages >= 3 AND 100 * pages > site_pages AS dropped
    FROM (SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, content) AS pages FROM lines)
)
SELECT d.doc_id, d.source, count(place) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       CASE WHEN count(place) > 0 THEN coalesce(string_agg(line, E'\n' ORDER BY place) FILTER (NOT dropped), '') END AS text
FROM documents d LEFT JOIN judged USING (doc_id)
GROUP BY d.doc_id, d.source
