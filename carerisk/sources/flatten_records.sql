-- One value per record and header column of every complete dataset run.
WITH a AS (
    SELECT *,
           http_status = 200 AND body IS NOT NULL AND json_valid(body)
           AND (json_type(body) = 'ARRAY'
                OR (json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY')) AS ok,
           CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN json_array_length(body)
                WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN json_array_length(body, '$.results') END AS n
    FROM api_pages
),
lim AS (SELECT dataset_id, run_stamp, min(page_limit) AS lim FROM api_pages GROUP BY ALL),
chosen AS (
    SELECT dataset_id, run_stamp, page_offset, arg_max(n, attempt) AS n, arg_max(body, attempt) AS body
    FROM a WHERE ok GROUP BY ALL
),
walk AS (
    SELECT c.*, l.lim FROM chosen c JOIN lim l USING (dataset_id, run_stamp) WHERE c.page_offset % l.lim = 0
),
ends AS (SELECT dataset_id, run_stamp, min(page_offset) AS end_offset FROM walk WHERE n < lim GROUP BY ALL),
fulls AS (
    SELECT w.dataset_id, w.run_stamp, count(*) AS full_pages
    FROM walk w JOIN ends e USING (dataset_id, run_stamp)
    WHERE w.page_offset < e.end_offset AND w.n >= w.lim GROUP BY ALL
),
outcome AS (
    SELECT l.dataset_id, l.run_stamp, e.end_offset IS NOT NULL AND coalesce(f.full_pages, 0) * l.lim = e.end_offset AS complete,
           e.end_offset
    FROM lim l LEFT JOIN ends e USING (dataset_id, run_stamp) LEFT JOIN fulls f USING (dataset_id, run_stamp)
),
recs AS (
    SELECT w.dataset_id, w.run_stamp, sum(w.n) AS records
    FROM walk w JOIN outcome o USING (dataset_id, run_stamp)
    WHERE o.complete AND w.page_offset <= o.end_offset GROUP BY ALL
),
pages_out AS (
    SELECT w.dataset_id, w.run_stamp, w.page_offset, w.n, w.body
    FROM walk w JOIN outcome o USING (dataset_id, run_stamp)
    WHERE o.complete AND w.page_offset <= o.end_offset AND w.n > 0
),
rec AS (
    SELECT dataset_id, run_stamp, page_offset, idx,
           CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[' || idx || ']')
                ELSE json_extract(body, '$.results[' || idx || ']') END AS doc
    FROM (SELECT *, unnest(range(CAST(n AS BIGINT))) AS idx FROM pages_out)
),
kv AS (
    SELECT dataset_id, run_stamp, page_offset, idx, k,
           CASE WHEN json_type(doc, '$."' || k || '"') = 'NULL' THEN NULL
                WHEN json_type(doc, '$."' || k || '"') = 'VARCHAR' THEN json_extract_string(doc, '$."' || k || '"')
                ELSE CAST(json_extract(doc, '$."' || k || '"') AS VARCHAR) END AS v
    FROM (SELECT *, unnest(json_keys(doc)) AS k FROM rec)
)
, header AS (SELECT DISTINCT dataset_id, run_stamp, k FROM kv),
rec_rows AS (SELECT DISTINCT dataset_id, run_stamp, page_offset + idx AS record_number, page_offset, idx FROM rec)
SELECT r.dataset_id, r.run_stamp, r.record_number, h.k AS column_name, coalesce(kv.v, '') AS value
FROM rec_rows r
JOIN header h USING (dataset_id, run_stamp)
LEFT JOIN kv ON kv.dataset_id = r.dataset_id AND kv.run_stamp = r.run_stamp AND kv.page_offset = r.page_offset
            AND kv.idx = r.idx AND kv.k = h.k
