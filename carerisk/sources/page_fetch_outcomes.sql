-- Per dataset run: pages, attempts, failures, retries, timing, walk outcome and records.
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
    SELECT dataset_id, run_stamp, page_offset, arg_max(n, attempt) AS n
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
stats AS (
    SELECT dataset_id, run_stamp, count(DISTINCT page_offset) AS pages, count(*) AS attempts,
           count(*) FILTER (WHERE http_status IS NULL OR http_status <> 200) AS failed_attempts,
           min(requested_at) AS first_request_at, max(requested_at) AS last_request_at
    FROM api_pages GROUP BY ALL
),
retried AS (
    SELECT dataset_id, run_stamp, count(*) FILTER (WHERE tries > 1) AS retried_pages
    FROM (SELECT dataset_id, run_stamp, page_offset, count(*) AS tries FROM api_pages GROUP BY ALL) GROUP BY ALL
)
SELECT s.dataset_id, s.run_stamp, s.pages, s.attempts, s.failed_attempts, r.retried_pages, s.first_request_at,
       s.last_request_at, CASE WHEN o.complete THEN 'complete' ELSE 'incomplete' END AS outcome,
       CAST(coalesce(x.records, 0) AS BIGINT) AS records
FROM stats s
JOIN retried r USING (dataset_id, run_stamp)
JOIN outcome o USING (dataset_id, run_stamp)
LEFT JOIN recs x USING (dataset_id, run_stamp)
