-- Sign-ups accepted or refused; the first sign-up per exact e-mail wins.
WITH q AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY seq) AS rn FROM api_requests WHERE route = '/auth/register' AND method = 'POST') WHERE rn = 1
), p AS (
  SELECT request_id, seq, COALESCE(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', FALSE) AS ok,
    CASE WHEN json_valid(body) AND json_type(body, '$.email') = 'VARCHAR' THEN json_extract_string(body, '$.email') END AS email,
    CASE WHEN json_valid(body) AND json_type(body, '$.username') = 'VARCHAR' THEN json_extract_string(body, '$.username') END AS user_name
  FROM q
), r AS (
  SELECT *, CASE WHEN NOT ok THEN 'bad_json'
                 WHEN NOT (COALESCE(length(email), 0) > 0 AND COALESCE(length(user_name), 0) > 0) THEN 'missing'
                 WHEN email IN (SELECT email FROM accounts) THEN 'taken' END AS pre
  FROM p
), f AS (SELECT email, MIN(seq) AS first_seq FROM r WHERE pre IS NULL GROUP BY email)
SELECT r.request_id, r.email, r.user_name,
  CASE WHEN COALESCE(r.pre, CASE WHEN r.seq <> f.first_seq THEN 'taken' END) IS NULL THEN 'created' ELSE 'rejected' END AS status,
  COALESCE(r.pre, CASE WHEN r.seq <> f.first_seq THEN 'taken' END) AS reason
FROM r LEFT JOIN f ON f.email = r.email
