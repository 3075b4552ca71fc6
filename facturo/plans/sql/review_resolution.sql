WITH valid AS (
  SELECT review_id, decision_id, decided_at, canonical_name,
         lower(regexp_replace(status, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS st
  FROM review_decisions
),
latest AS (
  SELECT review_id, arg_max(st, (decided_at, decision_id)) AS st,
         arg_max(canonical_name, (decided_at, decision_id)) AS canonical_name,
         max(decided_at) AS decided_at
  FROM valid WHERE st IN ('approved', 'rejected') GROUP BY review_id
)
SELECT q.id, q.name_a, q.name_b, q.similarity,
       CASE WHEN l.review_id IS NULL THEN q.status ELSE l.st END AS status,
       CASE WHEN l.review_id IS NULL THEN q.canonical_name
            WHEN l.st = 'approved' THEN l.canonical_name END AS canonical_name,
       CASE WHEN l.review_id IS NULL THEN q.resolved_at ELSE l.decided_at END AS resolved_at
FROM duplicate_review q LEFT JOIN latest l ON l.review_id = q.id
