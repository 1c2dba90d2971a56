-- Every unapplied posting next to every claim of its payer that misses exactly its amount.
WITH gaps AS (
  SELECT c.claim_id, c.payer_id, c.posted_date, COALESCE(c.paid_amount, 0) - COALESCE(p.posted, 0) AS gap
  FROM stage_claims c LEFT JOIN (SELECT claim_id, sum(payment_amount) AS posted FROM stage_payments GROUP BY ALL) p ON p.claim_id = c.claim_id
)
SELECT p.payment_id, p.payer_id, p.posted_date, p.payment_amount, count(g.claim_id) AS candidates,
  first(g.claim_id ORDER BY abs(g.posted_date - p.posted_date) NULLS LAST, g.claim_id) AS claim_id,
  CAST(min(abs(g.posted_date - p.posted_date)) AS INTEGER) AS days_apart
FROM stage_payments p LEFT JOIN gaps g ON g.payer_id = p.payer_id AND g.gap = p.payment_amount
WHERE p.claim_id IS NULL AND p.payer_id IS NOT NULL AND p.payment_amount > 0 GROUP BY ALL
