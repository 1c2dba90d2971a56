-- Open claims over 90 days or with an open denial, ranked by balance within payer.
SELECT claim_id, payer_id, ar_aging_bucket, days_outstanding, outstanding_balance, has_open_denial,
  CAST(row_number() OVER (PARTITION BY payer_id ORDER BY outstanding_balance DESC, claim_id ASC) AS INTEGER) AS payer_rank
FROM claims_with_aging
WHERE is_open_ar AND (ar_aging_bucket_order = 4 OR has_open_denial)
