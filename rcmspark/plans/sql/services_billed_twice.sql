-- Services of a patient that stand on more than one claim.
WITH l AS (
  SELECT c.patient_id, h.procedure_code, h.service_date, c.claim_id, c.billed_date, count(*) AS lines, sum(h.charge_amount) AS charged
  FROM stage_charges h JOIN stage_claims c ON c.claim_id = h.claim_id
  WHERE c.claim_status_code IS DISTINCT FROM 'VOID' AND c.patient_id IS NOT NULL AND h.procedure_code IS NOT NULL AND h.service_date IS NOT NULL GROUP BY ALL
), s AS (
  SELECT patient_id, procedure_code, service_date, count(*) AS claims, first(claim_id ORDER BY billed_date NULLS LAST, claim_id) AS first_claim FROM l GROUP BY ALL HAVING count(*) > 1
)
SELECT l.patient_id, l.procedure_code, l.service_date, l.claim_id, s.claims, l.lines, CAST(COALESCE(l.charged, 0) AS DECIMAL(24,2)) AS charged,
  l.claim_id = s.first_claim AS is_first,
  EXISTS (SELECT 1 FROM stage_denials d WHERE d.claim_id = l.claim_id AND d.denial_category = 'DUPLICATE') AS denied_as_duplicate
FROM l JOIN s ON s.patient_id = l.patient_id AND s.procedure_code = l.procedure_code AND s.service_date = l.service_date
