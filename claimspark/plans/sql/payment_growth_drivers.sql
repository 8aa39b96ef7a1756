WITH codes AS (
  SELECT drg_code, discharge_year,
         sum((avg_total_payments * 100)::BIGINT * total_discharges) AS cents,
         sum(total_discharges) AS stays
  FROM claims
  WHERE total_discharges > 0 AND avg_total_payments IS NOT NULL
    AND drg_code IS NOT NULL AND discharge_year IS NOT NULL
  GROUP BY ALL
), years AS (
  SELECT this.discharge_year,
         sum(this.cents) / 100 AS payments,
         sum(this.stays) AS stays,
         coalesce(sum((this.cents / this.stays - prior.cents / prior.stays) * this.stays), 0) / 100
           AS repricing
  FROM codes AS this
  LEFT JOIN codes AS prior
    ON prior.drg_code = this.drg_code AND prior.discharge_year = this.discharge_year - 1
  GROUP BY ALL
)
SELECT this.discharge_year,
       prior.payments AS prior_payments,
       this.payments AS total_payments,
       prior.payments * (this.stays / prior.stays - 1) AS volume_effect,
       this.repricing AS price_effect,
       total_payments - prior_payments - volume_effect - price_effect AS mix_effect
FROM years AS this JOIN years AS prior ON prior.discharge_year = this.discharge_year - 1
