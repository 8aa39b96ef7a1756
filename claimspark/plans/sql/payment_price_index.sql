WITH codes AS (
  SELECT drg_code, discharge_year,
         sum((avg_total_payments * 100)::BIGINT * total_discharges) AS cents,
         sum(total_discharges) AS stays
  FROM claims
  WHERE total_discharges > 0 AND avg_total_payments IS NOT NULL
  GROUP BY ALL
  HAVING cents > 0
)
SELECT this.discharge_year,
       count(*) AS basket_drgs,
       sum(this.cents / this.stays * prior.stays) / sum(prior.cents) AS laspeyres,
       sum(this.cents) / sum(prior.cents / prior.stays * this.stays) AS paasche,
       sqrt(laspeyres * paasche) AS fisher
FROM codes AS this
JOIN codes AS prior
  ON prior.drg_code = this.drg_code AND prior.discharge_year = this.discharge_year - 1
GROUP BY this.discharge_year
