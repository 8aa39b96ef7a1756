WITH years AS (
  SELECT provider_id, discharge_year,
         sum((avg_total_payments * 100)::BIGINT * total_discharges) AS cents,
         round(10000 * sum(readmitted_30day) / nullif(sum(total_discharges), 0)) AS points
  FROM claims JOIN providers USING (provider_id)
  WHERE discharge_year IS NOT NULL
  GROUP BY ALL
)
SELECT this.provider_id, this.discharge_year,
       this.cents / 100 AS total_payments,
       this.points / 100 AS readmit_rate_pct,
       if(prior.cents > 0, round(10000 * (this.cents - prior.cents) / prior.cents) / 100, NULL)
         AS payment_growth_pct,
       (this.points - prior.points) / 100 AS rate_change
FROM years AS this
LEFT JOIN years AS prior
  ON prior.provider_id = this.provider_id AND prior.discharge_year = this.discharge_year - 1
