WITH rates AS (
  SELECT state, discharge_year, grouping(discharge_year) = 1 AS all_years,
         round(10000 * sum(readmitted_30day) / nullif(sum(total_discharges), 0)) / 100 AS rate
  FROM claims JOIN providers USING (provider_id)
  GROUP BY GROUPING SETS ((state, discharge_year), (state))
)
SELECT state,
       max(rate) FILTER (discharge_year = 2018) AS rate_2018,
       max(rate) FILTER (discharge_year = 2019) AS rate_2019,
       max(rate) FILTER (discharge_year = 2020) AS rate_2020,
       max(rate) FILTER (discharge_year = 2021) AS rate_2021,
       max(rate) FILTER (discharge_year = 2022) AS rate_2022,
       max(rate) FILTER (discharge_year = 2023) AS rate_2023,
       max(rate) FILTER (discharge_year = 2024) AS rate_2024,
       max(rate) FILTER (all_years) AS rate_all
FROM rates
GROUP BY state
