SELECT provider_id,
       round(10000 * sum(readmitted_30day) / nullif(bed_count, 0)) / 100 AS per_100_beds
FROM claims JOIN providers USING (provider_id)
GROUP BY provider_id, bed_count
