SELECT dataset, CAST(date_trunc('month', timezone('UTC', assay_date)) AS DATE) AS assay_month, count(*) AS late_rows,
       max((epoch_us(loaded_at) - epoch_us(assay_date)) / 86400000000.0) AS max_delay_days
FROM experiments
WHERE epoch_us(loaded_at) - epoch_us(assay_date) > 30 * 86400 * 1000000::BIGINT
GROUP BY 1, 2
