-- Mean excess ratio (3 places) by fact state, one column per condition.
SELECT state, count(*) AS rated_rows,
       CASE WHEN count(*) FILTER (WHERE measure_name = 'READM-30-AMI-HRRP') > 0 THEN
            CAST((2000 * sum(CAST(excess_readmission_ratio * 10000 AS HUGEINT)) FILTER (WHERE measure_name = 'READM-30-AMI-HRRP') + 10000 * count(*) FILTER (WHERE measure_name = 'READM-30-AMI-HRRP')) // (20000 * count(*) FILTER (WHERE measure_name = 'READM-30-AMI-HRRP')) AS DOUBLE) / 1000 END AS avg_ami,
       CASE WHEN count(*) FILTER (WHERE measure_name = 'READM-30-HF-HRRP') > 0 THEN
            CAST((2000 * sum(CAST(excess_readmission_ratio * 10000 AS HUGEINT)) FILTER (WHERE measure_name = 'READM-30-HF-HRRP') + 10000 * count(*) FILTER (WHERE measure_name = 'READM-30-HF-HRRP')) // (20000 * count(*) FILTER (WHERE measure_name = 'READM-30-HF-HRRP')) AS DOUBLE) / 1000 END AS avg_hf,
       CASE WHEN count(*) FILTER (WHERE measure_name = 'READM-30-PN-HRRP') > 0 THEN
            CAST((2000 * sum(CAST(excess_readmission_ratio * 10000 AS HUGEINT)) FILTER (WHERE measure_name = 'READM-30-PN-HRRP') + 10000 * count(*) FILTER (WHERE measure_name = 'READM-30-PN-HRRP')) // (20000 * count(*) FILTER (WHERE measure_name = 'READM-30-PN-HRRP')) AS DOUBLE) / 1000 END AS avg_pn,
       CASE WHEN count(*) FILTER (WHERE measure_name = 'READM-30-COPD-HRRP') > 0 THEN
            CAST((2000 * sum(CAST(excess_readmission_ratio * 10000 AS HUGEINT)) FILTER (WHERE measure_name = 'READM-30-COPD-HRRP') + 10000 * count(*) FILTER (WHERE measure_name = 'READM-30-COPD-HRRP')) // (20000 * count(*) FILTER (WHERE measure_name = 'READM-30-COPD-HRRP')) AS DOUBLE) / 1000 END AS avg_copd,
       CASE WHEN count(*) FILTER (WHERE measure_name = 'READM-30-HIP-KNEE-HRRP') > 0 THEN
            CAST((2000 * sum(CAST(excess_readmission_ratio * 10000 AS HUGEINT)) FILTER (WHERE measure_name = 'READM-30-HIP-KNEE-HRRP') + 10000 * count(*) FILTER (WHERE measure_name = 'READM-30-HIP-KNEE-HRRP')) // (20000 * count(*) FILTER (WHERE measure_name = 'READM-30-HIP-KNEE-HRRP')) AS DOUBLE) / 1000 END AS avg_hip_knee,
       CASE WHEN count(*) FILTER (WHERE measure_name = 'READM-30-CABG-HRRP') > 0 THEN
            CAST((2000 * sum(CAST(excess_readmission_ratio * 10000 AS HUGEINT)) FILTER (WHERE measure_name = 'READM-30-CABG-HRRP') + 10000 * count(*) FILTER (WHERE measure_name = 'READM-30-CABG-HRRP')) // (20000 * count(*) FILTER (WHERE measure_name = 'READM-30-CABG-HRRP')) AS DOUBLE) / 1000 END AS avg_cabg
FROM fact_readmission_detail
WHERE excess_readmission_ratio IS NOT NULL
GROUP BY state
