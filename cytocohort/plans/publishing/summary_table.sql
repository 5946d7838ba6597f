SELECT row_number() OVER (ORDER BY sample, population) AS row_no, sample, total_count, population,
       count, percentage
FROM ($described_counts)
