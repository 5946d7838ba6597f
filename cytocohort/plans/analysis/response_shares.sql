FROM ($described_counts)
WHERE in_response AND percentage IS NOT NULL
