"""Statistical models of cell counts.

Sample and patient data stay on the executors. Each pass collects aggregates whose size depends on
the model's parameters rather than the row count, and only the parameter update is computed on the
driver.
"""
