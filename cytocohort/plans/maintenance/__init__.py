"""Apply withdrawals, new sheets and repeat measurements to an existing store."""
