"""Analysis of telecom customer churn and its drivers."""
