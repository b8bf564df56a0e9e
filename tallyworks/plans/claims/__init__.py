"""Analysis of medical insurance claim payments by payer, service category and month."""
