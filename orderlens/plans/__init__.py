"""Analytics plans: marts, reports, quality checks, audits, feed merges,
sketches, models and the batch jobs that run them."""
