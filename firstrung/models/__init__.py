"""Job posting models, trained with MLlib or Spark aggregations.

Scoring uses the saved copy of each model, and metrics on held-out postings are saved alongside it.
"""
