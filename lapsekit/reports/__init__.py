"""Reports over scored customers: tiers, segments, drivers, campaigns, explanations.

A *scored* table has one row per customer with ``customer_id``,
``churn_probability``, ``estimated_clv`` and the feature columns. An
*importance* table has ``feature``, ``importance`` (a share) and ``rank``.
"""
