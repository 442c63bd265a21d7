"""Reference SQL for the deterministic labeled-table queries."""

CLASS_WEIGHTS = """
    SELECT survived, count(*) AS n_rows,
           sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
    FROM labeled_train WHERE survived IN (0, 1) GROUP BY survived
"""
