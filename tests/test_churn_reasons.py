"""Churn events per month and reason against plain SQL over the delivered table."""

from churnlens.plans.jobs import churn_by_reason
from support import data_dir, duck

SQL = r"""
SELECT CAST(date_trunc('month', CASE WHEN regexp_full_match(churn_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                     THEN try_cast(churn_date AS DATE) END) AS DATE) AS month,
       reason_code, count(DISTINCT churn_event_id) AS churn_events
FROM churn_events GROUP BY ALL
"""


def test_churn_by_reason(spark):
    found = [tuple(r) for r in churn_by_reason(spark, data_dir("odd")).collect()]
    wanted = duck(data_dir("odd")).execute(SQL).fetchall()
    assert sorted(map(str, found)) == sorted(map(str, wanted)) and found
