"""A small hand-checked account and usage table (made up for the tests).

Eight accounts exercise duplicate months, more and fewer months than n,
tied MRR, a zero quota, skipped months, null measures, a future end date,
an account without usage and a null status.  As-of 2022-02-14.
"""

import datetime as dt

AS_OF = "2022-02-14"


def d(s):
    return dt.date.fromisoformat(s) if s else None


ACCOUNTS = [
    (1, "active", d("2021-10-01"), None, 500.0),
    (2, "active", d("2021-12-15"), None, 100.0),
    (3, "paused", d("2021-09-01"), None, 100.0),
    (4, "cancelled", d("2021-06-01"), d("2021-11-30"), 50.0),
    (5, "cancelled", d("2021-03-01"), d("2021-06-30"), 200.0),
    (6, "non_renewing", d("2021-11-01"), d("2022-03-31"), 300.0),
    (7, "active", d("2022-02-01"), None, 80.0),
    (8, None, d("2021-12-01"), None, 400.0),
]

USAGE = [
    (1, 1, d("2021-11-01"), 1, 10, 5, 8),
    (2, 1, d("2021-12-01"), 0, 10, 8, 9),
    (3, 1, d("2022-01-01"), 2, 10, 9, 4),
    (4, 1, d("2022-01-01"), 1, 20, 6, 3),
    (5, 2, d("2021-12-01"), 0, 10, 2, 2),
    (6, 2, d("2022-01-01"), 0, 0, 3, 5),
    (7, 3, d("2021-09-01"), 1, 20, 10, 12),
    (8, 3, d("2021-12-01"), 0, 20, 0, 0),
    (9, 4, d("2021-11-01"), 0, 10, 1, 1),
    (10, 5, d("2021-05-01"), 0, 10, 4, 6),
    (11, 5, d("2021-06-01"), 0, 10, None, None),
    (12, 6, d("2022-01-01"), 1, 50, 25, 30),
    (13, 8, d("2022-01-01"), 0, 0, 0, 0),
]

ACCOUNT_SCHEMA = ("customer long, status string, start_date date, end_date date, mrr double")
USAGE_SCHEMA = ("row_seq long, customer long, month date, hires long, plan_quota long, "
                "assessments long, invitations long")

# customer: (recency, frequency, r, f, m, segment, score, level)
EXPECTED_RFM = {
    1: (0, 3, 3, 4, 4, "344", 11, "Can't Loose Them"),
    2: (0, 2, 3, 3, 2, "332", 8, "Champions"),
    3: (0, 2, 3, 3, 2, "332", 8, "Champions"),
    4: (76, 1, 1, 1, 1, "111", 3, "Require Activation"),
    5: (229, 2, 1, 3, 3, "133", 7, "Loyal"),
    7: (0, None, 3, None, 1, None, 4, "Needs Attention"),
    8: (0, 1, 3, 1, 4, "314", 8, "Champions"),
}

# customer: (since_start, since_end, u1, u2, i1, i2, g1, g2, label), n = 2
EXPECTED_FEATURES = {
    1: (92, 44, 0.45, 0.8, 7, 9, 31, 30, 0),
    2: (17, 44, 0.0, 0.2, 5, 2, 31, 0, 0),
    3: (91, 75, 0.0, 0.5, 0, 12, 91, 0, 0),
    4: (153, 29, 0.1, 0.0, 1, 0, 0, 0, 1),
    5: (92, 29, 0.0, 0.4, 0, 6, 31, 0, 1),
    6: (61, 89, 0.5, 0.0, 30, 0, 0, 0, 1),
    7: (None, None, 0.0, 0.0, 0, 0, 0, 0, 0),
    8: (31, 44, 0.0, 0.0, 0, 0, 0, 0, None),
}


def frames(spark):
    return (spark.createDataFrame(ACCOUNTS, ACCOUNT_SCHEMA),
            spark.createDataFrame(USAGE, USAGE_SCHEMA))
