import pytest

from lendscope.plans import underwriting as U
from tests.oracle import assert_same, duck

QUERIES = [
    ("validate_applications", U.validate_applications, U.VALIDATE_APPLICATIONS_SQL),
    ("score_applications", U.score_applications, U.SCORE_APPLICATIONS_SQL),
    ("segment_lookup", U.segment_lookup, U.SEGMENT_LOOKUP_SQL),
    ("underwriting_decision", U.underwriting_decision, U.UNDERWRITING_DECISION_SQL),
    ("reason_codes", U.reason_codes, U.REASON_CODES_SQL),
    ("batch_underwriting", U.batch_underwriting, U.BATCH_UNDERWRITING_SQL),
    ("decision_mix", U.decision_mix, U.DECISION_MIX_SQL),
]


@pytest.mark.parametrize("name,fn,sql", QUERIES, ids=[q[0] for q in QUERIES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, fn, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(fn(spark, data_dir), duck(data_dir), sql)


def test_every_decision_branch_occurs(spark, sf001):
    mix = {r["decision"] for r in U.decision_mix(spark, sf001).collect()}
    assert mix == {"Grow", "Maintain", "Tighten"}
