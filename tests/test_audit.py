import pytest

from quarry.plans import accounts as A
from quarry.plans import audit as AU
from tests.oracle import assert_same_rows, duck

CASES = [
    (AU.message_landing_audit, AU.MESSAGE_LANDING_AUDIT_SQL),
    (AU.doc_word_count_stream, AU.DOC_WORD_COUNT_SQL),
    (A.daily_totals_stream, A.DAILY_TOTALS_STREAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_match_sql(spark, data_root, folder, job, sql):
    root = f"{data_root}/{folder}"
    assert_same_rows(job(spark, root), duck(root), sql)
