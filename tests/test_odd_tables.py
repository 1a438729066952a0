"""Every job with a SQL statement, run over the odd copy of the tables (nulls,
repeated rows, repeated keys) and compared with the statement there."""

from __future__ import annotations

import os

import pytest

from .conftest import assert_same, data_root, duck
from .test_flowers import CASES as FLOWERS
from .test_loans import CASES as LOANS
from .test_ratings import CASES as RATINGS
from .test_reviews import CASES as REVIEWS
from .test_survey import CASES as SURVEY

CASES = REVIEWS + RATINGS + LOANS + SURVEY + FLOWERS


@pytest.fixture(scope="module")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd), sql)
