import json

import pytest

from shop_helpers import check_against_sql
from tendero.plans.shipping import (
    UNSHIPPED_SHARE_BY_AGE_SQL,
    run_unshipped_share_by_age,
)


def test_unshipped_share_equals_sql(spark, folder):
    check_against_sql(run_unshipped_share_by_age(spark, folder), folder, UNSHIPPED_SHARE_BY_AGE_SQL)
