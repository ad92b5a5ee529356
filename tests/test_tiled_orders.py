import glob

import numpy as np
import pyarrow.parquet as pq
import pytest

from shop_helpers import check_against_sql
from tendero.plans import layouts


def file_ranges(path, column):
    """Smallest and largest value of a column per file, from the statistics that scans skip by."""
    found = []
    for file in glob.glob(f"{path.removeprefix('file:')}/*.parquet"):
        meta = pq.read_metadata(file)
        place = meta.schema.names.index(column)
        stats = [meta.row_group(i).column(place).statistics for i in range(meta.num_row_groups)]
        stats = [s for s in stats if s.has_min_max]
        found.append((min(s.min for s in stats), max(s.max for s in stats)) if stats else None)
    return found


def test_same_rows(spark, folder):
    check_against_sql(layouts.run_write_orders_by_date_and_customer(spark, folder), folder, layouts.ORDERS_COPY_SQL)
