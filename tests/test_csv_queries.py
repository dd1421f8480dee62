"""CSV export queries against their expected-result SQL on the sf0.01 tables and the odd-rows copy."""

import pytest

from quarry.runs import csv_exports as R
from quarry.runs import csv_exports_sql as Q
from tests.oracle import assert_same

CASES = [
    ("type_readings", ()),
    ("sensor_csv_rejects", ("source_file", "line_no", "ts", "temp")),
    ("filter_sensor", ()),
    ("dedupe_csv_readings", ()),
    ("csv_file_summary", ()),
    ("backfill_from_csv", ()),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,cols", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, request, folder, name, cols):
    data_dir = request.getfixturevalue(folder)
    df = getattr(R, name)(spark, data_dir)
    assert_same(df, data_dir, getattr(Q, f"{name.upper()}_SQL"), cols=list(cols) or None)
