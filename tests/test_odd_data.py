"""The analysis jobs on dirty tables (nulls, repeated rows and keys) equal
their reference SQL.  The dirty copy's analysis-time table holds a NULL, so
the tests replace it with a made-up valid time."""

import os
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tests.conftest import data_root
from tillroll import Dataset
from tillroll.dataset import AnalysisDateError
from tillroll.schemas import SCHEMAS

AS_OF = datetime(2023, 3, 1, 12, 0, 0)
# Jobs whose inputs are all tables; each builds a Dataset itself, so the
# odd folder is patched through a copy of the date table.
SKIP = {"check_analysis_date"}


@pytest.fixture(scope="module")
def odd_folder(tmp_path_factory):
    src = os.path.join(data_root(), "odd")
    dst = tmp_path_factory.mktemp("odd")
    for t in SCHEMAS:
        if t == "date_of_analysis_formation":
            table = pa.table({"analysis_formation": pa.array([AS_OF], pa.timestamp("us"))})
            pq.write_table(table, str(dst / f"{t}.parquet"))
        else:
            os.symlink(os.path.join(src, f"{t}.parquet"), dst / f"{t}.parquet")
    return str(dst)


def test_dirty_analysis_date_is_rejected(spark):
    ds = Dataset.from_parquet(spark, os.path.join(data_root(), "odd"))
    with pytest.raises(AnalysisDateError):
        ds.as_of
