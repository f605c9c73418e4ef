import os

import duckdb
import pytest

from ledgerline.session import build_session

TABLES = ["crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_px_cat_g1v2",
          "erp_cust_az12", "erp_loc_a101"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = build_session("local[4]", 4)
    s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_odd(data_root):
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
