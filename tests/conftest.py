import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    from slotyard.session import build_session

    session = build_session(app_name="slotyard-tests", master="local[4]",
                            conf={"spark.sql.shuffle.partitions": "8",
                                  "spark.ui.showConsoleProgress": "false",
                                  "spark.sql.warehouse.dir":
                                      tempfile.mkdtemp(prefix="slotyard-warehouse-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
